"""Aggregation of similarity join links into one row per item, without materializing the edge list.

Exact duplicates are reduced to one representative before the join. Each task pre-aggregates its links into a count
and a local component label per representative, and only those rows are shuffled. The rows shuffled for a
near-duplicate cluster therefore scale with its size rather than its number of pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by

from streetloom.operators.components import connected_components
from streetloom.operators.kernels import label_components
from streetloom.operators.skew import lookup
from streetloom.runtime import materialize

LINK_COUNTS_SCHEMA = "id long, label long, n_links long"


class LinkCounter:
    """Tracks link counts and local component labels for the ``(id, copies)`` representatives in one task."""

    def __init__(self, representatives: pa.Table) -> None:
        self._ids = representatives["id"].to_numpy()
        self._copies = representatives["copies"].to_numpy()
        self._label = np.arange(len(representatives))
        self._n_links = np.zeros(len(representatives), np.int64)

    def add(self, i: np.ndarray, j: np.ndarray) -> None:
        """Record links between rows ``i`` and ``j``. For exact counts, add each link only once across all tasks."""
        np.add.at(self._n_links, i, self._copies[j])
        np.add.at(self._n_links, j, self._copies[i])
        left_labels = self._label[i]
        right_labels = self._label[j]
        if (left_labels != right_labels).any():
            self._label = label_components(left_labels, right_labels, len(self._label))[
                self._label
            ]

    def are_apart(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Return a mask of the row pairs ``(i, j)`` that are still in different components."""
        return self._label[i] != self._label[j]

    def table(self) -> pa.Table:
        """Return a :data:`LINK_COUNTS_SCHEMA` row for each linked representative.

        The label is the minimum id in its local component.
        """
        min_ids = self._ids.copy()
        np.minimum.at(min_ids, self._label, self._ids)
        link_counts = pa.table(
            {"id": self._ids, "label": min_ids[self._label], "n_links": self._n_links}
        )
        return link_counts.filter(self._n_links > 0)


def select_representatives(members: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the minimum ``id``, that row's ``extra_cols`` and the ``copies`` count for each non-null ``content``."""
    extra_aggs = (min_by(name, "id").alias(name) for name in extra_cols)
    by_content = members.filter(col("content").isNotNull()).groupBy("content")
    return materialize(
        by_content.agg(F.min("id").alias("id"), count("*").alias("copies"), *extra_aggs)
    )


def find_link_components(link_counts: DataFrame) -> DataFrame:
    """Return ``(id, component)`` for each linked representative, where ``component`` is the minimum reachable id."""
    edges = link_counts.filter("id != label").selectExpr("label AS a", "id AS b")
    return connected_components(edges).withColumnRenamed("node", "id")


def with_component_ids(
    members: DataFrame, representatives: DataFrame, link_counts: DataFrame
) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to each member.

    Exact duplicates are linked to each other; rows with null content have no links.
    """
    link_counts = materialize(link_counts)
    totals = link_counts.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    components = (
        representatives.join(totals, "id", "left")
        .join(find_link_components(link_counts), "id", "left")
        .selectExpr(
            "content",
            "nvl(n_links, 0) + copies - 1 AS n_links",
            "nvl(component, id) AS component_id",
        )
        .filter("n_links > 0")
    )
    return lookup(members, components, ["content"], "left").withColumns(
        {
            "n_links": coalesce("n_links", lit(0)),
            "component_id": coalesce("component_id", "id"),
        }
    )
