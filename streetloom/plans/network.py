"""The network build pipeline: convert shapes to lines, lines to links, and links to a network.

Every stage is a named table in a :class:`~streetloom.sources.store.TableStore`:

- ``route_lines``: one projected line per shape
- ``merged_lines``: lines joined end to end, if merging is enabled
- ``raw_links``: every pair of consecutive vertices, numbered
- ``distinct_links``: links with exact duplicates removed
- ``surviving_links``: links with near duplicates removed
- ``endpoints``: both endpoints of every link, numbered
- ``endpoint_clusters``: the node assigned to each endpoint position, if clustering is enabled
- ``nodes``: endpoints collapsed by position or by cluster
- ``node_links``: the links near each node; the ``endpoint_links`` view expands these to each of the node's endpoints
- ``dropped_links``: links that match fewer than two nodes and therefore produce no segment

A failing stage raises immediately, and later stages do not run.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, xxhash64

from streetloom.functions.geometry import ENDS
from streetloom.operators.duplicates import drop_copies, drop_near_duplicates
from streetloom.operators.lines import chop_lines
from streetloom.operators.merging import merge_lines
from streetloom.operators.nodes import (
    cluster_endpoints,
    clusters_on_links,
    collapse_clusters,
    collapse_identical,
    count_nodes,
    link_endpoints,
    nodes_on_links,
)
from streetloom.operators.ordering import number_rows
from streetloom.operators.shapes import route_lines
from streetloom.operators.spatial import aggregate_by_spatial_partition
from streetloom.operators.splitting import (
    OutlierLinks,
    drop_repeated_segments,
    segment_id,
    split_at_nearest,
    split_in_order,
)
from streetloom.runtime import run_concurrently, scratch_scope
from streetloom.settings import Settings
from streetloom.sources.store import TableStore

log = logging.getLogger(__name__)


class BuildStopped(Exception):
    """Raised to stop the build after the ``stop_after`` stage."""


@dataclass(frozen=True)
class Network:
    """A repaired network and its intermediate tables.

    Attributes:
        endpoints: ``(endpoint_id, link_id, x, y)``.
        nodes: ``(node_id, x, y, n_endpoints)``.
        held: the nodes matched to each link.
        pieces: the segments of all links, before deduplication by node pair.
        segments: the final segments, one per node pair, each with its ``segment_id``.
        dropped: ``(link_id, n_nodes)`` for links that produce no segment.
    """

    endpoints: DataFrame
    nodes: DataFrame
    held: DataFrame
    pieces: DataFrame
    segments: DataFrame
    dropped: DataFrame


class NetworkBuild:
    """A single run of the build pipeline. Start from shapes, lines or links, and call the remaining steps in order.

    Args:
        store: destination for the stage tables and the output.
        settings: tolerances and methods.
        by: columns that group the input into independent networks, such as one per feed.
        resume: reuse the completed stages of an earlier resumable run, as long as the input and the settings
            that they depend on are unchanged. This costs one extra pass over the input, to fingerprint it.
        stop_after: the name of a stage after which :class:`BuildStopped` is raised.
    """

    def __init__(
        self,
        store: TableStore,
        settings: Settings,
        by: Sequence[str] = (),
        resume: bool = False,
        stop_after: str | None = None,
    ) -> None:
        self.store = store
        self.settings = settings
        self.by = tuple(by)
        self._resume = resume
        self._stop_after = stop_after
        self._srid = settings.projection.target_srid
        self._fingerprint: str | None = None
        self._stages: dict[str, DataFrame] = {}

    def from_shapes(self, shapes: DataFrame, output_table: str) -> DataFrame:
        """Run every stage on a feed's ``shapes`` table and return the stored network."""
        return self.from_lines(self.route_lines(shapes), output_table)

    def from_lines(self, lines: DataFrame, output_table: str) -> DataFrame:
        """Simplify and repair a line table and return the stored network."""
        return self.publish(self.network_of(lines), output_table)

    def from_links(self, links: DataFrame, output_table: str) -> DataFrame:
        """Repair a link table and return the stored network."""
        return self.publish(self.repair(links), output_table)

    def route_lines(self, shapes: DataFrame, name: str = "route_lines") -> DataFrame:
        """Store one projected line per shape."""
        self._depend_on(shapes)
        projection = self.settings.projection
        return self._stage(
            name, lambda: route_lines(shapes, projection, self.by), projection
        )

    def chop(self, lines: DataFrame) -> DataFrame:
        """Split ``lines`` into numbered two-point links and store them, merging the lines first if enabled."""
        self._depend_on(lines)
        source = (
            self._stage("merged_lines", lambda: merge_lines(lines, self.by))
            if self.settings.merge
            else lines
        )
        links = self._stage(
            "raw_links",
            lambda: chop_lines(source, self.by),
            tallies={"n_lines": col("pos") == 0},
        )
        table_info = self.store.info("raw_links")
        log.info(
            "chopped %d lines into %d links",
            table_info.properties["n_lines"],
            table_info.n_rows,
        )
        return links

    def simplify(self, lines: DataFrame) -> DataFrame:
        """Split lines into links and remove exact and near duplicates."""
        radius = self.settings.duplicate_radius
        raw = self.chop(lines).drop("line_id", "pos")
        distinct = self._stage(
            "distinct_links",
            lambda: aggregate_by_spatial_partition(drop_copies, raw, self.by),
        )
        return self._stage(
            "surviving_links",
            lambda: drop_near_duplicates(distinct, radius, self.by),
            radius,
        )

    def with_origin(self, df: DataFrame) -> DataFrame:
        """Add the source ``line_id`` and ``pos`` to links or segments."""
        return df.join(self._stages["raw_links"].drop(*ENDS), [*self.by, "link_id"])

    def locate_nodes(
        self, links: DataFrame, dense_ids: bool = True
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the numbered endpoints, the stored nodes, and the stored node-to-link mapping."""
        self._depend_on(links)
        by, settings = self.by, self.settings
        # Clustering requires endpoint IDs that are unique across all networks.
        dense_ids = dense_ids or (bool(by) and settings.collapse == "cluster")
        id_bounds = (
            (0, self.store.info("raw_links").n_rows)
            if links is self._stages.get("surviving_links")
            else None
        )
        endpoints = link_endpoints(links, by, dense_ids, id_bounds)
        if settings.collapse == "exact":
            nodes = self._stage("nodes", lambda: collapse_identical(endpoints, by))
            find_node_links = partial(nodes_on_links, nodes, links, settings.snap, by)
        else:
            params = (settings.cluster_radius, settings.cluster_min_points)
            members = self._stage(
                "endpoint_clusters",
                lambda: cluster_endpoints(endpoints, *params, by),
                params,
            )
            nodes = self._stage("nodes", lambda: collapse_clusters(members, by))
            find_node_links = partial(
                clusters_on_links, members, nodes, links, settings.snap, by
            )
        return (
            endpoints,
            nodes,
            self._stage("node_links", find_node_links, settings.snap),
        )

    def network_of(self, lines: DataFrame) -> Network:
        """Build a network from ``lines`` by running :meth:`simplify`, then :meth:`repair`."""
        return self.repair(self.simplify(lines), dense_ids=False)

    def repair(self, links: DataFrame, dense_ids: bool = True) -> Network:
        """Split links at nearby nodes and deduplicate the segments by node pair.

        Disabling ``dense_ids`` avoids sorting the links; node IDs get different values but keep the same order.
        """
        endpoints, nodes, node_links = self.locate_nodes(links, dense_ids)
        if self.settings.split == "chain":
            raw_segments = split_in_order(node_links, self.by)
            dropped = count_nodes(node_links, self.by).filter("n_nodes < 2")
        else:
            outliers = OutlierLinks(node_links, self.by)
            raw_segments = split_at_nearest(
                node_links, self.settings.tie, self.by, outliers
            )
            dropped = outliers.dropped
        segments = aggregate_by_spatial_partition(
            drop_repeated_segments, raw_segments, self.by, node_links
        )
        return Network(
            endpoints,
            nodes,
            node_links,
            raw_segments,
            segments.withColumn("segment_id", segment_id()),
            dropped,
        )

    def report_dropped(self, node_counts: DataFrame) -> DataFrame:
        """Write the ``(link_id, n_nodes)`` rows with fewer than two nodes to ``dropped_links``."""
        dropped = self.store.write("dropped_links", node_counts.filter("n_nodes < 2"))
        self.store.warn_if_any(
            "dropped_links", "links hold fewer than two nodes and give no segment"
        )
        return dropped

    def endpoint_links(self, endpoints: DataFrame, node_links: DataFrame) -> DataFrame:
        """Return ``(endpoint_id, link_id)`` for the links near each endpoint's node.

        The row count is quadratic in the number of links meeting at a point, so this is a view rather than a table.
        """
        join_keys = [*self.by, "x", "y"]
        if self.settings.collapse == "cluster":
            members = self._stages["endpoint_clusters"].select(*join_keys, "node_id")
            node_links = members.join(node_links.drop("x", "y"), [*self.by, "node_id"])
        return (
            endpoints.drop("link_id")
            .join(node_links, join_keys)
            .select(*self.by, "endpoint_id", "link_id")
        )

    def number_segments(self, network: Network) -> DataFrame:
        """Return the output rows ``(link_id, segment_id, new_id, x1, y1, x2, y2)``, with a zero-based ``new_id``.

        The diagnostic tables ``endpoints`` and ``dropped_links`` are written concurrently.
        """
        segments = network.segments.drop("from_node", "to_node", "segment_id")
        numbered, endpoints, _ = run_concurrently(
            self.store.spark,
            [
                lambda: number_rows(
                    segments, ["link_id", "pair_idx"], "new_id", self.by
                ),
                lambda: self.store.write(
                    "endpoints", network.endpoints, srid=self._srid
                ),
                lambda: self.report_dropped(network.dropped),
            ],
        )
        self.endpoint_links(endpoints, network.held).createOrReplaceTempView(
            "endpoint_links"
        )
        return numbered.select(
            *self.by, "link_id", segment_id().alias("segment_id"), "new_id", *ENDS
        )

    def publish(self, network: Network, output_table: str) -> DataFrame:
        """Overwrite ``output_table`` with the network's numbered segments."""
        return self._stage(
            output_table,
            lambda: self.number_segments(network),
            self.settings.split,
            self.settings.tie,
        )

    def _stage(
        self,
        name: str,
        compute: Callable[[], DataFrame],
        *parameters: Any,
        **options: Any,
    ) -> DataFrame:
        """Store the result of ``compute``. When resuming, reuse a table with the same input and ``parameters``."""
        if name in self._stages:
            raise ValueError(f"this build has already stored a table named {name!r}")
        self._extend_fingerprint(name, self.by, self._srid, *parameters)
        table_info = self.store.info(name) if self._resume else None
        reusable = (
            table_info is not None
            and table_info.properties.get("fingerprint") == self._fingerprint
        )
        version = None if reusable else self.store.begin(name)
        if self._stop_after in self._stages:
            raise BuildStopped(f"stopped after {self._stop_after}")
        if reusable:
            log.info("reusing %s", name)
            table = self.store.read(name)
        else:
            options |= {"srid": self._srid, "fingerprint": self._fingerprint}
            with scratch_scope():
                table = self.store.write(name, compute(), version=version, **options)
        self._stages[name] = table
        return table

    def _depend_on(self, df: DataFrame) -> None:
        """Include the content of ``df`` in the fingerprint of later stages, unless it is a stage of this build."""
        if self._resume and not any(df is table for table in self._stages.values()):
            # xxhash64 ignores nulls, so also hash a null indicator for each column.
            row_hash = xxhash64(*df.columns, *map(isnull, df.columns)).cast(
                "decimal(38)"
            )
            self._extend_fingerprint(
                df.schema.simpleString(), *df.agg(count("*"), F.sum(row_hash)).first()
            )

    def _extend_fingerprint(self, *values: Any) -> None:
        if self._resume:
            self._fingerprint = hashlib.sha256(
                repr((self._fingerprint, values)).encode()
            ).hexdigest()
