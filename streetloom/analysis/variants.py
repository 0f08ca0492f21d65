"""Detection of duplicate and similar shapes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, lit

from streetloom.functions.digests import set_digest
from streetloom.functions.projection import Projection
from streetloom.operators.ordering import first_by, scan
from streetloom.operators.shapes import (
    LAT_LON_END_COLUMNS,
    POINT_ORDER,
    differs_from_previous,
    points_with_previous,
    shape_links,
)
from streetloom.operators.skew import Groups, balanced_join, lookup
from streetloom.operators.spatial import with_other_prefix
from streetloom.runtime import materialize

_LINK = list(LAT_LON_END_COLUMNS)
# Relaxes the candidate filters so that floating-point error can cause false positives but never false negatives.
_EPSILON = 1e-9


def find_duplicate_shapes(shapes: DataFrame, projection: Projection) -> DataFrame:
    """Group shapes with identical paths, in either direction, under the group's minimum shape ID.

    Paths are compared by digests of their indexed points, so no path is ever collected into a single row.
    """
    points = points_with_previous(shapes, projection).filter(
        col("previous").isNull() | differs_from_previous()
    )
    by_shape = Groups(shapes, ["shape_id"])
    paths = scan(points, by_shape, POINT_ORDER, totals={"pos": lit(1)})
    last_positions = (
        paths.groupBy("shape_id")
        .agg(F.max("pos").alias("last_pos"))
        .filter("last_pos > 0")
    )
    forward = set_digest("pos", "lat", "lon")
    backward = set_digest(col("last_pos") - col("pos"), "lat", "lon")
    digests = materialize(
        lookup(paths, last_positions, by_shape)
        .groupBy("shape_id")
        .agg(
            least(forward, backward).alias("path"),
            (forward > backward).alias("is_flipped"),
        )
    )
    groups = first_by(digests, ["path"], "shape_id", count("*").alias("group_size"))
    return lookup(
        digests, with_other_prefix(groups, ["path", "group_size"]), ["path"]
    ).selectExpr(
        "shape_id",
        "other_shape_id AS first_shape_id",
        "group_size",
        "is_flipped != other_is_flipped AS is_reversed",
    )


def find_similar_shapes(
    shapes: DataFrame, projection: Projection, threshold: float
) -> DataFrame:
    """Find all shape pairs whose sets of undirected links have a Jaccard ``similarity`` of at least ``threshold``.

    Shapes with identical link sets form one *variant*, and only variants are compared. The result is exact.
    """
    links = materialize(shape_links(shapes, projection))
    digests = materialize(
        links.groupBy("shape_id").agg(set_digest(*_LINK).alias("digest"))
    )
    variant_ids = digests.groupBy("digest").agg(F.min("shape_id").alias("variant"))
    members = materialize(
        lookup(digests, variant_ids, ["digest"]).select(
            "shape_id", "variant", "digest.size"
        )
    )
    variants = members.filter("shape_id = variant")

    similar_pairs = _set_similarity_join(
        links.join(variants, "shape_id").drop("shape_id"), threshold
    )
    self_pairs = variants.selectExpr(
        "variant", "variant AS other_variant", "1D AS similarity"
    )
    left_shapes = materialize(
        similar_pairs.unionByName(self_pairs).join(members, "variant")
    )
    return (
        balanced_join(left_shapes, with_other_prefix(members), ["other_variant"])
        .filter("variant != other_variant OR shape_id < other_shape_id")
        .selectExpr(
            "least(shape_id, other_shape_id) AS shape_a",
            "greatest(shape_id, other_shape_id) AS shape_b",
            "similarity",
        )
    )


def _set_similarity_join(links: DataFrame, threshold: float) -> DataFrame:
    """Run a set-similarity join with prefix, length and positional filters (Xiao, Wang, Lin and Yu, WWW 2008).

    With each set sorted by ascending link frequency, the prefixes of two similar sets must overlap. Frequent links,
    such as main streets, sort last and so generate no candidate pairs. Candidates are then verified on all links.
    """
    relaxed_threshold = f"{threshold - _EPSILON!r}D"
    links = materialize(
        lookup(links, links.groupBy(*_LINK).agg(count("*").alias("n_users")), _LINK)
    )
    ranked = scan(links, ["variant"], ["n_users", *_LINK], totals={"rank": lit(1)})
    prefixes = materialize(
        ranked.withColumn("rest", expr("size - rank"))
        .filter(f"n_users > 1 AND rest >= {relaxed_threshold} * size")
        .select(*_LINK, "variant", "size", "rest")
    )
    # The overlap must cover a larger fraction of the smaller set in a pair, so its prefix is shorter.
    short_prefixes = prefixes.filter(
        f"rest >= 2 * {relaxed_threshold} / (1 + {relaxed_threshold}) * size"
    )
    candidates = (
        balanced_join(short_prefixes, with_other_prefix(prefixes, _LINK), _LINK)
        .filter("size < other_size OR (size = other_size AND variant < other_variant)")
        .filter(
            f"least(rest, other_rest) >= {relaxed_threshold} / (1 + {relaxed_threshold}) * (size + other_size)"
        )
        .select("variant", "other_variant")
        .distinct()
    )
    shared_links = links.filter("n_users > 1").select(*_LINK, "variant", "size")
    return (
        balanced_join(materialize(candidates), shared_links, ["variant"])
        .join(with_other_prefix(shared_links, _LINK), ["other_variant", *_LINK])
        .groupBy("variant", "other_variant")
        .agg(expr("count(*) / (max(size + other_size) - count(*)) AS similarity"))
        .filter(col("similarity") >= threshold)
    )
