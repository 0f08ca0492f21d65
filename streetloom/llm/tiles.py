"""Partition the shards of a similarity join into tiles that each fit in one task.

A shard's texts are hashed into buckets ("shares") of bounded weight, and a tile is a pair of buckets. Pairing all
buckets replicates each text once per bucket, which is quadratic for large clusters of near-duplicates. When only
connected components are needed, these skewed shards are joined in two steps instead: a few tiles connect the dominant
cluster, then only the texts outside it are compared with all the others. Pairs within a component cannot change the
components, so both strategies give the same result.

Tiles are returned as one row per text per tile; ``is_right`` marks the texts in a tile's second bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, explode, least, struct

from streetloom.operators.skew import lookup_small

TEXT_KEY = ["id", "text_hash"]

# Fixed weight added to each text's shingle count. It limits the texts per bucket, and hence the pairs per tile.
_TEXT_WEIGHT = 1_000
# Up to this many buckets, comparing all pairs is cheaper than the two-step join.
_ALL_PAIRS_SHARE_THRESHOLD = 4


class Tiling:
    """Assigns ``routes (id, text_hash, copies, n_shingles, shards)`` to tiles, at about ``share_weight`` per bucket."""

    def __init__(self, routes: DataFrame, share_weight: int) -> None:
        self._share_weight = share_weight
        sharded = routes.withColumns(
            {"shard": explode("shards"), "weight": col("n_shingles") + _TEXT_WEIGHT}
        )
        shard_sizes = sharded.groupBy("shard").agg(
            self._n_shares(F.sum("weight"), count("*")).alias("n_shares")
        )
        self._placed = lookup_small(
            sharded, shard_sizes.filter("n_shares > 1"), ["shard"], "left"
        ).fillna(1, "n_shares")
        self._crowded = self._placed.filter(
            col("n_shares") > _ALL_PAIRS_SHARE_THRESHOLD
        )

    def has_crowds(self) -> bool:
        return not self._crowded.isEmpty()

    def all_pairs(self) -> DataFrame:
        """Return tiles that cover every pair of texts in a shard exactly once."""
        return _all_pairs_tiles(self._placed)

    def first_step(self) -> DataFrame:
        """Tile all pairs in small shards. Bucket skewed shards twice so overlapping buckets link transitively."""
        salted = self._crowded.selectExpr("*", "explode(array(0, 1)) AS deal")
        skewed_tiles = _assign_tiles(
            salted,
            "deal * n_shares + pmod(xxhash64(id, shard, deal), n_shares)",
            "array(own)",
        )
        return _all_pairs_tiles(
            self._placed.filter(col("n_shares") <= _ALL_PAIRS_SHARE_THRESHOLD)
        ).union(skewed_tiles)

    def second_step(self, components: DataFrame) -> DataFrame:
        """Tile all pairs in each skewed shard, except within the heaviest of its ``components (id, component)``."""
        labelled = self._crowded.join(components, "id", "left").withColumn(
            "component", coalesce("component", "id")
        )
        component_sizes = labelled.groupBy("shard", "component").agg(
            F.sum("weight").alias("weight"), count("*").alias("n")
        )
        largest = F.max(struct("weight", "n", "component"))
        shard_plans = component_sizes.groupBy("shard").agg(
            largest["component"].alias("crowd"),
            self._n_shares(largest["weight"], largest["n"]).alias("n_inside"),
            self._n_shares(
                F.sum("weight") - largest["weight"], F.sum("n") - largest["n"]
            ).alias("n_outside"),
        )
        return _assign_tiles(
            lookup_small(labelled, shard_plans.filter("n_outside > 0"), ["shard"]),
            "if(component = crowd, n_outside + pmod(xxhash64(id), n_inside), pmod(xxhash64(id), n_outside))",
            "sequence(0, n_outside + if(component = crowd, 0, n_inside) - 1)",
        )

    def _n_shares(self, weight: Column, n_texts: Column) -> Column:
        return least(ceil(weight / self._share_weight), n_texts)


def _all_pairs_tiles(sharded: DataFrame) -> DataFrame:
    return _assign_tiles(
        sharded, "pmod(xxhash64(id), n_shares)", "sequence(0, n_shares - 1)"
    )


def _assign_tiles(
    sharded: DataFrame, bucket_expr: str, other_buckets_expr: str
) -> DataFrame:
    paired = sharded.selectExpr("*", f"{bucket_expr} AS own").selectExpr(
        "*", f"explode({other_buckets_expr}) AS other"
    )
    return paired.selectExpr(
        *TEXT_KEY,
        "copies",
        "shards",
        "shard",
        "sort_array(array(own, other)) AS tile",
        "own > other AS is_right",
    )
