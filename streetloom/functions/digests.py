"""Digest and sketch aggregates for comparing and counting large groups of rows without collecting them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    count,
    lit,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

# The theta sketch retains the 2**13 lowest hashes, for a standard error of about 1.1 percent above that cardinality.
_SKETCH_BITS = 13


def set_digest(*cols: Column | str) -> Column:
    """Aggregate a group's values of ``cols`` into a digest: the row count and a 128-bit hash.

    The digest is order-independent and supports map-side aggregation, so a group of any size shuffles three numbers.
    The collision probability is about one in 2**128. Rows must be distinct within each group.
    """
    return struct(
        count("*").alias("size"),
        bit_xor(xxhash64(lit("low"), *cols)).alias("low"),
        bit_xor(xxhash64(lit("high"), *reversed(cols))).alias("high"),
    )


def estimate_distinct(*cols: str) -> Column:
    """Estimate a group's distinct count of ``cols``, ignoring rows where all of them are null.

    A theta sketch depends only on the set of values, so row order and duplicates do not affect the estimate.
    """
    hashed = when(coalesce(*cols).isNotNull(), xxhash64(*cols))
    return theta_sketch_estimate(theta_sketch_agg(hashed, _SKETCH_BITS))
