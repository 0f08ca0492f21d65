"""Cross-validation fold assignment for out-of-fold scoring."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64

N_FOLDS = 5


def assign_fold(key_col: str) -> Column:
    """Assign a deterministic fold by hashing the key column."""
    return pmod(xxhash64(key_col), lit(N_FOLDS)).cast("int")
