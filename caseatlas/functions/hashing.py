"""Multi-column hash expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a null-aware 64-bit hash of ``columns``.

    Spark's built-in hashes skip nulls, so ``("a", null)`` and ``(null, "a")`` would collide.
    """
    return F.xxhash64(F.lit(seed), *columns, *(F.isnull(name) for name in columns))
