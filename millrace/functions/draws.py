"""Deterministic pseudorandom values derived from a seed and a row's key.

Unlike ``rand``, they do not depend on partitioning or row order, so reruns and task retries
produce the same value for each row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.columns import ColumnOrName, column


def random_bits(seed: int, *key_cols: ColumnOrName) -> Column:
    """Hash the seed and key columns into 64 pseudorandom bits."""
    return F.xxhash64(F.lit(seed).cast("bigint"), *map(column, key_cols))


def uniform(seed: int, *key_cols: ColumnOrName) -> Column:
    """Return a uniformly distributed double in ``[0, 1)``."""
    return F.shiftrightunsigned(random_bits(seed, *key_cols), 11) * 2.0**-53


def random_integer(low: int, high: int, seed: int, *key_cols: ColumnOrName) -> Column:
    """Return a uniformly distributed integer between ``low`` and ``high``, inclusive."""
    return (F.floor(uniform(seed, *key_cols) * (high - low + 1)) + low).cast("int")
