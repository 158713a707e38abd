"""Row numbers, running sums and ranks that never move a whole DataFrame or group to one task.

Rows are range-partitioned by sort key. Each partition is processed independently and offset by
the totals of the preceding partitions, so only those totals need to be combined.
"""

from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.columns import ColumnOrName, column, constant
from millrace.functions.draws import uniform
from millrace.session import get_shuffle_partitions
from millrace.workspace import checkpoint

# monotonically_increasing_id() stores the row index within a partition in its lowest 33 bits.
_ROW_INDEX_MASK = 2**33 - 1
_SLICE = "_slice"
_PLACE = "_place"
_ORIGIN = "_origin"
_WHOLE = "_whole"


class RunningSum(NamedTuple):
    """Specification of a running sum column over ``value``, grouped by the ``within`` columns."""

    name: str
    value: Column
    within: tuple[str, ...] = ()


def _range_partition_and_sort(
    df: DataFrame, sort_keys: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition and sort the rows, adding each row's partition id and index within it.

    Range boundaries are resampled on every action, so the result is checkpointed to give all
    consumers the same partitions. The input partition id breaks ties, which lets a long run of
    equal sort keys be split across partitions.
    """
    sort_keys = [column(key) for key in sort_keys]
    sorted_df = (
        df.withColumn(_ORIGIN, F.spark_partition_id())
        .repartitionByRange(*sort_keys, F.col(_ORIGIN))
        .drop(_ORIGIN)
        .sortWithinPartitions(*sort_keys)
    )
    row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    return checkpoint(
        sorted_df.withColumns({_SLICE: F.spark_partition_id(), _PLACE: row_index})
    )


def with_position(
    df: DataFrame, sort_keys: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add consecutive zero-based row numbers and return the rows in sorted order."""
    sorted_df = _range_partition_and_sort(df, sort_keys)
    sizes = dict(sorted_df.groupBy(_SLICE).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    offset = F.get(constant(list(offsets), "array<bigint>"), F.col(_SLICE))
    return sorted_df.withColumn(output_col, offset + F.col(_PLACE)).drop(_SLICE, _PLACE)


def with_running_sums(
    df: DataFrame, sort_keys: Sequence[ColumnOrName], sums: Sequence[RunningSum]
) -> DataFrame:
    """Add running sums up to and including the current row, ignoring null values.

    Each partition gets one offset row per group with the total of the preceding partitions, so a
    per-partition window completes the sums without a join. Null keys form their own group.
    """
    values = {spec.name: spec.value for spec in sums}
    sorted_df = _range_partition_and_sort(
        df.withColumns({**values, _WHOLE: F.lit(True)}), sort_keys
    )
    names_by_group = defaultdict(list)
    for spec in sums:
        names_by_group[spec.within].append(spec.name)

    rows = sorted_df
    for within, names in names_by_group.items():
        totals = sorted_df.groupBy(_WHOLE, _SLICE, *within).agg(
            *(F.sum(name).alias(name) for name in names)
        )
        totals_window = Window.partitionBy(_WHOLE, *within).orderBy(_SLICE)
        preceding = totals_window.rowsBetween(Window.unboundedPreceding, -1)
        offset_rows = totals.withColumns(
            {name: F.sum(name).over(preceding) for name in names}
        )
        rows = rows.unionByName(offset_rows, allowMissingColumns=True)

    # Assign one range per task; hashing would give some tasks several. All windows reuse this.
    rows = rows.repartitionById(max(1, sorted_df.rdd.getNumPartitions()), _SLICE)
    for within in sorted(names_by_group, key=len):
        base_window = Window.partitionBy(_SLICE, *within).orderBy(
            F.asc_nulls_first(_PLACE)
        )
        window = base_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        rows = rows.withColumns(
            {name: F.sum(name).over(window) for name in names_by_group[within]}
        )
    return rows.where(F.col(_PLACE).isNotNull()).drop(_WHOLE, _SLICE, _PLACE)


def with_random_rank(
    df: DataFrame,
    key: str,
    seed: int,
    within: Sequence[str] = (),
    slices: int | None = None,
) -> DataFrame:
    """Rank each group's rows in a reproducible random order derived from a unique ``key``.

    Adds ``random_rank`` (zero-based), ``group_size`` and ``random_slice`` (increasing with rank).
    The random values are uniform, so equal-width buckets are balanced without a global sort.
    """
    slices = slices or 4 * get_shuffle_partitions(df.sparkSession)
    random_value = uniform(seed, key)
    bucket = F.struct(
        F.struct(*map(column, within)).alias("group"),
        F.floor(random_value * slices).alias("slice"),
    )
    bucketed = df.withColumn(_SLICE, bucket)
    window = Window.partitionBy(f"{_SLICE}.group")
    offsets = (
        bucketed.groupBy(_SLICE)
        .count()
        .select(
            _SLICE,
            (
                F.sum("count").over(window.orderBy(f"{_SLICE}.slice")) - F.col("count")
            ).alias(_PLACE),
            F.sum("count").over(window).alias("group_size"),
        )
    )
    local_rank = (
        F.row_number().over(
            Window.partitionBy(_SLICE).orderBy(random_value, column(key))
        )
        - 1
    )
    ranks = {
        "random_rank": F.col(_PLACE) + local_rank,
        "random_slice": F.col(f"{_SLICE}.slice"),
    }
    return bucketed.join(offsets, _SLICE).withColumns(ranks).drop(_SLICE, _PLACE)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    sort_keys: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, ranked from 1.

    For ``n`` below 1000, Spark keeps only ``n`` rows per group in each input partition before
    the shuffle, so a large group costs no more than a small one.
    """
    window = Window.partitionBy(*map(column, keys)).orderBy(*map(column, sort_keys))
    return df.withColumn(rank_col, F.row_number().over(window)).where(
        column(rank_col) <= n
    )
