"""Deterministic sampling and splitting, independent of row order and file layout."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import ColumnOrName, column, constant
from millrace.functions.draws import random_bits, uniform
from millrace.operators.joins import lookup_join
from millrace.operators.ordering import with_random_rank
from millrace.sources.tables import collect_small
from millrace.workspace import materialize

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
UNLABELLED = "unlabelled"
MAX_CLASSES = 10_000
COPIES_PER_CHUNK = 100_000
COPIES_PER_DRAW = 3


def in_split(*names: str) -> Column:
    """Return a predicate that checks whether a row's ``split`` is in ``names``."""
    return F.col("split").isin(*names)


def random_split(key: ColumnOrName, weights: Mapping[str, float], seed: int) -> Column:
    """Assign a weighted random split without a shuffle. Equal keys get the same split."""
    total_weight = sum(weights.values())
    if total_weight <= 0 or min(weights.values()) < 0:
        raise ValueError("weights must not be negative, and one must be positive")
    draw = uniform(seed, key) * total_weight
    *names, last_name = weights
    bounds = accumulate(weights.values())
    branches = [F.when(draw < bound, name) for name, bound in zip(names, bounds)]
    return F.coalesce(*branches, F.lit(last_name))


def holdout_split(key: ColumnOrName, test_share: float, seed: int) -> Column:
    """Assign a random fraction of the keys to 'test' and the rest to 'train'."""
    return random_split(key, {TEST: test_share, TRAIN: 1 - test_share}, seed)


def stratified_split(
    df: DataFrame, key: str, label: str, seed: int, train_share: float = 0.6
) -> DataFrame:
    """Assign each unique ``key`` a ``split``, preserving the class distribution in every split.

    'train' gets ``train_share`` of each class, rounded to the nearest row; the rest is divided
    evenly between 'validation' and 'test'. Only the key and the label are shuffled and returned.
    """
    if not 0 <= train_share <= 1:
        raise ValueError(f"train_share must lie in [0, 1], got {train_share}")
    ranked_df = with_random_rank(
        df.select(column(key), column(label)), key, seed, within=[label]
    )
    rank = F.col("random_rank")
    group_size = F.col("group_size")
    train_size = F.round(group_size * train_share).cast("bigint")
    split = F.when(rank < train_size, TRAIN).when(
        2 * rank < group_size + train_size, VALIDATION
    )
    return ranked_df.select(
        column(key), column(label), split.otherwise(TEST).alias("split")
    )


def stratified_split_expr(
    df: DataFrame, key: str, label: str, seed: int, train_share: float = 0.6
) -> Column:
    """Return ``stratified_split`` as a column expression, for low-cardinality string labels.

    Only the per-class split thresholds are collected, so rows of any width can be assigned
    without a join. Labels that do not occur in ``df`` map to 'unlabelled'.
    """
    draw = uniform(seed, key)
    threshold_exprs = [
        F.coalesce(F.min(F.when(in_split(*later_splits), draw)), F.lit(1.0))
        for later_splits in ([VALIDATION, TEST], [TEST])
    ]
    splits_df = stratified_split(
        df.where(column(label).isNotNull()), key, label, seed, train_share
    )
    threshold_table = collect_small(
        splits_df.groupBy(column(label)).agg(F.array(*threshold_exprs)), MAX_CLASSES
    )
    threshold_map = constant(
        dict(zip(*threshold_table.to_pydict().values())), "map<string,array<double>>"
    )
    thresholds = F.try_element_at(threshold_map, column(label))
    split = F.when(thresholds.isNull(), UNLABELLED).when(draw < thresholds[0], TRAIN)
    return split.when(draw < thresholds[1], VALIDATION).otherwise(TEST)


def sample_rows(df: DataFrame, key: str, num_rows: int, seed: int) -> DataFrame:
    """Return a small random sample of exactly ``num_rows`` rows, or all rows if there are fewer."""
    return df.orderBy(random_bits(seed, key), column(key)).limit(num_rows)


def bottom_k_sample(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    k: int,
    seed: int,
    total_rows: int | None = None,
) -> DataFrame:
    """Sample up to ``k`` rows with the lowest ``draw``, a random value derived from the keys.

    High draws are filtered out during the scan, so the tasks emit little more than the sample.
    Pass ``total_rows`` if the input row count is already known.
    """
    fraction = (1.5 * k + 100) / max(
        1, df.count() if total_rows is None else total_rows
    )
    candidates_df = df.withColumn("draw", uniform(seed, *keys)).where(
        F.col("draw") < fraction
    )
    return candidates_df.orderBy("draw").limit(k)


def sample_fraction(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample each row with probability ``fraction``, using a hash filter during the scan.

    Exact duplicates hash to the same value, so a large group of them could distort the sample
    size. Counting by hash identifies rows that occur more than ``COPIES_PER_DRAW`` times. Only
    those are shuffled, and each group keeps ``fraction`` of its rows, with stochastic rounding.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie in [0, 1], got {fraction}")
    cols = [column(name) for name in df.columns]
    is_sampled = uniform(seed, *cols) < fraction
    row_hash = random_bits(seed, *cols).alias("_bits")
    counts_df = df.groupBy(row_hash).agg(F.count("*").alias("_copies"))
    duplicate_counts_df = materialize(
        counts_df.where(F.col("_copies") > COPIES_PER_DRAW), "copied"
    )
    if duplicate_counts_df.isEmpty():
        return df.where(is_sampled)
    joined_df = lookup_join(df.select("*", row_hash), duplicate_counts_df, ["_bits"])
    sampled_df = joined_df.where(F.col("_copies").isNull() & is_sampled).select(*cols)
    duplicates_df = joined_df.where(F.col("_copies").isNotNull()).select(*cols)
    return sampled_df.union(_sample_duplicate_rows(duplicates_df, fraction, seed))


def _sample_duplicate_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    cols = [column(name) for name in df.columns]
    sample_size = F.floor(F.count("*") * fraction + uniform(seed, *cols))
    sizes_df = (
        df.groupBy(*cols).agg(sample_size.alias("_kept")).where(F.col("_kept") > 0)
    )
    chunk_offsets = F.sequence(F.lit(0), F.col("_kept") - 1, F.lit(COPIES_PER_CHUNK))
    chunks_df = sizes_df.withColumn("_first", F.explode(chunk_offsets)).repartition(
        *cols, "_first"
    )
    chunk_size = F.least(F.col("_kept") - F.col("_first"), F.lit(COPIES_PER_CHUNK))
    return chunks_df.select(
        *cols, F.explode(F.sequence(F.lit(1), chunk_size)).alias("_copy")
    ).drop("_copy")
