"""Primary keys: a lookup keeps its row count only if no key is null or repeated."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import column, require_columns
from millrace.operators.joins import fits_broadcast, row_bytes


class PrimaryKeyViolationError(ValueError):
    """Rows were refused because a primary key is null, repeated or in the wrong partition."""


def find_key_violations(
    rows: DataFrame, keys: Sequence[str], *details: Column
) -> DataFrame:
    """One row per key value that breaks the key, with its ``problem`` and ``row_count``.

    ``details`` are further aggregates to report.
    """
    require_columns(rows, keys, "key column")
    values = [column(key) for key in keys]
    any_null = F.array_contains(F.array(*(value.isNull() for value in values)), True)
    problem = F.when(any_null, "null_key").when(F.count("*") > 1, "repeated_key")
    groups = rows.groupBy(*values).agg(
        problem.alias("problem"), F.count("*").alias("row_count"), *details
    )
    return groups.where(F.col("problem").isNotNull())


def validate_keys_and_estimate_size(
    rows: DataFrame, keys: Sequence[str], is_misplaced: Column
) -> int:
    """The size of some rows in memory.

    The same pass refuses rows with a null or repeated key, and those in the wrong partition.
    """
    values = [column(key) for key in keys]
    any_null = F.array_contains(F.array(*(value.isNull() for value in values)), True)
    checked = rows.groupBy(*values).agg(
        F.when(any_null | (F.count("*") > 1), "is broken")
        .when(F.bool_or(is_misplaced), "belongs in another partition")
        .alias("_problem"),
        F.sum(row_bytes(rows)).alias("_bytes"),
    )
    refused = F.when(F.col("_problem").isNotNull(), F.struct(*values, "_problem"))
    size, example = checked.agg(
        F.sum("_bytes"), F.first(refused, ignorenulls=True)
    ).first()
    if example:
        *key, problem = example
        raise PrimaryKeyViolationError(f"the key {dict(zip(keys, key))} {problem}")
    return size or 0


def upsert(
    stored: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    combine: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """The rows of both frames. Of two with the same key the new one stays, or their combination.

    While the new keys are few enough to broadcast, as those of a stream's batch usually are, the
    stored rows that they do not concern are not shuffled.
    """
    keys, new_keys = list(keys), new.select(*map(column, keys))
    if fits_broadcast(new_keys):
        new_keys = F.broadcast(new_keys)
    elif combine:
        return combine(stored.unionByName(new))
    if combine:
        new = combine(stored.join(new_keys, keys, "left_semi").unionByName(new))
    return stored.join(new_keys, keys, "left_anti").unionByName(new)


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Each key's row with the greatest ``order`` values, null being least.

    The other columns settle remaining ties, so the choice never depends on arrival. As an
    aggregate, it reduces a key with many rows before the shuffle.
    """
    others = [name for name in rows.columns if name not in {*keys, *order}]
    newest = F.max(F.struct(*map(column, [*order, *others]))).alias("_newest")
    winners = rows.groupBy(*map(column, keys)).agg(newest)
    return winners.select(*map(column, keys), "_newest.*").select(
        *map(column, rows.columns)
    )
