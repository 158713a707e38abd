"""Distributed row positions and running sums match a sequential computation."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from millrace.operators.ordering import (
    RunningSum,
    top_n_per_group,
    with_position,
    with_random_rank,
    with_running_sums,
)
from tests.support import assert_rows, largest_partition_fraction

pytestmark = pytest.mark.usefixtures("as_if_large")

SCHEMA = "id bigint, grp string, x bigint"
_rng = random.Random(1)
ROWS = [
    (
        row_id,
        _rng.choice(["hot", "hot", "cold", "", None]),
        _rng.choice([None, -3, 1, 8]),
    )
    for row_id in _rng.sample(range(1000), 300)
]


def test_with_position_numbers_and_returns_rows_in_sort_order(frame):
    actual = with_position(
        frame(SCHEMA, ROWS), [F.desc_nulls_last("x"), "id"], "position"
    )
    ordered = sorted(ROWS, key=lambda row: (row[2] is None, -(row[2] or 0), row[0]))
    assert list(map(tuple, actual.collect())) == [
        (*row, i) for i, row in enumerate(ordered)
    ]


def test_global_and_grouped_running_sums(frame):
    value = F.coalesce("x", F.lit(0))
    sums = [RunningSum("overall", value), RunningSum("in_group", value, ("grp",))]
    totals, expected = defaultdict(int), []
    for row in sorted(ROWS):
        totals[row[1]] += row[2] or 0
        expected.append((*row, sum(totals.values()), totals[row[1]]))
    assert_rows(with_running_sums(frame(SCHEMA, ROWS), ["id"], sums), expected)


def test_duplicate_rows_are_spread_across_partitions(spark):
    duplicates_df = spark.range(0, 8000, numPartitions=16).select(F.lit(7).alias("id"))
    numbered = with_position(duplicates_df, ["id"], "n")
    summed = with_running_sums(duplicates_df, ["id"], [RunningSum("n", F.lit(1))])
    for actual in (numbered, summed):
        assert actual.select("n").distinct().count() == 8000
        assert largest_partition_fraction(actual) <= 0.25


def test_empty_input_returns_no_rows(frame):
    empty_df = frame(SCHEMA, [])
    assert with_position(empty_df, ["id"], "n").isEmpty()
    assert with_running_sums(empty_df, ["id"], [RunningSum("n", F.col("x"))]).isEmpty()


def test_random_ranks_permute_each_group_independently_of_partitioning(frame):
    actual = (
        with_random_rank(frame(SCHEMA, ROWS), "id", 5, ["grp"])
        .drop("random_slice")
        .collect()
    )
    sizes = Counter(row[1] for row in ROWS)
    assert_rows(
        [(row.grp, row.random_rank, row.group_size) for row in actual],
        [(group, rank, size) for group, size in sizes.items() for rank in range(size)],
    )
    rerun = with_random_rank(
        frame(SCHEMA, ROWS[::-1]).repartition(3), "id", 5, ["grp"], slices=2
    )
    assert_rows(rerun.drop("random_slice"), actual)


def test_top_n_per_group(frame):
    actual = top_n_per_group(frame(SCHEMA, ROWS), ["grp"], [F.desc("id")], 2, "rank")
    group_counts, expected = Counter(), []
    for row in sorted(ROWS, reverse=True):
        group_counts[row[1]] += 1
        expected += [(*row, group_counts[row[1]])] * (group_counts[row[1]] <= 2)
    assert_rows(actual, expected)
