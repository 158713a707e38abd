"""Tests that DataFrames with an index column follow pandas semantics."""

import pytest
from pyspark.sql import functions as F

from millrace.operators import frames
from millrace.plans.explain import count_plan_operators
from millrace.plans.scopes import frame_options, session_options
from tests.support import assert_rows

SCHEMA = "i int, a int, b int"
ROWS = [(40, 4, None), (10, 1, 5), (35, None, 7), (20, 2, 6)]


@pytest.fixture(scope="module")
def indexed(frame):
    return frame(SCHEMA, ROWS)


def test_select_supported_orders_columns_and_rejects_missing(indexed):
    assert frames.select_supported(indexed, ["b", "i"]).columns == ["b", "i"]
    with pytest.raises(ValueError, match="missing column: c"):
        frames.select_supported(indexed, ["a", "c"])


def test_rename_columns_accepts_function(indexed):
    assert frames.rename_columns(indexed, str.upper).columns == ["I", "A", "B"]


def test_slice_labels_includes_both_bounds(indexed):
    assert_rows(frames.slice_labels(indexed, "i", 20, 35), [(20, 2, 6), (35, None, 7)])


@pytest.mark.parametrize("rows", [slice(3), slice(-3, None, 2), slice(2, 2)])
def test_slice_positions_matches_list_slicing(indexed, rows):
    numbered_rows = [
        (i, position, b) for position, (i, _, b) in enumerate(sorted(ROWS))
    ]
    assert_rows(
        frames.slice_positions(indexed, "i", rows, slice(1, 2)), numbered_rows[rows]
    )


def test_row_wise_cumulative_sum_skips_nulls(indexed):
    result_df = indexed.select(*frames.running_across(["i", "a", "b"]))
    assert_rows(result_df, [(40, 44, None), (10, 11, 16), (35, None, 42), (20, 22, 28)])


def test_transpose_enforces_max_rows(frame):
    small_df = frame("name string, a int, b int", [("x", 1, 2), ("y", 3, None)])
    assert_rows(
        frames.transpose(small_df, "name", "column"), [("a", 1, 3), ("b", 2, None)]
    )
    with frame_options(max_rows=1), pytest.raises(ValueError, match="max_rows=1"):
        frames.transpose(small_df, "name", "column")


def test_combining_different_frames_requires_opt_in(frame, indexed):
    other_df = frame(SCHEMA, [(10, 100, 200), (99, 1, 1)])
    with frame_options(combine_frames=True):
        assigned_df = frames.assign_aligned(indexed, other_df, ["i"], ["b"])
        summed_df = frames.add_aligned(indexed, other_df, ["i"])
    assert_rows(
        assigned_df, [(10, 1, 200), (20, 2, None), (35, None, None), (40, 4, None)]
    )
    assert_rows(
        summed_df, [(10, 101, 205), *((i, None, None) for i in (20, 35, 40, 99))]
    )
    with pytest.raises(ValueError, match="combine_frames"):
        frames.assign_aligned(indexed, other_df, ["i"], ["b"])
    with pytest.raises(ValueError, match="combine_frames"):
        frames.add_aligned(indexed, other_df, ["i"])


def test_adding_frame_to_itself_avoids_shuffle(spark):
    df = spark.range(3).withColumn("a", F.col("id"))
    doubled_df = frames.add_aligned(df, df, ["id"])
    assert not count_plan_operators(doubled_df)["Exchange"]
    assert_rows(doubled_df, [(0, 0), (1, 2), (2, 4)])


def test_random_columns_are_independent_and_deterministic(spark):
    def generate_samples(parallelism: int):
        with session_options(
            spark, {"spark.sql.leafNodeDefaultParallelism": str(parallelism)}
        ):
            return frames.random_frame(
                spark, 36_000, "i", {"a": (1, 6), "b": (1, 6)}, 0
            ).toPandas()

    samples = generate_samples(3)
    counts = samples.groupby([samples.i % 2, "a", "b"]).size()
    assert samples.equals(generate_samples(7)) and list(samples.i) == list(
        range(36_000)
    )
    assert len(counts) == 72 and (counts - 500).abs().max() < 100
