"""Samples and splits have the expected sizes and are independent of partitioning."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from millrace.operators import sampling
from tests.support import assert_rows, assert_sample_fraction

CLASS_SIZES = {"one": 1, "two": 2, "three": 3, "Three": 4, "": 7, "large": 1001}


@pytest.fixture(scope="module")
def labelled(frame):
    return frame("id bigint, label string", enumerate(Counter(CLASS_SIZES).elements()))


def test_random_split_respects_weights_and_seed(spark):
    weights = {"a": 6, "b": 3, "never": 0, "c": 1}
    splits = (
        sampling.random_split("id", weights, seed).alias(f"by_{seed}")
        for seed in (1, 2)
    )
    actual = spark.range(10_000).select(*splits).toPandas()
    assert "never" not in set(actual.by_1)
    for name, weight in weights.items():
        assert_sample_fraction(actual.by_1 == name, weight / 10)
    assert_sample_fraction(actual.by_1 == actual.by_2, 0.6**2 + 0.3**2 + 0.1**2)


def test_stratified_split_sizes_are_within_one_row_per_class(labelled):
    actual = sampling.stratified_split(labelled, "id", "label", 3).collect()
    counts = Counter((row.label, row.split) for row in actual)
    for label, size in CLASS_SIZES.items():
        train, validation, test = (
            counts[label, name] for name in ("train", "validation", "test")
        )
        assert train + validation + test == size
        assert abs(train - 0.6 * size) < 1 and abs(validation - test) <= 1
    assert_rows(
        sampling.stratified_split(labelled.repartition(5), "id", "label", 3), actual
    )


def test_stratified_split_expr_matches_join_based_split(frame, labelled):
    split_expr = sampling.stratified_split_expr(labelled, "id", "label", 3)
    expected = sampling.stratified_split(labelled, "id", "label", 3)
    assert_rows(labelled.withColumn("split", split_expr), expected)
    unknown_labels_df = frame("id bigint, label string", [(1, None), (2, "new")])
    assert_rows(unknown_labels_df.select(split_expr), [("unlabelled",)] * 2)


def test_sample_rows_returns_exact_count(labelled):
    actual = sampling.sample_rows(labelled, "id", 10, 4).collect()
    assert len(set(actual)) == 10
    assert_rows(sampling.sample_rows(labelled.repartition(3), "id", 10, 4), actual)


def test_large_duplicate_group_is_sampled_proportionally(spark):
    df = spark.range(1_010_000).select(
        F.when(F.col("id") < 10_000, F.col("id")).alias("id")
    )
    actual = sampling.sample_fraction(df, 0.25, 1).toPandas()
    non_null_ids = actual.id.dropna()
    assert actual.id.isna().sum() == 250_000
    assert non_null_ids.is_unique and abs(len(non_null_ids) - 2500) < 150


def test_sample_fraction_is_deterministic_and_accepts_zero_and_one(labelled):
    df = labelled.union(labelled.limit(5))
    assert sampling.sample_fraction(df, 0, 1).isEmpty()
    assert_rows(sampling.sample_fraction(df, 1, 1), df)
    first, second = (
        sampling.sample_fraction(source, 0.3, 1) for source in (df, df.repartition(3))
    )
    assert_rows(first, second)


def test_rejects_out_of_range_fractions(labelled):
    with pytest.raises(ValueError):
        sampling.sample_fraction(labelled, 1.5, 0)
    with pytest.raises(ValueError):
        sampling.holdout_split("id", 1.5, 0)
    with pytest.raises(ValueError):
        sampling.stratified_split(labelled, "id", "label", 0, train_share=-0.1)
