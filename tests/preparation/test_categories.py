"""Tests for one-hot encoding and label indexing."""

from math import nan

import numpy as np
from pyspark.sql import functions as F

from millrace.plans.explain import count_plan_operators
from millrace.preparation.categories import OneHot, with_label_index
from millrace.preparation.stages import kept
from tests.support import assert_rows

SCHEMA = "text string, number double"
LONG_TEXT = "x" * 100_000
TEXTS = ["", " ", "B", "a", "é", LONG_TEXT + "a", LONG_TEXT + "b", "é", "￿", "😀"]


def hot_indexes(encoder: OneHot, df):
    return encoder.transform(df).select(
        *(F.get(name, 0)["index"] for name in encoder.widths)
    )


def test_strings_are_indexed_by_code_point_with_null_last(spark, frame, as_if_large):
    train_df = frame("text string", zip([None, *reversed(TEXTS), "a"]))
    encoder = kept(spark, OneHot.fit(train_df, ["text"], in_value_order=True))
    test_df = frame(
        "expected bigint, text string", [*enumerate([*TEXTS, None]), (None, "unseen")]
    )
    actual = (
        encoder.transform(test_df)
        .select("expected", F.get("text", 0)["index"])
        .collect()
    )
    assert encoder.widths == {"text": len(TEXTS) + 1}
    assert len(actual) == len(TEXTS) + 2 and all(
        expected == index for expected, index in actual
    )


def test_numeric_categories_are_indexed_by_value(frame):
    train_df = frame(SCHEMA, [("a", 10.0), ("a", 9.0), ("a", -0.0), ("a", nan)])
    encoder = OneHot.fit(train_df, train_df.columns, in_value_order=True)
    test_df = frame(SCHEMA, [("a", 0.0), ("a", 10.0), (None, None), ("A", 1.0)])
    assert_rows(
        hot_indexes(encoder, test_df), [(0, 0), (0, 2), (None, 3), (None, None)]
    )


def test_high_cardinality_columns_share_joins(frame, as_if_large):
    schema = "a string, b string, c string, d string"
    df = frame(
        schema, [("x", None, "y", "x"), ("y", "x", "y", "x"), ("y", "x", "y", "x")]
    )
    encoder = OneHot.fit(df, df.columns, in_value_order=True)
    actual = hot_indexes(encoder, df.union(frame(schema, [("z", "z", "z", None)])))
    assert (
        sum(count for op, count in count_plan_operators(actual).items() if "Join" in op)
        == 2
    )
    assert_rows(actual, [(0, 1, 0, 0), (1, 0, 0, 0), (1, 0, 0, 0), (None,) * 4])


def test_standardized_indicator_matches_dense_column(frame):
    values = np.array(["a", "a", "a", "b", "b", "c"])
    df = frame("text string", zip(values.tolist()))
    actual = OneHot.fit(df, ["text"], standardize=True).transform(df)
    scaled = {
        name: float((1 - (values == name).mean()) / (values == name).std())
        for name in "abc"
    }
    assert_rows(actual.select(F.get("text", 0)["value"]), zip(map(scaled.get, values)))


def test_label_index_excludes_null(frame):
    actual = with_label_index(frame("label string", zip([None, *TEXTS, "a"])), "label")
    label_indexes = [
        (None, None),
        *((text, i) for i, text in enumerate(TEXTS)),
        ("a", 3),
    ]
    assert_rows(actual, [(*pair, len(TEXTS)) for pair in label_indexes])
