"""Imputation and scaling are fitted on training data only and survive a save/load round trip."""

from math import inf, nan, sqrt

import pytest

from millrace.preparation.numeric import (
    DenseFeatureAssembler,
    FillMissing,
    NumberParser,
    Standardize,
)
from millrace.preparation.stages import StagePipeline, kept
from tests.support import assert_rows

SCHEMA = "x double, constant double, empty double"
INFERENCE_ROWS = [(7.0, 1.1, 4.0), (inf, None, nan)]


@pytest.fixture(scope="module")
def training(frame):
    return frame(SCHEMA, [(1.0, 0.1, None), (5.0, 0.1, nan), (nan, 0.1, inf)])


def test_mean_imputation_fills_non_finite_values(spark, frame, training):
    imputer = kept(spark, FillMissing.with_means(training, training.columns))
    assert_rows(
        imputer.transform(frame(SCHEMA, INFERENCE_ROWS)),
        [INFERENCE_ROWS[0], (3.0, 0.1, 0.0)],
    )


def test_mode_imputation_fills_numeric_and_string_columns(spark, frame):
    df = frame(
        "x double, t string, none string", [(-0.0, "b", None), (0.0, "", None), (-1.0,)]
    )
    imputer = kept(spark, FillMissing.with_modes(df, df.columns))
    assert_rows(
        imputer.transform(frame(df.schema, [(nan, None, None)])), [(0.0, "", None)]
    )


def test_scaling_uses_population_stddev(spark, frame, training):
    scaler = kept(spark, Standardize.fit(training, training.columns))
    assert_rows(
        scaler.transform(frame(SCHEMA, INFERENCE_ROWS)),
        [(2.0, 1.0, None), (None, None, None)],
    )


def test_stddev_includes_imputed_values(frame, training):
    scaler = Standardize.fit(training, training.columns, fill_with_mean=True)
    expected = [(4 / sqrt(8 / 3), 1.0, 4.0), (0.0, 0.0, 0.0)]
    assert_rows(scaler.transform(frame(SCHEMA, INFERENCE_ROWS)), expected)


def test_pipeline_converts_strings_to_features(spark, frame):
    names = ["a", "b.c"]
    stages = [
        NumberParser(names),
        FillMissing(dict.fromkeys(names, 1)),
        DenseFeatureAssembler(names),
    ]
    df = frame("a string, `b.c` string", [(" -9 ", "12d")])
    assert kept(spark, StagePipeline(stages)).transform(df).first().features == [
        -9.0,
        1.0,
    ]
