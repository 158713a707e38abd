"""Profiling and preprocessing of player seasons, whose statistics are ingested as strings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.columns import constant
from millrace.jobs.inputs import PLAYER_STATISTICS, read_input
from millrace.operators.frames import select_supported
from millrace.operators.sampling import stratified_split
from millrace.operators.statistics import (
    exact_quantiles,
    frequent_values,
    count_missing,
    profile,
)
from millrace.preparation.categories import OneHot
from millrace.preparation.numeric import FillMissing, NumberParser, Standardize
from millrace.preparation.stages import StagePipeline, kept
from millrace.preparation.vectors import FeatureAssembler
from millrace.workspace import materialize

KEY = "row_id"
LABEL = "player_position"
CATEGORICAL_COLUMNS = ["player", "team"]
INPUTS = [*CATEGORICAL_COLUMNS, *PLAYER_STATISTICS]
SEED = 140265688
PARSE_STATISTICS = NumberParser(PLAYER_STATISTICS)
PROFILE_QUANTILES = {"p5": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def parse_seasons(seasons: DataFrame) -> DataFrame:
    """Select the supported columns from raw seasons and parse the statistics as numbers."""
    return PARSE_STATISTICS.transform(select_supported(seasons, [KEY, LABEL, *INPUTS]))


def filter_labelled(seasons: DataFrame) -> DataFrame:
    """Return the seasons with a non-null label."""
    return seasons.where(F.col(LABEL).isNotNull())


def fit_encoders(train_df: DataFrame) -> tuple[Standardize, OneHot]:
    """Fit a mean-imputing scaler for the statistics and a one-hot encoder for player and team."""
    return (
        Standardize.fit(train_df, PLAYER_STATISTICS, fill_with_mean=True),
        OneHot.fit(train_df, CATEGORICAL_COLUMNS, standardize=True),
    )


def fit_feature_pipeline(seasons: DataFrame) -> StagePipeline:
    """Fit the pipeline that transforms raw seasons into the ``features`` vector."""
    scaler, one_hot = fit_encoders(filter_labelled(parse_seasons(seasons)))
    return StagePipeline(
        [
            PARSE_STATISTICS,
            scaler,
            one_hot,
            FeatureAssembler(PLAYER_STATISTICS, one_hot.widths),
        ]
    )


def impute_with_modes(seasons: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Impute missing inputs with training modes, returning all seasons and a per-column report."""
    parsed_df = parse_seasons(seasons)
    modes = materialize(
        frequent_values(filter_labelled(parsed_df).select(*INPUTS), 1), "modes"
    )
    has_mode = F.col("value_count").isNotNull()
    report = (
        count_missing(parsed_df.select(*INPUTS))
        .join(modes, "column_name", "left")
        .select(
            "column_name",
            F.col("text").alias("mode_text"),
            F.col("number").alias("mode_number"),
            F.when(has_mode, F.col("value_count")).otherwise(0).alias("mode_count"),
            F.when(has_mode, F.col("missing_count")).otherwise(0).alias("filled_count"),
        )
    )
    return FillMissing.from_modes(modes).transform(parsed_df), report


def player_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column: missing, distinct and zero counts, range, mean and standard deviation."""
    return profile(parse_seasons(read_input(spark, data_dir, "player_stats")).drop(KEY))


def player_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 5th, 25th, 50th, 75th and 95th percentiles of every statistic."""
    parsed_df = parse_seasons(read_input(spark, data_dir, "player_stats"))
    return exact_quantiles(parsed_df, PLAYER_STATISTICS, PROFILE_QUANTILES)


def player_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most frequent values of every column."""
    return frequent_values(
        parse_seasons(read_input(spark, data_dir, "player_stats")).drop(KEY), 10
    )


def player_mean_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the statistics as numbers and impute missing values with the training mean."""
    parsed_df = parse_seasons(read_input(spark, data_dir, "player_stats"))
    imputer = kept(
        spark, FillMissing.with_means(filter_labelled(parsed_df), PLAYER_STATISTICS)
    )
    values = F.array(*PLAYER_STATISTICS)
    exploded_df = imputer.transform(parsed_df.withColumn("given", values)).select(
        KEY,
        F.posexplode(F.arrays_zip("given", values.alias("filled"))).alias(
            "position", "cell"
        ),
    )
    return exploded_df.select(
        KEY,
        F.get(constant(PLAYER_STATISTICS, "array<string>"), "position").alias(
            "statistic"
        ),
        F.col("cell.filled").alias("filled_value"),
        F.col("cell.given").isNull().alias("was_missing"),
    )


def player_mode_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the training mode and the number of imputed values for each input column."""
    _, report = impute_with_modes(read_input(spark, data_dir, "player_stats"))
    return report


def player_mode_filled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all seasons with missing inputs imputed with the training modes."""
    imputed_df, _ = impute_with_modes(read_input(spark, data_dir, "player_stats"))
    return imputed_df


def player_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled seasons 60/20/20, stratified by position."""
    return stratified_split(
        filter_labelled(read_input(spark, data_dir, "player_stats")), KEY, LABEL, SEED
    )


def player_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute, encode and standardize all seasons, returning one row per sparse vector entry."""
    seasons = read_input(spark, data_dir, "player_stats")
    pipeline = kept(spark, fit_feature_pipeline(seasons))
    entries = pipeline.transform(seasons).select(KEY, F.inline_outer("features"))
    return entries.select(
        KEY,
        pipeline.stages[-1].source_of(F.col("index")).alias("feature"),
        F.col("value").alias("scaled_value"),
    )
