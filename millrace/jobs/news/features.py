"""Feature extraction for news articles: one-hot encoding, feature hashing and TF-IDF."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.columns import constant
from millrace.jobs.inputs import read_input, read_repartitioned_input
from millrace.plans.concurrency import run_concurrently
from millrace.preparation.categories import OneHot
from millrace.preparation.stages import StagePipeline, kept
from millrace.preparation.text import ValueHasher, TfIdf
from millrace.preparation.vectors import FeatureAssembler, StandardizeBlocks

KEY = "article_id"
LABEL = "label"
CATEGORICAL_COLUMNS = [
    "published",
    "lang",
    "site_url",
    "has_image",
    "title",
    "title_without_stopwords",
    "text_without_stopwords",
]
HASHED_COLUMNS = ["text", "main_img_url"]
TERM_COLUMNS = ["author", "news_type"]
INPUTS = CATEGORICAL_COLUMNS + HASHED_COLUMNS + TERM_COLUMNS


def fit_encoder(train_df: DataFrame) -> tuple[StagePipeline, FeatureAssembler]:
    """Fit an encoder that vectorizes and standardizes each input; return it with an assembler."""
    one_hot, *vectorizers = run_concurrently(
        train_df.sparkSession,
        partial(OneHot.fit, train_df, CATEGORICAL_COLUMNS, standardize=True),
        *(partial(TfIdf.fit, train_df, name) for name in TERM_COLUMNS),
    )
    hasher = ValueHasher(HASHED_COLUMNS)
    text_pipeline = StagePipeline([hasher, *vectorizers])
    widths = dict.fromkeys(HASHED_COLUMNS, hasher.width)
    widths |= {vectorizer.column: len(vectorizer.terms) for vectorizer in vectorizers}
    scaler = StandardizeBlocks.fit(text_pipeline.transform(train_df), widths)
    # One-hot encode last so its joins run on rows that no longer contain long text.
    return StagePipeline([text_pipeline, scaler, one_hot]), FeatureAssembler(
        [], {**one_hot.widths, **widths}
    )


def _read_articles_and_training_set(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    articles = read_input(spark, data_dir, "news_articles")
    return articles, articles.where(F.col(LABEL).isNotNull())


def _unpivot_vectors(encoded_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot to one row per article and column, with the column's vector in ``entries``."""
    vectors = (
        F.struct(F.lit(name).alias("column_name"), F.col(name).alias("entries"))
        for name in columns
    )
    return encoded_df.select(KEY, F.inline(F.array(*vectors)))


def news_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a one-hot encoder on labelled articles and return every article's category indexes."""
    articles, train_df = _read_articles_and_training_set(spark, data_dir)
    one_hot = kept(
        spark, OneHot.fit(train_df, CATEGORICAL_COLUMNS, in_value_order=True)
    )
    widths = constant(one_hot.widths, "map<string,bigint>")
    category_count = widths[F.col("column_name")].alias("category_count")
    return one_hot.hot_indexes(articles, KEY).select("*", category_count)


def news_hashed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each article's full text and image URL into 1024 buckets."""
    hashed_df = ValueHasher(HASHED_COLUMNS).transform(
        read_input(spark, data_dir, "news_articles")
    )
    entry = F.get("entries", 0)
    return _unpivot_vectors(hashed_df, HASHED_COLUMNS).select(
        KEY,
        "column_name",
        entry["index"].cast("int").alias("slot"),
        entry["value"].alias("weight"),
    )


def news_tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode author and news type as TF-IDF vectors over their top 1024 training terms."""
    articles, train_df = _read_articles_and_training_set(spark, data_dir)
    fit_tasks = (partial(TfIdf.fit, train_df, name) for name in TERM_COLUMNS)
    tfidf_pipeline = kept(spark, StagePipeline(run_concurrently(spark, *fit_tasks)))
    terms = constant(
        {stage.column: stage.terms for stage in tfidf_pipeline.stages},
        "map<string,array<string>>",
    )
    vectors = _unpivot_vectors(tfidf_pipeline.transform(articles), TERM_COLUMNS)
    term_index = F.col("index").cast("int")
    return vectors.select(KEY, "column_name", F.inline("entries")).select(
        KEY,
        "column_name",
        F.get(terms[F.col("column_name")], term_index).alias("term"),
        term_index.alias("term_index"),
        F.col("value").alias("weight"),
    )


def news_text_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a vocabulary of the top 1024 unigrams and bigrams in the full text of all articles."""
    tfidf = kept(
        spark,
        TfIdf.fit(read_repartitioned_input(spark, data_dir, "news_articles"), "text"),
    )
    return tfidf.vocabulary(spark).withColumnRenamed("text_count", "article_count")


def news_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble one standardized, sparse feature vector per article, fitted on labelled rows.

    ``indices`` and ``values`` contain the features that were nonzero before standardization.
    """
    articles, train_df = _read_articles_and_training_set(spark, data_dir)
    encoder, assembler = fit_encoder(train_df)
    vectors = kept(spark, StagePipeline([encoder, assembler])).transform(articles)
    return vectors.select(
        KEY,
        F.lit(assembler.size).cast("bigint").alias("feature_count"),
        F.col("features.index").alias("indices"),
        F.col("features.value").alias("values"),
    )
