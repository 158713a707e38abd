"""Convert raw documents to token files: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All but the last preserve the document schema.
Edge cases are handled as described in ``millrace.llm``; each stage documents any additional rules.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.decontamination import decontaminate
from millrace.llm.jaccard_join import drop_near_duplicates
from millrace.llm.jobs import (
    fit_quality_classifier,
    read_table,
    token_file_report,
    build_weighted_mixture,
)
from millrace.llm.steps import store
from millrace.plans.partitions import ensure_min_parallelism
from millrace.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on ``labels.quality``; a no-op without labels."""
    return fit_quality_classifier(docs, read_table(spark, sf_dir, "labels")).keep_good(
        docs
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster, and all documents with no words."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a ``benchmark`` passage; a no-op if the benchmark is empty."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to two times according to the mixture weights, keeping its ID.

    Documents with no words are never sampled. ``n_chars`` is recomputed to reflect truncation.
    """
    mixed_df = build_weighted_mixture(docs).documents()
    return mixed_df.withColumn("n_chars", F.length("text").cast("bigint"))


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write each row's token IDs to files in a new directory and return a report on them."""
    return token_file_report(docs, folder)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, token_dir: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents``, materializing each stage's output for the next stage.

    Token files last only for the application's lifetime unless a new ``token_dir`` is given.
    """
    docs = ensure_min_parallelism(read_table(spark, sf_dir, "documents"))
    *transform_stages, (write_stage_name, write_stage) = STAGES
    for name, stage in transform_stages:
        docs = store(stage(spark, docs, sf_dir), name)
    return store(write_stage(spark, docs, sf_dir, token_dir), write_stage_name)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("token_folder", help="new folder for the token files")
    given = parser.parse_args()
    run(build_session(), given.data, given.token_folder).agg(
        F.count("*"), F.sum("n_tokens")
    ).show()
