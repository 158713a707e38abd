"""Jobs that run the corpus operators on a data directory. Each reports on every input row."""

import os
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.jobs.inputs import get_input_path, read_input, read_repartitioned_input
from millrace.llm.chat_format import ChatTemplate, format_conversations
from millrace.llm.decontamination import find_contamination
from millrace.llm.jaccard_join import find_near_duplicates
from millrace.llm.mixing import Mixture, list_sources
from millrace.llm.quality_classifier import THRESHOLD, QualityClassifier
from millrace.llm.quality_rules import QualityRules
from millrace.llm.repeated_passages import remove_repeated_passages
from millrace.llm.reply_trees import turns_to_messages
from millrace.llm.token_counts import COUNT_COLUMNS, count_tokens, read_word_pieces
from millrace.llm.token_files import read_token_files, write_token_files
from millrace.llm.url_filter import ALLOW, BLOCK, UrlModel, UrlRule, classify_urls
from millrace.llm.words import words
from millrace.workspace import create_scratch_folder

WORD_PIECE_FILE = "piece_bpe_32k.model"
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 2
URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
# Weights are assigned to the sources in sorted order, cycling as needed.
SOURCE_WEIGHTS = (5, 2, 1)
MIXED_SHARE, MAX_EPOCHS = 1.5, 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory, inferring the schema from its files."""
    return spark.read.parquet(get_input_path(data_dir, name))


def _resolve_tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    if not (folder := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            "pass tokenizer_dir or set TOKENIZER_DIR to the tokenizers' folder"
        )
    return os.path.join(folder, filename)


def _sha256(parts: Column, separator: str) -> Column:
    return F.sha2(F.array_join(parts, separator), 256)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words, greedily matched word pieces and unknown words in each document."""
    vocab = read_word_pieces(_resolve_tokenizer_path(WORD_PIECE_FILE, tokenizer_dir))
    counts = count_tokens(read_repartitioned_input(spark, data_dir, "documents"), vocab)
    return counts.select("doc_id", *COUNT_COLUMNS)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated word count and the benchmark items it overlaps."""
    docs = read_repartitioned_input(spark, data_dir, "documents")
    return find_contamination(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        _sha256(F.sort_array(F.col("item_ids").cast("array<string>")), ",").alias(
            "items_sha256"
        ),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def chat_format_report(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format numbered turns as conversations, parse them back, and report sizes and checksums."""
    parsed = format_conversations(turns_to_messages(turns), template).select(
        "conv_id",
        template.read_turns(F.col("formatted")).alias("turns"),
        template.read_trained_text(F.col("formatted"), F.col("loss_spans")).alias(
            "trained"
        ),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        _sha256(lines, "").alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as a single training text with its loss mask."""
    return format_conversations(
        turns_to_messages(read_table(spark, data_dir, "conversations"))
    )


def url_verdict_report(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Classify pages with ``URL_RULES``, falling back to a model trained on labelled URLs."""
    classified = classify_urls(
        pages.select("page_id", "url"), URL_RULES, UrlModel.fit(labels)
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_chance"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL, using a model trained on ``url_labels`` when no rule matches."""
    pages, labels = (
        read_table(spark, data_dir, name) for name in ("pages", "url_labels")
    )
    return url_verdict_report(pages, labels)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose 5-word shingle sets have a Jaccard similarity of at least 0.75."""
    return find_near_duplicates(read_repartitioned_input(spark, data_dir, "documents"))


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set, which is excluded from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def fit_quality_classifier(docs: DataFrame, labels: DataFrame) -> QualityClassifier:
    """Fit the quality classifier on the labels outside the holdout set."""
    return QualityClassifier.fit(docs, labels.where(~is_held_out()))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a neural network trained on the labelled documents."""
    training_inputs = (
        read_input(spark, data_dir, name) for name in ("documents", "labels")
    )
    score = fit_quality_classifier(*training_inputs).score().alias("score")
    docs = read_repartitioned_input(spark, data_dir, "documents")
    scored = docs.select("doc_id", is_held_out().alias("held_out"), score)
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def token_file_report(
    docs: DataFrame, folder: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files to a new folder (in scratch space by default) and checksum the contents."""
    folder = folder or create_scratch_folder(docs.sparkSession, "tokens").path
    write_token_files(
        docs, folder, _resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir), END_ID
    )
    return read_token_files(docs.sparkSession, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"), "n_bytes"
    )


def token_id_files(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the token ids of all documents to compressed files and summarize their contents."""
    return token_file_report(
        read_input(spark, data_dir, "documents"), folder, tokenizer_dir
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word sequences and checksum each document's remaining words."""
    cleaned = remove_repeated_passages(
        read_repartitioned_input(spark, data_dir, "documents")
    )
    return cleaned.select("doc_id", "n_removed", words("text").alias("kept")).select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        _sha256(F.col("kept"), " ").alias("kept_sha256"),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's quality metrics against others of the same language and source."""
    return QualityRules().judge(read_repartitioned_input(spark, data_dir, "documents"))


def build_weighted_mixture(docs: DataFrame) -> Mixture:
    """Build a mixture of the documents' sources, weighted by ``SOURCE_WEIGHTS``."""
    weights = dict(zip(list_sources(docs), cycle(SOURCE_WEIGHTS)))
    return Mixture(docs, weights, MIXED_SHARE, MAX_EPOCHS)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources into blocks by weight and report how many words each document contributes."""
    return build_weighted_mixture(
        read_repartitioned_input(spark, data_dir, "documents")
    ).usage()
