"""Quality rules with adaptive thresholds per language and source, using only built-in functions.

A single scan computes the counts for every text. Mergeable quantile sketches then estimate the
quartiles of each signal per group, and documents that are outliers within their group are dropped.
A fixed cutoff would drop entire languages with long words or sources with many symbols; a fixed
quantile would drop a fraction of even a clean source.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import column
from millrace.llm.documents import NumberedDocuments
from millrace.llm.steps import store
from millrace.llm.words import WHITE_SPACE, bind, coalesce_text, words
from millrace.operators.joins import lookup_join

SYMBOLS = "[#*$%&|<>]"
REPEAT_WORDS = 3
SKETCH_ACCURACY = 2000
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class QualitySignal(NamedTuple):
    """A quality metric defined as the ratio of two text counts.

    ``least_spread`` is a floor on the interquartile range (IQR), needed for example when most
    documents contain no symbols. Only a ``two_sided`` signal has a lower bound.
    """

    name: str
    amount: str
    per: str
    least_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        """Return the ratio, or null for a text with no words."""
        return F.try_divide(self.amount, self.per)


QUALITY_SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", 0.4, two_sided=True),
    QualitySignal("symbols", "n_symbols", "word_chars", 0.01),
    QualitySignal("capitals", "n_capitals", "word_chars", 0.05),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", 0.1),
    QualitySignal("repeated_words", "n_repeat_words", "n_words", 0.1),
)


def _count_repeated_words(text_words: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting by hash makes duplicates adjacent."""
    offsets = range(REPEAT_WORDS)
    starts = F.sequence(F.lit(0), F.size(text_words) - REPEAT_WORDS)
    hashes = F.transform(
        starts, lambda i: F.xxhash64(*(text_words[i + j] for j in offsets))
    )

    def count_covered(ngrams: Column) -> Column:
        def get_word_positions(i: Column) -> Column:
            pair = ngrams[i - 1]["start"], ngrams[i]["start"]
            return F.array(*(start + j for start in pair for j in offsets))

        indices = F.sequence(F.lit(1), F.size(ngrams) - 1)
        duplicates = F.filter(
            indices, lambda i: ngrams[i]["hash"] == ngrams[i - 1]["hash"]
        )
        return F.size(
            F.array_distinct(F.flatten(F.transform(duplicates, get_word_positions)))
        )

    windows = F.sort_array(F.arrays_zip(hashes.alias("hash"), starts.alias("start")))
    return F.when(
        F.size(text_words) > REPEAT_WORDS, bind(windows, count_covered)
    ).otherwise(0)


def _compute_text_counts(texts: DataFrame) -> DataFrame:
    """Replace the ``text`` column with its word, character and line counts."""
    text = coalesce_text("text")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
    }
    tokenized = texts.withColumns({"words": words(text), "lines": lines})
    counted = tokenized.withColumns(
        {name: value.cast("bigint") for name, value in counts.items()}
    )
    return counted.drop("text", "words", "lines")


@dataclass(frozen=True)
class QualityRules:
    """Global base rules plus outlier thresholds computed per combination of ``groups``.

    A text fails the base rules if it has fewer than ``min_words`` words, as null and empty texts
    do, or if over ``max_repeat_percent`` of its words are in repeated 3-grams. A signal's bounds
    lie ``spreads`` times the IQR outside its quartiles, and values on a bound pass. A group with
    fewer than ``min_group`` texts falls back to its parent group (without the last grouping
    column), and ultimately to the whole corpus.

    Null is a valid group value. Every row is counted and evaluated regardless of its id, including
    duplicates. Other columns are ignored, and empty input produces empty output.
    """

    groups: Sequence[str] = ("lang", "source")
    signals: Sequence[QualitySignal] = QUALITY_SIGNALS
    spreads: float = 3.0
    min_group: int = 50
    min_words: int = 50
    max_repeat_percent: int = 50

    def judge(self, docs: DataFrame) -> DataFrame:
        """Evaluate the quality rules for every row.

        Returns ``doc_id``, the ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``outliers``, which
        lists the names of the signals that are out of bounds.
        """
        results = self._judged(docs.select("doc_id", self._group(), "text"))
        return results.select(
            "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "outliers"
        )

    def keep_good(self, docs: DataFrame) -> DataFrame:
        """Return the rows that ``judge`` marks as ``kept``, unchanged."""
        numbered = NumberedDocuments(docs, ["text", *self.groups])
        rejected = self._judged(numbered.select(self._group(), "text")).where(
            ~F.col("kept")
        )
        return numbered.without(store(rejected.select("number").distinct(), "rejected"))

    def _group(self) -> Column:
        values = F.array(*(column(name).cast("string") for name in self.groups))
        return values.cast("array<string>").alias("group")

    def _judged(self, texts: DataFrame) -> DataFrame:
        counts = store(_compute_text_counts(texts), "text_counts")
        joined = lookup_join(
            counts, store(self._quartiles(counts), "quartiles"), ["group"]
        )
        outliers = (
            F.when(self._is_outlier(signal), signal.name) for signal in self.signals
        )
        is_repetitive = 100 * F.col("n_repeat_words") > self.max_repeat_percent * F.col(
            "n_words"
        )
        flagged = joined.withColumns(
            {
                "base_failed": (F.col("n_words") < self.min_words) | is_repetitive,
                "outliers": F.array_compact(F.array(*outliers)),
            }
        )
        return flagged.withColumn(
            "kept", ~F.col("base_failed") & (F.size("outliers") == 0)
        )

    def _quartiles(self, counts: DataFrame) -> DataFrame:
        """Return each group's quartiles from the most specific rollup level with enough texts."""
        prefixes = (
            F.slice("group", 1, length) for length in range(len(self.groups) + 1)
        )
        scope = F.explode(F.array(*prefixes)).alias("scope")
        quartiles = (
            F.percentile_approx(signal.value(), [0.25, 0.75], SKETCH_ACCURACY).alias(
                signal.name
            )
            for signal in self.signals
        )
        by_scope = counts.where("n_words > 0").select("*", scope).groupBy("scope")
        stats = by_scope.agg(
            F.count("*").alias("texts"), F.struct(*quartiles).alias("quartiles")
        )
        stats = store(stats, "sketches")
        groups = (
            stats.where(F.size("scope") == len(self.groups))
            .select("scope")
            .toDF("group")
        )
        eligible = stats.where(
            (F.col("texts") >= self.min_group) | (F.size("scope") == 0)
        )
        candidates = lookup_join(
            groups.select("group", scope), eligible, ["scope"], "inner"
        )
        most_specific = F.max_by("quartiles", F.size("scope")).alias("quartiles")
        return candidates.groupBy("group").agg(most_specific)

    def _is_outlier(self, signal: QualitySignal) -> Column:
        q1, q3 = (F.col("quartiles")[signal.name][i] for i in (0, 1))
        margin = self.spreads * F.greatest(q3 - q1, F.lit(signal.least_spread))
        is_high = signal.value() > q3 + margin
        is_low = signal.value() < q1 - margin
        return is_high | is_low if signal.two_sided else is_high
