"""Allow or block URLs using rules, falling back to a trained classifier when no rule matches.

The model is a logistic regression on hashed character n-grams of the host and path. Its size is
fixed by the number of hash buckets (``slots``), and scoring a DataFrame requires no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.documents import unique_column_name
from millrace.llm.words import coalesce_text
from millrace.operators.sampling import bottom_k_sample
from millrace.persistence import Saved
from millrace.plans.scopes import cached

ALLOW, BLOCK = "allow", "block"
GRAM_LENGTHS = (3, 4, 5)
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """An allow or block rule matching a ``path`` prefix on a host and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def with_host_and_path(df: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``host`` (ASCII-lowercased) and ``path``. Both are empty if the URL has no ``://``."""
    host, path = (
        F.regexp_extract(coalesce_text(url_col), _HOST_AND_PATH, idx) for idx in (1, 2)
    )
    return df.withColumns(
        {"host": F.translate(host, ascii_uppercase, ascii_lowercase), "path": path}
    )


def apply_rules(
    df: DataFrame, rules: Sequence[UrlRule], url_col: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, and the longest matching ``rule`` with its ``verdict``.

    Block rules win ties on length. ``rule`` and ``verdict`` are null if no rule matches.
    """
    if invalid_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(f"a verdict is allow or block, not {sorted(invalid_verdicts)}")
    dotted_host = F.concat(F.lit("."), "host")
    rule_matches = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.array(F.lit(rule.name), F.lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: (len(rule.name), rule), reverse=True)
    ]
    match = F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))
    return with_host_and_path(df, url_col).withColumns(
        {"rule": match[0], "verdict": match[1]}
    )


def _grams(col_name: str) -> Column:
    """Extract character n-grams with boundary markers, each prefixed with the column name."""
    padded = F.concat(F.lit("^"), col_name, F.lit("$"))
    ngrams = (
        F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{n}}}))"), 1)
        for n in GRAM_LENGTHS
    )
    return F.transform(
        F.concat(*ngrams), lambda ngram: F.concat(F.lit(col_name), ngram)
    )


def _with_features(df: DataFrame, slots: int, output_col: str) -> DataFrame:
    ngrams_col = unique_column_name(df, "_grams")
    hasher = HashingTF(
        numFeatures=slots, binary=True, inputCol=ngrams_col, outputCol=output_col
    )
    ngrams_df = df.withColumn(ngrams_col, F.concat(_grams("host"), _grams("path")))
    return hasher.transform(ngrams_df).drop(ngrams_col)


@dataclass(frozen=True, eq=False)
class UrlModel(Saved):
    """A classifier that predicts the probability that a URL should be blocked.

    If the training data has a single class or is empty, ``regression`` is None and the model
    predicts a ``constant``: that class, or allow for empty data.
    """

    slots: int
    regression: LogisticRegressionModel | None
    constant: float = 0.0

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        url_col: str = "url",
        max_examples: int = 20_000,
        slots: int = 2**16,
        penalty: float = 1e-3,
        seed: int = 0,
    ) -> "UrlModel":
        """Train on at most ``max_examples`` distinct URLs labelled with a ``verdict``.

        Rows whose verdict is neither allow nor block are ignored.
        """
        valid = with_host_and_path(labelled_df, url_col).where(
            F.col("verdict").isin(ALLOW, BLOCK)
        )
        is_blocked = (F.col("verdict") == BLOCK).cast("double").alias("label")
        distinct_df = valid.select("host", "path", is_blocked).distinct()
        sample = bottom_k_sample(distinct_df, distinct_df.columns, max_examples, seed)
        # Use one partition: the solver runs a job per iteration, and the training set is small.
        with cached(_with_features(sample.coalesce(1), slots, "features")) as train_df:
            min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
            if min_label == max_label:
                return cls(slots, None, max_label or 0.0)
            estimator = LogisticRegression(regParam=penalty, tol=1e-4)
            return cls(slots, estimator.fit(train_df))

    def score(self, df: DataFrame) -> DataFrame:
        """Add the block probability as ``block_chance``. Requires ``host`` and ``path`` columns."""
        if self.regression is None:
            return df.withColumn("block_chance", F.lit(self.constant))
        features_col = unique_column_name(df, "_features")
        prob_col = unique_column_name(df, "_chances")
        regression = (
            self.regression.copy()
            .setFeaturesCol(features_col)
            .setProbabilityCol(prob_col)
        )
        regression.setRawPredictionCol("").setPredictionCol("")
        scored = regression.transform(_with_features(df, self.slots, features_col))
        block_prob = vector_to_array(F.col(prob_col))[1]
        return scored.withColumn("block_chance", block_prob).drop(
            features_col, prob_col
        )


def classify_urls(
    df: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel,
    url_col: str = "url",
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_chance`` to every row.

    The longest matching rule sets the verdict. If none matches, the URL is blocked when its model
    score is at least ``threshold``. Null or malformed URLs are scored with an empty host and path.
    URLs are classified independently and never truncated, so duplicates get the same verdict and
    empty input gives empty output. Existing columns with these five names are overwritten.
    """
    model_verdict = F.when(F.col("block_chance") >= threshold, BLOCK).otherwise(ALLOW)
    scored = model.score(apply_rules(df, rules, url_col))
    return scored.withColumn("verdict", F.coalesce("verdict", model_verdict))
