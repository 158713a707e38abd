"""Text vectorization: feature hashing of whole values and TF-IDF over unigrams and bigrams."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.columns import column
from millrace.functions.text import append_bigrams, words
from millrace.preparation.stages import Stage
from millrace.preparation.vectors import make_entry, from_ml_vector, empty_entries
from millrace.sources.tables import create_local_df

DEFAULT_WIDTH = 1024
VOCABULARY_SCHEMA = (
    "term string, term_index int, occurrences bigint, text_count bigint, idf double"
)


@dataclass(frozen=True, eq=False)
class ValueHasher(Stage):
    """Hashes each string to a vector with a single 1 or -1, treating null as an empty string.

    Signed hashing makes collisions cancel out on average instead of accumulating.
    """

    columns: Sequence[str]
    width: int = DEFAULT_WIDTH

    def transform(self, df: DataFrame) -> DataFrame:
        hashed_df = df.withColumns(
            {
                name: F.xxhash64(F.coalesce(column(name), F.lit("")))
                for name in self.columns
            }
        )
        return hashed_df.withColumns(
            {
                name: F.array(
                    make_entry(
                        F.pmod(column(name), F.lit(self.width)),
                        F.when(column(name) < 0, -1).otherwise(1),
                    )
                )
                for name in self.columns
            }
        )


def _with_terms(df: DataFrame, text: str) -> DataFrame:
    # Use two projections to tokenize only once: append_bigrams references the tokens three times.
    return df.withColumn("_terms", words(text)).withColumn(
        "_terms", append_bigrams("_terms")
    )


@dataclass(frozen=True, eq=False)
class TfIdf(Stage):
    """Converts a text column to L2-normalized TF-IDF vectors.

    Terms are word unigrams and bigrams, indexed in code point order.
    """

    column: str
    terms: Sequence[str]
    occurrences: Sequence[int]
    text_counts: Sequence[int]
    training_rows: int

    @classmethod
    def fit(cls, train_df: DataFrame, text: str, width: int = DEFAULT_WIDTH) -> "TfIdf":
        """Fit a vocabulary of the ``width`` most frequent terms, breaking ties lexicographically.

        Each document's distinct terms are prepended to its full term list, so one aggregation by
        term yields both total counts and document frequencies without a shuffle by document.
        """
        tokenized_df = _with_terms(train_df, text).select(
            "_terms", F.array_distinct("_terms").alias("distinct_terms")
        )
        terms_df = tokenized_df.select(
            F.size("distinct_terms").alias("distinct_count"),
            F.posexplode(F.concat("distinct_terms", "_terms")).alias(
                "position", "term"
            ),
        )
        is_distinct = F.col("position") < F.col("distinct_count")
        term_counts_df = terms_df.groupBy("term").agg(
            F.count_if(~is_distinct).alias("occurrences"),
            F.count_if(is_distinct).alias("texts"),
        )
        top_terms = sorted(
            term_counts_df.orderBy(F.desc("occurrences"), "term").take(width)
        )
        return cls(
            text,
            [row.term for row in top_terms],
            [row.occurrences for row in top_terms],
            [row.texts for row in top_terms],
            train_df.count(),
        )

    @property
    def idf(self) -> list[float]:
        """The smoothed inverse document frequency of each term."""
        return [
            math.log((1 + self.training_rows) / (1 + count)) + 1
            for count in self.text_counts
        ]

    def vocabulary(self, spark: SparkSession) -> DataFrame:
        """Return each term with its index, total count, document frequency and IDF."""
        indices = range(len(self.terms))
        rows = zip(self.terms, indices, self.occurrences, self.text_counts, self.idf)
        return create_local_df(spark, rows, VOCABULARY_SCHEMA)

    def transform(self, df: DataFrame) -> DataFrame:
        if not self.terms:
            return df.withColumn(self.column, empty_entries())
        vectors_df = self._vectorizer.transform(_with_terms(df, self.column))
        return vectors_df.withColumn(self.column, from_ml_vector(F.col("_unit"))).drop(
            "_terms", "_counts", "_weights", "_unit"
        )

    @cached_property
    def _vectorizer(self) -> PipelineModel:
        idf = Vectors.dense(self.idf)
        return PipelineModel(
            [
                CountVectorizerModel.from_vocabulary(
                    list(self.terms), "_terms", "_counts"
                ),
                ElementwiseProduct(
                    scalingVec=idf, inputCol="_counts", outputCol="_weights"
                ),
                Normalizer(inputCol="_weights", outputCol="_unit"),
            ]
        )
