"""Document quality scoring with a byte-level convolutional network.

A single task trains the network on a bounded sample of labelled documents. The weights (about
100 KB) are then shipped to all tasks, which score the full text of every document during the scan,
without a shuffle.
"""

import io
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import ColumnOrName, column
from millrace.llm.batches import Lists, split_arrays
from millrace.llm.byte_network import Weights, probabilities, train
from millrace.llm.steps import fit_on_sample, store
from millrace.operators.sampling import bottom_k_sample
from millrace.persistence import Saved

THRESHOLD = 0.3


@dataclass(frozen=True, eq=False)
class QualityClassifier(Saved):
    """A trained quality model. Text is its only feature, so duplicate rows get the same score."""

    weights: Weights

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        max_examples: int = 4000,
        max_bytes: int = 24 * 2**20,
        steps: int = 400,
        seed: int = 0,
    ) -> "QualityClassifier":
        """Train on the documents labelled 0 or 1 in ``labels``, joined on ``doc_id``.

        Examples are sampled by a hash of their id, up to ``max_examples`` untruncated texts and
        ``max_bytes`` in total. Null ids, other label values, ids with conflicting labels and extra
        columns are ignored. With no training examples, every text scores 0.5.
        """
        labels_by_doc = labels.where(column(label).isin(0, 1)).groupBy("doc_id")
        consistent = labels_by_doc.agg(F.avg(column(label)).alias("label")).where(
            "label IN (0, 1)"
        )
        matched = store(
            consistent.join(docs.select("doc_id"), "doc_id", "left_semi"), "labels"
        )
        sampled_labels = bottom_k_sample(matched, ["doc_id"], max_examples, seed)
        examples = docs.select("doc_id", "text").join(
            F.broadcast(sampled_labels), "doc_id"
        )

        def fit_model(table: pa.Table) -> dict[str, bytes]:
            texts = Lists.of_bytes(table["text"].combine_chunks())
            buffer = io.BytesIO()
            np.savez(buffer, **train(texts, np.asarray(table["label"]), steps, seed))
            return {"weights": buffer.getvalue()}

        sample = examples.distinct().orderBy("draw", "text").limit(max_examples)
        return cls(
            dict(
                np.load(
                    io.BytesIO(fit_on_sample(sample, max_bytes, fit_model)["weights"])
                )
            )
        )

    def score(self, text: ColumnOrName = "text") -> Column:
        """Return the probability of label 1. Null is scored as empty text (one padded chunk)."""
        weights = self.weights

        @F.arrow_udf("double")
        def quality(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in split_arrays(arrays):
                yield pa.array(probabilities(weights, Lists.of_bytes(texts)))

        # Round because the last digits of a matrix product depend on the other rows in the batch.
        return F.round(quality(column(text)), 9)

    def keep_good(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows whose full text scores at least ``threshold``, with columns unchanged."""
        return docs.where(self.score() >= threshold)
