"""Gradient-boosted trees for tables too large to cache as one object per row.

The losses, split criterion and leaf values match Spark ML's. Each row is cached as one byte per
feature plus its residual state. For each tree level, Spark aggregates histograms for the smaller
child of every split; the larger child's are derived by subtraction from the parent's. All rows are
used, with no subsampling.
"""

import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import TYPE_CHECKING, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from millrace.learning.boosting.binning import BINS, QuantileBins
from millrace.learning.boosting.model import BoostedTrees, Trees
from millrace.learning.boosting.settings import to_probability
from millrace.learning.passes import CachedBlocks, get_pass_task_count
from millrace.preparation.stages import Stage

if TYPE_CHECKING:
    from millrace.learning.ensembles import EnsembleSettings

# Each row's node ID must fit in one byte.
MAX_DEPTH = 7
# Sized so that a block fits in the CPU cache and a record is a few megabytes.
BATCHES_PER_BLOCK, BLOCKS_PER_RECORD = 6, 8
MIN_BINNING_SAMPLES = 10_000
# Gains above this fraction of the best are ties, so rounding error does not decide the split.
GAIN_TIE_FACTOR = 1 - 1e-10
# A difference below this fraction of its operands has lost too much precision to cancellation.
MIN_REMAINDER = 1e-3


@dataclass(frozen=True, eq=False)
class AdditiveTreeEnsemble(Stage):
    """Adds the ``probability`` of label 1 for classification, or a ``prediction`` otherwise."""

    bins: QuantileBins
    trees: BoostedTrees
    classifies: bool

    def transform(self, rows: DataFrame) -> DataFrame:
        margin = self.trees.margin(self.bins.cells())
        if self.classifies:
            return rows.withColumn("probability", 1 / (1 + F.exp(-2 * margin)))
        return rows.withColumn("prediction", margin)


class _Block(NamedTuple):
    """A block of training rows, with ``bins`` indexed by feature and then by row.

    The first tree is fit to the labels, and later trees to the negative gradient of the loss.
    Classification computes the gradient from ``margins``. Regression needs no margins and stores
    the negative gradient in ``labels``.
    """

    bins: np.ndarray
    labels: np.ndarray
    margins: np.ndarray | None = None

    def nodes(self, tree: Trees) -> np.ndarray:
        node = np.zeros(len(self.labels), np.uint8)
        for parent in np.flatnonzero(tree.child).tolist():
            is_below = (self.bins[tree.feature[parent]] < tree.low[parent]).view(
                np.uint8
            )
            node += (node == parent).view(np.uint8) * (
                is_below + int(tree.child[parent] - parent)
            )
        return node

    def plus(
        self, tree: Trees, values: np.ndarray, is_first: bool, classifies: bool
    ) -> "_Block":
        updates = values.take(self.nodes(tree))
        if classifies:
            return self._replace(
                margins=updates if is_first else self.margins + updates
            )
        return self._replace(
            labels=(2 * self.labels if is_first else self.labels) - 2 * updates
        )

    def targets(self) -> np.ndarray:
        if self.margins is None:
            return self.labels
        return 4 * self.labels * to_probability(-2 * self.labels * self.margins)

    def where(self, mask: np.ndarray) -> "_Block":
        rows = np.flatnonzero(mask)
        return _Block(
            *(array.take(rows, axis=-1) for array in self if array is not None)
        )

    def histogram(self, width: int) -> np.ndarray:
        """Return the target sum (real part) and row count (imaginary part) per feature and bin."""
        sums = np.zeros((len(self.bins), width), complex)
        row_stats = self.targets() + 1j
        for feature_sums, bins in zip(sums, self.bins):
            np.add.at(feature_sums, bins.astype(np.intp), row_stats)
        return sums

    def histograms(self, tree: Trees, leaves: Sequence[int], width: int) -> np.ndarray:
        node = self.nodes(tree)
        leaf_blocks = (self.where(node == leaf) if leaf else self for leaf in leaves)
        return np.array([block.histogram(width) for block in leaf_blocks])


class _Histogram(NamedTuple):
    """A node's ``sums`` over all blocks. ``scale`` is the largest magnitude used to derive them."""

    sums: np.ndarray
    scale: float

    def without(self, other: "_Histogram") -> "_Histogram":
        difference = self.sums - other.sums
        return _Histogram(
            np.where(difference.imag, difference, 0), max(self.scale, other.scale)
        )

    def is_precise(self) -> bool:
        return np.abs(self.sums.real).max() >= MIN_REMAINDER * self.scale


def _compute_bin_edges(
    values: np.ndarray, counts: np.ndarray, num_bins: int
) -> list[float]:
    """Return midpoints between values that split the rows into roughly equal-frequency bins."""
    distinct, inverse = np.unique(values, return_inverse=True)
    midpoints = (distinct[:-1] / 2 + distinct[1:] / 2).tolist()
    if len(distinct) <= num_bins:
        return midpoints
    cumulative_counts = np.bincount(inverse, counts).cumsum().tolist()
    cuts = []
    target_count = stride = cumulative_counts[-1] / num_bins
    for midpoint, count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        if abs(count - target_count) < abs(next_count - target_count):
            cuts.append(midpoint)
            target_count += stride
    return cuts


def _find_split_candidates(
    examples: DataFrame, settings: "EnsembleSettings"
) -> list[list[float]]:
    """Compute each feature's bin edges from a sample of distinct examples, sized as in Spark ML."""
    row_hash = F.xxhash64("inputs", "label", F.lit(settings.seed))
    num_distinct = examples.agg(F.approx_count_distinct(row_hash)).first()[0]
    sample_df = examples.where(
        F.pmod(row_hash, F.lit(num_distinct))
        < max(settings.bins**2, MIN_BINNING_SAMPLES)
    )
    inputs, counts = sample_df.groupBy("inputs").count().toArrow().columns
    values = inputs.combine_chunks().flatten().to_numpy().reshape(len(inputs), -1)
    return [
        _compute_bin_edges(feature, counts.to_numpy(), settings.bins)
        for feature in values.T
    ]


def _pack(
    batches: Iterator[pa.RecordBatch], cuts: list[list[float]]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        values = batch["inputs"].flatten().to_numpy().reshape(len(batch), -1)
        bins = np.array(
            [np.searchsorted(*pair) + 1 for pair in zip(cuts, values.T)], np.uint8
        )
        yield pa.record_batch(
            {"rows": [pickle.dumps((bins, batch["label"].to_numpy()))]}
        )


def _deserialize_blocks(rows: Iterator[Row]) -> Iterator[_Block]:
    for batches in batched((pickle.loads(row[0]) for row in rows), BATCHES_PER_BLOCK):
        yield _Block(*map(np.hstack, zip(*batches)))


def _find_best_split(
    sums: np.ndarray, min_rows: int
) -> tuple[int, complex, complex] | None:
    """Find the split with the largest variance reduction, or None if no valid split has any gain.

    Returns the flat index of the first bin above the threshold, then the sums above and below it.
    """
    below = sums.cumsum(axis=1)[:, :-1]
    above = sums[:, ::-1].cumsum(axis=1)[:, -2::-1]
    feature, last_bin = valid_splits = np.nonzero(
        np.minimum(below.imag, above.imag) >= min_rows
    )
    below = below[valid_splits]
    above = above[valid_splits]
    gain = (
        below.imag
        * above.imag
        * (below.real / below.imag - above.real / above.imag) ** 2
    )
    if not gain.any():
        return None
    best = np.argmax(gain >= GAIN_TIE_FACTOR * gain.max())
    return feature[best] * BINS + last_bin[best] + 1, above[best], below[best]


def _grow_tree(
    blocks: CachedBlocks,
    num_features: int,
    settings: "EnsembleSettings",
    classifies: bool,
) -> tuple[Trees, np.ndarray]:
    """Grow a tree with one pass per level, and return it with each node's mean target."""
    child, low = np.zeros((2, 2 ** (settings.max_depth + 1)), np.int64)
    totals, width = [0j], settings.bins + 1

    def build_tree() -> Trees:
        return Trees.single(
            child[: len(totals)], low[: len(totals)], low[: len(totals)] | BINS - 1
        )

    def aggregate_histograms(leaves: list[int]) -> dict[int, _Histogram]:
        if not leaves:
            return {}
        histogram_fn = partial(
            _Block.histograms, tree=build_tree(), leaves=leaves, width=width
        )
        hists = blocks.total(histogram_fn, 16 * num_features * len(leaves) * width)
        blocks.accept()
        return {
            leaf: _Histogram(hist, np.abs(hist.real).max())
            for leaf, hist in zip(leaves, hists)
        }

    def compute_child_histograms(
        parents: dict[int, _Histogram],
    ) -> dict[int, _Histogram]:
        pairs = {
            node: range(child[node], child[node] + 2) for node in parents if child[node]
        }
        children = {
            node: sorted(pair, key=lambda i: totals[i].imag)
            for node, pair in pairs.items()
        }
        hists = aggregate_histograms([smaller for smaller, _ in children.values()])
        for node, (smaller, larger) in children.items():
            hists[larger] = parents[node].without(hists[smaller])
        return hists | aggregate_histograms(
            [node for node, hist in hists.items() if not hist.is_precise()]
        )

    level_hists = aggregate_histograms([0])
    for depth in range(settings.max_depth):
        level_hists = compute_child_histograms(level_hists) if depth else level_hists
        for node, (sums, _) in sorted(level_hists.items()):
            totals[node] = sums[0].sum()
            if split := _find_best_split(sums, settings.min_leaf_rows):
                child[node], low[node] = len(totals), split[0]
                totals += split[1:]
    return build_tree(), np.real(totals) / np.imag(totals)


def fit_additive_trees(
    examples: DataFrame,
    row_count: int,
    inputs: Sequence[str],
    settings: "EnsembleSettings",
    classifies: bool,
) -> AdditiveTreeEnsemble:
    """Fit the ensemble on all examples. Each needs an array of finite ``inputs`` and a ``label``."""
    spark = examples.sparkSession
    cuts = _find_split_candidates(examples, settings)
    if classifies:
        examples = examples.withColumn(
            "label", (2 * F.col("label") - 1).cast("tinyint")
        )
    packed_df = examples.mapInArrow(partial(_pack, cuts=cuts), "rows binary")
    partitioned_df = packed_df.repartition(get_pass_task_count(spark, row_count))
    fitted_trees = []
    values = []
    with CachedBlocks(
        spark, partitioned_df.rdd.mapPartitions(_deserialize_blocks), BLOCKS_PER_RECORD
    ) as blocks:
        for _ in range(settings.n_estimators):
            tree, means = _grow_tree(blocks, len(inputs), settings, classifies)
            values.append(means * (settings.learning_rate if fitted_trees else 1))
            update_fn = partial(
                _Block.plus, tree=tree, values=values[-1], classifies=classifies
            )
            blocks.propose(partial(update_fn, is_first=not fitted_trees))
            fitted_trees.append(tree)
    trees = BoostedTrees(0.0, Trees.join(fitted_trees), np.concatenate(values))
    return AdditiveTreeEnsemble(
        QuantileBins(dict(zip(inputs, cuts))), trees, classifies
    )
