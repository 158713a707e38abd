"""L1 logistic regression for a high-cardinality one-hot column whose gradient is too big to collect.

Rows are partitioned by that column, so each of its coefficients is used by one block and stays
local to it. As in Spark ML, the optimizer is OWL-QN (Andrew and Gao, "Scalable Training of
L1-Regularized Log-Linear Models", 2007). All coefficients are updated jointly, with the search
direction computed from dot products aggregated by Spark (Chen, Wang and Zhou, "Large-scale L-BFGS
using MapReduce", 2014).
"""

import math
import pickle
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.learning.layers import log_softmax
from millrace.learning.passes import CachedBlocks, get_pass_task_count
from millrace.preparation.vectors import FeatureAssembler, read_entries

BLOCK_ROWS = 100_000
LBFGS_HISTORY_SIZE = 10
CONVERGENCE_WINDOW = 20
MAX_BACKTRACKING_STEPS = 30
ARMIJO_COEFFICIENT = 1e-4
NUM_BASIS_VECTORS = 2 * LBFGS_HISTORY_SIZE + 1


class _Part(NamedTuple):
    """A coefficient shard. ``history`` holds recent (step, gradient delta) pairs, newest first."""

    values: np.ndarray
    gradient: np.ndarray
    history: np.ndarray
    penalty: np.ndarray | float

    @classmethod
    def start(cls, values: np.ndarray, penalty: np.ndarray | float) -> "_Part":
        history = np.zeros((NUM_BASIS_VECTORS - 1, len(values)), np.float32)
        return cls(values, np.zeros(len(values)), history, penalty)

    def slope(self) -> np.ndarray:
        """Return the L1 pseudo-gradient, which soft-thresholds the gradient at zero coefficients."""
        shrinkage = -self.gradient.clip(-self.penalty, self.penalty)
        return self.gradient + np.where(
            self.values, self.penalty * np.sign(self.values), shrinkage
        )

    def stepped(self, mix: np.ndarray) -> np.ndarray:
        """Return the coefficients after a step, setting any that change sign to zero.

        The step combines the history vectors and the pseudo-gradient, weighted by ``mix``.
        """
        pseudo_gradient = self.slope()
        step = mix[:-1] @ self.history + mix[-1] * pseudo_gradient
        values = self.values + step * (step * pseudo_gradient < 0)
        return np.where(values * self.values < 0, 0.0, values)

    def arrived(
        self, values: np.ndarray, gradient: np.ndarray
    ) -> tuple["_Part", np.ndarray]:
        """Return the updated shard with its penalty, expected objective change and dot products."""
        step = values - self.values
        history = np.vstack(
            [step, gradient - self.gradient, self.history[:-2]], dtype=np.float32
        )
        updated = _Part(values, gradient, history, self.penalty)
        basis = np.vstack([history, updated.slope()])
        sums = np.sum(self.penalty * np.abs(values)), np.sum(self.slope() * step)
        return updated, np.append(sums, basis @ basis.T)


class _Block(NamedTuple):
    """A block of rows with its block-local features (``own``).

    Indicator positions index the shared features first, then the local ones.
    """

    numbers: np.ndarray
    indicators: tuple[np.ndarray, np.ndarray, np.ndarray]
    labels: np.ndarray
    own: np.ndarray
    scales: np.ndarray
    part: _Part
    report: np.ndarray | None = None

    def stepped(self, mix: np.ndarray, shared: np.ndarray, row_count: int) -> "_Block":
        """Take a step and report the shard's sums, the loss and the gradient of ``shared``."""
        (row, position, value), width = self.indicators, self.numbers.shape[1]
        values = self.part.stepped(mix)
        label_index = (self.labels, np.arange(len(self.labels)))
        weights = np.hstack([shared, values.reshape(len(shared), -1) * self.scales])
        margins = shared[:, :width] @ self.numbers.T + shared[:, -1:]
        for margin, coefficients in zip(margins, weights):
            margin += np.bincount(row, coefficients[position] * value, len(margin))
        log_probs = log_softmax(margins.T).T
        errors = np.exp(log_probs) / row_count
        errors[label_index] -= 1 / row_count

        grads = [
            np.bincount(position, error[row] * value, weights.shape[1])
            for error in errors
        ]
        shared_grad, local_grad = np.hsplit(np.array(grads, float), [shared.shape[1]])
        shared_grad[:, :width], shared_grad[:, -1] = errors @ self.numbers, errors.sum(
            axis=1
        )
        part, report = self.part.arrived(values, (local_grad * self.scales).ravel())
        report[0] -= log_probs[label_index].sum() / row_count
        return self._replace(part=part, report=np.append(report, shared_grad))

    def learned(self, shape: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
        """Return the nonzero local coefficients as flat indices into ``shape`` and their values."""
        weights = self.part.values.reshape(shape[0], -1) * self.scales
        class_index, feature = nonzero = np.nonzero(weights)
        flat_indices = class_index * shape[1] + self.own[feature]
        return (
            flat_indices.astype(np.min_scalar_type(math.prod(shape))),
            weights[nonzero],
        )


def _compute_inverse_stddev(
    count: np.ndarray, mean: np.ndarray, variance: np.ndarray, row_count: int
) -> np.ndarray:
    """Return 1 / sample stddev of each sparse feature from its stored-entry stats; 0 if constant."""
    stddev = np.sqrt(
        count * (variance + (1 - count / row_count) * mean**2) / (row_count - 1)
    )
    return np.divide(1, stddev, out=np.zeros(len(count)), where=stddev > 0)


def _pack(
    batches: Iterator[pa.RecordBatch],
    shared: np.ndarray,
    width: int,
    sizes: Sequence[int],
    penalty: float,
) -> Iterator[pa.RecordBatch]:
    if not (nonempty_batches := [batch for batch in batches if len(batch)]):
        return
    rows = pa.concat_batches(nonempty_batches)
    row, index, value = read_entries(rows["features"])
    numeric = value[index < width].reshape(len(rows), width)
    row, index, value = (array[index >= width] for array in (row, index, value))
    is_local = ~np.isin(index, shared)
    position = shared.searchsorted(index)
    local_ids, inverse, count = np.unique(
        index[is_local], return_inverse=True, return_counts=True
    )
    position[is_local] = len(shared) + 1 + inverse
    mean = np.bincount(inverse, value[is_local]) / count
    variance = np.bincount(inverse, (value[is_local] - mean[inverse]) ** 2) / count
    scales = _compute_inverse_stddev(count, mean, variance, sum(sizes))
    part = _Part.start(np.zeros(len(sizes) * len(local_ids)), penalty)
    block = _Block(
        numeric,
        (row, position, value),
        rows["label"].to_numpy(),
        local_ids,
        scales,
        part,
    )
    yield pa.record_batch({"block": [cloudpickle.dumps(block)]})


def _compute_lbfgs_direction(gram: np.ndarray, steps_taken: int) -> np.ndarray:
    """Return the L-BFGS direction as weights on the basis vectors, given their Gram matrix."""
    history_indices = range(0, 2 * min(steps_taken, LBFGS_HISTORY_SIZE), 2)
    steps = [step for step in history_indices if gram[step, step + 1] > 0]
    direction = -np.eye(NUM_BASIS_VECTORS)[-1]
    alphas = {}
    if not steps:
        return direction / (2 * math.sqrt(gram[-1, -1]))
    for step in steps:
        alphas[step] = direction @ gram[step] / gram[step, step + 1]
        direction[step + 1] -= alphas[step]
    direction *= gram[steps[0], steps[0] + 1] / gram[steps[0] + 1, steps[0] + 1]
    for step in reversed(steps):
        direction[step] += (
            alphas[step] - direction @ gram[step + 1] / gram[step, step + 1]
        )
    return direction


class _OptimizerState(NamedTuple):
    """The shared coefficients after a step, with statistics aggregated over all coefficients."""

    shared: _Part
    objective: float
    expected_change: float
    products: np.ndarray


class _LbfgsOptimizer(NamedTuple):
    """Optimizes all coefficients jointly. Shared coefficients apply to standardized features."""

    blocks: CachedBlocks
    means: np.ndarray
    scales: np.ndarray
    row_count: int

    def unscaled(self, values: np.ndarray) -> np.ndarray:
        coefficients = values.reshape(-1, len(self.scales) + 1)
        weights = coefficients[:, :-1] * self.scales
        return np.column_stack([weights, coefficients[:, -1] - weights @ self.means])

    def attempt(self, shared: _Part, mix: np.ndarray) -> _OptimizerState:
        values = shared.stepped(mix)
        weights = self.unscaled(values)
        row_count = self.row_count
        num_sums = 2 + NUM_BASIS_VECTORS**2
        self.blocks.propose(
            partial(_Block.stepped, mix=mix, shared=weights, row_count=row_count)
        )
        report = self.blocks.total(
            lambda block: block.report, 8 * num_sums + weights.nbytes
        )
        gradient = report[num_sums:].reshape(weights.shape)
        gradient[:, :-1] = (
            gradient[:, :-1] - gradient[:, -1:] * self.means
        ) * self.scales
        shared, sums = shared.arrived(values, gradient.ravel())
        sums += report[:num_sums]
        return _OptimizerState(
            shared, *sums[:2], sums[2:].reshape(NUM_BASIS_VECTORS, NUM_BASIS_VECTORS)
        )

    def descend(
        self, state: _OptimizerState, steps_taken: int
    ) -> _OptimizerState | None:
        """Run a backtracking line search. Return None if even steepest descent cannot improve."""
        if not state.products[-1, -1]:
            return None
        direction = _compute_lbfgs_direction(state.products, steps_taken)
        for halvings in range(MAX_BACKTRACKING_STEPS):
            trial = self.attempt(state.shared, direction / 2**halvings)
            if (
                trial.objective
                <= state.objective + ARMIJO_COEFFICIENT * trial.expected_change
            ):
                self.blocks.accept()
                return trial
        return self.descend(state, 0) if steps_taken else None

    def minimize(
        self, shared: _Part, tolerance: float, max_iterations: int
    ) -> np.ndarray:
        state = self.attempt(shared, np.zeros(NUM_BASIS_VECTORS))
        self.blocks.accept()
        if not math.isfinite(state.objective):
            raise ValueError("the features must be finite numbers")
        objectives = [state.objective]
        while next_state := self.descend(state, len(objectives) - 1):
            if len(objectives) >= max_iterations:
                raise RuntimeError(
                    f"the regression did not converge in {max_iterations} steps"
                )
            state = next_state
            objectives.append(state.objective)
            if len(objectives) > CONVERGENCE_WINDOW:
                if (
                    objectives[-CONVERGENCE_WINDOW] - objectives[-1]
                    <= tolerance * objectives[0]
                ):
                    break
        return self.unscaled(state.shared.values)


def fit_wide(
    training: DataFrame,
    assemble: FeatureAssembler,
    sizes: Sequence[int],
    penalty: float,
    tolerance: float,
    max_iterations: int,
) -> np.ndarray:
    """Fit per-class coefficients and intercepts from assembled ``features`` and a class ``label``.

    Each pass collects the gradient of only the shared features: numeric columns, lower-cardinality
    one-hot columns, and the few categories of the widest column frequent enough to skew a block.
    """
    spark = training.sparkSession
    row_count = sum(sizes)
    widths = list(assemble.widths.values())
    first = len(assemble.numbers) + sum(widths[: widths.index(max(widths))])
    last = first + max(widths) - 1
    num_tasks = get_pass_task_count(spark, row_count)
    block_count = num_tasks * math.ceil(row_count / num_tasks / BLOCK_ROWS)

    entries = training.select(F.inline("features")).groupBy("index")
    stats_df = entries.agg(
        F.count("*").alias("rows"), F.avg("value"), F.var_pop("value")
    )
    is_local = F.col("index").between(first, last) & (
        F.col("rows") <= row_count / block_count / 8
    )
    shared, count, mean, variance = map(
        np.asarray, stats_df.where(~is_local).toArrow().sort_by("index").columns
    )
    hot_keys = shared[(first <= shared) & (shared <= last)].tolist()
    category = F.get(
        F.filter(F.col("features.index"), lambda index: index.between(first, last)), 0
    )
    partition_key = F.when(~category.isin(hot_keys), category).otherwise(
        F.xxhash64("features")
    )
    pack = partial(
        _pack, shared=shared, width=len(assemble.numbers), sizes=sizes, penalty=penalty
    )
    packed_df = training.repartition(block_count, partition_key).mapInArrow(
        pack, "block binary"
    )

    init_weights, penalties = np.zeros((2, len(sizes), len(shared) + 1))
    init_weights[:, -1], penalties[:, :-1] = (
        np.log1p(sizes) - np.log1p(sizes).mean(),
        penalty,
    )
    weights = np.zeros((len(sizes), assemble.size + 1))
    with CachedBlocks(
        spark, packed_df.coalesce(num_tasks).rdd.map(lambda row: pickle.loads(row[0]))
    ) as blocks:
        scales = _compute_inverse_stddev(count, mean, variance, row_count)
        optimizer = _LbfgsOptimizer(blocks, mean * count / row_count, scales, row_count)
        part = _Part.start(init_weights.ravel(), penalties.ravel())
        weights[:, np.append(shared, -1)] = optimizer.minimize(
            part, tolerance, max_iterations
        )
        for flat_indices, values in blocks.each(
            partial(_Block.learned, shape=weights.shape)
        ):
            weights.flat[flat_indices] = values
    return weights
