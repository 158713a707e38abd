"""Data-parallel training of small dense networks.

In each epoch, every worker starts from the same weights and takes the same number of mini-batch
steps on its own shard, and then the results are averaged (local SGD, as in Stich, "Local SGD
Converges Fast and Communicates Little", 2019). There is exactly one worker per shard, regardless
of data or cluster size. An epoch is an ordinary Spark job with one task per worker, so losing an
executor only requires a task retry.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.learning import layers
from millrace.learning.metrics import MIN_PROBABILITY
from millrace.learning.search import stalled_after
from millrace.plans.concurrency import map_concurrently
from millrace.plans.scopes import cached
from millrace.preparation.stages import Stage

UNKNOWN_CLASS_LOSS = -math.log(MIN_PROBABILITY)
# Size of each worker's shuffle buffer, in batches. Buffered rows are reshuffled every epoch.
SHUFFLED_BATCHES = 1024
MAX_CONCURRENT_TRIALS = 8


@dataclass(frozen=True)
class NetworkSettings:
    """Hyperparameters. Training stops after ``patience`` epochs without a lower training loss."""

    hidden: Sequence[int] = ()
    optimizer: str = "Adam"
    learning_rate: float = 0.001
    epochs: int = 10
    patience: int | None = None
    batch_size: int = 32
    seed: int = 0


def _to_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(-1, width)


@dataclass(frozen=True, eq=False)
class DenseNetwork(Stage):
    """Adds class ``probabilities`` or a ``prediction``; null where ``features`` is null."""

    sizes: Sequence[int]
    weights: np.ndarray
    classifies: bool

    @property
    def loss(self):
        """The loss function minimized during training."""
        return layers.cross_entropy if self.classifies else layers.squared_error

    def outputs(self, features: np.ndarray) -> np.ndarray:
        """Run a forward pass on a batch and return the output layer's values."""
        return layers.outputs(
            layers.get_layer_views(self.weights, self.sizes), features
        )

    def transform(self, df: DataFrame) -> DataFrame:
        @F.arrow_udf("array<double>")
        def predict(features: pa.Array) -> pa.Array:
            with np.errstate(over="ignore", invalid="ignore"):
                outputs = np.nan_to_num(
                    self.outputs(_to_matrix(features, self.sizes[0]))
                )
            if self.classifies:
                outputs = np.exp(layers.log_softmax(outputs))
            end_offsets = np.asarray(features.is_valid()).cumsum() * self.sizes[-1]
            offsets = pa.array(np.append(0, end_offsets), pa.int32())
            return pa.ListArray.from_arrays(
                offsets, outputs.ravel(), mask=features.is_null()
            )

        if self.classifies:
            return df.withColumn("probabilities", predict("features"))
        return df.withColumn("prediction", predict("features")[0])


@dataclass
class TrainingState:
    """The state of a trial, including the network and mean training loss for each epoch."""

    settings: NetworkSettings
    network: DenseNetwork
    memory: np.ndarray
    history: list[DenseNetwork] = field(default_factory=list)
    losses: list[float] = field(default_factory=list)

    @property
    def is_over(self) -> bool:
        """Whether the epoch limit has been reached, or the loss has plateaued or diverged."""
        return (
            len(self.losses) >= self.settings.epochs
            or stalled_after(self.losses, self.settings.patience) is not None
            or not all(map(math.isfinite, self.losses))
        )


def _rebatch(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of exactly ``batch_size``. The last batch may be smaller."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while buffer.num_rows >= batch_size:
            yield buffer.slice(0, batch_size)
            buffer = buffer.slice(batch_size)
    if buffer is not None and buffer.num_rows:
        yield buffer


class _EpochTask(NamedTuple):
    """The state a worker needs to train on its shard for one epoch of ``steps`` mini-batches."""

    settings: NetworkSettings
    network: DenseNetwork
    memory: np.ndarray
    number: int
    steps: int

    def _batches(
        self, shard: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield full mini-batches covering the shard, then repeat the last one indefinitely."""
        batch_size = self.settings.batch_size
        last_batch = None
        rng = np.random.default_rng([self.settings.seed, self.number])
        for buffer in _rebatch(shard, batch_size * SHUFFLED_BATCHES):
            features = _to_matrix(buffer["features"], self.network.sizes[0])
            targets = buffer["target"].to_numpy()
            order = rng.permutation(len(buffer))
            for indices in np.resize(
                order, (math.ceil(len(buffer) / batch_size), batch_size)
            ):
                yield (last_batch := (features[indices], targets[indices]))
        while last_batch is not None:
            yield last_batch

    def run(self, shard: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Train on the shard and yield one row with the mean loss, weights and optimizer state."""
        settings = self.settings
        weights = self.network.weights.copy()
        state = self.memory.copy()
        layer_views = layers.get_layer_views(weights, self.network.sizes)
        optimizer = layers.OPTIMIZERS[settings.optimizer]
        total_loss, step = 0.0, 0
        with np.errstate(over="ignore", invalid="ignore"):
            for step, batch in zip(range(1, self.steps + 1), self._batches(shard)):
                loss, gradient = layers.backpropagate(
                    layer_views, *batch, self.network.loss
                )
                global_step = self.number * self.steps + step
                weights -= settings.learning_rate * optimizer(
                    gradient, state, global_step
                )
                total_loss += loss
        if step:
            yield pa.record_batch(
                {"report": [np.concatenate([[total_loss / step], weights, *state])]}
            )


@dataclass(frozen=True)
class ShardedTrainer:
    """Trains any number of networks on the same cached shards, with one shard per partition."""

    shards: DataFrame
    shard_rows: int
    inputs: int
    classes: int | None
    output_bias: float

    def train(self, settings: NetworkSettings) -> TrainingState:
        """Train one network until it reaches the epoch limit or stops early."""
        sizes = [self.inputs, *settings.hidden, self.classes or 1]
        weights = layers.init_weights(sizes, self.output_bias, settings.seed)
        network = DenseNetwork(sizes, weights, self.classes is not None)
        state = TrainingState(settings, network, np.zeros((2, len(weights))))
        steps = math.ceil(self.shard_rows / settings.batch_size)
        while steps and not state.is_over:
            task = _EpochTask(
                settings, state.network, state.memory, len(state.losses), steps
            )
            results = self.shards.mapInArrow(task.run, "report array<double>").toArrow()
            mean = _to_matrix(
                results["report"].combine_chunks(), 1 + 3 * len(weights)
            ).mean(axis=0)
            weights, *optimizer_state = mean[1:].reshape(3, -1)
            state.network, state.memory = replace(network, weights=weights), np.array(
                optimizer_state
            )
            state.history.append(state.network)
            state.losses.append(float(mean[0]))
        return state


@contextmanager
def shard_workers(
    dealt: DataFrame, inputs: int, classes: int | None = None
) -> Iterator[ShardedTrainer]:
    """Yield a trainer with one worker per shard, given sharded ``features`` and ``target`` rows.

    If ``classes`` is set, the target is a class index; otherwise it is a regression target. The
    input is read twice, so it should be materialized first.
    """
    shard_count, shard_rows, mean_target = dealt.agg(
        F.max("shard") + 1, F.max("place") + 1, F.coalesce(F.avg("target"), F.lit(0.0))
    ).first()
    partitioned_df = dealt.repartitionById(
        shard_count or 1, "shard"
    ).sortWithinPartitions("place")
    with cached(
        partitioned_df.select("features", F.col("target").cast("double"))
    ) as shards_df:
        yield ShardedTrainer(
            shards_df, shard_rows or 0, inputs, classes, 0.0 if classes else mean_target
        )


def train_networks(
    dealt: DataFrame,
    trials: Sequence[NetworkSettings],
    inputs: int,
    classes: int | None = None,
) -> list[TrainingState]:
    """Train one network per trial, running trials concurrently on the same ``shard_workers``."""
    with shard_workers(dealt, inputs, classes) as trainer:
        return map_concurrently(
            dealt.sparkSession, trainer.train, trials, MAX_CONCURRENT_TRIALS
        )


class Evaluation(NamedTuple):
    """A network's mean loss and, for a classifier, its accuracy. Undefined metrics are None."""

    loss: float | None = None
    accuracy: float | None = None


def evaluate_networks(
    networks: Sequence[DenseNetwork], df: DataFrame
) -> list[Evaluation]:
    """Evaluate multiple networks in one pass over rows with ``features`` and a ``target``.

    A negative class index marks an unseen class and counts as a misclassification.
    """

    def evaluate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((3, len(networks)))
        for batch in batches:
            features = _to_matrix(batch["features"], networks[0].sizes[0])
            targets = batch["target"].to_numpy()
            for index, network in enumerate(networks):
                with np.errstate(over="ignore", invalid="ignore"):
                    outputs = network.outputs(features)
                    valid_mask = (
                        targets >= 0 if network.classifies else np.isfinite(targets)
                    )
                    loss, _ = network.loss(outputs[valid_mask], targets[valid_mask])
                loss += UNKNOWN_CLASS_LOSS * (~valid_mask).sum()
                totals[:, index] += (
                    len(targets),
                    loss,
                    (outputs.argmax(axis=1) == targets).sum(),
                )
        if totals[0].any():
            yield pa.record_batch(
                [np.arange(len(networks)), *totals], ["no", "n", "loss", "hits"]
            )

    evaluations = [Evaluation()] * len(networks)
    if not networks:
        return evaluations
    examples_df = df.select("features", F.col("target").cast("double"))
    stats_df = examples_df.mapInArrow(
        evaluate_partition, "no bigint, n double, loss double, hits double"
    )
    for index, count, loss, correct in (
        stats_df.groupBy("no").sum("n", "loss", "hits").collect()
    ):
        evaluations[index] = Evaluation(
            loss / count if math.isfinite(loss) else None,
            correct / count if networks[index].classifies else None,
        )
    return evaluations
