"""Flower classification with a softmax head on top of frozen image features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.jobs.classifiers import TrainingResult
from millrace.jobs.flowers.pictures import (
    BATCH_SIZE,
    KEY,
    LABEL,
    SEED,
    WORKERS,
    assign_image_split,
)
from millrace.jobs.inputs import read_repartitioned_input
from millrace.learning.datasets import cache_dataset
from millrace.learning.decisions import ArgmaxClassifier
from millrace.learning.networks import (
    Evaluation,
    NetworkSettings,
    TrainingState,
    evaluate_networks,
    train_networks,
)
from millrace.learning.search import LogUniform, draw_trials, lowest
from millrace.operators.sampling import TRAIN, UNLABELLED, VALIDATION, in_split
from millrace.preparation.categories import encode_label, count_rows_by_class
from millrace.preparation.pictures import OnnxNetwork, PatchNetwork, ThumbnailFeatures
from millrace.preparation.stages import StagePipeline, Stage, kept
from millrace.sources.tables import create_local_df
from millrace.tracking.packaging import PackagedModel
from millrace.tracking.runs import Tracker
from millrace.tracking.signature import Signature
from millrace.workspace import materialize, create_scratch_folder

UNREADABLE = "unreadable"
EPOCHS = 5
LEARNING_RATE_PER_WORKER = 0.001
SEARCH_SPACE = {"learning_rate": LogUniform(-10, -4)}
SIGNATURE = Signature(
    {"content": "binary"}, {"predicted_class": "string", "probability": "double"}
)


class ImageFeatures:
    """Materialized ``features`` and ``split`` columns for all images. The features are frozen
    during training, so each image is decoded only once."""

    def __init__(self, images: DataFrame, extractor: Stage):
        split = (
            F.when(F.col("features").isNull(), UNREADABLE)
            .when(F.col(LABEL).isNull(), UNLABELLED)
            .otherwise(assign_image_split())
        )
        features = extractor.transform(images).select(
            KEY, LABEL, "features", split.alias("split")
        )
        self.rows = materialize(features, "features")
        self.classes = list(
            count_rows_by_class(self.rows.where(in_split(TRAIN)), LABEL)
        )
        first_row = self.rows.where(~in_split(UNREADABLE)).select("features").first()
        self.width = len(first_row.features) if first_row else 1

    def examples(self, split: str) -> DataFrame:
        """Return a split's features and class indices. Labels unseen in training map to -1."""
        target = F.coalesce(encode_label(LABEL, self.classes), F.lit(-1)).alias(
            "target"
        )
        return self.rows.where(in_split(split)).select(KEY, "features", target)

    def train(
        self, learning_rates: Sequence[float], workers: int
    ) -> list[TrainingState]:
        """Train one softmax head per learning rate on a shared cached dataset."""
        spark = self.rows.sparkSession
        cache = cache_dataset(
            self.examples(TRAIN),
            create_scratch_folder(spark, "cache").path,
            KEY,
            workers,
        )
        trials = [
            NetworkSettings(
                (), "Momentum", rate, EPOCHS, batch_size=BATCH_SIZE, seed=SEED
            )
            for rate in learning_rates
        ]
        return train_networks(
            cache.read(spark), trials, self.width, max(1, len(self.classes))
        )


def train_classifier(
    tracker: Tracker, images: DataFrame, extractor: Stage, workers: int = WORKERS
) -> TrainingResult:
    """Train and log a softmax head on the extracted features, then classify every image."""
    dataset = ImageFeatures(images, extractor)
    with tracker.start_run("flower_classifier") as run:
        (state,) = dataset.train([LEARNING_RATE_PER_WORKER * workers], workers)
        run.log_params({"workers": workers, **vars(state.settings)})
        val_results = evaluate_networks(state.history, dataset.examples(VALIDATION))
        for epoch, (loss, result) in enumerate(zip(state.losses, val_results)):
            metrics = {
                "loss": loss,
                "val_loss": result.loss,
                "val_accuracy": result.accuracy,
            }
            run.log_metrics(metrics, step=epoch)
        head = StagePipeline([state.network, ArgmaxClassifier(dataset.classes)])
        run.log_model(PackagedModel(SIGNATURE, [extractor, head]))

    final_result = val_results[-1] if val_results else Evaluation()
    pred_df = head.transform(dataset.rows).select(
        KEY,
        LABEL,
        "split",
        F.col("predicted_class").alias("predicted_label"),
        F.lit(final_result.accuracy).cast("double").alias("val_accuracy"),
    )
    return TrainingResult(run.run_id, pred_df)


def tune_learning_rate(
    images: DataFrame, extractor: Stage, trial_count: int
) -> DataFrame:
    """Run parallel trials over sampled learning rates and flag the lowest validation loss."""
    dataset = ImageFeatures(images, extractor)
    rates = [
        params["learning_rate"]
        for params in draw_trials(SEARCH_SPACE, trial_count, SEED)
    ]
    states = dataset.train(rates, WORKERS)
    results = evaluate_networks(
        [state.network for state in states], dataset.examples(VALIDATION)
    )
    best_index = lowest([result.loss for result in results])
    return create_local_df(
        images.sparkSession,
        [
            (i + 1, rates[i], *result, i == best_index)
            for i, result in enumerate(results)
        ],
        "trial_no int, learning_rate double, val_loss double, val_accuracy double, is_best boolean",
    )


def flower_classifier_train(
    spark: SparkSession, data_dir: str, workers: int = WORKERS
) -> DataFrame:
    """Run distributed training of a softmax head on thumbnails, then classify every image."""
    images = read_repartitioned_input(spark, data_dir, "flower_images")
    return train_classifier(
        Tracker.temporary(spark), images, ThumbnailFeatures(), workers
    ).answers


def flower_learning_rate_sweep(
    spark: SparkSession, data_dir: str, trial_count: int = 2
) -> DataFrame:
    """Tune the classifier's learning rate with parallel trials that share one cache."""
    images = read_repartitioned_input(spark, data_dir, "flower_images")
    return tune_learning_rate(images, ThumbnailFeatures(), trial_count)


def flower_transfer_learning(
    spark: SparkSession, data_dir: str, network_file: str | None = None
) -> DataFrame:
    """Train a new classification head on a frozen, pretrained backbone and classify every image.

    The backbone is loaded from an ONNX file if ``network_file`` is given. Otherwise it is
    pretrained without labels on all images outside the validation split.
    """
    images = read_repartitioned_input(spark, data_dir, "flower_images")
    if network_file:
        backbone = OnnxNetwork.from_file(spark, network_file)
    else:
        backbone = kept(
            spark, PatchNetwork.pretrain(images.where(assign_image_split() == TRAIN))
        )
    return train_classifier(Tracker.temporary(spark), images, backbone).answers
