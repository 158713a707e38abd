"""Frozen extractors that map image ``content`` to ``features``, or null for unreadable files."""

import math
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import storage
from millrace.preparation.stages import Stage
from millrace.sources.images import extract_image_features
from millrace.workspace import materialize

PATCH_SIDE = 4
PATCH_STRIDE = 3
PATCH_VALUES = PATCH_SIDE * PATCH_SIDE * 3
PATCH_PICTURE_SIDE = 16
# An image's patches take 10 KB in memory but little on disk, so file size alone gives too few tasks.
PICTURES_PER_TASK = 2000


@dataclass(frozen=True, eq=False)
class ThumbnailFeatures(Stage):
    """Downsamples each image to a coarse grid of mean colours."""

    side: int = 8
    samples_per_cell: int = 4

    def transform(self, df: DataFrame) -> DataFrame:
        side, pool_size = self.side, self.samples_per_cell

        def average_pool(tensors: np.ndarray) -> np.ndarray:
            return (
                tensors.reshape(-1, side, pool_size, side, pool_size, 3)
                .mean(axis=2)
                .mean(axis=3)
            )

        return df.withColumn(
            "features",
            extract_image_features("content", average_pool, side * pool_size),
        )


def _extract_patches(tensors: np.ndarray) -> np.ndarray:
    """Extract flattened patches from a batch of small image tensors."""
    windows = sliding_window_view(
        tensors.astype(float), (PATCH_SIDE, PATCH_SIDE), axis=(1, 2)
    )
    return windows[:, ::PATCH_STRIDE, ::PATCH_STRIDE].reshape(
        len(tensors), -1, PATCH_VALUES
    )


@dataclass(frozen=True, eq=False)
class PatchNetwork(Stage):
    """A frozen single-layer convolutional network with global average pooling.

    Its filters are k-means centroids of image patches, following Coates, Lee and Ng, "An Analysis
    of Single-Layer Networks in Unsupervised Feature Learning" (2011).
    """

    filters: np.ndarray

    @classmethod
    def pretrain(
        cls,
        images_df: DataFrame,
        filter_count: int = 64,
        passes: int = 10,
        seed: int = 0,
    ) -> "PatchNetwork":
        """Cluster all patches of the readable images with Spark ML. No labels are needed."""
        patch_values = extract_image_features(
            "content", _extract_patches, PATCH_PICTURE_SIDE
        ).alias("values")
        decoded_df = materialize(images_df.select(patch_values), "patches").dropna()
        partition_sizes_df = decoded_df.groupBy(F.spark_partition_id()).count()
        num_images, max_partition_size = partition_sizes_df.agg(
            F.sum("count"), F.max("count")
        ).first()
        if not num_images:
            return cls(np.zeros((1, PATCH_VALUES)))
        if max_partition_size > PICTURES_PER_TASK:
            num_tasks = math.ceil(num_images / PICTURES_PER_TASK)
            num_cores = images_df.sparkSession.sparkContext.defaultParallelism
            decoded_df = decoded_df.repartition(max(num_tasks, num_cores))
        patch_starts = F.explode(
            F.sequence(F.lit(1), F.size("values"), F.lit(PATCH_VALUES))
        )
        patch_vector = array_to_vector(F.slice("values", "start", PATCH_VALUES)).alias(
            "features"
        )
        patches_df = decoded_df.withColumn("start", patch_starts).select(patch_vector)
        kmeans_model = KMeans(k=filter_count, maxIter=passes, seed=seed).fit(patches_df)
        return cls(np.array(kmeans_model.clusterCenters()))

    def transform(self, df: DataFrame) -> DataFrame:
        filters = self.filters

        def compute_pooled_activations(tensors: np.ndarray) -> np.ndarray:
            patches = _extract_patches(tensors)
            squared_norms = (patches**2).sum(axis=2, keepdims=True) + (
                filters**2
            ).sum(axis=1)
            distances = np.sqrt(np.maximum(squared_norms - 2 * patches @ filters.T, 0))
            return np.maximum(
                distances.mean(axis=2, keepdims=True) - distances, 0
            ).mean(axis=1)

        features = extract_image_features(
            "content", compute_pooled_activations, PATCH_PICTURE_SIDE
        )
        return df.withColumn("features", features)


@dataclass(frozen=True, eq=False)
class OnnxNetwork(Stage):
    """A frozen ONNX network with global average pooling applied to its output.

    The model must accept variable-size batches of 224 x 224 x 3 tensors and produce channels-last
    output. Requires the ``onnxruntime`` package on the executors.
    """

    model_file: np.ndarray

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> "OnnxNetwork":
        """Load the network from a ``.onnx`` file."""
        return cls(np.frombuffer(storage.read_bytes(spark, path), np.uint8))

    def transform(self, df: DataFrame) -> DataFrame:
        model_bytes = self.model_file.tobytes()
        session_cache = []

        def compute_pooled_output(tensors: np.ndarray) -> np.ndarray:
            if not session_cache:
                import onnxruntime

                options = onnxruntime.SessionOptions()
                options.intra_op_num_threads = 1
                session_cache.append(onnxruntime.InferenceSession(model_bytes, options))
            output = session_cache[0].run(
                None, {session_cache[0].get_inputs()[0].name: tensors}
            )[0]
            return output.reshape(len(tensors), -1, output.shape[-1]).mean(
                axis=1, dtype=float
            )

        return df.withColumn(
            "features", extract_image_features("content", compute_pooled_output)
        )
