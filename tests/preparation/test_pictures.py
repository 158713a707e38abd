"""Tests for fixed image feature extractors."""

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.sql import functions as F

from millrace.preparation.pictures import OnnxNetwork, PatchNetwork, ThumbnailFeatures
from millrace.preparation.stages import kept
from tests.support import encode_bitmap

RED_OVER_BLUE = np.array([[[255, 0, 0]], [[0, 0, 255]]], np.uint8)


@pytest.fixture(scope="module")
def pictures(frame):
    return frame(
        "content binary", [(encode_bitmap(RED_OVER_BLUE),), (b"not a picture",)]
    )


def build_relu_onnx_model() -> bytes:
    """Return a protobuf-encoded ONNX model with a single Relu node from x to y."""

    def field(number: int, *parts: bytes) -> bytes:
        return bytes([number << 3 | 2, len(b"".join(parts))]) + b"".join(parts)

    float_type = field(2, field(1, b"\x08\x01"))
    node = field(1, field(1, b"x"), field(2, b"y"), field(4, b"Relu"))
    graph_io = field(11, field(1, b"x"), float_type), field(
        12, field(1, b"y"), float_type
    )
    return (
        b"\x08\x08"
        + field(7, node, field(2, b"graph"), *graph_io)
        + field(8, b"\x10\x0e")
    )


def test_thumbnail_features_are_mean_colours_from_top_to_bottom(pictures):
    valid, unreadable = ThumbnailFeatures(side=2).transform(pictures).collect()
    assert valid.features == [1, -1, -1] * 2 + [-1, -1, 1] * 2
    assert unreadable.features is None


def test_onnx_output_is_spatially_pooled(spark, pictures, tmp_path):
    pytest.importorskip("onnxruntime")
    (tmp_path / "network.onnx").write_bytes(build_relu_onnx_model())
    network = kept(spark, OnnxNetwork.from_file(spark, str(tmp_path / "network.onnx")))
    assert [row.features for row in network.transform(pictures).collect()] == [
        [0.5, 0, 0.5],
        None,
    ]


def test_pretrained_filters_distinguish_patterns_with_same_colours(frame):
    rng = np.random.default_rng(0)
    stripes = np.tile([[[40]], [[215]]], (8, 16, 3))
    pixel_arrays = [
        (pattern + rng.integers(-30, 30, pattern.shape)).astype(np.uint8)
        for pattern in [stripes] * 20 + [stripes.transpose(1, 0, 2)] * 20
    ]
    images = frame("content binary", zip(map(encode_bitmap, pixel_arrays)))
    network = PatchNetwork.pretrain(images, filter_count=8, passes=3)
    features = np.array([row.features for row in network.transform(images).collect()])
    dist_to_first, dist_to_last = (
        np.linalg.norm(features - features[i], axis=1) for i in (0, -1)
    )
    assert list(dist_to_first < dist_to_last) == [True] * 20 + [False] * 20


def test_clustering_partition_size_stays_bounded_with_many_images(frame, monkeypatch):
    original_fit, sizes = KMeans.fit, []

    def spy_fit(estimator, patches):
        sizes.extend(
            size
            for _, size in patches.groupBy(F.spark_partition_id()).count().collect()
        )
        return original_fit(estimator, patches)

    monkeypatch.setattr(KMeans, "fit", spy_fit)
    monkeypatch.setattr(
        "millrace.preparation.pictures.PICTURES_PER_TASK", 10, raising=False
    )
    pixel_arrays = np.random.default_rng(0).integers(0, 256, (200, 4, 4, 3), np.uint8)
    images = frame("content binary", zip(map(encode_bitmap, pixel_arrays))).coalesce(1)
    PatchNetwork.pretrain(images, filter_count=4, passes=1)
    assert sum(sizes) == 200 * 25 and max(sizes) <= 10 * 25
