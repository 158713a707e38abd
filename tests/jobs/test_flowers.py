"""Tests for the flower image jobs: caching, batching, tensor conversion and classification."""

import math
from collections import Counter
from hashlib import sha256

import numpy as np
import pandas as pd
import pytest

from millrace.jobs.flowers import classifier, pictures
from millrace.jobs.flowers.pictures import KEY
from millrace.jobs.inputs import read_input
from millrace.sources.images import decode_bitmap, to_tensor
from tests.preparation.test_pictures import build_relu_onnx_model
from tests.support import assert_function_of, assert_rows, assert_sample_fraction, only


@pytest.fixture(scope="module")
def images(folder) -> pd.DataFrame:
    table = folder.table("flower_images", KEY)
    return table.assign(
        readable=[decode_bitmap(content) is not None for content in table.content]
    )


def test_training_cache_contains_each_labelled_image_once(folder, images):
    result = folder.run(pictures.flower_training_cache, KEY)
    labelled = images.dropna()
    assert result.label.equals(labelled.label)
    assert (result.content_bytes == labelled.content.map(len)).all()
    assert (result.split_rows == result.groupby("split").split.transform("size")).all()
    assert_sample_fraction(result.split == "validation", 0.1)


def test_batches_are_full_in_both_shards(folder, images):
    result = folder.run(pictures.flower_sharded_batches, KEY)
    labelled = images.dropna()
    assert (
        result.index.equals(labelled.index)
        and only(result.steps_per_epoch) == len(labelled) // 64
    )
    assert list(result.groupby(["shard", "batch_no"]).size()) == [32] * (
        len(labelled) // 64 * 2
    )


def digest(tensor: np.ndarray) -> str:
    return sha256(np.rint((tensor + 1) * 127.5).astype(np.uint8)).hexdigest()


def test_every_decoded_batch_is_full(spark, folder, images, tmp_path):
    images_df = read_input(spark, folder.path, "flower_images")
    cached, unreadable_df = pictures.cache_readable_images(images_df, str(tmp_path))
    assert_rows(unreadable_df, zip(images.index[~images.readable]))
    usable, received = images[images.readable].dropna(), []
    for worker in (0, 1):
        for batch_no, batch in enumerate(pictures.iter_worker_batches(cached, worker)):
            assert list(batch) == ["features", "label_index"]
            assert batch["features"].shape == (32, 224, 224, 3)
            assert batch["features"].dtype == np.float32
            examples = zip(
                batch["label_index"].tolist(), map(digest, batch["features"])
            )
            received += [
                (worker, batch_no, i, *example) for i, example in enumerate(examples)
            ]
    assert len(received) == len(usable) // 64 * 64

    labels = sorted(set(images.label.dropna()))
    digests = (digest(to_tensor(decode_bitmap(content))) for content in usable.content)
    available = Counter(zip(map(labels.index, usable.label), digests))
    assert Counter(example[3:] for example in received) <= available
    assert_rows(pictures.flower_worker_feed(spark, folder.path), received)


def test_transfer_learning_loads_onnx_model_from_file(spark, data, tmp_path):
    pytest.importorskip("onnxruntime")
    (tmp_path / "network.onnx").write_bytes(build_relu_onnx_model())
    result = classifier.flower_transfer_learning(
        spark, data, f"{tmp_path}/network.onnx"
    ).toPandas()
    assert (result.predicted_label.notna() == (result.split != "unreadable")).all()
    validation_rows = result[result.split == "validation"]
    accuracy = (validation_rows.predicted_label == validation_rows.label).mean()
    assert only(result.val_accuracy) == pytest.approx(accuracy)


def test_tensor_means_match_nearest_neighbour_resize(folder, images):
    result = folder.run(pictures.flower_image_tensors, KEY)
    means = result[["red_mean", "green_mean", "blue_mean", "top_mean"]]
    assert result.readable.equals(images.readable) and means[
        ~images.readable
    ].isna().all(axis=None)
    for path, content in images.content[images.readable].items():
        scaled = (decode_bitmap(content) / 127.5 - 1).astype(np.float32).astype(float)
        rows, columns = (
            np.arange(1, 448, 2) * length // 448 for length in scaled.shape[:2]
        )
        row_means = np.average(
            scaled, 1, np.bincount(columns, minlength=scaled.shape[1])
        )[rows]
        assert list(means.loc[path]) == pytest.approx(
            [*row_means.mean(0), row_means[:112].mean()]
        )


@pytest.mark.parametrize(
    "job", [classifier.flower_classifier_train, classifier.flower_transfer_learning]
)
def test_classifier_predicts_label_for_every_readable_image(folder, images, job):
    result = folder.run(job, KEY)
    is_usable = images.readable & images.label.notna()
    assert ((result.split != "unreadable") == images.readable).all()
    assert (result.split.isin(["train", "validation"]) == is_usable).all()
    assert (result.predicted_label.notna() == images.readable).all()
    assert_function_of(result.predicted_label, images[["content"]])
    accuracy = (result.predicted_label == images.label)[
        result.split == "validation"
    ].mean()
    assert only(result.val_accuracy) == pytest.approx(accuracy, nan_ok=True)
    assert accuracy >= 0.6 or not folder.is_usual


def test_each_trial_trains_with_its_own_learning_rate(folder, images):
    result = folder.run(classifier.flower_learning_rate_sweep, "trial_no")
    assert list(result.index) == [1, 2] and result.val_loss.is_unique
    assert np.log(result.learning_rate).between(-10, -4).all()
    assert list(result.index[result.is_best]) == [result.val_loss.idxmin()]
    assert (
        result.val_loss.min() < math.log(images.label.nunique()) or not folder.is_usual
    )
