"""Tests for image decoding. The truncated and corrupted files are synthetic."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from millrace.learning.transforms import ArrayField, BatchTransform
from millrace.sources.images import TENSOR_TRANSFORM, decode_bitmap, to_tensor
from tests.support import encode_bitmap


def make_random_image(height: int, width: int) -> np.ndarray:
    return np.random.default_rng(width).integers(0, 256, (height, width, 3), np.uint8)


@pytest.mark.parametrize("width", [1, 2, 3, 4, 261])
def test_bitmap_round_trips_with_any_row_padding(width):
    assert np.array_equal(
        decode_bitmap(encode_bitmap(make_random_image(3, width))),
        make_random_image(3, width),
    )


def test_invalid_or_unsupported_bitmaps_decode_to_none():
    bitmap = encode_bitmap(make_random_image(2, 2))

    def corrupt(offset: int, value: int) -> bytes:
        return (
            bitmap[:offset]
            + value.to_bytes(4, "little", signed=True)
            + bitmap[offset + 4 :]
        )

    patches = [
        (0, 0),
        (10, 10**6),
        (18, 0),
        (18, 2**31 - 1),
        (22, -2),
        (28, 32),
        (30, 1),
    ]
    for content in [
        None,
        b"",
        bitmap[:53],
        bitmap[:-1],
        *(corrupt(*patch) for patch in patches),
    ]:
        assert decode_bitmap(content) is None


@pytest.mark.parametrize("height, width", [(7, 13), (260, 3)])
def test_to_tensor_uses_nearest_neighbour_resizing(height, width):
    pixels = make_random_image(height, width)
    tensor = to_tensor(pixels)
    assert tensor.shape == (224, 224, 3) and tensor.dtype == np.float32
    for y, x in product([0, 31, 32, 111, 112, 223], repeat=2):
        nearest = pixels[int((y + 0.5) * height / 224), int((x + 0.5) * width / 224)]
        assert tensor[y, x] == pytest.approx(nearest / 127.5 - 1)


def test_tensor_transform_returns_only_features_and_label():
    files = [encode_bitmap(make_random_image(5, 6)), b"BM"]
    batch = pa.table({"name": ["a", "b"], "content": files, "label_index": [3, 1]})
    tensors = TENSOR_TRANSFORM(batch[:1])
    dtypes = [(name, values.dtype) for name, values in tensors.items()]
    assert dtypes == [("features", np.float32), ("label_index", np.int32)]
    assert tensors["label_index"] == [3]
    assert np.array_equal(tensors["features"], [to_tensor(make_random_image(5, 6))])
    with pytest.raises(ValueError, match="unreadable"):
        TENSOR_TRANSFORM(batch)


def test_batch_transform_rejects_output_schema_mismatch():
    batch = pa.table({"n": [1, 2]})
    fields = [ArrayField("b", "float64", (3,)), ArrayField("a", "int")]
    valid = {"a": np.arange(2), "extra": np.ones(1), "b": np.ones((2, 3))}
    assert list(BatchTransform(lambda _: valid, fields)(batch)) == ["b", "a"]
    for invalid in (
        {},
        {"b": np.ones((2, 3), int)},
        {"b": np.ones((2, 4))},
        {"b": np.ones((1, 3))},
    ):
        with pytest.raises(ValueError, match="field b is declared"):
            BatchTransform(lambda _: {"a": valid["a"], **invalid}, fields)(batch)
