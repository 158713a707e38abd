"""Images stored as binary file content and decoded lazily.

A decoded tensor can be thousands of times larger than its file, so tensors are never stored or
shuffled.
"""

import struct
from collections.abc import Callable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.learning.transforms import ArrayField, BatchTransform

TENSOR_SIDE = 224
TENSORS_PER_BATCH = 32
NO_LABEL = -1

# BMP header fields: signature, pixel offset, width, height, bits per pixel and compression.
BITMAP_HEADER = "<2s8xI4xii2xHI20x"
HEADER_BYTES = struct.calcsize(BITMAP_HEADER)


def decode_bitmap(content: bytes | None) -> np.ndarray | None:
    """Decode a BMP image to an array of RGB bytes, top row first.

    Return None unless it is a complete, uncompressed, bottom-up 24-bit BMP of positive size.
    """
    if content is None or len(content) < HEADER_BYTES:
        return None
    signature, offset, width, height, bits, compression = struct.unpack_from(
        BITMAP_HEADER, content
    )
    stride = (3 * width + 3) // 4 * 4
    is_supported = (
        (signature, bits, compression) == (b"BM", 24, 0) and width > 0 and height > 0
    )
    if not is_supported or not HEADER_BYTES <= offset <= len(content) - stride * height:
        return None
    rows = np.frombuffer(content, np.uint8, stride * height, offset).reshape(
        height, stride
    )
    return rows[::-1, : 3 * width].reshape(height, width, 3)[:, :, ::-1]


def to_tensor(pixels: np.ndarray, size: int = TENSOR_SIDE) -> np.ndarray:
    """Resize an image to a square with nearest-neighbour sampling and scale values to [-1, 1]."""
    centres = 2 * np.arange(size) + 1
    rows, columns = (centres * length // (2 * size) for length in pixels.shape[:2])
    return (pixels[:, columns] / 127.5 - 1).astype(np.float32, order="C")[rows]


def is_readable(content: str) -> Column:
    """Return whether ``decode_bitmap`` can read each file, inspecting only its header."""

    @F.arrow_udf("boolean")
    def is_readable_udf(files: pa.Array) -> pa.Array:
        return pa.array(
            [decode_bitmap(file.as_py()) is not None for file in files], pa.bool_()
        )

    return is_readable_udf(content)


def to_tensors(images: Sequence[np.ndarray], size: int = TENSOR_SIDE) -> np.ndarray:
    """Convert images to tensors and stack them into a single array."""
    tensors = [to_tensor(pixels, size) for pixels in images]
    return np.array(tensors, np.float32).reshape(len(tensors), size, size, 3)


def iter_readable_batches(files: pa.Array) -> Iterator[list[int]]:
    """Iterate over the indices of readable files in batches of at most ``TENSORS_PER_BATCH``."""
    indices = [
        i for i, file in enumerate(files) if decode_bitmap(file.as_py()) is not None
    ]
    return map(list, batched(indices, TENSORS_PER_BATCH))


def extract_image_features(
    content: str, featurize: Callable[[np.ndarray], np.ndarray], size: int = TENSOR_SIDE
) -> Column:
    """Apply ``featurize`` to tensor batches and return one vector per image; null if unreadable."""

    @F.arrow_udf("array<double>")
    def extract_features_udf(files: pa.Array) -> pa.Array:
        features = {}
        for indices in iter_readable_batches(files):
            tensors = to_tensors(
                [decode_bitmap(files[i].as_py()) for i in indices], size
            )
            features.update(
                zip(indices, featurize(tensors).reshape(len(indices), -1).astype(float))
            )
        return pa.array(map(features.get, range(len(files))), pa.list_(pa.float64()))

    return extract_features_udf(content)


def _decode_examples(batch: pa.RecordBatch | pa.Table) -> dict[str, np.ndarray]:
    images = list(map(decode_bitmap, batch["content"].to_pylist()))
    if any(pixels is None for pixels in images):
        raise ValueError(
            "a picture is unreadable; set those aside before dealing batches"
        )
    labels = np.asarray(batch["label_index"].fill_null(NO_LABEL), np.int32)
    return {"features": to_tensors(images), "label_index": labels}


# Converts rows with readable ``content`` and a ``label_index`` to neural network inputs.
TENSOR_TRANSFORM = BatchTransform(
    _decode_examples,
    [
        ArrayField("features", "float32", (TENSOR_SIDE, TENSOR_SIDE, 3)),
        ArrayField("label_index", "int32"),
    ],
)
