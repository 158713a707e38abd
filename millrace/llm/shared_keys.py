"""Find which of each document's many 64-bit keys occur more than once in the corpus.

Most keys are unique, and one row per key would be several times larger than the texts. Keys are
therefore packed into one row per batch and bucket for the shuffle. Shared keys are shuffled back
to their documents in the same format.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from millrace.llm.batches import Lists, mix64, releasing, split_batches

KEYS_PER_BUCKET = 2_000_000

_PACKED_SCHEMA = "bucket int, keys binary, numbers binary"


def _find_duplicate_indices(keys: np.ndarray) -> np.ndarray:
    """Return the indices of all keys that occur more than once."""
    sorted_keys = np.sort(keys)
    duplicates = sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]
    return np.flatnonzero(
        pc.is_in(keys, pa.array(duplicates)).to_numpy(zero_copy_only=False)
    )


def _group(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct labels, the stable sort indices and the group offsets in sorted order."""
    order = np.argsort(labels, kind="stable")
    sorted_labels = labels[order]
    starts = np.flatnonzero(
        np.concatenate([[True], sorted_labels[1:] != sorted_labels[:-1]])
    )
    return sorted_labels[starts], order, np.append(starts, len(labels))


def _pack(
    partition_keys: np.ndarray, keys: np.ndarray, numbers: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Pack keys and their document numbers into one row per non-empty bucket."""
    buckets, order, offsets = _group(
        (partition_keys % np.uint64(n_buckets)).astype(np.min_scalar_type(n_buckets))
    )
    return pa.record_batch(
        {
            "bucket": buckets.astype(np.int32),
            "keys": Lists(keys[order], offsets).to_binary(),
            "numbers": Lists(numbers[order], offsets).to_binary(),
        }
    )


def _unpack_bucket(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
    """Unpack a bucket into arrays of keys and their document numbers."""
    buffers = {"keys": bytearray(), "numbers": bytearray()}
    for batch in batches:
        for name, buffer in buffers.items():
            buffer += Lists.of_bytes(batch[name]).values.data
    return [np.frombuffer(buffer, np.int64) for buffer in buffers.values()]


def _partition_keys(
    keys: np.ndarray, numbers: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Partition a batch's keys into buckets, salting duplicates to avoid skew.

    A key that repeats within the batch is already known to be shared. Its occurrences are salted
    per batch, and only the first is also sent to the key's unsalted bucket. That bucket therefore
    receives even a hot key at most once per batch.
    """
    duplicate_indices = _find_duplicate_indices(keys)
    partition_keys = keys.copy()
    partition_keys[duplicate_indices] = mix64(
        keys[duplicate_indices] + mix64(numbers[:1]) + keys.sum()
    )
    first_indices = duplicate_indices[
        np.unique(keys[duplicate_indices], return_index=True)[1]
    ]
    partition_keys = np.concatenate([partition_keys, keys[first_indices]])
    keys = np.concatenate([keys, keys[first_indices]])
    numbers = np.concatenate([numbers, numbers[first_indices]])
    return _pack(partition_keys, keys, numbers, n_buckets)


def _deduplicate_pairs(keys: np.ndarray, numbers: np.ndarray) -> list[np.ndarray]:
    """Drop duplicate (key, document number) pairs, which repeated rows or passages can produce."""
    pairs = pa.table({"key": keys, "number": numbers}).group_by(
        ["key", "number"], False
    )
    return list(map(np.asarray, pairs.aggregate([]).columns))


@releasing
def _group_keys_by_document(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    keys, numbers = _deduplicate_pairs(*_unpack_bucket(batches))
    if len(keys):
        docs, order, offsets = _group(numbers)
        yield pa.record_batch(
            {"number": docs, "keys": Lists(keys[order], offsets).to_arrow()}
        )


def find_shared_keys(
    texts: DataFrame, extract_keys: Callable[[pa.Array], Lists], expected_keys: int
) -> DataFrame:
    """Return, per document ``number``, the distinct ``keys`` that occur more than once overall.

    Documents with no shared keys are omitted. ``extract_keys`` returns the uniformly distributed,
    unsigned keys of each text. ``expected_keys`` sets the number of buckets, so it only affects
    memory per task.
    """
    cores = texts.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(cores, math.ceil(expected_keys / KEYS_PER_BUCKET))

    @releasing
    def bucket_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            keys = extract_keys(batch["text"])
            if len(keys.values):
                numbers = np.repeat(np.asarray(batch["number"]), keys.lengths)
                yield _partition_keys(keys.values, numbers, n_buckets)

    @releasing
    def emit_shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, numbers = _unpack_bucket(batches)
        if len(duplicate_indices := _find_duplicate_indices(keys)):
            keys, numbers = _deduplicate_pairs(
                keys[duplicate_indices], numbers[duplicate_indices]
            )
            yield _pack(mix64(numbers), keys, numbers, n_buckets)

    # Salts depend on batch contents, so sort to keep the row order deterministic on task retries.
    ordered = texts.select("number", "text").sortWithinPartitions("number")
    by_key = ordered.mapInArrow(bucket_keys, _PACKED_SCHEMA).repartitionById(
        n_buckets, "bucket"
    )
    by_document = by_key.mapInArrow(emit_shared_keys, _PACKED_SCHEMA).repartitionById(
        n_buckets, "bucket"
    )
    return by_document.mapInArrow(
        _group_keys_by_document, "number bigint, keys array<bigint>"
    )
