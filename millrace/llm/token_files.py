"""Store token ids in compressed binary files with random access to individual documents.

Each document is one zstandard frame. All frames share a dictionary that is trained on serialized
id arrays, so that even short documents compress well. An output folder contains:

- ``shards/*.zst``: concatenated frames, sorted by ascending ``doc_id``;
- ``index``: one Parquet row per document with its shard, byte offset and length;
- ``dictionary``: the shared compression dictionary;
- ``manifest.json``: the dictionary hash, the token id dtype and the token count of each shard.

The manifest is written last and marks the folder as complete. Each task attempt writes a uniquely
named shard file that is only read through committed index rows, so failed attempts are harmless.
"""

import hashlib
import json
import math
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, chain, groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import storage
from millrace.functions.columns import constant
from millrace.llm.batches import (
    SLICE_BYTES,
    slice_by_size,
    lengths_to_offsets,
    releasing,
    split_batches,
)
from millrace.llm.steps import fit_on_sample, step
from millrace.llm.token_encoder import TokenEncoder
from millrace.operators.sampling import bottom_k_sample

DICTIONARY_BYTES = 110 * 2**10
DICTIONARY_DOCUMENTS = 500
DICTIONARY_TEXT_BYTES = 4 * 2**20
COMPRESSION_LEVEL = 3
SHARD_TEXT_BYTES = 128 * 2**20

_INDEX_SCHEMA = (
    "doc_id bigint, shard bigint, file string, offset bigint, n_bytes bigint, "
    "tokens_before bigint, n_tokens bigint"
)


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a PyArrow filesystem and path."""
    if folder.startswith("file:"):
        return LocalFileSystem(), folder.removeprefix("file:")
    return FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def _train_dictionary(samples: list[bytes]) -> bytes:
    """Train a compression dictionary, falling back to the raw samples if there are too few."""
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=256, d=6
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _fit_encoding_metadata(
    sample: pa.Table, definition: str, end_id: int
) -> dict[str, bytes]:
    """Return the trained dictionary, plus the token id dtype and mean text size as JSON."""
    encoder = TokenEncoder(definition, end_id)
    texts = sample["text"].combine_chunks()
    mean_bytes = texts.nbytes / len(texts) if len(texts) else DICTIONARY_TEXT_BYTES
    metadata_json = json.dumps([encoder.id_type, mean_bytes]).encode()
    return {
        "dictionary": _train_dictionary(encoder.serialize(texts)),
        "facts": metadata_json,
    }


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    encoder: TokenEncoder,
    dictionary: bytes,
) -> Iterator[pa.RecordBatch]:
    """Write one partition's documents to a new shard file and yield their index rows."""
    shard_id = TaskContext.get().partitionId()
    file_name = f"{shard_id:06d}-{uuid.uuid4().hex[:12]}.zst"
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    compressor = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, zstd_dict, write_checksum=True
    )
    file_system, path = _resolve_filesystem(folder)
    byte_offset = token_offset = 0
    with file_system.open_output_stream(
        f"{path}/{file_name}", compression=None
    ) as file:
        for batch in split_batches(batches):
            arrays = encoder.serialize(batch["text"])
            frames = [compressor.compress(ids) for ids in arrays]
            file.write(b"".join(frames))
            n_bytes = np.fromiter(map(len, frames), np.int64)
            n_tokens = (
                np.fromiter(map(len, arrays), np.int64)
                // np.dtype(encoder.id_type).itemsize
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": pa.repeat(shard_id, len(batch)),
                    "file": pa.repeat(file_name, len(batch)),
                    "offset": byte_offset + lengths_to_offsets(n_bytes)[:-1],
                    "n_bytes": n_bytes,
                    "tokens_before": token_offset + lengths_to_offsets(n_tokens)[:-1],
                    "n_tokens": n_tokens,
                }
            )
            byte_offset += n_bytes.sum()
            token_offset += n_tokens.sum()


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> None:
    """Tokenize each text without truncation, append ``end_id``, and write the ids to a new folder.

    All rows are written, including duplicates. Null ``doc_id`` values sort last, and ties are
    broken by a hash of the text. Null or empty text encodes to just ``end_id``. Other columns are
    ignored, and empty input produces a complete folder with no shards. The dictionary is trained
    on a sample of ``DICTIONARY_DOCUMENTS`` documents, which only affects file sizes.
    """
    spark = docs.sparkSession
    if storage.list_names(spark, folder):
        raise FileExistsError(folder)
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    n_docs = texts.count()
    sample = bottom_k_sample(texts, ["doc_id"], DICTIONARY_DOCUMENTS, 0, n_docs)
    fit_metadata = partial(_fit_encoding_metadata, definition=definition, end_id=end_id)
    metadata = fit_on_sample(sample, DICTIONARY_TEXT_BYTES, fit_metadata)
    dictionary, (id_type, mean_bytes) = metadata["dictionary"], json.loads(
        metadata["facts"]
    )
    storage.write_bytes(spark, f"{folder}/dictionary", dictionary)
    storage.make_folder(
        spark, shard_folder := storage.qualify_path(spark, f"{folder}/shards")
    )

    @releasing
    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first := next(batches, None)) is not None:
            encoder = TokenEncoder(definition, end_id)
            yield from _write_shard(
                chain([first], batches), shard_folder, encoder, dictionary
            )

    parallelism = spark.sparkContext.defaultParallelism
    n_shards = parallelism * max(
        1, math.ceil(n_docs * mean_bytes / shard_text_bytes / parallelism)
    )
    # Sort by a hash instead of the full text. The input partition id lets duplicates span shards.
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    df = texts.withColumn("origin", F.spark_partition_id())
    df = df.repartitionByRange(n_shards, *sort_keys, "origin").sortWithinPartitions(
        *sort_keys
    )
    with step(spark):
        df.drop("origin").mapInArrow(write_partition, _INDEX_SCHEMA).write.parquet(
            f"{folder}/index"
        )

    totals = dict(_read_index(spark, folder).groupBy("shard").sum("n_tokens").collect())
    manifest = {
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "tokenizer_sha256": hashlib.sha256(definition.encode()).hexdigest(),
        "id_type": id_type,
        "end_id": end_id,
        "shard_tokens": [
            totals.get(shard, 0) for shard in range(max(totals, default=-1) + 1)
        ],
    }
    storage.write_json(spark, f"{folder}/manifest.json", manifest)


def _read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def _read_frames(entries: pa.RecordBatch, folder: str) -> Iterator[bytes]:
    """Yield the frame for each index entry, fetching contiguous frames in a single read."""
    file_system, path = _resolve_filesystem(folder)
    sizes = np.asarray(entries["n_bytes"])
    offsets = np.asarray(entries["offset"])
    # File offset minus cumulative bytes requested is constant across contiguous frames.
    byte_ranges = zip(
        entries["file"].to_pylist(),
        offsets - lengths_to_offsets(sizes)[:-1],
        offsets,
        sizes,
    )
    for (file_name, _), contiguous_ranges in groupby(byte_ranges, itemgetter(0, 1)):
        _, _, starts, lengths = zip(*contiguous_ranges)
        with file_system.open_input_file(f"{path}/{file_name}") as file:
            content = file.read_at(sum(lengths), starts[0])
        for start, length in zip(starts, lengths):
            yield content[start - starts[0] : start - starts[0] + length]


def read_token_files(
    spark: SparkSession, folder: str, where: Column | None = None
) -> DataFrame:
    """Read a folder's documents as ``doc_id``, ``start``, ``n_bytes``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset, ``n_bytes`` is its compressed size, and ``ids``
    holds little-endian unsigned 32-bit integers. The ``where`` predicate can use any column except
    ``ids`` and is pushed down to the index, so only matching frames are read. A dictionary hash
    or frame checksum mismatch raises an error.
    """
    manifest = storage.read_json(spark, f"{folder}/manifest.json")
    dictionary = storage.read_bytes(spark, f"{folder}/dictionary")
    if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
        raise ValueError(f"the shards in {folder} were made with another dictionary")
    shard_folder = storage.qualify_path(spark, f"{folder}/shards")
    id_type = manifest["id_type"]
    shard_offsets = constant(
        list(accumulate(manifest["shard_tokens"], initial=0)), "array<bigint>"
    )
    token_offset = F.get(shard_offsets, F.col("shard").cast("int")) + F.col(
        "tokens_before"
    )
    index = _read_index(spark, folder).withColumn("start", token_offset)

    @releasing
    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )
        for batch in batches:
            for row_slice in slice_by_size(
                4 * np.asarray(batch["n_tokens"]), SLICE_BYTES
            ):
                frames = _read_frames(batch[row_slice], shard_folder)
                arrays = [
                    np.frombuffer(decompressor.decompress(f), id_type) for f in frames
                ]
                yield (
                    batch[row_slice]
                    .select(["doc_id", "start", "n_bytes"])
                    .append_column("n_tokens", pa.array(map(len, arrays), pa.int64()))
                    .append_column(
                        "ids", pa.array(ids.astype("<u4").tobytes() for ids in arrays)
                    )
                )

    filtered_index = index if where is None else index.where(where)
    schema = "doc_id bigint, start bigint, n_bytes bigint, n_tokens bigint, ids binary"
    return filtered_index.mapInArrow(read_partition, schema)
