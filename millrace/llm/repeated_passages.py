"""Exact substring deduplication: remove long word sequences that repeat anywhere in a corpus.

Matches are found with one FM-index per shard. Sharding by document would require searching for
every document in every shard. Sharding by anchor instead (see ``anchors``) co-locates all
occurrences of a window and keeps the work linear:

1. Compare anchors across all documents. A passage with a unique anchor has no duplicates.
2. Deduplicate and count identical passages, then partition them by anchor.
3. Index each shard and stream its passages through the index. Emit the matched interval wherever
   the matching statistics reach the window length.
4. Join the intervals back to all occurrences of their passages and merge them per document.

If a skewed anchor has too many distinct passages for one shard, they are split into individual
windows, which are sharded by content hash.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.anchors import AnchoredTexts
from millrace.llm.batches import Lists, TokenizedTexts, split_batches
from millrace.llm.documents import NumberedDocuments
from millrace.llm.fm_index import FmIndex
from millrace.llm.shared_keys import find_shared_keys
from millrace.llm.steps import store
from millrace.llm.words import (
    count_covered_words,
    remove_spans,
    merge_spans,
    coalesce_spans,
    span,
    words,
)
from millrace.operators.joins import lookup_join

WINDOW_WORDS = 35
SHARD_BYTES = 4 * 2**20


def _find_candidate_occurrences(texts: DataFrame, width: int) -> DataFrame:
    """Find passages with shared anchors. Only the first copy in each batch includes the text."""

    def get_anchors(batch: pa.Array) -> Lists:
        return AnchoredTexts(batch, width).anchors()

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            anchor_keys = Lists.from_arrow(batch["keys"]).values.view(np.uint64)
            candidates = AnchoredTexts(batch["text"], width).passages(anchor_keys)
            digests = list(map(xxhash.xxh3_128_digest, candidates.contents))
            text_by_digest = dict(zip(digests, candidates.contents))
            yield pa.record_batch(
                {
                    "owner": batch["number"].take(candidates.texts),
                    "offset": candidates.offsets,
                    "anchor": candidates.anchors.view(np.int64),
                    "digest": pa.array(digests, pa.binary()),
                    "text": pa.array(
                        [text_by_digest.pop(d, None) for d in digests], pa.string()
                    ),
                }
            )

    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shared = store(
        find_shared_keys(texts, get_anchors, text_bytes // width), "shared_anchors"
    )
    passages = lookup_join(texts, shared, ["number"], "inner").mapInArrow(
        extract_passages,
        "owner bigint, offset bigint, anchor bigint, digest binary, text string",
    )
    return passages.withColumn("copies", F.lit(1))


def _deduplicate_passages(occurrences: DataFrame) -> DataFrame:
    distinct = occurrences.groupBy("anchor", "digest").agg(
        F.sum("copies").alias("copies"), F.first("text", ignorenulls=True).alias("text")
    )
    return store(distinct.withColumn("n_bytes", F.octet_length("text")), "passages")


def _explode_windows(passages: DataFrame, width: int) -> DataFrame:
    """Explode passages into one occurrence per window, anchored by the hash of its full text."""
    tokens = passages.select(
        F.col("digest").alias("owner"), "copies", words("text").alias("words")
    )
    offsets = F.explode(F.sequence(F.lit(0), F.size("words") - width)).alias("offset")
    text = F.array_join(F.slice("words", F.col("offset") + 1, width), " ")
    windows = tokens.select("*", offsets).withColumn("text", text).drop("words")
    return windows.withColumns(
        {"anchor": F.xxhash64("text"), "digest": F.unhex(F.md5("text"))}
    )


def _search_shard(shard: pa.Table, width: int) -> pa.RecordBatch:
    """Find intervals of at least ``width`` words that occur more than once in the shard."""
    tokens = TokenizedTexts(shard["text"].combine_chunks())
    passages = Lists(
        np.asarray(tokens.to_arrow().dictionary_encode().indices) + 1, tokens.offsets
    )
    # A passage always matches itself, which counts as a duplicate only if it has multiple copies.
    min_occurrences = np.where(np.asarray(shard["copies"]) > 1, 1, 2)
    lengths = FmIndex(passages).matching_statistics(passages, min_occurrences)
    starts = np.flatnonzero(lengths >= width)
    starts = starts[np.diff(starts + lengths[starts], prepend=0) > 0]
    rows = np.searchsorted(passages.offsets, starts, "right") - 1
    offsets = starts - passages.offsets[rows]
    digests = shard["digest"].combine_chunks().take(rows)
    return pa.record_batch(
        {"digest": digests, "start": offsets, "end": offsets + lengths[starts]}
    )


def _search_passages(passages: DataFrame, width: int, shard_bytes: int) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if shard := list(batches):
            yield _search_shard(pa.Table.from_batches(shard), width)

    cores = passages.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        cores, math.ceil((passages.agg(F.sum("n_bytes")).first()[0] or 0) / shard_bytes)
    )
    sharded = passages.repartitionById(
        n_shards, F.pmod("anchor", F.lit(n_shards)).cast("int")
    )
    return sharded.select("digest", "copies", "text").mapInArrow(
        search_partition, "digest binary, start bigint, end bigint"
    )


def _map_intervals_to_owners(intervals: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Convert passage-relative intervals to positions in each owner that contains the passage."""
    joined = occurrences.select("owner", "offset", "digest").join(intervals, "digest")
    shifted = ((F.col("offset") + F.col(name)).alias(name) for name in ("start", "end"))
    return joined.select("owner", *shifted)


def _find_repeated_intervals(
    passages: DataFrame, width: int, shard_bytes: int
) -> DataFrame:
    anchor_sizes = passages.groupBy("anchor").agg(F.sum("n_bytes").alias("load"))
    skewed_anchors = store(
        anchor_sizes.where(F.col("load") > shard_bytes // 4), "crowded_anchors"
    )
    if skewed_anchors.isEmpty():
        return _search_passages(passages, width, shard_bytes)
    flagged = lookup_join(passages, skewed_anchors, ["anchor"])
    windows = store(
        _explode_windows(flagged.where("load IS NOT NULL"), width), "windows"
    )
    skewed_intervals = _map_intervals_to_owners(
        _search_passages(_deduplicate_passages(windows), width, shard_bytes), windows
    )
    regular_intervals = _search_passages(
        flagged.where("load IS NULL"), width, shard_bytes
    )
    return store(regular_intervals, "intervals").union(
        store(skewed_intervals, "intervals")
    )


def _find_repeated_spans(
    docs: NumberedDocuments, width: int, shard_bytes: int
) -> DataFrame:
    if width < 1:
        raise ValueError(f"a window needs at least one word, got {width}")
    occurrences = store(
        _find_candidate_occurrences(docs.select("text"), width), "occurrences"
    )
    intervals = _find_repeated_intervals(
        _deduplicate_passages(occurrences), width, shard_bytes
    )
    spans = F.collect_set(span(F.col("start"), F.col("end"))).alias("spans")
    doc_spans = (
        _map_intervals_to_owners(intervals, occurrences)
        .groupBy(F.col("owner").alias("number"))
        .agg(spans)
    )
    return store(
        doc_spans.withColumn("spans", merge_spans(F.col("spans"))), "repeated_spans"
    )


def remove_repeated_passages(
    docs: DataFrame, width: int = WINDOW_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove from ``text`` all words covered by a window that occurs more than once in the corpus.

    A window is ``width`` consecutive words, matched exactly but ignoring the whitespace between
    them. All occurrences are removed, including the first, repeats within a document and those in
    duplicate rows. Adds or replaces ``removed_spans`` (word offsets into the input) and
    ``n_removed``.

    Every row is returned regardless of its id. Texts without repeats, including nulls, and all
    other columns are unchanged. ``shard_bytes`` limits memory per task and does not affect the
    result.
    """

    def build_output_columns(match: Column) -> dict[str, Column]:
        spans = coalesce_spans(match["spans"])
        return {
            "text": remove_spans(F.col("text"), spans),
            "removed_spans": spans,
            "n_removed": count_covered_words(spans),
        }

    numbered = NumberedDocuments(docs)
    return numbered.annotate(
        _find_repeated_spans(numbered, width, shard_bytes), build_output_columns
    )
