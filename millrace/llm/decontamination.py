"""Finding benchmark passages in training documents, with built-in functions alone.

The benchmark's word windows are hashed and broadcast. Every window of every document is probed
against them in the scan, and a hit counts only if the words themselves agree. Only hits are
shuffled. A benchmark that is too large for one broadcast is probed in several passes.
"""

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.documents import NumberedDocuments
from millrace.llm.steps import store
from millrace.llm.words import (
    count_covered_words,
    remove_spans,
    merge_spans,
    span,
    words,
)
from millrace.operators.joins import measure_bytes

# What separates words: all of ASCII but for digits and letters.
SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
WINDOW_WORDS = 10
BROADCAST_BYTES = 64 * 2**20


def _normalized_words() -> Column:
    """The words of ``text`` with A to Z in lower case."""
    return words(
        F.translate("text", string.ascii_uppercase, string.ascii_lowercase), SEPARATORS
    )


def _build_benchmark_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """Each distinct window with the items that have it."""
    items = benchmark.select("item_id", _normalized_words().alias("words")).where(
        F.size("words") > 0
    )
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))
    each = items.select("*", F.explode(starts).alias("start"))
    windows = each.groupBy(F.slice("words", "start", width).alias("window"))
    return windows.agg(F.collect_set("item_id").alias("items")).withColumns(
        {
            "window_hash": F.xxhash64("window"),
            "opening_hash": F.xxhash64(F.col("window")[0]),
            "length": F.size("window"),
        }
    )


def _match_windows(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Every document's number of words, the spans of its hits and their items.

    A word is first looked up among those that open a window, which tells the lengths to try
    there. Short items thus cost nothing at the places where they cannot start.
    """
    openings = windows.groupBy("opening_hash").agg(
        F.collect_set("length").alias("lengths")
    )
    places = texts.select("number", _normalized_words().alias("words")).select(
        "*", F.posexplode_outer("words").alias("start", "word")
    )
    here = F.slice("words", F.col("start") + 1, F.col("tried"))
    probed = (
        places.join(
            F.broadcast(openings), F.xxhash64("word") == F.col("opening_hash"), "left"
        )
        .select("number", "words", "start", F.explode_outer("lengths").alias("tried"))
        .join(F.broadcast(windows), F.xxhash64(here) == F.col("window_hash"), "left")
    )
    is_hit = F.col("window").isNotNull() & (F.col("window") == here)
    # The first place of each document stays too, so that documents without a hit are counted.
    noted = probed.where(is_hit | (F.coalesce("start", F.lit(0)) == 0)).select(
        "number",
        F.size("words").cast("bigint").alias("n_words"),
        F.when(is_hit, span(F.col("start"), F.col("start") + F.col("length"))).alias(
            "hit"
        ),
        F.when(is_hit, F.col("items")).alias("items"),
    )
    return _aggregate_hits(noted, F.collect_set("hit"))


def _aggregate_hits(hits: DataFrame, spans: Column) -> DataFrame:
    items = F.sort_array(F.array_distinct(F.flatten(F.collect_set("items"))))
    gathered = hits.groupBy("number", "n_words").agg(
        spans.alias("spans"), items.alias("items")
    )
    return gathered.withColumn("spans", merge_spans(F.col("spans")))


def _find_benchmark_hits(
    docs: NumberedDocuments, benchmark: DataFrame, width: int, broadcast_bytes: int
) -> DataFrame:
    if width < 1:
        raise ValueError(f"a window needs at least one word, got {width}")
    windows = store(_build_benchmark_windows(benchmark, width), "benchmark_windows")
    passes = max(1, math.ceil(measure_bytes(windows) / broadcast_bytes))
    parts = (
        windows.where(F.pmod("window_hash", F.lit(passes)) == part)
        for part in range(passes)
    )
    found = [
        store(_match_windows(docs.select("text"), part), "benchmark_hits")
        for part in parts
    ]
    if passes == 1:
        return found[0]
    together = _aggregate_hits(
        reduce(DataFrame.union, found), F.flatten(F.collect_list("spans"))
    )
    return store(together, "benchmark_hits")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Append ``n_words``, ``n_hit``, ``hit_spans`` and ``item_ids`` to every document.

    ``benchmark`` has ``item_id`` and ``text``. A window is ``width`` consecutive words of an item,
    or all of a shorter item; an item without words has none. A word inside any occurrence of a
    window is hit. An item without an id causes hits, but is not listed.

    Texts are read whole, and null has no words. Every row gets the result of its own text, also
    one with a null or repeated id. An empty benchmark hits nothing. Columns with these four names
    are replaced and all others stay.
    """
    numbered = NumberedDocuments(docs)
    return numbered.annotate(
        _find_benchmark_hits(numbered, benchmark, width, broadcast_bytes),
        lambda found: {
            "n_words": found["n_words"],
            "n_hit": count_covered_words(found["spans"]),
            "hit_spans": found["spans"],
            "item_ids": found["items"],
        },
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: str = "documents",
    width: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Remove the ``"documents"`` that have a hit, or only the hit ``"spans"`` of their texts.

    Hits are those of ``find_contamination``. All other rows come back exactly as they were.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove is 'documents' or 'spans', not {remove!r}")
    numbered = NumberedDocuments(docs)
    found = _find_benchmark_hits(numbered, benchmark, width, broadcast_bytes)
    hit = found.where(F.size("spans") > 0).select("number", "spans")
    if remove == "documents":
        return numbered.without(hit)
    return numbered.annotate(
        hit, lambda own: {"text": remove_spans(F.col("text"), own["spans"], SEPARATORS)}
    )
