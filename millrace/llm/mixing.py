"""Mix sources by target weight into shards of fixed-length word blocks.

Each source's documents are concatenated in random order and split into blocks. The plan (see
``mixing_plan``) assigns a source and a block index to every slot of every shard, and blocks are
joined to slots on that key. These steps use only word counts; text is not shuffled until the
blocks, their usage or the mixed documents are requested.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import column
from millrace.functions.draws import random_bits
from millrace.functions.numbers import integer_divide
from millrace.llm.documents import NumberedDocuments
from millrace.llm.mixing_plan import SLOT_SCHEMA, MixingPlan, allocate_capped_targets
from millrace.llm.steps import store
from millrace.llm.words import (
    bind,
    in_span,
    merge_spans,
    span,
    extract_span_text,
    split_keeping_separators,
    words,
)
from millrace.operators.ordering import RunningSum, with_running_sums
from millrace.sources.tables import collect_small, create_local_df

MAX_SOURCES = 100_000


def list_sources(docs: DataFrame, source: str = "source") -> list[str | None]:
    """List distinct sources in code point order, null last. Raise if over ``MAX_SOURCES``."""
    sources = docs.select(column(source).cast("string")).distinct()
    return sorted(
        collect_small(sources, MAX_SOURCES)[0].to_pylist(), key=_source_sort_key
    )


def _source_sort_key(name: str | None) -> tuple[bool, str]:
    return name is None, name or ""


class Mixture:
    """A sample of ``total_share`` times the total word count, split across sources by ``weights``.

    No source, and therefore no document, is used more than ``max_epochs`` times. Any shortfall is
    redistributed by weight. Each source contributes its target, rounded down to whole words.

    Null is a valid source, and sources without a weight are excluded. A null or empty text has
    size 0, and a long text can span multiple blocks. Every row counts as a document, including
    duplicates and rows with no id. Empty input produces an empty mixture, and other columns are
    ignored. The result is deterministic for a given input and seed, regardless of partitioning.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Mapping[str | None, float],
        total_share: float = 1.0,
        max_epochs: int = 2,
        block_length: int = 2048,
        shard_blocks: int = 1024,
        source: str = "source",
        seed: int = 0,
    ):
        if min(total_share, seed, *weights.values()) < 0:
            raise ValueError(
                "total_share, the seed and the weights must not be negative"
            )
        if min(max_epochs, block_length, shard_blocks) < 1:
            raise ValueError(
                "max_epochs, block_length and shard_blocks must be at least 1"
            )
        self._docs = NumberedDocuments(docs, ["text", source])
        size = F.size(words("text")).cast("bigint").alias("size")
        doc_sizes = self._docs.select(
            "doc_id", column(source).cast("string").alias("source"), size
        )
        doc_sizes = store(
            doc_sizes.withColumn("row", F.monotonically_increasing_id()), "sizes"
        )

        totals = collect_small(doc_sizes.groupBy("source").sum("size"), MAX_SOURCES)
        size_by_source = dict(zip(*totals.to_pydict().values()))
        names = sorted(size_by_source, key=_source_sort_key)
        sizes = [size_by_source[name] for name in names]
        source_weights = [weights.get(name, 0) for name in names]
        targets = allocate_capped_targets(
            sizes, source_weights, total_share, max_epochs
        )
        sources = create_local_df(
            docs.sparkSession,
            zip(names, range(len(names)), sizes, targets),
            "name string, source_no bigint, source_size bigint, target double",
        )
        self._sized = doc_sizes.join(
            F.broadcast(sources), F.expr("source <=> name")
        ).drop("name")
        plan = MixingPlan(
            np.array(sizes, np.int64),
            np.array(targets, np.int64),
            block_length,
            shard_blocks,
            seed,
        )
        self._pieces = store(self._fill_slots(plan), "mixed_pieces")

    def _fill_slots(self, plan: MixingPlan) -> DataFrame:
        """Return each document ``span`` in each slot, with its offset in the block (``place``)."""

        def generate_slots(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                plan.slots(shard)
                for batch in batches
                for shard in batch["id"].to_pylist()
            )

        non_empty = self._sized.where("size > 0").drop(
            "doc_id", "source_size", "target"
        )
        order = ["source_no", random_bits(plan.seed, "number"), "number"]
        offsets = with_running_sums(
            non_empty, order, [RunningSum("end", F.col("size"), ("source_no",))]
        )
        doc_start = F.col("end") - F.col("size")
        doc_end = F.col("end")
        length = plan.block_length
        blocks = F.explode(
            F.sequence(
                integer_divide(doc_start, length), integer_divide(doc_end - 1, length)
            )
        )
        slots = offsets.sparkSession.range(plan.n_shards).mapInArrow(
            generate_slots, SLOT_SCHEMA
        )
        joined = offsets.withColumn("block", blocks).join(slots, ["source_no", "block"])

        block_start = F.col("block") * length
        start = F.greatest(doc_start, block_start)
        end = F.least(doc_end, block_start + F.col("length"))
        return joined.where(start < end).select(
            *("shard", "slot", "source", "epoch", "row", "number", "size"),
            (start - block_start).alias("place"),
            (end - start).alias("taken"),
            span(start - doc_start, end - doc_start).alias("span"),
        )

    def _pack(self) -> DataFrame:
        """Build the blocks, with ``parts`` listing each document's ``row`` and words ``taken``."""

        # Shuffle each piece as a single string, which is much smaller than an array of words.
        def extract_pieces(annotation: Column) -> dict[str, Column]:
            def add_text(doc_words: Column) -> Column:
                return F.transform(
                    annotation["pieces"],
                    lambda x: x.withField(
                        "text", F.concat_ws(" ", in_span(doc_words, x["span"]))
                    ),
                )

            return {"pieces": bind(words("text"), add_text)}

        def build_block(word_arrays: Column) -> Column:
            def build_part(row: Column, piece_words: Column) -> Column:
                return F.struct(row.alias("row"), F.size(piece_words).alias("taken"))

            parts = F.zip_with("pieces.row", word_arrays, build_part)
            return F.struct(F.flatten(word_arrays).alias("words"), parts.alias("parts"))

        piece_list = F.collect_list(
            F.struct("shard", "slot", "source", "place", "row", "span")
        )
        by_doc = self._pieces.groupBy("row", "number").agg(piece_list.alias("pieces"))
        joined = self._docs.annotate(
            store(by_doc, "pieces"), extract_pieces, "inner", once=True
        )
        pieces = joined.select("doc_id", F.inline_outer("pieces")).repartition(
            "shard", "slot"
        )
        sorted_pieces = F.sort_array(
            F.collect_list(F.struct("place", "row", "doc_id", "text"))
        )
        slots = pieces.groupBy("shard", "slot", "source").agg(
            sorted_pieces.alias("pieces")
        )
        tokenized = F.transform("pieces.text", lambda text: F.split(text, " "))
        packed = F.inline_outer(F.array(bind(tokenized, build_block)))
        doc_ids = F.col("pieces.doc_id").alias("doc_ids")
        return slots.select("shard", "slot", "source", doc_ids, packed)

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source`` per row.

        ``taken`` is the number of words the row contributes to the packed ``blocks``.
        """
        parts = self._pack().select(F.inline_outer("parts"))
        word_counts = store(
            parts.groupBy("row").agg(F.sum("taken").alias("taken")), "taken"
        )
        joined = self._sized.join(word_counts, "row", "left").fillna({"taken": 0})
        return joined.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def blocks(self) -> DataFrame:
        """Return a row per ``shard`` and ``slot``, with ``source``, ``doc_ids`` and ``words``."""
        return self._pack().drop("parts")

    def documents(self) -> DataFrame:
        """Return each document once per epoch that samples it, with only the sampled text.

        A fully sampled document is unchanged. A document that overlaps an unsampled block keeps
        only the words in the sampled blocks.
        """

        def trim_text(annotation: Column) -> dict[str, Column]:
            trimmed = bind(
                split_keeping_separators("text"),
                lambda pieces: extract_span_text(pieces, annotation["spans"]),
            )
            return {
                "text": F.when(annotation["spans"].isNull(), F.col("text")).otherwise(
                    trimmed
                )
            }

        spans = F.when(F.sum("taken") < F.col("size"), F.collect_list("span")).alias(
            "spans"
        )
        samples = self._pieces.groupBy("row", "epoch", "number", "size").agg(spans)
        samples = samples.select("number", merge_spans(F.col("spans")).alias("spans"))
        return self._docs.annotate(
            store(samples, "uses"), trim_text, "inner", once=True
        )
