"""Exact near-duplicate clustering using a Jaccard similarity join on PartEnum signatures.

1. Collapse documents with identical shingle sets into one node.
2. Count and drop shingles that are unique to one node, since they cannot be in any intersection.
3. Compute each node's signatures (see ``partenum``) and bucket the nodes by signature. Every
   similar pair (an edge, or link) shares at least one bucket.
4. Compare each node with its buckets' pivots, their most typical members. This connects a cluster
   of near duplicates of any size with a few comparisons per member.
5. Compare bucket members that are still disconnected in bounded-size tiles (pairs of blocks), so
   no edge is missed. Candidate pairs exist only inside a tile's task, which emits the edges that
   merge two components.

Every edge is verified against the shingle sets, where each shingle is a 64-bit hash. To list edges
instead of components, ``similar_pairs`` skips step 4 and has the tiles emit every edge.
For ``count_links`` the tiles emit one count per node instead.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from millrace.functions.numbers import integer_divide
from millrace.llm.batches import (
    Lists,
    slice_by_size,
    mix64,
    lengths_to_offsets,
    release_memory,
    split_batches,
)
from millrace.llm.components import connected_components, relabel
from millrace.llm.documents import NumberedDocuments
from millrace.llm.partenum import Similarity
from millrace.llm.shared_keys import find_shared_keys
from millrace.llm.steps import store
from millrace.operators.joins import lookup_join
from millrace.operators.ordering import RunningSum, top_n_per_group, with_running_sums

BLOCK_SHINGLES = 200_000
# Per-node overhead added to the shingle count when sizing blocks. Bounds the pairs per tile.
NODE_WEIGHT = 100
PIVOTS_TRIED = 3
SIGNED_AT_ONCE = 200_000

_DIGEST = ["digest", "second_digest"]


def _fingerprint_shingle_sets(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute the size and a 128-bit fingerprint of each document's shingle set."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = similarity.shingles(batch["text"])
            digests = sets.sums(), Lists(mix64(sets.values), sets.offsets).sums()
            digest_cols = {
                name: digest.view(np.int64) for name, digest in zip(_DIGEST, digests)
            }
            id_cols = {name: batch[name] for name in ("number", "doc_id")}
            yield pa.record_batch({**id_cols, "size": sets.lengths, **digest_cols})

    columns = ["number", "doc_id", "size", *_DIGEST]
    return texts.mapInArrow(
        fingerprint_batches, ", ".join(f"{name} bigint" for name in columns)
    )


def _build_set_signatures(
    texts: DataFrame, nodes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the candidate nodes with their shared ``shingles`` and their ``signatures``."""
    n_shared = F.size("shingles").cast("bigint")
    is_candidate = similarity.is_reached(n_shared, F.col("size"), n_shared)
    total_shingles = nodes.agg(F.sum(F.col("size") * F.col("copies"))).first()[0] or 0
    shared = store(
        find_shared_keys(texts, similarity.shingles, total_shingles), "shared_shingles"
    )
    with_sizes = shared.toDF("node", "shingles").join(
        nodes.select("node", "size"), "node"
    )
    candidates = store(with_sizes.where(is_candidate), "sets")

    exploded = candidates.select("node", "size", F.explode("shingles").alias("shingle"))
    counts = (
        exploded.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .where("holders > 1")
    )
    by_node = exploded.join(counts, "shingle").groupBy("node", "size")
    by_node = by_node.agg(
        F.collect_list(F.struct("shingle", "holders")).alias("shingles"),
        (F.sum(F.log("holders")) / F.col("size")).alias("typicality"),
    )

    @F.arrow_udf("array<bigint>")
    def compute_signatures(
        sizes: pa.Array, shingles: pa.Array, freqs: pa.Array
    ) -> pa.Array:
        sizes = np.asarray(sizes)
        chunks = [
            similarity.signatures(
                sizes[rows],
                Lists.from_arrow(shingles[rows]),
                Lists.from_arrow(freqs[rows]).values,
            )
            for rows in slice_by_size(sizes + NODE_WEIGHT, SIGNED_AT_ONCE)
        ]
        release_memory()
        return pa.concat_arrays([chunk.to_arrow() for chunk in chunks])

    return by_node.where(is_candidate).select(
        "node",
        "size",
        "typicality",
        similarity.largest_partner(F.col("size"), n_shared).alias("reach"),
        F.col("shingles.shingle").alias("shingles"),
        compute_signatures("size", "shingles.shingle", "shingles.holders").alias(
            "signatures"
        ),
    )


def _explode_signatures(sets: DataFrame) -> DataFrame:
    return sets.withColumn("signature", F.explode("signatures")).drop(
        "shingles", "signatures"
    )


def _find_pivot_edges(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return verified edges from each node to the pivots that occur most often in its buckets."""
    members = _explode_signatures(sets)
    buckets = members.groupBy("signature").agg(
        F.max_by("node", "typicality").alias("other"), F.count("*").alias("bucket_size")
    )
    candidates = members.join(buckets.where("bucket_size > 1"), "signature").where(
        "node != other"
    )
    counts = candidates.groupBy(F.col("node").alias("one"), "other").count()
    pairs = top_n_per_group(
        counts, ["one"], [F.desc("count"), "other"], PIVOTS_TRIED, "choice"
    )
    for side in ("one", "other"):
        lookup = sets.select("node", "size", "shingles").toDF(
            side, f"{side}_size", f"{side}_set"
        )
        pairs = pairs.join(lookup, side)
    overlap = F.size(F.array_intersect("one_set", "other_set")).cast("bigint")
    is_similar = similarity.is_reached(overlap, F.col("one_size"), F.col("other_size"))
    return pairs.where(is_similar).select("one", "other")


def _find_unresolved_members(sets: DataFrame, labels: DataFrame) -> DataFrame:
    """Return members of multi-component buckets, flagging those outside the pivot's component."""
    members = _explode_signatures(
        relabel(sets.withColumn("label", F.col("node")), "label", labels)
    )
    buckets = members.groupBy("signature").agg(
        F.max_by("label", "typicality").alias("main_label"),
        (F.min("label") != F.max("label")).alias("is_split"),
        F.count("*").alias("bucket_size"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
    )
    split_buckets = store(buckets.where("is_split"), "split_buckets")
    joined = lookup_join(members, split_buckets, ["signature"], "inner")
    return joined.where("least_size <= reach AND size <= most_reach").select(
        "signature",
        "bucket_size",
        "node",
        "label",
        "size",
        "reach",
        (F.col("label") != F.col("main_label")).alias("is_outsider"),
    )


def _find_all_candidate_members(sets: DataFrame) -> DataFrame:
    """Materialize the members of all multi-node buckets, with each node as its own component."""
    empty_labels = sets.select("node", F.col("node").alias("label")).limit(0)
    return store(_find_unresolved_members(sets, empty_labels), "unsettled")


def _assign_blocks(members: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each node a ``block`` and list every ``other_block`` that may contain a new match.

    Nodes are ordered by their largest bucket, then by component, to co-locate likely matches.
    Candidate blocks are computed once per component and block rather than per node. Nodes in a
    bucket's pivot component are only paired with blocks that have members outside that component.
    """
    largest_bucket = F.max(F.struct("bucket_size", "signature"))["signature"].alias(
        "home"
    )
    nodes = members.groupBy("node", "label", "size").agg(largest_bucket)
    running_weight = RunningSum("weight", F.col("size") + NODE_WEIGHT)
    weighted = with_running_sums(nodes, ["home", "label", "node"], [running_weight])
    block = integer_divide(F.col("weight"), block_shingles).alias("block")
    blocks = store(weighted.select("node", "label", block), "blocks")
    probes = (
        lookup_join(members, blocks.drop("label"), ["node"], "inner")
        .groupBy("signature", "is_outsider", "block", "label")
        .agg(F.min("size").alias("size"), F.max("reach").alias("reach"))
    )

    targets = probes.groupBy(
        "signature", F.col("block").alias("other_block"), "is_outsider"
    ).agg(
        F.when(F.min("label") == F.max("label"), F.min("label")).alias("only_label"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
    )
    probe_flags = F.when(F.col("is_outsider"), F.lit([True, False])).otherwise(
        F.lit([True])
    )
    targets = targets.withColumn("is_outsider", F.explode(probe_flags))
    candidates = probes.join(targets, ["signature", "is_outsider"]).where(
        "NOT label <=> only_label AND least_size <= reach AND size <= most_reach"
    )
    block_pairs = candidates.select("label", "block", "other_block").distinct()
    return blocks.join(block_pairs, ["label", "block"])


def _iter_similar_rows(
    tile: pa.Table, similarity: Similarity, labels: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield row indexes of a one- or two-block tile, each with the later rows that match it.

    Rows in the same component are not compared. The caller may merge ``labels`` while iterating.
    """
    blocks, sizes, limits = (
        np.asarray(tile[name]) for name in ("block", "size", "reach")
    )
    sets = Lists.from_arrow(tile["shingles"])
    signatures = Lists.from_arrow(tile["signatures"])
    sets = Lists(np.unique(sets.values, return_inverse=True)[1], sets.offsets)
    bucket_ids = np.unique(signatures.values, return_inverse=True)[1]
    row_ids = np.repeat(np.arange(len(tile)), signatures.lengths)
    rows_by_bucket = Lists(
        row_ids[np.argsort(bucket_ids)], lengths_to_offsets(np.bincount(bucket_ids))
    )
    buckets_by_row = Lists(bucket_ids, signatures.offsets)
    # Compare each pair only once, from the row that sorts first.
    order = (
        np.arange(len(tile)) if blocks[0] == tile["other_block"][0].as_py() else blocks
    )

    in_current_set = np.zeros(len(sets.values), bool)
    for row in np.flatnonzero(order < order.max()):
        is_candidate = np.zeros(len(tile), bool)
        is_candidate[rows_by_bucket.take(buckets_by_row.row(row)).values] = True
        is_candidate &= (order > order[row]) & (labels != labels[row])
        candidates = np.flatnonzero(
            is_candidate & (sizes <= limits[row]) & (sizes[row] <= limits)
        )
        if not len(candidates):
            continue
        candidate_sets = sets.take(candidates)
        in_current_set[sets.row(row)] = True
        overlaps = Lists(
            in_current_set[candidate_sets.values], candidate_sets.offsets
        ).sums()
        in_current_set[sets.row(row)] = False
        yield row, candidates[
            similarity.is_reached(overlaps, sizes[row], sizes[candidates])
        ]


def _join_tile(tile: pa.Table, similarity: Similarity, every_link: bool) -> pa.Table:
    """Return edges between a tile's components: all if ``every_link``, else a spanning forest."""
    labels = np.asarray(tile["label"]).copy()
    edges = []
    for row, matches in _iter_similar_rows(tile, similarity, labels):
        matched_labels = np.unique(labels[matches])
        edges += [(labels[row], label) for label in matched_labels]
        if not every_link:
            labels[np.isin(labels, matched_labels)] = labels[row]
    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"one": src, "other": dst})


def _count_tile_matches(tile: pa.Table, similarity: Similarity) -> pa.Table:
    """For each node in a tile, sum the document counts of the nodes it matches in that tile."""
    copies = np.asarray(tile["copies"])
    match_counts = np.zeros(len(tile), np.int64)
    for row, matches in _iter_similar_rows(tile, similarity, np.asarray(tile["node"])):
        match_counts[row] += copies[matches].sum()
        match_counts[matches] += copies[row]
    return pa.table({"node": tile["node"], "linked_rows": match_counts}).filter(
        match_counts > 0
    )


def _group_by_tile(
    sets: DataFrame, unresolved: DataFrame, block_shingles: int
) -> GroupedData:
    nodes = _assign_blocks(unresolved, block_shingles).join(
        sets.drop("typicality"), "node"
    )
    return nodes.withColumn(
        "tile", F.sort_array(F.array("block", "other_block"))
    ).groupBy("tile")


def _remaining_links(
    sets: DataFrame,
    unresolved: DataFrame,
    similarity: Similarity,
    block_shingles: int,
    every_link: bool = False,
) -> DataFrame:
    def join_tile(tile: pa.Table) -> pa.Table:
        return _join_tile(tile, similarity, every_link)

    tiles = _group_by_tile(sets, unresolved, block_shingles)
    return tiles.applyInArrow(join_tile, "one bigint, other bigint")


def _doc_sort_key() -> Column:
    """Build a sort key that orders rows by ``doc_id`` (nulls last), then by ``number``."""
    return F.struct(F.col("doc_id").isNull().alias("has_no_id"), "doc_id", "number")


def _prepare_join_inputs(
    docs: NumberedDocuments, similarity: Similarity
) -> tuple[DataFrame, ...]:
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    rows = store(_fingerprint_shingle_sets(texts, similarity), "set_digests")
    by_digest = rows.where("size > 0").groupBy(*_DIGEST, "size")
    nodes = by_digest.agg(
        F.min(_doc_sort_key()).alias("first"), F.count("*").alias("copies")
    )
    nodes = store(nodes.withColumn("node", F.col("first.number")), "distinct_sets")
    return (
        rows,
        nodes,
        store(_build_set_signatures(texts, nodes, similarity), "signed_sets"),
    )


def _assign_components(
    docs: NumberedDocuments, similarity: Similarity, block_shingles: int
) -> DataFrame:
    """Annotate each row with its connected component's ``first`` document and row count."""
    rows, nodes, sets = _prepare_join_inputs(docs, similarity)
    labels = connected_components(_find_pivot_edges(sets, similarity))
    nodes = relabel(nodes, "node", labels)
    unresolved = store(_find_unresolved_members(sets, labels), "unsettled")
    if not unresolved.isEmpty():
        edges = _remaining_links(sets, unresolved, similarity, block_shingles)
        nodes = relabel(nodes, "node", connected_components(edges))

    aggs = F.min("first").alias("first"), F.sum("copies").alias("component_size")
    components = store(
        nodes.groupBy("node").agg(*aggs).where("component_size > 1"), "groups"
    )
    lookup = lookup_join(
        nodes.select(*_DIGEST, "node"), components, ["node"], "inner"
    ).drop("node")
    return lookup_join(rows, store(lookup, "grouped_sets"), _DIGEST).withColumns(
        {
            "first": F.coalesce("first", _doc_sort_key()),
            "component_size": F.coalesce("component_size", F.lit(1)),
        }
    )


def find_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for every row.

    The component id is the smallest ``doc_id`` in the row's connected component, including its own,
    and is null only if all of them are null. Texts are compared in full; a null text or one with no
    words matches nothing. Duplicate rows are treated like any other exact duplicate, but a shared
    id alone is not a match. Other columns are ignored, and empty input returns an empty result.
    ``block_shingles`` bounds per-task memory and does not affect the result.
    """
    return _assign_components(
        NumberedDocuments(docs), similarity, block_shingles
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.col("first.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Keep the row with the smallest id in each component. Duplicate rows are kept only once."""
    numbered = NumberedDocuments(docs)
    duplicates = _assign_components(numbered, similarity, block_shingles).where(
        "number != first.number"
    )
    return numbered.without(
        store(duplicates.select("number").distinct(), "duplicates"), once=True
    )


class SimilarPairs(NamedTuple):
    """Similarity join result. ``links`` holds edges between representatives, with ``one < other``.
    ``members`` maps each row's ``doc_id`` to the ``representative`` of its shingle set.
    """

    links: DataFrame
    members: DataFrame


def similar_pairs(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_shingles: int = BLOCK_SHINGLES,
) -> SimilarPairs:
    """Return each similar pair of distinct shingle sets once. Identical sets are not paired.

    A set's representative is the number of its first document, which equals the ``doc_id`` unless
    that is null or duplicated. A text with no words has no representative. The edge count is
    quadratic in cluster size, so use ``find_near_duplicates`` if only the components are needed.
    """
    rows, nodes, sets = _prepare_join_inputs(NumberedDocuments(docs), similarity)
    candidates = _find_all_candidate_members(sets)
    edges = _remaining_links(
        sets, candidates, similarity, block_shingles, every_link=True
    )
    members = rows.join(nodes.select(*_DIGEST, "node"), _DIGEST, "left")
    return SimilarPairs(
        edges.select(F.least("one", "other"), F.greatest("one", "other")).toDF(
            "one", "other"
        ),
        members.select("doc_id", F.col("node").alias("representative")),
    )


def count_links(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_links``, the number of other rows it matches.

    Exact duplicates count, including duplicate rows. A null text or one with no words matches
    nothing. Other columns are ignored, and empty input returns an empty result. Pairs are
    aggregated within each tile and never shuffled, but all distinct sets in a cluster are compared
    pairwise, which ``find_near_duplicates`` avoids.
    """

    def count_matches(tile: pa.Table) -> pa.Table:
        return _count_tile_matches(tile, similarity)

    rows, nodes, sets = _prepare_join_inputs(NumberedDocuments(docs), similarity)
    weighted_sets = sets.join(nodes.select("node", "copies"), "node")
    tiles = _group_by_tile(
        weighted_sets, _find_all_candidate_members(sets), block_shingles
    )
    near_counts = tiles.applyInArrow(count_matches, "node bigint, linked_rows bigint")
    exact_counts = nodes.where("copies > 1").select("node", F.col("copies") - 1)
    totals = (
        near_counts.union(exact_counts)
        .groupBy("node")
        .agg(F.sum("linked_rows").alias("n_links"))
    )
    link_counts = store(
        totals.join(nodes, "node").select(*_DIGEST, "n_links"), "link_counts"
    )
    return (
        lookup_join(rows, link_counts, _DIGEST)
        .select("doc_id", "n_links")
        .fillna({"n_links": 0})
    )
