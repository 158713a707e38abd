"""Word shingles and their PartEnum signatures.

Based on Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins" (2006).
Within each band of set sizes, the shingle domain is partitioned into parts, and each part into
three pieces. A signature hashes a set's shingles in two of a part's three pieces. Two sets share
a signature for every part in which they differ by at most one shingle, and similar sets have too
few differences to exceed that in every part.

This implementation uses more parts than the guarantee requires, so each set can emit only its
rarest signatures. As a result, boilerplate text rarely makes unrelated documents candidates.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millrace.llm.batches import (
    Lists,
    TokenizedTexts,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    rolling_hashes,
)

PIECES = 3
SPARE_PARTS = 16
_EMPTY = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Similarity:
    """A Jaccard similarity threshold of ``percent`` over sets of ``words``-word shingles.

    The size-based methods accept both NumPy arrays and Spark columns.
    """

    words: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "words must be at least 1, and percent must lie in (0, 100]"
            )

    def shingles(self, texts: pa.Array) -> Lists:
        """Return the distinct shingle hashes of each text after ASCII lowercasing.

        A text shorter than the shingle length yields one shingle; a text with no words yields none.
        """
        tokens = TokenizedTexts(pc.ascii_lower(texts))
        word_counts = np.diff(tokens.offsets)
        # Zero-pad each text to complete short shingles and keep them from crossing text boundaries.
        starts = lengths_to_offsets(word_counts + self.words)
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], word_counts)] = tokens.hashes()
        sizes = np.maximum(word_counts - self.words + 1, word_counts > 0)
        hashes = rolling_hashes(padded, self.words)[concat_ranges(starts[:-1], sizes)]
        offsets = lengths_to_offsets(sizes)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[offsets] = True
        unique_indexes = np.flatnonzero(is_first[:-1])
        return Lists(hashes[unique_indexes], np.searchsorted(unique_indexes, offsets))

    def is_reached(self, overlap, size, other_size):
        """Return whether two sets with these sizes and overlap meet the Jaccard threshold."""
        return overlap * (100 + self.percent) >= (size + other_size) * self.percent

    def largest_partner(self, size, shared):
        """Return the maximum size of a matching set if only ``shared`` shingles occur elsewhere."""
        return shared * (100 + self.percent) / self.percent - size

    def signatures(self, sizes: np.ndarray, shared: Lists, freqs: np.ndarray) -> Lists:
        """Compute signatures such that any two similar sets share at least one.

        ``shared`` holds each set's shingles that also occur in other sets, and ``freqs`` holds the
        number of sets containing each one. A pair is matched in the size band of its larger set,
        so each set emits signatures for its own band and for those of larger potential matches.
        """
        first_band = np.frexp(sizes)[1].astype(np.int64)
        last_band = np.frexp(
            np.maximum(sizes, self.largest_partner(sizes, shared.lengths))
        )[1]
        n_bands = last_band - first_band + 1
        set_ids = np.repeat(np.arange(len(sizes)), n_bands)
        bands = concat_ranges(first_band, n_bands)
        # Shingles unique to a set are missing from every match, so they use up difference budget.
        diff_budget = self._most_differences(shared.lengths) - (sizes - shared.lengths)
        expanded_freqs = Lists(freqs, shared.offsets).take(set_ids).values
        band_signatures = self._sign(
            shared.take(set_ids), expanded_freqs, bands, diff_budget[set_ids]
        )
        return Lists(
            band_signatures.values, band_signatures.offsets[lengths_to_offsets(n_bands)]
        )

    def _most_differences(self, overlap: np.ndarray) -> np.ndarray:
        return overlap * (100 - self.percent) // self.percent

    def _sign(
        self,
        shingles: Lists,
        freqs: np.ndarray,
        bands: np.ndarray,
        diff_budget: np.ndarray,
    ) -> Lists:
        n_parts = self._most_differences(2**bands) + SPARE_PARTS
        hashes = shingles.values.view(np.uint64)
        counts = shingles.lengths
        piece = (hashes % np.repeat(PIECES * n_parts, counts).astype(np.uint64)).astype(
            np.int64
        )
        piece += np.repeat(PIECES * lengths_to_offsets(n_parts)[:-1], counts)
        hash_sums = np.zeros((n_parts.sum(), PIECES), np.uint64)
        min_freqs = np.full(hash_sums.shape, _EMPTY)
        np.add.at(hash_sums.ravel(), piece, hashes)
        np.minimum.at(min_freqs.ravel(), piece, freqs)

        # From here on, column j represents the subset of pieces that excludes piece j.
        part_salts = mix64(
            np.repeat(mix64(bands), n_parts)
            + concat_ranges(0, n_parts).astype(np.uint64)
        )
        subset_salts = part_salts[:, np.newaxis] + np.arange(PIECES, dtype=np.uint64)
        signatures = mix64(
            hash_sums.sum(axis=1, keepdims=True) - hash_sums + subset_salts
        )
        subset_freqs = np.minimum(
            np.roll(min_freqs, 1, axis=1), np.roll(min_freqs, 2, axis=1)
        )
        return _select_rarest_signatures(
            signatures, subset_freqs, n_parts, diff_budget, mix64(bands)
        )


def _select_rarest_signatures(
    signatures: np.ndarray,
    freqs: np.ndarray,
    n_parts: np.ndarray,
    diff_budget: np.ndarray,
    empty_signatures: np.ndarray,
) -> Lists:
    """Select enough of each set's rarest signatures that any match shares one (prefix filtering).

    It takes one difference to mismatch a part's first signature, and a second to mismatch its last.
    All sets use the same ordering, so both sets in a similar pair keep their first shared
    signature. In the rare case that all of a set's signatures could mismatch within the budget, it
    also emits its band's signature for empty pieces as a fallback.
    """
    diff_costs = np.zeros(freqs.shape, np.int64)
    parts = np.arange(len(freqs))
    diff_costs[parts, freqs.argmin(axis=1)] = 1
    diff_costs[parts, PIECES - 1 - freqs[:, ::-1].argmax(axis=1)] = 1
    subset, part = np.nonzero(freqs.T != _EMPTY)
    set_ids = np.repeat(np.arange(len(n_parts)), n_parts)[part]
    order = np.lexsort((freqs[part, subset], set_ids))
    set_ids = set_ids[order]
    part = part[order]
    subset = subset[order]

    cumulative_costs = lengths_to_offsets(diff_costs[part, subset])
    cost_offsets = cumulative_costs[
        np.searchsorted(set_ids, np.arange(len(n_parts) + 1))
    ]
    in_prefix = cumulative_costs[:-1] - cost_offsets[set_ids] <= diff_budget[set_ids]
    fallback_ids = np.flatnonzero(np.diff(cost_offsets) <= diff_budget)
    output_set_ids = np.concatenate([set_ids[in_prefix], fallback_ids])
    values = np.concatenate(
        [signatures[part[in_prefix], subset[in_prefix]], empty_signatures[fallback_ids]]
    )
    counts = np.bincount(output_set_ids, minlength=len(n_parts))
    return Lists(
        values[np.argsort(output_set_ids, kind="stable")], lengths_to_offsets(counts)
    )
