"""Content-defined chunking of texts into passages, so identical windows can be grouped together.

A window's anchor is the minimum hash of its word n-grams, the minimizer of Roberts et al.,
"Reducing Storage Requirements for Biological Sequence Comparison" (2004). Identical windows always
share an anchor, and adjacent windows usually do. A passage is a run of consecutive windows with
the same anchor; every window of a text belongs to exactly one passage.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from millrace.llm.batches import Lists, TokenizedTexts, concat_ranges, rolling_hashes


def _sliding_extreme(reduce_fn: Callable, values: np.ndarray, width: int) -> np.ndarray:
    """Return the rolling min or max of up to ``width`` values starting at each position."""
    result, span = values.copy(), 1
    while span < width:
        step = min(span, width - span)
        result[:-step] = reduce_fn(result[:-step], result[step:])
        span += step
    return result


class Passages(NamedTuple):
    """Parallel arrays of each passage's text index, word offset, anchor and content bytes."""

    texts: np.ndarray
    offsets: np.ndarray
    anchors: np.ndarray
    contents: list[bytes]


class AnchoredTexts:
    """Sliding windows of ``width`` words over a batch of texts, with their anchors."""

    def __init__(self, texts: pa.Array, width: int):
        self._words = TokenizedTexts(texts)
        self._width = width
        ngram_size = -(-width // 3)
        self._runs_per_window = width - ngram_size + 1
        self._runs = rolling_hashes(self._words.hashes(), ngram_size)
        self._anchors = _sliding_extreme(np.minimum, self._runs, self._runs_per_window)
        num_windows = np.maximum(np.diff(self._words.offsets) - width + 1, 0)
        self._is_window = np.zeros(len(self._runs), bool)
        self._is_window[concat_ranges(self._words.offsets[:-1], num_windows)] = True

    def anchors(self) -> Lists:
        """Return each text's anchors, with one entry per position that is a window's minimizer."""
        reversed_anchors = (self._anchors * self._is_window)[::-1]
        max_anchors = _sliding_extreme(
            np.maximum, reversed_anchors, self._runs_per_window
        )[::-1]
        positions = np.flatnonzero(max_anchors == self._runs)
        return Lists(
            self._runs[positions], np.searchsorted(positions, self._words.offsets)
        )

    def passages(self, target_anchors: np.ndarray) -> Passages:
        """Return the passages whose anchor is in ``target_anchors``."""
        is_boundary = np.ones(len(self._runs) + 1, bool)
        is_boundary[1:-1] = (self._anchors[1:] != self._anchors[:-1]) | np.diff(
            self._is_window
        )
        is_boundary[self._words.offsets] = True
        bounds = np.flatnonzero(is_boundary)
        is_match = self._is_window[bounds[:-1]] & np.isin(
            self._anchors[bounds[:-1]], target_anchors
        )
        starts = bounds[:-1][is_match]
        ends = bounds[1:][is_match]

        # Periodic text can keep the same anchor for any number of windows, so split long runs.
        max_windows = self._runs_per_window
        num_chunks = -((starts - ends) // max_windows)
        starts = np.repeat(starts, num_chunks) + max_windows * concat_ranges(
            0, num_chunks
        )
        last_words = (
            np.minimum(starts + max_windows, np.repeat(ends, num_chunks))
            + self._width
            - 2
        )
        text_indices = np.searchsorted(self._words.offsets, starts, "right") - 1
        data = self._words.data.tobytes()
        byte_spans = zip(
            self._words.starts[starts].tolist(), self._words.ends[last_words].tolist()
        )
        contents = [data[start:end] for start, end in byte_spans]
        return Passages(
            text_indices,
            starts - self._words.offsets[text_indices],
            self._anchors[starts],
            contents,
        )
