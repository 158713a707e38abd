"""NumPy views of the text columns in an Arrow batch, for operators that run inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 * 2**20
LEXICON_BYTES = 24 * 2**20

# The odd 64-bit constants of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_SCRAMBLERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values.astype(np.uint64, copy=False) + _GOLDEN
    for shift, factor in zip((30, 27), _SCRAMBLERS):
        values ^= values >> shift
        values *= factor
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


class Lists(NamedTuple):
    """A ragged numeric array: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> "Lists":
        """Build from an Arrow list column, treating nulls as empty lists."""
        lengths = np.asarray(pc.list_value_length(lists).fill_null(0))
        return cls(np.asarray(pc.list_flatten(lists)), lengths_to_offsets(lengths))

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> "Lists":
        """Build from the bytes of a string or binary column, treating nulls as empty."""
        _, offsets, data = (
            binary := texts.cast(pa.large_binary()).fill_null(b"")
        ).buffers()
        offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row(self, index: int) -> np.ndarray:
        """Return the list at the given index."""
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def take(self, indices: np.ndarray) -> "Lists":
        """Return the lists at the given indices."""
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return Lists(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def sums(self) -> np.ndarray:
        """Return the sum of each list. Unsigned sums wrap around on overflow."""
        sum_dtype = np.uint64 if self.values.dtype == np.uint64 else np.int64
        prefix_sums = np.cumulative_sum(
            self.values, dtype=sum_dtype, include_initial=True
        )
        return np.diff(prefix_sums[self.offsets])

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list column, reinterpreting uint64 values as int64 for Spark."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), values)

    def to_binary(self) -> pa.BinaryArray:
        """Convert to an Arrow binary column holding the raw bytes of each list."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(self.values))]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices totalling at most ``max_size``. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def release_memory() -> None:
    """Return unused allocator memory to the OS, since workers outlive their tasks."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def releasing(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """Wrap a batch iterator function to call ``release_memory`` after its last batch."""

    def wrapper(batches: Iterator) -> Iterator:
        yield from task(batches)
        release_memory()

    return wrapper


def slice_texts(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of ``texts`` that are small enough for vectorized processing."""
    for row_slice in slice_by_size(
        np.asarray(pc.binary_length(texts).fill_null(0)), SLICE_BYTES
    ):
        yield row_slice
        release_memory()


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches to limit the size of the ``text`` column in each."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_texts(batch["text"])
    )


def split_arrays(arrays: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Split text arrays to limit the size of each."""
    return (texts[row_slice] for texts in arrays for row_slice in slice_texts(texts))


class TokenizedTexts:
    """Texts tokenized into word byte ranges. The words of text ``i`` start at ``offsets[i]``.

    Words are delimited by ASCII whitespace. Any of the ASCII ``split_chars`` also starts a new word
    when it follows an ASCII letter.
    """

    def __init__(self, texts: pa.Array, split_chars: str = ""):
        self.data, text_offsets = Lists.of_bytes(texts)
        self._is_letter = (self.data != 32) & (self.data - np.uint8(9) > 4)
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._is_letter[:-1] & self._is_letter[1:]
        continues_word[text_offsets] = False
        for char in split_chars:
            indices = np.flatnonzero(self.data == ord(char))
            continues_word[
                indices[(self.data[indices - 1] | 32) - np.uint8(ord("a")) < 26]
            ] = False
        self.starts = np.flatnonzero(self._is_letter & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._is_letter & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, text_offsets)

    def to_arrow(self) -> pa.BinaryArray:
        """Return all words, in order, as an Arrow binary array."""
        return Lists(
            self.data[self._is_letter], lengths_to_offsets(self.ends - self.starts)
        ).to_binary()

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word by summing the hashes of its 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        block_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            remaining = remaining.view(np.uint64)
            return mix64(
                mix64(block_view[starts] << (64 - 8 * np.minimum(remaining, 8)))
                + remaining
            )

        lengths = self.ends - self.starts
        hashes = hash_blocks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_words] - 1) // 8
        starts = np.repeat(self.starts[long_words], n_tail_blocks) + 8 * concat_ranges(
            1, n_tail_blocks
        )
        tail_hashes = hash_blocks(
            starts, np.repeat(self.ends[long_words], n_tail_blocks) - starts
        )
        hashes[long_words] += Lists(
            tail_hashes, lengths_to_offsets(n_tail_blocks)
        ).sums()
        return hashes


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of ``width`` hashes starting at each position, zero-padded past the end."""
    combined = hashes.copy()
    for step in range(1, width):
        combined *= _GOLDEN
        combined[:-step] += hashes[step:]
    return mix64(combined)


class WordCache:
    """Memoizes an expensive function from words to lists of numbers within a task.

    The cache is cleared once the cached words exceed ``LEXICON_BYTES``.
    """

    def __init__(self, split_chars: str = ""):
        self._marks = split_chars
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._answers = Lists(np.zeros(0, np.uint8), np.zeros(1, np.int64))

    def look_up(self, texts: pa.Array, compute: Callable[[list[str]], Lists]) -> Lists:
        """Return each text's concatenated per-word values, computing only the cache misses."""
        if self._words.nbytes > LEXICON_BYTES:
            self._forget()
        words = TokenizedTexts(texts, self._marks)
        encoded = words.to_arrow().dictionary_encode()
        # The extra last slot absorbs writes for cached words that are absent from these texts.
        cache_indices = np.full(len(encoded.dictionary) + 1, -1)
        dictionary_indices = np.asarray(
            pc.index_in(self._words, encoded.dictionary).fill_null(-1)
        )
        cache_indices[dictionary_indices] = np.arange(len(self._words))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = encoded.dictionary.take(misses)
        self._learn(
            new_words, compute(np.asarray(new_words.cast(pa.string())).tolist())
        )
        results = self._answers.take(cache_indices[:-1]).take(
            np.asarray(encoded.indices)
        )
        return Lists(results.values, results.offsets[words.offsets])

    def _learn(self, words: pa.BinaryArray, results: Lists) -> None:
        cached = self._answers
        self._words = pa.concat_arrays([self._words, words])
        self._answers = Lists(
            np.concatenate([cached.values, results.values]),
            np.concatenate([cached.offsets, results.offsets[1:] + cached.offsets[-1]]),
        )
