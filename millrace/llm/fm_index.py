"""A compressed word-level FM-index over the passages of one shard.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000), and for the
matching statistics Ohlebusch, Gog and Kügel, "Computing Matching Statistics and Maximal Exact
Matches on Compressed Full-Text Indexes" (2010). The search is vectorized across all passages.
"""

import numpy as np

from millrace.llm.batches import Lists, lengths_to_offsets, concat_ranges


class WaveletTree:
    """Stores a symbol sequence compressed to roughly its entropy.

    Each node splits its symbol range by cumulative frequency rather than at the midpoint, so
    frequent symbols have short paths. All nodes share one bit vector with a rank directory.
    """

    def __init__(self, symbols: np.ndarray):
        self.smaller = lengths_to_offsets(np.bincount(symbols, minlength=2))
        low = np.array([0])
        high = np.array([len(self.smaller) - 1])
        bits = []
        sizes = []
        splits = []
        children = []
        n_nodes = 1
        while len(low):
            median_rank = (self.smaller[low] + self.smaller[high]) // 2
            splits.append(
                np.searchsorted(self.smaller, median_rank).clip(low + 1, high - 1)
            )
            sizes.append(self.smaller[high] - self.smaller[low])
            bits.append(
                symbols >= np.repeat(splits[-1].astype(symbols.dtype), sizes[-1])
            )
            low = np.concatenate([low, splits[-1]])
            high = np.concatenate([splits[-1], high])
            is_internal = high - low > 1
            node_ids = np.where(is_internal, n_nodes + np.cumsum(is_internal) - 1, 0)
            children.append(node_ids.reshape(2, -1).T.ravel())
            n_nodes += is_internal.sum()
            symbols = np.concatenate(
                [symbols.compress(~bits[-1]), symbols.compress(bits[-1])]
            )
            symbols = symbols[
                np.repeat(is_internal, self.smaller[high] - self.smaller[low])
            ]
            low, high = low[is_internal], high[is_internal]

        packed = np.packbits(np.concatenate(bits), bitorder="little")
        self._blocks = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before_block = lengths_to_offsets(np.bitwise_count(self._blocks))
        self._splits = np.concatenate(splits)
        self._children = np.concatenate(children)
        self._starts = lengths_to_offsets(np.concatenate(sizes))
        self._ones_before_node = self._ones_before(self._starts)

    def _ones_before(self, positions: np.ndarray) -> np.ndarray:
        block = positions >> 6
        prefix_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(1)
        ones = np.bitwise_count(self._blocks.take(block) & prefix_mask)
        return self._ones_before_block.take(block) + ones

    @property
    def n_bits(self) -> int:
        return int(self._starts[-1])

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``symbols[i]`` before each of ``positions[:, i]``."""
        ranks = np.empty_like(positions)
        active = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int64)
        while len(active):
            ones = (
                self._ones_before(self._starts[nodes] + positions)
                - self._ones_before_node[nodes]
            )
            goes_right = symbols >= self._splits[nodes]
            positions = np.where(goes_right, ones, positions - ones)
            nodes = self._children[2 * nodes + goes_right]
            if len(at_leaf := np.flatnonzero(nodes == 0)):
                ranks[:, active[at_leaf]] = positions[:, at_leaf]
                remaining = np.flatnonzero(nodes)
                active = active[remaining]
                nodes = nodes[remaining]
                symbols = symbols[remaining]
                positions = positions.take(remaining, axis=1)
        return ranks


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, and its longest common prefix (LCP) array.

    The text must end with a 0. Zeros separate passages and are treated as distinct sentinels.
    """
    is_sentinel = text == 0
    keys = np.where(
        is_sentinel, np.cumsum(is_sentinel), text.astype(np.int64) + len(text)
    )
    suffix_array = np.arange(len(text))
    tied = np.arange(len(text))
    ranks = [np.zeros(len(text), np.int32)]
    while len(tied):
        sort_order = np.argsort(keys)
        suffixes = suffix_array[tied][sort_order]
        keys = keys[sort_order]
        suffix_array[tied] = suffixes
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks.append(rank := ranks[-1].copy())
        rank[suffixes] = np.maximum.accumulate(tied * is_group_start[:-1])
        tied = tied[~(is_group_start[:-1] & is_group_start[1:])]
        suffixes = suffix_array[tied]
        keys = (
            rank[suffixes].astype(np.int64) * len(text)
            + rank[suffixes + 2 ** (len(ranks) - 2)]
        )

    lcp = np.zeros(len(text) - 1, np.int64)
    for power, rank in reversed(list(enumerate(ranks[1:-1]))):
        lcp += (
            rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]
        ) * 2**power
    return suffix_array, np.concatenate([[0], lcp, [0]]).astype(
        np.min_scalar_type(lcp.max())
    )


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each previous smaller value, or 0 if none. ``values[0]`` must be 0."""
    previous = np.where(values > 0, np.arange(len(values), dtype=np.int32) - 1, 0)
    active = np.flatnonzero(values > 0)
    while len(active := active[values[previous[active]] >= values[active]]):
        previous[active] = previous[previous[active]]
    return previous


class FmIndex:
    """An FM-index over passages whose symbol ids are contiguous and start at 1."""

    def __init__(self, passages: Lists):
        self._size = len(passages.values) + len(passages.lengths)
        text = np.zeros(self._size, np.int32)
        text[
            concat_ranges(
                lengths_to_offsets(passages.lengths + 1)[:-1], passages.lengths
            )
        ] = passages.values
        suffix_array, self._shared = _build_suffix_and_lcp_arrays(text)
        self._preceding = WaveletTree(text[suffix_array - 1])
        self._wider_from = _previous_smaller(self._shared)
        self._wider_to = self._size - _previous_smaller(self._shared[::-1].copy())[::-1]

    def matching_statistics(
        self, queries: Lists, min_occurrences: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each query position.

        A match for query ``i`` must occur at least ``min_occurrences[i]`` times in the index.
        Backward search tracks the suffix array interval of each query's current match. When the
        next symbol leaves too few occurrences, the match is shortened to its parent LCP interval.
        """
        statistics = np.zeros(len(queries.values), np.int32)
        active = np.flatnonzero(queries.lengths)
        position = queries.offsets[active + 1] - 1
        length = np.zeros(len(active), np.int64)
        interval = np.tile([[0], [self._size]], len(active))
        while len(active):
            symbols = queries.values[position]
            next_interval = self._preceding.smaller[symbols] + self._preceding.rank(
                symbols, interval
            )
            can_extend = next_interval[1] - next_interval[0] >= min_occurrences[active]
            statistics[position[can_extend]] = length[can_extend] + 1
            position = position - (can_extend | (length == 0))

            bound = np.where(
                self._shared[interval[0]] >= self._shared[interval[1]], *interval
            )
            interval = np.where(
                can_extend,
                next_interval,
                [self._wider_from[bound], self._wider_to[bound]],
            )
            length = np.where(can_extend, length + 1, self._shared[bound])
            remaining = np.flatnonzero(position >= queries.offsets[active])
            active = active[remaining]
            position = position[remaining]
            length = length[remaining]
            interval = interval.take(remaining, axis=1)
        return statistics
