"""Assign a source block to each slot of a mixture.

A shard's slots are derived only from the seed and the shard index, so any task can compute any
shard independently and retries produce the same slots.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from millrace.llm.batches import mix64, concat_ranges

SLOT_SCHEMA = (
    "shard long, slot long, source_no long, epoch long, block long, length long"
)
FEISTEL_STEPS = 4


def allocate_capped_targets(
    sizes: Sequence[int],
    weights: Sequence[float],
    total_share: float,
    max_epochs: float,
) -> list[float]:
    """Allocate ``total_share`` of the total size by weight, capping each source at ``max_epochs``.

    Sources are processed in the order they reach their caps, and any excess is redistributed to
    the remaining sources. A source with zero weight gets a target of zero.
    """
    weights = [Fraction(weight) for weight in weights]
    budget = Fraction(total_share) * sum(sizes)
    remaining_weight = sum(weights)
    targets = [0.0] * len(sizes)
    active_sources = (source for source, weight in enumerate(weights) if weight)
    for source in sorted(
        active_sources, key=lambda source: sizes[source] / weights[source]
    ):
        target = min(
            budget * weights[source] / remaining_weight,
            Fraction(max_epochs) * sizes[source],
        )
        targets[source] = float(target)
        budget = budget - target
        remaining_weight = remaining_weight - weights[source]
    return targets


def permute(indexes: np.ndarray, counts: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map ``indexes[i]`` through the permutation of ``range(counts[i])`` keyed by ``keys[i]``.

    Uses a Feistel network over the next power of four, reapplied until the result is in range
    (cycle walking). The permutation is never materialized in memory.
    """
    half_bits = (np.frexp(counts)[1].astype(np.uint64) + 1) // 2
    permuted = indexes.astype(np.uint64)
    pending = np.arange(len(indexes))
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = permuted[pending] >> bits
        right = permuted[pending] & mask
        for _ in range(FEISTEL_STEPS):
            key = mix64(key)
            left, right = right, left ^ (mix64(right + key) & mask)
        permuted[pending] = left << bits | right
        pending = pending[permuted[pending].astype(np.int64) >= counts[pending]]
    return permuted.astype(np.int64)


def _sample_capped_multinomial(
    quotas: np.ndarray, n_slots: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample multinomial counts proportional to the quotas, resampling any excess over a quota."""
    counts = np.zeros_like(quotas)
    while remaining := n_slots - counts.sum():
        capacity = quotas - counts
        counts += np.minimum(
            rng.multinomial(remaining, capacity / capacity.sum()), capacity
        )
    return counts


@dataclass(frozen=True)
class MixingPlan:
    """A plan that samples exactly ``wanted[s]`` of each source's ``sizes[s]`` tokens, in blocks.

    Each epoch reads a source's full blocks in its own random order, followed by the trailing
    partial block. The last block sampled from a source is truncated to meet the target.
    """

    sizes: np.ndarray
    wanted: np.ndarray
    block_length: int
    shard_blocks: int
    seed: int

    @property
    def _blocks_per_epoch(self) -> np.ndarray:
        return -(-self.sizes // self.block_length)

    @property
    def _quotas(self) -> np.ndarray:
        epochs, remainder = np.divmod(self.wanted, np.maximum(self.sizes, 1))
        return epochs * self._blocks_per_epoch - (-remainder // self.block_length)

    @property
    def n_shards(self) -> int:
        return int(-(-self._quotas.sum() // self.shard_blocks))

    def _counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return per-source slot counts for all preceding shards combined and for this shard.

        Bisects the shard range: samples counts for the left half, then descends into the half that
        contains the shard. The counts sum to the quotas without coordination between shards.
        """
        counts = self._quotas
        start = 0
        end = self.n_shards
        offsets = np.zeros_like(counts)
        while end - start > 1:
            mid = (start + end) // 2
            rng = np.random.default_rng([self.seed, start, end])
            left_counts = _sample_capped_multinomial(
                counts, (mid - start) * self.shard_blocks, rng
            )
            if shard < mid:
                counts, end = left_counts, mid
            else:
                offsets = offsets + left_counts
                counts = counts - left_counts
                start = mid
        return offsets, counts

    def slots(self, shard: int) -> pa.RecordBatch:
        """Return one shard's slot assignments as a batch matching ``SLOT_SCHEMA``."""
        offsets, counts = self._counts(shard)
        sources = np.repeat(np.arange(len(counts)), counts)
        sizes = self.sizes[sources]
        epochs, blocks = np.divmod(
            concat_ranges(offsets, counts), self._blocks_per_epoch[sources]
        )
        epoch_targets = np.minimum(self.wanted[sources] - epochs * sizes, sizes)
        lengths = np.minimum(
            epoch_targets - blocks * self.block_length, self.block_length
        )
        n_full_blocks = sizes // self.block_length
        keys = mix64(
            mix64(mix64(sources) + np.uint64(self.seed)) + epochs.astype(np.uint64)
        )
        is_full = blocks < n_full_blocks
        blocks[is_full] = permute(
            blocks[is_full], n_full_blocks[is_full], keys[is_full]
        )
        rng = np.random.default_rng([self.seed, shard, shard + 1])
        return pa.record_batch(
            {
                "shard": np.full(len(sources), shard),
                "slot": rng.permutation(len(sources)),
                "source_no": sources,
                "epoch": epochs,
                "block": blocks,
                "length": lengths,
            }
        )
