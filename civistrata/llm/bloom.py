"""A log-frequency Bloom filter (Talbot and Osborne, 2007).

Each count is quantised to a level on a logarithmic scale, and its key is inserted once per level up to that level. A
lookup probes successive levels until one misses. The level is never underestimated, and the probability of
overestimating it by ``d`` decays exponentially with ``d``. All bits of an entry are in one 64-bit word, so each probe
needs a single read.
"""

from dataclasses import dataclass

import numpy as np

from civistrata.llm.text import mix64

BITS_PER_PROBE = 4
MAX_LEVEL = 62


def quantise_counts(counts: np.ndarray) -> np.ndarray:
    """Quantise counts to log-scale levels: 0 for 0, 1 for 1, 2 for 2-3, 3 for 4-7, and so on."""
    return np.frexp(counts)[1]


def dequantise_counts(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of each level's count range."""
    midpoints = np.concatenate([[0.0], 1.5 * 2.0 ** np.arange(MAX_LEVEL) - 0.5])
    return midpoints[levels]


def _compute_probe_masks(
    keys: np.ndarray, level: int, shard_sizes: np.ndarray | np.uint64
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bit mask for each key at ``level``, given the shard sizes in words."""
    hashes = mix64((keys << 8) | np.uint64(level))
    masks = np.zeros_like(hashes)
    for probe in range(BITS_PER_PROBE):
        masks |= np.uint64(1) << ((hashes >> (6 * probe)) & 63)
    return ((hashes >> 32) * shard_sizes) >> 32, masks


def build_shard(
    keys: np.ndarray, counts: np.ndarray, bits_per_entry: int
) -> np.ndarray:
    """Build a shard's word array from distinct 56-bit keys and their counts, sized by the number of entries."""
    levels = quantise_counts(counts)
    filter_words = np.zeros(int(levels.sum()) * bits_per_entry // 64 + 1, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        word_idx, masks = _compute_probe_masks(
            keys, level, np.uint64(len(filter_words))
        )
        np.bitwise_or.at(filter_words, word_idx.astype(np.int64), masks)
    return filter_words


@dataclass(frozen=True)
class LogFrequencyFilter:
    """A Bloom filter stored as concatenated shards, where shard ``i`` is ``words[bounds[i]:bounds[i + 1]]``."""

    words: np.ndarray
    bounds: np.ndarray

    def levels(self, shard_ids: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Look up each key's level, which is the number of consecutive successful probes in its shard."""
        shard_offsets = self.bounds[shard_ids]
        shard_sizes = np.diff(self.bounds).astype(np.uint64)[shard_ids]
        levels = np.zeros(len(keys), np.uint8)
        active_idx = np.arange(len(keys))
        for level in range(1, MAX_LEVEL + 1):
            word_idx, masks = _compute_probe_masks(
                keys[active_idx], level, shard_sizes[active_idx]
            )
            active_idx = active_idx[
                self.words[shard_offsets[active_idx] + word_idx.view(np.int64)] & masks
                == masks
            ]
            if not len(active_idx):
                break
            levels[active_idx] = level
        return levels
