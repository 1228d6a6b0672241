"""Vectorized 64-bit hashing of short byte strings, deterministic across processes."""

import numpy as np

from batchlens.llm.batches import lengths_to_offsets, segment_positions

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST
    values = (values ^ (values >> np.uint64(27))) * _SECOND
    return values ^ (values >> np.uint64(31))


def odd_multipliers(n: int, seed: int) -> np.ndarray:
    return (
        mix64(
            (np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32))
            * _GOLDEN_GAMMA
        )
        | 1
    )


def _read_lanes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Read ``sizes`` bytes (at most eight) from each start offset as a little-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    lane_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    return lane_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]


def hash_slices(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash each non-empty slice ``data[start:start + size]``, in time linear in the total size."""
    n_lanes = (sizes + 7) >> 3
    lane_offsets = segment_positions(n_lanes) << 3
    remaining_bytes = np.repeat(sizes, n_lanes) - lane_offsets
    lanes = _read_lanes(
        data, np.repeat(starts, n_lanes) + lane_offsets, remaining_bytes
    )
    lane_hashes = mix64(
        mix64(lanes) + remaining_bytes.astype(np.uint64) * _GOLDEN_GAMMA
    )
    return np.add.reduceat(lane_hashes, lengths_to_offsets(n_lanes)[:-1])


def hash_combine(keys: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Combine each key with its integer tag into a single 64-bit hash."""
    return keys + mix64(tags.astype(np.uint64)).view(np.int64)
