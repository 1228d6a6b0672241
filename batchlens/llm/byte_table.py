"""A compact bytes-to-bytes hash table with vectorized lookups and inserts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from batchlens.llm.batches import raw_bytes
from batchlens.llm.hashing import hash_slices


class ByteTable:
    """Open-addressing hash table that stores keys and values in contiguous, fixed-size buffers.

    Overhead is about 20 bytes per entry, a sixth of that of a ``dict``. Keys must be non-empty.
    They are compared byte by byte, so hash collisions never cause false positives.
    """

    def __init__(self, max_entries: int, key_bytes: int, value_bytes: int):
        # Each slot holds its entry index plus one, or 0 if empty. The load factor is at most 0.5.
        self._slots = np.zeros(2 << max_entries.bit_length(), np.int32)
        self._keys = _ByteArena(max_entries, key_bytes)
        self._values = _ByteArena(max_entries, value_bytes)

    def get(self, keys: pa.Array) -> pa.Array:
        """Return the value for each key, or null if the key is missing."""
        entries = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        slots = self._homes(keys)
        while len(pending):
            is_occupied = self._slots[slots] > 0
            pending = pending[is_occupied]
            slots = slots[is_occupied]
            candidates = self._slots[slots] - 1
            is_match = pc.equal(
                self._keys.take(candidates), keys.take(pending)
            ).to_numpy(False)
            entries[pending[is_match]] = candidates[is_match]
            pending = pending[~is_match]
            slots = (slots[~is_match] + 1) % len(self._slots)
        return self._values.take(pa.array(entries, mask=entries < 0))

    def add(self, keys: pa.Array, values: pa.Array) -> bool:
        """Insert distinct new keys with their values if they all fit. Return whether they did."""
        if not (self._keys.has_room(keys) and self._values.has_room(values)):
            return False
        pending = self._keys.append(keys) + 1
        slots = self._homes(keys)
        self._values.append(values)
        while len(pending):
            # When entries collide on a free slot, one is stored and the rest probe the next slot.
            is_free = self._slots[slots] == 0
            self._slots[slots[is_free]] = pending[is_free]
            collided = self._slots[slots] != pending
            pending = pending[collided]
            slots = (slots[collided] + 1) % len(self._slots)
        return True

    def clear(self) -> None:
        self._slots[:] = 0
        self._keys.size = self._values.size = 0

    def _homes(self, keys: pa.Array) -> np.ndarray:
        data, offsets = raw_bytes(keys)
        hashes = hash_slices(data, offsets[:-1], np.diff(offsets))
        return hashes.view(np.int64) & (len(self._slots) - 1)


class _ByteArena:
    """Append-only list of byte strings backed by preallocated buffers."""

    def __init__(self, max_entries: int, n_bytes: int):
        self._offsets = np.zeros(max_entries + 1, np.int32)
        self._data = np.zeros(n_bytes, np.uint8)
        self.size = 0

    def has_room(self, strings: pa.Array) -> bool:
        free_bytes = len(self._data) - self._offsets[self.size]
        within_entry_limit = self.size + len(strings) < len(self._offsets)
        return within_entry_limit and len(raw_bytes(strings)[0]) <= free_bytes

    def append(self, strings: pa.Array) -> np.ndarray:
        """Append ``strings`` and return their indices."""
        data, offsets = raw_bytes(strings)
        indices = np.arange(self.size, self.size + len(strings))
        start = self._offsets[self.size]
        self._data[start : start + len(data)] = data
        self._offsets[indices + 1] = start + offsets[1:]
        self.size += len(strings)
        return indices

    def take(self, indices: np.ndarray | pa.Array) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), self.size, buffers).take(indices)
