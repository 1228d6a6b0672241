"""Helpers for running NumPy code on a DataFrame's Arrow batches in bounded-size chunks."""

import re
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from functools import wraps
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from batchlens.session import ship_package

Batches = Iterable[pa.RecordBatch]

# Word delimiters: the same ASCII whitespace characters that ``bytes.split`` uses.
WHITESPACE = r"[\x20\x09-\x0D]"

_CHUNK_BYTES = 1 << 20
_ANY_WHITESPACE = re.compile(rb"\s")

_Built = TypeVar("_Built")
_worker_cache: dict[Hashable, object] = {}
_requested_keys: set[Hashable] = set()


def map_batches(
    df: DataFrame, func: Callable[..., Batches], schema: str, **kwargs
) -> DataFrame:
    """Apply ``func(batches, **kwargs)`` to each partition."""

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches, **kwargs)
        release_memory()

    ship_package(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[..., pa.Table],
    schema: str,
    **kwargs
) -> DataFrame:
    """Apply ``func(table, **kwargs)`` to each group. The caller must bound the group size."""
    ship_package(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(lambda table: func(table, **kwargs), schema)


def worker_cache(build: Callable[[Hashable], _Built]) -> Callable[[Hashable], _Built]:
    """Memoize ``build`` across tasks on a worker. Entries that a task does not use are evicted."""

    @wraps(build)
    def wrapper(key: Hashable) -> _Built:
        _requested_keys.add((build, key))
        if (build, key) not in _worker_cache:
            _worker_cache[build, key] = build(key)
        return _worker_cache[build, key]

    return wrapper


def release_memory() -> None:
    """Free unused cache entries and Arrow memory that the worker would retain after a task."""
    for unused_key in _worker_cache.keys() - _requested_keys:
        del _worker_cache[unused_key]
    _requested_keys.clear()
    for pool in pa.default_memory_pool(), pa.system_memory_pool():
        pool.release_unused()


def iter_chunks(
    batches: Batches, column: str = "text", n_bytes: int = _CHUNK_BYTES
) -> Batches:
    """Split batches on row boundaries so ``column`` holds at most ``n_bytes`` plus one value."""
    for batch in batches:
        _, offsets = raw_bytes(batch[column])
        chunk_starts = np.flatnonzero(run_starts(offsets[:-1] // n_bytes))
        for start, end in pairwise([*chunk_starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of a string or binary array and ``len(values) + 1`` offsets."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array whose element ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""
    offsets = np.asarray(bounds, np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.view(np.uint8))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def as_bytes(values: pa.Array) -> list[bytes]:
    """Convert a string or binary array to Python ``bytes`` via NumPy, by far the fastest route."""
    return values.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def is_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def word_spans(
    in_word: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each ``in_word`` run, split at document boundaries."""
    mid_word = np.zeros(len(in_word) + 1, bool)
    mid_word[1:-1] = in_word[1:] & in_word[:-1]
    mid_word[offsets] = False
    return (
        np.flatnonzero(in_word & ~mid_word[:-1]),
        np.flatnonzero(in_word & ~mid_word[1:]) + 1,
    )


def iter_word_chunks(text: bytes) -> Iterator[list[bytes]]:
    """Yield the words of ``text`` in chunks, since a word list takes ten times the memory."""
    start = 0
    while start < len(text):
        delimiter = _ANY_WHITESPACE.search(text, start + _CHUNK_BYTES)
        end = delimiter.start() if delimiter else len(text)
        yield text[start:end].split()
        start = end


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``0, 1, ..., length - 1`` for each segment length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous one in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start
