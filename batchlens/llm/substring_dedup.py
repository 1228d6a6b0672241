"""Substring deduplication using anchors sampled at the positions of a difference cover.

A difference cover is a set of residues whose pairwise differences give every residue modulo a
period, e.g. {0, 1, 3} for 7. For any two copies of a window, there is an offset smaller than the
period at which both are at a cover position. It is therefore enough to hash an anchor of
``window - period + 1`` words at those positions. Anchors shared between documents are expanded to
all windows that contain them, and those candidate windows are compared.

Both comparisons use :mod:`batchlens.llm.repeated_hashes`, with a bucket count that scales with the
corpus. Windows are considered equal if their bucket and an additional 64 hash bits match.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.llm.batches import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    iter_chunks,
    is_whitespace,
    map_batches,
    segment_positions,
    raw_bytes,
    word_spans,
)
from batchlens.llm.corpus import select_texts
from batchlens.llm.hashing import hash_slices, mix64, odd_multipliers, hash_combine
from batchlens.llm.repeated_hashes import HashBatch, ShuffleTopology, find_repeated_keys

_CHUNK_BYTES = 3 << 20


def remove_repeats(
    docs: DataFrame,
    window: int = 13,
    period: int = 7,
    bucket_bytes: int = 16 << 20,
    max_fan_out: int = 1 << 14,
) -> DataFrame:
    """Return ``(doc_id, text, n_words, n_removed)`` for each row, with duplicate passages removed.

    A word and its trailing whitespace are removed if the word is in a window of ``window`` words
    that also occurs in a document with a smaller id. Windows are matched on the original input.
    Repeats within a document, or between rows with the same id, are kept. Rows with a null id are
    excluded from matching. Null text is returned as an empty string.

    One bucket is used per ``bucket_bytes`` of text, and the shuffle runs in multiple stages if there
    are more than ``max_fan_out`` buckets. Neither setting affects the result. The texts are
    shuffled once.
    """
    if not 1 <= period <= window:
        raise ValueError("The period must be between 1 and the length of the window.")
    texts = select_texts(docs)
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(math.ceil(n_bytes / bucket_bytes), n_partitions)
    topology = ShuffleTopology.reaching(n_buckets, max_fan_out)
    scheme = _WindowConfig(window, period, difference_cover(period))
    hash_anchors = partial(_hash_anchors, scheme=scheme)
    hash_windows = partial(_hash_candidate_windows, scheme=scheme)
    shared_anchors = find_repeated_keys(
        texts, hash_anchors, "int", topology, of_first_too=True
    )
    texts_with_anchors = texts.join(shared_anchors, "doc_id", "left")
    duplicate_windows = find_repeated_keys(
        texts_with_anchors, hash_windows, "bigint", topology, of_first_too=False
    )
    schema = "doc_id bigint, text string, n_words bigint, n_removed bigint"
    return map_batches(
        texts.join(duplicate_windows, "doc_id", "left"),
        _remove_repeated_windows,
        schema,
        scheme=scheme,
    )


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a minimum cover for periods up to 21, else one of size about ``2 * sqrt(period)``."""
    if period > 21:
        step = math.isqrt(period)
        return tuple(
            sorted(
                {*range(step), *(pos % period for pos in range(0, period + step, step))}
            )
        )
    candidates = (
        (0, *residues)
        for size in count()
        for residues in combinations(range(1, period), size)
    )
    return next(
        c for c in candidates if len({(a - b) % period for a in c for b in c}) == period
    )


class _WindowConfig(NamedTuple):
    window: int
    period: int
    cover: tuple[int, ...]

    @property
    def anchor(self) -> int:
        return self.window - self.period + 1


class _WordIndex:
    """An index of the words in a chunk, numbered consecutively across documents."""

    def __init__(self, chunk: pa.RecordBatch):
        self.data, self.offsets = raw_bytes(chunk["text"])
        self.starts, ends = word_spans(~is_whitespace(self.data), self.offsets)
        self.bounds = np.searchsorted(self.starts, self.offsets)
        word_counts = np.diff(self.bounds)
        self.rows = np.repeat(np.arange(chunk.num_rows), word_counts)
        self.doc_ids = chunk["doc_id"].fill_null(0).to_numpy()[self.rows]
        self.places = segment_positions(word_counts)
        has_id = chunk["doc_id"].is_valid().to_numpy(zero_copy_only=False)
        self.room = (word_counts * has_id)[self.rows] - self.places
        self._hashes = hash_slices(self.data, self.starts, ends - self.starts)

    def hash_runs(
        self, start_indices: np.ndarray, length: int, seed: int
    ) -> np.ndarray:
        """Hash the n-gram of ``length`` words at each of ``start_indices``."""
        sums = np.zeros(max(len(self._hashes) - length + 1, 0), np.uint64)
        for shift, multiplier in enumerate(odd_multipliers(length, seed)):
            sums += self._hashes[shift : shift + len(sums)] * multiplier
        return mix64(sums[start_indices]).view(np.int64)

    def anchors(self, scheme: _WindowConfig) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices and hashes of all anchors."""
        in_cover = np.isin(np.arange(scheme.period), scheme.cover)[
            self.places % scheme.period
        ]
        start_indices = np.flatnonzero(in_cover & (self.room >= scheme.anchor))
        return start_indices, self.hash_runs(start_indices, scheme.anchor, seed=0)

    def listed(
        self, start_indices: np.ndarray, keys: np.ndarray, keys_by_doc: pa.Array
    ) -> np.ndarray:
        """Filter ``start_indices`` to those whose key is in their document's key list."""
        rows = pc.list_parent_indices(keys_by_doc).to_numpy()
        target_keys = pa.array(
            hash_combine(pc.list_flatten(keys_by_doc).to_numpy(), rows)
        )
        is_match = pc.is_in(
            pa.array(hash_combine(keys, self.rows[start_indices])), target_keys
        )
        return start_indices[is_match.to_numpy(zero_copy_only=False)]

    def covered(self, start_indices: np.ndarray, length: int) -> np.ndarray:
        """Return a mask of the words covered by spans of ``length`` words at ``start_indices``."""
        is_covered = np.zeros(len(self.starts), bool)
        for shift in range(length):
            is_covered[np.maximum(start_indices + shift, 0)] = True
        return is_covered


def _hash_anchors(batches: Batches, scheme: _WindowConfig) -> Iterator[HashBatch]:
    """Yield anchor hashes. 32-bit keys suffice because a collision only adds candidate windows."""
    for chunk in iter_chunks(batches, n_bytes=_CHUNK_BYTES):
        words = _WordIndex(chunk)
        anchor_starts, hashes = words.anchors(scheme)
        yield HashBatch(
            hashes.astype(np.int32), hashes >> 32, words.doc_ids[anchor_starts]
        )


def _hash_candidate_windows(
    batches: Batches, scheme: _WindowConfig
) -> Iterator[HashBatch]:
    """Yield hashes of the windows that contain a shared anchor."""
    candidate_batches = (batch.filter(batch["keys"].is_valid()) for batch in batches)
    for chunk in iter_chunks(candidate_batches, n_bytes=_CHUNK_BYTES):
        words = _WordIndex(chunk)
        anchor_starts, hashes = words.anchors(scheme)
        shared_starts = words.listed(
            anchor_starts, hashes.astype(np.int32), chunk["keys"]
        )
        is_candidate = words.covered(shared_starts - scheme.period + 1, scheme.period)
        window_starts = np.flatnonzero(is_candidate & (words.room >= scheme.window))
        keys, bucket_hashes = (
            words.hash_runs(window_starts, scheme.window, seed) for seed in (1, 2)
        )
        yield HashBatch(keys, bucket_hashes, words.doc_ids[window_starts])


def _remove_repeated_windows(batches: Batches, scheme: _WindowConfig) -> Batches:
    for chunk in iter_chunks(batches):
        words = _WordIndex(chunk)
        window_starts = np.flatnonzero(words.room >= scheme.window)
        duplicate_starts = words.listed(
            window_starts,
            words.hash_runs(window_starts, scheme.window, seed=1),
            chunk["keys"],
        )
        is_removed = words.covered(duplicate_starts, scheme.window)
        # A word's byte range extends to the start of the next word or the end of its document.
        next_starts = np.append(words.starts, len(words.data))[1:]
        n_removed_bytes = (
            np.minimum(next_starts, words.offsets[words.rows + 1]) - words.starts
        ) * is_removed
        remaining_bytes = np.delete(
            words.data,
            np.repeat(words.starts, n_removed_bytes)
            + segment_positions(n_removed_bytes),
        )
        deduped_texts = to_binary_array(
            remaining_bytes,
            words.offsets - lengths_to_offsets(n_removed_bytes)[words.bounds],
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text": deduped_texts.view(pa.string()),
                "n_words": np.diff(words.bounds),
                "n_removed": np.diff(lengths_to_offsets(is_removed)[words.bounds]),
            }
        )
