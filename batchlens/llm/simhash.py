"""Near-duplicate detection by SimHash, with a byte-position inverted index and count filtering.

Two fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight byte
positions. Distinct fingerprints are indexed by byte position and value. Each pair that shares a
posting list is a candidate; candidates with at least ``8 - d`` matching bytes are verified by
computing their exact Hamming distance.

A posting list keyed by a single byte would hold 1/256 of the corpus, so keys combine several
bytes. This causes no false negatives: a pair's first ``j`` matching positions are always among the
first ``j + d``. The initial key length is chosen to keep typical lists short, and oversized lists
are split repeatedly by adding one byte to the key. Posting lists are never truncated.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import chain, combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from batchlens.llm.batches import (
    Batches,
    as_bytes,
    iter_chunks,
    map_batches,
    run_starts,
    iter_word_chunks,
)
from batchlens.llm.components import connected_components, local_connected_components
from batchlens.llm.corpus import (
    select_representatives,
    filter_kept_rows,
    with_row_numbers,
    row_key,
    text,
)
from batchlens.operators.lineage import store_with_metrics, spill
from batchlens.operators.skew import broadcast_if_small, skew_join

_SEED = 42
_POSITIONS = 8
_DEFAULT_MAX_LIST = 64


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_list_size: int = 2048,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id, group_size, kept)`` for each row.

    Two documents are connected if their fingerprints (returned as 16 hex digits) differ in at most
    ``max_distance`` bits. ``component_id`` is the smallest id in the connected component, and
    exactly one row per component, with that id, is marked ``kept``. Texts without words, including
    nulls, have fingerprint zero and are matched like any other. Null ids sort last, and repeated
    rows count as duplicates. Posting lists with more than ``max_list_size`` entries are split,
    which does not affect the result.
    """
    return _dedup_decisions(docs, shingle_words, max_distance, max_list_size).select(
        "row_key.doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        F.col("keep_id").alias("component_id"),
        "group_size",
        "kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_list_size: int = 2048,
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`near_duplicates` marks as ``kept``."""
    decisions = _dedup_decisions(docs, shingle_words, max_distance, max_list_size)
    return filter_kept_rows(docs, decisions.filter(F.col("group_size") > 1))


def fingerprint(utf8: bytes, shingle_words: int) -> int:
    """Compute the signed SimHash: the bits set in more than half of the shingles' XXH64 hashes."""
    n_shingles, bit_counts = 0, np.zeros(64, np.int64)
    for shingles in _shingles(utf8.lower(), shingle_words):
        hashes = np.frombuffer(
            b"".join(map(xxh64_digest, shingles, repeat(_SEED))), np.uint8
        )
        bit_counts += np.unpackbits(hashes).reshape(-1, 64).sum(axis=0, dtype=np.uint32)
        n_shingles += len(hashes) // 8
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def spanning_links(
    fingerprints: DataFrame, max_distance: int, max_list_size: int
) -> DataFrame:
    """Return ``(src, dst)`` edges with the same components as all pairs within ``max_distance``.

    Node ids are the ``xxhash64`` of the fingerprints, a one-to-one mapping. Each task reduces its
    verified pairs to a spanning forest, so a dense cluster yields no more edges than postings.
    """
    if not 0 <= max_distance < _POSITIONS:
        raise ValueError(
            "Fingerprints are only sure to share a byte at a distance from 0 to 7."
        )
    min_matches = _POSITIONS - max_distance
    distinct, metrics = store_with_metrics(
        spill, fingerprints.select("fingerprint").distinct(), n=F.count("*")
    )
    n_key_bytes = math.ceil(math.log(max(metrics["n"], 1) / _DEFAULT_MAX_LIST, 256))
    initial_depth = min(max(n_key_bytes, 1), min_matches)
    masks = map(
        _byte_mask, combinations(range(initial_depth + max_distance), initial_depth)
    )
    postings = _build_postings(distinct, F.array(*masks))
    short_lists = []
    for depth in range(initial_depth, min_matches):
        list_sizes = postings.groupBy("mask", "bytes").count()
        hot_keys, hot_key_metrics = store_with_metrics(
            spill, list_sizes.filter(F.col("count") > max_list_size), n=F.count("*")
        )
        if not hot_key_metrics["n"]:
            break
        hot_keys = broadcast_if_small(hot_keys, hot_key_metrics["n"])
        short_lists.append(postings.join(hot_keys, ["mask", "bytes"], "left_anti"))
        hot_postings = postings.join(hot_keys, ["mask", "bytes"], "left_semi")
        postings = _build_postings(hot_postings, _extend_masks(depth, max_distance))
    index = reduce(DataFrame.unionByName, short_lists, postings)
    posting_lists = index.repartition("mask", "bytes").sortWithinPartitions(
        "mask", "bytes"
    )
    posting_lists = posting_lists.withColumn("node", F.xxhash64("fingerprint"))
    return map_batches(
        posting_lists,
        _link_posting_lists,
        "src bigint, dst bigint",
        max_distance=max_distance,
    )


def _dedup_decisions(
    docs: DataFrame, shingle_words: int, max_distance: int, max_list_size: int
) -> DataFrame:
    schema = "row_key struct<doc_id: bigint, text_hash: bigint>, fingerprint bigint"
    keyed_docs = docs.select(row_key(), text())
    fingerprints = with_row_numbers(
        map_batches(
            keyed_docs, _compute_fingerprints, schema, shingle_words=shingle_words
        )
    )
    components = connected_components(
        spanning_links(fingerprints, max_distance, max_list_size)
    )
    nodes = fingerprints.withColumn("node", F.xxhash64("fingerprint"))
    members = skew_join(nodes, components, ["node"], "left")
    return select_representatives(
        members.withColumn("component", F.coalesce("component", "node")), ["component"]
    )


def _compute_fingerprints(batches: Batches, shingle_words: int) -> Batches:
    for chunk in iter_chunks(batches):
        fingerprints = [
            fingerprint(utf8, shingle_words) for utf8 in as_bytes(chunk["text"])
        ]
        yield pa.record_batch(
            {"row_key": chunk["row_key"], "fingerprint": np.int64(fingerprints)}
        )


def _shingles(utf8: bytes, n_words: int) -> Iterator[Iterator[bytes]]:
    """Yield a text's shingles in chunks. A text shorter than ``n_words`` is a single shingle."""
    words, has_shingles = [], False
    for word_chunk in iter_word_chunks(utf8):
        words = words[max(len(words) - n_words + 1, 0) :] + word_chunk
        has_shingles |= len(words) >= n_words
        yield map(b" ".join, zip(*(words[shift:] for shift in range(n_words))))
    if words and not has_shingles:
        yield iter([b" ".join(words)])


def _byte_mask(positions: tuple[int, ...]) -> Column:
    mask_bytes = bytes(0xFF * (position in positions) for position in range(_POSITIONS))
    return F.lit(int.from_bytes(mask_bytes, signed=True)).cast("bigint")


def _extend_masks(depth: int, max_distance: int) -> Column:
    """Extend a ``mask`` of ``depth`` positions by each position where a pair could match next."""
    max_position = depth + max_distance
    entries = (
        (
            _byte_mask(prefix),
            F.array(
                *(
                    _byte_mask((*prefix, pos))
                    for pos in range(prefix[-1] + 1, max_position + 1)
                )
            ),
        )
        for prefix in combinations(range(max_position), depth)
    )
    return F.create_map(*chain.from_iterable(entries))[F.col("mask")]


def _build_postings(fingerprints: DataFrame, masks: Column) -> DataFrame:
    """Explode each fingerprint into one posting per mask, keyed by the masked bytes."""
    postings = fingerprints.select("fingerprint", F.explode(masks).alias("mask"))
    return postings.withColumn("bytes", F.col("fingerprint").bitwiseAND(F.col("mask")))


def _link_posting_lists(batches: Batches, max_distance: int) -> Batches:
    for postings in _align_batches_to_lists(batches):
        list_ids = np.cumsum(_list_starts(postings))
        pairs = _close_pairs(postings["fingerprint"].to_numpy(), list_ids, max_distance)
        nodes, node_indices = np.unique(
            postings["node"].to_numpy(), return_inverse=True
        )
        roots = nodes[local_connected_components(len(nodes), *node_indices[pairs])]
        yield pa.record_batch(
            {"src": roots[roots != nodes], "dst": nodes[roots != nodes]}
        )


def _close_pairs(
    fingerprints: np.ndarray, list_ids: np.ndarray, max_distance: int
) -> np.ndarray:
    """Find index pairs within ``max_distance`` in each list by comparing at increasing offsets."""
    list_ends = np.searchsorted(list_ids, list_ids, side="right")
    pairs = [np.zeros((2, 0), np.int64)]
    left = np.arange(len(fingerprints))
    offset = 1
    while len(left := left[left + offset < list_ends[left]]):
        diff_bits = (fingerprints[left] ^ fingerprints[left + offset]).view(np.uint64)
        n_matching_bytes = np.bitwise_count(
            (diff_bits.view(np.uint8) == 0).view(np.uint64)
        )
        candidates = np.flatnonzero(n_matching_bytes >= _POSITIONS - max_distance)
        verified = left[
            candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]
        ]
        pairs.append([verified, verified + offset])
        offset += 1
    return np.concatenate(pairs, axis=1)


def _align_batches_to_lists(batches: Batches) -> Batches:
    """Rebatch sorted postings so that no posting list crosses a batch boundary."""
    remainder = None
    for batch in batches:
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        last_start = np.flatnonzero(_list_starts(batch)).max(initial=0)
        yield batch.slice(0, last_start)
        remainder = batch.slice(last_start)
    if remainder is not None:
        yield remainder


def _list_starts(postings: pa.RecordBatch) -> np.ndarray:
    return run_starts(postings["mask"].to_numpy(), postings["bytes"].to_numpy())
