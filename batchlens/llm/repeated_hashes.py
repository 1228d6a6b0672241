"""Find hashes shared by multiple documents, when there are about as many hashes as words.

Hashes are compared in buckets whose number grows with the corpus. They are shuffled as arrays,
since one row per hash would cost several times their size. Each chunk of documents is deduplicated
locally and emits one representative per hash, so even a hash that occurs in a third of all
documents causes little skew.

With millions of buckets, a chunk would have only about one hash per bucket. The representatives
are then routed in multiple hops, as in a butterfly network: each hop sets one more digit of the
bucket id. An intermediate node (the ``stop`` column) is as large as a bucket, and deduplicates the
hashes it receives just as a chunk does.
"""

import math
from itertools import count
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.llm.batches import Batches, map_batches, map_groups, run_starts
from batchlens.llm.hashing import mix64, hash_combine


class HashBatch(NamedTuple):
    """Hashes with their document ids. Two hashes are equal if their keys and buckets match."""

    keys: np.ndarray
    routes: np.ndarray
    doc_ids: np.ndarray

    def take(self, selector: np.ndarray) -> Self:
        return self._make(column[selector] for column in self)


class ShuffleTopology(NamedTuple):
    fan_out: int
    n_hops: int

    @classmethod
    def reaching(cls, n_buckets: int, max_fan_out: int) -> Self:
        """Return a topology that reaches at least ``n_buckets`` in the fewest hops."""
        if max_fan_out < 2:
            raise ValueError("A stop must be able to send to two others or more.")
        n_hops = next(hops for hops in count(1) if max_fan_out**hops >= n_buckets)
        return cls(math.ceil(n_buckets ** (1 / n_hops)), n_hops)

    @property
    def n_buckets(self) -> int:
        return self.fan_out**self.n_hops


def find_repeated_keys(
    docs: DataFrame,
    hash_chunks,
    key_type: str,
    network: ShuffleTopology,
    of_first_too: bool,
) -> DataFrame:
    """Return ``(doc_id, keys)`` with each document's keys that also occur in an earlier document.

    With ``of_first_too``, keys shared with any other document are included. ``hash_chunks``
    converts the batches of a partition into :class:`HashBatch` chunks of bounded size.
    """
    schema = (
        f"stop bigint, settled boolean, keys array<{key_type}>, routes array<int>, "
        "doc_ids array<bigint>"
    )
    group_cols = ["stop", "settled"]
    options = {"network": network, "of_first_too": of_first_too}
    # Sort so that a task retried after executor loss picks the same representatives.
    sorted_docs = docs.sortWithinPartitions("doc_id", "text")
    routed = map_batches(
        sorted_docs, _route_first_hop, schema, hash_chunks=hash_chunks, **options
    )
    for hops_left in range(network.n_hops - 1, 0, -1):
        routed = map_groups(
            routed, group_cols, _route_next_hop, schema, hops_left=hops_left, **options
        )
    schema = f"doc_id bigint, key {key_type}"
    repeated_keys = map_groups(
        routed, group_cols, _resolve_final_hop, schema, of_first_too=of_first_too
    )
    return repeated_keys.groupBy("doc_id").agg(F.collect_set("key").alias("keys"))


def _route_first_hop(
    batches: Batches, hash_chunks, network: ShuffleTopology, of_first_too: bool
) -> Batches:
    for hashes in hash_chunks(batches):
        start_node = (
            int(hash_combine(hashes.keys, hashes.doc_ids).sum()) % network.n_buckets
        )
        hashes = hashes._replace(routes=hashes.routes % network.n_buckets)
        yield from _route_hashes(
            hashes, start_node, network.n_hops, network, of_first_too
        )


def _route_next_hop(
    received: pa.Table, hops_left: int, network: ShuffleTopology, of_first_too: bool
) -> pa.Table:
    if received["settled"][0].as_py():
        return received
    routed = _route_hashes(
        _unpack_hashes(received),
        received["stop"][0].as_py(),
        hops_left,
        network,
        of_first_too,
    )
    return pa.Table.from_batches(list(routed))


def _resolve_final_hop(received: pa.Table, of_first_too: bool) -> pa.Table:
    keys, _, doc_ids = _unpack_hashes(received)
    if not received["settled"][0].as_py():
        _, is_repeat = _find_firsts_and_repeats(doc_ids, of_first_too, keys)
        keys = keys[is_repeat]
        doc_ids = doc_ids[is_repeat]
    return pa.table({"doc_id": doc_ids, "key": keys})


def _route_hashes(
    hashes: HashBatch,
    current_node: int,
    hops_left: int,
    network: ShuffleTopology,
    of_first_too: bool,
) -> Batches:
    """Route one representative per hash to its next node, and partition local repeats by document.

    A route holds the digits of the bucket id that have not been set yet.
    """
    is_representative, is_repeat = _find_firsts_and_repeats(
        hashes.doc_ids, of_first_too, hashes.keys, hashes.routes
    )
    representatives = hashes.take(is_representative)
    repeats = hashes.take(is_repeat)
    stride = network.fan_out ** (hops_left - 1)
    digits, routes = np.divmod(representatives.routes.astype(np.int64), stride)
    destinations = (
        current_node + (digits - current_node // stride % network.fan_out) * stride
    )
    yield _pack_hashes(
        destinations,
        representatives._replace(routes=routes),
        settled=False,
        has_routes=hops_left > 1,
    )
    destinations = (
        mix64(repeats.doc_ids.astype(np.uint64)).view(np.int64) % network.n_buckets
    )
    yield _pack_hashes(destinations, repeats, settled=True, has_routes=False)


def _find_firsts_and_repeats(
    doc_ids, of_first_too: bool, *hash_parts
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for the first occurrence of each hash and for repeats across documents."""
    order = np.lexsort((doc_ids, *hash_parts))
    is_first = run_starts(*(part[order] for part in hash_parts))
    sorted_ids = doc_ids[order]
    groups = np.cumsum(is_first) - 1
    comparison_ids = (
        sorted_ids[np.roll(is_first, -1)][groups] if of_first_too else sorted_ids
    )
    is_representative, is_repeat = np.empty((2, len(order)), bool)
    is_representative[order], is_repeat[order] = (
        is_first,
        comparison_ids > sorted_ids[is_first][groups],
    )
    return is_representative, is_repeat


def _pack_hashes(
    destinations: np.ndarray, hashes: HashBatch, settled: bool, has_routes: bool
) -> pa.RecordBatch:
    """Pack the hashes into array columns, with one row per destination node."""
    order = np.argsort(destinations, kind="stable")
    group_starts = np.flatnonzero(run_starts(destinations[order]))
    offsets = np.append(group_starts, len(order)).astype(np.int32)
    keys, routes, doc_ids = hashes.take(order)
    return pa.record_batch(
        {
            "stop": destinations[order[group_starts]],
            "settled": np.full(len(group_starts), settled),
            "keys": pa.ListArray.from_arrays(offsets, keys),
            "routes": pa.ListArray.from_arrays(
                offsets * has_routes, routes.astype(np.int32)
            ),
            "doc_ids": pa.ListArray.from_arrays(offsets, doc_ids),
        }
    )


def _unpack_hashes(received: pa.Table) -> HashBatch:
    return HashBatch._make(
        pc.list_flatten(received[name]).to_numpy() for name in HashBatch._fields
    )
