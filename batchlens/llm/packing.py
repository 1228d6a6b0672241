"""Pack documents into training sequences by minimum bin slack (Gupta and Ho, 1999).

Pieces of equal length are interchangeable, so the packing is computed on the length histogram,
whose size depends only on the sequence length. The result is equally tight for a corpus of any
size. Spark then numbers the pieces of each length, and the row number determines a piece's slot.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.llm.batches import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    iter_chunks,
    map_batches,
    segment_positions,
)
from batchlens.llm.corpus import with_row_numbers, select_texts
from batchlens.llm.tokenizer import Vocabulary, shared_encoder
from batchlens.operators.skew import broadcast_if_small, add_row_numbers

# A bin's item count per length, and the number of bins with that combination.
Bins = tuple[Counter[int], int]

_SLOTS_SCHEMA = (
    "length bigint, first_place bigint, n_places bigint, per_sequence bigint, "
    "first_sequence bigint, first_offset bigint"
)


def tokenize_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each row, append ``end_id`` and split into pieces of at most ``capacity`` tokens.

    Returns ``(doc_id, piece, start, length, ids)``, with ``ids`` packed as little-endian uint32.
    A null or empty text produces one piece of length 1. Duplicate rows each produce their own
    pieces, and a null ``doc_id`` is passed through.
    """
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    options = {"vocabulary": vocabulary, "end_id": end_id, "capacity": capacity}
    return map_batches(select_texts(docs), _tokenize_and_split, schema, **options)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within that sequence.

    Sequences have no gaps and hold at most ``capacity`` tokens. Existing columns with those two
    names are replaced; all others are preserved. The result is deterministic regardless of
    partitioning. Raises ``ValueError`` if a ``length`` is null or not between 1 and ``capacity``.
    """
    rows = pieces.drop("sequence_id", "offset")
    rows = with_row_numbers(
        rows.select(F.col("length").cast("bigint"), F.struct("*").alias("row"))
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(rows.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}."
        )
    slots = list(_slots(histogram, capacity))
    slots_df = broadcast_if_small(
        pieces.sparkSession.createDataFrame(slots, _SLOTS_SCHEMA), len(slots)
    )

    # The row number only breaks ties between identical rows, so it does not affect the result.
    ranked = add_row_numbers(rows, ["length"], [F.xxhash64("row"), "row_number"])
    with_slots = ranked.join(slots_df, "length").withColumn(
        "seat", F.expr("place - first_place")
    )
    return with_slots.filter("seat >= 0 and seat < n_places").select(
        "row.*",
        F.expr("first_sequence + seat div per_sequence").alias("sequence_id"),
        F.expr("first_offset + seat % per_sequence * length").alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces in offset order into ``(sequence_id, doc_ids, lengths, ids)``."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
            F.reduce(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
        )
    )


def best_bin_packing(histogram: Mapping[int, int], capacity: int) -> list[Bins]:
    """Return the :func:`minimum_slack_bins` plan with fewer bins; ties use the default variant."""
    plans = (
        list(minimum_slack_bins(histogram, capacity, variant))
        for variant in (False, True)
    )
    return min(plans, key=lambda plan: sum(n_bins for _, n_bins in plan))


def minimum_slack_bins(
    histogram: Mapping[int, int], capacity: int, require_longest: bool = False
) -> Iterator[Bins]:
    """Repeatedly yield the minimum-slack combination of the remaining items, with its bin count.

    Ties favor the combination with the longest item, since that is the hardest to place. With
    ``require_longest``, every bin must include the longest remaining item (Fleszar and Hindi,
    2002), which can save bins later.

    A combination stays optimal while its items are available, so it is applied as many times as
    possible. That at least halves the remaining count of one of its lengths, and leaves fewer of
    them than fit in a bin. The number of steps is therefore a small multiple of ``capacity``.
    """
    item_counts = {
        length: n for length, n in sorted(histogram.items(), reverse=True) if n
    }
    # The minimum slack of a bin containing a given length can only grow as items are removed, so
    # it is recomputed lazily, when that length reaches the top of the heap.
    heap = [(0, -length) for length in item_counts]
    while item_counts:
        cached_slack = heap[0][0]
        required_length = -heap[0][1]
        if required_length not in item_counts:
            heapq.heappop(heap)
            continue
        combination, slack = _fullest_combination(
            item_counts, capacity, required_length
        )
        if slack > cached_slack and not require_longest:
            heapq.heapreplace(heap, (slack, -required_length))
            continue
        n_bins = min(item_counts[length] // n for length, n in combination.items())
        yield combination, n_bins
        for length, n in combination.items():
            item_counts[length] -= n * n_bins
            if not item_counts[length]:
                del item_counts[length]


def _fullest_combination(
    item_counts: dict[int, int], capacity: int, required_length: int
) -> tuple[Counter[int], int]:
    """Return the fullest bin containing an item of ``required_length``, and its slack.

    Solves subset sum with a bitset: bit ``s`` of ``sums`` is set if some of the items tried so far
    add up to ``s``. Items are tried longest first until the bin is full, which saves the short
    ones for the last gaps.
    """
    free_space = capacity - required_length
    sums, mask, steps = 1, (2 << free_space) - 1, []
    for length, n in _binary_split_items(item_counts, required_length, free_space):
        steps.append((sums, length, n))
        sums = (sums | sums << length * n) & mask
        if sums >> free_space:
            break
    best_sum = sums.bit_length() - 1
    combination = Counter([required_length])
    remaining = best_sum
    for prev_sums, length, n in reversed(steps):
        if not prev_sums >> remaining & 1:
            combination[length] += n
            remaining -= length * n
    return combination, free_space - best_sum


def _binary_split_items(
    item_counts: dict[int, int], required_length: int, free_space: int
) -> Iterator[tuple[int, int]]:
    """Yield the items that fit in groups of 1, 2, 4, ..., from which any count can be formed."""
    for length, n_available in item_counts.items():
        if length <= free_space:
            remaining = min(
                n_available - (length == required_length), free_space // length
            )
            n = 1
            while remaining > 0:
                yield length, min(n, remaining)
                remaining, n = remaining - n, 2 * n


def _slots(histogram: Mapping[int, int], capacity: int) -> Iterator[tuple[int, ...]]:
    """Yield ``_SLOTS_SCHEMA`` rows that map pieces to slots by length and 1-based row number."""
    n_assigned, first_sequence = Counter(), 0
    for combination, n_bins in best_bin_packing(histogram, capacity):
        offset = 0
        for length, n in sorted(combination.items(), reverse=True):
            yield length, n_assigned[length] + 1, n * n_bins, n, first_sequence, offset
            n_assigned[length] += n * n_bins
            offset += n * length
        first_sequence += n_bins


def _tokenize_and_split(
    batches: Batches, vocabulary: Vocabulary, end_id: int, capacity: int
) -> Batches:
    encoder = shared_encoder(vocabulary)
    for chunk in iter_chunks(batches):
        ids, offsets = encoder.encode(chunk["text"], end_id)
        sizes = np.diff(offsets)
        n_pieces = -(-sizes // capacity)
        doc_indices = np.repeat(np.arange(len(sizes)), n_pieces)
        piece_indices = segment_positions(n_pieces)
        lengths = np.minimum(sizes[doc_indices] - piece_indices * capacity, capacity)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": lengths,
                "ids": to_binary_array(ids, lengths_to_offsets(lengths)),
            }
        )
