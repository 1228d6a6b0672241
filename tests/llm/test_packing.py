import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from batchlens.llm import queries
from batchlens.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    best_bin_packing,
    minimum_slack_bins,
    pack_pieces,
)
from tests.llm.assertions import sequence_sizes
from tests.llm.corpora import EDGE_CASE_DOCS, make_docs_df
from tests.support import rows


def expected_chunks(docs, encode, capacity: int) -> Counter:
    chunks = Counter()
    for doc_id, text in docs:
        ids = np.array([*encode(text), 1], "<u4")
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            chunks[doc_id, chunk_index, start, len(chunk), zlib.crc32(chunk)] += 1
    return chunks


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=10), st.booleans())
def test_each_bin_minimizes_slack_over_remaining_items(lengths, always_longest):
    remaining = Counter(lengths)
    for combination, n_bins in minimum_slack_bins(Counter(lengths), 20, always_longest):
        for _ in range(n_bins):
            candidates = (
                c
                for n in range(remaining.total())
                for c in combinations(remaining.elements(), n + 1)
            )
            totals = (
                sum(c) for c in candidates if max(remaining) in c or not always_longest
            )
            assert sum(combination.elements()) == max(
                total for total in totals if total <= 20
            )
            assert combination <= remaining
            remaining -= combination
    assert not remaining


def test_prefers_fewer_bins_over_filling_one_with_short_items():
    assert best_bin_packing({6: 3, 3: 3, 1: 1}, 10) == [
        ({6: 1, 3: 1, 1: 1}, 1),
        ({6: 1, 3: 1}, 2),
    ]
    assert best_bin_packing({7: 3, 4: 3}, 12) == [({7: 1, 4: 1}, 3)]


def test_packs_billions_of_pieces_near_optimally():
    rng = random.Random(0)
    lengths = Counter(
        min(int(rng.lognormvariate(5, 1)) + 1, 1024) for _ in range(50_000)
    )
    histogram = {length: n * 100_003 + length for length, n in lengths.items()}
    bins = best_bin_packing(histogram, 1024)
    lower_bound = sum(length * n for length, n in histogram.items()) / 1024
    assert sum(n for _, n in bins) < 1.001 * lower_bound and len(bins) < 4 * 1024


def test_packs_edge_case_rows_without_token_loss(spread_out, word_bpe, library_ids):
    packed_df = pack_pieces(
        tokenize_into_pieces(
            make_docs_df(spread_out, EDGE_CASE_DOCS), word_bpe, 1, 100
        ),
        100,
    )
    packed_rows = packed_df.collect()
    actual = Counter((*row[:4], zlib.crc32(row.ids)) for row in packed_rows)
    assert actual == expected_chunks(
        EDGE_CASE_DOCS, lambda text: library_ids(word_bpe, text), 100
    )

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert {key: len(ids) // 4 for key, ids in sequences.items()} == sequence_sizes(
        packed_rows, 100
    )
    assert all(
        sequences[row.sequence_id].startswith(row.ids, 4 * row.offset)
        for row in packed_rows
    )


def test_layout_is_independent_of_partitioning(spread_out):
    pieces_df = spread_out.range(300).selectExpr(
        "id as place", "if(id % 3 = 0, id % 9 + 1, 4) length"
    )
    assert rows(pack_pieces(pieces_df.coalesce(1), 10)) == rows(
        pack_pieces(pieces_df.repartition(5), 10)
    )


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            spark.createDataFrame([(0,), (None,), (11,), (10,)], "length int"), 10
        )


def test_empty_input_returns_no_rows(spark):
    assert queries.sequence_layout(make_docs_df(spark, [])).isEmpty()


def test_query_sequence_count_is_near_lower_bound(
    spark, small_data, small_corpus, word_bpe, library_ids
):
    packed_rows = queries.packed_sequences(spark, small_data).collect()
    expected = expected_chunks(
        small_corpus, lambda text: library_ids(word_bpe, text), 4096
    )
    assert Counter(row[:5] for row in packed_rows) == expected
    sizes = sequence_sizes(packed_rows, 4096)
    assert len(sizes) <= sum(sizes.values()) // 4096 + 2
