import math

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from batchlens.llm import queries
from batchlens.llm.vector_search import (
    VectorBlock,
    TopKAccumulator,
    build_approximation_index,
    quantize_embeddings,
    find_nearest_neighbours,
)
from tests.llm.assertions import assert_matches_reference_sql
from tests.llm.corpora import make_docs_df
from tests.support import assert_rows

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_search(query_vectors, vectors, k: int) -> list[tuple]:
    neighbours = []
    for query_id, query in query_vectors:
        scores = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id and len(vector) == len(query)
        ]
        top_k = enumerate(sorted(scores)[:k], start=1)
        neighbours += [
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k
        ]
    return neighbours


def run_block_search(
    vectors: np.ndarray, n_queries: int, k: int, block_rows: int
) -> TopKAccumulator:
    ids = np.arange(len(vectors))
    query_columns = {"row_number": ids, "vec_id": ids, "vector": list(vectors)}
    top_k = TopKAccumulator(pa.table(query_columns).slice(0, n_queries), k)
    for start in reversed(range(0, len(vectors), block_rows)):
        top_k.scan(
            VectorBlock.of(ids[start:][:block_rows], vectors[start:][:block_rows])
        )
    return top_k


@settings(max_examples=60, deadline=None, database=None)
@given(
    seed=st.integers(0, 999),
    extent=st.sampled_from([1, 3, 700, 2**30]),
    k=st.integers(1, 6),
    block_rows=st.integers(1, 70),
)
def test_pruning_preserves_neighbours_and_ties(seed, extent, k, block_rows):
    vectors = np.random.default_rng(seed).integers(
        -extent, extent, (60, 4), endpoint=True
    )
    vector_rows = list(enumerate(vectors.tolist()))
    actual = run_block_search(vectors, 8, k, block_rows).to_batch().to_pylist()
    expected = [
        (query_id, *result)
        for query_id, _, *result in brute_force_search(vector_rows[:8], vector_rows, k)
    ]
    assert [
        (row["query_id"], row["vec_id"], row["score"]) for row in actual
    ] == expected


def test_pruning_skips_most_exact_vector_reads():
    vectors = np.random.default_rng(0).normal(0, 128, (5000, 64)).astype(np.int64)
    assert run_block_search(vectors, 20, 10, 2500).n_vectors_read < 0.02 * 20 * len(
        vectors
    )


def test_multi_pass_search_handles_edge_case_rows(spark):
    valid_rows = [(i, [0.5, -0.25]) for i in range(8)]
    valid_rows += [
        (8, [1.0, 0.3]),
        (8, [1.0, 0.3]),
        (9, [-1e-9, 0.0]),
        (10, [0.1]),
        (11, [0.7]),
    ]
    valid_rows += [(12, [0.2, 0.2, 0.2]), (13, [1e6, -1e6])]
    invalid_rows = [
        (20, None),
        (21, [None, 1.0]),
        (22, [math.nan, 1.0]),
        (23, [-math.inf, 1.0]),
    ]
    invalid_rows += [(24, []), (25, [1e300, 1.0]), (None, [1.0, 1.0])]
    vectors_df = quantize_embeddings(
        make_docs_df(spark, valid_rows + invalid_rows, SCHEMA)
    )
    actual_df = find_nearest_neighbours(
        build_approximation_index(vectors_df), vectors_df, k=3, components_per_pass=30
    )
    quantized_rows = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in valid_rows
    ]
    assert_rows(actual_df, brute_force_search(quantized_rows, quantized_rows, 3))


def test_empty_index_returns_no_neighbours(spark):
    empty_df, single_row_df = (
        quantize_embeddings(make_docs_df(spark, rows, SCHEMA))
        for rows in ([], [(0, [1.0])])
    )
    assert find_nearest_neighbours(
        build_approximation_index(empty_df), empty_df
    ).isEmpty()
    assert find_nearest_neighbours(
        build_approximation_index(empty_df), single_row_df
    ).isEmpty()


def test_nearest_vectors_matches_reference_sql(spark, small_data):
    actual_df = queries.nearest_vectors(spark, small_data)
    assert_matches_reference_sql(actual_df, small_data, queries.NEAREST_VECTORS_SQL)
