import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from batchlens.llm import queries
from batchlens.llm.components import connected_components
from batchlens.llm.simhash import drop_near_duplicates, near_duplicates, spanning_links
from tests.llm.corpora import EDGE_CASE_DOCS, make_docs_df, generate_text
from tests.support import assert_rows


def reference_simhash(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.uint64([xxh64_intdigest(shingle.encode(), 42) for shingle in shingles])
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components


def find_pairs_within_hamming_distance(values, distance: int) -> list[tuple]:
    return [
        (a, b)
        for a in values
        for b in values
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]


def brute_force_clusters(docs) -> list[tuple]:
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in docs]
    values = {value for _, value in fingerprints}
    components = find_connected_components(
        values, find_pairs_within_hamming_distance(values, 2)
    )

    def get_min_doc_id(component: set) -> int | None:
        return min(
            {doc_id for doc_id, value in fingerprints if value in component} - {None},
            default=None,
        )

    return [
        (doc_id, f"{value:016x}", get_min_doc_id(components[value]))
        for doc_id, value in fingerprints
    ]


@pytest.mark.parametrize("distance, max_list", [(0, 2048), (2, 2048), (2, 8), (3, 100)])
def test_index_components_match_all_pairs_comparison(spread_out, distance, max_list):
    rng = random.Random(distance)
    values = [rng.getrandbits(64) - 2**63 for _ in range(3)]
    for _ in range(700):
        flip_mask = sum(1 << bit for bit in rng.sample(range(63), rng.randint(1, 4)))
        values.append(
            rng.choice(values[:40]) ^ flip_mask ^ (-(2**63) * (rng.random() < 0.05))
        )
    df = spread_out.createDataFrame(
        [(value,) for value in values], "fingerprint bigint"
    )
    fingerprint_by_node = dict(
        df.select(F.xxhash64("fingerprint"), "fingerprint").collect()
    )
    edge_rows = spanning_links(df, distance, max_list).collect()
    edges = [
        (fingerprint_by_node[src], fingerprint_by_node[dst]) for src, dst in edge_rows
    ]
    assert find_connected_components(values, edges) == find_connected_components(
        values, find_pairs_within_hamming_distance(set(values), distance)
    )


def test_connected_components_handles_long_chain_and_star(spark):
    nodes = random.Random(0).sample(range(10**9), 400)
    edges = [*pairwise(nodes[:60]), *((nodes[60], leaf) for leaf in nodes[61:])]
    actual = connected_components(
        spark.createDataFrame(edges, "src bigint, dst bigint")
    ).collect()
    assert find_connected_components(nodes, actual) == find_connected_components(
        nodes, edges
    )
    assert len({row.component for row in actual}) == 2


def test_deduplicates_edge_case_rows_and_near_duplicates(spark):
    base_text = generate_text(7, 3000)
    corpus = [
        *EDGE_CASE_DOCS,
        *((100 + n, f"{base_text} {generate_text(n, n)}".title()) for n in range(12)),
    ]
    docs_df = make_docs_df(spark, corpus)
    expected = brute_force_clusters(corpus)
    assert len({value for _, value, component in expected if component == 100}) > 1
    assert_rows(
        near_duplicates(docs_df).select("doc_id", "fingerprint", "component_id"),
        expected,
    )

    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected_ids = Counter({component for *_, component in expected}) + Counter([6])
    assert Counter(row.doc_id for row in deduped_df.collect()) == expected_ids


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_docs_df(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, small_data, small_corpus):
    result_df = queries.near_copies(spark, small_data).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert_rows(result_df, brute_force_clusters(small_corpus))
