import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from batchlens.llm import exact_dedup, queries
from batchlens.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from batchlens.llm.quotient_filter import CountingQuotientFilter
from tests.llm.assertions import assert_matches_reference_sql
from tests.llm.corpora import EDGE_CASE_DOCS, make_docs_df, generate_text
from tests.support import assert_rows

CORPUS = [
    *EDGE_CASE_DOCS,
    *((100 + i, generate_text(i, 5)) for i in range(150)),
    *((300 + i, "hot  text" + " " * (i % 3)) for i in range(90)),
    (400, "hot text"),
    (401, "Hot text"),
]


def brute_force_dedup(docs) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in docs:
        normalized = b"".join((text or "").encode().split())
        groups[normalized].append((-len(text or ""), doc_id is None, doc_id))
    return [
        (
            member[-1],
            min(group)[-1],
            len(group),
            rank == 0,
            hashlib.sha256(normalized).hexdigest(),
        )
        for normalized, group in groups.items()
        for rank, member in enumerate(sorted(group))
    ]


@settings(deadline=None, database=None)
@given(st.integers(1, 60), st.data())
def test_quotient_filter_merge_is_lossless(bits, data):
    entries = st.dictionaries(
        st.integers(0, 2**bits - 1), st.sampled_from([1, 1, 2, 5, 2**40])
    )
    partitions = data.draw(st.lists(entries, min_size=1, max_size=4))
    serialized = [
        CountingQuotientFilter.build(
            np.int64([*part]), bits, np.int64([*part.values()])
        ).to_bytes()
        for part in partitions
    ]
    merged = CountingQuotientFilter.merge(
        map(CountingQuotientFilter.from_bytes, serialized), bits
    )
    assert list(zip(*merged.items())) == sorted(
        sum(map(Counter, partitions), Counter()).items()
    )


def test_quotient_filter_stores_only_remainders():
    fingerprints = np.random.default_rng(0).integers(0, 2**28, 60_000)
    assert len(CountingQuotientFilter.build(fingerprints, 28).to_bytes()) < 2.1 * len(
        fingerprints
    )


@pytest.mark.parametrize("spare_bits", [12, -3], ids=["rare collisions", "all collide"])
def test_groups_only_identical_normalized_text(spark, spare_bits):
    assert_rows(
        exact_duplicates(make_docs_df(spark, CORPUS), spare_bits),
        brute_force_dedup(CORPUS),
    )


def test_digest_collisions_are_resolved_by_byte_comparison(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_digest", lambda _: F.lit("0" * 64).alias("text_sha256")
    )
    result_df = exact_duplicates(make_docs_df(spark, CORPUS)).drop("text_sha256")
    assert_rows(result_df, [row[:-1] for row in brute_force_dedup(CORPUS)])


def test_keeps_one_row_per_duplicate_group(spark):
    docs_df = make_docs_df(spark, CORPUS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows(
        deduped_df.select("doc_id"),
        [row[:1] for row in brute_force_dedup(CORPUS) if row[3]],
    )


def test_empty_input_returns_no_rows(spark):
    assert exact_duplicates(make_docs_df(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, small_data):
    result_df = queries.exact_copies(spark, small_data)
    assert_matches_reference_sql(result_df, small_data, queries.EXACT_COPIES_SQL)
