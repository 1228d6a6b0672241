from collections import Counter

import pytest
from pyspark.sql import functions as F

from batchlens.llm import queries
from batchlens.llm.mixing import MixConfig, mix_counts, mix_documents
from tests.llm.assertions import assert_matches_reference_sql
from tests.llm.corpora import EDGE_CASE_DOCS, make_docs_df, generate_text
from tests.support import rows

SCHEMA = "doc_id bigint, text string, source string"


def assert_near_targets(counts) -> None:
    for source in {row.source for row in counts}:
        source_rows = [row for row in counts if row.source == source]
        sampled_size = sum(row.size * row.copies for row in source_rows)
        assert (
            abs(sampled_size - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        assert (
            max(row.copies for row in source_rows)
            - min(row.copies for row in source_rows)
            <= 1
        )


def test_redistributes_excess_budget_from_capped_sources(spread_out):
    sizes = {"B": 10, "a": 100, "é": 400, None: 30}
    sources = [source for source, n_docs in sizes.items() for _ in range(n_docs)]
    corpus = [
        (doc_id, generate_text(doc_id, 10), source)
        for doc_id, source in enumerate(sources)
    ]
    docs_df = make_docs_df(spread_out, corpus, SCHEMA)
    counts_df = mix_counts(docs_df, queries.SOURCE_MIX)
    counts = counts_df.collect()
    # "a" only hits its cap after the excess from "B" and the null source is redistributed.
    targets = {"B": 200, "a": 2000, "é": 5300, None: 600}
    assert {row.source: row.target for row in counts} == pytest.approx(targets)
    assert_near_targets(counts)
    assert rows(mix_counts(docs_df.repartition(3), queries.SOURCE_MIX)) == rows(
        counts_df
    )


def test_sampling_favors_higher_quality_documents(spark):
    docs_df = spark.range(2000).selectExpr(
        "id doc_id", "'word' text", "if(id > 0, 'web', 'x') source"
    )
    quality = F.when(F.col("doc_id") % 2 == 0, 9).when(F.col("doc_id") > 20, 1)
    sampled = (
        mix_counts(docs_df, MixConfig({"web": 1}, 0.1, quality=quality))
        .filter("copies > 0")
        .collect()
    )
    assert len(sampled) == 200 and {row.source for row in sampled} == {"web"}
    assert 165 < sum(row.doc_id % 2 == 0 for row in sampled) < 195


def test_edge_case_rows_are_replicated_by_copy_count(spark):
    sources = [None, "", "blank", *"aaaaa", None, None, "b", "b", "b"]
    docs_df = make_docs_df(
        spark, [(*row, source) for row, source in zip(EDGE_CASE_DOCS, sources)], SCHEMA
    )
    counts = mix_counts(docs_df, queries.SOURCE_MIX).collect()
    sizes = Counter(
        (doc_id, len((text or "").encode().split())) for doc_id, text in EDGE_CASE_DOCS
    )
    assert Counter((row.doc_id, row.size) for row in counts) == sizes
    assert_near_targets(counts)

    mixed_df = mix_documents(docs_df, queries.SOURCE_MIX)
    assert mixed_df.columns == docs_df.columns
    expected = Counter(
        (row.doc_id, row.source) for row in counts for _ in range(row.copies)
    )
    assert Counter((row.doc_id, row.source) for row in mixed_df.collect()) == expected


def test_source_with_only_duplicate_rows_meets_target(spark):
    docs_df = make_docs_df(spark, [(1, "two words", "web")] * 100, SCHEMA)
    assert mix_documents(docs_df, queries.SOURCE_MIX).count() == 150


def test_empty_input_returns_no_rows(spark):
    assert mix_documents(make_docs_df(spark, [], SCHEMA), queries.SOURCE_MIX).isEmpty()


def test_query_meets_reference_sql_targets(spark, small_data):
    mix_df = queries.source_mix(spark, small_data)
    targets_df = mix_df.select("doc_id", "size", "source_size", "target")
    assert_matches_reference_sql(targets_df, small_data, queries.SOURCE_TARGETS_SQL)
    counts = mix_df.collect()
    assert_near_targets(counts)
    assert all(row.taken == row.copies * row.size <= 2 * row.size for row in counts)
