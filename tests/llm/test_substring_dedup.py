import hashlib
import random

import pytest

from batchlens.llm import queries
from batchlens.llm.repeated_hashes import ShuffleTopology
from batchlens.llm.substring_dedup import difference_cover, remove_repeats
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    VERY_LONG_TEXT,
    make_docs_df,
    generate_text,
)
from tests.support import assert_rows, get_executed_plan


def brute_force_dedup(docs, window: int) -> list[tuple]:
    """Return each row's ID, word count, removed word count and remaining text."""
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in docs]

    def get_ngrams(doc_id, words):
        starts = range(0 if doc_id is None else len(words) - window + 1)
        return [b" ".join(words[i : i + window]) for i in starts]

    first_seen = {}
    for doc_id, words in sorted(tokenized, key=lambda doc: doc[0] or 0, reverse=True):
        first_seen.update(dict.fromkeys(get_ngrams(doc_id, words), doc_id))
    results = []
    for doc_id, words in tokenized:
        duplicate_starts = [
            i
            for i, ngram in enumerate(get_ngrams(doc_id, words))
            if first_seen[ngram] < doc_id
        ]
        removed_positions = {
            i + offset for i in duplicate_starts for offset in range(window)
        }
        remaining_text = b" ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results.append((doc_id, len(words), len(removed_positions), remaining_text))
    return results


def assert_matches_brute_force(deduped_df, docs, window: int) -> None:
    actual = [
        (row.doc_id, row.n_words, row.n_removed, b" ".join(row.text.encode().split()))
        for row in deduped_df.collect()
    ]
    assert sorted(actual, key=repr) == sorted(brute_force_dedup(docs, window), key=repr)


def test_difference_cover_generates_all_residues():
    assert difference_cover(7) == (0, 1, 3)
    for period in range(1, 70):
        cover = difference_cover(period)
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_detects_duplicates_of_at_least_13_words_at_every_alignment(spark):
    docs = [
        *EDGE_CASE_DOCS,
        (9, VERY_LONG_TEXT[-300:]),
        (10, "la " * 50),
        (11, "la " * 13),
        (12, "la " * 12),
    ]
    for first_offset in range(7):
        for second_offset in range(7):
            for length in 12, 13:
                passage = generate_text(1000 + len(docs), length)
                docs += [(100 + len(docs), f"{'x ' * first_offset}{passage} p")]
                docs += [(100 + len(docs), f"{'y ' * second_offset}{passage}")]
    assert_matches_brute_force(remove_repeats(make_docs_df(spark, docs)), docs, 13)


@pytest.mark.parametrize("window, period", [(13, 7), (9, 9), (10, 1), (11, 3)])
def test_highly_repetitive_texts_match_brute_force(spread_out, window, period):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(120)]
    docs = [(rng.randrange(100), text) for text in texts]
    deduped_df = remove_repeats(
        make_docs_df(spread_out, docs), window, period, bucket_bytes=500
    )
    assert_matches_brute_force(deduped_df, docs, window)


@pytest.mark.parametrize("max_fan_out", [3, 5])
def test_multi_hop_shuffle_matches_brute_force(spread_out, max_fan_out):
    rng = random.Random(max_fan_out)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(120)]
    docs = [*EDGE_CASE_DOCS[:-1], *((rng.randrange(100), text) for text in texts)]
    deduped_df = remove_repeats(
        make_docs_df(spread_out, docs), bucket_bytes=500, max_fan_out=max_fan_out
    )
    assert_matches_brute_force(deduped_df, docs, 13)
    assert get_executed_plan(deduped_df).count("FlatMapGroupsInArrow") > 2


def test_adds_shuffle_hops_only_when_buckets_exceed_max_fan_out():
    assert ShuffleTopology.reaching(1, 1 << 14) == (1, 1)
    assert ShuffleTopology.reaching(2000, 1 << 14) == (2000, 1)
    assert ShuffleTopology.reaching(6_000_000, 1 << 14) == (2450, 2)


def test_preserves_whitespace_in_remaining_text(spark):
    docs = [(1, "a b c"), (2, " Title\n\na  b\tc\nNew\n line "), (3, "x a b c\n")]
    deduped_df = remove_repeats(make_docs_df(spark, docs), window=3, period=2).select(
        "doc_id", "text"
    )
    assert_rows(deduped_df, [(1, "a b c"), (2, " Title\n\nNew\n line "), (3, "x ")])


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_docs_df(spark, [])).isEmpty()


def test_query_matches_brute_force_and_reuses_exchange(spark, small_data, small_corpus):
    result_df = queries.repeated_passages(spark, small_data)
    expected = brute_force_dedup(small_corpus, 13)
    assert_rows(
        result_df, [(*row[:3], hashlib.sha256(row[3]).hexdigest()) for row in expected]
    )
    assert any(row[2] for row in expected)
    assert "ReusedExchange" in get_executed_plan(result_df)
