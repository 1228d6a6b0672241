import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from batchlens.llm import queries
from batchlens.llm.batches import release_memory
from batchlens.llm.byte_table import ByteTable
from batchlens.llm.token_counts import (
    TokenCountTable,
    count_tokens,
    build_frequent_count_table,
)
from batchlens.llm.tokenizer import Encoder, Vocabulary, shared_encoder
from tests.llm.corpora import EDGE_CASE_DOCS, make_docs_df, generate_text
from tests.support import assert_rows, get_executed_plan

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85  \u3000aZéΣß\u03011.,'!<|>😀",
    "'s",
    "'ll",
    "<|endoftext|>",
]
TEXTS = st.one_of(
    st.text(), st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)
)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pre_token_encoding_matches_full_text_encoding(name, library_ids):
    vocabulary = Vocabulary.read(name)
    encoder = Encoder(vocabulary, cached=40)
    assert encoder.cuts_at_words

    @settings(max_examples=300, deadline=None, database=None)
    @given(st.lists(TEXTS, max_size=6))
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id=2)
        actual = [text_ids.tolist() for text_ids in np.split(ids, offsets[1:])[:-1]]
        assert actual == [[*library_ids(vocabulary, text), 2] for text in texts]

    assert_matches_reference()


def test_cross_word_tokenizer_encodes_full_texts():
    vocabulary = Vocabulary.read("piece_bpe_32k.model")
    texts = ["Two  words.\nNext", "", generate_text(1, 50)]
    expected = SentencePieceProcessor(model_proto=vocabulary.content).encode(texts)
    ids, _ = Encoder(vocabulary).encode(pa.array(texts), end_id=2)
    assert ids.tolist() == [
        token_id for text_ids in expected for token_id in [*text_ids, 2]
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.dictionaries(st.binary(min_size=1), st.binary(), max_size=9), max_size=6
    )
)
def test_byte_table_stores_only_batches_within_capacity(batches):
    table, stored = ByteTable(max_entries=15, key_bytes=60, value_bytes=60), {}
    for batch in batches:
        new = {key: value for key, value in batch.items() if key not in stored}
        merged = stored | new
        fits = len(merged) <= 15 and all(
            len(b"".join(column)) <= 60 for column in (merged, merged.values())
        )
        assert (
            table.add(
                *(pa.array([*column], pa.binary()) for column in (new, new.values()))
            )
            == fits
        )
        stored = merged if fits else stored
        assert table.get(pa.array([*merged], pa.binary())).to_pylist() == [
            *map(stored.get, merged)
        ]


def test_shared_encoder_is_evicted_only_when_idle(word_bpe):
    encoder = shared_encoder(word_bpe)
    release_memory()
    assert shared_encoder(word_bpe) is encoder
    release_memory()
    release_memory()
    assert shared_encoder(word_bpe) is not encoder


def test_token_count_table_has_no_false_positives():
    known_keys = [f"w{i}".encode() for i in range(3000)] + [b"a", b"long " * 20]
    counts = np.arange(len(known_keys)) % 700
    table = TokenCountTable(pa.array(known_keys), counts)
    missing_keys = [b"a\0", b"w3000", b"long " * 19, b"long " * 21]
    assert table.get(pa.array([*missing_keys, *known_keys])).tolist() == [-1] * len(
        missing_keys
    ) + [*counts]


def test_counts_tokens_in_edge_case_rows_without_shuffle(spark, word_bpe, library_ids):
    counts_df = count_tokens(make_docs_df(spark, EDGE_CASE_DOCS), word_bpe)
    expected = [
        (doc_id, len((text or "").encode()), len(library_ids(word_bpe, text)))
        for doc_id, text in EDGE_CASE_DOCS
    ]
    assert_rows(counts_df, expected)
    assert "Exchange" not in get_executed_plan(counts_df)


def test_frequent_count_table_contains_only_repeated_pre_tokens(spark, word_bpe):
    table = build_frequent_count_table(
        make_docs_df(spark, [(1, "so the cat and the dog")]), word_bpe
    )
    assert table.get(pa.array([b" the", b" cat"])).tolist() == [1, -1]


def test_frequent_count_table_covers_long_texts_and_all_documents(spark, word_bpe):
    rare_texts = {0: "a zebra", 19_999: "a zebra", 7: "so" + " long" * 5000}
    docs_df = make_docs_df(
        spark, [(n, rare_texts.get(n, "filler")) for n in range(20_000)]
    )
    table = build_frequent_count_table(docs_df, word_bpe)
    assert (table.get(pa.array([b" zebra", b" long", b"so"])) > 0).tolist() == [
        True,
        True,
        False,
    ]


def test_frequent_count_table_keeps_top_pre_tokens_when_capped(spark, word_bpe):
    corpus = [
        (n, "".join(f" the w{n}x{i} and" for i in range(5000))) for n in range(40)
    ]
    table = build_frequent_count_table(
        make_docs_df(spark, corpus).coalesce(1), word_bpe, max_entries=2
    )
    assert table.get(pa.array([b" the", b" and", b" w0x0"])).tolist() == [1, 1, -1]


def test_empty_input_returns_no_rows(spark, word_bpe):
    assert count_tokens(make_docs_df(spark, []), word_bpe).isEmpty()


def test_query_counts_tokens_for_all_documents(
    spark, small_data, small_corpus, word_bpe, library_ids
):
    sizes = [
        (n, len(text.encode()), len(library_ids(word_bpe, text)))
        for n, text in small_corpus
    ]
    assert_rows(
        queries.token_counts(spark, small_data),
        [(*row, row[2] > 2048) for row in sizes],
    )
