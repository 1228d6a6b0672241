import json
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from batchlens.llm import queries, stream_vbyte
from batchlens.llm.token_files import read_token_files, write_token_files
from tests.llm.corpora import EDGE_CASE_DOCS, make_docs_df, generate_text
from tests.support import assert_rows


def decode_vbyte(controls: bytes, data: bytes, n_numbers: int) -> list[int]:
    streams = (np.frombuffer(stream, np.uint8) for stream in (controls, data))
    return stream_vbyte.decode(*streams, n_numbers).tolist()


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))))
def test_vbyte_round_trip(numbers):
    assert (
        decode_vbyte(*stream_vbyte.encode(np.array(numbers, np.uint32)), len(numbers))
        == numbers
    )


def test_vbyte_control_and_data_stream_layout():
    controls, data = stream_vbyte.encode(np.array([1, 0x0302, 0x060504, 0x0A090807]))
    assert (controls, data) == (bytes([0b11_10_01_00]), bytes(range(1, 11)))
    with pytest.raises(ValueError, match="cut off"):
        decode_vbyte(controls, data[:-1], 4)


def test_edge_case_docs_round_trip_in_order_across_shards(
    spark, tmp_path, byte_bpe, library_ids
):
    docs = [*EDGE_CASE_DOCS, *((1000 - i, generate_text(i, 30)) for i in range(60))]
    output_dir = tmp_path / "token files"
    write_token_files(
        make_docs_df(spark, docs), byte_bpe, str(output_dir), end_id=2, shard_tokens=500
    )
    stored_rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()

    expected = [(doc_id, (*library_ids(byte_bpe, text), 2)) for doc_id, text in docs]
    actual = [
        (row.doc_id, tuple(np.frombuffer(row.ids, "<u4").tolist()))
        for row in stored_rows
    ]
    assert Counter(actual) == Counter(expected)
    sorted_doc_ids = sorted(doc_id for doc_id, _ in docs if doc_id is not None)
    assert [row.doc_id for row in stored_rows] == [None, None, *sorted_doc_ids]
    end_offsets = list(accumulate(len(ids) for _, ids in actual))
    assert [row.start + row.n_tokens for row in stored_rows] == end_offsets

    counts = Counter(token_id for _, ids in expected for token_id in ids)
    ranked_ids = json.loads((output_dir / "_manifest.json").read_text())["id_of_rank"]
    assert ranked_ids[: len(counts)] == sorted(
        counts, key=lambda token_id: (-counts[token_id], token_id)
    )
    shards = sorted(output_dir.glob("*.tokens"))
    assert len(shards) > 5
    assert sum(shard.stat().st_size for shard in shards) < 1.4 * end_offsets[-1]

    with pytest.raises(FileExistsError):
        write_token_files(make_docs_df(spark, []), byte_bpe, str(output_dir), end_id=2)
    shards[1].unlink()
    with pytest.raises(ValueError, match="shards instead of"):
        read_token_files(spark, str(output_dir))


@pytest.mark.parametrize("hot_id", [7, None])
def test_hot_key_duplicates_are_split_across_write_tasks(
    spread_out, tmp_path, byte_bpe, hot_id
):
    output_dir = tmp_path / "tokens"
    docs_df = make_docs_df(spread_out, [(hot_id, "the")] * 400)
    write_token_files(docs_df, byte_bpe, str(output_dir), end_id=2)
    parts = json.loads((output_dir / "_manifest.json").read_text())["parts"]
    assert max(part["n_tokens"] for part in parts) < 400
    stored_df = read_token_files(spread_out, str(output_dir)).drop("ids")
    assert_rows(stored_df, [(hot_id, start, 2) for start in range(0, 800, 2)])


def test_empty_input_round_trip(spark, tmp_path, byte_bpe):
    write_token_files(
        make_docs_df(spark, []), byte_bpe, str(tmp_path / "none"), end_id=2
    )
    assert read_token_files(spark, str(tmp_path / "none")).isEmpty()


def test_stored_token_offsets_are_contiguous_across_partitions(
    spread_out, small_data, small_corpus, byte_bpe, library_ids
):
    expected, start = [], 0
    for doc_id, text in sorted(small_corpus):
        ids = np.array([*library_ids(byte_bpe, text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_rows(queries.stored_token_ids(spread_out, small_data), expected)
