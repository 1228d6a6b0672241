"""Tests for tokenization, exact word counts and sketch-based estimates."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from batchlens.jobs.words import merge_word_counts_job, word_count_job
from batchlens.operators import words
from batchlens.plans import words as queries
from tests.support import make_lines_df, rows, sql_rows, write_files, read_output_lines


@pytest.mark.parametrize(
    ("line", "tokens"),
    [
        ("a b a", ["a", "b", "a"]),
        (" a  b  ", ["", "a", "", "b"]),
        ("", [""]),
        ("  ", []),
        ("A\tb\u00a0 \t", ["A\tb\u00a0", "\t"]),
        (None, []),
    ],
)
def test_tokenize(spark, line, tokens):
    assert [
        row.word for row in words.tokenize(make_lines_df(spark, [line])).collect()
    ] == tokens


def test_word_count_job(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", one=["a b a", " a  b  "], two=["", "  ", "A\tb"]
    )
    word_count_job(spark, input_dir, str(tmp_path / "out"))
    assert sorted(read_output_lines(tmp_path / "out")) == [
        "(,3)",
        "(A\tb,1)",
        "(a,3)",
        "(b,2)",
    ]


def test_merge_word_counts_preserves_special_characters(spark, tmp_path):
    write_files(tmp_path, one=["(a,1) , x  )"], two=["(a,1) (a,1) \u2028"])
    output_paths = [str(tmp_path / f"{name}.counts") for name in ("one", "two")]
    for output_path in output_paths:
        word_count_job(spark, output_path.removesuffix(".counts"), output_path)
    merged_df = merge_word_counts_job(spark, output_paths, str(tmp_path / "total"))
    expected = {
        ("(a,1)", 3, 2),
        *((word, 1, 1) for word in [",", "x", "", ")", "\u2028"]),
    }
    assert set(rows(merged_df)) == expected
    assert set(read_output_lines(tmp_path / "total")) == {
        f"({word},{count})" for word, count, _ in expected
    }


def test_vocabulary_estimates(spark, medium_data):
    exact_counts_sql = f"""
        SELECT file_name, count(word), count(DISTINCT word)
        FROM (SELECT DISTINCT file_name FROM text_lines)
        LEFT JOIN (FROM ({queries.TOKENS_SQL}) WHERE word <> '') USING (file_name)
        GROUP BY ROLLUP (file_name)
    """
    expected = {
        file_name: counts
        for file_name, *counts in sql_rows(medium_data, exact_counts_sql)
    }
    actual = rows(queries.approx_vocabulary_size(spark, medium_data))
    assert Counter(row[1] for row in actual) == Counter(expected.keys())
    for scope, file_name, n_words, estimate in actual:
        assert scope == ("all" if file_name is None else "file")
        assert n_words == expected[file_name][0]
        assert estimate == pytest.approx(expected[file_name][1], rel=0.03)


def test_blank_file_has_empty_vocabulary(spark):
    lines_df = spark.createDataFrame(
        [("blank", " "), ("f", "a a")], "file_name string, line string"
    )
    expected = [("all", None, 2, 1), ("file", "blank", 0, 0), ("file", "f", 2, 1)]
    assert rows(words.estimate_vocabulary_sizes(lines_df)) == expected


def test_finds_frequent_words_when_cardinality_exceeds_sketch_capacity(spark):
    n_rows, id_col = 400_000, F.col("id")
    word_col = (
        F.when(id_col % 3 == 0, "third")
        .when(id_col % 3000 < 5, "just_enough")
        .when(id_col % 3000 < 8, "too_rare")
        .otherwise(id_col.cast("string"))
    )
    actual = rows(
        words.estimate_frequent_words(
            spark.range(n_rows, numPartitions=3).select(word_col.alias("line"))
        )
    )
    assert [(word, total) for word, _, total in actual] == [
        ("just_enough", n_rows),
        ("third", n_rows),
    ]
    assert [count for _, count, _ in actual] == pytest.approx(
        [402, 133_334], abs=0.0002 * n_rows
    )
