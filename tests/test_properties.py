"""Property-based tests comparing line parsing with a Python reference across partition counts."""

import re
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from batchlens.operators.aggregates import mean_by_key
from batchlens.operators.readings import (
    parse_element_measures,
    add_measure_rejection_reason,
)
from batchlens.operators.words import count_words, tokenize
from tests.support import assert_rows, make_lines_df

SPARK_HYPOTHESIS_SETTINGS = settings(
    max_examples=10, deadline=None, database=None, derandomize=True
)
PARTITIONS = st.integers(1, 5)

TEXT_LINES = st.lists(st.text("aA ,\t\u00a0\U0001d533", max_size=8), min_size=30)
FIELDS = st.tuples(
    st.sampled_from(["", "S1", "s1", " S1"]),
    st.sampled_from(["", "20240101"]),
    st.sampled_from(["TMAX", "TMAX", "tmax", ""]),
    st.integers(-(2**31) - 2, 2**31 + 1).map(str) | st.text("+-01. ", max_size=3),
    st.sampled_from(["", "E"]),
)
FEED_LINES = st.lists(
    st.builds(
        lambda fields, n_fields: ",".join(fields[:n_fields]), FIELDS, st.integers(0, 5)
    ),
    min_size=30,
)


def expected_rejection_reason(line: str) -> str | None:
    fields = line.rstrip(",").split(",")
    if len(fields) < 3:
        return "too_few_fields"
    value = fields[3] if len(fields) > 3 else ""
    is_integer = re.fullmatch("[+-]?[0-9]+", value) and -(2**31) <= int(value) < 2**31
    return "bad_value" if fields[2] == "TMAX" and not is_integer else None


@SPARK_HYPOTHESIS_SETTINGS
@given(lines=TEXT_LINES, partitions=PARTITIONS)
def test_word_counts_match_python_reference(spark, lines, partitions):
    lines_with_tokens = [line for line in lines if line == "" or line.strip(" ")]
    expected = Counter(
        token for line in lines_with_tokens for token in line.rstrip(" ").split(" ")
    )
    counts_df = count_words(
        tokenize(make_lines_df(spark, lines).repartition(partitions))
    )
    assert_rows(counts_df, expected.items())


@SPARK_HYPOTHESIS_SETTINGS
@given(lines=FEED_LINES, partitions=PARTITIONS)
def test_station_means_include_exactly_the_valid_lines(spark, lines, partitions):
    values_by_station = defaultdict(list)
    for line in lines:
        fields = line.split(",")
        if expected_rejection_reason(line) is None and fields[2] == "TMAX":
            values_by_station[fields[0]].append(int(fields[3]))
    lines_df = make_lines_df(spark, lines).repartition(partitions)
    means_df = mean_by_key(
        parse_element_measures(lines_df, on_malformed="drop"), "station_id", "value"
    )
    assert_rows(
        means_df,
        [
            (key, len(v), sum(v), sum(v) / len(v))
            for key, v in values_by_station.items()
        ],
    )
    assert_rows(
        add_measure_rejection_reason(lines_df),
        [(line, expected_rejection_reason(line)) for line in lines],
    )
