"""Tests for random sampling and for estimates based on samples and sketches."""

import math
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from batchlens.jobs.sampling import sample_job
from batchlens.operators.records import filter_payload, split_key
from batchlens.operators.sampling import bernoulli_sample, stratified_sample
from batchlens.plans import archive, feed
from tests.support import make_lines_df, rows, sql_rows, write_files, read_output_lines


def is_about_three_percent(n_sampled: int, n_total: int) -> bool:
    return abs(n_sampled - 0.03 * n_total) <= 6 * math.sqrt(0.03 * 0.97 * n_total)


def test_sampled_records_preserve_leading_comma(spark, tmp_path):
    folder = write_files(tmp_path / "in", records=["S1,a,b", ",x", "S2,", "nocomma"])
    with pytest.raises(SparkRuntimeException, match="nocomma"):
        sample_job(spark, folder, str(tmp_path / "strict"), fraction=0.001)
    sample_job(spark, folder, str(tmp_path / "out"), fraction=1, on_malformed="drop")
    assert read_output_lines(tmp_path / "out") == ["(S1,,a,b)", "(,,x)"]


def test_records_support_custom_separator(spark):
    records_df = split_key(make_lines_df(spark, ["a::b::c", "d::"]), sep="::")
    assert rows(filter_payload(records_df, sep="::")) == [("a", "::b::c")]


def test_duplicate_lines_are_sampled_independently(spark, tmp_path):
    folder = write_files(tmp_path / "in", one=["A,1"] * 20_000, two=["B,2"] * 10_000)
    sample_job(spark, folder, str(tmp_path / "out"))
    sample_counts = Counter(read_output_lines(tmp_path / "out"))
    assert sample_counts.keys() == {"(A,,1)", "(B,,2)"}
    assert is_about_three_percent(sample_counts["(A,,1)"], 20_000)
    assert is_about_three_percent(sample_counts["(B,,2)"], 10_000)


def test_keyed_sample_is_independent_of_partitioning(spark):
    ids_df = spark.range(20_000)
    sampled_rows = rows(bernoulli_sample(ids_df, key="id"))
    assert is_about_three_percent(len(sampled_rows), 20_000)
    assert rows(bernoulli_sample(ids_df.repartition(7), key="id")) == sampled_rows
    assert rows(bernoulli_sample(ids_df, seed=0, key="id")) != sampled_rows


def test_fraction_must_be_a_probability(spark):
    with pytest.raises(ValueError, match="fraction"):
        bernoulli_sample(spark.range(1), fraction=3)


def test_stratified_sample_rounds_up_size_per_station(spark, medium_data):
    records = set(sql_rows(medium_data, feed.FILLED_RECORDS_SQL))
    sampled_rows = rows(feed.stratified_station_sample(spark, medium_data))
    stratum_sizes = Counter(key for _, key, _ in records)
    assert len(records.intersection(sampled_rows)) == len(sampled_rows)
    assert Counter(key for _, key, _ in sampled_rows) == {
        k: -(-3 * n // 100) for k, n in stratum_sizes.items()
    }


def test_stratified_sample_is_exact_and_uniform_with_skewed_strata(spark):
    row_id = F.col("id")
    group = (
        F.when(row_id < 100, "hundred").when(row_id < 201, "one more").otherwise("hot")
    )
    df = spark.range(200_201).withColumn("group", group)
    sampled_rows = rows(stratified_sample(df, "group", "id", fraction=0.07))
    assert Counter(group for _, group in sampled_rows) == {
        "hundred": 7,
        "one more": 8,
        "hot": 14_000,
    }
    assert abs(
        sum(row_id > 100_200 for row_id, _ in sampled_rows) - 7000
    ) <= 3 * math.sqrt(14_000)


def load_yearly_values(data_dir: str) -> dict[tuple, list[int]]:
    groups = defaultdict(list)
    sql = "SELECT element, year(obs_date), obs_value FROM station_readings"
    for element, year, value in sql_rows(data_dir, sql):
        if None not in (element, year, value):
            groups[element, year].append(value)
    return groups


def test_estimated_means_are_within_error_bounds(spark, medium_data):
    groups = load_yearly_values(medium_data)
    actual = rows(archive.sample_mean_estimate(spark, medium_data))
    assert {row[:2] for row in actual} == {
        key for key in groups if key[0] in ("TMAX", "TMIN")
    }
    for element, year, n_sampled, mean, std_error in actual:
        values = groups[element, year]
        expected_std_error = statistics.pstdev(values) / math.sqrt(n_sampled)
        assert is_about_three_percent(n_sampled, len(values))
        assert abs(mean - statistics.mean(values)) <= 5 * expected_std_error
        assert expected_std_error / 2 <= std_error <= 2 * expected_std_error


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_approx_quantiles_are_within_rank_error_bounds(spark, request, data):
    data_dir = request.getfixturevalue(data)
    groups = load_yearly_values(data_dir)
    actual = rows(archive.approx_reading_quantiles(spark, data_dir))
    assert Counter(row[:2] for row in actual) == Counter(groups.keys())
    for element, year, n, *estimates in actual:
        values = groups[element, year]
        assert n == len(values)
        for probability, estimate in zip((0.05, 0.5, 0.95), estimates):
            assert estimate in values
            assert (
                sum(value < estimate for value in values) <= (probability + 0.002) * n
            )
            assert (
                sum(value <= estimate for value in values) >= (probability - 0.002) * n
            )
