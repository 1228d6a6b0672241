"""Tests for weather feed means and ingestion. Malformed lines are synthetic test data."""

import os
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from batchlens.jobs import means
from batchlens.jobs.readings import CurrentReadings, load_readings_job
from batchlens.operators import aggregates
from batchlens.plans import archive, feed
from batchlens.sources.keyed_table import read_current_snapshot
from batchlens.sources.tables import read_table
from batchlens.sources.text import read_lines_by_file
from tests.support import (
    assert_matches_sql,
    get_executed_plan,
    rows,
    write_files,
    read_output_lines,
)

FIRST_FEED_LINES = [
    "S1,18200101,TMAX,10,,,E,",
    "S1,18200102,TMAX,20",
    "S1,18200102,TMIN,x",
    "S2,1,TMAX,-107",
]
SECOND_FEED_LINES = [
    "S1,18210101,TMAX,30",
    "S1,18210102,TMAX,40,,G",
    "S3,18210101,tmax,5",
]


@pytest.fixture
def folder(tmp_path):
    return write_files(
        tmp_path / "in", first=FIRST_FEED_LINES, second=SECOND_FEED_LINES
    )


def test_global_mean_truncates_toward_zero(spark, folder):
    assert rows(means.global_mean_job(spark, folder)) == [(5, -7, -1)]


def test_global_mean_is_null_without_matching_readings(spark, tmp_path):
    folder = write_files(tmp_path, feed=["S1,d,TMIN,1"])
    assert rows(means.global_mean_job(spark, folder)) == [(0, None, None)]


def test_global_mean_avoids_overflow_and_ignores_nulls(spark):
    values_df = spark.createDataFrame(
        [(2**31 - 1,), (2**31 - 2,), (None,)], "value int"
    )
    assert rows(aggregates.global_mean(values_df, "value", False)) == [
        (2, 2**32 - 3, 2**31 - 1.5)
    ]


def test_station_mean_aggregates_across_files(spark, folder, tmp_path):
    means.station_mean_job(spark, folder, str(tmp_path / "out"))
    assert sorted(read_output_lines(tmp_path / "out")) == ["(S1,25.0)", "(S2,-107.0)"]


@pytest.mark.parametrize(
    "line",
    [
        "",
        "S1,d",
        "S1,d,,",
        "S1,d,TMAX,",
        "S1,d,TMAX,1.5",
        "S1,d,TMAX, 12",
        "S1,d,TMAX,2147483648",
    ],
)
def test_malformed_line_fails_job_except_in_drop_mode(spark, tmp_path, line):
    folder = write_files(tmp_path / "in", feed=["S1,d,TMAX,+012", line])
    with pytest.raises(SparkRuntimeException, match="Malformed input"):
        means.global_mean_job(spark, folder).collect()
    with pytest.raises(SparkRuntimeException, match="Malformed input"):
        means.station_mean_job(spark, folder, str(tmp_path / "out"))
    assert rows(means.global_mean_job(spark, folder, "drop")) == [(1, 12, 12)]


def test_station_means_split_each_line_once_and_shuffle_once(spark, small_data):
    plan = get_executed_plan(feed.station_tmax_means(spark, small_data))
    assert plan.count("split(") == 1 and plan.count("Exchange") == 1
    assert "ReadSchema: struct<line:string>" in plan


def test_incremental_means_resume_after_restart_and_apply_each_file_once(
    spark, folder, tmp_path
):
    write_files(Path(folder), nothing=["no readings here"])
    basename_col = F.substring_index("file_name", "/", -1)
    state_path = str(tmp_path / "state")
    lines_df = read_lines_by_file(spark, folder)[0].withColumn(
        "file_name", basename_col
    )
    applied_files = [
        means.StationMeans(spark, state_path).apply_next(lines_df, lines_df, 1)
        for _ in range(4)
    ]
    assert applied_files == [["first"], ["nothing"], ["second"], []]
    assert rows(means.StationMeans(spark, state_path).history()) == [
        ("first", "S1", 2, 15.0),
        ("first", "S2", 1, -107.0),
        ("second", "S1", 4, 25.0),
    ]


def test_incremental_means_do_not_reread_processed_files(spark, tmp_path):
    folder = write_files(tmp_path / "in", first=FIRST_FEED_LINES)
    state_path = str(tmp_path / "state")
    archive_file = Path(folder, "first.gz")
    archive_file.touch()
    means.update_station_means_job(spark, folder, state_path)
    archive_file.write_text("Reading this would fail, since it is not gzip.")
    write_files(Path(folder), second=SECOND_FEED_LINES)
    expected = [("S1", 4, 25.0), ("S2", 1, -107.0)]
    assert rows(means.update_station_means_job(spark, folder, state_path)) == expected
    assert rows(read_current_snapshot(spark, state_path).drop("total")) == expected


def test_incremental_means_support_globs_and_duplicate_basenames(spark, tmp_path):
    folder = write_files(tmp_path / "in put", top=["S1,d,TMAX,1"])
    state_path = str(tmp_path / "state")
    for value, subdir in enumerate(["year=2024", "year=2025", "plain"], start=2):
        write_files(Path(folder, subdir), **{"a.csv": [f"S1,d,TMAX,{value}"]})
    for pattern, expected in (
        ("year=2024/*.csv", (1, 2.0)),
        ("year=*", (2, 2.5)),
        ("", (4, 2.5)),
    ):
        means_df = means.update_station_means_job(
            spark, f"{folder}/{pattern}", state_path
        )
        assert rows(means_df) == [("S1", *expected)]


def test_file_arriving_during_update_is_not_skipped(spark, tmp_path, monkeypatch):
    folder = write_files(tmp_path / "in", first=FIRST_FEED_LINES)
    state_path = str(tmp_path / "state")

    def read_then_add_file(*args):
        result = read_lines_by_file(*args)
        write_files(Path(folder), second=SECOND_FEED_LINES)
        return result

    monkeypatch.setattr(means, "read_lines_by_file", read_then_add_file)
    means.update_station_means_job(spark, folder, state_path)
    assert ("S1", 4, 25.0) in rows(
        means.update_station_means_job(spark, folder, state_path)
    )


def test_load_routes_lines_to_table_or_quarantine_exactly_once(spark, tmp_path):
    rejection_reasons = {
        "": "too_few_fields",
        ",20240101,TMAX,1": "no_station",
        "S1,20230229,TMAX,1": "bad_date",
        "S1,00000101,TMAX,1": "bad_date",
        "S1,20240101,,1": "no_element",
        " S1,20240101,TMIN,x,,": "bad_value",
    }
    folder = write_files(
        tmp_path / "in", first=[*rejection_reasons, *["S1,15821010,SNOW,-9999"] * 2]
    )
    table_path = str(tmp_path / "table")
    quarantine_path = str(tmp_path / "quarantine")
    assert load_readings_job(spark, folder, table_path, quarantine_path).count() == 2
    write_files(Path(folder), second=SECOND_FEED_LINES[:2])
    for _ in range(2):
        assert rows(load_readings_job(spark, folder, table_path, quarantine_path)) == [
            *[("S1", date(1582, 10, 10), "SNOW", -9999, None, 1582)] * 2,
            ("S1", date(1821, 1, 1), "TMAX", 30, None, 1821),
            ("S1", date(1821, 1, 2), "TMAX", 40, "G", 1821),
        ]
        assert rows(spark.read.parquet(quarantine_path)) == sorted(
            rejection_reasons.items(), key=repr
        )
    assert {path.name for path in Path(table_path).glob("obs_*")} == {
        "obs_year=1582",
        "obs_year=1821",
    }


def test_load_ingests_backfill_older_than_processed_files(spark, tmp_path):
    folder = write_files(tmp_path / "in", new=["S1,20240301,TMAX,1"])
    table_path = str(tmp_path / "table")
    quarantine_path = str(tmp_path / "quarantine")
    load_readings_job(spark, folder, table_path, quarantine_path)
    write_files(Path(folder, "backfill"), old=["S1,20240101,TMAX,2", "broken"])
    os.utime(Path(folder, "backfill", "old"), (0, 0))
    for _ in range(2):
        assert (
            load_readings_job(spark, folder, table_path, quarantine_path).count() == 2
        )
        assert rows(spark.read.parquet(quarantine_path)) == [
            ("broken", "too_few_fields")
        ]


def test_current_readings_are_independent_of_merge_order(spark, awkward_data, tmp_path):
    current_readings = CurrentReadings(spark, str(tmp_path))
    current_readings.merge_feed(read_table(spark, awkward_data, "weather_lines"))
    current_readings.merge_archive(read_table(spark, awkward_data, "station_readings"))
    current_readings.merge_feed(read_table(spark, awkward_data, "weather_lines"))
    assert_matches_sql(
        current_readings.read().drop("as_of"), awkward_data, archive.READINGS_UPSERT_SQL
    )
