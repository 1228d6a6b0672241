"""Tests for gap filling in daily records. The stations and their readings are synthetic."""

import random
from datetime import date, datetime, timedelta

from batchlens.operators import gaps
from batchlens.plans import climate
from tests.awkward_tables import write_tables
from tests.support import assert_matches_sql
from tests.traffic import measure_shuffle_bytes


def test_expanding_search_finds_nearest_donors_at_all_locations(
    spark, tmp_path, monkeypatch
):
    """Cover a dense cluster, co-located and isolated stations, a pole and the antimeridian."""
    monkeypatch.setattr(gaps, "_POSITIONS_PER_CELL", 12)
    rng = random.Random(7)
    positions = [
        (rng.gauss(48, stddev), rng.gauss(11, stddev)) for stddev in [0.3, 3] * 25
    ]
    positions += [(48.0, 11.0)] * 12 + [(-40.0, 0.0)]
    positions += [(rng.uniform(87, 90), rng.uniform(-180, 180)) for _ in range(8)]
    positions += [
        (rng.uniform(-1, 1), sign * rng.uniform(178, 180)) for sign in [1, -1] * 4
    ]
    days = [date(2020, 1, 28) + timedelta(offset) for offset in range(8)]
    stations = [
        (f"S{n}", None, None, *position, None) for n, position in enumerate(positions)
    ]
    readings = [
        (station[0], day, "TMAX", rng.randint(-99, 99), None, datetime(2020, 3, 1))
        for station in stations
        for day in rng.sample(days, 5)
    ]
    data_dir = write_tables(
        tmp_path, {"weather_stations": stations, "station_readings": readings}
    )
    filled_df = climate.tmax_gap_fill(spark, data_dir)
    assert_matches_sql(filled_df, data_dir, climate.TMAX_GAP_FILL_SQL)
    assert {0, 3, 5} <= {row.n_donors for row in filled_df.collect()}


def test_dense_network_gap_fill_avoids_shuffling_station_pairs(spark, tmp_path):
    """Cover a dense cluster with sparse outliers, and a day when only three stations report."""
    rng = random.Random(3)
    positions = [
        (rng.gauss(48, stddev), rng.gauss(11, stddev)) for stddev in [0.05, 4] * 300
    ]
    stations = [
        (f"S{n}", None, None, *position, None) for n, position in enumerate(positions)
    ]
    days = [date(2020, 1, day) for day in range(1, 32) if day != 15]
    station_days = [
        (station[0], day) for station in stations for day in rng.sample(days, 10)
    ]
    station_days += [(station[0], date(2020, 1, 15)) for station in stations[:3]]
    readings = [
        (*key, "TMAX", rng.randint(-99, 99), None, datetime(2020, 3, 1))
        for key in station_days
    ]
    data_dir = write_tables(
        tmp_path, {"weather_stations": stations, "station_readings": readings}
    )
    filled_df, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: climate.tmax_gap_fill(spark, data_dir)
    )
    assert_matches_sql(filled_df, data_dir, climate.TMAX_GAP_FILL_SQL)
    assert shuffle_bytes / filled_df.count() < 150
