"""Tests for the weather models, with predictions evaluated on holdout dates."""

from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from batchlens.models import weather
from batchlens.sources.tables import read_table
from tests.support import assert_rows, rows, sql_rows

DAILY_VALUES_SQL = """
SELECT station_id, obs_date, max(obs_value) FILTER (element = 'TMAX') AS tmax,
       max(obs_value) FILTER (element = 'TMIN') AS tmin,
       max(obs_value) FILTER (element = 'PRCP') AS prcp
FROM (
    SELECT DISTINCT ON (station_id, obs_date, element) * FROM station_readings
    WHERE station_id IS NOT NULL AND obs_date IS NOT NULL AND obs_value IS NOT NULL
    ORDER BY received_at DESC, obs_value DESC
)
GROUP BY ALL
"""


def load_weather_tables(spark, data_dir):
    return [
        read_table(spark, data_dir, name)
        for name in ("station_readings", "weather_stations")
    ]


def replace_holdout_values(readings_df, element):
    is_holdout = (F.col("element") == element) & (
        F.col("obs_date") >= weather.HOLDOUT_START_DATE
    )
    value_col = F.col("obs_value")
    return readings_df.withColumn(
        "obs_value", F.when(is_holdout, 1 - value_col).otherwise(value_col)
    )


def test_wet_day_classifier_beats_majority_class_baseline(spark, medium_data):
    readings_df, _ = load_weather_tables(spark, medium_data)
    result = weather.train_wet_day_classifier(readings_df)
    holdout_sql = f"""
        SELECT station_id, obs_date, prcp > 0 FROM ({DAILY_VALUES_SQL})
        WHERE tmax + tmin + prcp IS NOT NULL AND year(obs_date) >= 2023
    """
    assert_rows(
        result.predictions.drop("predicted_wet"), sql_rows(medium_data, holdout_sql)
    )
    is_correct = [wet == predicted for _, _, wet, predicted in rows(result.predictions)]
    assert result.metrics["accuracy"] == pytest.approx(np.mean(is_correct))
    assert result.metrics["accuracy"] > result.metrics["baseline_accuracy"] + 0.15

    perturbed_result = weather.train_wet_day_classifier(
        replace_holdout_values(readings_df, "PRCP")
    )
    assert rows(perturbed_result.predictions.drop("wet")) == rows(
        result.predictions.drop("wet")
    )


def test_location_model_beats_mean_baseline(spark, medium_data):
    readings_df, stations_df = load_weather_tables(spark, medium_data)
    result = weather.train_tmax_location_model(readings_df, stations_df)
    holdout_sql = f"""
        SELECT station_id, obs_date, tmax FROM ({DAILY_VALUES_SQL}) JOIN weather_stations USING (station_id)
        WHERE isfinite(tmax + latitude + elevation) AND year(obs_date) >= 2023
    """
    assert_rows(
        result.predictions.drop("predicted_tmax"), sql_rows(medium_data, holdout_sql)
    )
    errors = [
        abs(tmax - predicted) for _, _, tmax, predicted in rows(result.predictions)
    ]
    assert result.metrics["mean_absolute_error"] == pytest.approx(np.mean(errors))
    assert (
        result.metrics["mean_absolute_error"] < 0.5 * result.metrics["baseline_error"]
    )

    perturbed_result = weather.train_tmax_location_model(
        replace_holdout_values(readings_df, "TMAX"), stations_df
    )
    assert_rows(
        perturbed_result.predictions.drop("tmax"),
        rows(result.predictions.drop("tmax")),
        1e-6,
    )


@pytest.mark.parametrize(
    "hold_out_from", [date(2000, 1, 1), date(2020, 12, 2), date(2023, 1, 1)]
)
def test_predictions_are_finite_with_little_or_no_training_data(
    spark, awkward_data, hold_out_from
):
    readings_df, stations_df = load_weather_tables(spark, awkward_data)
    for result in (
        weather.train_wet_day_classifier(readings_df, hold_out_from),
        weather.train_tmax_location_model(readings_df, stations_df, hold_out_from),
    ):
        predictions = [row[-1] for row in rows(result.predictions)]
        assert predictions and np.isfinite(predictions).all()


def test_clustering_assigns_stations_to_nearest_centroid(spark, medium_data):
    sql = f"""
        SELECT station_id, list(tmax ORDER BY month)
        FROM (
            SELECT station_id, month(obs_date) AS month, avg(tmax) AS tmax
            FROM ({DAILY_VALUES_SQL}) GROUP BY ALL
        )
        GROUP BY station_id HAVING count(tmax) = 12
    """
    profiles = {
        station: np.array(means) for station, means in sql_rows(medium_data, sql)
    }
    clusters_df = weather.cluster_stations_by_climate(
        load_weather_tables(spark, medium_data)[0]
    )
    assert_rows(
        clusters_df.drop("cluster_id"),
        [(station, p.mean()) for station, p in profiles.items()],
    )

    profiles_by_cluster = defaultdict(list)
    for station, _, cluster in rows(clusters_df):
        profiles_by_cluster[cluster].append(profiles[station])
    centroids = {
        cluster: np.mean(group, axis=0)
        for cluster, group in profiles_by_cluster.items()
    }
    assert centroids.keys() == {0, 1, 2, 3}
    for cluster, group in profiles_by_cluster.items():
        for profile in group:
            assert (
                min(centroids, key=lambda c: np.linalg.norm(profile - centroids[c]))
                == cluster
            )
    inertia = sum(
        np.var(group, axis=0).sum() * len(group)
        for group in profiles_by_cluster.values()
    )
    assert inertia < np.var(list(profiles.values()), axis=0).sum() * len(profiles) / 2


def test_clustering_handles_fewer_stations_than_clusters(spark, awkward_data):
    assignments = rows(
        weather.cluster_stations_by_climate(load_weather_tables(spark, awkward_data)[0])
    )
    assert sorted(cluster for _, _, cluster in assignments) == [0, 1, 2]
