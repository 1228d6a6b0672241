"""Spark ML models for daily weather data. Predictive models use a time-based holdout set."""

import logging
import math
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Model
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.operators.aggregates import exact_mean
from batchlens.operators.climate import DAYS_PER_YEAR, pivot_daily_readings
from batchlens.operators.lineage import store_with_metrics, spill

HOLDOUT_START_DATE = date(2023, 1, 1)

_SEED = 42
# Physically valid ranges: TMAX in tenths of a degree, latitude in degrees, elevation in metres.
_TMAX_LIMITS = (-900, 600)
_LATITUDE_LIMITS = (-90, 90)
_ELEVATION_LIMITS = (-500, 9000)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EvaluationResult:
    """A fitted model, its holdout predictions, and metrics comparing it with a constant baseline.

    ``model`` is None if the training data was insufficient; predictions then use the baseline.
    """

    model: Model | None
    predictions: DataFrame
    metrics: dict[str, float]


def train_wet_day_classifier(
    readings: DataFrame, holdout_start: date = HOLDOUT_START_DATE, max_depth: int = 6
) -> EvaluationResult:
    """Train a decision tree to predict wet days from TMAX, TMIN, their difference and the month."""
    is_training = F.col("obs_date") < holdout_start
    daily_df = pivot_daily_readings(readings, "TMAX", "TMIN", "PRCP").withColumn(
        "wet", F.col("prcp") > 0
    )
    daily_df, train_stats = store_with_metrics(
        spill,
        daily_df.drop("prcp"),
        days=F.count_if(is_training),
        wet=F.count_if(is_training & F.col("wet")),
    )
    temp_range = F.col("tmax").cast("double") - F.col("tmin")
    examples = daily_df.withColumn(
        "features", _assemble_vector("tmax", "tmin", temp_range, F.month("obs_date"))
    )
    baseline = F.lit(2 * train_stats["wet"] > train_stats["days"])
    model = None
    holdout_df = examples.filter(~is_training)
    predicted = baseline
    if 0 < train_stats["wet"] < train_stats["days"]:
        tree = DecisionTreeClassifier(
            maxDepth=max_depth, minInstancesPerNode=10, seed=_SEED
        )
        label = F.col("wet").cast("double")
        model = tree.fit(examples.filter(is_training).withColumn("label", label))
        holdout_df = model.transform(holdout_df)
        predicted = F.col("prediction") == 1
    return _evaluate(
        "Wet-day tree",
        model,
        holdout_df.select(
            "station_id", "obs_date", "wet", predicted.alias("predicted_wet")
        ),
        accuracy=F.avg((F.col("wet") == F.col("predicted_wet")).cast("double")),
        baseline_accuracy=F.avg((F.col("wet") == baseline).cast("double")),
    )


def train_tmax_location_model(
    readings: DataFrame, stations: DataFrame, holdout_start: date = HOLDOUT_START_DATE
) -> EvaluationResult:
    """Train a linear regression to predict TMAX from latitude, elevation and day of year.

    Features cover a latitude curve, a lapse rate, and an annual harmonic whose amplitude and sign
    depend on latitude. The model is fitted in one pass, on values clipped to physical limits.
    """
    is_training = F.col("obs_date") < holdout_start
    label = _clip("tmax", _TMAX_LIMITS).cast("double")
    has_location = (F.abs("latitude") < math.inf) & (F.abs("elevation") < math.inf)
    locations = stations.filter(has_location).select(
        "station_id", "latitude", "elevation"
    )
    daily_df, train_stats = store_with_metrics(
        spill,
        pivot_daily_readings(readings, "TMAX").join(locations, "station_id"),
        days=F.count_if(is_training),
        mean=F.avg(F.when(is_training, label)),
    )
    examples = daily_df.withColumn("features", _location_features())
    baseline = F.lit(float(train_stats["mean"]))
    model = None
    holdout_df = examples.filter(~is_training)
    predicted = baseline
    if train_stats["days"]:
        regression = LinearRegression(solver="normal", regParam=1e-3)
        model = regression.fit(examples.filter(is_training).withColumn("label", label))
        holdout_df = model.transform(holdout_df)
        predicted = _clip("prediction", _TMAX_LIMITS)
    return _evaluate(
        "TMAX by location",
        model,
        holdout_df.select(
            "station_id", "obs_date", "tmax", predicted.alias("predicted_tmax")
        ),
        mean_absolute_error=F.avg(F.abs(F.col("tmax") - F.col("predicted_tmax"))),
        baseline_error=F.avg(F.abs(F.col("tmax") - baseline)),
    )


def cluster_stations_by_climate(readings: DataFrame, k: int = 4) -> DataFrame:
    """Cluster stations into ``k`` climate types using k-means on their 12 monthly TMAX means.

    Stations with no data for one or more calendar months are excluded.
    """
    months = [
        F.when(F.month("obs_date") == month, F.col("tmax")) for month in range(1, 13)
    ]
    profiles = (
        pivot_daily_readings(readings, "TMAX")
        .groupBy("station_id")
        .agg(F.array_compact(F.array(*map(exact_mean, months))).alias("profile"))
        .filter(F.size("profile") == len(months))
    )
    examples = spill(profiles).withColumn("features", array_to_vector("profile"))
    n_clusters = examples.select("profile").distinct().limit(k).count()
    if n_clusters > 1:
        kmeans = KMeans(
            k=n_clusters, maxIter=100, seed=_SEED, predictionCol="cluster_id"
        )
        clustered = kmeans.fit(examples).transform(examples)
    else:
        clustered = examples.withColumn("cluster_id", F.lit(0))
    total = F.aggregate("profile", F.lit(0.0), lambda acc, x: acc + x)
    return clustered.select(
        "station_id", (total / len(months)).alias("profile_mean"), "cluster_id"
    )


def _location_features() -> Column:
    lat = _clip("latitude", _LATITUDE_LIMITS) / 90
    phase = F.dayofyear("obs_date") * (2 * math.pi / DAYS_PER_YEAR)
    amplitudes = [F.lit(1.0), F.signum(lat), lat, lat * F.abs(lat)]
    harmonics = [
        amp * basis for basis in (F.sin(phase), F.cos(phase)) for amp in amplitudes
    ]
    return _assemble_vector(
        lat, F.abs(lat), lat**2, _clip("elevation", _ELEVATION_LIMITS), *harmonics
    )


def _evaluate(
    name: str, model: Model | None, predictions: DataFrame, **metrics: Column
) -> EvaluationResult:
    predictions, scores = store_with_metrics(
        spill, predictions, held_out_days=F.count("*"), **metrics
    )
    log.info(
        "%s: %s", name, ", ".join(f"{key} {value:g}" for key, value in scores.items())
    )
    return EvaluationResult(model, predictions, scores)


def _assemble_vector(*features: Column | str) -> Column:
    return array_to_vector(F.array(*features).cast("array<double>"))


def _clip(col_name: str, limits: tuple[int, int]) -> Column:
    return F.greatest(F.lit(limits[0]), F.least(F.lit(limits[1]), col_name))
