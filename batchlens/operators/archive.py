"""Aggregations over the raw readings archive, including duplicates and corrections.

``readings`` has columns ``station_id, obs_date, element, obs_value, q_flag, received_at``, all
nullable except ``received_at``. ``stations`` has one row per ``station_id``. Readings are
pre-aggregated to a few rows per station before joining to ``stations``, which avoids join skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.operators.aggregates import (
    exact_mean,
    join_aggregates,
    mean_by_key,
    truncated_mean,
)
from batchlens.operators.ordering import top_k_with_rank
from batchlens.operators.readings import parse_element_measures, filter_element
from batchlens.operators.sampling import (
    DEFAULT_FRACTION,
    DEFAULT_SEED,
    bernoulli_sample,
)

READING_KEY = ["station_id", "obs_date", "element"]

# The relative rank error of approximate quantiles is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000


def station_element_totals(readings: DataFrame) -> DataFrame:
    """Compute counts, sum, exact mean and truncated mean per station and element."""
    return (
        readings.dropna(subset=["station_id", "element"])
        .groupBy("station_id", "element")
        .agg(
            F.count("*").alias("n_rows"),
            F.count("obs_value").alias("n_values"),
            F.sum("obs_value").alias("total"),
            exact_mean("obs_value").alias("mean_value"),
            truncated_mean("obs_value").alias("mean_truncated"),
        )
    )


def station_yearly_means(readings: DataFrame) -> DataFrame:
    """Compute the count and mean of TMAX and TMIN readings per station and year."""
    tmax, tmin = (
        F.when(F.col("element") == name, F.col("obs_value"))
        for name in ("TMAX", "TMIN")
    )
    return (
        _filter_temperature_readings(readings)
        .filter(F.isnotnull("station_id"))
        .groupBy("station_id", _obs_year())
        .agg(
            F.count(tmax).alias("n_tmax"),
            exact_mean(tmax).alias("mean_tmax"),
            F.count(tmin).alias("n_tmin"),
            exact_mean(tmin).alias("mean_tmin"),
        )
    )


def get_hottest_stations(
    readings: DataFrame, stations: DataFrame, k: int = 100
) -> DataFrame:
    """Return the top ``k`` stations by mean TMAX.

    Name and country are null for stations missing from ``stations``.
    """
    enriched_df = (
        _aggregate_station_tmax(readings)
        .join(stations, "station_id", "left")
        .select(
            "station_id",
            "station_name",
            "country",
            F.col("count").alias("n_readings"),
            F.col("mean").alias("mean_tmax"),
        )
    )
    return top_k_with_rank(enriched_df, "mean_tmax", "station_id", k)


def compare_with_feed(readings: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """Return each station's TMAX sum and count in archive and feed, and the difference in means."""
    feed = mean_by_key(
        parse_element_measures(feed_lines, on_malformed="drop"), "station_id", "value"
    )
    joined_df = join_aggregates(
        _aggregate_station_tmax(readings), feed, "station_id", ("archive_", "feed_")
    )
    return joined_df.select(
        "station_id",
        "archive_total",
        "archive_count",
        "feed_total",
        "feed_count",
        (F.col("feed_mean") - F.col("archive_mean")).alias("mean_shift"),
    )


def country_mean_rollup(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Roll up mean TMAX over all readings by country and year, by country, and overall.

    Stations with an unknown country are grouped under null; ``scope`` distinguishes that group
    from subtotal rows.
    """
    station_years = (
        filter_element(readings)
        .dropna(subset=["station_id", "obs_date", "obs_value"])
        .groupBy("station_id", _obs_year())
        .agg(F.count("*").alias("count"), F.sum("obs_value").alias("total"))
    )
    scope = (
        F.when(F.grouping("country") == 1, "all")
        .when(F.grouping("obs_year") == 1, "country")
        .otherwise("country_year")
    )
    return (
        station_years.join(stations, "station_id", "left")
        .rollup("country", "obs_year")
        .agg(
            scope.alias("scope"),
            F.count_distinct("station_id").alias("n_stations"),
            F.sum("count").alias("n_readings"),
            (F.sum("total") / F.sum("count")).alias("mean_tmax"),
        )
        .select("scope", "country", "obs_year", "n_stations", "n_readings", "mean_tmax")
    )


def audit_readings(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Run seven data quality checks in a single scan and return ``(check_name, n)`` for each.

    - ``rows``: total row count.
    - ``missing_key``: rows with a null station, date or element.
    - ``missing_value``: rows with a null value.
    - ``flagged``: rows with a quality flag.
    - ``unlisted_station``: rows whose station is missing from ``stations``.
    - ``repeated``: exact duplicate rows, excluding the first occurrence.
    - ``conflicting_key``: station, date and element keys with more than one distinct value.
    """
    occurrences = F.col("count")
    n_rows = F.col("rows")
    has_key = (
        F.isnotnull("station_id") & F.isnotnull("obs_date") & F.isnotnull("element")
    )
    values_differ = F.min("obs_value") < F.max("obs_value")
    is_unlisted = F.isnotnull("station_id") & F.isnull("listed")
    per_key = (
        readings.groupBy(readings.columns)
        .count()
        .groupBy(READING_KEY)
        .agg(
            F.sum(occurrences).alias("rows"),
            F.sum(F.when(F.isnull("obs_value"), occurrences)).alias("missing_value"),
            F.sum(F.when(F.isnotnull("q_flag"), occurrences)).alias("flagged"),
            F.sum(occurrences - 1).alias("repeated"),
            (has_key & values_differ).cast("int").alias("conflicting_key"),
        )
        .withColumn("missing_key", F.when(~has_key, n_rows))
    )
    checks = [
        "rows",
        "missing_key",
        "missing_value",
        "flagged",
        "repeated",
        "conflicting_key",
    ]
    per_station = (
        per_key.groupBy("station_id")
        .agg(*(F.sum(check).alias(check) for check in checks))
        .join(
            stations.select("station_id", F.lit(True).alias("listed")),
            "station_id",
            "left",
        )
        .withColumn("unlisted_station", F.when(is_unlisted, n_rows))
    )
    totals = (
        F.zeroifnull(F.sum(check)).alias(check)
        for check in [*checks, "unlisted_station"]
    )
    return per_station.agg(*totals).unpivot([], None, "check_name", "n")


def sample_station_days(
    readings: DataFrame, fraction: float = DEFAULT_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample deterministically by station and date, keeping or dropping each group as a whole."""
    day_key = F.replace(F.col("obs_date").cast("string"), F.lit("-"))
    return bernoulli_sample(
        readings, fraction, seed, key=F.concat("station_id", F.lit(","), day_key)
    )


def estimate_yearly_means(
    readings: DataFrame,
    fraction: float = DEFAULT_FRACTION,
    seed: int | None = DEFAULT_SEED,
) -> DataFrame:
    """Estimate yearly mean TMAX and TMIN, with standard errors, from a random sample of rows."""
    return (
        bernoulli_sample(_filter_temperature_readings(readings), fraction, seed)
        .groupBy("element", _obs_year())
        .agg(
            F.count("*").alias("n_sampled"),
            exact_mean("obs_value").alias("mean_estimate"),
            (F.stddev_samp("obs_value") / F.sqrt(F.count("*"))).alias("std_error"),
        )
    )


def estimate_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles per element and year using mergeable sketches."""
    percentiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    quantiles = F.percentile_approx(
        "obs_value", list(percentiles.values()), _QUANTILE_ACCURACY
    )
    return (
        readings.dropna(subset=["element", "obs_date", "obs_value"])
        .groupBy("element", _obs_year())
        .agg(
            F.count("*").alias("n_values"),
            *(quantiles[index].alias(name) for index, name in enumerate(percentiles)),
        )
    )


def _aggregate_station_tmax(readings: DataFrame) -> DataFrame:
    tmax_df = filter_element(readings).dropna(subset=["station_id", "obs_value"])
    return mean_by_key(tmax_df, "station_id", "obs_value")


def _filter_temperature_readings(readings: DataFrame) -> DataFrame:
    temperature_df = readings.filter(F.col("element").isin("TMAX", "TMIN"))
    return temperature_df.dropna(subset=["obs_date", "obs_value"])


def _obs_year() -> Column:
    return F.year("obs_date").alias("obs_year")
