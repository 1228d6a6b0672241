"""Climate queries over archived readings, deduplicated by station, date and element."""

from pyspark.sql import DataFrame, SparkSession

from batchlens.models import weather
from batchlens.operators import climate
from batchlens.operators.gaps import fill_tmax_gaps
from batchlens.session import new_scratch_path
from batchlens.sources.tables import read_table, write_table


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "station_readings")


def _load_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_stations")


_DAILY = """
daily AS (
    SELECT station_id, obs_date, element, obs_value
    FROM station_readings
    WHERE station_id IS NOT NULL AND obs_date IS NOT NULL AND obs_value IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY station_id, obs_date, element ORDER BY received_at DESC, obs_value DESC
    ) = 1
),
highs AS (SELECT station_id, obs_date, obs_value AS tmax FROM daily WHERE element = 'TMAX')
"""


def daily_temperature_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean daily temperature range (TMAX - TMIN) per station and month."""
    return climate.daily_temperature_range(_load_readings(spark, data_dir))


DAILY_TEMPERATURE_RANGE_SQL = f"""
WITH {_DAILY}
SELECT station_id, date_trunc('month', obs_date)::DATE AS month_start, count(*) AS n_days,
       avg(spread) AS mean_range, max(spread) AS max_range,
       count(*) FILTER (spread < 0) AS n_inverted
FROM (
    SELECT station_id, obs_date, tmax::BIGINT - obs_value AS spread
    FROM highs JOIN daily USING (station_id, obs_date)
    WHERE element = 'TMIN'
)
GROUP BY ALL
"""


def area_weighted_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute area-weighted annual mean TMAX, correcting for station density and reporting rate."""
    return climate.area_weighted_mean(
        _load_readings(spark, data_dir), _load_stations(spark, data_dir)
    )


AREA_WEIGHTED_MEAN_SQL = f"""
WITH {_DAILY},
station_years AS (
    SELECT station_id, year(obs_date)::INTEGER AS obs_year, floor(latitude / 5) AS band,
           floor(longitude / 5) AS sector, avg(tmax) AS tmax
    FROM highs JOIN weather_stations USING (station_id)
    WHERE latitude >= -90 AND latitude < 90 AND longitude >= -180 AND longitude < 180
    GROUP BY ALL
),
cells AS (
    SELECT obs_year, count(*) AS n, avg(tmax) AS tmax, cos(radians(band * 5 + 2.5)) AS area
    FROM station_years
    GROUP BY obs_year, band, sector
)
SELECT obs_year, sum(n)::BIGINT AS n_stations, count(*) AS n_cells,
       sum(tmax * area) / sum(area) AS mean_tmax
FROM cells
GROUP BY obs_year
"""


def station_monthly_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TMAX mean, median, stddev and record high per station and calendar month."""
    return climate.monthly_normals(_load_readings(spark, data_dir))


STATION_MONTHLY_NORMALS_SQL = f"""
WITH {_DAILY}
SELECT station_id, month(obs_date)::INTEGER AS obs_month, count(*) AS n_days,
       avg(tmax) AS mean_tmax, median(tmax::DOUBLE) AS median_tmax,
       stddev_samp(tmax) AS stddev_tmax, max(tmax) AS record_high,
       first(obs_date ORDER BY tmax DESC, obs_date) AS record_date
FROM highs
GROUP BY ALL
"""


def monthly_tmax_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean TMAX anomaly per country and month, relative to station normals."""
    return climate.country_anomalies(
        _load_readings(spark, data_dir), _load_stations(spark, data_dir)
    )


MONTHLY_TMAX_ANOMALY_SQL = f"""
WITH {_DAILY},
monthly AS (
    SELECT station_id, date_trunc('month', obs_date)::DATE AS month_start,
           month(obs_date) AS obs_month, avg(tmax) AS tmax
    FROM highs
    GROUP BY ALL
),
normals AS (
    SELECT station_id, obs_month, avg(tmax) AS normal FROM monthly GROUP BY ALL HAVING count(*) >= 2
)
SELECT country, month_start, count(*) AS n_stations, avg(tmax - normal) AS mean_anomaly
FROM monthly JOIN normals USING (station_id, obs_month) JOIN weather_stations USING (station_id)
WHERE country IS NOT NULL
GROUP BY ALL
"""


def station_rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's daily TMAX with its trailing 30-day mean."""
    return climate.rolling_mean(_load_readings(spark, data_dir))


STATION_ROLLING_MEAN_SQL = f"""
WITH {_DAILY}
SELECT *, count(*) OVER recent AS n_days, avg(tmax) OVER recent AS mean_tmax
FROM highs
WINDOW recent AS (PARTITION BY station_id ORDER BY obs_date RANGE INTERVAL 29 DAYS PRECEDING)
"""


def station_heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect heat waves: three or more consecutive days with TMAX of at least 30 degrees."""
    return climate.detect_heat_waves(_load_readings(spark, data_dir))


STATION_HEAT_WAVES_SQL = f"""
WITH {_DAILY},
hot AS (
    SELECT *, lag(obs_date) OVER (PARTITION BY station_id ORDER BY obs_date) AS previous
    FROM highs
    WHERE tmax >= 300
),
spells AS (
    SELECT *, max(obs_date) FILTER (previous IS DISTINCT FROM obs_date - 1)
                  OVER (PARTITION BY station_id ORDER BY obs_date) AS start_date
    FROM hot
)
SELECT station_id, start_date, max(obs_date) AS end_date, count(*) AS n_days, max(tmax) AS peak_tmax
FROM spells
GROUP BY ALL
HAVING count(*) >= 3
"""


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of each station's TMAX time series."""
    return climate.station_coverage(
        _load_readings(spark, data_dir), _load_stations(spark, data_dir)
    )


STATION_COVERAGE_SQL = f"""
WITH {_DAILY},
known AS (
    SELECT station_id FROM weather_stations
    UNION
    SELECT station_id FROM station_readings WHERE station_id IS NOT NULL
),
covered AS (
    SELECT *, lead(obs_date) OVER (PARTITION BY station_id ORDER BY obs_date) - obs_date - 1 AS gap
    FROM highs
)
SELECT station_id, station_id IN (SELECT station_id FROM weather_stations) AS listed,
       count(obs_date) AS n_days, min(obs_date) AS first_date, max(obs_date) AS last_date,
       count(*) FILTER (gap > 0) AS n_gaps, coalesce(max(gap), 0)::INTEGER AS longest_gap
FROM known LEFT JOIN covered USING (station_id)
GROUP BY station_id
"""


def tmax_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily TMAX outliers per station and calendar month by median absolute deviation."""
    return climate.detect_tmax_outliers(_load_readings(spark, data_dir))


TMAX_OUTLIERS_SQL = f"""
WITH {_DAILY}
SELECT *, median(tmax::DOUBLE) OVER season AS median_tmax, mad(tmax::DOUBLE) OVER season AS mad
FROM highs
WINDOW season AS (PARTITION BY station_id, month(obs_date))
QUALIFY count(*) OVER season >= 20 AND mad > 0 AND abs(tmax - median_tmax) > 6 * mad
"""


def station_tmax_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's seasonally adjusted TMAX trend as a slope per year."""
    return climate.tmax_trend(_load_readings(spark, data_dir))


STATION_TMAX_TREND_SQL = f"""
WITH {_DAILY}
SELECT station_id, count(*) AS n_days,
       regr_slope(anomaly, (obs_date - DATE '1970-01-01') / 365.25::DOUBLE) AS slope
FROM (
    SELECT *, tmax - avg(tmax) OVER (PARTITION BY station_id, month(obs_date)) AS anomaly FROM highs
)
GROUP BY station_id
HAVING count(DISTINCT year(obs_date)) >= 3
"""


def tmax_gap_fill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each station's daily TMAX, imputing missing days from nearby stations."""
    filled_df = fill_tmax_gaps(
        _load_readings(spark, data_dir), _load_stations(spark, data_dir)
    )
    return write_table(filled_df, output or new_scratch_path(spark, "filled_tmax"))


TMAX_GAP_FILL_SQL = f"""
WITH {_DAILY},
normals AS (
    SELECT station_id, latitude, longitude, month(obs_date) AS month, avg(tmax) AS normal
    FROM highs JOIN weather_stations USING (station_id)
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    GROUP BY ALL
),
calendar AS (
    SELECT station_id,
           unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS obs_date
    FROM highs
    GROUP BY station_id
),
placed AS (
    SELECT *
    FROM calendar LEFT JOIN highs USING (station_id, obs_date) JOIN normals USING (station_id)
    WHERE month = month(obs_date)
),
pairs AS (
    SELECT gap.station_id, obs_date, donor.station_id AS donor_id,
           gap.normal + donor.tmax - donor.normal AS estimate,
           2 * 6371 * asin(least(1, sqrt(
               sin(radians(donor.latitude - gap.latitude) / 2) ** 2
               + cos(radians(gap.latitude)) * cos(radians(donor.latitude))
                 * sin(radians(donor.longitude - gap.longitude) / 2) ** 2
           ))) AS km
    FROM placed gap JOIN placed donor USING (obs_date)
    WHERE gap.tmax IS NULL AND donor.tmax IS NOT NULL AND km <= 500
    QUALIFY row_number() OVER (PARTITION BY gap.station_id, obs_date ORDER BY km, donor_id) <= 5
)
SELECT station_id, obs_date, tmax::DOUBLE AS tmax, 0 AS n_donors FROM highs
UNION ALL
SELECT station_id, obs_date, avg(estimate), count(*)::INTEGER FROM pairs GROUP BY ALL
"""


def wet_day_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a wet-day decision tree, log its accuracy and return its test set predictions."""
    return weather.train_wet_day_classifier(_load_readings(spark, data_dir)).predictions


def tmax_location_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress TMAX on location and season, log the error and return the test set predictions."""
    readings_df = _load_readings(spark, data_dir)
    stations_df = _load_stations(spark, data_dir)
    return weather.train_tmax_location_model(readings_df, stations_df).predictions


def station_climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into four climate types by their seasonal TMAX profile."""
    return weather.cluster_stations_by_climate(_load_readings(spark, data_dir))
