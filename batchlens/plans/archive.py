"""Queries over the raw readings archive, without prior deduplication."""

from pyspark.sql import DataFrame, SparkSession

from batchlens.jobs.readings import CurrentReadings
from batchlens.operators import archive
from batchlens.plans.feed import FEED_VIEWS
from batchlens.session import new_scratch_path
from batchlens.sources.tables import read_table


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "station_readings")


def _load_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_stations")


def readings_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete, flagged, duplicate and conflicting readings, and those of unknown stations."""
    return archive.audit_readings(
        _load_readings(spark, data_dir), _load_stations(spark, data_dir)
    )


READINGS_AUDIT_SQL = """
SELECT 'rows' AS check_name, count(*) AS n FROM station_readings
UNION ALL
SELECT 'missing_key', count(*) FROM station_readings
WHERE station_id IS NULL OR obs_date IS NULL OR element IS NULL
UNION ALL
SELECT 'missing_value', count(*) FROM station_readings WHERE obs_value IS NULL
UNION ALL
SELECT 'flagged', count(q_flag) FROM station_readings
UNION ALL
SELECT 'unlisted_station', count(station_id)
FROM station_readings ANTI JOIN weather_stations USING (station_id)
UNION ALL
SELECT 'repeated', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM station_readings))
FROM station_readings
UNION ALL
SELECT 'conflicting_key', count(*) FROM (
    SELECT 1 FROM station_readings
    WHERE station_id IS NOT NULL AND obs_date IS NOT NULL AND element IS NOT NULL
    GROUP BY station_id, obs_date, element
    HAVING count(DISTINCT obs_value) > 1
)
"""


def station_element_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum, count, and exact and truncated mean per station and element."""
    return archive.station_element_totals(_load_readings(spark, data_dir))


STATION_ELEMENT_TOTALS_SQL = """
SELECT station_id, element, count(*) AS n_rows, count(obs_value) AS n_values,
       sum(obs_value)::BIGINT AS total, total / n_values AS mean_value,
       total // n_values AS mean_truncated
FROM station_readings
WHERE station_id IS NOT NULL AND element IS NOT NULL
GROUP BY station_id, element
"""


def archive_beside_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare archive and feed per station: TMAX sums, counts and the difference in means."""
    feed = read_table(spark, data_dir, "weather_lines")
    return archive.compare_with_feed(_load_readings(spark, data_dir), feed)


ARCHIVE_BESIDE_FEED_SQL = f"""
WITH {FEED_VIEWS},
earlier AS (
    SELECT station_id, sum(obs_value)::BIGINT AS archive_total, count(*) AS archive_count
    FROM station_readings
    WHERE element = 'TMAX' AND obs_value IS NOT NULL
    GROUP BY station_id
),
recent AS (
    SELECT station_id, sum(value)::BIGINT AS feed_total, count(*) AS feed_count
    FROM measures
    GROUP BY station_id
)
SELECT *, feed_total / feed_count - archive_total / archive_count AS mean_shift
FROM earlier JOIN recent USING (station_id)
"""


def station_yearly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean TMAX and mean TMIN per station and year."""
    return archive.station_yearly_means(_load_readings(spark, data_dir))


STATION_YEARLY_MEANS_SQL = """
SELECT station_id, year(obs_date)::INTEGER AS obs_year,
       count(*) FILTER (element = 'TMAX') AS n_tmax,
       avg(obs_value) FILTER (element = 'TMAX') AS mean_tmax,
       count(*) FILTER (element = 'TMIN') AS n_tmin,
       avg(obs_value) FILTER (element = 'TMIN') AS mean_tmin
FROM station_readings
WHERE element IN ('TMAX', 'TMIN')
  AND station_id IS NOT NULL AND obs_date IS NOT NULL AND obs_value IS NOT NULL
GROUP BY ALL
"""


def hottest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 stations with the highest mean TMAX, with name and country."""
    return archive.get_hottest_stations(
        _load_readings(spark, data_dir), _load_stations(spark, data_dir)
    )


HOTTEST_STATIONS_SQL = """
SELECT (row_number() OVER (ORDER BY mean_tmax DESC, station_id))::INTEGER AS place,
       station_id, station_name, country, n_readings, mean_tmax
FROM (
    SELECT station_id, count(*) AS n_readings, sum(obs_value) / count(*) AS mean_tmax
    FROM station_readings
    WHERE element = 'TMAX' AND station_id IS NOT NULL AND obs_value IS NOT NULL
    GROUP BY station_id
) LEFT JOIN weather_stations USING (station_id)
ORDER BY place
LIMIT 100
"""


def country_mean_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up mean TMAX by country and year, by country, and overall."""
    return archive.country_mean_rollup(
        _load_readings(spark, data_dir), _load_stations(spark, data_dir)
    )


COUNTRY_MEAN_ROLLUP_SQL = """
SELECT CASE grouping(country, obs_year)
           WHEN 0 THEN 'country_year' WHEN 1 THEN 'country' ELSE 'all'
       END AS scope,
       country, obs_year, count(DISTINCT station_id) AS n_stations, count(*) AS n_readings,
       avg(obs_value) AS mean_tmax
FROM (SELECT *, year(obs_date)::INTEGER AS obs_year FROM station_readings)
LEFT JOIN weather_stations USING (station_id)
WHERE element = 'TMAX' AND station_id IS NOT NULL AND obs_date IS NOT NULL AND obs_value IS NOT NULL
GROUP BY ROLLUP (country, obs_year)
HAVING count(*) > 0
"""


def keyed_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 3% sample that keeps or drops each station-day's readings together."""
    sample = archive.sample_station_days(_load_readings(spark, data_dir))
    return sample.select(*archive.READING_KEY, "obs_value")


KEYED_SAMPLE_SQL = """
SELECT station_id, obs_date, element, obs_value
FROM station_readings
WHERE ('0x' || left(md5('42:' || station_id || ',' || strftime(obs_date, '%Y%m%d')), 8))::BIGINT
      < 128849018
"""


def sample_mean_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly mean TMAX and TMIN from a 3% sample, with standard errors."""
    return archive.estimate_yearly_means(_load_readings(spark, data_dir))


def approx_reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles per element and year."""
    return archive.estimate_quantiles(_load_readings(spark, data_dir))


def readings_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the archive's latest values, then upsert new and corrected readings from the feed."""
    current_readings = CurrentReadings(
        spark, output or new_scratch_path(spark, "current_readings")
    )
    current_readings.merge_archive(_load_readings(spark, data_dir))
    current_readings.merge_feed(read_table(spark, data_dir, "weather_lines"))
    return current_readings.read().drop("as_of")


READINGS_UPSERT_SQL = f"""
WITH {FEED_VIEWS},
candidates AS (
    SELECT station_id, obs_date, element, obs_value, 'archive' AS origin, received_at AS as_of
    FROM station_readings
    WHERE station_id IS NOT NULL AND obs_date IS NOT NULL
      AND element IS NOT NULL AND obs_value IS NOT NULL
    UNION ALL
    SELECT station_id, obs_date, element, obs_value, 'feed', sent_at FROM valid
)
SELECT * EXCLUDE (as_of)
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY station_id, obs_date, element
    ORDER BY as_of DESC, origin = 'feed' DESC, obs_value DESC
) = 1
"""
