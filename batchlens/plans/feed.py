"""Queries over the raw weather feed. Malformed lines are dropped."""

from pyspark.sql import DataFrame, SparkSession

from batchlens.jobs.preflight import find_invalid_lines
from batchlens.operators import aggregates, readings, records, sampling
from batchlens.session import new_scratch_path
from batchlens.sources.tables import read_table, write_table


def _load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_lines").select("line_id", "line")


# Shared CTEs: ``fields`` (split lines), ``measures`` (TMAX values) and ``valid`` (valid readings).
FEED_VIEWS = """
fields AS (
    SELECT *, len(string_split(rtrim(line, ','), ',')) AS n_fields,
           CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN try_cast(f[4] AS INT) END AS value
    FROM (SELECT *, string_split(line, ',') AS f FROM weather_lines)
),
measures AS (
    SELECT line_id, file_name, f[1] AS station_id, value
    FROM fields
    WHERE f[3] = 'TMAX' AND value IS NOT NULL
),
valid AS (
    SELECT line_id, sent_at, f[1] AS station_id, try_strptime(f[2], '%Y%m%d')::DATE AS obs_date,
           f[3] AS element, value AS obs_value, nullif(f[6], '') AS q_flag
    FROM fields
    WHERE f[1] <> '' AND f[3] <> '' AND value IS NOT NULL AND obs_date IS NOT NULL
      AND regexp_full_match(f[2], '[0-9]{8}') AND f[2] NOT LIKE '0000%'
)
"""


def tmax_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's TMAX lines, split into raw string fields."""
    return readings.filter_element(
        readings.split_readings(_load_lines(spark, data_dir), "drop")
    )


TMAX_LINES_SQL = f"""
WITH {FEED_VIEWS}
SELECT line_id, f[1] AS station_id, f[2] AS obs_date, f[3] AS element, f[4] AS raw_value
FROM fields
WHERE f[3] = 'TMAX'
"""


def tmax_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station ID and integer value of each TMAX reading."""
    return readings.project_measures(tmax_lines(spark, data_dir), "drop")


TMAX_MEASURES_SQL = f"WITH {FEED_VIEWS} SELECT line_id, station_id, value FROM measures"


def tmax_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all TMAX readings."""
    return aggregates.global_count(tmax_measures(spark, data_dir))


TMAX_COUNT_SQL = f"WITH {FEED_VIEWS} SELECT count(*) AS count FROM measures"


def tmax_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum all TMAX readings."""
    return aggregates.global_sum(tmax_measures(spark, data_dir), "value")


TMAX_SUM_SQL = f"WITH {FEED_VIEWS} SELECT sum(value)::BIGINT AS total FROM measures"


def tmax_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of all TMAX readings, truncated toward zero."""
    return aggregates.global_mean(tmax_measures(spark, data_dir), "value")


TMAX_MEAN_SQL = f"""
WITH {FEED_VIEWS}
SELECT count(*) AS count, sum(value)::BIGINT AS total, total // count(*) AS mean FROM measures
"""


def station_tmax_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum TMAX readings per station."""
    return aggregates.sum_by_key(tmax_measures(spark, data_dir), "station_id", "value")


STATION_TMAX_SUMS_SQL = f"""
WITH {FEED_VIEWS} SELECT station_id, sum(value)::BIGINT AS total FROM measures GROUP BY station_id
"""


def station_tmax_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count TMAX readings per station."""
    return aggregates.count_by_key(tmax_measures(spark, data_dir), "station_id")


STATION_TMAX_COUNTS_SQL = f"""
WITH {FEED_VIEWS} SELECT station_id, count(*) AS count FROM measures GROUP BY station_id
"""


def station_tmax_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean TMAX per station."""
    return aggregates.mean_by_key(tmax_measures(spark, data_dir), "station_id", "value")


STATION_TMAX_MEANS_SQL = f"""
WITH {FEED_VIEWS}
SELECT station_id, count(*) AS count, sum(value)::BIGINT AS total, total / count(*) AS mean
FROM measures
GROUP BY station_id
"""


def feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each line into a key and a payload."""
    return records.split_key(_load_lines(spark, data_dir), on_malformed="drop")


FEED_RECORDS_SQL = """
SELECT line_id, split_part(line, ',', 1) AS record_key, substr(line, instr(line, ',')) AS payload
FROM weather_lines
WHERE contains(line, ',')
"""


def filled_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records with a non-empty payload."""
    return records.filter_payload(feed_records(spark, data_dir))


FILLED_RECORDS_SQL = f"SELECT * FROM ({FEED_RECORDS_SQL}) WHERE payload <> ','"


def record_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 3% sample of the records, keyed on line ID."""
    return sampling.bernoulli_sample(filled_records(spark, data_dir), key="line_id")


RECORD_SAMPLE_SQL = f"""
SELECT * FROM ({FILLED_RECORDS_SQL})
WHERE ('0x' || left(md5('42:' || line_id), 8))::BIGINT < 128849018
"""


def stratified_station_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 3% of each station's records, rounding up so low-volume stations are represented."""
    return sampling.stratified_sample(
        filled_records(spark, data_dir), "record_key", "line_id"
    )


def malformed_line_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine feed and dump lines that would fail a strict job, and report the reasons."""
    invalid_df = find_invalid_lines(
        read_table(spark, data_dir, "weather_lines"),
        read_table(spark, data_dir, "wiki_dump"),
    )
    return write_table(
        invalid_df, output or new_scratch_path(spark, "quarantine")
    ).drop("line")


MALFORMED_LINE_REPORT_SQL = f"""
WITH {FEED_VIEWS}
SELECT 'mean' AS job, line_id, file_name, 'too_few_fields' AS reason FROM fields WHERE n_fields < 3
UNION ALL
SELECT 'mean', line_id, file_name, 'bad_value' FROM fields WHERE f[3] = 'TMAX' AND value IS NULL
UNION ALL
SELECT 'sample', line_id, file_name, 'no_comma' FROM weather_lines WHERE NOT contains(line, ',')
UNION ALL
SELECT 'top_pages', line_id, file_name, 'no_colon' FROM wiki_dump WHERE NOT contains(line, ':')
"""
