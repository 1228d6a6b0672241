"""Schemas and readers for the Parquet tables in a data directory, and a plain table writer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

# The columns that the library reads from each table, stored as <data_dir>/<name>.parquet.
SCHEMAS = {
    "documents": "doc_id bigint, text string",
    "pages": "page_id bigint, html string",
    "station_readings": (
        "station_id string, obs_date date, element string, obs_value int, q_flag string, "
        "received_at timestamp_ntz"
    ),
    "text_lines": "line_id bigint, file_name string, line string",
    "weather_lines": "line_id bigint, file_name string, sent_at timestamp_ntz, line string",
    "weather_stations": (
        "station_id string, station_name string, country string, latitude double, "
        "longitude double, elevation double"
    ),
    "wiki_dump": "line_id bigint, file_name string, saved_at timestamp_ntz, line string",
    "wiki_links": "record_id bigint, src string, dst string, pos int, crawled_at timestamp_ntz",
    "wiki_topics": "topic string, page string",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one table from a data directory."""
    return read_with_table_schema(spark, f"{data_dir}/{table_name}.parquet", table_name)


def read_with_table_schema(
    spark: SparkSession, path: str, table_name: str
) -> DataFrame:
    """Read Parquet files with the declared schema of ``table_name``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that discovers files recursively, regardless of their age.

    By default Spark skips files last modified more than a week before the newest one.
    """
    return spark.readStream.options(maxFileAge="36500d", recursiveFileLookup=True)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition ``df`` to the default parallelism if it has fewer partitions than that.

    This is worthwhile before expensive per-row work, such as parsing HTML.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def write_table(df: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path exists."""
    df.write.mode("errorifexists").parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
