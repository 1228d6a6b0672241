"""Jobs that load the weather feed into typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.operators.archive import READING_KEY
from batchlens.operators.readings import get_rejected_lines, parse_valid_readings
from batchlens.sources.keyed_table import KeyedTable
from batchlens.sources.text import stream_lines
from batchlens.streaming.plumbing import append_to_folder

# Keep the latest reading. Ties go to "feed" (it sorts after "archive"), then to the larger value.
_PRECEDENCE = ["as_of", "origin", "obs_value"]


def load_readings_job(
    spark: SparkSession, input_path: str, table_path: str, quarantine_path: str
) -> DataFrame:
    """Append readings from new weather files to a typed table and quarantine invalid lines.

    Returns the table, which is partitioned by ``obs_year``. Both sinks track the files they have
    processed, so rerunning the job is idempotent, even after a crash.
    """
    lines = stream_lines(spark, input_path)
    readings = parse_valid_readings(lines).withColumn("obs_year", F.year("obs_date"))
    queries = [
        append_to_folder(
            readings, table_path, until_caught_up=True, partition_by=["obs_year"]
        ),
        append_to_folder(
            get_rejected_lines(lines), quarantine_path, until_caught_up=True
        ),
    ]
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
    return spark.read.schema(readings.schema).parquet(table_path)


class CurrentReadings:
    """Table of the latest value per station, day and element across the archive and the feed.

    Merges are idempotent and order-independent. The table is partitioned by month, and a merge
    reads only the partitions it has readings for.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(
            spark, path, READING_KEY, "year(obs_date) * 100 + month(obs_date)"
        )

    def merge_archive(self, readings: DataFrame) -> None:
        """Upsert archive rows as of ``received_at``, skipping those with a null key or value."""
        self._merge(
            readings.dropna(subset=[*READING_KEY, "obs_value"]),
            "archive",
            "received_at",
        )

    def merge_feed(self, lines: DataFrame) -> None:
        """Upsert valid feed lines as of ``sent_at``."""
        self._merge(parse_valid_readings(lines), "feed", "sent_at")

    def read(self) -> DataFrame:
        """Return the current ``obs_value`` per key, with its ``origin`` and ``as_of`` timestamp."""
        return self._table.read()

    def _merge(self, readings: DataFrame, origin: str, time_col: str) -> None:
        updates = readings.select(
            *READING_KEY,
            "obs_value",
            F.lit(origin).alias("origin"),
            F.col(time_col).alias("as_of")
        )
        self._table.merge(updates, _PRECEDENCE)
