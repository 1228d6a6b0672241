"""Global, per-station and incremental mean TMAX from raw weather files."""

from itertools import islice

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchlens.operators.aggregates import global_mean, mean_by_key
from batchlens.operators.malformed import OnMalformed
from batchlens.operators.ordering import deduplicate_by_key
from batchlens.operators.readings import parse_element_measures
from batchlens.sources.files import require_path_absent
from batchlens.sources.tables import write_table
from batchlens.sources.text import read_lines, read_lines_by_file
from batchlens.sources.tuples import write_tuples
from batchlens.sources.versions import Version, VersionedFolder

FILES_PER_COMMIT = 1000


def global_mean_job(
    spark: SparkSession, input_path: str, on_malformed: OnMalformed = "fail"
) -> DataFrame:
    """Compute the mean of all TMAX readings in raw weather files, truncated to an integer.

    Returns one row: ``n_readings``, ``total`` and ``mean_tmax``.
    """
    measures = parse_element_measures(
        read_lines(spark, input_path), on_malformed=on_malformed
    )
    return global_mean(measures, "value").toDF("n_readings", "total", "mean_tmax")


def station_mean_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    on_malformed: OnMalformed = "fail",
) -> None:
    """Write each station's mean TMAX in raw weather files as ``(station,mean)`` lines."""
    require_path_absent(spark, output_path)
    measures = parse_element_measures(
        read_lines(spark, input_path), on_malformed=on_malformed
    )
    means = mean_by_key(measures, "station_id", "value")
    write_tuples(means.select("station_id", "mean"), output_path)


def update_station_means_job(
    spark: SparkSession, input_path: str, state_path: str
) -> DataFrame:
    """Incrementally update the stored station means from new files in a directory or glob.

    Files are identified by full path, so a moved or renamed file is counted again.
    """
    means = StationMeans(spark, state_path)
    means.apply_all(*read_lines_by_file(spark, input_path))
    return means.current()


class StationMeans:
    """Running TMAX count and sum per station, updated incrementally as weather files arrive.

    Each commit atomically writes the updated totals, the new history rows and the processed file
    names, so every file is counted exactly once even if a run is interrupted.
    """

    _TOTALS = "station_id string, n_readings bigint, total bigint, mean_tmax double"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = VersionedFolder(spark, path)

    def apply_next(
        self,
        lines: DataFrame,
        input_files: DataFrame,
        max_files: int = FILES_PER_COMMIT,
    ) -> list[str]:
        """Process up to ``max_files`` new input files in name order and return their names.

        ``lines`` has ``file_name`` and ``line`` columns. Only rows from the selected files are
        used, and malformed rows are skipped. ``input_files`` has a ``file_name`` column.
        """
        commits = list(self._folder.newest_first())
        names = [
            row.file_name for row in self._new(input_files, commits).take(max_files)
        ]
        if names:
            self._commit(lines, names)
        return names

    def apply_all(
        self,
        lines: DataFrame,
        input_files: DataFrame,
        max_files: int = FILES_PER_COMMIT,
    ) -> None:
        """Process all new input files, committing in batches of up to ``max_files``."""
        new_files = self._new(input_files, list(self._folder.newest_first()))
        pending_names = (row.file_name for row in new_files.toLocalIterator())
        while names := list(islice(pending_names, max_files)):
            self._commit(lines, names)

    def current(self) -> DataFrame:
        """Return each station's ``n_readings`` and ``mean_tmax`` over all processed files."""
        return self._totals().drop("total")

    def history(self) -> DataFrame:
        """Return each station's running count and mean after every ``file_name`` it appears in."""
        commits = list(self._folder.newest_first())
        return self._read(commits, "history", f"file_name string, {self._TOTALS}").drop(
            "total"
        )

    def _new(self, input_files: DataFrame, commits: list[Version]) -> DataFrame:
        processed_files = self._read(commits, "files", "file_name string")
        names = input_files.select("file_name").distinct()
        return names.join(processed_files, "file_name", "left_anti").orderBy(
            "file_name"
        )

    def _commit(self, lines: DataFrame, names: list[str]) -> None:
        previous_totals = self._totals()
        history = _running_totals(
            lines.filter(F.col("file_name").isin(names)), previous_totals
        )
        with self._folder.commit(self._folder.next_number(), main="stations") as folder:
            history = write_table(history, f"{folder}/history")
            totals = previous_totals.unionByName(history.drop("file_name"))
            write_table(
                deduplicate_by_key(totals, ["station_id"], ["n_readings"]),
                f"{folder}/stations",
            )
            manifest = self.spark.range(1).select(
                F.explode(F.lit(names)).alias("file_name")
            )
            write_table(manifest, f"{folder}/files")

    def _totals(self) -> DataFrame:
        latest = self._folder.latest()
        return self._read([latest] if latest else [], "stations", self._TOTALS)

    def _read(self, commits: list[Version], part: str, schema: str) -> DataFrame:
        paths = [f"{commit.path}/{part}" for commit in commits]
        return self.spark.read.schema(schema).parquet(*paths)


def _running_totals(lines: DataFrame, previous_totals: DataFrame) -> DataFrame:
    """Compute each station's running totals after every file, as if merged one at a time."""
    window = Window.partitionBy("station_id").orderBy("file_name")
    return (
        parse_element_measures(lines, on_malformed="drop")
        .groupBy("file_name", "station_id")
        .agg(F.count("*").alias("file_readings"), F.sum("value").alias("file_total"))
        .join(previous_totals, "station_id", "left")
        .select(
            "file_name",
            "station_id",
            (F.zeroifnull("n_readings") + F.sum("file_readings").over(window)).alias(
                "n_readings"
            ),
            (F.zeroifnull("total") + F.sum("file_total").over(window)).alias("total"),
        )
        .withColumn("mean_tmax", F.col("total") / F.col("n_readings"))
    )
