"""Shared streaming source and sinks."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from batchlens.session import bind_to_session, scratch_scope, session_settings
from batchlens.sources.keyed_table import KeyedTable, hash_bucket_expr
from batchlens.sources.tables import SCHEMAS, create_file_stream_reader

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_CONFIG = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
}


def read_table_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files arriving in a directory, with the declared schema of ``table_name``."""
    reader = create_file_stream_reader(spark).schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


def current_batch_id() -> Column:
    """Return a column with each row's micro-batch id. A replayed batch keeps its id."""

    @F.arrow_udf("bigint")
    def batch_id(placeholders: pa.Array) -> pa.Array:
        micro_batch_id = int(
            TaskContext.get().getLocalProperty("streaming.sql.batchId")
        )
        return pa.repeat(micro_batch_id, len(placeholders))

    return batch_id.asNondeterministic()(F.lit(True))


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_path: str,
    until_caught_up: bool,
) -> StreamingQuery:
    """Pass each batch's new or updated rows to ``process_batch``, then delete its scratch tables.

    Unless the user has configured a state store, RocksDB is used so that state can exceed the heap.
    """
    spark = stream_df.sparkSession

    def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            # Streaming disables AQE in its own session; rebind so ``process_batch`` can use it.
            process_batch(bind_to_session(batch_df, spark), batch_id)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        process_in_scratch_scope
    )
    with session_settings(spark, _ROCKSDB_STATE_CONFIG, only_unset=True):
        return _start_query(writer, output_path, until_caught_up)


def append_to_folder(
    stream_df: DataFrame,
    output_path: str,
    until_caught_up: bool,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append every row exactly once to a Parquet directory."""
    writer = stream_df.writeStream.format("parquet").option("path", output_path)
    return _start_query(writer.partitionBy(*partition_by), output_path, until_caught_up)


def upsert_stream_to_table(
    aggregates_df: DataFrame,
    keys: Sequence[str],
    output_path: str,
    until_caught_up: bool,
    transform_batch: Callable[
        [DataFrame, KeyedTable], DataFrame
    ] = lambda updates_df, _: updates_df,
    buckets: int = 1,
) -> StreamingQuery:
    """Upsert each micro-batch's updated groups from a streaming aggregation into a table.

    ``transform_batch`` receives the updated groups and the current table, and returns the rows to
    upsert. A table that can grow large should have many ``buckets``.
    """
    table = KeyedTable(
        aggregates_df.sparkSession, output_path, keys, hash_bucket_expr(keys, buckets)
    )

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # A replayed batch must still be fully consumed so that Spark commits its state.
            updates_df.write.format("noop").mode("append").save()
        else:
            table.upsert(transform_batch(updates_df, table), batch_id)

    return for_each_batch(aggregates_df, upsert_batch, output_path, until_caught_up)


def _start_query(
    writer: DataStreamWriter, output_path: str, until_caught_up: bool
) -> StreamingQuery:
    """Start a streaming query with its checkpoint inside the output directory."""
    if until_caught_up:
        writer = writer.trigger(availableNow=True)
    return writer.option("checkpointLocation", f"{output_path}/_checkpoint").start()
