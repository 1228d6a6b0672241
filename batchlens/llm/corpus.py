"""Helpers for reading a corpus and applying an operator's keep/drop decisions to its rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.operators.lineage import store_with_metrics, spill
from batchlens.operators.skew import broadcast_if_small, skew_join
from batchlens.session import bind_to_session, clone_session
from batchlens.sources.tables import ensure_min_partitions

_SMALL_BATCH_CONFIG = {
    "spark.sql.execution.arrow.maxBytesPerBatch": 3 << 20,
    "spark.sql.parquet.columnarReaderBatchSize": 512,
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of a table in ``data_dir``. The operators use the following:

    - ``documents``: ``doc_id``, ``text`` and ``source``;
    - ``embeddings``: ``vec_id`` and ``embedding``, a numeric array;
    - ``labels``: ``doc_id`` and ``toxic``, 0 or 1.
    """
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(
        with_small_batches(read_corpus_table(spark, data_dir, "documents"))
    )


def with_small_batches(docs: DataFrame) -> DataFrame:
    """Bind ``docs`` to a session that keeps Parquet and Arrow batches to a few MB.

    Spark's default batch sizes assume short rows. With documents, copies of those batches take
    hundreds of MB per task, mostly off-heap.
    """
    return bind_to_session(docs, clone_session(docs.sparkSession, _SMALL_BATCH_CONFIG))


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(doc_id(), text())


def row_key() -> Column:
    """Return a non-null join key that identifies a document after its text has been dropped."""
    return F.struct(doc_id(), F.xxhash64(text()).alias("text_hash")).alias("row_key")


def with_row_numbers(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize ``df`` with a ``row_number`` that is unique even across duplicate rows."""
    return spill(
        df.withColumn("row_number", F.monotonically_increasing_id()), compression
    )


def select_representatives(
    df: DataFrame, group_cols: Sequence[str], *order_by: Column
) -> DataFrame:
    """Pick one representative per group and add ``keep_id``, ``group_size`` and ``kept`` columns.

    ``df`` needs a ``row_key`` and a ``row_number`` from :func:`with_row_numbers`. The row with the
    lowest ``order_by`` values is chosen. Ties are broken by the smallest ``doc_id``, nulls last.
    """
    sort_key = F.struct(*order_by, F.isnull("row_key.doc_id"), "row_key", "row_number")
    representatives = df.groupBy(*group_cols).agg(
        F.min(sort_key).alias("winner"), F.count("*").alias("group_size")
    )
    return skew_join(df, representatives, group_cols, "left").select(
        *df.columns,
        F.col("winner.row_key.doc_id").alias("keep_id"),
        "group_size",
        (F.col("winner.row_number") == F.col("row_number")).alias("kept"),
    )


def filter_kept_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` marked ``kept`` in ``decisions``, matched on ``row_key``.

    Only the keys of dropped rows are joined to the documents, so the texts are not shuffled as
    long as those keys are few enough to broadcast. Among rows with the same ID and text, either
    all, one or none are kept.
    """
    decisions_by_key = decisions.groupBy("row_key").agg(
        F.bool_and("kept").alias("all_stay"), F.bool_or("kept").alias("one_stays")
    )
    affected_keys, metrics = store_with_metrics(
        spill,
        decisions_by_key.filter(~F.col("all_stay")),
        all=F.count("*"),
        thinned=F.count_if("one_stays"),
    )
    keyed_docs = docs.select(row_key(), F.struct("*").alias("row"))

    def join_keys(keys: DataFrame, n_keys: int, how: str) -> DataFrame:
        return keyed_docs.join(
            broadcast_if_small(keys.select("row_key"), n_keys), "row_key", how
        )

    result = join_keys(affected_keys, metrics["all"], "left_anti")
    if metrics["thinned"]:
        duplicates = join_keys(
            affected_keys.filter("one_stays"), metrics["thinned"], "left_semi"
        )
        result = result.union(
            duplicates.groupBy("row_key").agg(F.min_by("row", F.to_json("row")))
        )
    return result.select("row.*")
