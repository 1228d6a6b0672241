"""Word count jobs for text files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from batchlens.operators.lineage import spill
from batchlens.operators.words import count_words, merge_word_counts, tokenize
from batchlens.session import bind_to_session, clone_session
from batchlens.sources.files import require_path_absent
from batchlens.sources.text import read_lines
from batchlens.sources.tuples import read_tuples, write_tuples


def word_count_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Count every token in text files and write ``(word,count)`` lines."""
    require_path_absent(spark, output_path)
    write_tuples(count_words(tokenize(read_lines(spark, input_path))), output_path)


def merge_word_counts_job(
    spark: SparkSession, input_paths: Sequence[str], output_path: str
) -> DataFrame:
    """Sum the outputs of several word count jobs and write the totals in the same format.

    Returns the totals together with ``n_outputs``, the number of outputs that contain each word.
    """
    require_path_absent(spark, output_path)
    # Cap file listing parallelism; by default Spark would launch one task per input directory.
    cores = spark.sparkContext.defaultParallelism
    conf = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": cores}
    counts = read_tuples(
        clone_session(spark, conf), list(input_paths), "word", "count", "bigint"
    )
    merged = spill(merge_word_counts(bind_to_session(counts, spark)))
    write_tuples(merged.select("word", "count"), output_path)
    return merged
