"""From raw documents to the layout of training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve their input columns. For how a stage handles nulls, empty texts and duplicate
rows, see the operator that it calls.

To write the result: ``python corpus_pipeline.py DATA_DIR OUTPUT_PATH``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from batchlens.llm import queries
from batchlens.llm.corpus import with_small_batches, read_documents
from batchlens.llm.exact_dedup import drop_exact_duplicates
from batchlens.llm.mixing import mix_documents
from batchlens.llm.simhash import drop_near_duplicates
from batchlens.llm.toxicity import drop_toxic
from batchlens.session import application, new_scratch_path, scratch_scope
from batchlens.sources.files import require_path_absent
from batchlens.sources.tables import write_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on the labelled data in ``sf_dir``."""
    model = queries.toxicity_model(spark, sf_dir)
    return drop_toxic(with_small_batches(docs), model, queries.TOXIC_SCORE)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences."""
    return drop_exact_duplicates(with_small_batches(docs))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates."""
    return drop_near_duplicates(
        with_small_batches(docs), shingle_words=3, max_distance=2
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the target source weights."""
    return mix_documents(with_small_batches(docs), queries.SOURCE_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every document chunk into a sequence. A document sampled twice is packed twice."""
    return queries.sequence_layout(with_small_batches(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is written as Parquet to the shared directory, and its intermediate tables
    are deleted as soon as the write completes.
    """
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        output_path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            docs = write_table(stage(spark, docs, sf_dir), output_path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_path")
    args = parser.parse_args()
    with application("batchlens corpus pipeline") as spark:
        require_path_absent(spark, args.output_path)
        write_table(run_pipeline(spark, args.data_dir), args.output_path)


if __name__ == "__main__":
    main()
