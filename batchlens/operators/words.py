"""Word statistics over a ``line`` column. Matching is sensitive to case and punctuation.

*Tokens* include the empty strings produced by leading and consecutive spaces; *words* don't.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchlens.functions.text import split_lines, tokens_of, words_of
from batchlens.operators.lineage import spill
from batchlens.operators.ordering import top_k_with_rank
from batchlens.operators.skew import skew_join

# 2^14 registers give distinct counts a standard error of 0.8%.
_VOCABULARY_SKETCH_BITS = 14
# Frequent-word sketches are merged in this many tasks before the final merge.
_SKETCH_MERGE_TASKS = 256


def tokenize(lines: DataFrame) -> DataFrame:
    """Explode ``line`` into one row per token, in a ``word`` column."""
    return lines.withColumn("word", F.explode(tokens_of(F.col("line")))).drop("line")


def split_words(lines: DataFrame) -> DataFrame:
    """Explode ``line`` into one row per ``word``."""
    return lines.withColumn("word", F.explode(words_of(F.col("line")))).drop("line")


def count_words(tokens: DataFrame) -> DataFrame:
    """Count the occurrences of each ``word``."""
    return tokens.groupBy("word").count()


def merge_word_counts(counts: DataFrame) -> DataFrame:
    """Sum several word count outputs.

    Each output lists a word at most once, so the word's row count gives ``n_outputs``.
    """
    return counts.groupBy("word").agg(
        F.sum("count").alias("count"), F.count("*").alias("n_outputs")
    )


def count_document_words(documents: DataFrame) -> DataFrame:
    """Return each token's ``count`` and document frequency, ``n_documents``.

    Each row is a document with multi-line ``text``. It emits both its tokens and its distinct
    tokens, so both metrics are plain sums and each task shuffles only its vocabulary.
    """
    token_lists = documents.select(
        F.flatten(F.transform(split_lines(F.col("text")), tokens_of)).alias("tokens")
    ).select(
        F.posexplode(F.array("tokens", F.array_distinct("tokens"))).alias(
            "listing", "tokens"
        )
    )
    return (
        token_lists.select("listing", F.explode_outer("tokens").alias("word"))
        .filter(F.isnotnull("word"))
        .groupBy("word")
        .agg(
            F.count_if(F.col("listing") == 0).alias("count"),
            F.count_if(F.col("listing") == 1).alias("n_documents"),
        )
    )


def top_words(lines: DataFrame, k: int = 100) -> DataFrame:
    """Return the ``k`` most frequent words with their rank and cumulative share of all words."""
    counts = count_words(split_words(lines))
    total = counts.agg(F.sum("count")).scalar()
    running_total = F.sum("count").over(Window.orderBy("place"))
    return top_k_with_rank(counts, "count", "word", k).withColumn(
        "cumulative_share", running_total / total
    )


def compute_tf_idf(lines: DataFrame) -> DataFrame:
    """Compute TF-IDF per word and ``file_name`` as ``count * ln(total files / n_files)``."""
    term_freqs = spill(split_words(lines).groupBy("file_name", "word").count())
    doc_freqs = term_freqs.groupBy("word").agg(F.count("*").alias("n_files"))
    total_files = lines.agg(F.count_distinct("file_name")).scalar()
    weight = F.col("count") * F.ln(total_files / F.col("n_files"))
    return skew_join(term_freqs, doc_freqs, ["word"]).select(
        "file_name", "word", "count", "n_files", weight.alias("weight")
    )


def count_bigrams(lines: DataFrame) -> DataFrame:
    """Count bigrams within lines, with their ``share`` of all bigrams with the same first word."""
    words = F.col("words")
    n_bigrams = F.greatest(F.array_size(words) - 1, F.lit(0))
    bigrams = F.arrays_zip(
        F.slice(words, 1, n_bigrams).alias("first_word"),
        F.slice(words, 2, n_bigrams).alias("second_word"),
    )
    counts = spill(
        lines.select(words_of(F.col("line")).alias("words"))
        .select(F.inline(bigrams))
        .groupBy("first_word", "second_word")
        .count()
    )
    totals = counts.groupBy("first_word").agg(F.sum("count").alias("total"))
    return skew_join(counts, totals, ["first_word"]).select(
        "first_word",
        "second_word",
        "count",
        (F.col("count") / F.col("total")).alias("share"),
    )


def estimate_vocabulary_sizes(lines: DataFrame) -> DataFrame:
    """Return the exact word count and approximate distinct word count, per file and overall.

    The overall estimate merges the files' HyperLogLog sketches, so the text is read once.
    """
    per_file = (
        lines.select(
            "file_name", F.explode_outer(words_of(F.col("line"))).alias("word")
        )
        .groupBy("file_name")
        .agg(
            F.count("word").alias("n_words"),
            F.hll_sketch_agg("word", _VOCABULARY_SKETCH_BITS).alias("sketch"),
        )
    )
    overall = per_file.agg(
        F.sum("n_words").alias("n_words"), F.hll_union_agg("sketch").alias("sketch")
    )
    return (
        per_file.withColumn("scope", F.lit("file"))
        .unionByName(
            overall.withColumn("scope", F.lit("all")), allowMissingColumns=True
        )
        .select(
            "scope",
            "file_name",
            F.zeroifnull("n_words").alias("n_words"),
            F.hll_sketch_estimate("sketch").alias("distinct_estimate"),
        )
    )


def estimate_frequent_words(
    lines: DataFrame, min_share: float = 0.001, error: float = 0.0002
) -> DataFrame:
    """Find words that make up at least ``min_share`` of the text, without shuffling the vocabulary.

    Each task builds a fixed-size frequent-items sketch. Counts are never underestimated, and are
    overestimated by at most ``error * total_words``, so words within that margin of the threshold
    may be false positives.
    """
    if not 0 < error < min_share:
        raise ValueError("error must be above 0 and below min_share.")
    max_items_tracked = math.ceil(3.5 / error)
    max_candidates = math.ceil(1 / (min_share - error))
    merged = (
        split_words(lines)
        .withColumn("task", F.spark_partition_id() % _SKETCH_MERGE_TASKS)
        .groupBy("task")
        .agg(
            F.expr(f"approx_top_k_accumulate(word, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("n_words"),
        )
        # Group by a constant so that Spark doesn't try to combine zero sketches on empty input.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
                "sketch"
            ),
            F.sum("n_words").alias("total_words"),
        )
    )
    candidates = F.inline(F.expr(f"approx_top_k_estimate(sketch, {max_candidates})"))
    return merged.select(
        candidates.alias("word", "count_estimate"), "total_words"
    ).filter(F.col("count_estimate") / F.col("total_words") >= min_share)
