"""Queries that run each operator with its production settings on a full table in a data directory.

Results contain digests instead of token ids and texts, which makes runs easy to compare. Each
``..._SQL`` constant is the DuckDB reference for the preceding query; the tests compare the two.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.llm.batches import WHITESPACE
from batchlens.llm.corpus import read_corpus_table, read_documents
from batchlens.llm.exact_dedup import exact_duplicates
from batchlens.llm.mixing import MixConfig, mix_counts
from batchlens.llm.packing import tokenize_into_pieces, pack_pieces
from batchlens.llm.secret_scan import KINDS, scan_secrets
from batchlens.llm.simhash import near_duplicates
from batchlens.llm.substring_dedup import remove_repeats
from batchlens.llm.token_counts import count_tokens
from batchlens.llm.token_files import read_token_files, write_token_files
from batchlens.llm.tokenizer import Vocabulary
from batchlens.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from batchlens.llm.vector_search import (
    build_approximation_index,
    quantize_embeddings,
    find_nearest_neighbours,
)
from batchlens.session import new_scratch_path

CONTEXT_TOKENS = 2048
SEQUENCE_TOKENS = 4096
TOXIC_SCORE = 0.5
SOURCE_MIX = MixConfig(weights=(5, 2, 1), total_share=1.5, max_epochs=2)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over the 2,048-token context limit."""
    counts = count_tokens(
        read_documents(spark, data_dir), Vocabulary.read("word_bpe_49k.json")
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours by inner product for every hundredth embedding id."""
    vectors = quantize_embeddings(read_corpus_table(spark, data_dir, "embeddings"))
    return find_nearest_neighbours(
        build_approximation_index(vectors), vectors.filter("vec_id % 100 = 0"), k=10
    )


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE list_bool_and(list_transform(embedding, lambda x: coalesce(isfinite(x), false)))
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON len(q.vector) = len(c.vector) AND q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 10
"""


def stored_token_ids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the corpus as binary token files, then read back each document's location and CRC."""
    output = output or new_scratch_path(spark, "token-files")
    vocabulary = Vocabulary.read("byte_bpe_50k.json")
    write_token_files(read_documents(spark, data_dir), vocabulary, output, end_id=2)
    return _with_checksums(read_token_files(spark, output))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with a digest of the pattern matches."""
    findings = scan_secrets(
        read_documents(spark, data_dir), Vocabulary.read("byte_bpe_50k.tiktoken")
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        labels = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(labels, ",")

    pattern_kinds = "assign", "access", "hex"
    counts = {
        kind: F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
        for kind in KINDS
    }
    return findings.select(
        "doc_id",
        *(counts[kind] for kind in pattern_kinds),
        F.sha2(format_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        counts["random"],
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates by the SimHash of three-word shingles, within Hamming distance 2."""
    return near_duplicates(
        read_documents(spark, data_dir), shingle_words=3, max_distance=2
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept from its exact-duplicate group, ignoring whitespace."""
    return exact_duplicates(read_documents(spark, data_dir))


EXACT_COPIES_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER best_first AS keep_id,
       count(*) OVER (PARTITION BY bare) AS group_size, row_number() OVER best_first = 1 AS kept,
       sha256(bare) AS text_sha256
FROM texts
WINDOW best_first AS (PARTITION BY bare ORDER BY n_chars DESC, doc_id NULLS LAST)
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out from training."""
    scores = score_toxicity(
        read_documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    predicted = (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    return scores.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the documents in ``data_dir``, holding out 20% of the labels."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_toxicity_model(read_documents(spark, data_dir), train_labels)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as repeats of earlier documents, and hash the rest."""
    deduplicated = remove_repeats(read_documents(spark, data_dir), window=13)
    digest = F.sha2(F.trim(F.regexp_replace("text", WHITESPACE + "+", " ")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 4,096-token sequences and return the position of every piece."""
    return sequence_layout(read_documents(spark, data_dir))


def sequence_layout(docs: DataFrame) -> DataFrame:
    vocabulary = Vocabulary.read("word_bpe_49k.json")
    pieces = tokenize_into_pieces(docs, vocabulary, end_id=1, capacity=SEQUENCE_TOKENS)
    return pack_pieces(_with_checksums(pieces), SEQUENCE_TOKENS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a mix of 150% of the corpus, up to two epochs."""
    counts = mix_counts(read_documents(spark, data_dir), SOURCE_MIX)
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return counts.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


# Covers source_mix except for the random sampling. Capping the first sources by size per weight
# leaves the others to share the remaining budget at some level (words per unit of weight). The
# correct level is the maximum of those candidates.
SOURCE_TARGETS_SQL = r"""
WITH sizes AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sizes
    GROUP BY source
), levels AS (
    SELECT (2e0 * sum(source_size) OVER rest - 5e-1 * sum(source_size) OVER ())
           / sum(weight) OVER rest AS level
    FROM sources
    WINDOW rest AS (ORDER BY source_size / weight DESC ROWS UNBOUNDED PRECEDING)
)
SELECT doc_id, size, source_size,
       least(2e0 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM sizes JOIN sources ON sizes.source IS NOT DISTINCT FROM sources.source
"""


def _is_held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def _with_checksums(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
