"""Tokenization and word frequency queries over plain text."""

from pyspark.sql import DataFrame, SparkSession

from batchlens.operators import words
from batchlens.operators.ordering import top_k
from batchlens.sources.tables import read_table, ensure_min_partitions


def _load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read_table(spark, data_dir, "text_lines"))


def _tokens_sql(lines: str) -> str:
    return f"""
SELECT * EXCLUDE (line), unnest(string_split(rtrim(line, ' '), ' ')) AS word
FROM {lines}
WHERE line = '' OR rtrim(line, ' ') <> ''
"""


TOKENS_SQL = _tokens_sql("text_lines")
_WORDS = f"words AS (SELECT * FROM ({TOKENS_SQL}) WHERE word <> '')"


def tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each line, returning one row per token."""
    return words.tokenize(read_table(spark, data_dir, "text_lines"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each token."""
    return words.count_words(tokens(spark, data_dir))


TOKEN_COUNTS_SQL = f"SELECT word, count(*) AS count FROM ({TOKENS_SQL}) GROUP BY word"


def top_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent tokens."""
    return top_k(token_counts(spark, data_dir), "count", "word")


TOP_TOKENS_SQL = f"{TOKEN_COUNTS_SQL} ORDER BY count DESC, word LIMIT 100"


def document_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each token's count and document frequency across multi-line documents."""
    return words.count_document_words(
        ensure_min_partitions(read_table(spark, data_dir, "documents"))
    )


DOCUMENT_WORD_COUNT_SQL = rf"""
WITH lines AS (
    SELECT doc_id,
           unnest(string_split_regex(regexp_replace(text, '(\r\n?|\n)$', ''), '\r\n?|\n')) AS line
    FROM documents
    WHERE text <> ''
)
SELECT word, count(*) AS count, count(DISTINCT doc_id) AS n_documents
FROM ({_tokens_sql("lines")})
GROUP BY word
"""


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent words with their cumulative share of the total word count."""
    return words.top_words(read_table(spark, data_dir, "text_lines"))


TOP_WORDS_SQL = f"""
WITH {_WORDS}
SELECT CAST(row_number() OVER by_count AS INTEGER) AS place, word, count,
       sum(count) OVER by_count / sum(count) OVER () AS cumulative_share
FROM (SELECT word, count(*) AS count FROM words GROUP BY word)
WINDOW by_count AS (ORDER BY count DESC, word)
ORDER BY place
LIMIT 100
"""


def word_file_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF weight of each word in each file."""
    return words.compute_tf_idf(_load_lines(spark, data_dir))


WORD_FILE_WEIGHTS_SQL = f"""
WITH {_WORDS}
SELECT *, count * ln((SELECT count(DISTINCT file_name) FROM text_lines) / n_files) AS weight
FROM (
    SELECT file_name, word, count(*) AS count, count(*) OVER (PARTITION BY word) AS n_files
    FROM words
    GROUP BY file_name, word
)
"""


def word_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bigrams, with the conditional probability of the second word given the first."""
    return words.count_bigrams(_load_lines(spark, data_dir))


WORD_PAIR_COUNTS_SQL = """
WITH pairs AS (
    SELECT unnest(words) AS first_word, unnest(words[2:]) AS second_word
    FROM (SELECT regexp_extract_all(line, '[^ ]+') AS words FROM text_lines)
)
SELECT first_word, second_word, count(*) AS count,
       count(*) / sum(count(*)) OVER (PARTITION BY first_word) AS share
FROM pairs
WHERE second_word IS NOT NULL
GROUP BY first_word, second_word
"""


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct word count per file and for the whole corpus."""
    return words.estimate_vocabulary_sizes(read_table(spark, data_dir, "text_lines"))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words that make up at least 0.1% of the corpus, with approximate counts."""
    return words.estimate_frequent_words(read_table(spark, data_dir, "text_lines"))
