"""Exact token counts by a two-tier lookup of pre-token lengths, without shuffling any text.

The first tier is a broadcast hash table of frequent pre-tokens, which avoids cold starts on the
workers. Misses fall back to a worker-local cache, and only cache misses reach the tokenizer.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.llm.batches import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    iter_chunks,
    map_batches,
    raw_bytes,
)
from batchlens.llm.byte_table import ByteTable
from batchlens.llm.corpus import text, select_texts
from batchlens.llm.tokenizer import Encoder, Vocabulary, shared_encoder

# Bounds the size of the broadcast table. Longer pre-tokens fall back to the worker-local cache.
_MAX_ENTRY_LENGTH = 256
# Number of counters in each partition's frequency summary per broadcast table entry.
_COUNTERS_PER_ENTRY = 2


class TokenCountTable:
    """A lookup table from distinct pre-tokens to token counts, using about 35 bytes per entry."""

    def __init__(self, pre_tokens: pa.Array, token_counts: np.ndarray):
        values = to_binary_array(
            token_counts.astype(np.int32), np.arange(len(token_counts) + 1)
        )
        self._table = ByteTable(
            len(pre_tokens), len(raw_bytes(pre_tokens)[0]), 4 * len(token_counts)
        )
        self._table.add(pre_tokens, values)

    def get(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token, or -1 if it is not in the table."""
        values = self._table.get(pre_tokens)
        token_counts = np.full(len(pre_tokens), -1)
        token_counts[values.is_valid().to_numpy(False)] = raw_bytes(values)[0].view(
            np.int32
        )
        return token_counts


def build_frequent_count_table(
    docs: DataFrame, vocabulary: Vocabulary, max_entries: int = 100_000
) -> TokenCountTable:
    """Build the first-tier table of the most frequent pre-tokens that occur more than once.

    Frequencies are estimated by merging per-partition summaries. The table only affects which tier
    serves a lookup, never the token counts, so it can be reused across corpora.
    """
    options = {
        "vocabulary": vocabulary,
        "n_counters": _COUNTERS_PER_ENTRY * max_entries,
    }
    top_pre_tokens = (
        map_batches(
            docs.select(text()),
            _summarize_frequencies,
            "pre_token binary, n bigint",
            **options,
        )
        .groupBy("pre_token")
        .agg(F.sum("n").alias("n"))
        .filter("n > 1")
        .orderBy(F.desc("n"), "pre_token")
        .limit(max_entries)
        .toArrow()["pre_token"]
        .combine_chunks()
    )
    return TokenCountTable(top_pre_tokens, Encoder(vocabulary).lengths(top_pre_tokens))


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, count_table: TokenCountTable | None = None
) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens)`` for each row, matching full-text tokenization.

    Both counts are 0 for null or empty text; null and duplicate ids are passed through. If
    ``count_table`` is omitted, it is built from the frequent pre-tokens in ``docs``.
    """
    table = docs.sparkSession.sparkContext.broadcast(
        count_table or build_frequent_count_table(docs, vocabulary)
    )
    schema = "doc_id bigint, n_bytes bigint, n_tokens bigint"
    return map_batches(
        select_texts(docs),
        _count_partition_tokens,
        schema,
        vocabulary=vocabulary,
        table=table,
    )


def _summarize_frequencies(
    batches: Batches, vocabulary: Vocabulary, n_counters: int
) -> Batches:
    encoder = shared_encoder(vocabulary)
    summaries = []
    for chunk in iter_chunks(batches):
        distinct, occurrences, _ = encoder.split(chunk["text"])
        counts = pa.table({"pre_token": distinct, "n": np.bincount(occurrences)})
        summaries.append(
            counts.filter(pc.less_equal(pc.binary_length(distinct), _MAX_ENTRY_LENGTH))
        )
        if sum(map(len, summaries)) > 2 * n_counters:
            summaries = [_merge_summaries(summaries, n_counters)]
    if summaries:
        yield from _merge_summaries(summaries, n_counters).to_batches()


def _merge_summaries(summaries: list[pa.Table], n_counters: int) -> pa.Table:
    """Merge Misra-Gries summaries. Counts are underestimated by at most ``total / n_counters``."""
    sums = pa.concat_tables(summaries).group_by("pre_token", use_threads=False)
    sums = sums.aggregate([("n", "sum")])
    counts = sums["n_sum"].to_numpy()
    if len(counts) > n_counters:
        counts = counts - np.partition(counts, -n_counters - 1)[-n_counters - 1]
    return pa.table({"pre_token": sums["pre_token"], "n": counts}).filter(counts > 0)


def _count_partition_tokens(
    batches: Batches, vocabulary: Vocabulary, table: Broadcast
) -> Batches:
    encoder = shared_encoder(vocabulary)
    for chunk in iter_chunks(batches):
        distinct, occurrences, bounds = encoder.split(chunk["text"])
        token_counts = table.value.get(distinct)
        misses = np.flatnonzero(token_counts < 0)
        token_counts[misses] = encoder.lengths(distinct.take(misses))
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": np.diff(raw_bytes(chunk["text"])[1]),
                "n_tokens": np.diff(
                    lengths_to_offsets(token_counts[occurrences])[bounds]
                ),
            }
        )
