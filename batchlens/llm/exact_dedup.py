"""Exact deduplication, using counting quotient filters to find duplicate candidates.

Texts are duplicates if they match after removing whitespace. Each partition counts short
fingerprints of its texts, with one filter per fingerprint range. The filters for a range are merged
in a single task, where even a text with a billion duplicates is one counter per partition. Only
documents whose fingerprint occurs more than once are then grouped by their actual bytes, so a
fingerprint collision costs an extra comparison but never drops a document.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.llm.batches import (
    WHITESPACE,
    Batches,
    as_bytes,
    map_batches,
    map_groups,
    run_starts,
)
from batchlens.llm.corpus import (
    select_representatives,
    filter_kept_rows,
    with_row_numbers,
    row_key,
    text,
)
from batchlens.llm.quotient_filter import CountingQuotientFilter
from batchlens.operators.lineage import store_with_metrics, spill
from batchlens.operators.skew import broadcast_if_small

_DIGEST_BITS = 60
# A range holds about 2^20 fingerprints, and a task buffers at most about 2^22 before flushing.
_RANGE_BITS = 20
_HELD_FINGERPRINTS = 1 << 22
_LEAST_RANGES_BITS = 4


def exact_duplicates(docs: DataFrame, extra_bits: int = 12) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row.

    Exactly one row per duplicate group is ``kept``: the one with the most code points, then the
    smallest id, nulls last. Null, empty and blank texts are all equal, and repeated rows count as
    duplicates. The digest is computed on the text without whitespace. About one in
    ``2 ** extra_bits`` unique texts is a false positive and is compared unnecessarily.
    """
    digests = _compute_digests(docs)
    candidates = _find_duplicate_candidates(digests, extra_bits)
    unique = digests.join(candidates, "row_key", "left_anti").select(
        "row_key.doc_id", "row_key.doc_id", F.lit(1), F.lit(True), "text_sha256"
    )
    resolved = _resolve_duplicates(docs, candidates).select(
        "row_key.doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )
    return resolved.union(unique)


def drop_exact_duplicates(docs: DataFrame, extra_bits: int = 12) -> DataFrame:
    """Return the rows of ``docs`` that :func:`exact_duplicates` marks as kept."""
    return filter_kept_rows(
        docs,
        _resolve_duplicates(
            docs, _find_duplicate_candidates(_compute_digests(docs), extra_bits)
        ),
    )


def _text_without_whitespace() -> Column:
    return F.regexp_replace(text(), WHITESPACE + "+", "")


def _digest(normalized_text: Column) -> Column:
    return F.sha2(normalized_text, 256).alias("text_sha256")


def _compute_digests(docs: DataFrame) -> DataFrame:
    return spill(docs.select(row_key(), _digest(_text_without_whitespace())))


def _find_duplicate_candidates(digests: DataFrame, extra_bits: int) -> DataFrame:
    """Return the keys of the rows whose fingerprint occurs more than once."""
    row_count_bits = digests.count().bit_length()
    range_bits = max(row_count_bits - _RANGE_BITS, _LEAST_RANGES_BITS)
    bits = min(max(row_count_bits + extra_bits, range_bits + 1), _DIGEST_BITS)
    prefix = F.conv(F.substring("text_sha256", 1, _DIGEST_BITS // 4), 16, 10).cast(
        "bigint"
    )
    rows = digests.withColumn("fingerprint", F.shiftright(prefix, _DIGEST_BITS - bits))

    fingerprints = rows.select("fingerprint")
    low_bits = bits - range_bits
    filters = map_batches(
        fingerprints, _count_fingerprints, "range bigint, filter binary", bits=low_bits
    )
    repeated = map_groups(
        filters, ["range"], _repeated_fingerprints, "fingerprint bigint", bits=low_bits
    )
    keys = rows.join(repeated, "fingerprint", "left_semi").select("row_key").distinct()
    keys, metrics = store_with_metrics(spill, keys, keys=F.count("*"))
    return broadcast_if_small(keys, metrics["keys"])


def _resolve_duplicates(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Group the candidates by normalized text and select the row to keep from each group.

    Partial aggregation deduplicates texts within each task before the shuffle. If that check finds
    no digest collisions, rows are selected by digest alone, without shuffling the texts again.
    """
    candidate_docs = docs.select(row_key(), text()).join(
        candidates, "row_key", "left_semi"
    )
    normalized = candidate_docs.select(
        "row_key",
        F.length("text").alias("n_chars"),
        _text_without_whitespace().alias("bare"),
    )
    members = with_row_numbers(normalized.select("*", _digest(F.col("bare"))))
    texts_per_digest = members.groupBy("text_sha256").agg(
        F.count_distinct("bare").alias("n_texts")
    )
    is_collision_free = texts_per_digest.filter("n_texts > 1").count() == 0
    group_cols = ["text_sha256"] if is_collision_free else ["text_sha256", "bare"]
    return select_representatives(members, group_cols, -F.col("n_chars"))


def _count_fingerprints(batches: Batches, bits: int) -> Batches:
    buffer = []
    for batch in batches:
        buffer.append(batch["fingerprint"].to_numpy())
        if sum(map(len, buffer)) >= _HELD_FINGERPRINTS:
            yield _build_filters(np.concatenate(buffer), bits)
            buffer = []
    if buffer:
        yield _build_filters(np.concatenate(buffer), bits)


def _build_filters(fingerprints: np.ndarray, bits: int) -> pa.RecordBatch:
    """Group fingerprints by their high bits and build a filter of the low ``bits`` per group."""
    ranges, suffixes = np.divmod(np.sort(fingerprints), 1 << bits)
    range_starts = np.flatnonzero(run_starts(ranges))
    filters = [
        CountingQuotientFilter.build(suffixes[start:end], bits).to_bytes()
        for start, end in pairwise([*range_starts, len(suffixes)])
    ]
    return pa.record_batch(
        {"range": ranges[range_starts], "filter": pa.array(filters, pa.binary())}
    )


def _repeated_fingerprints(filters: pa.Table, bits: int) -> pa.Table:
    partial_filters = map(
        CountingQuotientFilter.from_bytes, as_bytes(filters["filter"])
    )
    suffixes, counts = CountingQuotientFilter.merge(partial_filters, bits).items()
    return pa.table(
        {"fingerprint": filters["range"][0].as_py() << bits | suffixes[counts > 1]}
    )
