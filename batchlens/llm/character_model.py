"""A character n-gram language model of word spellings in a corpus.

The model predicts each letter of a word, and the end of the word, from the previous three letters.
Its alphabet is the word boundary, a to z, and five buckets shared by all other letters.
"""

import sys
from functools import cache
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.llm.batches import (
    Batches,
    as_bytes,
    lengths_to_offsets,
    iter_chunks,
    map_batches,
)
from batchlens.llm.corpus import text

BOUNDARY_SYMBOL = 0
N_SYMBOLS = 32
NGRAM_ORDER = 4
N_GRAMS = N_SYMBOLS**NGRAM_ORDER


class CharacterBatch(NamedTuple):
    """A batch of case-folded, newline-terminated texts concatenated into one string."""

    string: str
    offsets: np.ndarray
    points: np.ndarray
    symbols: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        lines = [
            utf8.decode(errors="replace").casefold() + "\n" for utf8 in as_bytes(texts)
        ]
        return cls.joined(
            "".join(lines), lengths_to_offsets([len(line) for line in lines])
        )

    @classmethod
    def joined(cls, string: str, offsets: np.ndarray) -> Self:
        code_points = np.frombuffer(string.encode("utf-32-le"), "<u4")
        return cls(string, offsets, code_points, symbol_table()[code_points])

    def grams(self) -> np.ndarray:
        """Return the ID of the n-gram ending at each symbol. Context stops at the word start."""
        ngram_ids = self.symbols.astype(np.int32)
        context = None
        for lag in range(1, NGRAM_ORDER):
            lagged = np.pad(self.symbols, (lag, 0))[: len(ngram_ids)]
            context = (
                lagged if context is None else lagged * (context != BOUNDARY_SYMBOL)
            )
            ngram_ids += context * np.int32(N_SYMBOLS**lag)
        return ngram_ids


class CharacterModel(NamedTuple):
    """Language model that stores the negative log probability of every n-gram."""

    costs: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> Self:
        """Fit with Witten-Bell smoothing: contexts with more distinct successors back off more."""
        counts = np.concatenate([[0.0], counts[1:]])
        probabilities = np.full(N_SYMBOLS, 1 / N_SYMBOLS)
        for order in range(1, NGRAM_ORDER + 1):
            order_counts = counts.reshape(-1, *[N_SYMBOLS] * order).sum(axis=0)
            n_successors = np.maximum(
                np.count_nonzero(order_counts, axis=-1, keepdims=True), 1
            )
            total = order_counts.sum(axis=-1, keepdims=True)
            probabilities = (order_counts + n_successors * probabilities) / (
                total + n_successors
            )
        costs = -np.log(probabilities).ravel().astype(np.float32)
        # Consecutive boundary symbols between words have zero cost.
        costs[0] = 0
        return cls(costs)


def count_ngrams(docs: DataFrame) -> np.ndarray:
    """Count each n-gram across all documents. The result is 8 MiB regardless of corpus size."""
    partial_counts = map_batches(
        docs.select(text()), _count_partition_ngrams, "gram bigint, n bigint"
    )
    totals = partial_counts.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(N_GRAMS, np.int64)
    counts[totals["gram"].to_numpy()] = totals["n"].to_numpy()
    return counts


def boost_ngram_counts(
    counts: np.ndarray, target: np.ndarray, weight: float = 0.25
) -> np.ndarray:
    """Upweight n-grams whose relative frequency in ``target`` is over twice that in ``counts``.

    The added counts sum to ``weight`` times the original total. People obfuscate insults rather
    than ordinary words, so deobfuscation needs a much higher prior on insults than the corpus gives.
    """
    excess = np.maximum(target - 2 * target.sum() / max(counts.sum(), 1) * counts, 0)
    return counts + weight * counts.sum() / max(excess.sum(), 1) * excess


@cache
def symbol_table() -> np.ndarray:
    """Return a lookup table from Unicode code point to model symbol."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    table = np.where(
        np.strings.isalpha(code_points.view("<U1")),
        27 + code_points % 5,
        BOUNDARY_SYMBOL,
    )
    table[ord("a") : ord("z") + 1] = np.arange(1, 27)
    return table.astype(np.uint8)


def _count_partition_ngrams(batches: Batches) -> Batches:
    counts = np.zeros(N_GRAMS, np.int64)
    for chunk in iter_chunks(batches):
        np.add.at(counts, CharacterBatch.of(chunk["text"]).grams(), 1)
    ngram_ids = np.flatnonzero(counts)
    yield pa.record_batch({"gram": ngram_ids, "n": counts[ngram_ids]})
