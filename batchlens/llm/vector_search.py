"""Exact top-k inner product search using a vector-approximation file (Weber et al., 1998).

The index stores blocks of vectors, each quantized to a cell of a grid with 256 steps per dimension.
Scanning the cells gives an upper bound for every score. Candidates are then scored exactly, in
descending order of bound, until none of the rest can enter the top k. A higher score corresponds to
a shorter distance, so the score upper bounds used here correspond to distance lower bounds.
"""

import math
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchlens.llm.batches import Batches, map_batches, segment_positions
from batchlens.llm.corpus import with_row_numbers
from batchlens.operators.lineage import spill
from batchlens.session import new_scratch_path

_GRID_STEPS = 256
_BLOCK_COMPONENTS = 1 << 19
# Limits how many bounds, and how many exact vector components, a task holds in memory at once.
_VALUES_PER_CHUNK = 1 << 21
_NO_SCORE = np.iinfo(np.int64).min + 1
_NO_ID = np.iinfo(np.int64).max

_BLOCKS_SCHEMA = (
    "ids binary, origin binary, widths binary, cells binary, vectors binary"
)
_NEIGHBOURS_SCHEMA = "query_id bigint, rank int, vec_id bigint, score bigint"


class VectorBlock(NamedTuple):
    """A block of exact vectors and their quantized grid cells.

    Each component lies in ``[origin + cell * width, origin + (cell + 1) * width)``.
    """

    ids: np.ndarray
    origin: np.ndarray
    widths: np.ndarray
    cells: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> Self:
        origin = vectors.min(axis=0)
        widths = (vectors.max(axis=0) - origin) // _GRID_STEPS + 1
        cells = ((vectors - origin) // widths).astype(np.uint8)
        min_dtype = np.min_scalar_type(-np.abs(vectors).max() - 1)
        return cls(ids, origin, widths, cells, vectors.astype(min_dtype))

    @classmethod
    def stored(cls, batch: pa.RecordBatch, row: int) -> Self:
        *metadata, cells, vectors = (
            batch[name][row].as_buffer() for name in cls._fields
        )
        ids, origin, widths = (np.frombuffer(buffer, np.int64) for buffer in metadata)
        shape = (len(ids), len(origin))
        dtype = f"i{len(vectors) // len(cells)}"
        cells = np.ndarray(shape, np.uint8, cells)
        vectors = np.ndarray(shape, dtype, vectors)
        return cls(ids, origin, widths, cells, vectors)


def quantize_embeddings(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``(vec_id, vector)``, quantizing each ``embedding`` component to ``floor(scale * x)``.

    Integer scores are exact, so ties are well defined. A row is dropped if its id or vector is
    null, or if the vector is empty, has a null or non-finite component, or has a squared norm that
    would overflow a 64-bit integer.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    # The norm check also rejects nulls and NaN: nulls propagate, and Spark orders NaN highest.
    squared_norm = F.aggregate(
        scaled, F.lit(0.0), lambda acc, x: acc + F.pow(F.abs(x) + 1, 2)
    )
    is_valid = (
        F.isnotnull("vec_id") & (F.size("embedding") > 0) & (squared_norm < 2.0**63)
    )
    vector = F.transform(scaled, lambda x: F.floor(x)).alias("vector")
    return embeddings.filter(is_valid).select(F.col("vec_id").cast("bigint"), vector)


def build_approximation_index(vectors: DataFrame) -> DataFrame:
    """Build the index from the output of :func:`quantize_embeddings`.

    The result has one row per block and can be saved like any other table.
    """
    return map_batches(
        vectors.select("vec_id", "vector"), _build_blocks, _BLOCKS_SCHEMA
    )


def find_nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    components_per_pass: int = 1 << 22,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for up to ``k`` top-scoring vectors per query.

    ``queries`` is the output of :func:`quantize_embeddings`. Ties are broken by ascending id.
    Vectors with the query's own id or a different dimension are skipped. Neither queries nor
    results are deduplicated.

    The index is never shuffled. Queries are broadcast in batches of about ``components_per_pass``
    components, with one index scan per batch, so the number of queries is not limited by memory.
    """
    spark = index.sparkSession
    queries = with_row_numbers(queries.select("vec_id", "vector"))
    n_components = queries.agg(F.sum(F.size("vector") + k)).first()[0] or 0
    n_passes = math.ceil(n_components / components_per_pass)
    if not n_passes:
        return spark.createDataFrame([], _NEIGHBOURS_SCHEMA)
    index = spill(index) if n_passes > 1 else index
    path = new_scratch_path(spark, "neighbours")
    window = Window.partitionBy("row_number").orderBy(F.desc("score"), "vec_id")
    for pass_idx in range(n_passes):
        query_batch = queries.filter(
            F.pmod(F.xxhash64("row_number"), n_passes) == pass_idx
        )
        queries_bc = spark.sparkContext.broadcast(query_batch.toArrow())
        schema = "row_number bigint, query_id bigint, vec_id bigint, score bigint"
        matches = map_batches(index, _search_partition, schema, queries=queries_bc, k=k)
        ranked = matches.withColumn("rank", F.row_number().over(window)).filter(
            F.col("rank") <= k
        )
        ranked.write.mode("append").parquet(path)
        queries_bc.destroy()
    return spark.read.schema(_NEIGHBOURS_SCHEMA).parquet(path)


class TopKAccumulator:
    """Running top ``k`` scores and vector ids for each query, in descending score order."""

    def __init__(self, queries: pa.Table, k: int):
        self._row_numbers = queries["row_number"].to_numpy()
        self._query_ids = queries["vec_id"].to_numpy()
        self._queries = _to_matrix(queries)
        self._scores = np.full((len(queries), k), _NO_SCORE)
        self._ids = np.full((len(queries), k), _NO_ID)
        self._k = k
        self.n_vectors_read = 0

    def scan(self, block: VectorBlock) -> None:
        cells = block.cells.T.astype(np.float64)
        chunk_size = max(
            1, _VALUES_PER_CHUNK // max(len(block.ids), self._k * len(block.origin))
        )
        for start in range(0, len(self._queries), chunk_size):
            rows = np.arange(start, min(start + chunk_size, len(self._queries)))
            self._refine(block, rows, *self._candidates(block, cells, rows))

    def to_batch(self) -> pa.RecordBatch:
        rows, ranks = np.nonzero(self._scores > _NO_SCORE)
        return pa.record_batch(
            {
                "row_number": self._row_numbers[rows],
                "query_id": self._query_ids[rows],
                "vec_id": self._ids[rows, ranks],
                "score": self._scores[rows, ranks],
            }
        )

    def _candidates(self, block: VectorBlock, cells: np.ndarray, rows: np.ndarray):
        """Return query indices, vector indices and upper bounds of the pairs left after pruning.

        Pairs are sorted by query, then by descending upper bound.
        """
        queries = self._queries[rows].astype(np.float64)
        max_abs = np.abs(block.origin) + _GRID_STEPS * block.widths
        fp_error = (
            np.abs(queries) @ max_abs * (len(max_abs) + 4) * np.finfo(np.float64).eps
        )
        max_error = np.abs(queries) @ (block.widths - 1) + 2 * fp_error
        offset = (
            queries @ block.origin
            + np.maximum(queries, 0) @ (block.widths - 1)
            + fp_error
        )
        upper = (queries * block.widths) @ cells
        upper += offset[:, None]
        upper[self._query_ids[rows, None] == block.ids] = -np.inf
        cutoff = self._scores[rows, -1].astype(np.float64)
        if len(block.ids) > self._k and (self._scores[rows, -1] == _NO_SCORE).any():
            cutoff = np.maximum(
                cutoff, np.partition(upper, -self._k)[:, -self._k] - max_error
            )
        q_idx, v_idx = np.nonzero(upper >= cutoff[:, None])
        order = np.lexsort((-upper[q_idx, v_idx], q_idx))
        return rows[q_idx[order]], v_idx[order], upper[q_idx, v_idx][order]

    def _refine(self, block: VectorBlock, rows, q_idx, v_idx, upper) -> None:
        """Score candidates exactly in growing batches until no bound reaches the kth best score."""
        max_batch_size = max(
            self._k, _VALUES_PER_CHUNK // (len(rows) * len(block.origin))
        )
        batch_size = self._k
        while len(q_idx):
            mask = segment_positions(np.bincount(q_idx - rows[0])) < batch_size
            scores = np.einsum(
                "ij,ij->i", self._queries[q_idx[mask]], block.vectors[v_idx[mask]]
            )
            self._admit(rows, q_idx[mask], block.ids[v_idx[mask]], scores)
            self.n_vectors_read += len(scores)
            remaining = ~mask & (upper >= self._scores[q_idx, -1])
            q_idx = q_idx[remaining]
            v_idx = v_idx[remaining]
            upper = upper[remaining]
            batch_size = min(2 * batch_size, max_batch_size)

    def _admit(self, rows, q_idx, ids, scores) -> None:
        q_idx = np.concatenate([np.repeat(rows, self._k), q_idx])
        ids = np.concatenate([self._ids[rows].ravel(), ids])
        scores = np.concatenate([self._scores[rows].ravel(), scores])
        order = np.lexsort((ids, -scores, q_idx))
        topk = order[segment_positions(np.bincount(q_idx - rows[0])) < self._k].reshape(
            -1, self._k
        )
        self._ids[rows], self._scores[rows] = ids[topk], scores[topk]


def _search_partition(batches: Batches, queries: Broadcast, k: int) -> Batches:
    accumulators = {
        dim: TopKAccumulator(group, k)
        for dim, group in _group_by_dimension(queries.value).items()
    }
    for batch in batches:
        for row in range(batch.num_rows):
            block = VectorBlock.stored(batch, row)
            if len(block.origin) in accumulators:
                accumulators[len(block.origin)].scan(block)
    yield from (acc.to_batch() for acc in accumulators.values())


def _build_blocks(batches: Batches) -> Batches:
    for batch in batches:
        for dim, group in _group_by_dimension(batch).items():
            block_size = max(1, _BLOCK_COMPONENTS // dim)
            for start in range(0, len(group), block_size):
                chunk = group.slice(start, block_size)
                block = VectorBlock.of(chunk["vec_id"].to_numpy(), _to_matrix(chunk))
                yield pa.record_batch(
                    [[array.tobytes()] for array in block], names=block._fields
                )


def _group_by_dimension(table: pa.Table | pa.RecordBatch) -> dict:
    dims = pc.list_value_length(table["vector"])
    return {
        dim: table.filter(pc.equal(dims, dim)) for dim in pc.unique(dims).to_pylist()
    }


def _to_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return pc.list_flatten(table["vector"]).to_numpy().reshape(len(table), -1)
