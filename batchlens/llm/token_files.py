"""A binary file format for token ids that stores the 256 most frequent ids in one byte each.

Token ids are mapped to their frequency rank in the corpus and encoded with Stream VByte. The output
directory holds shards named ``part-<part>-<number>.tokens``, which sort in document order, and
``_manifest.json``, which is written last. The manifest contains ``id_of_rank`` and each partition's
global token offset (``start``) and ``n_shards``. Shard layout (all integers are little-endian):

========  =====================================================================================
header    ``RANKVB01``, then five int64: partition id, token offset within the partition,
          document count, null ``doc_id`` count (those documents come first), token count
index     the int64 ``doc_id`` of each document, then the uint32 token count of each
control   one byte per four tokens
data      one to four bytes per token
========  =====================================================================================
"""

import json
import re
import struct
import uuid
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.llm import stream_vbyte
from batchlens.llm.batches import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    iter_chunks,
    map_batches,
    raw_bytes,
)
from batchlens.llm.corpus import with_row_numbers, select_texts
from batchlens.llm.tokenizer import TOKEN_ID_DTYPE, Encoder, Vocabulary, shared_encoder
from batchlens.session import scratch_scope
from batchlens.sources import files

_MANIFEST = "_manifest.json"
_MAGIC = b"RANKVB01"
_HEADER = struct.Struct("<8s5q")


def write_token_files(
    docs: DataFrame,
    vocabulary: Vocabulary,
    path: str,
    end_id: int,
    shard_tokens: int = 1 << 22,
) -> None:
    """Write each row's token ids, followed by ``end_id``, to a new directory in ``doc_id`` order.

    Null or empty text is written as just ``end_id``. Null ids sort first. Rows with duplicate ids
    are all written in a deterministic order, and a skewed id is spread across tasks. A shard is
    closed after the document that brings it to at least ``shard_tokens`` tokens.

    The corpus is tokenized once and shuffled once. Shards are committed atomically under
    deterministic names, so task retries are idempotent. Executors access ``path`` through PyArrow.
    """
    spark = docs.sparkSession
    files.require_path_absent(spark, path)
    n_ids = max(Encoder(vocabulary).n_ids, end_id + 1)
    id_type = np.min_scalar_type(n_ids - 1)
    with scratch_scope(spark):
        options = {"vocabulary": vocabulary, "end_id": end_id, "id_type": id_type}
        encoded = map_batches(
            select_texts(docs), _encode_batches, "doc_id bigint, ids binary", **options
        )
        encoded = with_row_numbers(
            encoded.withColumn("checksum", F.xxhash64("ids")), compression="zstd"
        )
        # The row number only breaks ties between identical rows, so the order is deterministic.
        sort_keys = "doc_id", "checksum", "row_number"
        id_of_rank = _ids_by_frequency(encoded, n_ids, id_type)
        write_stats = map_batches(
            encoded.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
            _write_part,
            "part int, n_shards int, n_tokens bigint",
            folder=files.make_folder(spark, path),
            rank_of_id=np.argsort(id_of_rank).astype(id_type),
            shard_tokens=shard_tokens,
        )
        parts = sorted(write_stats.collect())
    starts = accumulate((part.n_tokens for part in parts), initial=0)
    manifest = {
        "id_of_rank": id_of_rank.tolist(),
        "parts": [
            part.asDict() | {"start": start} for part, start in zip(parts, starts)
        ],
    }
    files.write_text(spark, f"{path}/{_MANIFEST}", json.dumps(manifest))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(doc_id, start, n_tokens, ids)`` for each document in a directory of shards.

    ``start`` is the document's global token offset, and ``ids`` holds its token ids packed as
    little-endian uint32. Fails if the write did not complete or a shard is missing or truncated.
    """
    manifest = json.loads(files.read_text(spark, f"{path}/{_MANIFEST}"))
    shards = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.tokens").load(path)
    )
    found = shards.count()
    expected = sum(part["n_shards"] for part in manifest["parts"])
    if found != expected:
        raise ValueError(f"{path} has {found} shards instead of {expected}.")
    return map_batches(
        shards.select("content"),
        _read_shards,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
        id_of_rank=np.array(manifest["id_of_rank"], TOKEN_ID_DTYPE),
        part_starts={part["part"]: part["start"] for part in manifest["parts"]},
    )


def _encode_batches(
    batches: Batches, vocabulary: Vocabulary, end_id: int, id_type: np.dtype
) -> Batches:
    encoder = shared_encoder(vocabulary)
    for chunk in iter_chunks(batches):
        ids, offsets = encoder.encode(chunk["text"], end_id)
        packed_ids = to_binary_array(ids.astype(id_type), offsets)
        yield pa.record_batch({"doc_id": chunk["doc_id"], "ids": packed_ids})


def _ids_by_frequency(encoded: DataFrame, n_ids: int, id_type: np.dtype) -> np.ndarray:
    """Return all vocabulary ids sorted by descending corpus frequency, breaking ties by id."""
    partial_counts = map_batches(
        encoded.select("ids"),
        _count_ids,
        "id bigint, n bigint",
        n_ids=n_ids,
        id_type=id_type,
    )
    totals = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_ids, np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return np.argsort(-counts, kind="stable")


def _count_ids(batches: Batches, n_ids: int, id_type: np.dtype) -> Batches:
    counts = np.zeros(n_ids, np.int64)
    for chunk in iter_chunks(batches, "ids"):
        counts += np.bincount(raw_bytes(chunk["ids"])[0].view(id_type), minlength=n_ids)
    seen_ids = np.flatnonzero(counts)
    yield pa.record_batch({"id": seen_ids, "n": counts[seen_ids]})


def _write_part(
    batches: Batches, folder: str, rank_of_id: np.ndarray, shard_tokens: int
) -> Batches:
    filesystem, root = pyarrow.fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))
    part = TaskContext.get().partitionId()
    n_shards = 0
    n_tokens = 0
    for docs in _iter_shards(batches, shard_tokens * rank_of_id.itemsize):
        data, offsets = raw_bytes(docs["ids"])
        ranks = rank_of_id[data.view(rank_of_id.dtype)]
        doc_ids = docs["doc_id"]
        temp_path = f"{root}/_{uuid.uuid4().hex}.draft"
        with filesystem.open_output_stream(temp_path) as shard:
            counts = len(doc_ids), doc_ids.null_count, len(ranks)
            shard.write(_HEADER.pack(_MAGIC, part, n_tokens, *counts))
            shard.write(doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes())
            shard.write((np.diff(offsets) // ranks.itemsize).astype("<u4").tobytes())
            shard.writelines(stream_vbyte.encode(ranks))
        filesystem.move(temp_path, f"{root}/part-{part:07d}-{n_shards:05d}.tokens")
        n_shards = n_shards + 1
        n_tokens = n_tokens + len(ranks)
    yield pa.record_batch(
        {
            "part": np.int32([part]),
            "n_shards": np.int32([n_shards]),
            "n_tokens": [n_tokens],
        }
    )


def _iter_shards(batches: Batches, shard_bytes: int) -> Iterator[pa.RecordBatch]:
    """Regroup rows into shards whose boundaries are independent of the input batch boundaries."""
    buffered, remaining_bytes = [], shard_bytes
    for batch in batches:
        while batch.num_rows:
            offsets = raw_bytes(batch["ids"])[1]
            n_rows = min(int(np.searchsorted(offsets, remaining_bytes)), batch.num_rows)
            buffered.append(batch.slice(0, n_rows))
            batch = batch.slice(n_rows)
            remaining_bytes = remaining_bytes - offsets[n_rows]
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffered)
                buffered, remaining_bytes = [], shard_bytes
    if buffered:
        yield pa.concat_batches(buffered)


def _read_shards(
    batches: Batches, id_of_rank: np.ndarray, part_starts: dict[int, int]
) -> Batches:
    for content in (
        value.as_buffer() for batch in batches for value in batch["content"]
    ):
        magic, part, start, n_docs, n_null_ids, n_tokens = _HEADER.unpack_from(content)
        if magic != _MAGIC:
            raise ValueError("A file in the folder is not a shard of token ids.")
        sizes = [
            _HEADER.size,
            8 * n_docs,
            4 * n_docs,
            stream_vbyte.n_control_bytes(n_tokens),
        ]
        sections = np.split(np.frombuffer(content, np.uint8), np.cumsum(sizes))
        _, doc_ids, lengths, controls, data = sections
        offsets = lengths_to_offsets(lengths.view("<u4"))
        docs = {
            "doc_id": pa.array(
                doc_ids.view("<i8"), mask=np.arange(n_docs) < n_null_ids
            ),
            "start": part_starts[part] + start + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": to_binary_array(
                id_of_rank[stream_vbyte.decode(controls, data, n_tokens)], offsets
            ),
        }
        yield from iter_chunks([pa.record_batch(docs)], "ids")
