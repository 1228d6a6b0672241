"""A merge-on-read Parquet table with one row per key and incremental upserts."""

import operator
from collections import deque
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from batchlens.operators.lineage import spill
from batchlens.operators.membership import build_bloom_filter_predicate
from batchlens.operators.ordering import deduplicate_by_key
from batchlens.sources import files
from batchlens.sources.versions import VersionedFolder

DEFAULT_BUCKETS = 16

# Maps each partition to the versions that hold its rows: the base first, then its deltas.
Layers = dict[str, list[str]]


def hash_bucket_expr(keys: Sequence[str], n_buckets: int = DEFAULT_BUCKETS) -> str:
    """Return a hash-bucket expression to use as ``part`` for keys that are not time-ordered."""
    return f"pmod(xxhash64({', '.join(keys)}), {n_buckets})"


class KeyedTable:
    """A partitioned table that stores each partition as a base plus deltas.

    ``part`` is an SQL partition expression that maps the keys to a small integer, such as their
    month or hash bucket; it is fixed when the table is created. An update reads only the partitions
    of its keys and writes only the changed rows. Once a partition has ``compact_after`` deltas,
    they are compacted into one, or into the base if they have reached half its size. Keys must not
    be null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        part: str | None = None,
        compact_after: int = 8,
    ):
        self.spark = spark
        self.keys = list(keys)
        self.compact_after = compact_after
        self._folder = VersionedFolder(spark, path)
        self._part = self._notes().get("part") or part or hash_bucket_expr(keys)
        # The versions that readers of the last few commits may still be using.
        self._in_use: deque[set[str]] = deque(maxlen=compact_after)

    def version(self) -> int | None:
        """Return the version number, which increases with each commit, or None before the first."""
        latest = self._folder.latest()
        return latest.number if latest else None

    def exists(self) -> bool:
        return self.version() is not None

    def read(self) -> DataFrame:
        """Return the current row for every key."""
        if not self.exists():
            raise FileNotFoundError(f"There is no table in {self._folder.path}.")
        return self._overlay(self._notes()["layers"])

    def matching(self, df: DataFrame) -> DataFrame:
        """Look up current rows by the keys in ``df``, which is read twice. The table must exist."""
        counts_df = df.select(F.expr(self._part).alias("part")).groupBy("part").count()
        row_counts = {str(part): n_rows for part, n_rows in counts_df.collect()}
        layers = {
            part: versions
            for part, versions in self._notes()["layers"].items()
            if part in row_counts
        }
        stored_df = self._overlay(layers)
        keys_df = df.filter(self._is_in(layers)).select(self.keys)
        cast_keys_df = keys_df.select(
            [F.col(k).try_cast(stored_df.schema[k].dataType) for k in self.keys]
        )
        prefiltered_df = stored_df.filter(
            build_bloom_filter_predicate(
                cast_keys_df, sum(row_counts[part] for part in layers)
            )
        )
        return prefiltered_df.join(keys_df, self.keys, "left_semi")

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch was already applied, as can happen after a restart."""
        last_batch_id = self._notes().get("batch_id")
        if last_batch_id is not None and batch_id < last_batch_id:
            raise ValueError(
                f"{self._folder.path} is at batch {last_batch_id}, ahead of this stream."
            )
        return batch_id == last_batch_id

    def changes(self, source_df: DataFrame, precedence: Sequence[str]) -> DataFrame:
        """Return each key's top-ranked source row, unless the stored row outranks or equals it.

        Rows are ranked by the ``precedence`` columns in order; equality compares all values.
        """
        deduped_df = deduplicate_by_key(source_df, self.keys, precedence)
        if not self.exists():
            return deduped_df
        deduped_df = spill(deduped_df)
        value_cols = [name for name in deduped_df.columns if name not in self.keys]
        stored_df = self.matching(deduped_df).select(
            *self.keys, F.struct(*value_cols).alias("_stored")
        )
        is_changed = reduce(
            operator.or_,
            (~F.equal_null(name, f"_stored.{name}") for name in value_cols),
        )
        takes_precedence = F.struct(*precedence) >= F.struct(
            *(f"_stored.{name}" for name in precedence)
        )
        joined_df = deduped_df.join(stored_df, self.keys, "left")
        return joined_df.filter(
            F.isnull("_stored") | (takes_precedence & is_changed)
        ).select(deduped_df.columns)

    def merge(self, source_df: DataFrame, precedence: Sequence[str]) -> None:
        """Upsert the :meth:`changes`. Idempotent: merging the same rows again commits nothing."""
        self.upsert(self.changes(source_df, precedence))

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Atomically upsert ``df`` and record ``batch_id``. Expects at most one row per key."""
        layers = self._commit(df, self._notes().get("layers", {}), batch_id)
        parts_to_compact = [
            part
            for part, versions in layers.items()
            if len(versions) > self.compact_after
        ]
        if parts_to_compact:
            retained_bases = {
                part: self._base_worth_keeping(part, layers[part])
                for part in parts_to_compact
            }
            layers_to_compact = {
                part: layers[part][len(retained_bases[part]) :]
                for part in parts_to_compact
            }
            self._commit(
                self._overlay(layers_to_compact), layers | retained_bases, batch_id
            )

    def _commit(self, df: DataFrame, layers: Layers, batch_id: int | None) -> Layers:
        """Commit ``df`` on top of ``layers``. Empty commits are skipped, except for the first."""
        staged = self._folder.draft(self._folder.next_number())
        metadata_cols = {
            "table_part": F.expr(self._part),
            "_version": F.lit(staged.number).cast("bigint"),
        }
        output_df = df.withColumns(metadata_cols).hint("rebalance", "table_part")
        output_df.write.partitionBy("table_part").parquet(staged.path)
        written_parts = [
            name.partition("=")[2] for name in files.list_names(self.spark, staged.path)
        ]
        if staged.number and not written_parts:
            files.delete(self.spark, staged.path)
            return layers
        layers = layers | {
            part: [*layers.get(part, []), staged.name] for part in written_parts
        }
        table_metadata = {
            "keys": self.keys,
            "part": self._part,
            "schema": df.schema.jsonValue(),
        }
        self._folder.finish(staged, **table_metadata, batch_id=batch_id, layers=layers)
        self._in_use.append({staged.name}.union(*layers.values()))
        self._folder.discard(
            lambda version: not any(version.name in names for names in self._in_use)
        )
        return layers

    def _base_worth_keeping(self, part: str, versions: list[str]) -> list[str]:
        base_size, *delta_sizes = (
            files.size(self.spark, self._path(part, name)) for name in versions
        )
        return versions[:1] if 2 * sum(delta_sizes) < base_size else []

    def _overlay(self, layers: Layers) -> DataFrame:
        """Merge layers into the latest row per key, shuffling only possibly changed base rows."""
        schema = StructType.fromJson(self._notes()["schema"])
        columns = schema.fieldNames()
        reader = self.spark.read.schema(schema.add("_version", "long"))
        layer_paths = [
            [self._path(part, name) for name in versions]
            for part, versions in layers.items()
        ]
        snapshot_df = reader.parquet(
            *(base for base, *deltas in layer_paths if not deltas)
        )
        if delta_paths := [path for _, *deltas in layer_paths for path in deltas]:
            base_df = reader.parquet(*(base for base, *deltas in layer_paths if deltas))
            delta_df = reader.parquet(*delta_paths)
            delta_keys_df = delta_df.select(self.keys)
            maybe_changed = build_bloom_filter_predicate(
                delta_keys_df, delta_keys_df.count()
            )
            snapshot_df = (
                snapshot_df.unionByName(base_df.filter(~maybe_changed))
                .unionByName(
                    base_df.filter(maybe_changed).join(
                        delta_keys_df, self.keys, "left_anti"
                    )
                )
                .unionByName(deduplicate_by_key(delta_df, self.keys, ["_version"]))
            )
        return snapshot_df.select(columns)

    def _is_in(self, layers: Layers) -> Column:
        """Return a predicate for rows that belong to one of the partitions in ``layers``."""
        return F.expr(self._part).cast("string").isin(list(layers)).eqNullSafe(True)

    def _path(self, part: str, version_name: str) -> str:
        return f"{self._folder.path}/{version_name}/table_part={part}"

    def _notes(self) -> dict:
        latest = self._folder.latest()
        return latest.notes if latest else {}


def read_current_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of any table maintained by one of the jobs or streams."""
    folder = VersionedFolder(spark, path)
    latest = folder.latest()
    if latest and "keys" in latest.notes:
        return KeyedTable(spark, path, latest.notes["keys"]).read()
    return folder.read()
