"""A pre-partitioned graph, so that each iteration shuffles only per-page values."""

import math
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.graph.structure import graph_vertices, filter_links
from batchlens.operators.lineage import checkpoint, store_with_metrics, spill
from batchlens.operators.skew import broadcast_if_small
from batchlens.session import bind_to_session, clone_session

# Use one partition per core if each gets at least the minimum number of edges, and more
# partitions than cores if needed to stay within the maximum.
_MIN_PARTITION_EDGES = 25_000
_MAX_PARTITION_EDGES = 5_000_000
# A page is a hub if its out-degree exceeds this fraction of a partition or this absolute limit.
_MAX_SLICE_SHARE = 0.25
_MAX_SLICE_LINKS = 250_000
_MAX_BROADCAST_HUBS = 100_000

_ITERATION_SETTINGS = {
    # With AQE enabled, a checkpoint would lose the plan's output partitioning.
    "spark.sql.adaptive.enabled": False,
    # The joins keep nearly every row, so a Bloom filter would only cost another scan of the links.
    "spark.sql.optimizer.runtime.bloomFilter.enabled": False,
    # Omit stage IDs from class names so that all iterations reuse the same generated code.
    "spark.sql.codegen.useIdInClassName": False,
}


class Graph:
    """Cached adjacency lists for ``edges``. Use as a context manager to unpersist them on exit.

    ``vertices`` holds every ``page`` with its ``out_degree`` and ``in_degree``. It is partitioned
    by page, as are the adjacency lists and any per-page aggregate run by :meth:`checkpoint`. A
    join-propagate-aggregate iteration therefore needs one shuffle, of partial aggregates, and a
    page with a very high in-degree receives one row per task.

    The adjacency list of a hub (a page with a very high out-degree) is split into slices across
    partitions. Its values are replicated to every slice, which costs a second shuffle of values.

    A partition's values are held in memory during the join, so lower ``max_partition_edges`` if
    each value is much larger than a few numbers. With a ``weight`` column, the lists hold structs
    of ``dst`` and that weight.

    Iterations run in a separate session because they need their own SQL configuration.
    """

    def __init__(
        self,
        edges: DataFrame,
        slice_links: int | None = None,
        max_partition_edges: int = _MAX_PARTITION_EDGES,
        weight: str | None = None,
    ):
        self.spark = edges.sparkSession
        self._link = ["dst", weight] if weight else ["dst"]
        # Spill to a table: cache lookups can miss when the cached plan is built on a checkpoint.
        self.edges, counts = store_with_metrics(
            spill,
            edges.select("src", *self._link),
            edges=F.count("*"),
            links=F.count("dst"),
        )
        self.n_links = counts["links"]
        self._partitions = _partition_count(
            self.spark, counts["edges"], max_partition_edges
        )
        # Keep every shuffle co-partitioned with the cached adjacency lists.
        shuffle_conf = {"spark.sql.shuffle.partitions": self._partitions}
        self._session = clone_session(self.spark, _ITERATION_SETTINGS | shuffle_conf)

        slice_links = slice_links or _slice_size(self.n_links // self._partitions)
        vertices = self._own(graph_vertices(self.edges).drop("has_record")).persist()
        self.n_vertices, n_hubs = vertices.agg(
            F.count("*"), F.count_if(F.col("out_degree") > slice_links)
        ).first()
        self.vertices = bind_to_session(vertices, self.spark)
        self._hubs = _hubs(self.vertices, slice_links, n_hubs) if n_hubs else None
        self._keys = ["page", "slice"] if n_hubs else ["page"]
        self._lists = bind_to_session(
            self._own(self._collect_lists()).persist(), self.spark
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._lists.unpersist()
        self.vertices.unpersist()

    def attach(self, values: DataFrame) -> DataFrame:
        """Join each ``page`` in ``values`` to its ``outlinks`` and ``out_degree``.

        A hub yields several rows, each with a slice of its ``outlinks`` and its full out-degree.
        """
        if self._hubs is not None:
            slice_ids = F.sequence(F.lit(0), F.coalesce("n_slices", F.lit(1)) - 1)
            values = values.join(self._hubs, "page", "left").select(
                *values.columns, F.explode(slice_ids).alias("slice")
            )
        return self._lists.join(values.hint("shuffle_hash"), self._keys).drop("slice")

    def send(self, values: DataFrame) -> DataFrame:
        """Return one row per link, with its source's ``values`` keyed by the target ``page``."""
        value_cols = [name for name in values.columns if name != "page"]
        return self.attach(values).select(
            F.explode("outlinks").alias("page"), *value_cols
        )

    def fill(self, values: DataFrame) -> DataFrame:
        """Return numeric ``values`` for every vertex, filling missing ones with 0."""
        pages = self.vertices.select("page")
        return pages.join(values.hint("shuffle_hash"), "page", "left").fillna(0)

    def checkpoint(self, values: DataFrame) -> DataFrame:
        """Materialize ``values`` with the graph's partitioning and truncate the lineage."""
        return bind_to_session(checkpoint(self._own(values)), self.spark)

    def measure(self, values: DataFrame, **agg_exprs: Column) -> tuple[DataFrame, dict]:
        """Run :meth:`checkpoint` and compute numeric aggregates of ``values`` in the same pass."""
        checkpointed, metrics = store_with_metrics(
            checkpoint, self._own(values), **agg_exprs
        )
        return bind_to_session(checkpointed, self.spark), metrics

    def _own(self, df: DataFrame) -> DataFrame:
        return bind_to_session(df, self._session)

    def _collect_lists(self) -> DataFrame:
        dangling = self.vertices.filter(F.col("out_degree") == 0).select("page")
        edges = filter_links(self.edges).withColumnRenamed("src", "page")
        edges = edges.unionByName(dangling, allowMissingColumns=True)
        out_degree = F.count("dst")
        if self._hubs is not None:
            # Salt by row position, since many of a hub's links may share one target.
            salt = F.xxhash64(F.monotonically_increasing_id())
            edges = edges.join(self._hubs, "page", "left").withColumn(
                "slice", F.pmod(salt, F.coalesce("n_slices", F.lit(1))).cast("int")
            )
            out_degree = F.coalesce(F.max("hub_degree"), out_degree)
        weighted_link = F.when(F.isnotnull("dst"), F.struct(*self._link))
        outlinks = F.collect_list(weighted_link if len(self._link) > 1 else "dst")
        return (
            edges.repartition(self._partitions, *self._keys)
            .groupBy(self._keys)
            .agg(outlinks.alias("outlinks"), out_degree.alias("out_degree"))
        )


def _partition_count(
    spark: SparkSession, n_edges: int, max_partition_edges: int
) -> int:
    """Choose at least two partitions, as Spark reshuffles a single partition for every join."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, n_edges // _MIN_PARTITION_EDGES
    )
    return max(2, parallelism, math.ceil(n_edges / max_partition_edges))


def _slice_size(links_per_partition: int) -> int:
    size = _MAX_SLICE_SHARE * max(links_per_partition, _MIN_PARTITION_EDGES)
    return min(int(size), _MAX_SLICE_LINKS)


def _hubs(vertices: DataFrame, slice_links: int, n_hubs: int) -> DataFrame:
    """Return the pages with out-degree above ``slice_links``, broadcast if there are few."""
    out_degree = F.col("out_degree")
    hubs = vertices.filter(out_degree > slice_links).select(
        "page",
        out_degree.alias("hub_degree"),
        F.ceil(out_degree / slice_links).cast("int").alias("n_slices"),
    )
    return broadcast_if_small(spill(hubs), n_hubs, _MAX_BROADCAST_HUBS)
