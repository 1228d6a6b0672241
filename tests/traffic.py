"""Measure an operator's shuffle volume, including materialized intermediate results."""

from collections.abc import Callable
from unittest import mock

from pyspark.sql import DataFrame

from batchlens.operators import lineage
from batchlens.session import session_settings
from batchlens.sources.tables import write_table


def measure_shuffle_bytes(
    spark, build_df: Callable[[], DataFrame]
) -> tuple[DataFrame, int]:
    """Return the materialized result and uncompressed shuffle bytes, with auto-broadcast off."""
    shuffle_sizes = []

    def measure_and_write(df: DataFrame, *args) -> DataFrame:
        query_execution = df._jdf.queryExecution()
        query_execution.toRdd().count()
        shuffle_sizes.append(_sum_shuffle_bytes(query_execution.executedPlan()))
        return write_table(df, *args)

    with (
        session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}),
        mock.patch.object(lineage, "write_table", measure_and_write),
    ):
        return lineage.spill(build_df()), sum(shuffle_sizes)


def _sum_shuffle_bytes(node) -> int:
    node_type = node.getClass().getSimpleName()
    children = node.children()
    if node_type == "AdaptiveSparkPlanExec":
        return _sum_shuffle_bytes(node.executedPlan())
    if node_type.endswith("QueryStageExec"):
        return _sum_shuffle_bytes(node.plan())
    node_bytes = (
        node.metrics().apply("dataSize").value()
        if node_type == "ShuffleExchangeExec"
        else 0
    )
    return node_bytes + sum(
        _sum_shuffle_bytes(children.apply(i)) for i in range(children.size())
    )
