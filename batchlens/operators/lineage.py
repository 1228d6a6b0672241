"""Materialize intermediate results to shared storage so that they survive executor loss."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation

from batchlens.session import get_checkpoint_dir, register_for_cleanup, new_scratch_path
from batchlens.sources.tables import write_table


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly materialize ``rows`` as a reliable checkpoint, truncating the lineage."""
    get_checkpoint_dir(rows.sparkSession)
    checkpointed = rows.checkpoint()
    register_for_cleanup(
        checkpointed._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )
    return checkpointed


def spill(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Eagerly materialize ``rows`` as a Parquet table, truncating the lineage.

    Parquet is smaller and faster to read than a checkpoint, and gives the planner accurate size
    statistics. A checkpoint inherits an estimate, which an iterative self-join would square on
    every iteration.
    """
    return write_table(rows, new_scratch_path(rows.sparkSession, "spill"), compression)


def store_with_metrics(
    store_fn: Callable[[DataFrame], DataFrame], rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Return ``store_fn(rows)`` and numeric aggregate metrics collected in the same pass.

    Metrics are observed in the job's final stage, where Spark counts a retried task only once.
    They default to 0 for empty input.
    """
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    stored = store_fn(rows.observe(observation, *metric_cols))
    observed = observation.get
    return stored, {name: observed.get(name) or 0 for name in metrics}
