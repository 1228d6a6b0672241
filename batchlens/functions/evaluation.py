"""Helpers that make Spark evaluate an expensive expression only once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so downstream filters do not recompute it.

    Catalyst's predicate pushdown inlines a projected expression into every filter condition,
    but cannot do so for generator output. Use at most once per ``select``.
    """
    return F.explode(F.array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]
