"""Strict parsing of text fields. Spark's built-in casts also accept spaces and partial dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_strict_int(field: Column) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer, or return null if invalid."""
    return F.when(field.rlike(r"\A[+-]?[0-9]+\z"), field.try_cast("int"))


def parse_compact_date(field: Column) -> Column:
    """Parse eight ASCII digits as ``yyyyMMdd``, returning null for invalid dates or year 0000."""
    iso_date = F.concat_ws(
        "-", field.substr(1, 4), field.substr(5, 2), field.substr(7, 2)
    )
    return F.when(field.rlike(r"\A(?!0000)[0-9]{8}\z"), iso_date.try_cast("date"))
