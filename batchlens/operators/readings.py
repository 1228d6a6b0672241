"""Parse the weather feed: unquoted lines of ``station,yyyyMMdd,element,value[,flags...]``.

Parsing is case-sensitive and does not trim fields or rescale values. There are two validation
levels. Computing means requires only a station and an integer value on the lines of one element
(:func:`parse_element_measures`); storing a reading requires every field to be valid
(:func:`parse_valid_readings`).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.functions.evaluation import evaluate_once
from batchlens.functions.fields import parse_compact_date, parse_strict_int
from batchlens.operators.malformed import OnMalformed, filter_valid_rows

# The leading fields of a feed line, in order. Any further fields are ignored.
_FIELDS = ("station_id", "obs_date", "element", "raw_value", "m_flag", "q_flag")


def split_readings(lines: DataFrame, on_malformed: OnMalformed = "fail") -> DataFrame:
    """Replace ``line`` with the string columns ``station_id, obs_date, element, raw_value``.

    A line is malformed if it has fewer than three fields, ignoring trailing empty fields.
    """
    parsed = _with_fields(lines, "station_id", "obs_date", "element", "raw_value")
    return filter_valid_rows(
        parsed, _has_element(), "too few fields", on_malformed
    ).drop("line")


def filter_element(readings: DataFrame, element: str = "TMAX") -> DataFrame:
    """Keep readings that match ``element`` exactly."""
    return readings.filter(F.col("element") == element)


def project_measures(
    readings: DataFrame, on_malformed: OnMalformed = "fail"
) -> DataFrame:
    """Project split readings to ``station_id`` and an integer ``value``.

    A value is malformed unless it is a plain 32-bit integer. Columns that weren't parsed from the
    line are passed through.
    """
    measures = readings.withColumn("value", parse_strict_int(F.col("raw_value")))
    validated = filter_valid_rows(
        measures, F.isnotnull("value"), "bad value", on_malformed, "raw_value"
    )
    return validated.drop("obs_date", "element", "raw_value")


def parse_element_measures(
    lines: DataFrame, element: str = "TMAX", on_malformed: OnMalformed = "fail"
) -> DataFrame:
    """Parse ``station_id`` and ``value`` for one element, validating only that element's values."""
    readings = filter_element(split_readings(lines, on_malformed), element)
    return project_measures(readings, on_malformed)


def add_measure_rejection_reason(lines: DataFrame, element: str = "TMAX") -> DataFrame:
    """Add the ``reason`` :func:`parse_element_measures` would reject a line, or null if valid."""
    has_bad_value = (F.col("element") == element) & parse_strict_int(
        F.col("raw_value")
    ).isNull()
    reason = F.when(~_has_element(), "too_few_fields").when(has_bad_value, "bad_value")
    parsed = _with_fields(lines, "element", "raw_value")
    return parsed.select(*lines.columns, reason.alias("reason"))


def parse_valid_readings(lines: DataFrame) -> DataFrame:
    """Parse each valid ``line`` into typed ``station_id, obs_date, element, obs_value, q_flag``.

    A valid line has a station, a valid calendar date, an element and an integer value.
    """
    return _parse_and_validate(lines).filter(F.isnull("reason")).drop("line", "reason")


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the raw lines that :func:`parse_valid_readings` rejects, each with a ``reason``."""
    return (
        _parse_and_validate(lines)
        .filter(F.isnotnull("reason"))
        .select(*lines.columns, "reason")
    )


def _parse_and_validate(lines: DataFrame) -> DataFrame:
    parsed = _with_fields(
        lines, "station_id", "obs_date", "element", "raw_value", "q_flag"
    ).select(
        *lines.columns,
        "station_id",
        parse_compact_date(F.col("obs_date")).alias("obs_date"),
        "element",
        parse_strict_int(F.col("raw_value")).alias("obs_value"),
        F.nullif("q_flag", F.lit("")).alias("q_flag"),
    )
    return parsed.withColumn(
        "reason",
        F.when(~_has_element(), "too_few_fields")
        .when(F.col("station_id") == "", "no_station")
        .when(F.isnull("obs_date"), "bad_date")
        .when(F.col("element") == "", "no_element")
        .when(F.isnull("obs_value"), "bad_value"),
    )


def _with_fields(lines: DataFrame, *field_names: str) -> DataFrame:
    """Add the named fields of ``line`` as columns. Missing fields are null."""
    fields = F.split("line", ",", max(map(_FIELDS.index, field_names)) + 2)
    return (
        lines.withColumn("_fields", evaluate_once(fields))
        .withColumns(
            {name: F.get("_fields", _FIELDS.index(name)) for name in field_names}
        )
        .drop("_fields")
    )


def _has_element() -> Column:
    """Check whether the third field or any later field is non-empty."""
    element_present = F.isnotnull("element") & (F.col("element") != "")
    return element_present | F.coalesce(
        F.col("line").rlike(r"\A[^,]*,[^,]*,+[^,]"), F.lit(False)
    )
