"""Streams over the live weather feed, ``(line_id, sent_at, line)``. Malformed lines are skipped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from batchlens.operators.aggregates import exact_mean, mean_by_key
from batchlens.operators.readings import (
    parse_element_measures,
    filter_element,
    parse_valid_readings,
)
from batchlens.operators.records import parse_keyed_records
from batchlens.operators.sampling import (
    DEFAULT_FRACTION,
    DEFAULT_SEED,
    bernoulli_sample,
)
from batchlens.streaming.plumbing import append_to_folder, upsert_stream_to_table


def stream_station_means(
    lines: DataFrame, output_path: str, until_caught_up: bool = False
) -> StreamingQuery:
    """Maintain a table of the count and mean of TMAX readings per station."""
    means_df = mean_by_key(
        parse_element_measures(lines, on_malformed="drop"), "station_id", "value"
    )
    output_df = means_df.drop("total").withColumnsRenamed(
        {"count": "n_readings", "mean": "mean_tmax"}
    )
    return upsert_stream_to_table(
        output_df, ["station_id"], output_path, until_caught_up
    )


def stream_daily_means(
    lines: DataFrame,
    output_path: str,
    until_caught_up: bool = False,
    grace_days: int = 7,
) -> StreamingQuery:
    """Maintain a table of the daily mean TMAX across all stations and the count of late readings.

    A reading is late if it was sent more than ``grace_days`` after its observation date, regardless
    of processing time. Late readings are counted in ``n_late`` and excluded from the mean.
    """
    is_late = F.datediff(F.col("sent_at").cast("date"), "obs_date") > grace_days
    on_time_value = F.when(~is_late, F.col("obs_value"))
    daily_means_df = (
        filter_element(parse_valid_readings(lines))
        .groupBy("obs_date")
        .agg(
            F.count(on_time_value).alias("n_readings"),
            exact_mean(on_time_value).alias("mean_tmax"),
            F.count_if(is_late).alias("n_late"),
        )
    )
    return upsert_stream_to_table(
        daily_means_df, ["obs_date"], output_path, until_caught_up
    )


def stream_latest_readings(
    lines: DataFrame, output_path: str, until_caught_up: bool = False
) -> StreamingQuery:
    """Maintain a table of the latest reading per station and element.

    Selects the greatest ``obs_date``, breaking ties by greatest ``sent_at``, then ``line_id``.
    """
    keys = ["station_id", "element"]
    latest_df = (
        parse_valid_readings(lines)
        .groupBy(keys)
        .agg(
            F.max(F.struct("obs_date", "sent_at", "line_id", "obs_value")).alias(
                "newest"
            )
        )
        .select(*keys, "newest.obs_date", "newest.obs_value", "newest.line_id")
    )
    return upsert_stream_to_table(latest_df, keys, output_path, until_caught_up)


def stream_sample(
    lines: DataFrame,
    output_path: str,
    until_caught_up: bool = False,
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> StreamingQuery:
    """Append a deterministic sample of the feed, keyed on ``line_id``, to a Parquet directory."""
    records_df = parse_keyed_records(
        lines.select("line_id", "line"), on_malformed="drop"
    )
    sampled_df = bernoulli_sample(records_df, fraction, seed, key="line_id")
    return append_to_folder(sampled_df, output_path, until_caught_up)
