"""Climate statistics on readings deduplicated to one value per station, day and element.

:func:`pivot_daily_readings` deduplicates the archive, with partial aggregation before the shuffle.
Each station then has at most one row per calendar day, however often it reports, which bounds the
size of the per-station windows and medians. Temperatures are in tenths of a degree Celsius.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchlens.operators.aggregates import exact_mean

DAYS_PER_YEAR = 365.25


def pivot_daily_readings(readings: DataFrame, *elements: str) -> DataFrame:
    """Pivot readings to one row per station and day, with a lowercase column for each element.

    Days missing any of the ``elements`` are dropped. Duplicates resolve to the most recently
    received reading, with ties broken by highest value. Quality flags are ignored.
    """
    # Pack timestamp and value into one exact decimal, since max over structs requires a sort.
    micros = F.expr(
        "timestampdiff(microsecond, timestamp_ntz '1970-01-01', received_at)"
    )
    timestamp = F.coalesce(micros, F.lit(-(2**63))).cast("decimal(19, 0)")
    packed = timestamp * F.lit(2**32).cast("decimal(10, 0)") + (
        F.col("obs_value") + 2**31
    )

    def get_latest_value(element: str) -> Column:
        max_packed = F.max(F.when(F.col("element") == element, packed))
        return (F.pmod(max_packed, 2**32) - 2**31).cast("int").alias(element.lower())

    return (
        readings.filter(F.col("element").isin(*elements))
        .dropna(subset=["station_id", "obs_date", "obs_value"])
        .groupBy("station_id", "obs_date")
        .agg(*map(get_latest_value, elements))
        .dropna()
    )


def daily_temperature_range(readings: DataFrame) -> DataFrame:
    """Compute mean and max TMAX - TMIN per station and month, and count days with TMAX < TMIN."""
    temp_range = F.col("tmax").cast("bigint") - F.col("tmin")
    return (
        pivot_daily_readings(readings, "TMAX", "TMIN")
        .groupBy("station_id", _month_start())
        .agg(
            F.count("*").alias("n_days"),
            exact_mean(temp_range).alias("mean_range"),
            F.max(temp_range).alias("max_range"),
            F.count_if(temp_range < 0).alias("n_inverted"),
        )
    )


def area_weighted_mean(
    readings: DataFrame, stations: DataFrame, cell_degrees: int = 5
) -> DataFrame:
    """Compute area-weighted yearly mean TMAX, correcting for station density and reporting rate.

    Values are averaged per station, then per grid cell. Cells are weighted by area, proportional
    to the cosine of their central latitude. Stations without valid coordinates are excluded.
    """
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    station_cells = stations.filter(
        (latitude >= -90) & (latitude < 90) & (longitude >= -180) & (longitude < 180)
    ).select(
        "station_id",
        F.floor(latitude / cell_degrees).alias("band"),
        F.floor(longitude / cell_degrees).alias("sector"),
    )
    area_weight = F.cos(F.radians((F.col("band") + 0.5) * cell_degrees))
    return (
        pivot_daily_readings(readings, "TMAX")
        .groupBy("station_id", F.year("obs_date").alias("obs_year"))
        .agg(exact_mean("tmax").alias("tmax"))
        .join(station_cells, "station_id")
        .groupBy("obs_year", "band", "sector")
        .agg(F.count("*").alias("n_stations"), F.avg("tmax").alias("tmax"))
        .groupBy("obs_year")
        .agg(
            F.sum("n_stations").alias("n_stations"),
            F.count("*").alias("n_cells"),
            (F.sum(F.col("tmax") * area_weight) / F.sum(area_weight)).alias(
                "mean_tmax"
            ),
        )
    )


def monthly_normals(readings: DataFrame) -> DataFrame:
    """Compute TMAX normals, the record high and its first date per station and calendar month."""
    record_high = F.min(
        F.struct((-F.col("tmax").cast("bigint")).alias("below"), "obs_date")
    )
    return (
        pivot_daily_readings(readings, "TMAX")
        .groupBy("station_id", F.month("obs_date").alias("obs_month"))
        .agg(
            F.count("*").alias("n_days"),
            exact_mean("tmax").alias("mean_tmax"),
            F.median("tmax").alias("median_tmax"),
            F.stddev_samp("tmax").alias("stddev_tmax"),
            F.max("tmax").alias("record_high"),
            record_high["obs_date"].alias("record_date"),
        )
    )


def country_anomalies(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the mean TMAX anomaly per country and month, relative to each station's normal.

    A station's normal for a calendar month is the mean of its monthly means, and requires data for
    that month in at least two years.
    """
    month_window = Window.partitionBy("station_id", F.month("month_start"))
    normal = F.when(
        F.count("*").over(month_window) >= 2, F.avg("tmax").over(month_window)
    )
    return (
        pivot_daily_readings(readings, "TMAX")
        .groupBy("station_id", _month_start())
        .agg(exact_mean("tmax").alias("tmax"))
        .withColumn("anomaly", F.col("tmax") - normal)
        .filter(F.isnotnull("anomaly"))
        .join(stations.filter(F.isnotnull("country")), "station_id")
        .groupBy("country", "month_start")
        .agg(F.count("*").alias("n_stations"), F.avg("anomaly").alias("mean_anomaly"))
    )


def rolling_mean(readings: DataFrame, days: int = 30) -> DataFrame:
    """Return daily TMAX with its trailing mean over ``days`` calendar days, including that day."""
    trailing_window = (
        Window.partitionBy("station_id").orderBy("day").rangeBetween(1 - days, 0)
    )
    return (
        pivot_daily_readings(readings, "TMAX")
        .withColumn("day", F.unix_date("obs_date"))
        .withColumn("n_days", F.count("*").over(trailing_window))
        .withColumn("mean_tmax", F.avg("tmax").over(trailing_window))
        .drop("day")
    )


def detect_heat_waves(
    readings: DataFrame, threshold: int = 300, min_days: int = 3
) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive days with TMAX at or above ``threshold``."""
    hot_day_rank = F.row_number().over(
        Window.partitionBy("station_id").orderBy("obs_date")
    )
    return (
        pivot_daily_readings(readings, "TMAX")
        .filter(F.col("tmax") >= threshold)
        .withColumn("spell", F.unix_date("obs_date") - hot_day_rank)
        .groupBy("station_id", "spell")
        .agg(
            F.min("obs_date").alias("start_date"),
            F.max("obs_date").alias("end_date"),
            F.count("*").alias("n_days"),
            F.max("tmax").alias("peak_tmax"),
        )
        .filter(F.col("n_days") >= min_days)
        .drop("spell")
    )


def station_coverage(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute TMAX date coverage and gaps for every station in ``stations`` or ``readings``."""
    tmax_date = F.when(
        (F.col("element") == "TMAX") & F.isnotnull("obs_value"), F.col("obs_date")
    )
    previous_date = F.lag("day").over(Window.partitionBy("station_id").orderBy("day"))
    coverage_df = (
        readings.filter(F.isnotnull("station_id"))
        .select("station_id", tmax_date.alias("day"))
        .distinct()
        .withColumn("gap", F.datediff("day", previous_date) - 1)
        .groupBy("station_id")
        .agg(
            F.count("day").alias("n_days"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            F.count_if(F.col("gap") > 0).alias("n_gaps"),
            F.max("gap").alias("longest_gap"),
        )
    )
    return (
        stations.select("station_id", F.lit(True).alias("listed"))
        .join(coverage_df, "station_id", "full")
        .fillna({"listed": False, "n_days": 0, "n_gaps": 0, "longest_gap": 0})
    )


def detect_tmax_outliers(
    readings: DataFrame, threshold: float = 6, min_days: int = 20
) -> DataFrame:
    """Find days whose TMAX is an outlier relative to the median for the station and calendar month.

    ``threshold`` is in units of median absolute deviation (``mad``), which is robust to outliers.
    Groups with fewer than ``min_days`` days or a MAD of zero are skipped.
    """
    window = Window.partitionBy("station_id", "obs_month")
    abs_deviation = F.abs(F.col("tmax") - F.col("median_tmax"))
    return (
        pivot_daily_readings(readings, "TMAX")
        .withColumn("obs_month", F.month("obs_date"))
        .withColumns(
            {
                "median_tmax": F.median("tmax").over(window),
                "n": F.count("*").over(window),
            }
        )
        .filter(F.col("n") >= min_days)
        .withColumn("mad", F.median(abs_deviation).over(window))
        .filter((F.col("mad") > 0) & (abs_deviation > threshold * F.col("mad")))
        .select("station_id", "obs_date", "tmax", "median_tmax", "mad")
    )


def tmax_trend(readings: DataFrame, min_years: int = 3) -> DataFrame:
    """Compute each station's least-squares ``slope`` of seasonally adjusted TMAX per year.

    Seasonality is removed by subtracting the station's mean for the calendar month. Stations with
    data in fewer than ``min_years`` calendar years are excluded.
    """
    month_window = Window.partitionBy("station_id", F.month("obs_date"))
    return (
        pivot_daily_readings(readings, "TMAX")
        .withColumn("anomaly", F.col("tmax") - F.avg("tmax").over(month_window))
        .groupBy("station_id")
        .agg(
            F.count("*").alias("n_days"),
            F.regr_slope("anomaly", F.unix_date("obs_date") / DAYS_PER_YEAR).alias(
                "slope"
            ),
            F.size(F.collect_set(F.year("obs_date"))).alias("n_years"),
        )
        .filter(F.col("n_years") >= min_years)
        .drop("n_years")
    )


def _month_start() -> Column:
    return F.trunc("obs_date", "month").alias("month_start")
