"""Impute gaps in each station's daily TMAX series from the nearest stations reporting that day.

Each station-month is packed into one row and replicated to its own grid cell and the cells within
the search radius. Tasks then search one (cell, month) group at a time, so station pairs are never
shuffled or materialized, regardless of station density. Positions are 3D Cartesian coordinates, so
the grid needs no special handling at the poles or the date line.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchlens.operators.climate import pivot_daily_readings
from batchlens.operators.lineage import spill
from batchlens.operators.ordering import deduplicate_by_key
from batchlens.operators.skew import skew_join
from batchlens.session import ship_package

EARTH_RADIUS_KM = 6371.0

_AXES = ("x", "y", "z")
_CELL = [f"cell_{axis}" for axis in _AXES]
_MONTH = ["station_id", "month_start"]
_POSITION = ["latitude", "longitude"]
_FILLS = "station_id string, month_start date, day int, tmax double, n_donors int"
_MONTH_DAYS = 31
# Cell width as a multiple of the search radius. A station is replicated to at most eight cells.
_CELL_REACHES = 4
# A task bisects its cell until at most this many stations with gaps share a candidate donor list.
_POSITIONS_PER_CELL = 24
# Tolerance added to distance bounds so that floating-point error can't exclude a donor.
_SLACK_KM = 1e-6


def fill_tmax_gaps(
    readings: DataFrame, stations: DataFrame, max_donors: int = 5, max_km: float = 500.0
) -> DataFrame:
    """Return observed and imputed daily values as ``(station_id, obs_date, tmax, n_donors)``.

    A gap is a missing day between a station's first and last observation. It is imputed as the
    station's normal for that calendar month plus the donors' mean anomaly from their own normals.
    Donors are the nearest stations within ``max_km`` with a value that day, with ties broken by
    lowest id. Observed rows have ``n_donors = 0``.

    Gaps without a normal or a donor are left unfilled. Stations without valid coordinates are
    neither imputed nor used as donors.
    """
    ship_package(readings.sparkSession)
    station_months = spill(
        _aggregate_station_months(pivot_daily_readings(readings, "TMAX"))
    )
    search_args = max_donors, max_km, _POSITIONS_PER_CELL
    imputed = (
        station_months.where(F.isnotnull("normal"))
        .join(_explode_to_nearby_cells(stations, max_km + _SLACK_KM), "station_id")
        .withColumn("gaps", F.when(F.col("is_home"), F.col("gaps")).otherwise(0))
        .where("gaps > 0 OR n_values > 0")
        .select(*_MONTH, *_CELL, *_POSITION, "normal", "tmax", "gaps")
        .groupBy("month_start", *_CELL)
        .applyInArrow(lambda table: _impute_cell_gaps(table, *search_args), _FILLS)
    )
    observed = (
        station_months.select(*_MONTH, F.posexplode("tmax").alias("day", "tmax"))
        .where(F.isnotnull("tmax"))
        .withColumns({"tmax": F.col("tmax").cast("double"), "n_donors": F.lit(0)})
    )
    obs_date = F.date_add("month_start", "day").alias("obs_date")
    return observed.unionByName(imputed).select(
        "station_id", obs_date, "tmax", "n_donors"
    )


def _aggregate_station_months(days: DataFrame) -> DataFrame:
    """Aggregate to station-months with a daily ``tmax`` array, ``gaps`` bitmask and ``normal``."""
    next_date = F.lead("obs_date").over(
        Window.partitionBy("station_id").orderBy("obs_date")
    )
    calendar = (
        days.withColumn("until", F.coalesce(F.date_sub(next_date, 1), "obs_date"))
        .withColumn("date", F.explode(F.sequence("obs_date", "until")))
        .select(
            "station_id",
            F.trunc("date", "month").alias("month_start"),
            (F.dayofmonth("date") - 1).alias("day"),
            F.when(F.col("date") == F.col("obs_date"), F.col("tmax")).alias("tmax"),
        )
    )
    daily_tmax = [
        F.max(F.when(F.col("day") == day, F.col("tmax"))) for day in range(_MONTH_DAYS)
    ]
    station_months = calendar.groupBy(_MONTH).agg(
        F.array(*daily_tmax).alias("tmax"),
        F.bit_or(F.expr("shiftleft(int(tmax IS NULL), day)")).alias("gaps"),
        F.sum("tmax").alias("total"),
        F.count("tmax").alias("n_values"),
    )
    month_window = Window.partitionBy("station_id", F.month("month_start"))
    normal = F.try_divide(
        F.sum("total").over(month_window), F.sum("n_values").over(month_window)
    )
    return station_months.withColumn("normal", normal).drop("total")


def _explode_to_nearby_cells(stations: DataFrame, radius_km: float) -> DataFrame:
    """Replicate each station with valid coordinates to the non-empty cells within ``radius_km``.

    ``is_home`` flags the cell that contains the station.
    """

    def cell_indices(offset: float) -> dict[str, Column]:
        width = _CELL_REACHES * radius_km
        return {
            name: F.floor((F.col(axis) + offset) / width)
            for name, axis in zip(_CELL, _AXES)
        }

    has_valid_coords = F.col("latitude").between(-90, 90) & F.col("longitude").between(
        -180, 180
    )
    locations = deduplicate_by_key(
        stations.where(has_valid_coords), ["station_id"], _POSITION
    )
    locations = locations.select(
        "station_id", *_POSITION, *_cartesian_columns()
    ).withColumns(cell_indices(0))
    exploded = locations.withColumn("home", F.array(*_CELL))
    low = cell_indices(-radius_km)
    high = cell_indices(radius_km)
    for name in _CELL:
        exploded = exploded.withColumn(
            name, F.explode(F.sequence(low[name], high[name]))
        )
    exploded = exploded.withColumn("is_home", F.col("home") == F.array(*_CELL))
    return skew_join(exploded, locations.select(_CELL).distinct(), _CELL)


def _cartesian_columns() -> list[Column]:
    lat = F.radians("latitude")
    lon = F.radians("longitude")
    coords = F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)
    return [(coord * EARTH_RADIUS_KM).alias(axis) for axis, coord in zip(_AXES, coords)]


def _impute_cell_gaps(
    table: pa.Table, max_donors: int, max_km: float, batch_size: int
) -> pa.Table:
    """Impute the gaps in one (cell, month) group. Matrices have shape (stations, days)."""
    table = table.sort_by("station_id")
    latitude, longitude, normal, gaps = (
        table[name].to_numpy() for name in (*_POSITION, "normal", "gaps")
    )
    anomaly = (
        pc.list_flatten(table["tmax"]).to_numpy().reshape(-1, _MONTH_DAYS)
        - normal[:, None]
    )
    gap_mask = (gaps[:, None] >> np.arange(_MONTH_DAYS) & 1) == 1
    donor_mask = ~np.isnan(anomaly)
    _, location_ids, station_counts = np.unique(
        latitude + 1j * longitude, return_inverse=True, return_counts=True
    )
    if station_counts.max() > max_donors:
        # Co-located stations tie on distance, so only those with the lowest ids can be selected.
        donor_mask &= (
            pd.DataFrame(donor_mask).groupby(location_ids).cumsum().to_numpy()
            <= max_donors
        )

    anomaly_sum = np.zeros(gap_mask.shape)
    n_donors = np.zeros(gap_mask.shape, np.int32)
    points = _to_cartesian(latitude, longitude)
    for recipients, donors in _iter_neighbourhood_batches(
        points, gap_mask, donor_mask, max_donors, max_km, batch_size
    ):
        distances = _haversine_distances(
            latitude, longitude, recipients[:, None], donors
        )
        nearest = donors[distances.argsort(kind="stable")]
        selected = (
            donor_mask[nearest]
            & gap_mask[recipients, None]
            & (np.sort(distances) <= max_km)[..., None]
        )
        selected &= selected.cumsum(axis=1, dtype=np.int32) <= max_donors
        anomaly_sum[recipients] = np.where(selected, anomaly[nearest], 0).sum(axis=1)
        n_donors[recipients] = selected.sum(axis=1)

    station_idx, day_idx = imputed_idx = n_donors.nonzero()
    tmax = normal[station_idx] + anomaly_sum[imputed_idx] / n_donors[imputed_idx]
    imputed = {
        "day": day_idx.astype(np.int32),
        "tmax": tmax,
        "n_donors": n_donors[imputed_idx],
    }
    return pa.table({name: table[name].take(station_idx) for name in _MONTH} | imputed)


def _iter_neighbourhood_batches(
    points: np.ndarray,
    gap_mask: np.ndarray,
    donor_mask: np.ndarray,
    max_donors: int,
    max_km: float,
    batch_size: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of nearby stations with gaps, each with all its candidate donors in id order.

    Candidates are pruned by the triangle inequality. If a batch lies within s of its centroid, and
    a day has enough donors within r of that centroid, every recipient has enough within r + s of
    itself, so no donor beyond r + 2s of the centroid is needed.
    """
    stack = [
        (np.flatnonzero(gap_mask.any(axis=1)), np.flatnonzero(donor_mask.any(axis=1)))
    ]
    while stack:
        recipients, donors = stack.pop()
        if not recipients.size or not donors.size:
            continue
        centroid = points[recipients].mean(axis=0)
        batch_radius = (
            np.linalg.norm(points[recipients] - centroid, axis=1).max() + _SLACK_KM
        )
        distances = np.linalg.norm(points[donors] - centroid, axis=1)
        eligible = donor_mask[donors][:, gap_mask[recipients].any(axis=0)]
        order = distances.argsort()
        kth_donor_idx = (eligible[order].cumsum(axis=0) < max_donors).sum(axis=0)
        search_radius = (
            np.minimum(
                np.append(distances[order], np.inf)[kth_donor_idx] + batch_radius,
                max_km,
            )
            + batch_radius
        )
        donors = donors[(eligible & (distances[:, None] <= search_radius)).any(axis=1)]
        # Cap the pair count too: a small batch around a dense cluster is paired with all of it.
        if (
            recipients.size == 1
            or recipients.size * max(donors.size, batch_size**2) <= batch_size**3
        ):
            yield recipients, donors
        else:
            split_axis = np.ptp(points[recipients], axis=0).argmax()
            halves = np.array_split(
                recipients[points[recipients, split_axis].argsort()], 2
            )
            stack += [(half, donors) for half in halves]


def _to_cartesian(latitude: np.ndarray, longitude: np.ndarray) -> np.ndarray:
    lat = np.radians(latitude)
    lon = np.radians(longitude)
    coords = np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)
    return np.column_stack(coords) * EARTH_RADIUS_KM


def _haversine_distances(
    latitude: np.ndarray, longitude: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Return great-circle distances in km between the stations at indices ``start`` and ``end``."""

    def haversine(degrees: np.ndarray) -> np.ndarray:
        return np.sin(np.radians(degrees[end] - degrees[start]) / 2) ** 2

    cos_product = np.cos(np.radians(latitude[start])) * np.cos(
        np.radians(latitude[end])
    )
    half_chord = np.sqrt(haversine(latitude) + cos_product * haversine(longitude))
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(half_chord, 1.0))
