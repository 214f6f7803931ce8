"""The activity fact table and its parts.

All parts come out of one ``groupBy(user_id, activity_id)`` over the ordered
segments. The segment window already hash-partitions points by that key, so
the whole path from raw points to activities costs a single shuffle, and the
aggregates are plain numeric ones that stay in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackflow.functions.geo import haversine_km
from trackflow.functions.keys import surrogate_key
from trackflow.functions.text import coordinate_label
from trackflow.functions.time import elapsed_seconds
from trackflow.operators.ordering import (
    DEFAULT_LIMITS,
    SkewLimits,
    hot_positions,
    lag_previous,
    motion,
    point_ordering,
    rollup_positions,
    split_hot,
    with_distance,
)
from trackflow.operators.segments import activity_window, shared_id_window
from trackflow.schemas import ACTIVITY_COLUMNS

KEY = ["user_id", "activity_id"]


def _rollup(staged: DataFrame, compat: bool = False, limits: SkewLimits = DEFAULT_LIMITS) -> DataFrame:
    """One row per activity with every measure the fact table needs.

    Ordinary activities: one shuffle by the ordering key, the lag window, and
    first/last-row flags from the per-activity window, aggregated in the same
    stage. With ``compat`` the points are hash-partitioned by activity_id
    alone; that one shuffle serves both the shared-id window and the
    per-activity window. Activities with a very large number of points are
    rolled up from their distinct rows in time chunks instead.
    """
    staged = motion(staged)
    keys, order = point_ordering(compat, staged.columns)
    ordinary, heavy = split_hot(staged, keys, limits.hot_points)
    if compat:
        ordinary = ordinary.repartition("activity_id")
    w = activity_window()
    pts = with_distance(lag_previous(ordinary, keys, order)).select(
        "*",
        (F.row_number().over(w) == 1).alias("is_first"),
        F.lead(F.lit(1)).over(w).isNull().alias("is_last"),
    )
    first, last = F.col("is_first"), F.col("is_last")
    rolled = pts.groupBy(*KEY).agg(
        F.min("activity_timestamp").alias("activity_started_timestamp"),
        F.max("activity_timestamp").alias("activity_ended_timestamp"),
        F.count(F.lit(1)).alias("total_gps_points"),
        F.sum("distance_from_prev_point_km").alias("total_distance_km"),
        F.max(F.when(first, F.col("latitude_deg"))).alias("latitude_start"),
        F.max(F.when(first, F.col("longitude_deg"))).alias("longitude_start"),
        F.max(F.when(last, F.col("latitude_deg"))).alias("latitude_end"),
        F.max(F.when(last, F.col("longitude_deg"))).alias("longitude_end"),
    )
    if heavy is not None:
        positions = hot_positions(heavy, keys, order, limits.chunk_seconds)
        rolled = rolled.unionByName(rollup_positions(positions))
    return rolled


def _finish(rolled: DataFrame) -> DataFrame:
    """Derive keys, dates, duration, speed and labels from the roll-up."""
    start, end = F.col("activity_started_timestamp"), F.col("activity_ended_timestamp")
    seconds = elapsed_seconds(start, end)
    return rolled.select(
        surrogate_key("user_id", "activity_id").alias("activity_sk"),
        "activity_id",
        "user_id",
        start,
        end,
        F.to_date(start).alias("activity_started_date"),
        F.to_date(end).alias("activity_ended_date"),
        "total_distance_km",
        F.floor(seconds / 60.0).cast("bigint").alias("duration_minutes"),
        F.col("total_gps_points").cast("bigint"),
        F.try_divide(F.col("total_distance_km"), seconds / 3600.0).alias("avg_speed_kph"),
        "latitude_start",
        "longitude_start",
        "latitude_end",
        "longitude_end",
        coordinate_label(F.col("latitude_start"), F.col("longitude_start")).alias("coord_start"),
        coordinate_label(F.col("latitude_end"), F.col("longitude_end")).alias("coord_end"),
    ).select(*ACTIVITY_COLUMNS)


def activities(staged: DataFrame, compat: bool = False, limits: SkewLimits = DEFAULT_LIMITS) -> DataFrame:
    """The 17-column activity fact table, one row per (user_id, activity_id).

    ``compat`` takes segment distances from the activity_id-only ordering of the
    published model; timing, counts, endpoints and keys are unaffected.
    """
    return _finish(_rollup(staged, compat, limits))


def activity_timing(staged: DataFrame) -> DataFrame:
    """Start, end, dates, whole-minute duration and point count per activity."""
    return activities(staged).select(
        "user_id",
        "activity_id",
        "activity_started_timestamp",
        "activity_ended_timestamp",
        "activity_started_date",
        "activity_ended_date",
        "duration_minutes",
        "total_gps_points",
    )


def activity_distance_speed(staged: DataFrame) -> DataFrame:
    """Total km and average km/h (over elapsed seconds) per activity."""
    return activities(staged).select("user_id", "activity_id", "total_distance_km", "avg_speed_kph")


def activity_endpoints(staged: DataFrame) -> DataFrame:
    """Coordinates of the first and last point of each activity."""
    return activities(staged).select(
        "user_id", "activity_id", "latitude_start", "longitude_start", "latitude_end", "longitude_end"
    )


def activity_coordinate_labels(staged: DataFrame) -> DataFrame:
    """'lat,lon' labels of each activity's start and end point."""
    return activities(staged).select("user_id", "activity_id", "coord_start", "coord_end")


def activity_surrogate_keys(staged: DataFrame) -> DataFrame:
    """The stable MD5 key of every distinct (user_id, activity_id)."""
    return (
        staged.select(*KEY)
        .distinct()
        .select(*KEY, surrogate_key("user_id", "activity_id").alias("activity_sk"))
    )


def shared_activity_ids(acts: DataFrame) -> DataFrame:
    """Activity ids used by more than one activity row, hence by several users."""
    return (
        acts.where(F.col("activity_id").isNotNull())
        .groupBy("activity_id")
        .agg(F.count(F.lit(1)).alias("n_users"))
        .where(F.col("n_users") > 1)
    )


def distance_leak_report(staged: DataFrame, limits: SkewLimits = DEFAULT_LIMITS) -> DataFrame:
    """Extra km the activity_id-only ordering adds to activities with a shared id.

    distance_km is the activity's total distance, compat_distance_km the total
    under the published ordering. Points are shuffled once, by activity_id: the
    two orderings, the per-activity sums and the count of users sharing the id
    all reuse that partitioning, so no join is needed. Activity ids with a very
    large number of points are rolled up from distinct rows in time chunks.
    """
    staged = motion(staged)
    shared_keys, shared_order = point_ordering(True, staged.columns)
    own_keys, own_order = point_ordering(False, staged.columns)
    ordinary, heavy = split_hot(staged, shared_keys, limits.hot_points)
    pts = ordinary.repartition("activity_id")
    own, shared = activity_window(), shared_id_window()
    lat, lon = F.col("latitude_deg"), F.col("longitude_deg")
    dist = haversine_km(F.lag(lat).over(own), F.lag(lon).over(own), lat, lon)
    compat_dist = haversine_km(F.lag(lat).over(shared), F.lag(lon).over(shared), lat, lon)
    both = (
        pts.select(*KEY, dist.alias("d"), compat_dist.alias("cd"))
        .groupBy(*KEY)
        .agg(F.sum("d").alias("distance_km"), F.sum("cd").alias("compat_distance_km"))
    )
    if heavy is not None:
        mine = rollup_positions(hot_positions(heavy, own_keys, own_order, limits.chunk_seconds))
        theirs = rollup_positions(hot_positions(heavy, shared_keys, shared_order, limits.chunk_seconds))
        both = both.unionByName(
            mine.select(*KEY, F.col("total_distance_km").alias("distance_km")).join(
                theirs.select(*KEY, F.col("total_distance_km").alias("compat_distance_km")), KEY
            )
        )
    sharing = F.count(F.lit(1)).over(Window.partitionBy("activity_id"))
    return (
        both.select("*", sharing.alias("sharing_users"))
        .where(F.col("sharing_users") >= 2)
        .select(
            *KEY,
            F.col("sharing_users").cast("bigint"),
            "distance_km",
            "compat_distance_km",
            (F.col("compat_distance_km") - F.col("distance_km")).alias("extra_km"),
        )
    )
