"""Consecutive-point segments: previous point, great-circle distance, speed.

Points of an activity are ordered by time, then latitude, then longitude, so
timestamp ties resolve the same way on every run; rows that still tie share
their position, and altitude orders them where it is part of the output. The
window is partitioned by the activity key, which is also the grouping key of
the activity roll-up: Spark shuffles the points once and reuses that
partitioning downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackflow.functions.time import elapsed_seconds
from trackflow.operators.ordering import DEFAULT_LIMITS, SkewLimits, motion, previous_points
from trackflow.schemas import SEGMENT_COLUMNS

POINT_ORDER = ["activity_timestamp", "latitude_deg", "longitude_deg"]
DEFAULT_MAX_KPH = 1000.0


def activity_window() -> Window:
    """Points of one activity (user_id, activity_id) in time order."""
    return Window.partitionBy("user_id", "activity_id").orderBy(*POINT_ORDER)


def shared_id_window() -> Window:
    """Points of every user sharing an activity_id, interleaved in time order.

    This is how the published model orders points; it lets one user's hop to
    another user's point count as distance.
    """
    return Window.partitionBy("activity_id").orderBy(
        "activity_timestamp", "user_id", "latitude_deg", "longitude_deg"
    )


def with_previous_point(staged: DataFrame, compat: bool = False, limits: SkewLimits = DEFAULT_LIMITS) -> DataFrame:
    """Staged points plus the previous point's coordinates and time, and its distance.

    Adds prev_latitude_deg, prev_longitude_deg, prev_timestamp and
    distance_from_prev_point_km (NULL on the first point). Points removed by
    staging are not bridged as gaps: the previous staged point is used.
    Activities with a very large number of points are ordered in time chunks
    (see trackflow.operators.ordering), with the same result.
    """
    return previous_points(staged, compat, limits)


def previous_point(staged: DataFrame) -> DataFrame:
    """Each staged point with the coordinates of the point before it in its activity."""
    return with_previous_point(motion(staged)).select(
        "user_id",
        "activity_id",
        "activity_timestamp",
        "latitude_deg",
        "longitude_deg",
        "prev_latitude_deg",
        "prev_longitude_deg",
    )


def segment_distances(staged: DataFrame, compat: bool = False, limits: SkewLimits = DEFAULT_LIMITS) -> DataFrame:
    """Great-circle km from each staged point to the previous point of its activity.

    NULL on an activity's first point. ``compat`` takes the previous point among
    all users sharing the activity_id, as the published model does.
    """
    return with_previous_point(motion(staged), compat, limits).select(*SEGMENT_COLUMNS)


def segment_speeds(staged: DataFrame) -> DataFrame:
    """Segments with whole seconds since the previous point and the implied km/h.

    speed_kph is NULL when the distance is NULL or no time passed.
    """
    seg = with_previous_point(motion(staged))
    seconds = (F.unix_seconds("activity_timestamp") - F.unix_seconds("prev_timestamp")).cast("bigint")
    return seg.select(
        "user_id",
        "activity_id",
        "activity_timestamp",
        F.col("distance_from_prev_point_km").alias("distance_km"),
        seconds.alias("seconds"),
        F.try_divide(
            F.col("distance_from_prev_point_km"),
            elapsed_seconds(F.col("prev_timestamp"), F.col("activity_timestamp")) / 3600.0,
        ).alias("speed_kph"),
    )


def segment_speed_outliers(staged: DataFrame, max_kph: float = DEFAULT_MAX_KPH) -> DataFrame:
    """GPS jumps: segments faster than max_kph, or covering distance in no time."""
    seg = segment_speeds(staged).where(F.col("distance_km").isNotNull())
    jump = ((F.col("seconds") > 0) & (F.col("speed_kph") > max_kph)) | (
        (F.col("seconds") == 0) & (F.col("distance_km") > 0)
    )
    return seg.where(jump).select(
        "user_id",
        "activity_id",
        "activity_timestamp",
        "distance_km",
        "seconds",
        F.when(F.col("seconds") > 0, F.col("speed_kph")).alias("speed_kph"),
    )
