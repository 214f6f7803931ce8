"""Jobs that build the cleaned points, segments and analytic marts from raw_points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackflow.config import configure, shared_dir
from trackflow.operators import activities as act
from trackflow.operators import cleaning, retention as ret, segments, trips
from trackflow.operators.users import users as build_users
from trackflow.sources.tables import load_raw_points


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return load_raw_points(spark, data_dir)


def _staged(spark: SparkSession, data_dir: str, compat: bool = False) -> DataFrame:
    return cleaning.stage_points(_raw(spark, data_dir), compat=compat)


def valid_coordinate_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw points whose coordinates are on the globe."""
    return cleaning.filter_valid_coordinates(_raw(spark, data_dir))


def points_after_min_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw points from 2007 on, dropping points of unset device clocks."""
    return cleaning.filter_min_year(_raw(spark, data_dir))


def clean_altitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw points with altitude converted to metres and the no-fix marker as NULL."""
    return cleaning.clean_altitude(_raw(spark, data_dir))


def staged_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw points cleaned into staged points."""
    return _staged(spark, data_dir)


def staged_points_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged points with the published (dividing) altitude conversion."""
    return _staged(spark, data_dir, compat=True)


def dedupe_raw_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table without repeated rows."""
    return cleaning.dedupe_raw_points(_raw(spark, data_dir))


def reuploaded_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activities whose track file was loaded more than once."""
    return cleaning.reuploaded_activities(_raw(spark, data_dir))


def previous_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged points with their predecessor's coordinates."""
    return segments.previous_point(_staged(spark, data_dir))


def segment_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Great-circle distance from each staged point to its predecessor."""
    return segments.segment_distances(_staged(spark, data_dir))


def segment_distances_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment distances under the published activity_id-only ordering."""
    return segments.segment_distances(_staged(spark, data_dir), compat=True)


def segment_speed_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments whose implied speed is impossible even by air."""
    return segments.segment_speed_outliers(_staged(spark, data_dir))


def activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The activity fact table."""
    return act.activities(_staged(spark, data_dir))


def activities_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The activity fact table with the published, leaking distances."""
    return act.activities(_staged(spark, data_dir), compat=True)


def activity_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start, end, dates, whole-minute duration and point count of every activity."""
    return act.activity_timing(_staged(spark, data_dir))


def activity_distance_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total distance and average speed of every activity."""
    return act.activity_distance_speed(_staged(spark, data_dir))


def activity_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start and end coordinates of every activity."""
    return act.activity_endpoints(_staged(spark, data_dir))


def activity_coordinate_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """'lat,lon' labels of every activity's start and end point."""
    return act.activity_coordinate_labels(_staged(spark, data_dir))


def activity_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The MD5 key of every activity present in the staged points."""
    return act.activity_surrogate_keys(_staged(spark, data_dir))


def shared_activity_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity ids used by more than one user."""
    return act.shared_activity_ids(activities(spark, data_dir))


def distance_leak_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance added by the published ordering to activities with a shared id."""
    return act.distance_leak_report(_staged(spark, data_dir))


def users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user dimension."""
    return build_users(activities(spark, data_dir))


def users_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user dimension on the published, leaking distances."""
    return build_users(activities_compat(spark, data_dir))


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each activity with its user's cohort month; activities are built once and reused."""
    shared_dir(spark)
    a = activities(spark, data_dir).checkpoint()
    return ret.cohort_activity(build_users(a), a)


def retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly retention cohorts from one pass over the activities."""
    return ret.retention(activities(spark, data_dir))


def retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention pivoted by month offset.

    The retention table (at most cohorts x months rows) is checkpointed in the
    shared folder first, so discovering the offset columns and filling them
    read it instead of recomputing it from raw points.
    """
    shared_dir(spark)
    return ret.retention_matrix(retention(spark, data_dir).checkpoint())


def retention_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each cohort active at each month offset."""
    return ret.retention_rates(retention(spark, data_dir))


def cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """New users per cohort month and how many were active the month after."""
    return ret.cohort_summary(retention(spark, data_dir))


def trip_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activities split into trips at gaps of more than 20 minutes between points."""
    return trips.trip_splits(_staged(spark, data_dir))


def stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places where activities stay in one 0.002-degree cell for 20 minutes or more."""
    return trips.stays(_staged(spark, data_dir))
