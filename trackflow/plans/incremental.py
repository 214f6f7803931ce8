"""Incremental maintenance of stored activities and users after a load.

Only activities that receive new points are recomputed, from all their raw
and new points together; only users with new points are re-rolled from their
activities. Stored tables are bucketed by user, so each merge rewrites only
the buckets of touched users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.functions.time import month_start
from trackflow.operators.activities import activities as build_activities
from trackflow.operators.cleaning import stage_points
from trackflow.operators.users import users as build_users
from trackflow.plans import storage
from trackflow.plans.marts import read_activities, read_users
from trackflow.schemas import ACTIVITY_COLUMNS, RAW_COLUMNS, USER_COLUMNS

KEY = ["user_id", "activity_id"]


def _touched_buckets(df: DataFrame) -> list[int]:
    """Bucket numbers of the users in df; at most the bucket count reaches the driver."""
    b = storage.with_bucket(df.select("user_id").distinct())
    return [r[0] for r in b.select(storage.BUCKET_COLUMN).distinct().collect()]


def recompute_activities(raw: DataFrame, new_points: DataFrame) -> DataFrame:
    """Activities with new points, rebuilt from their raw and new points together.

    When raw is the bucketed raw table (it has the user_bucket column), only
    the buckets of touched users are read.
    """
    keys = new_points.select(*KEY).distinct()
    if storage.BUCKET_COLUMN in raw.columns:
        raw = raw.where(F.col(storage.BUCKET_COLUMN).isin(_touched_buckets(new_points)))
    affected = raw.select(*RAW_COLUMNS).join(keys, KEY, "left_semi")
    return build_activities(stage_points(affected.unionByName(new_points.select(*RAW_COLUMNS))))


def merge_activities(spark: SparkSession, path: str, changed: DataFrame) -> DataFrame:
    """Upsert changed activities into the stored table.

    Ids that contain '-' can share a surrogate key, so the ids must agree too.
    """
    changed = storage.materialise(storage.with_bucket(changed.select(*ACTIVITY_COLUMNS)))
    buckets = _touched_buckets(changed)
    if buckets:
        stored = spark.read.schema(changed.schema).parquet(path)
        stored = stored.where(F.col(storage.BUCKET_COLUMN).isin(buckets))
        same = [
            F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in ("activity_sk", "user_id", "activity_id")
        ]
        kept = stored.alias("old").join(changed.alias("new"), same, "left_anti")
        merged = storage.materialise(
            kept.select(*ACTIVITY_COLUMNS, storage.BUCKET_COLUMN).unionByName(changed)
        )
        storage.rewrite_partitions(merged, path, [storage.BUCKET_COLUMN])
    return spark.read.schema(changed.schema).parquet(path).select(*ACTIVITY_COLUMNS)


def merge_users(spark: SparkSession, users_path: str, activities_path: str, new_points: DataFrame) -> DataFrame:
    """Re-roll users with new points from their stored activities; insert new users."""
    touched = new_points.select("user_id").distinct()
    acts = read_activities(spark, activities_path).join(touched, "user_id", "left_semi")
    changed = storage.materialise(storage.with_bucket(build_users(acts)))
    buckets = _touched_buckets(changed)
    if buckets:
        stored = spark.read.schema(changed.schema).parquet(users_path)
        stored = stored.where(F.col(storage.BUCKET_COLUMN).isin(buckets))
        kept = stored.join(changed.select("user_id"), "user_id", "left_anti")
        merged = storage.materialise(kept.select(*USER_COLUMNS, storage.BUCKET_COLUMN).unionByName(changed))
        storage.rewrite_partitions(merged, users_path, [storage.BUCKET_COLUMN])
    return read_users(spark, users_path)


def incremental_activities_merge(
    spark: SparkSession, raw: DataFrame, new_points: DataFrame, activities_path: str
) -> DataFrame:
    """Bring stored activities up to date with newly loaded points."""
    return merge_activities(spark, activities_path, recompute_activities(raw, new_points))


def incremental_users_merge(
    spark: SparkSession,
    raw: DataFrame,
    new_points: DataFrame,
    activities_path: str,
    users_path: str,
) -> DataFrame:
    """Bring stored activities, then stored users, up to date with newly loaded points."""
    incremental_activities_merge(spark, raw, new_points, activities_path)
    return merge_users(spark, users_path, activities_path, new_points)


def late_file_cohort_changes(raw: DataFrame, new_points: DataFrame) -> DataFrame:
    """Users whose cohort month moves earlier once new points are loaded.

    A user's first activity starts at their earliest staged point, so the
    cohort month is the month of that point: a per-user minimum, partially
    aggregated in every task, with no need to rebuild activities.
    """
    before = stage_points(raw).groupBy("user_id").agg(F.min("activity_timestamp").alias("b"))
    arriving = stage_points(new_points.select(*RAW_COLUMNS)).groupBy("user_id").agg(
        F.min("activity_timestamp").alias("n")
    )
    joined = before.join(arriving, "user_id")
    return joined.select(
        "user_id",
        month_start(F.col("b")).alias("cohort_before"),
        month_start(F.least("b", "n")).alias("cohort_after"),
    ).where(F.col("cohort_after") != F.col("cohort_before"))
