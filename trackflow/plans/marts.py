"""Full rebuilds of the stored analytic tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from trackflow.operators.activities import activities as build_activities
from trackflow.operators.cleaning import stage_points
from trackflow.operators.retention import retention as build_retention
from trackflow.operators.retention import retention_matrix
from trackflow.operators.users import users as build_users
from trackflow.plans import storage
from trackflow.plans.ingest import ingest_track_files
from trackflow.schemas import ACTIVITIES, ACTIVITY_COLUMNS, RETENTION, USER_COLUMNS, USERS

MART_TABLES = ["activities", "users", "retention", "retention_matrix"]
BUCKETED = [storage.BUCKET_COLUMN]


def mart_path(target: str, name: str) -> str:
    """Location of a named mart table under a target folder."""
    return os.path.join(target, name)


def read_activities(spark: SparkSession, path: str) -> DataFrame:
    """Stored activities by their declared schema, empty or not."""
    return storage.read_table(spark, path, ACTIVITY_COLUMNS, storage.bucketed_schema(ACTIVITIES))


def read_users(spark: SparkSession, path: str) -> DataFrame:
    """Stored users by their declared schema, empty or not."""
    return storage.read_table(spark, path, USER_COLUMNS, storage.bucketed_schema(USERS))


def store_activities(acts: DataFrame, path: str) -> None:
    """Replace the stored activities, partitioned by user bucket."""
    storage.overwrite(storage.gathered(storage.with_bucket(acts), BUCKETED), path, BUCKETED)


def store_users(user_table: DataFrame, path: str) -> None:
    """Replace the stored users, partitioned by user bucket."""
    storage.overwrite(storage.gathered(storage.with_bucket(user_table), BUCKETED), path, BUCKETED)


def build_marts(spark: SparkSession, raw: DataFrame, target: str) -> DataFrame:
    """Rebuild activities, users, retention and the retention matrix under target.

    Each table fully replaces its previous contents and is built from the
    stored table before it, so points are scanned and shuffled once. Returns
    (table_name, row_count) of the stored tables.
    """
    acts_path = mart_path(target, "activities")
    users_path = mart_path(target, "users")
    store_activities(build_activities(stage_points(raw)), acts_path)
    acts = read_activities(spark, acts_path)
    store_users(build_users(acts), users_path)
    user_table = read_users(spark, users_path)
    storage.overwrite(build_retention(acts, user_table), mart_path(target, "retention"))
    ret = spark.read.schema(RETENTION).parquet(mart_path(target, "retention"))
    matrix = retention_matrix(ret)
    storage.overwrite(matrix, mart_path(target, "retention_matrix"))
    stored = {
        "activities": read_activities(spark, acts_path),
        "users": read_users(spark, users_path),
        "retention": ret,
        "retention_matrix": spark.read.schema(matrix.schema).parquet(mart_path(target, "retention_matrix")),
    }
    counts = [(name, stored[name].count()) for name in MART_TABLES]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def load_and_rebuild(
    spark: SparkSession, landing: DataFrame, raw_table: str, quarantine: str, target: str
) -> DataFrame:
    """Scheduled run: append landing points to the raw table, then rebuild every mart.

    Returns the rebuilt user table.
    """
    raw = ingest_track_files(spark, landing, raw_table, quarantine)
    build_marts(spark, raw, target)
    return read_users(spark, mart_path(target, "users"))
