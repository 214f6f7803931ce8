"""Jobs that store tables: mart rebuilds and incremental merges after a load.

Each run writes under a fresh folder inside the shared checkpoint folder and
returns the stored result read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackflow.config import configure, new_run_dir
from trackflow.operators.activities import activities as build_activities
from trackflow.operators.cleaning import stage_points
from trackflow.operators.users import users as build_users
from trackflow.plans import incremental
from trackflow.plans import marts as mart_plans
from trackflow.plans.ingest import parse_landing, points_of
from trackflow.plans.parallel_loads import load_in_parallel
from trackflow.sources.tables import load_raw_points, load_track_files
from trackflow.sources.track_files import body_lines, scan_track_files


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the four analytic tables from raw_points; returns their row counts."""
    configure(spark)
    target = new_run_dir(spark, "marts")
    return mart_plans.build_marts(spark, load_raw_points(spark, data_dir), target)


def _stored_marts(
    spark: SparkSession, data_dir: str, with_users: bool
) -> tuple[DataFrame, DataFrame, str, str]:
    """Store the marts built from raw_points, and parse the landing files' points."""
    configure(spark)
    run = new_run_dir(spark, "merge")
    raw = load_raw_points(spark, data_dir)
    acts_path, users_path = f"{run}/activities", f"{run}/users"
    mart_plans.store_activities(build_activities(stage_points(raw)), acts_path)
    if with_users:
        mart_plans.store_users(build_users(mart_plans.read_activities(spark, acts_path)), users_path)
    new_points = points_of(parse_landing(load_track_files(spark, data_dir)))
    return raw, new_points, acts_path, users_path


def incremental_activities_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored activities brought up to date with the landing files' points."""
    raw, new_points, acts_path, _ = _stored_marts(spark, data_dir, with_users=False)
    return incremental.incremental_activities_merge(spark, raw, new_points, acts_path)


def incremental_users_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored users brought up to date with the landing files' points."""
    raw, new_points, acts_path, users_path = _stored_marts(spark, data_dir, with_users=True)
    return incremental.incremental_users_merge(spark, raw, new_points, acts_path, users_path)


def late_file_cohort_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose cohort month moves earlier once the landing files are loaded."""
    configure(spark)
    new_points = points_of(body_lines(scan_track_files(load_track_files(spark, data_dir))))
    return incremental.late_file_cohort_changes(load_raw_points(spark, data_dir), new_points)


def parallel_track_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table that ten loads fill at the same time with the landing track files."""
    configure(spark)
    return load_in_parallel(spark, load_track_files(spark, data_dir), new_run_dir(spark, "parallel-loads"))
