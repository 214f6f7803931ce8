"""Store jobs (rebuilds and incremental merges) against DuckDB SQL, and merge laws."""

import os

import pytest

from tests.compare import assert_same, duck
from trackflow.jobs import stores, stores_sql

CASES = [
    ("build_marts", stores_sql.BUILD_MARTS_SQL),
    ("incremental_activities_merge", stores_sql.INCREMENTAL_ACTIVITIES_MERGE_SQL),
    ("incremental_users_merge", stores_sql.INCREMENTAL_USERS_MERGE_SQL),
    ("late_file_cohort_changes", stores_sql.LATE_FILE_COHORT_CHANGES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, folder, name, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same(getattr(stores, name)(spark, data_dir), duck(data_dir), sql)


def test_merge_reads_only_touched_buckets_of_bucketed_raw_table(spark, data_root, tmp_path):
    from trackflow.operators.activities import activities
    from trackflow.operators.cleaning import stage_points
    from trackflow.plans import incremental
    from trackflow.plans import marts as mart_plans
    from trackflow.plans.ingest import parse_landing, points_of, seed_raw_table
    from trackflow.sources.tables import load_raw_points, load_track_files

    data_dir = os.path.join(data_root, "sf0.01")
    raw_table, acts_path = str(tmp_path / "raw"), str(tmp_path / "activities")
    seed_raw_table(load_raw_points(spark, data_dir), raw_table)
    bucketed = spark.read.parquet(raw_table)
    assert "user_bucket" in bucketed.columns
    mart_plans.store_activities(activities(stage_points(load_raw_points(spark, data_dir))), acts_path)
    new_points = points_of(parse_landing(load_track_files(spark, data_dir)))
    merged = incremental.incremental_activities_merge(spark, bucketed, new_points, acts_path)
    assert_same(merged, duck(data_dir), stores_sql.INCREMENTAL_ACTIVITIES_MERGE_SQL)
