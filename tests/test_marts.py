"""Mart jobs against independent DuckDB SQL over the same tables."""

import pytest

from tests.compare import assert_same, duck
from trackflow.jobs import marts, marts_sql

CASES = [
    ("valid_coordinate_points", marts_sql.VALID_COORDINATE_POINTS_SQL),
    ("points_after_min_year", marts_sql.POINTS_AFTER_MIN_YEAR_SQL),
    ("clean_altitude", marts_sql.CLEAN_ALTITUDE_SQL),
    ("staged_points", marts_sql.STAGED_POINTS_SQL),
    ("staged_points_compat", marts_sql.STAGED_POINTS_COMPAT_SQL),
    ("previous_point", marts_sql.PREVIOUS_POINT_SQL),
    ("segment_distances", marts_sql.SEGMENT_DISTANCES_SQL),
    ("segment_distances_compat", marts_sql.SEGMENT_DISTANCES_COMPAT_SQL),
    ("segment_speed_outliers", marts_sql.SEGMENT_SPEED_OUTLIERS_SQL),
    ("activities", marts_sql.ACTIVITIES_SQL),
    ("activities_compat", marts_sql.ACTIVITIES_COMPAT_SQL),
    ("activity_timing", marts_sql.ACTIVITY_TIMING_SQL),
    ("activity_distance_speed", marts_sql.ACTIVITY_DISTANCE_SPEED_SQL),
    ("activity_endpoints", marts_sql.ACTIVITY_ENDPOINTS_SQL),
    ("activity_coordinate_labels", marts_sql.ACTIVITY_COORDINATE_LABELS_SQL),
    ("activity_surrogate_keys", marts_sql.ACTIVITY_SURROGATE_KEYS_SQL),
    ("shared_activity_ids", marts_sql.SHARED_ACTIVITY_IDS_SQL),
    ("distance_leak_report", marts_sql.DISTANCE_LEAK_REPORT_SQL),
    ("users", marts_sql.USERS_SQL),
    ("users_compat", marts_sql.USERS_COMPAT_SQL),
    ("cohort_activity", marts_sql.COHORT_ACTIVITY_SQL),
    ("retention", marts_sql.RETENTION_SQL),
    ("retention_rates", marts_sql.RETENTION_RATES_SQL),
    ("cohort_summary", marts_sql.COHORT_SUMMARY_SQL),
    ("dedupe_raw_points", marts_sql.DEDUPE_RAW_POINTS_SQL),
    ("reuploaded_activities", marts_sql.REUPLOADED_ACTIVITIES_SQL),
    ("trip_splits", marts_sql.TRIP_SPLITS_SQL),
    ("stays", marts_sql.STAYS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, folder, name, sql):
    import os

    data_dir = os.path.join(data_root, folder)
    assert_same(getattr(marts, name)(spark, data_dir), duck(data_dir), sql)
