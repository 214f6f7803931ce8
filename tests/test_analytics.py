"""Quality, report and travel-mode jobs against DuckDB SQL; sketches against exact answers."""

import math
import os

import pytest

from tests.compare import assert_same, duck
from trackflow.jobs import analytics, analytics_sql, marts_sql

CASES = [
    ("check_ids_not_null", analytics_sql.CHECK_IDS_NOT_NULL_SQL),
    ("check_orphan_activities", analytics_sql.CHECK_ORPHAN_ACTIVITIES_SQL),
    ("check_distance_present", analytics_sql.CHECK_DISTANCE_PRESENT_SQL),
    ("check_distance_range", analytics_sql.CHECK_DISTANCE_RANGE_SQL),
    ("check_raw_coordinates", analytics_sql.CHECK_RAW_COORDINATES_SQL),
    ("quality_report", analytics_sql.QUALITY_REPORT_SQL),
    ("engagement_summary", analytics_sql.ENGAGEMENT_SUMMARY_SQL),
    ("top_users", analytics_sql.TOP_USERS_SQL),
    ("activity_density", analytics_sql.ACTIVITY_DENSITY_SQL),
    ("monthly_active_users", analytics_sql.MONTHLY_ACTIVE_USERS_SQL),
    ("growth_accounting", analytics_sql.GROWTH_ACCOUNTING_SQL),
    ("user_monthly_activity", analytics_sql.USER_MONTHLY_ACTIVITY_SQL),
    ("user_home_cells", analytics_sql.USER_HOME_CELLS_SQL),
    ("popular_routes", analytics_sql.POPULAR_ROUTES_SQL),
    ("travel_mode_by_speed", analytics_sql.TRAVEL_MODE_BY_SPEED_SQL),
    ("clean_mode_labels", analytics_sql.CLEAN_MODE_LABELS_SQL),
    ("segment_mode_labels", analytics_sql.SEGMENT_MODE_LABELS_SQL),
    ("labelled_mode_distance", analytics_sql.LABELLED_MODE_DISTANCE_SQL),
    ("mode_speed_profile", analytics_sql.MODE_SPEED_PROFILE_SQL),
    ("suspicious_activities", analytics_sql.SUSPICIOUS_ACTIVITIES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, folder, name, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same(getattr(analytics, name)(spark, data_dir), duck(data_dir), sql)


def _exact_cells(con, scale):
    sql = marts_sql.with_ctes(*marts_sql.STAGED_CTES) + f"""
    SELECT CAST(floor(latitude_deg * {scale}) AS BIGINT), CAST(floor(longitude_deg * {scale}) AS BIGINT),
           count(*), count(DISTINCT user_id)
    FROM staged GROUP BY 1, 2"""
    return {(a, b): (n, u) for a, b, n, u in con.sql(sql).fetchall()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_users_per_cell_within_bounds(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    exact = _exact_cells(duck(data_dir), 10)
    got = {(r.cell_lat, r.cell_lon): (r.points, r.users_approx)
           for r in analytics.approx_users_per_cell(spark, data_dir).collect()}
    assert got.keys() == exact.keys()
    close = 0
    for cell, (n, u) in exact.items():
        pts, est = got[cell]
        assert pts == n
        assert abs(est - u) <= max(1, 0.15 * u)
        close += abs(est - u) <= max(1, 0.05 * u)
    assert close >= 0.95 * len(exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_top_start_cells_within_bounds(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    exact = {c: n for c, (n, _) in _exact_cells(duck(data_dir), 100).items()}
    rows = analytics.approx_top_start_cells(spark, data_dir).collect()
    k = 20
    assert len(rows) == min(k, len(exact))
    kth = sorted(exact.values(), reverse=True)[min(k, len(exact)) - 1]
    listed = {(r.cell_lat, r.cell_lon) for r in rows}
    for r in rows:
        n = exact[(r.cell_lat, r.cell_lon)]
        assert abs(r.points_approx - n) <= 0.01 * n
        assert n >= 0.99 * kth
    for cell, n in exact.items():
        if n > 1.01 * kth:
            assert cell in listed


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_user_speed_quantiles_within_bounds(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    sql = marts_sql.with_ctes(*marts_sql.SEGMENT_CTES) + """
    SELECT user_id, distance_from_prev_point_km / ((epoch_us(activity_timestamp) - epoch_us(prev_timestamp)) / 3600000000.0)
    FROM segments WHERE distance_from_prev_point_km IS NOT NULL AND activity_timestamp > prev_timestamp"""
    speeds = {}
    for user, v in duck(data_dir).sql(sql).fetchall():
        speeds.setdefault(user, []).append(v)
    rows = analytics.approx_user_speed_quantiles(spark, data_dir).collect()
    assert {r.user_id for r in rows} == set(speeds)
    for r in rows:
        vals = sorted(speeds[r.user_id])
        n = len(vals)
        assert r.segments == n
        for q, got in ((0.5, r.p50_kph), (0.95, r.p95_kph)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if math.isclose(v, got, rel_tol=1e-9)]
            assert ranks, (r.user_id, q, got)
            assert min(abs(x - target) for x in ranks) <= max(1, 0.01 * n)
