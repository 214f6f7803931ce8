"""User and engagement figures on the published distances, worked out by hand."""

import datetime as dt

import pytest

from trackflow.jobs import analytics, marts
from trackflow.schemas import RAW_POINTS

DEGREE_KM = 111.19  # one degree of latitude


def test_distances_leak_between_users_who_share_an_activity_id(spark, tmp_path):
    # Made-up tracks: both users' recordings have the id "trip"; each moves 0.1 degrees north.
    start = dt.datetime(2010, 5, 1, 8)
    rows = [
        ("a", "trip", 10.0, 20.0, 0.0, start),
        ("a", "trip", 10.1, 20.0, 0.0, start + dt.timedelta(minutes=10)),
        ("b", "trip", 12.0, 20.0, 0.0, start + dt.timedelta(minutes=20)),
        ("b", "trip", 12.1, 20.0, 0.0, start + dt.timedelta(minutes=30)),
    ]
    spark.createDataFrame(rows, RAW_POINTS).write.parquet(str(tmp_path / "raw_points.parquet"))
    own = {r.user_id: r.lifetime_distance_km for r in marts.users(spark, str(tmp_path)).collect()}
    leaking = {r.user_id: r.lifetime_distance_km for r in marts.users_compat(spark, str(tmp_path)).collect()}
    assert own == pytest.approx({"a": 0.1 * DEGREE_KM, "b": 0.1 * DEGREE_KM}, rel=1e-2)
    assert leaking == pytest.approx({"a": 0.1 * DEGREE_KM, "b": 2.0 * DEGREE_KM}, rel=1e-2)
    summary = analytics.engagement_summary_compat(spark, str(tmp_path)).first()
    assert (summary.users, summary.activities, summary.avg_duration_minutes) == (2, 2, 10.0)
    assert summary.avg_distance_km == pytest.approx(1.05 * DEGREE_KM, rel=1e-2)
