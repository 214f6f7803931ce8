"""Splitting very large activities gives exactly the results of the plain window."""

import datetime as dt
import os

import pytest

from tests.compare import spark_rows
from trackflow.operators import activities as act
from trackflow.operators import segments
from trackflow.operators.cleaning import stage_points
from trackflow.operators.ordering import SkewLimits
from trackflow.schemas import RAW_POINTS
from trackflow.sources.tables import load_raw_points

PLAIN = SkewLimits(hot_points=None)
# Tiny limits force nearly every activity through the chunked path: chunks of
# one minute and copies re-expanded two at a time.
SPLIT = SkewLimits(hot_points=3, chunk_seconds=60, copies_per_piece=2)


def _same(a, b):
    assert spark_rows(a) == spark_rows(b)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def staged(request, spark, data_root):
    df = stage_points(load_raw_points(spark, os.path.join(data_root, request.param))).cache()
    yield df
    df.unpersist()


@pytest.mark.parametrize("compat", [False, True])
def test_activities_equal(staged, compat):
    _same(act.activities(staged, compat, SPLIT), act.activities(staged, compat, PLAIN))


@pytest.mark.parametrize("compat", [False, True])
def test_segments_equal(staged, compat):
    _same(
        segments.with_previous_point(staged, compat, SPLIT).drop("prev_timestamp"),
        segments.with_previous_point(staged, compat, PLAIN).drop("prev_timestamp"),
    )


def test_leak_report_equal(staged):
    _same(act.distance_leak_report(staged, SPLIT), act.distance_leak_report(staged, PLAIN))


def test_many_copies_and_chunk_edges(spark):
    t0 = dt.datetime(2010, 1, 1, 23, 59, 58)
    rows = [("u", "a", 40.0, 116.3, 1.0, t0)] * 7
    rows += [("u", "a", 40.001, 116.3, 1.0, t0 + dt.timedelta(seconds=1))]
    rows += [("u", "a", 40.002, 116.3, None, t0 + dt.timedelta(seconds=125))] * 3
    rows += [("u", "a", 40.002, 116.3, 5.0, t0 + dt.timedelta(seconds=125))]
    rows += [("v", "a", 41.0, 116.3, 1.0, t0 + dt.timedelta(seconds=2))] * 5
    rows += [("w", "b", 30.0, 116.3, 1.0, t0)] * 4
    staged = stage_points(spark.createDataFrame(rows, RAW_POINTS))
    for compat in (False, True):
        _same(act.activities(staged, compat, SPLIT), act.activities(staged, compat, PLAIN))
        _same(
            segments.with_previous_point(staged, compat, SPLIT),
            segments.with_previous_point(staged, compat, PLAIN),
        )
    single = {(r.user_id, r.activity_id): r for r in act.activities(staged, False, SPLIT).collect()}
    assert single[("w", "b")].total_distance_km == 0.0 and single[("w", "b")].total_gps_points == 4


def test_trip_splits_equal(staged):
    from trackflow.operators.trips import trip_splits

    _same(trip_splits(staged, 5.0, SPLIT), trip_splits(staged, 5.0, PLAIN))


def test_stays_equal(staged):
    from trackflow.operators.trips import stays

    _same(stays(staged, 2.0, 500, SPLIT), stays(staged, 2.0, 500, PLAIN))


def test_sampled_detection_finds_hot_keys(spark):
    from trackflow.operators.ordering import hot_keys

    # Made-up points: one activity with 20,000 rows among 2,000 single-point ones.
    rows = [("u", "hot", 40.0, 116.3, 0.0, dt.datetime(2010, 1, 1))] * 20000
    rows += [(f"v{i}", "x", 40.0, 116.3, 0.0, dt.datetime(2010, 1, 1)) for i in range(2000)]
    staged = stage_points(spark.createDataFrame(rows, RAW_POINTS))
    found = [tuple(r) for r in hot_keys(staged, ["user_id", "activity_id"], 10_000).collect()]
    assert found == [("u", "hot")]
