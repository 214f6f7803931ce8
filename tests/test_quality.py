"""Each data-quality check finds the defect planted in small built inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.test_golden import ROWS
from trackflow.operators import quality
from trackflow.operators.activities import activities
from trackflow.operators.cleaning import stage_points
from trackflow.operators.users import users
from trackflow.schemas import RAW_POINTS


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame([r[:5] + (dt.datetime.fromisoformat(r[5]),) for r in ROWS], RAW_POINTS)


@pytest.fixture(scope="module")
def acts(raw):
    df = activities(stage_points(raw)).cache()
    yield df
    df.unpersist()


def test_not_null_finds_missing_user(acts):
    damaged = acts.withColumn("user_id", F.when(F.col("activity_id") == "single", None).otherwise(F.col("user_id")))
    assert quality.check_not_null(damaged, "user_id").count() == 1
    assert quality.check_any_null(damaged, ["user_id", "activity_id"]).count() == 1


def test_unique_reports_repeated_value_with_count(acts):
    rows = quality.check_unique(acts, "activity_id").collect()
    assert [(r.activity_id, r["count"]) for r in rows] == [("shared", 2)]
    assert quality.check_unique(acts, "activity_sk").count() == 0


def test_relationship_finds_orphans(acts):
    parents = users(acts).where(F.col("user_id") != "002")
    assert quality.check_relationship(acts, "user_id", parents, "user_id").count() == 2


def test_at_least_one_on_all_null_and_empty(acts):
    single = acts.where(F.col("activity_id") == "single")
    assert quality.check_at_least_one(single, "total_distance_km").count() == 1
    assert quality.check_at_least_one(acts.limit(0), "total_distance_km").count() == 1
    assert quality.check_at_least_one(acts, "total_distance_km").count() == 0


def test_between_lets_null_pass(acts):
    rows = quality.check_between(acts, "total_distance_km", 0, 5000).collect()
    assert [r.activity_id for r in rows] == ["flight"]


def test_coordinates_on_raw_points(raw, spark):
    assert quality.check_coordinates(raw, "latitude", "longitude").count() == 2
    extra = spark.createDataFrame(
        [("x", "y", None, 200.0, None, dt.datetime(2010, 1, 1)), ("x", "y", None, 100.0, None, dt.datetime(2010, 1, 1)),
         ("x", "y", float("nan"), 100.0, None, dt.datetime(2010, 1, 1))],
        "user_id string, activity_id string, latitude double, longitude double, altitude_ft double, timestamp timestamp",
    )
    assert quality.check_coordinates(extra, "latitude", "longitude").count() == 2


def test_report_passes_with_one_warning_and_enforce_fails_on_errors(raw, acts):
    report = quality.quality_report(stage_points(raw), acts, users(acts))
    rows = report.collect()
    assert len(rows) == 12
    assert sorted(r.status for r in rows).count("pass") == 11
    assert [r.column for r in rows if r.status == "warn"] == ["total_distance_km"]
    quality.enforce(report)
    damaged = acts.withColumn("user_id", F.when(F.col("activity_id") == "single", None).otherwise(F.col("user_id")))
    bad = quality.quality_report(stage_points(raw), damaged, users(damaged))
    with pytest.raises(quality.QualityError):
        quality.enforce(bad)
