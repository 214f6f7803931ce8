"""Batch loaders on small landing folders built here."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from trackflow.plans import ingest
from trackflow.schemas import RAW_POINTS, TRACK_FILES

HEADER = "h1\nh2\nh3\nh4\nh5\nh6\n"


def _notice(path, generation, body):
    text = HEADER + body
    return (path, generation, dt.datetime(2012, 5, 1), len(text), text)


@pytest.fixture()
def landing(spark):
    return spark.createDataFrame(
        [
            _notice("Data/001/T/a.plt", 1, "40.0,116.3,0,10,0,2012-04-01,10:00:00\nnot a point\n"),
            _notice("Data/002/T/b.plt", 1, "30.0,116.3,0,10,0,2012-04-02,10:00:00\n"),
            _notice("Data/002/labels.txt", 1, "40.0,116.3,0,10,0,2012-04-01,10:00:00\n"),
            _notice("Other/002/c.plt", 1, "40.0,116.3,0,10,0,2012-04-01,10:00:00\n"),
        ],
        TRACK_FILES,
    )


def _raw(spark):
    return spark.createDataFrame(
        [
            ("001", "a", 41.0, 116.3, 1.0, dt.datetime(2011, 1, 1)),
            ("001", "a", 41.0, 116.3, 1.0, dt.datetime(2011, 1, 1)),
            ("003", "z", 42.0, 116.3, None, dt.datetime(2011, 1, 2)),
        ],
        RAW_POINTS,
    )


def test_ingest_creates_table_appends_and_quarantines(spark, landing, tmp_path):
    raw_table, quarantine = str(tmp_path / "raw"), str(tmp_path / "q")
    out = ingest.ingest_track_files(spark, landing, raw_table, quarantine)
    assert sorted((r.user_id, r.activity_id) for r in out.collect()) == [("001", "a"), ("002", "b")]
    rejects = spark.read.parquet(quarantine).collect()
    assert [(r.path, r.line_no, r.reason) for r in rejects] == [("Data/001/T/a.plt", 2, "field_count")]
    again = ingest.ingest_track_files(spark, landing, raw_table, quarantine)
    assert again.count() == 4


def test_append_fails_on_null_required_column(spark, tmp_path):
    raw_table = str(tmp_path / "raw")
    ingest.ensure_raw_table(spark, raw_table)
    # Made-up row with a missing user id, which the loader must refuse.
    bad = spark.createDataFrame(
        [(None, "a", 40.0, 116.3, 1.0, dt.datetime(2012, 1, 1))],
        "user_id string, activity_id string, latitude double, longitude double, altitude_ft double, timestamp timestamp",
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        ingest.append_points(bad, raw_table)
    assert ingest.read_raw_table(spark, raw_table).count() == 0


def test_upsert_replaces_activities_and_is_repeatable(spark, landing, tmp_path):
    raw_table, quarantine = str(tmp_path / "raw"), str(tmp_path / "q")
    ingest.seed_raw_table(_raw(spark), raw_table)
    first = sorted(map(tuple, ingest.upsert_reuploaded_tracks(spark, landing, raw_table, quarantine).collect()))
    assert [(r[0], r[1], r[2]) for r in first] == [("001", "a", 40.0), ("002", "b", 30.0), ("003", "z", 42.0)]
    second = sorted(map(tuple, ingest.upsert_reuploaded_tracks(spark, landing, raw_table, quarantine).collect()))
    assert second == first
