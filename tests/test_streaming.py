"""The track-file stream across restarts, replays and repeated deliveries."""

import datetime as dt
import os
import tempfile

import pytest

from tests.compare import assert_same, duck
from trackflow.jobs import streams, streams_sql
from trackflow.operators.activities import activities
from trackflow.operators.cleaning import stage_points
from trackflow.schemas import TRACK_FILES
from trackflow.streaming import ingest

HEADER = "h1\nh2\nh3\nh4\nh5\nh6\n"


def _notice(path, generation, body):
    text = HEADER + body
    return (path, generation, dt.datetime(2012, 5, 1), len(text), text)


A1 = "40.0,116.3,0,10,0,2012-04-01,10:00:00\n40.01,116.3,0,10,0,2012-04-01,10:01:00\nbad\n"
A2 = "41.0,116.3,0,10,0,2012-04-01,10:00:00\n"
B1 = "30.0,116.3,0,10,0,2012-04-02,10:00:00\n30.02,116.3,0,10,0,2012-04-02,10:30:00\n"
C1 = "30.02,116.3,0,10,0,2012-04-02,10:40:00\n"


def _write(spark, landing, name, rows):
    spark.createDataFrame(rows, TRACK_FILES).coalesce(1).write.parquet(os.path.join(landing, name))


def _run(spark, landing, run, rollup=True):
    q = ingest.start_track_stream(
        spark, landing, f"{run}/sink", f"{run}/checkpoint", rollup=rollup, max_files_per_trigger=1
    )
    q.awaitTermination()


@pytest.fixture()
def folders():
    root = tempfile.mkdtemp(prefix="trackflow-stream-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    return landing, os.path.join(root, "run")


def test_restart_loads_each_path_once(spark, folders):
    landing, run = folders
    _write(spark, landing, "n1", [_notice("Data/001/T/a.plt", 1, A1), _notice("Data/001/labels.txt", 1, "x")])
    _run(spark, landing, run)
    first = ingest.streamed_points(spark, f"{run}/sink").count()
    assert first == 2
    _write(spark, landing, "n2", [
        _notice("Data/001/T/a.plt", 2, A2),
        _notice("Data/001/T/a.plt", 1, A1),
        _notice("Data/002/T/b.plt", 1, B1),
        _notice("Data/002/T/b.plt", 1, B1),
    ])
    _run(spark, landing, run)
    _write(spark, landing, "n3", [_notice("Data/002/T/c.plt", 1, C1)])
    _run(spark, landing, run)
    _run(spark, landing, run)
    pts = ingest.streamed_points(spark, f"{run}/sink")
    assert sorted((r.user_id, r.activity_id, r.latitude) for r in pts.collect()) == [
        ("001", "a", 40.0), ("001", "a", 40.01), ("002", "b", 30.0), ("002", "b", 30.02), ("002", "c", 30.02)
    ]
    rejects = ingest.streamed_rejects(spark, f"{run}/sink").collect()
    assert [(r.path, r.line_no, r.reason) for r in rejects] == [("Data/001/T/a.plt", 3, "field_count")]
    rolled = sorted(map(tuple, ingest.streamed_activities(spark, f"{run}/sink").collect()))
    assert rolled == sorted(map(tuple, activities(stage_points(pts)).collect()))


def test_replayed_batch_adds_nothing(spark, folders):
    landing, run = folders
    notices = spark.createDataFrame([_notice("Data/003/T/d.plt", 1, B1)], TRACK_FILES)
    sink = f"{run}/sink"
    ingest.load_batch(spark, notices, 0, sink, rollup=True)
    ingest.load_batch(spark, notices, 0, sink, rollup=True)
    assert ingest.streamed_points(spark, sink).count() == 2
    assert ingest.streamed_activities(spark, sink).count() == 1
    ingest.load_batch(spark, notices, 1, sink, rollup=True)
    assert ingest.streamed_points(spark, sink).count() == 2


@pytest.mark.parametrize("order", [(1, 2, 3), (3, 2, 1), (2, 3, 1)])
def test_the_first_generation_counts_in_any_order_of_arrival(spark, folders, order):
    """Made-up versions of one track: the first has no good line for the third's activity."""
    sink = f"{folders[1]}/sink"
    versions = {1: A1, 2: A2, 3: B1 + "worse\n"}
    for batch, generation in enumerate(order):
        rows = [_notice("Data/001/T/a.plt", generation, versions[generation]), _notice("Data/002/T/b.plt", generation, "bad\n" if generation == 1 else C1)]
        ingest.load_batch(spark, spark.createDataFrame(rows, TRACK_FILES), batch, sink, rollup=True)
    points = ingest.streamed_points(spark, sink)
    assert sorted(r.latitude for r in points.collect()) == [40.0, 40.01]
    rejects = ingest.streamed_rejects(spark, sink).collect()
    assert sorted((r.path, r.line_no) for r in rejects) == [("Data/001/T/a.plt", 3), ("Data/002/T/b.plt", 1)]
    rolled = ingest.streamed_activities(spark, sink).collect()
    assert [(r.user_id, r.total_gps_points) for r in rolled] == [("001", 2)]


@pytest.mark.parametrize(
    "name,sql",
    [("ingest_track_stream", streams_sql.INGEST_TRACK_STREAM_SQL),
     ("stream_rejected_lines", streams_sql.STREAM_REJECTED_LINES_SQL),
     ("stream_activity_rollup", streams_sql.STREAM_ACTIVITY_ROLLUP_SQL)],
)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_jobs_match_sql(spark, data_root, folder, name, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same(getattr(streams, name)(spark, data_dir), duck(data_dir), sql)


def test_rollup_combines_one_activity_across_files_and_batches(spark, folders):
    landing, run = folders
    first = "30.0,116.3,0,10,0,2012-04-02,10:00:00\n30.01,116.3,0,10,0,2012-04-02,10:05:00\n"
    later = "30.03,116.3,0,10,0,2012-04-02,10:20:00\n"
    _write(spark, landing, "n1", [_notice("Data/005/Trajectory/trip.plt", 1, first)])
    _run(spark, landing, run)
    _write(spark, landing, "n2", [_notice("Data/005/Extra/trip.plt", 1, later)])
    _run(spark, landing, run)
    rolled = ingest.streamed_activities(spark, f"{run}/sink").collect()
    assert len(rolled) == 1
    row = rolled[0]
    assert (row.user_id, row.activity_id, row.total_gps_points, row.duration_minutes) == ("005", "trip", 3, 20)
    pts = ingest.streamed_points(spark, f"{run}/sink")
    assert sorted(map(tuple, ingest.streamed_activities(spark, f"{run}/sink").collect())) == sorted(
        map(tuple, activities(stage_points(pts)).collect())
    )
