"""Round trip: points written out as .plt files and read back from a folder."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from trackflow.sources.tables import load_raw_points
from trackflow.streaming import ingest

# A made-up six-line header in the usual shape of track exports.
HEADER = "track export\nWGS 84\naltitude in feet\nreserved 3\n0,2,255,my track,0,0,2,8421504\n0\n"


def _days(ts: dt.datetime) -> float:
    return (ts - dt.datetime(1899, 12, 30)).total_seconds() / 86400


def _render(root, rows, eol):
    """Write each activity's rows as Data/<user>/Trajectory/<activity>.plt."""
    by_file = {}
    for r in rows:
        by_file.setdefault((r.user_id, r.activity_id), []).append(r)
    for (user, act), pts in by_file.items():
        folder = os.path.join(root, "Data", user, "Trajectory")
        os.makedirs(folder, exist_ok=True)
        body = [
            f"{p.latitude!r},{p.longitude!r},0,{p.altitude_ft!r},{_days(p.timestamp)},"
            f"{p.timestamp:%Y-%m-%d},{p.timestamp:%H:%M:%S}"
            for p in pts
        ]
        with open(os.path.join(folder, f"{act}.plt"), "w", newline="") as fh:
            fh.write(HEADER.replace("\n", eol) + eol.join(body) + eol)
    return len(by_file)


def _sample(spark, sf0001):
    raw = load_raw_points(spark, sf0001).where(F.col("altitude_ft").isNotNull() & ~F.isnan("latitude"))
    users = [r[0] for r in raw.select("user_id").distinct().orderBy("user_id").limit(3).collect()]
    return raw.where(F.col("user_id").isin(users)).collect()


def test_stream_over_plain_files(spark, sf0001):
    rows = _sample(spark, sf0001)
    root = tempfile.mkdtemp(prefix="trackflow-plt-")
    _render(root, rows, "\n")
    run = tempfile.mkdtemp(prefix="trackflow-run-")
    q = ingest.start_track_stream(spark, root, f"{run}/sink", f"{run}/ck", plain_files=True, rollup=True)
    q.awaitTermination()
    back = ingest.streamed_points(spark, f"{run}/sink").collect()
    assert sorted(map(tuple, back)) == sorted(map(tuple, rows))
