"""Diaries, places, thinner tracks, copies and load checks against SQL and plain loops."""

import datetime as dt
import math
import os
import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.types import StructField, StructType

from tests.compare import assert_same, duck, spark_rows
from trackflow.jobs import recordings, recordings_sql, stores, stores_sql
from trackflow.operators import copies, places, reconcile, track_scan
from trackflow.operators.cleaning import stage_points
from trackflow.schemas import RAW_POINTS
from trackflow.sources.tables import load_day_points, load_raw_points

START = dt.datetime(2012, 5, 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (recordings.copied_activities, recordings_sql.COPIED_ACTIVITIES_SQL),
        (recordings.reconcile_loads, recordings_sql.RECONCILE_LOADS_SQL),
        (stores.parallel_track_loads, stores_sql.PARALLEL_TRACK_LOADS_SQL),
    ],
    ids=["copied_activities", "reconcile_loads", "parallel_track_loads"],
)
def test_job_matches_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def km(a, b):
    la, lb = math.radians(a[1]), math.radians(b[1])
    h = math.sin((lb - la) / 2) ** 2
    h += math.cos(la) * math.cos(lb) * math.sin((math.radians(b[2]) - math.radians(a[2])) / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(min(h, 1)))


def activities(staged):
    found = {}
    for r in staged.collect():
        found.setdefault((r.user_id, r.activity_id), set()).add((r.activity_timestamp, r.latitude_deg, r.longitude_deg))
    return {key: sorted(points) for key, points in found.items()}


def diary(points):
    stays, p = [], 0
    while p < len(points):
        end = p + 1
        while end < len(points) and km(points[p], points[end]) <= 0.2:
            end += 1
        if (points[end - 1][0] - points[p][0]).total_seconds() >= 1200:
            stays.append((p, end - 1))
            p = end
        else:
            p += 1
    entries, here = [], 0

    def move(a, b):
        if a < b or not stays:
            length = sum(km(points[k], points[k + 1]) for k in range(a, b))
            entries.append(("move", points[a][0], points[b][0], length, None, None))

    for a, b in stays:
        move(here, a)
        lat, lon = (sum(x[c] for x in points[a : b + 1]) / (b - a + 1) for c in (1, 2))
        entries.append(("stay", points[a][0], points[b][0], None, lat, lon))
        here = b
    move(here, len(points) - 1)
    return entries


def test_diary_equals_a_plain_loop(spark, data_root):
    for folder in ("sf0.001", "odd"):
        staged = stage_points(load_day_points(spark, os.path.join(data_root, folder)))
        want = [
            (*key, n, *entry) for key, points in activities(staged).items() for n, entry in enumerate(diary(points), 1)
        ]
        want = spark_rows(spark.createDataFrame(want, track_scan.travel_diary(staged).schema))
        got = spark_rows(track_scan.travel_diary(staged))
        assert len(got) == len(want) and any("stay" in row for row in got)
        for g, w in zip(got, want):
            assert g[:6] == w[:6] and g[6:] == pytest.approx(w[6:], abs=2e-6)


def test_stays_of_wandering_points():
    """Made-up tracks that linger, drift and pause around the limits of a stay."""
    source = random.Random(3)
    for _ in range(60):
        t, lat, lon, points = 0, 40.0, 116.0, []
        for _ in range(source.randint(1, 400)):
            t += source.choice([0, 5, 60, 290, 1200]) if source.random() < 0.3 else 30
            speed = source.choice([0, 0.0002, 0.001])
            lat, lon = lat + source.uniform(-speed, speed), lon + source.uniform(-speed, speed)
            points.append((START + dt.timedelta(seconds=t), lat, lon))
        points = sorted(set(points))
        track = (np.array([int((p[0] - START).total_seconds() * 1e6) for p in points]), *(np.array([p[c] for p in points]) for c in (1, 2)))
        stays = [(e[1], e[2]) for e in diary(points) if e[0] == "stay"]
        assert [(points[a][0], points[b][0]) for a, b in track_scan.find_stays(track, 0.2, 20)] == stays


def thinned(points):
    scale, (_, lat0, lon0) = 111195.08, points[0]
    flat = [(scale * math.cos(math.radians(lat0)) * ((p[2] - lon0 + 180) % 360 - 180), scale * (p[1] - lat0)) for p in points]

    def off(p, a, b):
        dx, dy = b[0] - a[0], b[1] - a[1]
        length = dx * dx + dy * dy
        s = min(1, max(0, ((p[0] - a[0]) * dx + (p[1] - a[1]) * dy) / length)) if length else 0
        return math.hypot(p[0] - a[0] - s * dx, p[1] - a[1] - s * dy)

    keep = {0, len(points) - 1}
    while True:
        order, new = sorted(keep), set()
        for a, b in zip(order, order[1:]):
            far = max(range(a + 1, b), key=lambda k: (off(flat[k], flat[a], flat[b]), -k), default=None)
            if far and off(flat[far], flat[a], flat[b]) > 20:
                new.add(far)
        if not new:
            return [points[k] for k in order]
        keep |= new


def test_thinner_tracks_equal_a_plain_loop(spark, data_root):
    for folder in ("sf0.001", "odd"):
        staged = stage_points(load_raw_points(spark, os.path.join(data_root, folder)))
        want = [(*key, n, *p) for key, points in activities(staged).items() for n, p in enumerate(thinned(points), 1)]
        got = [tuple(r) for r in track_scan.simplified_tracks(staged).collect()]
        assert sorted(got) == sorted(want)


def test_a_track_of_two_million_points_is_thinned():
    k = np.arange(2_000_000)
    track = k, 40 + 0.01 * np.sin(k / 1e5), 116 + k * 1e-6
    kept = np.nonzero(track_scan.shape_points(track, 20))[0]
    assert 50 < len(kept) < 1000
    lat = np.interp(k, kept, track[1][kept])
    assert np.abs(lat - track[1]).max() * track_scan.METRES_PER_DEGREE < 25


def test_tracks_across_the_date_line_and_standing_still():
    lons = np.array([179.999, -179.999, 179.999, 179.999])
    kept = track_scan.shape_points((np.arange(4), np.zeros(4), lons), 20)
    assert kept.tolist() == [True, True, False, True]
    assert track_scan.shape_points((np.arange(1), np.zeros(1), np.zeros(1)), 20).tolist() == [True]


def test_places_equal_linking_all_pairs(spark, data_root):
    """Given diaries, and made-up stays around cell borders, chains, a pole and the date line."""
    found = [tuple(r) for r in recordings.travel_diary(spark, os.path.join(data_root, "sf0.01")).where("kind = 'stay'").collect()]
    source, made = random.Random(8), []
    for user, (lat, lon) in enumerate([(40, 116), (89.9995, 10), (-17, 179.9995), (60, 5)]):
        for k in range(120):
            begin = START.replace(tzinfo=None) + dt.timedelta(minutes=37 * k)
            spread = 0.012 if k % 2 else 0.0008
            east = lon + source.uniform(-spread, spread) * (1 if abs(lat) < 80 else 9000)
            north = min(lat + source.uniform(-spread, spread), 90.0)
            made.append((f"made-{user}", "a", k, "stay", begin, begin + dt.timedelta(seconds=1250 + k), None, north, (east + 180) % 360 - 180))
    rows = found + made
    schema = recordings.travel_diary(spark, os.path.join(data_root, "sf0.001")).schema
    got = [tuple(r) for r in places.user_places(spark.createDataFrame(rows, schema)).collect()]

    users, want = {}, []
    for r in rows:
        users.setdefault(r[0], []).append(r)
    for user, stays in users.items():
        place = list(range(len(stays)))
        for a, b in combinations(range(len(stays)), 2):
            if km((0, *stays[a][7:]), (0, *stays[b][7:])) <= 0.2 and place[a] != place[b]:
                old, new = place[b], place[a]
                place = [new if p == old else p for p in place]
        groups = [[s for s, p in zip(stays, place) if p == label] for label in set(place)]
        ranked = []
        for g in groups:
            length = sum((s[5] - s[4]).total_seconds() for s in g)
            lat, lon = (sum(s[c] for s in g) / len(g) for c in (7, 8))
            ranked.append((-length, min(s[4] for s in g), lat, lon, len(g), len({s[4].date() for s in g}), int(length // 60), max(s[5] for s in g)))
        for n, (_, first, lat, lon, size, days, minutes, last) in enumerate(sorted(ranked), 1):
            want.append((user, n, size, days, minutes, pytest.approx(lat), pytest.approx(lon), first, last))
    assert len(got) == len(want) and sorted(got) == sorted(want, key=lambda r: r[:2])


def test_no_task_holds_all_neighbourhoods(spark, data_root, monkeypatch):
    """Cubes are paired by a shuffle, however small their table looks before it is spread out."""
    plans = {}

    def kept(df, purpose, store=places.stored):
        plans[purpose] = df._jdf.queryExecution().executedPlan().toString()
        return store(df, purpose)

    monkeypatch.setattr(places, "stored", kept)
    recordings.user_places(spark, os.path.join(data_root, "sf0.001"))
    assert "SortMergeJoin" in plans["cube-pairs"] and "Broadcast" not in plans["cube-pairs"]


def test_a_point_shared_by_all_brings_no_pairs_together(spark):
    """Made-up tracks: all pass one point, two are copies, one is part of another."""
    def track(user, k, n, extra=()):
        return [(user, str(k), 40 + k / 100, 116 + i / 1000, None, START + dt.timedelta(seconds=i)) for i in range(n)] + [
            (user, str(k), 1.0, 2.0, None, START), *extra]

    rows = sum((track("u", k, 12) for k in range(30)), [])
    rows += [("v", "copy", *r[2:]) for r in track("u", 3, 12)] + [("w", "part", *r[2:]) for r in track("u", 4, 10)]
    found = copies.copied_activities(stage_points(spark.createDataFrame(rows, RAW_POINTS)))
    assert {tuple(r) for r in found.collect()} == {("u", "3", "v", "copy", 13, 13, 13), ("u", "4", "w", "part", 13, 11, 11)}


def test_points_are_read_twice_to_find_those_shared(spark, monkeypatch):
    """Made-up tracks: a copy under no user at all, each of its rows twice, and one of other points."""
    plans = {}

    def kept(df, purpose, store=copies.stored):
        plans[purpose] = df._jdf.queryExecution().executedPlan().toString()
        return store(df, purpose)

    monkeypatch.setattr(copies, "stored", kept)
    rows = [(user, name, lat, 116 + i / 1000, None, START + dt.timedelta(seconds=i))
            for user, name, lat in [("u", "a", 40.0), (None, "b", 40.0), (None, "b", 40.0), ("u", "c", 41.0)] for i in range(12)]
    schema = StructType([StructField(f.name, f.dataType) for f in RAW_POINTS])
    found = copies.copied_activities(stage_points(spark.createDataFrame(rows, schema)))
    assert [tuple(r) for r in found.collect()] == [(None, "b", "u", "a", 12, 12, 12)]
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plans.get("counts", "") + plans["shared-points"])
    assert len([columns for columns in scans if "n#" not in columns]) == 2


def test_equal_points_need_equal_rows(spark):
    """Made-up file with a point three times, a NULL and a NaN altitude."""
    from trackflow.schemas import TRACK_FILES
    from trackflow.sources.track_files import scan_track_files

    point = "40.0,116.3,0,{},0,2012-05-01,00:00:00\n"
    text = "h\n" * 6 + point.format(10) * 3 + point.format("nan")
    files = scan_track_files(spark.createDataFrame([("Data/u/a.plt", 1, START, 0, text), ("Data/u/b.plt", 1, START, 0, "")], TRACK_FILES))
    raw = [("u", "a", 40.0, 116.3, x, START) for x in (10.0, 10.0, math.nan, None, 0.0)]
    found = reconcile.reconcile_loads(files, spark.createDataFrame(raw, RAW_POINTS)).collect()
    assert {tuple(r) for r in found} == {
        ("Data/u/a.plt", "u", "a", 4, 5, 3, "partial"), ("Data/u/b.plt", "u", "b", 0, 0, 0, "empty")}
