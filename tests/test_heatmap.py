"""Map cells and fastest stretches against exact arithmetic and plain loops."""

import datetime as dt
import os
import random
from fractions import Fraction
from math import floor

import numpy as np
import pytest
from pyspark.sql.types import StructField, StructType

from tests.test_recordings import activities, km
from trackflow.operators import heatmap, track_scan
from trackflow.operators.cleaning import stage_points
from trackflow.schemas import RAW_POINTS
from trackflow.sources.tables import load_raw_points


def touched(a, b, level):
    """Cells of a straight line: those at its ends, at each crossing of the grid and between these."""
    if abs(b[1] - a[1]) <= 180 and all(floor(p * 2**level) == floor(q * 2**level) for p, q in zip(a, b)):
        b = a  # a line within a cell
    a, b = ([Fraction(v) * 2**level for v in p] for p in (a, b))
    if abs(b[1] - a[1]) > 180 * 2**level:
        b[1] += 360 * 2**level * (1 if b[1] < a[1] else -1)
    at = {Fraction(0), Fraction(1)}
    for p, q in zip(a, b):
        for edge in range(floor(min(p, q)), floor(max(p, q)) + 2):
            if p != q and 0 <= (edge - p) / (q - p) <= 1:
                at.add((edge - p) / (q - p))
    order = sorted(at)
    order += [(s + t) / 2 for s, t in zip(order, order[1:])]
    half = 180 * 2**level
    return {(floor(a[0] + t * (b[0] - a[0])), (floor(a[1] + t * (b[1] - a[1])) + half) % (2 * half) - half) for t in order}


def jump(a, b):
    seconds = int(b[0].timestamp()) - int(a[0].timestamp())
    return km(a, b) / ((b[0] - a[0]).total_seconds() / 3600) > 1000 if seconds else km(a, b) > 0


def test_lines_touch_the_cells_of_exact_arithmetic():
    """Made-up lines with many ends on edges and corners, and across the date line."""
    source = random.Random(4)
    size = 2.0**-heatmap.FINEST
    for _ in range(1500):
        step = source.choice([1, 0.5, 0.25, 0.1])
        base = source.choice([(0.0, 0.0), (-40.0, 180.0 - 4 * size), (89.99, -180.0)])
        ends = [
            (min(base[0] + source.randint(-8, 8) * step * size, 90.0), (base[1] + source.randint(-8, 8) * step * size + 180) % 360 - 180)
            for _ in range(2)
        ]
        track = np.array([0, 3_600_000_000]), *(np.array([e[c] for e in ends]) for c in (0, 1))
        assert set(zip(*(c.tolist() for c in heatmap.touched_cells(track, 1000)))) == touched(*ends, heatmap.FINEST), ends


def test_long_lines_are_traced_in_slices(monkeypatch):
    track = np.arange(5) * 36_000_000_000, np.array([1.0, 3, 2, 2, -1]), np.array([1.0, 2, -1, 5, 5])
    whole = heatmap.touched_cells(track, 1000)
    monkeypatch.setattr(heatmap, "SLICE_CELLS", 100)
    assert np.array_equal(heatmap.touched_cells(track, 1000), whole)


def test_heatmap_counts_activities_and_users(spark, odd):
    staged = stage_points(load_raw_points(spark, odd))
    passing = {}
    for key, points in activities(staged).items():
        lines = [(p, p) for p in points] + [(a, b) for a, b in zip(points, points[1:]) if not jump(a, b)]
        for level in (0, 3, 10):
            for cell in set().union(*(touched(a[1:], b[1:], level) for a, b in lines)):
                passing.setdefault((level, *cell), set()).add(key)
    want = {(*cell, len(keys), len({user for user, _ in keys})) for cell, keys in passing.items()}
    got = [tuple(r) for r in heatmap.travel_heatmap(staged).where("level in (0, 3, 10)").collect()]
    assert len(got) == len(want) and set(got) == want


def test_tasks_hold_no_table_of_all_cells_and_users(spark):
    """Made-up points in one cell: a user twice with equal rows, and activities without a user."""
    at = dt.datetime(2012, 5, 1)
    rows = [(user, activity, 40.5, 116.5, None, at) for user, activity in [("u", "1"), ("u", "1"), ("u", "2"), ("v", "1"), (None, "1"), (None, "2")]]
    schema = StructType([StructField(f.name, f.dataType) for f in RAW_POINTS])
    found = heatmap.travel_heatmap(stage_points(spark.createDataFrame(rows, schema)))
    assert found.columns == ["level", "cell_lat", "cell_lon", "activities", "users"]
    want = {(n, floor(40.5 * 2**n), floor(116.5 * 2**n), 5, 3) for n in range(heatmap.FINEST + 1)}
    assert sorted(map(tuple, found.collect())) == sorted(want)
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    # Only the last step, with a row for each cell, still gathers its rows in a hash table.
    assert plan.count("HashAggregate(") == 1 and plan.count("SortAggregate(") == 1


def fastest(points):
    best = None
    for a in range(len(points)):
        length = 0.0
        for b in range(a + 1, len(points)):
            if jump(points[b - 1], points[b]):
                break
            length += km(points[b - 1], points[b])
            seconds = int(points[b][0].timestamp()) - int(points[a][0].timestamp())
            if length >= 1:
                if best is None or seconds < best[1]:
                    best = points[a][0], seconds, length, length / (seconds / 3600)
                break
    return best


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_fastest_kilometre_equals_a_plain_loop(spark, data_root, folder):
    staged = stage_points(load_raw_points(spark, os.path.join(data_root, folder)))
    want = {key: found for key, points in activities(staged).items() if (found := fastest(points))}
    got = track_scan.fastest_kilometre(staged).collect()
    assert len(got) == len(want) > 0
    for row in got:
        start, seconds, length, speed = want[row.user_id, row.activity_id]
        assert (row.started_at, row.seconds) == (start, seconds)
        assert (row.distance_km, row.speed_kph) == pytest.approx((length, speed))


def test_no_stretch_crosses_a_jump():
    """Made-up track: 600 m, a jump, then 1.1 km in ten minutes."""
    lats = np.array([0, 0.0027, 0.0054, 5.0, 5.005, 5.01])
    times = np.array([0, 60, 120, 121, 421, 721]) * 1_000_000
    start, end, length = track_scan.fastest_stretch((times, lats, np.zeros(6)), 1.0, 1000)
    assert (start, end) == (3, 5) and length == pytest.approx(1.112, abs=1e-3)
    assert track_scan.fastest_stretch((times[:4], lats[:4], np.zeros(4)), 1.0, 1000) is None
