"""Hand-computed answers: points on one meridian, so distance is arc length."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from trackflow.functions.geo import haversine_km
from trackflow.operators import activities as act
from trackflow.operators import retention as ret
from trackflow.operators.cleaning import stage_points
from trackflow.operators.reports import growth_accounting
from trackflow.operators.users import users as build_users
from trackflow.schemas import RAW_POINTS

KM_PER_DEGREE = math.pi * 6371.0088 / 180

ROWS = [
    ("000", "shared", 40.0, 116.3, 492.0, "2008-10-23 02:53:04"),
    ("000", "shared", 400.0, 116.3, 492.0, "2008-10-23 02:53:30"),
    ("000", "shared", 40.01, 116.3, -777.0, "2008-10-23 02:54:04"),
    ("000", "shared", 40.02, 116.3, 100.0, "2008-10-23 02:55:14"),
    ("000", "newyear", 40.0, 116.3, 0.0, "2008-12-31 23:59:00"),
    ("000", "newyear", 40.02, 116.3, 0.0, "2009-01-01 00:01:00"),
    ("001", "shared", 30.0, 116.3, 0.0, "2008-10-23 02:53:40"),
    ("001", "shared", 30.01, 116.3, 0.0, "2008-10-23 02:54:10"),
    ("001", "single", 30.0, 116.3, 0.0, "2008-11-01 00:00:00"),
    ("001", "single", 30.0, -181.0, 0.0, "2008-11-01 00:00:05"),
    ("002", "tie", 10.01, 116.3, 0.0, "2008-11-15 08:00:00"),
    ("002", "tie", 10.0, 116.3, 0.0, "2008-11-15 08:00:00"),
    ("002", "flight", 0.0, 116.3, 0.0, "2008-12-01 00:00:00"),
    ("002", "flight", 50.0, 116.3, 0.0, "2008-12-01 10:00:00"),
    ("003", "old", 40.0, 116.3, 0.0, "2000-01-01 23:12:19"),
]

EXPECTED = {  # points, minutes, km, km/h, km with the published ordering
    ("000", "newyear"): (2, 2, 2.223902, 66.717048, 2.223902),
    ("000", "shared"): (3, 2, 2.223902, 61.584968, 2226.125506),
    ("001", "shared"): (2, 0, 1.111951, 133.434096, 2223.901605),
    ("001", "single"): (1, 0, None, None, None),
    ("002", "flight"): (2, 600, 5559.754012, 555.975401, 5559.754012),
    ("002", "tie"): (2, 0, 1.111951, None, 1.111951),
}


@pytest.fixture(scope="module")
def raw(spark):
    rows = [r[:5] + (dt.datetime.fromisoformat(r[5]),) for r in ROWS]
    return spark.createDataFrame(rows, RAW_POINTS)


def _close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and abs(a - b) < 1e-6)


def test_staging_drops_bad_points_and_converts_altitude(raw):
    staged = stage_points(raw).collect()
    assert len(staged) == 12
    assert {r.user_id for r in staged} == {"000", "001", "002"}
    alts = {r.altitude for r in staged if r.activity_id == "shared" and r.user_id == "000"}
    assert any(a is not None and abs(a - 149.9616) < 1e-9 for a in alts) and None in alts
    compat = {r.altitude for r in stage_points(raw, compat=True).collect() if r.user_id == "000"}
    assert any(a is not None and abs(a - 1614.173228) < 1e-6 for a in compat)


@pytest.mark.parametrize("compat", [False, True])
def test_activities_golden(raw, compat):
    rows = {(r.user_id, r.activity_id): r for r in act.activities(stage_points(raw), compat=compat).collect()}
    assert set(rows) == set(EXPECTED)
    for key, (n, minutes, km, kph, compat_km) in EXPECTED.items():
        r = rows[key]
        assert r.total_gps_points == n and r.duration_minutes == minutes
        assert _close(r.total_distance_km, compat_km if compat else km), key
        if not compat:
            assert _close(r.avg_speed_kph, kph), key
    tie = rows[("002", "tie")]
    assert (tie.coord_start, tie.coord_end) == ("10,116.3", "10.01,116.3")
    single = rows[("001", "single")]
    assert (single.latitude_start, single.longitude_start) == (single.latitude_end, single.longitude_end)


def test_surrogate_key_example(spark):
    df = spark.createDataFrame([("000", "20081023025304")], "user_id string, activity_id string")
    key = df.select(act.surrogate_key("user_id", "activity_id")).first()[0]
    assert key == "4c3c1db309b1c875cd3ff23d50fce553"


def test_users_retention_and_matrix_golden(raw):
    acts = act.activities(stage_points(raw))
    users = {r.user_id: r for r in build_users(acts).collect()}
    assert users["000"].first_activity_date == dt.date(2008, 10, 23)
    assert users["000"].last_activity_date == dt.date(2009, 1, 1)
    assert _close(users["000"].lifetime_distance_km, 4.447803)
    assert users["001"].total_activity_count == 2
    assert _close(users["001"].avg_distance_per_activity_km, 1.111951)
    assert _close(users["001"].lifetime_distance_km, 1.111951)
    assert _close(users["002"].avg_distance_per_activity_km, 2780.432981)
    r = ret.retention(acts)
    cells = {(x.cohort_month, x.month_number): x.active_users for x in r.collect()}
    joined = {(x.cohort_month, x.month_number): x.active_users for x in ret.retention(acts, build_users(acts)).collect()}
    assert joined == cells
    assert cells == {
        (dt.date(2008, 10, 1), 0): 2, (dt.date(2008, 10, 1), 1): 1, (dt.date(2008, 10, 1), 2): 1,
        (dt.date(2008, 11, 1), 0): 1, (dt.date(2008, 11, 1), 1): 1,
    }
    matrix = ret.retention_matrix(r)
    assert matrix.columns == ["cohort_month", "0", "1", "2"]
    got = {tuple(x) for x in matrix.collect()}
    assert got == {(dt.date(2008, 10, 1), 2, 1, 1), (dt.date(2008, 11, 1), 1, 1, 0)}


@pytest.mark.parametrize(
    "a,b,km",
    [((40, 116), (40, 116), 0.0), ((0, 179.5), (0, -179.5), 111.195080),
     ((89.5, 0), (89.5, 180), 111.195080), ((0, 0), (0, 180), 20015.114442)],
)
def test_haversine_cases(spark, a, b, km):
    df = spark.createDataFrame([(float(a[0]), float(a[1]), float(b[0]), float(b[1]))], "a double, b double, c double, d double")
    got = df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0]
    assert abs(got - km) < 1e-6
    back = df.select(haversine_km(F.col("c"), F.col("d"), F.col("a"), F.col("b"))).first()[0]
    assert abs(back - got) < 1e-9 and got >= 0
    none = df.select(haversine_km(F.lit(None).cast("double"), F.col("b"), F.col("c"), F.col("d"))).first()[0]
    assert none is None


def test_result_independent_of_partitioning(raw):
    base = sorted(map(tuple, act.activities(stage_points(raw)).collect()))
    shuffled = sorted(map(tuple, act.activities(stage_points(raw.repartition(7).orderBy(F.rand(3)))).collect()))
    assert base == shuffled


def test_trip_splits_at_gaps(spark):
    from trackflow.operators.trips import trip_splits

    t0 = dt.datetime(2010, 5, 1, 8, 0, 0)
    at = [0, 60, 60 + 1200, 60 + 1200 + 1201, 60 + 1200 + 1201, 60 + 1200 + 1201 + 30]
    lats = [40.0, 40.01, 40.02, 41.0, 41.0, 41.01]
    rows = [("u", "a", lat, 116.3, 0.0, t0 + dt.timedelta(seconds=s)) for lat, s in zip(lats, at)]
    rows.append(("u", "b", 30.0, 116.3, 0.0, t0))
    got = {(r.activity_id, r.trip_no): r for r in trip_splits(stage_points(spark.createDataFrame(rows, RAW_POINTS))).collect()}
    assert sorted(got) == [("a", 1), ("a", 2), ("b", 1)]
    first, second = got[("a", 1)], got[("a", 2)]
    assert first.points == 3 and _close(first.distance_km, 0.02 * KM_PER_DEGREE) and first.duration_minutes == 21
    assert second.points == 3 and _close(second.distance_km, 0.01 * KM_PER_DEGREE)
    assert got[("b", 1)].distance_km is None and got[("b", 1)].points == 1


def test_stays_need_time_in_one_cell(spark):
    from trackflow.operators.trips import stays

    t0 = dt.datetime(2010, 5, 1, 8, 0, 0)
    # Made-up track: 25 minutes around one spot, a move, then 10 minutes at another.
    spots = [(40.0001, 0), (40.0003, 600), (40.0002, 1500), (40.0101, 1560), (40.0102, 2160)]
    rows = [("u", "a", lat, 116.3001, 0.0, t0 + dt.timedelta(seconds=s)) for lat, s in spots]
    rows.append(rows[0])
    got = stays(stage_points(spark.createDataFrame(rows, RAW_POINTS))).collect()
    assert len(got) == 1
    stay = got[0]
    assert (stay.stay_no, stay.points, stay.minutes) == (1, 4, 25)
    assert (stay.cell_lat, stay.cell_lon) == (20000, 58150)
    assert abs(stay.latitude - (40.0001 * 2 + 40.0003 + 40.0002) / 4) < 1e-9


def test_label_spans_count_each_segment_once_per_mode(spark):
    from trackflow.operators.modes import clean_mode_labels, labelled_mode_distance
    from trackflow.operators.segments import segment_distances

    t0 = dt.datetime(2010, 5, 1, 8, 0, 0)
    rows = [("u", "a", 40.0 + i * 0.01, 116.3, 0.0, t0 + dt.timedelta(minutes=i)) for i in range(4)]
    segs = segment_distances(stage_points(spark.createDataFrame(rows, RAW_POINTS)))
    # Made-up labels: two overlapping walk spans, a bus span sharing one point,
    # a padded upper-case duplicate and a span ending before it starts.
    labels = spark.createDataFrame(
        [
            ("u", t0, t0 + dt.timedelta(minutes=2), "walk"),
            ("u", t0 + dt.timedelta(minutes=1), t0 + dt.timedelta(minutes=2), "Walk "),
            ("u", t0 + dt.timedelta(minutes=2), t0 + dt.timedelta(minutes=3), "BUS"),
            ("u", t0 + dt.timedelta(minutes=2), t0 + dt.timedelta(minutes=3), "bus"),
            ("u", t0 + dt.timedelta(minutes=3), t0, "car"),
        ],
        "user_id string, started_at timestamp, ended_at timestamp, mode string",
    )
    spans = clean_mode_labels(labels)
    assert spans.count() == 3
    got = {r.mode: r for r in labelled_mode_distance(segs, spans).collect()}
    assert sorted(got) == ["bus", "walk"]
    assert got["walk"].segments == 3 and _close(got["walk"].distance_km, 0.02 * KM_PER_DEGREE)
    assert got["bus"].segments == 2 and _close(got["bus"].distance_km, 0.02 * KM_PER_DEGREE)
    assert got["walk"].users == 1


def test_activity_labels_need_one_mode_but_runs_need_only_overlap(spark):
    from trackflow.operators.modes import clean_mode_labels, label_activities, suspicious_activities

    t0 = dt.datetime(2010, 6, 1, 8, 0, 0)

    def track(act, start, lat_step):
        return [("u", act, 40.0 + i * lat_step, 116.3, 0.0, start + dt.timedelta(minutes=10 * i)) for i in range(3)]

    # Made-up activities: a fast one (about 67 km/h) and a slow one (about 0.7 km/h).
    rows = track("fast", t0, 0.1) + track("slow", t0 + dt.timedelta(hours=2), 0.001)
    acts = act.activities(stage_points(spark.createDataFrame(rows, RAW_POINTS)))
    labels = spark.createDataFrame(
        [
            ("u", t0 + dt.timedelta(minutes=20), t0 + dt.timedelta(minutes=30), "run"),
            ("u", t0 - dt.timedelta(minutes=5), t0, "walk"),
            ("u", t0 + dt.timedelta(hours=2), t0 + dt.timedelta(hours=3), "walk"),
        ],
        "user_id string, started_at timestamp, ended_at timestamp, mode string",
    )
    spans = clean_mode_labels(labels)
    labelled = {r.activity_id: r.mode for r in label_activities(acts, spans).collect()}
    assert labelled == {"slow": "walk"}
    flagged = [r.activity_id for r in suspicious_activities(acts, spans).collect()]
    assert flagged == ["fast"]


def test_growth_accounting_follows_users_month_by_month(spark):
    active = {"a": (1, 2, 5), "b": (2,), "c": (5,)}
    days = [(user, dt.date(2010, month, 3)) for user, months in active.items() for month in months]
    rows = growth_accounting(spark.createDataFrame(days * 2, "user_id string, activity_started_date date")).collect()
    assert {r.month.month: tuple(r)[1:] for r in rows} == {
        1: (1, 1, 0, 0, 0),
        2: (2, 1, 1, 0, 0),
        3: (0, 0, 0, 0, 2),
        4: (0, 0, 0, 0, 0),
        5: (2, 1, 0, 1, 0),
    }
