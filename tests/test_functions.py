"""Column expressions on small values, including awkward ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from trackflow.functions.keys import surrogate_key
from trackflow.functions.text import coordinate_label, is_number
from trackflow.functions.time import elapsed_seconds, month_index, month_start
from trackflow.sources.track_files import activity_from_path, user_from_path


@pytest.mark.parametrize(
    "lat,lon,label",
    [(40.0, 116.3, "40,116.3"), (0.0001, -116.300000, "0.0001,-116.3"), (0.0, 0.0, "0,0"),
     (-0.5, 180.0, "-0.5,180"), (39.9999996, 1.0, "40,1"), (None, 1.0, None)],
)
def test_coordinate_label(spark, lat, lon, label):
    df = spark.createDataFrame([(lat, lon)], "a double, b double")
    assert df.select(coordinate_label(F.col("a"), F.col("b"))).first()[0] == label


@pytest.mark.parametrize(
    "text,ok",
    [("1", True), ("-1.5", True), (".5", True), ("5.", True), ("1e3", True), ("1E-3", True), (" 2 ", True),
     ("nan", True), ("-Inf", True), ("Infinity", True), ("", False), ("x", False), ("1d", False),
     ("0x1p3", False), ("1_0", False), ("1.2.3", False), (None, False)],
)
def test_is_number(spark, text, ok):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(is_number(F.col("s"))).first()[0] is ok


def test_surrogate_key_treats_null_and_empty_apart(spark):
    df = spark.createDataFrame([("a", None), ("a", ""), ("a-", ""), ("a", "-")], "u string, v string")
    keys = [r[0] for r in df.select(surrogate_key("u", "v")).collect()]
    assert len(set(keys[:2])) == 2 and all(k and len(k) == 32 for k in keys)


def test_months_and_elapsed(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2008, 12, 31, 23, 59, 0), dt.datetime(2009, 1, 1, 0, 1, 50))], "s timestamp, e timestamp"
    )
    r = df.select(
        month_start(F.col("e")).alias("m"),
        (month_index(F.col("e")) - month_index(F.col("s"))).alias("d"),
        elapsed_seconds(F.col("s"), F.col("e")).alias("secs"),
    ).first()
    assert r.m == dt.date(2009, 1, 1) and r.d == 1 and r.secs == 170.0


@pytest.mark.parametrize(
    "path,user,activity",
    [("Data/000/Trajectory/20081023025304.plt", "000", "20081023025304"), ("Data/x.plt", "x.plt", "x"),
     ("Data/1/T/a (1).plt", "1", "a (1)"), ("Data/1/T/a.b.plt", "1", "a.b"), ("Data/1/T/.plt", "1", ".plt")],
)
def test_ids_from_path(spark, path, user, activity):
    df = spark.createDataFrame([(path,)], "p string")
    r = df.select(user_from_path(F.col("p")), activity_from_path(F.col("p"))).first()
    assert (r[0], r[1]) == (user, activity)


@pytest.mark.parametrize("accuracy", [4, 100, 10000])
def test_exact_median_matches_brute_force(spark, accuracy):
    import random
    import statistics

    from trackflow.operators.approx import exact_median

    rng = random.Random(7)
    rows = []
    for g, n in (("a", 1), ("b", 2), ("c", 1001), ("d", 2000)):
        rows += [(g, float(rng.randint(0, 50))) for _ in range(n)]
    rows += [("c", None), ("e", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.median for r in exact_median(df, "g", "v", accuracy).collect()}
    want = {}
    for g in "abcd":
        want[g] = statistics.median([v for k, v in rows if k == g and v is not None])
    assert got == want


def test_dataframe_helpers_for_keys_and_labels(spark):
    from trackflow.functions.keys import with_surrogate_key
    from trackflow.functions.text import with_coordinate_labels

    df = spark.createDataFrame(
        [("000", "20081023025304", 10.0, 116.3, 10.01, 116.3)],
        "user_id string, activity_id string, latitude_start double, longitude_start double, "
        "latitude_end double, longitude_end double",
    )
    row = with_coordinate_labels(with_surrogate_key(df, ["user_id", "activity_id"])).first()
    assert row.activity_sk == "4c3c1db309b1c875cd3ff23d50fce553"
    assert (row.coord_start, row.coord_end) == ("10,116.3", "10.01,116.3")
