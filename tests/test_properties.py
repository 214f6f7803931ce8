"""Properties that hold whatever the data: distances, cohorts, rebuilds."""

import math
import os

import numpy as np
from pyspark.sql import functions as F

from trackflow.functions.geo import EARTH_RADIUS_KM, haversine_km
from trackflow.jobs import marts
from trackflow.plans.marts import build_marts, mart_path
from trackflow.sources.tables import load_raw_points


def _reference_km(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((math.radians(d) - math.radians(b)) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(1.0, h)))


def test_haversine_symmetric_non_negative_and_exact(spark):
    rng = np.random.default_rng(5)
    pts = [tuple(map(float, r)) for r in np.column_stack([
        rng.uniform(-90, 90, 300), rng.uniform(-180, 180, 300), rng.uniform(-90, 90, 300), rng.uniform(-180, 180, 300)
    ])]
    pts += [(90.0, 0.0, -90.0, 0.0), (0.0, 180.0, 0.0, -180.0), (45.0, 10.0, 45.0, 10.0), (-0.0, 0.0, 0.0, 0.0)]
    df = spark.createDataFrame(pts, "a double, b double, c double, d double")
    cols = [F.col(c) for c in "abcd"]
    rows = df.select(*cols, haversine_km(*cols).alias("f"), haversine_km(cols[2], cols[3], cols[0], cols[1]).alias("r")).collect()
    for r in rows:
        assert r.f >= 0 and abs(r.f - r.r) < 1e-9
        assert abs(r.f - _reference_km(r.a, r.b, r.c, r.d)) < 1e-6
        assert r.f <= math.pi * EARTH_RADIUS_KM + 1e-6


def test_cohort_sizes_sum_to_user_count(spark, data_root):
    for folder in ("sf0.01", "odd"):
        data_dir = os.path.join(data_root, folder)
        sizes = marts.retention(spark, data_dir).where("month_number = 0").agg(F.sum("active_users")).first()[0]
        assert sizes == marts.users(spark, data_dir).count()
        assert marts.retention(spark, data_dir).where("month_number < 0").count() == 0


def test_rebuild_is_repeatable(spark, sf001, tmp_path):
    target = str(tmp_path / "marts")
    raw = load_raw_points(spark, sf001)
    first = sorted(map(tuple, build_marts(spark, raw, target).collect()))
    tables = {n: sorted(map(tuple, spark.read.parquet(mart_path(target, n)).collect())) for n in ("activities", "users", "retention")}
    second = sorted(map(tuple, build_marts(spark, raw, target).collect()))
    assert first == second
    for n, rows in tables.items():
        assert sorted(map(tuple, spark.read.parquet(mart_path(target, n)).collect())) == rows


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from trackflow.operators.activities import activities
    from trackflow.operators.cleaning import stage_points

    raw = load_raw_points(spark, sf001)
    base = sorted(map(tuple, activities(stage_points(raw)).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = sorted(map(tuple, activities(stage_points(raw.repartition(11))).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert again == base


def test_rebuild_from_empty_raw_table(spark, tmp_path):
    from trackflow.schemas import RAW_POINTS

    empty = spark.createDataFrame([], RAW_POINTS)
    counts = {r.table_name: r.row_count for r in build_marts(spark, empty, str(tmp_path / "m")).collect()}
    assert counts == {"activities": 0, "users": 0, "retention": 0, "retention_matrix": 0}
