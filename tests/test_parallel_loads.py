"""Loads that run at once, fail midway and run again."""

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from tests.compare import spark_rows
from trackflow.plans import parallel_loads as pl
from trackflow.schemas import TRACK_FILES
from trackflow.sources.track_files import parse_track_points, rejected_track_lines, scan_track_files

HEADER = "h1\nh2\nh3\nh4\nh5\nh6\n"


@pytest.fixture(scope="module")
def landing(spark):
    """Made-up uploads: two points and one bad line each; one file with a newer version."""
    def notice(k, generation=1):
        body = f"40.{k},116.3,0,10,0,2012-04-01,10:00:00\n" * 2 + "not a point\n" * (generation == 1)
        return (f"Data/{k % 3:03d}/T/{k}.plt", generation, dt.datetime(2012, 5, 1), 0, HEADER + body)

    rows = [notice(k) for k in range(12)] + [notice(4, 2), notice(5), ("labels.txt", 1, None, 0, "x")]
    return spark.createDataFrame(rows, TRACK_FILES)


def expected(landing):
    tracks = scan_track_files(landing)
    points = parse_track_points(tracks).drop("path", "line_no")
    return spark_rows(points), spark_rows(rejected_track_lines(tracks))


def stored(spark, table):
    return spark_rows(pl.read_points(spark, table)), spark_rows(pl.read_rejects(spark, table))


def test_ten_loads_lose_and_double_nothing(spark, landing, tmp_path):
    table = str(tmp_path / "raw")
    assert spark_rows(pl.load_in_parallel(spark, landing, table)) == expected(landing)[0]
    assert stored(spark, table) == expected(landing)
    assert pl.finished_loads(spark, table).count() == 10
    pl.load_in_parallel(spark, landing, table)  # the same delivery again changes nothing
    assert stored(spark, table) == expected(landing)


def test_a_load_that_broke_midway_runs_again(spark, landing, tmp_path, monkeypatch):
    table, check = str(tmp_path / "raw"), pl.storage.require_not_null

    def broken(df, columns):  # fails in a task, when the rejects stand and some points are written
        late = F.when(F.col("latitude") > 40.6, F.raise_error(F.lit("disk is full"))).otherwise(F.col("latitude"))
        return check(df, columns).withColumn("latitude", late.cast("double"))

    monkeypatch.setattr(pl.storage, "require_not_null", broken)
    with pytest.raises(Exception, match="disk is full"):
        pl.load_in_parallel(spark, landing, table, loads=3)
    assert pl.finished_loads(spark, table).count() < 3
    monkeypatch.undo()
    pl.load_in_parallel(spark, landing, table, loads=3)
    assert stored(spark, table) == expected(landing)


def test_one_load_started_twice_counts_once(spark, landing, tmp_path):
    table = str(tmp_path / "raw")
    with ThreadPoolExecutor(3) as pool:
        for run in [pool.submit(pl.run_load, spark, landing, table, "monday") for _ in range(3)]:
            run.result()
    assert stored(spark, table) == expected(landing)


def test_files_are_divided_without_empty_loads(spark, landing):
    def sizes(files, loads):
        divided = pl.divide_files(files, loads)
        assert divided.groupBy("path").agg(F.countDistinct("load").alias("n")).where("n > 1").isEmpty()
        return [r["count"] for r in divided.select("load", "path").distinct().groupBy("load").count().collect()]

    assert len(sizes(landing, 10)) == 10 and sum(sizes(landing, 10)) == 12
    assert sizes(landing, 1) == [12]
    few = landing.where("path like '%1.plt'")
    assert sizes(few, 10) == [1, 1]
    assert sizes(landing.limit(0), 10) == []


def test_nothing_to_load(spark, landing, tmp_path):
    assert pl.load_in_parallel(spark, landing.limit(0), str(tmp_path / "raw")).isEmpty()
