"""Tables stored as many files, and white space beyond ASCII."""

import os

from pyspark.sql import functions as F

from trackflow.functions.text import is_number, strip_text
from trackflow.jobs import streams
from trackflow.plans.ingest import append_points
from trackflow.schemas import RAW_POINTS
from trackflow.sources.tables import load_raw_points, load_track_files
from trackflow.sources.track_files import parse_track_points, rejected_track_lines


def test_stream_reads_a_table_stored_as_a_folder(spark, sf0001, tmp_path):
    load_track_files(spark, sf0001).repartition(5).write.parquet(str(tmp_path / "track_files.parquet"))
    parts = streams.ingest_track_stream(spark, str(tmp_path))
    whole = streams.ingest_track_stream(spark, sf0001)
    assert whole.count() > 0
    assert not parts.exceptAll(whole).count() and not whole.exceptAll(parts).count()


def test_file_count_follows_the_data_not_the_tasks(spark, sf0001, tmp_path):
    raw = load_raw_points(spark, sf0001).repartition(20)
    append_points(raw, str(tmp_path / "raw"))
    files = [f for _, _, names in os.walk(tmp_path / "raw") for f in names if f.endswith(".parquet")]
    buckets = [d for d in os.listdir(tmp_path / "raw") if "=" in d]
    assert len(files) <= 2 * len(buckets)
    assert spark.read.schema(RAW_POINTS).parquet(str(tmp_path / "raw")).count() == raw.count()


def test_unicode_white_space_around_lines_and_fields(spark):
    # Made-up lines: a non-breaking space at the end, a next-line sign after a number.
    lines = ["39.9,116.3,0,492,39745.1,2008-10-24,02:53:04 ", "39.9\u0085,116.3 ,0,492,39745.1,2008-10-24,02:53:05", "x ,1,0,1,1,2008-10-24,02:53:05"]
    rows = [("Data/u/a.plt", "u", "a", "\n".join(["header"] * 6 + lines))]
    files = spark.createDataFrame(rows, "path string, user_id string, activity_id string, content string")
    points = parse_track_points(files).orderBy("line_no").collect()
    assert [(p.latitude, p.longitude, p.line_no) for p in points] == [(39.9, 116.3, 1), (39.9, 116.3, 2)]
    assert [r.reason for r in rejected_track_lines(files).collect()] == ["bad_number"]
    odd = spark.createDataFrame([("  1.5e3\n",), ("ınf",), ("nan ",)], "x string")
    assert [tuple(r) for r in odd.select(is_number(F.col("x")), strip_text(F.col("x"))).collect()] == [
        (True, "1.5e3"), (False, "ınf"), (True, "nan"),
    ]
