"""The command line runs a job and stores its result."""

import os
import tempfile

from trackflow.__main__ import available_jobs, main


def test_lists_jobs(capsys):
    assert main(["jobs"]) == 0
    listed = capsys.readouterr().out.split()
    assert "activities" in listed and "quality_report" in listed and "ingest_track_stream" in listed
    assert set(listed) == set(available_jobs())


def test_run_stores_result(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="trackflow-cli-"), "users")
    assert main(["run", "users", sf0001, out]) == 0
    assert spark.read.parquet(out).count() > 0


def _plt_folder():
    root = tempfile.mkdtemp(prefix="trackflow-cli-plt-")
    folder = os.path.join(root, "Data", "042", "Trajectory")
    os.makedirs(folder)
    # A made-up track with one bad line.
    body = "40.0,116.3,0,10,0,2012-04-01,10:00:00\n40.01,116.3,0,10,0,2012-04-01,10:01:00\nbad\n"
    with open(os.path.join(folder, "20120401100000.plt"), "w") as fh:
        fh.write("h\n" * 6 + body)
    return root


def test_ingest_and_stream_commands(spark):
    root = _plt_folder()
    out = tempfile.mkdtemp(prefix="trackflow-cli-out-")
    assert main(["ingest", root, f"{out}/raw", f"{out}/quarantine", "--plain-files"]) == 0
    assert spark.read.parquet(f"{out}/raw").count() == 2
    assert spark.read.parquet(f"{out}/quarantine").count() == 1
    assert main(["stream", root, f"{out}/sink", f"{out}/ck", "--plain-files", "--rollup", "--once"]) == 0
    assert spark.read.parquet(f"{out}/sink/activities").count() == 1
