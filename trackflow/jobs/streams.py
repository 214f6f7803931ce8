"""Streaming jobs: load the landing folder's track files as a stream.

The track_files table of a data folder is read as the stream of upload
notices. Each run uses a fresh sink and checkpoint under the shared folder,
processes every notice present, and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackflow.config import configure, new_run_dir
from trackflow.streaming import ingest

# The last letter is a pattern because a stream takes a single file only by one;
# it finds a folder of part files as well.
NOTICES = "track_files.parque[t]"


def _run(spark: SparkSession, data_dir: str, rollup: bool) -> str:
    configure(spark)
    run = new_run_dir(spark, "stream")
    query = ingest.start_track_stream(
        spark, f"{data_dir}/{NOTICES}", f"{run}/sink", f"{run}/checkpoint", nested=False, rollup=rollup
    )
    query.awaitTermination()
    return f"{run}/sink"


def ingest_track_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw points loaded by the stream, each track path once from its first generation."""
    return ingest.streamed_points(spark, _run(spark, data_dir, rollup=False))


def stream_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined lines of the streamed track files."""
    return ingest.streamed_rejects(spark, _run(spark, data_dir, rollup=False))


def stream_activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activities maintained batch by batch from the streamed points."""
    return ingest.streamed_activities(spark, _run(spark, data_dir, rollup=True))
