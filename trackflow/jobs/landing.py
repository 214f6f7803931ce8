"""Jobs over the landing folder of uploaded track files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackflow.config import configure
from trackflow.sources import track_files as tf
from trackflow.sources.tables import load_track_files


def _landing(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return load_track_files(spark, data_dir)


def _tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return tf.scan_track_files(_landing(spark, data_dir))


def scan_track_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current track files with their user and activity ids."""
    return _tracks(spark, data_dir)


def parse_track_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points of every current track file, with path and line number."""
    return tf.parse_track_points(_tracks(spark, data_dir))


def rejected_track_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows: body lines that cannot become points, with reasons."""
    return tf.rejected_track_lines(_tracks(spark, data_dir))


def audit_track_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Body lines, wrongly sized lines and validity per track file."""
    return tf.audit_track_files(_tracks(spark, data_dir))


def landing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions, deliveries and latest state of every landing object."""
    return tf.landing_inventory(_landing(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track files uploaded 30 days or more after their first point."""
    return tf.late_arrivals(_tracks(spark, data_dir))


def track_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Body lines of valid track files as seven text columns."""
    return tf.track_table(_tracks(spark, data_dir))
