"""Readers of the stored Parquet tables, projected to their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.config import table_path
from trackflow.schemas import MODE_LABELS, RAW_POINTS, TRACK_FILES


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_raw_points(spark: SparkSession, path: str) -> DataFrame:
    """The raw point table: one row per logged GPS point, no key."""
    return _read(spark, path, RAW_POINTS)


def read_track_files(spark: SparkSession, path: str) -> DataFrame:
    """Landing-folder objects: path, generation, upload time, size and text."""
    return _read(spark, path, TRACK_FILES)


def read_mode_labels(spark: SparkSession, path: str) -> DataFrame:
    """Travel-mode label spans as users wrote them."""
    return _read(spark, path, MODE_LABELS)


def load_raw_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """raw_points of a data folder."""
    return read_raw_points(spark, table_path(data_dir, "raw_points"))


def load_track_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """track_files of a data folder."""
    return read_track_files(spark, table_path(data_dir, "track_files"))


def load_mode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """mode_labels of a data folder."""
    return read_mode_labels(spark, table_path(data_dir, "mode_labels"))


def load_day_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """day_points of a data folder: all-day recordings, shaped like raw_points."""
    return read_raw_points(spark, table_path(data_dir, "day_points"))
