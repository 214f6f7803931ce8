"""Batch loads of landing track files into the raw point table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.plans import storage
from trackflow.schemas import RAW_COLUMNS, RAW_POINTS, RAW_REQUIRED, REJECT_COLUMNS
from trackflow.sources.track_files import body_lines, scan_track_files, with_ids
from trackflow.sources.track_folder import read_folder_lines

RAW_PARTITIONS = [storage.BUCKET_COLUMN]


def ensure_raw_table(spark: SparkSession, raw_table: str) -> None:
    """Create the raw table with its fixed schema if it does not exist."""
    storage.create_if_missing(spark, raw_table, RAW_POINTS, RAW_PARTITIONS)


def read_raw_table(spark: SparkSession, raw_table: str) -> DataFrame:
    """The raw point table as stored, empty or not."""
    return storage.read_table(spark, raw_table, RAW_COLUMNS, storage.bucketed_schema(RAW_POINTS))


def seed_raw_table(raw: DataFrame, raw_table: str) -> None:
    """Store raw points as the bucketed raw table, replacing any previous contents."""
    points = storage.with_bucket(raw.select(*RAW_COLUMNS))
    storage.overwrite(storage.gathered(points, RAW_PARTITIONS), raw_table, RAW_PARTITIONS)


def parse_landing(landing: DataFrame) -> DataFrame:
    """Every body line of the current landing track files, parsed once and materialised.

    Points and rejects are both taken from this one result, so each file is
    parsed a single time per load.
    """
    return storage.materialise(body_lines(scan_track_files(landing)))


def points_of(lines: DataFrame) -> DataFrame:
    """The points among parsed lines, with the raw columns."""
    return lines.where(F.col("reason").isNull()).select(*RAW_COLUMNS)


def rejects_of(lines: DataFrame) -> DataFrame:
    """The rejected lines among parsed lines, with path, line number and reason."""
    return lines.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def write_quarantine(rejects: DataFrame, quarantine: str) -> None:
    """Append rejected lines to the quarantine table."""
    storage.append(rejects, quarantine, [])


def append_points(points: DataFrame, raw_table: str) -> None:
    """Append points to the raw table; a NULL in a required column fails the load."""
    checked = storage.require_not_null(points.select(*RAW_COLUMNS), RAW_REQUIRED)
    storage.append(storage.gathered(storage.with_bucket(checked), RAW_PARTITIONS), raw_table, RAW_PARTITIONS)


def ingest_track_files(spark: SparkSession, landing: DataFrame, raw_table: str, quarantine: str) -> DataFrame:
    """Append the points of every landing track file to the raw table.

    A plain append: a file loaded before is added again. Objects that are not
    track files are ignored; bad lines go to the quarantine table. Returns the
    raw table after the load.
    """
    return _append_lines(spark, parse_landing(landing), raw_table, quarantine)


def ingest_track_folder(spark: SparkSession, root: str, raw_table: str, quarantine: str) -> DataFrame:
    """Append the points of every track file in a folder, as ingest_track_files does."""
    lines = storage.materialise(body_lines(with_ids(read_folder_lines(spark, root))))
    return _append_lines(spark, lines, raw_table, quarantine)


def _append_lines(spark: SparkSession, lines: DataFrame, raw_table: str, quarantine: str) -> DataFrame:
    ensure_raw_table(spark, raw_table)
    write_quarantine(rejects_of(lines), quarantine)
    append_points(points_of(lines), raw_table)
    return read_raw_table(spark, raw_table)


def upsert_reuploaded_tracks(
    spark: SparkSession, landing: DataFrame, raw_table: str, quarantine: str
) -> DataFrame:
    """Merge landing tracks into the raw table, replacing earlier points of their activities.

    Every raw row of an activity that arrives in the landing folder is dropped
    and the landing points take its place; other activities are untouched.
    Only the user buckets holding arriving activities are read and rewritten.
    Running the merge again gives the same table.
    """
    ensure_raw_table(spark, raw_table)
    lines = parse_landing(landing)
    write_quarantine(rejects_of(lines), quarantine)
    arriving = storage.with_bucket(points_of(lines))
    buckets = [r[0] for r in arriving.select(storage.BUCKET_COLUMN).distinct().collect()]
    keys = arriving.select("user_id", "activity_id").distinct()
    current = spark.read.schema(storage.bucketed_schema(RAW_POINTS)).parquet(raw_table)
    current = current.where(F.col(storage.BUCKET_COLUMN).isin(buckets))
    kept = current.join(keys, ["user_id", "activity_id"], "left_anti")
    merged = storage.materialise(kept.select(*RAW_COLUMNS, storage.BUCKET_COLUMN).unionByName(arriving))
    if buckets:
        storage.rewrite_partitions(merged, raw_table, RAW_PARTITIONS)
    return read_raw_table(spark, raw_table)
