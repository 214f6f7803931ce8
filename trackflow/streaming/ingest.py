"""Continuous loading of track files as they arrive in the landing folder.

The landing folder receives upload notices: Parquet files of
(path, generation, uploaded_at, size_bytes, content) rows. A streaming query
reads them and, for every micro-batch:

1. keeps track files only, and the first generation of each path in the batch;
2. drops files already loaded by an earlier batch in this generation or a lower
   one (a registry table of loaded versions, partitioned by batch id);
3. parses the files once, appends points to the raw table and rejected lines
   to the quarantine table;
4. optionally recomputes the activities that received points and upserts them
   into a stored activity table;
5. records the loaded paths in the registry.

Every write replaces the partitions of its own batch id (dynamic partition
overwrite), so a batch replayed after a failure rewrites what it wrote before
instead of adding it again, and the checkpoint makes a restart resume after the
last committed batch: no file is lost or loaded twice. If a lower generation of a
path arrives after a higher one, it takes its place: points and rejected lines carry
their path and generation, and only those of the lowest count. A batch's points are
gathered per user bucket (over a few writers each) before writing, which keeps
the number of files per batch small.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trackflow.functions.keys import with_surrogate_key
from trackflow.operators.activities import activities as build_activities
from trackflow.operators.cleaning import stage_points
from trackflow.plans import storage
from trackflow.plans.incremental import merge_activities
from trackflow.plans.marts import read_activities
from trackflow.schemas import ACTIVITY_COLUMNS, RAW_COLUMNS, RAW_POINTS, RAW_REQUIRED, REJECT_COLUMNS, REJECTS, TRACK_FILES
from trackflow.sources.track_files import (
    activity_from_path,
    body_lines,
    is_track_path,
    read_track_folder_stream,
    user_from_path,
)

BATCH = "batch_id"
VERSION = ["path", "generation"]


def sink_paths(sink: str) -> dict[str, str]:
    """Folders of the tables one stream maintains."""
    names = ["points", "quarantine", "loaded_paths", "activities"]
    return {n: os.path.join(sink, n) for n in names}


def read_notices(
    spark: SparkSession, landing_dir: str, nested: bool = True, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The stream of upload notices in the landing folder, if nested at any depth."""
    reader = spark.readStream.schema(TRACK_FILES)
    if nested:
        reader = reader.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def first_versions(notices: DataFrame) -> DataFrame:
    """Track files of a batch, one row per path: its smallest generation."""
    first = F.min(F.struct("generation", "uploaded_at", "content")).alias("v")
    return (
        notices.where(is_track_path(F.col("path")))
        .groupBy("path")
        .agg(first)
        .select("path", "v.generation", "v.uploaded_at", "v.content")
    )


def _loaded_versions(spark: SparkSession, registry: str) -> DataFrame:
    """Path, generation and batch of every loaded file version."""
    schema = f"path string, generation long, {BATCH} long"
    if not storage.table_exists(spark, registry):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(registry)


def _counting(rows: DataFrame, versions: DataFrame) -> DataFrame:
    """The rows but those of versions to which a lower generation of the path was added."""
    versions = versions.select("path", "generation").distinct()
    lowest = versions.groupBy("path").agg(F.min("generation").alias("lowest"))
    replaced = versions.join(lowest, "path").where("generation > lowest").select("path", "generation")
    return rows.join(replaced, ["path", "generation"], "left_anti")


def load_batch(spark: SparkSession, notices: DataFrame, batch_id: int, sink: str, rollup: bool = False) -> None:
    """Load one micro-batch of notices; safe to run again for the same batch id."""
    paths = sink_paths(sink)
    earlier = _loaded_versions(spark, paths["loaded_paths"]).where(F.col(BATCH) < batch_id)
    known = (F.col("new.path") == F.col("old.path")) & (F.col("old.generation") <= F.col("new.generation"))
    files = first_versions(notices).alias("new").join(earlier.alias("old"), known, "left_anti").select(
        "path",
        user_from_path(F.col("path")).alias("user_id"),
        activity_from_path(F.col("path")).alias("activity_id"),
        "generation",
        "content",
    )
    files = storage.materialise(files)
    lines = storage.materialise(body_lines(files, carry=("generation",)))
    tag = F.lit(batch_id).cast("long").alias(BATCH)

    points = lines.where(F.col("reason").isNull()).select(*RAW_COLUMNS, *VERSION)
    points = storage.require_not_null(points, RAW_REQUIRED)
    storage.rewrite_partitions(
        storage.gathered(storage.with_bucket(points), [storage.BUCKET_COLUMN]).select("*", tag),
        paths["points"],
        [storage.BUCKET_COLUMN, BATCH],
    )
    rejects = lines.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS, "generation", tag)
    storage.rewrite_partitions(rejects, paths["quarantine"], [BATCH])

    if rollup:
        _rollup(spark, files, earlier, paths)

    storage.rewrite_partitions(files.select("path", "generation", tag), paths["loaded_paths"], [BATCH])


def _rollup(spark: SparkSession, files: DataFrame, earlier: DataFrame, paths: dict[str, str]) -> None:
    """Recompute the activities of a batch's files from all their streamed points."""
    keys = files.select("user_id", "activity_id").distinct()
    buckets = [
        r[0] for r in storage.with_bucket(keys).select(storage.BUCKET_COLUMN).distinct().collect()
    ]
    if not buckets or not storage.table_exists(spark, paths["points"]):
        return
    streamed = (
        spark.read.parquet(paths["points"])
        .where(F.col(storage.BUCKET_COLUMN).isin(buckets))
        .select(*RAW_COLUMNS, *VERSION)
        .join(keys, ["user_id", "activity_id"], "left_semi")
    )
    versions = earlier.select("path", "generation").union(files.select("path", "generation"))
    changed = build_activities(stage_points(_counting(streamed, versions))).select(*ACTIVITY_COLUMNS)
    # An activity that has lost all its points stays in the table as a row without any.
    emptied = keys.join(changed, ["user_id", "activity_id"], "left_anti")
    emptied = with_surrogate_key(emptied, ["user_id", "activity_id"])
    emptied = emptied.withColumn("total_gps_points", F.lit(0).cast("long"))
    changed = changed.unionByName(emptied, allowMissingColumns=True)
    storage.create_if_missing(
        spark, paths["activities"], changed.schema, [storage.BUCKET_COLUMN]
    )
    merge_activities(spark, paths["activities"], changed)


def start_track_stream(
    spark: SparkSession,
    landing_dir: str,
    sink: str,
    checkpoint: str,
    nested: bool = True,
    rollup: bool = False,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    plain_files: bool = False,
) -> StreamingQuery:
    """Start loading arriving track files from landing_dir into the tables under sink.

    The landing folder holds upload notices, or with ``plain_files`` the .plt
    files themselves. With ``available_now`` the query processes everything
    present and stops; otherwise it keeps polling at ``processing_time``.
    """
    if plain_files:
        notices = read_track_folder_stream(spark, landing_dir, max_files_per_trigger)
    else:
        notices = read_notices(spark, landing_dir, nested, max_files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        load_batch(spark, batch, batch_id, sink, rollup)

    writer = notices.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def streamed_points(spark: SparkSession, sink: str) -> DataFrame:
    """The raw points the stream has loaded (empty before the first batch)."""
    paths = sink_paths(sink)
    if not storage.table_exists(spark, paths["points"]):
        return spark.createDataFrame([], RAW_POINTS)
    points = storage.read_table(spark, paths["points"], [*RAW_COLUMNS, *VERSION])
    return _counting(points, _loaded_versions(spark, paths["loaded_paths"])).select(*RAW_COLUMNS)


def streamed_rejects(spark: SparkSession, sink: str) -> DataFrame:
    """The quarantined lines of streamed files (empty before the first batch)."""
    paths = sink_paths(sink)
    if not storage.table_exists(spark, paths["quarantine"]):
        return spark.createDataFrame([], REJECTS)
    rejects = storage.read_table(spark, paths["quarantine"], [*REJECT_COLUMNS, "generation"])
    return _counting(rejects, _loaded_versions(spark, paths["loaded_paths"])).select(*REJECT_COLUMNS)


def streamed_activities(spark: SparkSession, sink: str) -> DataFrame:
    """The activity table the stream maintains (empty before the first point)."""
    path = sink_paths(sink)["activities"]
    if not storage.table_exists(spark, path):
        return build_activities(stage_points(streamed_points(spark, sink).limit(0)))
    return read_activities(spark, path).where("total_gps_points > 0")
