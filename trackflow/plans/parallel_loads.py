"""Many loads at the same time into one raw table.

Each attempt of a load writes to a folder of its own, so loads never touch each
other's files. A load counts once its attempt is on the list of finished loads,
which takes the appearance of a single small file. What a failed attempt left
behind is on no list and is never read; running the load again stores everything
once.

    <table>/points/attempt=<id>     points of the raw table
    <table>/rejects/attempt=<id>    rejected lines
    <table>/finished/<id>           one row: load_id, attempt, finished_at
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackflow.config import new_run_dir
from trackflow.plans import storage
from trackflow.plans.ingest import parse_landing, points_of, rejects_of
from trackflow.schemas import RAW_COLUMNS, RAW_POINTS, RAW_REQUIRED, REJECT_COLUMNS, REJECTS
from trackflow.sources.track_files import is_track_path

FINISHED = "load_id string, attempt string, finished_at timestamp"


def create_table(spark: SparkSession, table: str) -> None:
    """Make the raw table readable before its first load ends.

    Any number of loads may find it missing and create it at the same time: each
    adds an empty part of its own to the same table.
    """
    for name, schema in (("points", RAW_POINTS), ("rejects", REJECTS)):
        if not storage.table_exists(spark, f"{table}/{name}"):
            spark.createDataFrame([], schema).write.parquet(f"{table}/{name}/attempt=empty-{uuid.uuid4().hex}")


def finished_loads(spark: SparkSession, table: str) -> DataFrame:
    """The loads that count, each with the attempt that finished first."""
    try:
        ended = spark.read.schema(FINISHED).parquet(f"{table}/finished/*")
    except AnalysisException:  # no load has ended yet
        ended = spark.createDataFrame([], FINISHED)
    return ended.groupBy("load_id").agg(F.min(F.struct("finished_at", "attempt")).alias("first")).select(
        "load_id", "first.attempt", "first.finished_at"
    )


def _read(spark: SparkSession, table: str, name: str, schema: T.StructType, columns: list[str]) -> DataFrame:
    stored = T.StructType([*schema.fields, T.StructField("attempt", T.StringType())])
    rows = spark.read.schema(stored).parquet(f"{table}/{name}")
    return rows.join(finished_loads(spark, table), "attempt", "left_semi").select(*columns)


def read_points(spark: SparkSession, table: str) -> DataFrame:
    """The raw points of all finished loads."""
    return _read(spark, table, "points", RAW_POINTS, RAW_COLUMNS)


def read_rejects(spark: SparkSession, table: str) -> DataFrame:
    """The rejected lines of all finished loads."""
    return _read(spark, table, "rejects", REJECTS, REJECT_COLUMNS)


def run_load(spark: SparkSession, landing: DataFrame, table: str, load_id: str) -> None:
    """Load landing files into the raw table, unless a load of this id has finished."""
    create_table(spark, table)
    if not finished_loads(spark, table).where(F.col("load_id") == load_id).isEmpty():
        return
    attempt = uuid.uuid4().hex
    lines = parse_landing(landing)
    rejects_of(lines).write.parquet(f"{table}/rejects/attempt={attempt}")
    points = storage.require_not_null(points_of(lines), RAW_REQUIRED)
    points.write.parquet(f"{table}/points/attempt={attempt}")
    ended = spark.range(1).select(F.lit(load_id), F.lit(attempt), F.current_timestamp()).toDF("load_id", "attempt", "finished_at")
    ended.coalesce(1).write.parquet(f"{table}/finished/{attempt}")


def divide_files(landing: DataFrame, loads: int) -> DataFrame:
    """The landing track files with the number of the load that each belongs to.

    All versions of a file go to the same load. No load is empty, so there are
    fewer of them if there are fewer files.
    """
    turn = F.shiftright(F.xxhash64("path"), 12)  # percentiles are exact up to 53 bits
    tracks = landing.where(is_track_path(F.col("path"))).withColumn("turn", turn)
    ends = [(k + 1) / loads for k in range(loads - 1)]
    found = tracks.select("turn").distinct().agg(F.percentile_approx("turn", ends or [1.0], 100_000)).first()[0]
    bounds = F.array(*map(F.lit, sorted(set(found or [])))).cast("array<bigint>")
    return tracks.withColumn("load", F.size(F.filter(bounds, lambda end: end < F.col("turn")))).drop("turn")


def load_in_parallel(spark: SparkSession, landing: DataFrame, table: str, loads: int = 10) -> DataFrame:
    """Divide the landing track files among loads that run at once; returns the raw points.

    A load is named after the files and versions it takes. So if one fails, which
    raises after the others have ended, the same call finishes the job: loads that
    are done are skipped, the failed one runs again.
    """
    divided = new_run_dir(spark, "divided-landing")
    numbered = divide_files(landing, loads)
    numbered.repartition("load").write.partitionBy("load").parquet(divided)
    files = spark.read.schema(numbered.schema).parquet(divided)
    versions = files.select("load", "path", "generation").distinct()
    named = versions.groupBy("load").agg(
        F.hex(F.bit_xor(F.xxhash64("path", "generation"))).alias("files"), F.count("*").alias("n")
    )
    create_table(spark, table)
    with ThreadPoolExecutor(loads) as pool:
        running = [
            pool.submit(run_load, spark, files.where(F.col("load") == load.load).drop("load"), table, f"{load.files}-{load.n}")
            for load in named.collect()  # one row per load
        ]
    for load in running:
        load.result()
    return read_points(spark, table)
