"""Stored Parquet tables: layout, reading, appending and partition rewrites.

Tables keyed by user are partitioned by a hash bucket of user_id. A load or
merge that touches a few users rewrites only their buckets, through dynamic
partition overwrite, instead of the whole table. Rows to be written are first
materialised with ``checkpoint()`` in the shared checkpoint folder, which cuts
the lineage (a lost executor never recomputes from a table being replaced)
and lets a job rewrite partitions of a table it has just read.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackflow.config import shared_dir

BUCKET_COLUMN = "user_bucket"
DEFAULT_BUCKETS = 64


def user_bucket(user_id: Column, buckets: int = DEFAULT_BUCKETS) -> Column:
    """Stable bucket number of a user id in [0, buckets)."""
    return F.pmod(F.xxhash64(user_id), F.lit(buckets)).cast("int")


def with_bucket(df: DataFrame, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add the user_bucket column computed from user_id."""
    return df.withColumn(BUCKET_COLUMN, user_bucket(F.col("user_id"), buckets))


def gathered(df: DataFrame, partitions: list[str]) -> DataFrame:
    """Rows of a stored partition brought together before a write.

    Adaptive execution sizes the writing tasks: small partitions share one, and a
    large one, such as that of a very active user, is split over several. So the
    number of files follows the size of the data, not that of the cluster.
    """
    return df.hint("rebalance", *[F.col(c) for c in partitions])


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a Parquet table can be read at path."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def read_table(spark: SparkSession, path: str, columns: list[str], schema=None) -> DataFrame:
    """The stored rows of a table, in the given column order.

    With a schema the table is read as declared, which also works for a table
    that holds no rows yet.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path).select(*columns)


def bucketed_schema(schema: T.StructType) -> T.StructType:
    """A table schema plus its user_bucket partition column."""
    return T.StructType([*schema.fields, T.StructField(BUCKET_COLUMN, T.IntegerType())])


def create_if_missing(spark: SparkSession, path: str, schema, partition_cols: list[str]) -> None:
    """Create an empty table with a fixed schema unless one exists.

    An empty append only creates the folder; nothing already at the path is
    removed.
    """
    if table_exists(spark, path):
        return
    empty = spark.createDataFrame([], schema)
    for c in partition_cols:
        if c not in empty.columns:
            empty = empty.withColumn(c, F.lit(None).cast("int"))
    append(empty, path, partition_cols)


def append(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Append rows to a table, partitioned as given."""
    writer = df.write.mode("append")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)


def materialise(df: DataFrame) -> DataFrame:
    """Write rows to the shared checkpoint folder and read them back, cutting lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def rewrite_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Replace exactly the partitions present in df; other partitions stay as they are."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def overwrite(df: DataFrame, path: str, partition_cols: list[str] | None = None) -> None:
    """Replace the whole table."""
    writer = df.write.mode("overwrite")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)


def require_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Fail the write when a required column holds NULL."""
    checked = [
        F.when(F.col(c).isNull(), F.raise_error(F.lit(f"NULL in required column {c}")))
        .otherwise(F.col(c))
        .alias(c)
        if c in columns
        else F.col(c)
        for c in df.columns
    ]
    return df.select(*checked)
