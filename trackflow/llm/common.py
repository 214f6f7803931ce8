"""Helpers that the corpus operators share: tables, scratch storage, components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.config import table_path
from trackflow.operators.components import connected_components, stored

__all__ = ["BATCH_BYTES", "WORD", "bound_batches", "connected_components", "free_name", "load", "stored"]

#: Java and Python pattern of a word: a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Bytes of rows that a Python worker gets at once; the last row may go beyond.
BATCH_BYTES = 8_000_000
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A named Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def bound_batches(spark: SparkSession) -> None:
    """Let Spark send rows to Python workers in batches of BATCH_BYTES.

    Otherwise it sends 10,000 rows at once, however long their texts are, and both
    the executor and the worker hold them all. The setting stays with the session;
    a value that the session already has is kept.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))


def free_name(df: DataFrame, name: str) -> str:
    """The name itself, or with underscores before it if the table has that column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
