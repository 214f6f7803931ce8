"""Raw documents to training sequences in five stages.

Each stage is a function of (spark, docs, data_dir) and works on what the stage
before it kept. run stores each result as Parquet in the cluster's shared folder
and hands the next stage what it reads back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.llm.common import load, stored
from trackflow.llm.exact_duplicates import drop_exact_duplicates
from trackflow.llm.line_quality import clean_lines
from trackflow.llm.near_duplicates import drop_near_duplicates
from trackflow.llm.queries import END_ID, SOURCE_WEIGHTS, tokenizer_path
from trackflow.llm.retrieval_packing import pack_by_retrieval
from trackflow.llm.source_mixing import cycle_weights, draw_mix


def _with_length(docs: DataFrame) -> DataFrame:
    """n_chars, where a table has it, follows a changed text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove bad lines, then documents that are mostly bad."""
    return _with_length(clean_lines(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each component of near copies."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw documents so that the sources have their target weights."""
    return _with_length(draw_mix(docs, cycle_weights(SOURCE_WEIGHTS)).select(docs.columns))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences in which related documents stand together."""
    return pack_by_retrieval(docs, tokenizer_path(), END_ID)


STAGES = [
    ("quality", quality),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
