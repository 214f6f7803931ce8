"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.llm.chunk_dedup import remove_repeated_passages
from trackflow.llm.common import load
from trackflow.llm.exact_duplicates import exact_duplicates
from trackflow.llm.html_text import extract_text
from trackflow.llm.line_quality import judge_lines
from trackflow.llm.line_runs import remove_repeated_lines
from trackflow.llm.near_duplicates import near_duplicates
from trackflow.llm.pivot_search import nearest_by_pivots
from trackflow.llm.range_sharding import assign_shards
from trackflow.llm.retrieval_packing import pack_by_retrieval
from trackflow.llm.source_mixing import cycle_weights, mix_plan
from trackflow.llm.toxicity_chain import fit_chain

#: Weights of the sources in the mix, in turn.
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
#: Token that ends a document.
END_ID = 2


def tokenizer_path() -> str:
    """The word-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of every web page."""
    return extract_text(load(spark, data_dir, "pages").select("page_id", "url", "html")).drop("html")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and line-first verdict for every document."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    return judge_lines(docs, with_text=False).select(
        "doc_id",
        "quality.n_words",
        "quality.word_chars",
        "quality.n_symbols",
        "quality.n_dup_lines",
        "quality.n_repeat_words",
        "quality.base_failed",
        "quality.kept",
        "quality.n_lost_words",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    return pack_by_retrieval(docs, tokenizer_path(), END_ID).drop("ids")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document; the shards' bytes are nearly equal."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    return assign_shards(docs).select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_line_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of lines that came before."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs).select("doc_id", "lines.*")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability and verdict for every document: sound text first, then toxic."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    chain = fit_chain(docs, load(spark, data_dir, "labels"), ["quality", "toxic"])
    return chain.predict(docs).select("doc_id", "toxicity.*")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that a document before it has."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "dedup.*")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of the sources at their target weights takes of every document."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text", "source")
    plan = mix_plan(docs, cycle_weights(SOURCE_WEIGHTS))
    return plan.select(
        "doc_id",
        "mix.size",
        "mix.source_size",
        "mix.target",
        "mix.taken",
        F.transform("mix.draws", lambda draw: draw["shard"]).alias("shards"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of near copies of every document, at 85 % equal shingles."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicates(docs, min_percent=85).select("doc_id", "n_shingles", "component_id", "kept")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The copy that stays of every document's text."""
    return exact_duplicates(load(spark, data_dir, "documents").select("doc_id", "text"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return nearest_by_pivots(load(spark, data_dir, "embeddings"), "vec_id % 50 = 0")
