"""Exact duplicates through an extendible-hash index on shared files.

Texts are equal if they are identical once each run of ASCII white space is one
space; NULL counts as the empty text. The index has an entry for each distinct
text. A directory maps the low bits of a text's 64-bit hash to buckets: while a
bucket has more entries than fit, it is split by one more bit, and the directory
doubles when that bit is new. One task owns each bucket file. Texts that share a
hash are chained within their bucket, told apart by their bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackflow.config import new_run_dir
from trackflow.llm.common import free_name, stored

MAX_DEPTH = 16


def normalised(text: str | Column) -> Column:
    """Text with one space for each run of ASCII white space; NULL is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def grow_directory(counts: dict[int, int], capacity: int, max_depth: int) -> list[tuple[int, int]]:
    """Buckets (low bits, depth) that hold at most capacity entries each.

    counts has the entries for each value of the lowest max_depth bits. Buckets
    at that depth may hold more.
    """
    buckets, todo = [], [(0, 0, counts)]
    while todo:
        bits, depth, inside = todo.pop()
        if depth == max_depth or sum(inside.values()) <= capacity:
            buckets.append((bits, depth))
            continue
        for bit in (0, 1):
            half = {k: n for k, n in inside.items() if k >> depth & 1 == bit}
            todo.append((bits | bit << depth, depth + 1, half))
    return sorted(buckets)


def build_index(docs: DataFrame, id_col: str, text_col: str, capacity: int = 500_000) -> DataFrame:
    """An entry for each distinct text, stored by bucket in the shared folder.

    Columns: hash, chain (0, 1, ... among texts with that hash), digest (SHA-256
    of the normalised text), keep_id (smallest id), group_size, bucket. Grouping
    by the text itself compares all bytes, and combines copies before the
    shuffle, so that a text that fills a third of the table moves once per task.
    """
    text = normalised(F.col(text_col))
    entries = (
        docs.select(F.col(id_col).alias("id"), text.alias("text"))
        .groupBy(F.xxhash64("text").alias("hash"), "text")
        .agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("hash", F.sha2("text", 256).alias("digest"), "keep_id", "group_size")
    )
    entries = stored(entries, "distinct-texts")
    low = F.col("hash").bitwiseAND(F.lit(2**MAX_DEPTH - 1)).cast("int")
    counts = dict(entries.groupBy(low).count().collect())  # at most 2**MAX_DEPTH rows
    buckets = grow_directory(counts, capacity, MAX_DEPTH)
    depth = max(d for _, d in buckets)
    directory = docs.sparkSession.createDataFrame(
        [
            (bits | rest << d, k)
            for k, (bits, d) in enumerate(buckets)
            for rest in range(1 << depth - d)
        ],
        "slot int, bucket int",
    )
    chain = Window.partitionBy("hash").orderBy("digest")
    index = (
        entries.withColumn("slot", F.col("hash").bitwiseAND(F.lit(2**depth - 1)).cast("int"))
        .join(F.broadcast(directory), "slot")  # at most 2**MAX_DEPTH rows
        .withColumn("chain", F.row_number().over(chain) - 1)
        .select("hash", "chain", "digest", "keep_id", "group_size", "bucket")
    )
    path = new_run_dir(docs.sparkSession, "text-index")
    index.repartition(len(buckets), "bucket").write.partitionBy("bucket").parquet(path)
    return docs.sparkSession.read.schema(index.schema).parquet(path)


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = 500_000
) -> DataFrame:
    """A row for each document: which copy of its text stays, and how many there are.

    Returns the id column, keep_id, group_size, kept and text_sha256. Of equal
    texts the row with the smallest id stays (NULL ids last); of rows that also
    share that id, one. Empty and NULL texts are one group. An empty table gives
    an empty result. Other columns are not read.
    """
    index = build_index(docs, id_col, text_col, capacity)
    text = normalised(F.col(text_col))
    # Rows of one id are numbered before the join: no step after it then needs a
    # group's rows in one task, and Spark can split a large group.
    again = Window.partitionBy("id", "digest").orderBy("hash")
    rows = (
        docs.select(F.col(id_col).alias("id"), text.alias("text"))
        .select("id", F.xxhash64("text").alias("hash"), F.sha2("text", 256).alias("digest"))
        .withColumn("first", F.row_number().over(again) == 1)
    )
    return rows.join(index, ["hash", "digest"]).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        (F.col("first") & F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = 500_000
) -> DataFrame:
    """The documents without later copies, all columns unchanged.

    Which row stays is as in exact_duplicates. Only rows with the id that stays
    meet in the join, so the copies of a frequent text are spread by their ids.
    """
    index = build_index(docs, id_col, text_col, capacity)
    h, d, n = (free_name(docs, x) for x in ("text_hash", "text_digest", "row_of_id"))
    text = normalised(F.col(text_col))
    winners = index.select(
        F.col("hash").alias(h), F.col("digest").alias(d), F.col("keep_id").alias("keep")
    )
    keyed = docs.withColumns({h: F.xxhash64(text), d: F.sha2(text, 256)}).alias("doc")
    same = (
        (F.col(f"doc.{h}") == F.col(f"win.{h}"))
        & (F.col(f"doc.{d}") == F.col(f"win.{d}"))
        & F.col(f"doc.{id_col}").eqNullSafe(F.col("win.keep"))
    )
    kept = keyed.join(winners.alias("win"), same, "left_semi")
    once = Window.partitionBy(h, d, id_col).orderBy(F.length(text_col), text_col)
    return kept.withColumn(n, F.row_number().over(once)).where(F.col(n) == 1).select(docs.columns)
