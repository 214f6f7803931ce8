"""Repeated runs of lines, found by the hashes of every few neighbouring lines.

Every run of as many lines as the shortest that is deleted is a fingerprint. It is
matched with its first place in the corpus, the match is extended line by line both
ways, and the later of the two runs is deleted. Winnowing would keep only some of
the fingerprints, but is sure to find only runs longer than they are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackflow.llm.common import free_name, stored

MIN_LINES = 3  # shortest run that is deleted, and that is sure to be found


def fingerprints(hashes: Column) -> Column:
    """(run hash, position) of every MIN_LINES neighbours in an array of line hashes."""
    runs = F.transform(
        F.sequence(F.lit(0), F.size(hashes) - MIN_LINES),
        lambda i: F.struct(F.xxhash64(*(F.get(hashes, i + k) for k in range(MIN_LINES))).alias("run"), i.alias("at")),
    )
    return F.when(F.size(hashes) >= MIN_LINES, runs)


def extend(own: np.ndarray, other: np.ndarray, matches: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Longest equal runs (start, end) in own around matched positions."""
    runs: list[tuple[int, int]] = []
    done: dict[int, int] = {}  # by the distance of the two places: where the last run ended
    for a, b in sorted(matches):
        if a < done.get(a - b, 0):
            continue
        start, back = a, b
        while start and back and own[start - 1] == other[back - 1]:
            start, back = start - 1, back - 1
        end, ahead = a, b
        while end < len(own) and ahead < len(other) and own[end] == other[ahead]:
            end, ahead = end + 1, ahead + 1
        done[a - b] = end
        if end - start >= MIN_LINES:
            runs.append((start, end))
    return runs


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with the struct column lines: what is left of its text.

    lines has text, n_lines (lines with a word), removed_lines and removed, the
    numbers from 0 of the deleted lines. A run of three or more lines that occurs
    again, in the same document or in one with a larger id (NULL counts as the
    smallest), is deleted there. Lines are equal if they are so without the white
    space around them; blank lines are passed over and stay. Rows alike in id and
    text are one document and get equal results. A NULL text stays NULL. The
    column gets underscores if docs has its name.
    """
    doc, numbered, removed, lines = (free_name(docs, x) for x in ("doc", "numbered", "removed", "lines"))
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text")).alias(doc)
    bare = F.transform(F.split(text_col, "\n"), lambda x, i: F.struct(i.alias("n"), F.btrim(x, F.lit(" \t\n\x0b\x0c\r")).alias("line")))
    full = F.filter(bare, lambda x: x["line"] != "")
    table = stored(
        docs.select(
            key,
            F.transform(full, lambda x: x["n"]).alias("numbers"),
            F.transform(full, lambda x: F.xxhash64(x["line"])).alias("hashes"),
        )
        .withColumnRenamed(doc, "doc")
        .where(F.size("hashes") >= MIN_LINES)
        .dropDuplicates(["doc"]),
        "line-hashes",
    )
    places = table.select("doc", F.explode(fingerprints(F.col("hashes"))).alias("print")).select(
        F.col("print.run").alias("run"), F.struct("doc", "print.at").alias("place")
    )
    first = places.groupBy("run").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    matches = (
        places.join(first, "run")
        .where("place != first")
        .groupBy(F.col("place.doc").alias("doc"), F.col("first.doc").alias("first"))
        .agg(F.collect_list(F.struct(F.col("place.at").alias("at"), F.col("first.at").alias("first_at"))).alias("matches"))
    )

    @F.pandas_udf("array<int>")
    def repeated(numbers, own, other, found):
        import pandas as pd

        out = []
        for n, a, b, pairs in zip(numbers, own, other, found):
            runs = extend(a, b, [(p["at"], p["first_at"]) for p in pairs])
            out.append(sorted({int(n[k]) for start, end in runs for k in range(start, end)}))
        return pd.Series(out)

    runs = (
        matches.join(table, "doc")
        .join(table.select(F.col("doc").alias("first"), F.col("hashes").alias("first_hashes")), "first")
        .select("doc", repeated("numbers", "hashes", "first_hashes", "matches").alias("lines"))
        .groupBy("doc")
        .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("lines")))).alias("lines"))
        .toDF(numbered, removed)
    )
    gone = F.coalesce(F.col(removed), F.expr("cast(array() as array<int>)"))
    kept = F.filter(F.split(text_col, "\n"), lambda x, i: ~F.array_contains(gone, i))
    text = F.when(F.size(gone) == 0, F.col(text_col)).otherwise(F.array_join(kept, "\n"))
    result = F.struct(
        text.alias("text"), F.coalesce(F.size(full), F.lit(0)).alias("n_lines"),
        F.size(gone).alias("removed_lines"), gone.alias("removed"),
    )
    keyed = docs.withColumn(doc, key)
    return keyed.join(runs, F.col(doc) == F.col(numbered), "left").select(*docs.columns, result.alias(lines))
