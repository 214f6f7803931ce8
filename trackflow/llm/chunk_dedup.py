"""Repeated passages by content-defined chunking.

A gear hash rolls over the bytes of a text, and a chunk ends where it is small.
So the cuts depend on the last few bytes alone: text put in before a passage
moves its chunks but does not change them. Chunks are compared by digest. Pairs
of neighbours, and long chunks alone, lead to the first document that has them;
the two are laid side by side, and each long enough row of chunks that stands
whole in the first is removed from the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackflow.llm.common import free_name, stored
from trackflow.llm.wordhash import mix, span_hashes, word_bounds

REACH = 16  # bytes that the gear hash depends on
CUTS = 20  # one cut is proposed for so many bytes
LEAST = 16  # a cut is dropped if the one before is nearer; chunks have some 45 bytes on average
LONG = 48  # bytes of a chunk that can be a passage of its own
MIN_WORDS = 12  # shortest row of repeated chunks that is removed

_GEAR = np.random.default_rng(3).integers(0, 2**32, 256, dtype=np.uint32)


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """End offsets of the chunks of some bytes; the last one ends with them.

    Whether a place is a cut depends on the REACH + LEAST bytes before it alone.
    """
    gear, reach = _GEAR[data], 1
    while reach < REACH:  # the hash over twice the bytes is the sum of two
        gear[reach:] += gear[:-reach] << np.uint32(reach)
        reach *= 2
    ends = np.flatnonzero(gear < 2**32 // CUTS) + 1
    ends = ends[np.diff(ends, prepend=0) >= LEAST]
    return ends if len(ends) and ends[-1] == len(data) else np.append(ends, len(data))


def chunks(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and 64-bit digests of a text's chunks; those of LONG bytes have odd digests."""
    data = np.frombuffer(text, np.uint8)
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    ends = chunk_ends(data)
    starts = np.concatenate([[0], ends[:-1]])
    return starts, ends, span_hashes(data, starts, ends).view(np.int64) & -2 | (ends - starts >= LONG)


def fingerprints(digests: Column) -> Column:
    """What leads to documents with the same passages: pairs of neighbours, and long chunks."""
    pairs = F.zip_with(digests, F.slice(digests, 2, F.greatest(F.size(digests), F.lit(1))), lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b)))
    return F.array_distinct(F.concat(F.array_compact(pairs), F.filter(digests, lambda x: x.bitwiseAND(F.lit(1)) == 1)))


def shared_runs(own: np.ndarray, other: np.ndarray) -> list[tuple[int, int]]:
    """Rows of chunks (start, end) of own that stand in other as they are."""
    runs, covered = [], np.zeros(len(own), bool)

    def pairs(x: np.ndarray) -> np.ndarray:
        return mix(x[:-1].view(np.uint64)) + x[1:].view(np.uint64)

    for mine, theirs, wanted in ((pairs(own), pairs(other), True), (own, other, own & 1 == 1)):
        values, first = np.unique(theirs, return_index=True)
        if not len(values):
            continue
        place = np.minimum(np.searchsorted(values, mine), len(values) - 1)
        hits = np.flatnonzero((values[place] == mine) & wanted)
        while len(hits := hits[~covered[hits]]):
            at = int(hits[0])
            shift = int(first[place[at]]) - at
            low, high = max(0, -shift), min(len(own), len(other) - shift)
            breaks = np.flatnonzero(own[low:high] != other[low + shift : high + shift]) + low
            k = int(np.searchsorted(breaks, at))
            start = int(breaks[k - 1]) + 1 if k else low
            end = int(breaks[k]) if k < len(breaks) else high
            covered[start:end] = True
            runs.append((start, end))
    return runs


def removable_spans(text: bytes, runs: list[tuple[int, int]], min_words: int) -> list[tuple[int, int, int, int]]:
    """Start, end, words and run of the passages to remove; where runs overlap, the later gives way."""
    starts, ends, _ = chunks(text)
    words = word_bounds(np.frombuffer(text, np.uint8))[0]
    before = np.searchsorted(words, np.append(starts, len(text)))  # words that begin before each chunk
    spans, done = [], 0
    for a, b, k in sorted(((a, b, k) for k, (a, b) in enumerate(runs)), key=lambda r: (r[0], -r[1], r[2])):
        a = max(a, done)
        if a < b and before[b] - before[a] >= min_words:
            spans.append((int(starts[a]), int(ends[b - 1]), int(before[b] - before[a]), k))
            done = b
    return spans


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [chunks(text.as_py() or b"")[2] for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("version"), pa.array(found, pa.list_(pa.int64()))],
            names=["id", "version", "digests"],
        )


_RESULT = "struct<text: string, removed_words: bigint, spans: array<struct<start: int, length: int, run: int>>>"


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS
) -> DataFrame:
    """Every document with the struct column dedup: what is left of its text.

    dedup has text, removed_words, spans (start and length in UTF-8 bytes of the
    removed passages) and repeats_of (the ids of documents that have them). Each
    removed passage stands whole in one document with a smaller id. Rows with the
    same id are one document: what only they share stays. Rows with a NULL id stay
    whole. A NULL text stays NULL, an empty one empty. The column gets underscores
    if docs has its name.
    """
    version = F.xxhash64(text_col)
    rows = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), version.alias("version"), F.col(text_col).cast("binary").alias("text")
    )
    id_type = dict(docs.dtypes)[id_col]
    table = stored(rows.mapInArrow(_digest, f"id {id_type}, version long, digests array<long>"), "chunks")
    prints = table.select("id", F.explode(fingerprints(F.col("digests"))).alias("print"))
    shared = prints.groupBy("print").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    pairs = (
        prints.join(shared.where("first != last").select("print", "first"), "print")
        .where("id != first")
        .select("id", "first")
        .distinct()
    )

    @F.pandas_udf("array<struct<a: int, b: int>>")
    def common_runs(own, other):
        return pd.Series([[{"a": a, "b": b} for a, b in shared_runs(x, y)] for x, y in zip(own, other)])

    # Dealt out by id first, the digests move once for both dropping copies and joining.
    once = table.repartition("id").dropDuplicates(["id", "version"])
    runs = (
        pairs.join(once.select(F.col("id").alias("first"), F.col("digests").alias("other")), "first")
        .join(once, "id")
        .select("id", "version", "first", F.explode(common_runs("digests", "other")).alias("run"))
        .groupBy("id", "version")
        .agg(F.array_sort(F.collect_set(F.struct("first", "run.a", "run.b"))).alias("runs"))
    )
    of, of_version, found, dedup = (free_name(docs, x) for x in ("of_id", "of_version", "runs", "dedup"))

    @F.pandas_udf(_RESULT)
    def remove(texts, runs):  # two Series give a frame
        rows = []
        for text, own in zip(texts, runs):
            if text is None or own is None:
                rows.append((text, 0, []))
                continue
            data = text.encode()
            spans = removable_spans(data, [(r["a"], r["b"]) for r in own], min_words)
            at, rest = 0, []
            for start, end, *_ in spans:
                rest.append(data[at:start])
                at = end
            # A cut may fall inside a character that both sides of a passage share.
            left = b"".join([*rest, data[at:]]).decode(errors="ignore")
            places = [{"start": a, "length": b - a, "run": k} for a, b, _, k in spans]
            rows.append((left, sum(s[2] for s in spans), places))
        return pd.DataFrame(rows, columns=["text", "removed_words", "spans"])

    same = (F.col(id_col) == F.col(of)) & (version == F.col(of_version))
    joined = docs.join(runs.toDF(of, of_version, found), same, "left")
    judged = joined.withColumn(dedup, remove(F.col(text_col), F.col(found)))
    spans = F.col(dedup)["spans"]
    firsts = F.transform(spans, lambda s: F.get(F.col(found), s["run"])["first"])
    none = F.expr(f"cast(array() as array<{id_type}>)")
    result = F.struct(
        F.col(dedup)["text"].alias("text"),
        F.col(dedup)["removed_words"].alias("removed_words"),
        F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["length"].alias("length"))).alias("spans"),
        F.when(F.size(spans) > 0, F.array_sort(F.array_distinct(firsts))).otherwise(none).alias("repeats_of"),
    )
    return judged.select(*docs.columns, result.alias(dedup))
