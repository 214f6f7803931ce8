"""Mixing sources to target weights.

Each source's documents are put in a seeded random order and laid end to end as
words, once per repeat. The source's target takes the first words of that line,
so it is met to the word; only a source's last document may be cut. The line is
dealt in blocks. How many blocks of each source an output shard gets is drawn
from a splitting tree: the exact block quotas of all shards are split in two
again and again, each time by a multivariate hypergeometric draw, so that each
shard has its proportion of every source up to chance and no block is lost.
Within a shard the documents are put in a new random order.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackflow.llm.common import WORD, free_name, stored

PARTS = 512  # windows that share the rows of one source


def word_count(text: str | Column) -> Column:
    """Number of words; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def water_fill(
    sizes: dict, weights: dict, total: float, max_repeats: float
) -> dict:
    """Targets in proportion to the weights, none above max_repeats times its size.

    What a capped source can't take is shared anew among the others.
    """
    targets, rest, open_ = {}, float(total), dict(weights)
    while open_:
        unit = rest / sum(open_.values())
        full = [s for s, w in open_.items() if w * unit >= max_repeats * sizes[s]]
        if not full:
            return targets | {s: w * unit for s, w in open_.items()}
        for s in full:
            targets[s] = float(max_repeats * sizes[s])
            rest = max(0.0, rest - targets[s])
            del open_[s]
    return targets


def split_quotas(quotas: list[int], shards: int, seed: int) -> list[list[int]]:
    """For each shard its number of blocks from each source; all quotas are used up."""
    random = np.random.default_rng(seed)

    def split(counts: np.ndarray, leaves: int) -> list[list[int]]:
        if leaves == 1:
            return [counts.tolist()]
        left = leaves // 2
        draw = int(counts.sum()) * left // leaves
        one = random.multivariate_hypergeometric(counts, draw, method="marginals")
        return split(one, left) + split(counts - one, leaves - left)

    return split(np.array(quotas, dtype=np.int64), shards) if quotas else []


def cycle_weights(weights: tuple[float, ...]) -> Callable[[list], dict]:
    """Weights given in turn to the sources in code-point order, NULL last."""
    return lambda sources: {s: float(weights[k % len(weights)]) for k, s in enumerate(sources)}


def mix_plan(
    docs: DataFrame,
    weights: Callable[[list], dict],
    share: float = 1.5,
    max_repeats: int = 2,
    shards: int = 16,
    blocks_per_shard: int = 64,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Every document with what the mix takes of it.

    Adds the column mix: size (words), source_size, target (words of its
    source), taken (words, repeats counted) and draws, an array with the repeat,
    words, shard and order of each time the document is drawn. weights gets the
    sources, of which one row each comes to the driver: a mix names its sources.
    A document without words is never drawn. Rows alike in id, size and text are
    interchangeable. An empty table gives an empty plan.
    """
    size, part, key, before, mix = (
        free_name(docs, x) for x in ("size", "part", "order_key", "words_before", "mix")
    )
    source = F.col(source_col)
    keyed = docs.withColumn(size, word_count(F.col(text_col))).withColumn(
        key, F.xxhash64(F.lit(seed), F.col(id_col), F.crc32(F.coalesce(text_col, F.lit(""))), size)
    )
    # Never NULL, or else the join by part would filter on it and count all words again for that.
    keyed = keyed.withColumn(part, F.coalesce(F.shiftrightunsigned(key, 40) % PARTS, F.lit(0)))
    totals = keyed.groupBy(source.alias("of"), F.col(part).alias("in")).agg(
        F.sum(size).alias("words")
    )
    totals = stored(totals, "source-words")
    found = {r["of"]: r["words"] for r in totals.groupBy("of").agg(F.sum("words").alias("words")).collect()}
    names = sorted((s for s in found if s is not None)) + [None] * (None in found)
    targets = water_fill(found, weights(names), share * sum(found.values()), max_repeats) if names else {}
    wanted = {s: round(targets[s]) for s in names}
    block = max(1, -(-sum(wanted.values()) // (shards * blocks_per_shard)))
    dealt = split_quotas([-(-wanted[s] // block) for s in names], shards, seed)
    ends = np.cumsum(dealt, axis=0).T.tolist() if dealt else []  # by source: last block of each shard
    plan = docs.sparkSession.createDataFrame(
        [(s, found[s], targets[s], wanted[s], ends[k]) for k, s in enumerate(names)],
        "name string, source_size long, target double, wanted long, ends array<long>",
    )
    running = Window.partitionBy("of").orderBy("in").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("offset", F.coalesce(F.sum("words").over(running), F.lit(0)))
    offsets = offsets.join(plan, F.col("of").eqNullSafe(F.col("name"))).drop("name", "words")
    inside = (
        Window.partitionBy(source_col, part)
        .orderBy(key, id_col, size)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    placed = keyed.withColumn(before, F.coalesce(F.sum(size).over(inside), F.lit(0))).join(
        offsets, source.eqNullSafe(F.col("of")) & (F.col(part) == F.col("in"))
    )

    def draw(repeat: Column) -> Column:
        start = repeat * F.col("source_size") + F.col("offset") + F.col(before)
        shard = F.size(F.filter("ends", lambda end: end <= F.floor(start / F.lit(block))))
        return F.struct(
            repeat.cast("int").alias("repeat"),
            F.greatest(F.lit(0), F.least(F.col(size), F.col("wanted") - start)).alias("words"),
            shard.cast("int").alias("shard"),
            F.xxhash64(F.lit(seed + 1), repeat, key).alias("order"),
        )

    draws = F.filter(F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), draw), lambda d: d["words"] > 0)
    taken = F.aggregate(draws, F.lit(0).cast("long"), lambda total, d: total + d["words"])
    return placed.select(
        *[F.col(c) for c in docs.columns],
        F.struct(
            F.col(size).alias("size"), "source_size", "target", taken.alias("taken"), draws.alias("draws")
        ).alias(mix),
    )


def first_words(text: Column, words: Column) -> Column:
    """The text up to the end of its so-manieth word, white space as it was."""
    pieces = F.split(text, r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    lead = F.when(text.rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    cut = F.array_join(F.slice(pieces, F.lit(1), (words + lead).cast("int")), "")
    return F.regexp_replace(cut, r"[\x20\x09-\x0D]+$", "")


def draw_mix(docs: DataFrame, weights: Callable[[list], dict], text_col: str = "text", **options) -> DataFrame:
    """The mix itself: a row for each time a document is drawn.

    The columns are those of docs, the text cut where a source's target ends,
    and shard and order, by which write_mix stores them. Clashing columns of
    docs keep their names, and the new ones get underscores.
    """
    plan = mix_plan(docs, weights, text_col=text_col, **options)
    mix = plan.columns[-1]
    draw, shard, order = (free_name(plan, x) for x in ("draw", "shard", "order"))
    rows = plan.withColumn(draw, F.explode(F.col(mix)["draws"]))
    whole = F.col(draw)["words"] == F.col(mix)["size"]
    text = F.when(whole, F.col(text_col)).otherwise(first_words(F.col(text_col), F.col(draw)["words"]))
    return rows.select(
        *[(text if c == text_col else F.col(c)).alias(c) for c in docs.columns],
        F.col(draw)["shard"].alias(shard),
        F.col(draw)["order"].alias(order),
    )


def write_mix(mixed: DataFrame, path: str) -> None:
    """Store a mix as a folder for each shard, its rows shuffled.

    Range partitions split a shard's rows over many tasks and keep their order.
    """
    shard, order = mixed.columns[-2:]
    mixed.repartitionByRange(shard, order).sortWithinPartitions(shard, order).write.partitionBy(
        shard
    ).parquet(path)
