"""Near duplicates by MinHash with tensored banding, verified on full word sets.

A table key usually joins several minhashes, and many tables each need their
own. Here two small collections of half keys are computed, and each table's key
is a pair with one half from either: 12 and 12 halves of 3 minhashes give 144
tables of 6 for 72 minhashes instead of 864. A pair of sets meets in no table, so
that its link is lost, once in 2,700 pairs that are 80 % equal, once in 46,000 at
85 % and less than once in a million at 90 %. Documents with equal shingle sets
are one class from the start, so copies cost nothing further. A bit sketch of
each set rules out most candidates that are too far apart, and never one that is
near enough; the others are compared on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackflow.llm.common import bound_batches, connected_components, free_name, stored
from trackflow.llm.wordhash import mix, shingle_set

HALVES = 12  # half keys in each of the two collections; the tables are their pairs
HASHES = 3  # minhashes in a half key
SKETCH_LONGS = 16  # 64-bit numbers in the bit sketch of a set

_random = np.random.default_rng(11)
_FACTORS = _random.integers(1, 2**63, 2 * HALVES * HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _random.integers(0, 2**63, 2 * HALVES * HASHES, dtype=np.uint64)


def half_keys(shingles: np.ndarray) -> np.ndarray:
    """The half keys of a shingle set, first one collection, then the other."""
    least = np.full(len(_FACTORS), 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), 4096):
        hashed = shingles[at : at + 4096, None] * _FACTORS + _OFFSETS
        np.minimum(least, hashed.min(axis=0), out=least)
    keys = np.zeros(2 * HALVES, np.uint64)
    for column in least.reshape(2 * HALVES, HASHES).T:
        keys = mix(keys ^ column)
    return keys.view(np.int64)


def bit_sketch(shingles: np.ndarray) -> np.ndarray:
    """For each of many slots, whether an odd number of shingles falls into it.

    A shingle that only one of two sets has flips one bit. So two sketches differ
    in no more bits than there are such shingles.
    """
    slots = (shingles % np.uint64(64 * SKETCH_LONGS)).astype(np.int64)
    odd = np.bincount(slots, minlength=64 * SKETCH_LONGS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _may_link(a: str, b: str, min_percent: int) -> Column:
    """False only where sizes or sketches prove that two sets are not near enough.

    With d shingles in just one of the sets and n in both sizes together, they are
    linked if (100 + min_percent) * d <= (100 - min_percent) * n.
    """
    bits = [F.bit_count(F.get(f"{a}.bits", F.lit(k)).bitwiseXOR(F.get(f"{b}.bits", F.lit(k)))) for k in range(SKETCH_LONGS)]
    sizes = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    apart = F.greatest(reduce(add, bits).cast("long"), F.abs(sizes[0] - sizes[1]))
    return (100 + min_percent) * apart <= (100 - min_percent) * (sizes[0] + sizes[1])


def _sketcher(words: int, schema: pa.Schema):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sets, halves, bits = [], [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py() or b"", words)
                sizes.append(len(shingles))
                if len(shingles):
                    digest = mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))
                    sets.append(int(mix(digest[None]).view(np.int64)[0]))
                    halves.append(half_keys(shingles))
                    bits.append(bit_sketch(shingles))
                else:
                    sets.append(None)
                    halves.append(None)
                    bits.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text_hash"), pa.array(sizes, pa.int64()),
                 pa.array(sets, pa.int64()), pa.array(halves, pa.list_(pa.int64())),
                 pa.array(bits, pa.list_(pa.int64()))],
                names=["id", "text_hash", "n_shingles", "class", "halves", "bits"],
            )

    return sketch


def _verifier(words: int, min_percent: int):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, one = None, None
        for batch in batches:
            a, b = batch.column("a").to_pylist(), batch.column("b").to_pylist()
            ok = []
            for k, (x, y) in enumerate(zip(batch.column("text_a"), batch.column("text_b"))):
                if a[k] != last:  # sorted by a: its set serves all of its pairs
                    last, one = a[k], shingle_set(x.as_py(), words)
                other = shingle_set(y.as_py(), words)
                shared = len(np.intersect1d(one, other, assume_unique=True))
                ok.append(100 * shared >= min_percent * (len(one) + len(other) - shared))
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), pa.array(ok, pa.bool_())], names=["a", "b", "linked"]
            )

    return verify


def _shared_buckets(classes: DataFrame) -> DataFrame:
    """Key and class for each table bucket that at least two classes share.

    Only a class whose half keys are both shared can share a table's key, so the
    other half keys go first: most texts are alone with theirs and form no keys.
    """

    def shared(entries: DataFrame, *key: str) -> DataFrame:
        return entries.join(entries.groupBy(*key).agg(F.count("*").alias("n")).where("n > 1").drop("n"), list(key))

    halves = shared(classes.select("class", F.posexplode("halves").alias("place", "half")), "place", "half")
    sides = halves.groupBy("class").agg(F.collect_list(F.struct("place", "half")).alias("h"))
    keys = F.expr(
        f"flatten(transform(filter(h, x -> x.place < {HALVES}), x ->"
        f" transform(filter(h, y -> y.place >= {HALVES}), y -> xxhash64(x.place, y.place, x.half, y.half))))"
    )
    return shared(stored(sides, "shared-halves").select("class", F.explode(keys).alias("key")), "key")


def _links(classes: DataFrame, texts: DataFrame, words: int, min_percent: int) -> DataFrame:
    """Component of each class that is linked to another.

    In each round some members of every bucket, the hubs, are compared with the
    bucket's other members, unless already in one component. Compared with all, a
    hub leaves its bucket, and a bucket whose members are all in one component is
    done. The first round has one hub, which settles most groups of copies; each
    later round has 16 times as many. So a group of copies costs comparisons in
    proportion to its size, yet no pair of a bucket that could join two components
    is left out. Buckets prefer the same hubs, so that few pairs meet twice.
    """
    members = stored(_shared_buckets(classes), "buckets")
    wanted = members.select("class").distinct().join(classes, "class")
    same = F.col("d.id").eqNullSafe(F.col("w.rep.id")) & (F.col("d.text_hash") == F.col("w.rep.text_hash"))
    texts = stored(
        texts.alias("d").join(wanted.select("class", "rep", "n_shingles", "bits").alias("w"), same)
        .select("class", "n_shingles", "bits", "text")
        .dropDuplicates(["class"]),
        "candidate-texts",
    )
    spark = classes.sparkSession
    labels = spark.createDataFrame([], "class long, component long")
    checked = spark.createDataFrame([], "a long, b long")
    hubs_wanted = 1
    while True:
        labelled = (
            members.join(texts.select("class", "n_shingles", "bits"), "class")
            .join(labels, "class", "left")
            .withColumn("component", F.coalesce("component", "class"))
            .withColumn("turn", F.xxhash64("class"))
        )
        open_buckets = (
            labelled.groupBy("key")
            .agg(
                F.min("component").alias("lo"), F.max("component").alias("hi"),
                F.min("turn").alias("first"), F.count("*").alias("n"),
            )
            .where("lo != hi")
        )
        share = (F.col("turn") / 2.0**64 + 0.5) * F.col("n")
        hubs = labelled.join(open_buckets, "key").where((F.col("turn") == F.col("first")) | (share < hubs_wanted - 1))
        hubs = stored(hubs.select("key", "class", "component", "n_shingles", "bits"), "hubs")
        if hubs.isEmpty():
            return labels
        near = (
            (F.col("m.key") == F.col("h.key"))
            & (F.col("m.component") != F.col("h.component"))
            & _may_link("m", "h", min_percent)
        )
        pairs = (
            labelled.alias("m").join(hubs.alias("h"), near)
            .select(F.least("m.class", "h.class").alias("a"), F.greatest("m.class", "h.class").alias("b"))
            .distinct()
            .join(checked, ["a", "b"], "left_anti")
        )
        pairs = (
            pairs.join(texts.select(F.col("class").alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.select(F.col("class").alias("a"), F.col("text").alias("text_a")), "a")
            .select("a", "b", "text_a", "text_b")
        )
        pairs = stored(pairs.mapInArrow(_verifier(words, min_percent), "a long, b long, linked boolean"), "pairs")
        checked = checked.union(pairs.select("a", "b"))
        linked = pairs.where("linked").select("a", "b")
        if not linked.isEmpty():
            labels = connected_components(linked.union(labels.select("class", "component")))
            labels = labels.withColumnRenamed("node", "class")
        members = stored(
            members.join(hubs.select("key").distinct(), "key", "left_semi").join(
                hubs.select("key", "class"), ["key", "class"], "left_anti"
            ),
            "open-buckets",
        )
        hubs_wanted *= 16


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 5,
    min_percent: int = 80,
) -> DataFrame:
    """A row for each document with the component of near copies it belongs to.

    Documents are linked if their sets of distinct word shingles (A-Z lower-cased)
    have 100 * intersection >= min_percent * union. Returns the id column,
    text_hash, n_shingles, component_id (smallest id in the component, its own
    included), kept (the id is the component's) and stays (true for one id and
    text of each component, by which drop_near_duplicates goes). A document with
    fewer words has one shingle, all its words; without words, or with a NULL
    text, it has none, is linked with nothing and stays. NULL ids count as larger
    than others. Repeated rows get equal results; an empty table an empty one.
    """
    bound_batches(docs.sparkSession)
    rows = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).cast("binary").alias("text")
    )
    id_type = dict(docs.dtypes)[id_col]
    sketches = stored(
        rows.mapInArrow(
            _sketcher(words, None),
            f"id {id_type}, text_hash long, n_shingles long, class long, halves array<long>, bits array<long>",
        ),
        "sketches",
    )
    # Equal sets have equal half keys, so any row's serve the class.
    first = F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_hash")
    classes = stored(
        sketches.where("class is not null")
        .groupBy("class")
        .agg(F.min(first).alias("rep"), *(F.first(c).alias(c) for c in ("halves", "bits", "n_shingles"))),
        "classes",
    )
    labels = _links(classes, rows, words, min_percent)
    labelled = classes.join(labels, "class", "left").select(
        "class", "rep", F.coalesce("component", "class").alias("component")
    )
    smallest = labelled.groupBy("component").agg(F.min("rep").alias("least"))
    named = labelled.join(smallest, "component").select("class", "least")
    component = F.when(F.col("class").isNull(), F.col("id")).otherwise(F.col("least.id"))
    return sketches.drop("halves", "bits").join(named, "class", "left").select(
        F.col("id").alias(id_col),
        "text_hash",
        "n_shingles",
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
        (
            F.col("class").isNull()
            | (F.col("id").eqNullSafe(F.col("least.id")) & (F.col("text_hash") == F.col("least.text_hash")))
        ).alias("stays"),
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents with one of each component of near copies, columns unchanged.

    The document with the smallest id stays. Documents without words all stay.
    """
    found = near_duplicates(docs, id_col, text_col, **options)
    stays = found.where("stays").select(
        F.col(id_col).alias("stays_id"), F.col("text_hash").alias("stays_hash"), (F.col("n_shingles") > 0).alias("has_words")
    ).distinct()
    h, n, w = (free_name(docs, x) for x in ("text_hash", "row_of_id", "has_words"))
    same = F.col(id_col).eqNullSafe(F.col("stays_id")) & (F.col(h) == F.col("stays_hash"))
    once = Window.partitionBy(id_col, h).orderBy(F.length(text_col))
    return (
        docs.withColumn(h, F.xxhash64(text_col))
        .join(stays.withColumnRenamed("has_words", w), same)
        .withColumn(n, F.row_number().over(once))
        .where((F.col(n) == 1) | ~F.col(w))
        .select(docs.columns)
    )
