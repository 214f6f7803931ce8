"""Shards of nearly equal bytes by sampled splitters.

Records are ordered by a key that keeps equal texts together. A sample, in which
a record's chance grows with its size, gives the quantiles of that order by
bytes; they cut it into ranges, each the work of one task. A range that turns
out overfull is cut again by a sample of its own. The exact bytes of the ranges
then say where each record lies between 0 and the total, and so its shard.
"""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackflow.llm.common import free_name

Key = tuple[int, int]


def text_bytes(text: str | Column) -> Column:
    """UTF-8 bytes of the text plus 1; NULL has none."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def _sample(rows: DataFrame, total: int, wanted: int, seed: int) -> list[Key]:
    """Sorted keys drawn in proportion to size, the same ones in each run.

    About as many as wanted come to the driver, whatever the table's size.
    """
    chance = F.col("size") * F.lit(wanted / max(1, total))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "key"), 11) / F.lit(2.0**53)
    drawn = rows.where(draw < chance).select("key.text", "key.id").collect()
    return sorted((r.text, r.id) for r in drawn)


def _quantiles(keys: list[Key], ranges: int) -> list[Key]:
    """Keys that cut a sorted sample into so many parts of equal length."""
    return sorted({keys[k * len(keys) // ranges] for k in range(1, ranges)}) if keys else []


def _range_of(key: Column, splitters: list[Key]) -> Column:
    """Number of splitters that aren't above the key."""
    if not splitters:
        return F.lit(0)

    def passed(keys: Column) -> Column:
        return F.greatest(F.lit(0), F.size(F.filter(keys, lambda s: s <= key)))

    def array(keys: list[Key]) -> Column:
        return F.array(*[F.struct(F.lit(a).alias("text"), F.lit(b).alias("id")) for a, b in keys])

    # First the group of splitters, then the place in it: two short searches.
    step = max(1, int(len(splitters) ** 0.5))
    group = passed(array(splitters[step - 1 :: step]))
    groups = F.array(*[array(splitters[k : k + step]) for k in range(0, len(splitters), step)])
    return group * step + passed(F.get(groups, group))


def assign_shards(
    docs: DataFrame,
    shards: int = 16,
    ranges: int = 256,
    sample_per_range: int = 40,
    seed: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every record with its size, shard and slot, the gapless place in the shard.

    A record belongs to the shard in which its middle byte lies, so two shards
    differ by less than two of the largest records. Equal texts lie together; a group
    of them larger than a shard goes on in the next. Rows alike in id and text
    can't be told apart and share a range. A NULL text has size 1. An empty table
    gives an empty result. The three new columns are the last ones, with
    underscores where docs has their names.
    """
    size, shard, slot = (free_name(docs, x) for x in ("size", "shard", "slot"))
    key, part, start, rank = (free_name(docs, x) for x in ("key", "part", "start", "rank"))
    measured = docs.withColumn(size, text_bytes(F.col(text_col))).withColumn(
        key,
        F.struct(
            F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("text"),
            F.xxhash64(F.lit(seed), F.col(id_col)).alias("id"),
        ),
    )
    keys = measured.select(F.col(size).alias("size"), F.col(key).alias("key"))
    total = keys.agg(F.sum("size")).first()[0] or 0
    splitters = _quantiles(_sample(keys, total, ranges * sample_per_range, seed), ranges)

    def fill() -> dict[int, tuple[int, int]]:
        """Bytes and rows of each range."""
        found = keys.groupBy(_range_of(F.col("key"), splitters).alias("range"))
        return {r[0]: (r[1], r[2]) for r in found.agg(F.sum("size"), F.count("*")).collect()}

    filled = fill()
    overfull = {k: n for k, (n, _) in filled.items() if n > 2 * total / ranges}
    if overfull:
        inside = keys.where(_range_of(F.col("key"), splitters).isin(list(overfull)))
        samples: dict[int, list[Key]] = {k: [] for k in overfull}
        for drawn in _sample(inside, sum(overfull.values()), ranges * sample_per_range, seed + 1):
            samples[bisect_right(splitters, drawn)].append(drawn)
        cuts = [_quantiles(own, -(-overfull[k] * ranges // total)) for k, own in samples.items()]
        splitters = sorted({*splitters, *(x for own in cuts for x in own)})
        filled = fill()

    offsets, at, rows = [], 0, 0
    for k in sorted(filled):
        offsets.append((k, at, rows))
        at, rows = at + filled[k][0], rows + filled[k][1]
    starts = docs.sparkSession.createDataFrame(offsets, f"{part} int, {start} long, {rank} long")
    order = Window.partitionBy(part).orderBy(key, size)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    bytes_before = F.coalesce(F.sum(size).over(before), F.lit(0))
    placed = (
        measured.withColumn(part, _range_of(F.col(key), splitters))
        .withColumns({slot: F.row_number().over(order) - 1, shard: bytes_before})
        .join(F.broadcast(starts), part)  # a row for each range
        .withColumn(slot, F.col(slot) + F.col(rank))
        .withColumn(
            shard,
            F.floor((F.col(start) + F.col(shard) + F.col(size) / 2) * shards / F.lit(max(1, total))).cast("int"),
        )
    )
    # Slots count on through all shards up to here.
    firsts = placed.groupBy(F.col(shard).alias(part)).agg(F.min(slot).alias(rank)).collect()
    firsts = docs.sparkSession.createDataFrame(firsts, f"{part} int, {rank} long")
    return (
        placed.drop(part, rank, start, key)
        .join(F.broadcast(firsts), F.col(shard) == F.col(part))  # a row for each shard
        .select(*docs.columns, size, shard, (F.col(slot) - F.col(rank)).alias(slot))
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Store the result of assign_shards as a folder for each shard, in slot order."""
    shard, slot = sharded.columns[-2:]
    sharded.repartitionByRange(shard, slot).sortWithinPartitions(shard, slot).write.partitionBy(
        shard
    ).parquet(path)
