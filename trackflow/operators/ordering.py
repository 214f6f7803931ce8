"""Each point's predecessor in its activity, with very large activities split.

Ordering points and taking the previous one is a window partitioned by the
activity key, which puts every activity in one task. That is right for
ordinary tracks and costs one shuffle, but a single activity, or a block of
identical copies of one row, could hold a large share of all points. So the
points are split first:

* A per-key point count on a small sample (see hot_keys) finds the hot
  keys: those with more than ``hot_points`` points. There are at most about
  2 x total points / hot_points of them, so the list is small; it is collected,
  and when it is empty, as for ordinary data, the plan is the plain
  single-shuffle window with no split at all. Otherwise the list is
  broadcast to both sides of the split.
* Ordinary keys keep the single-shuffle window.
* Points of hot keys are first collapsed to distinct rows with a repeat count
  (combined in every task, so copies never meet in one task). Distinct rows
  are ordered inside chunks of ``chunk_seconds`` of time; the first row of a
  chunk takes as predecessor the last row of the previous non-empty chunk,
  read from a table with one row per chunk. Copies of a row follow it
  directly, at zero distance; where rows must be restored, copies are
  re-expanded in pieces of at most ``copies_per_piece`` rows spread over
  tasks.

Both paths give identical results; only the work distribution differs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackflow.functions.geo import haversine_km

PREV_COLUMNS = ["prev_latitude_deg", "prev_longitude_deg", "prev_timestamp"]


@dataclass(frozen=True)
class SkewLimits:
    """Thresholds for splitting hot activities; hot_points None turns splitting off."""

    hot_points: int | None = 5_000_000
    chunk_seconds: int = 3600
    copies_per_piece: int = 1_000_000


DEFAULT_LIMITS = SkewLimits()


# The columns that describe movement; jobs whose output has no altitude keep
# only these, so altitude is neither read nor shuffled.
MOTION_COLUMNS = ["user_id", "activity_id", "latitude_deg", "longitude_deg", "activity_timestamp"]


def motion(staged: DataFrame) -> DataFrame:
    """Staged points without altitude."""
    return staged.select(*MOTION_COLUMNS)


def point_ordering(compat: bool = False, columns: list[str] | tuple[str, ...] = ()) -> tuple[list[str], list[str]]:
    """Partition key and order of points.

    Points of an activity (user_id, activity_id) are ordered by time, then
    latitude, then longitude. When the rows carry altitude, it breaks the
    remaining ties, so rows differing only in altitude always come out in the
    same order; without it, tied rows are identical. ``compat`` orders all
    points sharing an activity_id together, by time, then user_id, as the
    published model does.
    """
    tail = ["altitude"] if "altitude" in columns else []
    if compat:
        return ["activity_id"], ["activity_timestamp", "user_id", "latitude_deg", "longitude_deg", *tail]
    return ["user_id", "activity_id"], ["activity_timestamp", "latitude_deg", "longitude_deg", *tail]


# Expected sampled points of a key exactly at the hot threshold. A key is
# flagged at half of that; a hot key escapes with probability below 1e-14, and
# a key flagged without being hot only takes the chunked path, which gives the
# same result.
HOT_SAMPLE_POINTS = 200
HOT_SAMPLE_SEED = 17


def hot_keys(points: DataFrame, keys: list[str], hot_points: int) -> DataFrame:
    """Keys holding more than hot_points points; at most 2 x count / hot_points rows.

    Keys are counted on a Bernoulli sample sized so a hot key contributes about
    HOT_SAMPLE_POINTS rows, so the count shuffle stays tiny however many
    activities there are; when that sample would be everything, keys are
    counted exactly.
    """
    fraction = HOT_SAMPLE_POINTS / hot_points
    if fraction >= 1.0:
        sample, threshold = points, float(hot_points)
    else:
        sample, threshold = points.sample(fraction, HOT_SAMPLE_SEED), HOT_SAMPLE_POINTS / 2.0
    return (
        sample.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_points"))
        .where(F.col("_points") > threshold)
        .select(*keys)
    )


BROADCAST_KEYS = 100_000  # a longer list of hot keys is joined by a shuffle

# Hot keys found per (session, plan, key, threshold). Both paths give the same
# result, so an entry that no longer matches changed data can only change how
# the work is spread, never the answer.
_FOUND: dict[tuple, list] = {}
_FOUND_LIMIT = 256


def _hot_list(points: DataFrame, keys: list[str], hot_points: int) -> list:
    memo = (id(points.sparkSession), points.semanticHash(), tuple(keys), hot_points)
    if memo not in _FOUND:
        if len(_FOUND) >= _FOUND_LIMIT:
            _FOUND.clear()
        _FOUND[memo] = hot_keys(points, keys, hot_points).collect()
    return _FOUND[memo]


def split_hot(
    points: DataFrame, keys: list[str], hot_points: int | None
) -> tuple[DataFrame, DataFrame | None]:
    """(ordinary points, points of hot keys or None when no key is hot).

    A NULL key is never hot.
    """
    if hot_points is None:
        return points, None
    found = _hot_list(points, keys, hot_points)
    if not found:
        return points, None
    schema = points.select(*keys).schema
    hot = points.sparkSession.createDataFrame(found, schema)
    if len(found) <= BROADCAST_KEYS:
        hot = F.broadcast(hot)
    cols = points.columns
    ordinary = points.join(hot, keys, "left_anti").select(*cols)
    heavy = points.join(hot, keys, "left_semi").select(*cols)
    return ordinary, heavy


def lag_previous(points: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Ordinary path: the previous point's coordinates and time by window."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return points.select(
        "*",
        F.lag("latitude_deg").over(w).alias("prev_latitude_deg"),
        F.lag("longitude_deg").over(w).alias("prev_longitude_deg"),
        F.lag("activity_timestamp").over(w).alias("prev_timestamp"),
    )


def hot_positions(points: DataFrame, keys: list[str], order: list[str], chunk_seconds: int) -> DataFrame:
    """Distinct rows of hot keys with their repeat count ``_n`` and predecessor."""
    cols = points.columns
    full_order = order + [c for c in cols if c not in keys and c not in order]
    distinct = points.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    chunk = F.floor(F.unix_seconds("activity_timestamp") / F.lit(chunk_seconds)).alias("_chunk")
    distinct = distinct.select("*", chunk)
    within = Window.partitionBy(*keys, "_chunk").orderBy(*full_order)
    lagged = distinct.select(
        "*",
        F.lag("latitude_deg").over(within).alias("_lat"),
        F.lag("longitude_deg").over(within).alias("_lon"),
        F.lag("activity_timestamp").over(within).alias("_ts"),
    )
    across = Window.partitionBy(*keys).orderBy("_chunk")
    chunks = (
        distinct.groupBy(*keys, "_chunk")
        .agg(F.max(F.struct(*full_order)).alias("_last"))
        .select(*keys, "_chunk", F.lag("_last").over(across).alias("_before"))
    )
    joined = lagged.join(chunks, [*keys, "_chunk"])
    opens_chunk = F.col("_ts").isNull()
    return joined.select(
        *cols,
        "_n",
        F.when(opens_chunk, F.col("_before.latitude_deg")).otherwise(F.col("_lat")).alias("prev_latitude_deg"),
        F.when(opens_chunk, F.col("_before.longitude_deg")).otherwise(F.col("_lon")).alias("prev_longitude_deg"),
        F.when(opens_chunk, F.col("_before.activity_timestamp")).otherwise(F.col("_ts")).alias("prev_timestamp"),
    )


def expand_copies(positions: DataFrame, copies_per_piece: int, keys: list[str]) -> DataFrame:
    """Restore every repeated row; copies after the first follow it at zero distance.

    A row repeated n times becomes ceil(n / copies_per_piece) pieces, spread
    over tasks by (row, piece), and each piece expands to its copies there.
    """
    cols = [c for c in positions.columns if c not in ("_n", *PREV_COLUMNS)]
    last_piece = F.floor((F.col("_n") - 1) / F.lit(copies_per_piece)).cast("long")
    pieces = positions.select("*", F.explode(F.sequence(F.lit(0).cast("long"), last_piece)).alias("_piece"))
    pieces = pieces.repartition(*keys, "activity_timestamp", "latitude_deg", "longitude_deg", "_piece")
    size = F.least(F.lit(copies_per_piece).cast("long"), F.col("_n") - F.col("_piece") * copies_per_piece)
    rows = pieces.select("*", F.explode(F.sequence(F.lit(1).cast("long"), size)).alias("_k"))
    first = (F.col("_piece") == 0) & (F.col("_k") == 1)
    return rows.select(
        *cols,
        F.when(first, F.col("prev_latitude_deg")).otherwise(F.col("latitude_deg")).alias("prev_latitude_deg"),
        F.when(first, F.col("prev_longitude_deg")).otherwise(F.col("longitude_deg")).alias("prev_longitude_deg"),
        F.when(first, F.col("prev_timestamp")).otherwise(F.col("activity_timestamp")).alias("prev_timestamp"),
    )


def distance_column() -> Column:
    """Haversine km from the previous point's coordinates to the point's own."""
    return haversine_km(
        F.col("prev_latitude_deg"), F.col("prev_longitude_deg"), F.col("latitude_deg"), F.col("longitude_deg")
    )


def with_distance(df: DataFrame) -> DataFrame:
    """Add distance_from_prev_point_km to rows carrying previous coordinates."""
    return df.withColumn("distance_from_prev_point_km", distance_column())


def previous_points(points: DataFrame, compat: bool = False, limits: SkewLimits = DEFAULT_LIMITS) -> DataFrame:
    """Every point with its predecessor's coordinates and time and the distance to it."""
    keys, order = point_ordering(compat, points.columns)
    ordinary, heavy = split_hot(points, keys, limits.hot_points)
    out = lag_previous(ordinary, keys, order)
    if heavy is not None:
        positions = hot_positions(heavy, keys, order, limits.chunk_seconds)
        out = out.unionByName(expand_copies(positions, limits.copies_per_piece, keys))
    return with_distance(out)


def rollup_positions(positions: DataFrame) -> DataFrame:
    """Per-activity measures from distinct rows with repeat counts and predecessors.

    Copies of a row add zero distance, so a row repeated at least twice makes
    the activity's distance non-NULL even when it has no other point.
    """
    d = distance_column()
    contribution = F.when(F.col("_n") > 1, F.coalesce(d, F.lit(0.0))).otherwise(d)
    pos = F.struct("activity_timestamp", "latitude_deg", "longitude_deg")
    return (
        positions.groupBy("user_id", "activity_id")
        .agg(
            F.min("activity_timestamp").alias("activity_started_timestamp"),
            F.max("activity_timestamp").alias("activity_ended_timestamp"),
            F.sum("_n").alias("total_gps_points"),
            F.sum(contribution).alias("total_distance_km"),
            F.min(pos).alias("_first"),
            F.max(pos).alias("_last"),
        )
        .select(
            "user_id",
            "activity_id",
            "activity_started_timestamp",
            "activity_ended_timestamp",
            "total_gps_points",
            "total_distance_km",
            F.col("_first.latitude_deg").alias("latitude_start"),
            F.col("_first.longitude_deg").alias("longitude_start"),
            F.col("_last.latitude_deg").alias("latitude_end"),
            F.col("_last.longitude_deg").alias("longitude_end"),
        )
    )
