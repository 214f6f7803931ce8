"""Cutting activities into runs of consecutive points: trips and stays.

A run starts at an activity's first point and wherever a break rule holds
between a point and the previous one. Trips break at gaps of more than
``gap_minutes`` (a paused logger keeps writing into the same track file);
stays are runs inside one grid cell that last long enough. Run numbers are
running counts of breaks in point order: a window running sum for ordinary
activities, chunked prefix sums over distinct rows for activities with a very
large number of points.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackflow.functions.geo import grid_cell
from trackflow.functions.time import elapsed_seconds
from trackflow.operators.ordering import (
    DEFAULT_LIMITS,
    SkewLimits,
    hot_positions,
    lag_previous,
    motion,
    point_ordering,
    split_hot,
    with_distance,
)

DEFAULT_GAP_MINUTES = 20.0
DEFAULT_STAY_MINUTES = 20.0
STAY_CELLS_PER_DEGREE = 500

Rule = Callable[[], Column]


def gap_rule(gap_minutes: float) -> Rule:
    """Break where more than gap_minutes passed since the previous point."""

    def rule() -> Column:
        secs = elapsed_seconds(F.col("prev_timestamp"), F.col("activity_timestamp"))
        return secs > gap_minutes * 60.0

    return rule


def cell_rule(cells_per_degree: int) -> Rule:
    """Break where the point lies in another grid cell than the previous one."""

    def rule() -> Column:
        lat, lon = F.col("latitude_deg"), F.col("longitude_deg")
        plat, plon = F.col("prev_latitude_deg"), F.col("prev_longitude_deg")
        return (grid_cell(lat, cells_per_degree) != grid_cell(plat, cells_per_degree)) | (
            grid_cell(lon, cells_per_degree) != grid_cell(plon, cells_per_degree)
        )

    return rule


def _inside(brk: Column) -> Column:
    """Distance from the previous point when it lies in the same run."""
    return F.when(brk == 0, F.col("distance_from_prev_point_km"))


def _ordinary_runs(points: DataFrame, keys: list[str], order: list[str], rule: Rule) -> DataFrame:
    seg = with_distance(lag_previous(points, keys, order))
    brk = F.coalesce(rule(), F.lit(False)).cast("int")
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return seg.select(
        *keys,
        "activity_timestamp",
        "latitude_deg",
        "longitude_deg",
        F.lit(1).cast("long").alias("n"),
        _inside(brk).alias("d"),
        (F.sum(brk).over(w) + 1).alias("run_no"),
    )


def _hot_runs(points: DataFrame, keys: list[str], order: list[str], rule: Rule, chunk_seconds: int) -> DataFrame:
    pos = with_distance(hot_positions(points, keys, order, chunk_seconds))
    brk = F.coalesce(rule(), F.lit(False)).cast("int")
    # Copies of a row follow it at zero distance inside the same run.
    d = _inside(brk)
    d = F.when(F.col("_n") > 1, F.coalesce(d, F.lit(0.0))).otherwise(d)
    chunk = F.floor(F.unix_seconds("activity_timestamp") / F.lit(chunk_seconds))
    pos = pos.select(*keys, *order, F.col("_n").alias("n"), d.alias("d"), brk.alias("g"), chunk.alias("_chunk"))
    within = Window.partitionBy(*keys, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        pos.groupBy(*keys, "_chunk")
        .agg(F.sum("g").alias("_g"))
        .select(*keys, "_chunk", F.coalesce(F.sum("_g").over(earlier), F.lit(0)).alias("_before"))
    )
    return (
        pos.select("*", F.sum("g").over(within).alias("_within"))
        .join(offsets, [*keys, "_chunk"])
        .select(
            *keys,
            "activity_timestamp",
            "latitude_deg",
            "longitude_deg",
            "n",
            "d",
            (F.col("_within") + F.col("_before") + 1).alias("run_no"),
        )
    )


def numbered_runs(staged: DataFrame, rule: Rule, limits: SkewLimits = DEFAULT_LIMITS) -> DataFrame:
    """Points (distinct rows with repeat count n) with their run number and in-run distance d."""
    staged = motion(staged)
    keys, order = point_ordering(False, staged.columns)
    ordinary, heavy = split_hot(staged, keys, limits.hot_points)
    rows = _ordinary_runs(ordinary, keys, order, rule)
    if heavy is not None:
        rows = rows.unionByName(_hot_runs(heavy, keys, order, rule, limits.chunk_seconds))
    return rows


def trip_splits(
    staged: DataFrame, gap_minutes: float = DEFAULT_GAP_MINUTES, limits: SkewLimits = DEFAULT_LIMITS
) -> DataFrame:
    """One row per trip: its number within the activity, span, points, km and minutes."""
    keys, _ = point_ordering()
    rows = numbered_runs(staged, gap_rule(gap_minutes), limits).withColumnRenamed("run_no", "trip_no")
    start, end = F.col("trip_started_timestamp"), F.col("trip_ended_timestamp")
    return (
        rows.groupBy(*keys, "trip_no")
        .agg(
            F.min("activity_timestamp").alias("trip_started_timestamp"),
            F.max("activity_timestamp").alias("trip_ended_timestamp"),
            F.sum("n").alias("points"),
            F.sum("d").alias("distance_km"),
        )
        .select(
            *keys,
            F.col("trip_no").cast("int"),
            start,
            end,
            F.col("points").cast("bigint"),
            "distance_km",
            F.floor(elapsed_seconds(start, end) / 60.0).cast("bigint").alias("duration_minutes"),
        )
    )


def stays(
    staged: DataFrame,
    min_minutes: float = DEFAULT_STAY_MINUTES,
    cells_per_degree: int = STAY_CELLS_PER_DEGREE,
    limits: SkewLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Places where an activity stays: runs inside one grid cell lasting min_minutes or more.

    Cells are 1 / cells_per_degree degrees (0.002 by default, about 200 m of
    latitude). One row per stay: its run number within the activity, the cell,
    arrival and departure, whole minutes, points and the mean position.
    """
    keys, _ = point_ordering()
    rows = numbered_runs(staged, cell_rule(cells_per_degree), limits)
    arrived, left = F.col("arrived_at"), F.col("left_at")
    n = F.col("n").cast("double")
    runs = rows.groupBy(*keys, "run_no").agg(
        F.min("activity_timestamp").alias("arrived_at"),
        F.max("activity_timestamp").alias("left_at"),
        F.sum("n").alias("points"),
        (F.sum(F.col("latitude_deg") * n) / F.sum(n)).alias("latitude"),
        (F.sum(F.col("longitude_deg") * n) / F.sum(n)).alias("longitude"),
        F.min(grid_cell(F.col("latitude_deg"), cells_per_degree)).alias("cell_lat"),
        F.min(grid_cell(F.col("longitude_deg"), cells_per_degree)).alias("cell_lon"),
    )
    minutes = F.floor(elapsed_seconds(arrived, left) / 60.0).cast("bigint")
    return runs.where(elapsed_seconds(arrived, left) >= min_minutes * 60.0).select(
        *keys,
        F.col("run_no").cast("int").alias("stay_no"),
        "cell_lat",
        "cell_lon",
        arrived,
        left,
        minutes.alias("minutes"),
        F.col("points").cast("bigint"),
        "latitude",
        "longitude",
    )
