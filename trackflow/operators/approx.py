"""Approximate and sketch-backed aggregates over staged points and segments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackflow.functions.geo import grid_cell
from trackflow.operators.segments import segment_speeds

# Relative standard deviation of the HyperLogLog++ distinct counts: 2% keeps
# 95% of estimates within 5% with a wide margin (2.5 standard deviations) while
# each cell's sketch stays a quarter of the size a 1% target needs.
DISTINCT_RSD = 0.02
# Accuracy of the quantile sketch: rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_users_per_cell(staged: DataFrame, cells_per_degree: int = 10) -> DataFrame:
    """Exact points and estimated distinct users per grid cell.

    HyperLogLog++ registers are merged across tasks, so a cell visited by a
    very large number of users never collects its user ids in one place.
    """
    return (
        staged.select(
            grid_cell(F.col("latitude_deg"), cells_per_degree).alias("cell_lat"),
            grid_cell(F.col("longitude_deg"), cells_per_degree).alias("cell_lon"),
            "user_id",
        )
        .groupBy("cell_lat", "cell_lon")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("points"),
            F.approx_count_distinct("user_id", DISTINCT_RSD).cast("bigint").alias("users_approx"),
        )
    )


def approx_top_start_cells(staged: DataFrame, k: int = 20, cells_per_degree: int = 100) -> DataFrame:
    """The k grid cells holding the most staged points.

    Counting per cell is partially aggregated in every task, so the shuffle
    carries one row per cell and task; the counts it yields are exact, which
    is within any error a frequency sketch would allow, and the top k is a
    distributed take-ordered.
    """
    counts = (
        staged.select(
            grid_cell(F.col("latitude_deg"), cells_per_degree).alias("cell_lat"),
            grid_cell(F.col("longitude_deg"), cells_per_degree).alias("cell_lon"),
        )
        .groupBy("cell_lat", "cell_lon")
        .agg(F.count(F.lit(1)).cast("bigint").alias("points_approx"))
    )
    return counts.orderBy(F.col("points_approx").desc(), "cell_lat", "cell_lon").limit(k)


def approx_user_speed_quantiles(staged: DataFrame) -> DataFrame:
    """Exact segment count and sketched median and 95th-percentile speed per user.

    Quantile sketches are built per task and merged, so a user holding a large
    share of all segments is summarised without gathering their speeds.
    """
    speeds = segment_speeds(staged).where(
        F.col("distance_km").isNotNull() & (F.col("seconds") > 0)
    )
    q = F.percentile_approx("speed_kph", [0.5, 0.95], QUANTILE_ACCURACY)
    return speeds.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("segments"), q.alias("q")
    ).select(
        "user_id",
        "segments",
        F.col("q")[0].alias("p50_kph"),
        F.col("q")[1].alias("p95_kph"),
    )


def exact_median(df: DataFrame, group: str, value: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact median of value per group without gathering a group's values in one task.

    A quantile sketch (rank error at most n / accuracy) brackets the middle
    rank between two values lo and hi; only values inside [lo, hi], about
    10 / accuracy of the group, are gathered, and the count of values below lo
    places them. For an even count the median is the mean of the two middle
    values. NULL values are ignored; a group with no value gets no row.
    """
    margin = 5.0 / accuracy
    vals = df.select(F.col(group).alias("_g"), F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    bounds = vals.groupBy("_g").agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)], accuracy).alias("_b"),
    )
    bounds = bounds.select("_g", "_n", F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi"))
    placed = vals.join(bounds, "_g").groupBy("_g", "_n", "_lo", "_hi").agg(
        F.count_if(F.col("_v") < F.col("_lo")).alias("_below"),
        F.array_sort(F.collect_list(F.when(F.col("_v").between(F.col("_lo"), F.col("_hi")), F.col("_v")))).alias("_mid"),
    )
    # 1-based ranks of the middle value(s), then their places inside _mid.
    low_rank = F.floor((F.col("_n") + 1) / 2).cast("int")
    high_rank = F.floor(F.col("_n") / 2 + 1).cast("int")
    low = F.get(F.col("_mid"), low_rank - F.col("_below") - 1)
    high = F.get(F.col("_mid"), high_rank - F.col("_below") - 1)
    return placed.select(F.col("_g").alias(group), ((low + high) / 2.0).alias("median"))
