"""Engagement and location reports over the activity and user tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackflow.functions.geo import grid_cell
from trackflow.functions.time import month_start

SPEED_BANDS_KPH = {"walk_max": 7.0, "cycle_max": 20.0, "drive_max": 150.0}


def engagement_summary(acts: DataFrame) -> DataFrame:
    """One row: distinct users, activities, mean km and mean minutes."""
    return acts.agg(
        F.count_distinct("user_id").cast("bigint").alias("users"),
        F.count(F.lit(1)).cast("bigint").alias("activities"),
        F.avg("total_distance_km").alias("avg_distance_km"),
        F.avg(F.col("duration_minutes").cast("double")).alias("avg_duration_minutes"),
    )


def top_users(user_table: DataFrame, k: int = 10) -> DataFrame:
    """The k users with the longest lifetime distance and their rank by activity count.

    The activity rank comes from a running sum over the distinct activity
    counts (one row per count value), not from a window over all users.
    """
    top = user_table.orderBy(
        F.col("lifetime_distance_km").desc_nulls_last(), F.col("user_id").asc()
    ).limit(k)
    by_count = user_table.groupBy("total_activity_count").agg(F.count(F.lit(1)).alias("n"))
    higher = F.coalesce(
        F.sum("n").over(
            Window.orderBy(F.col("total_activity_count").desc()).rowsBetween(
                Window.unboundedPreceding, -1
            )
        ),
        F.lit(0),
    )
    ranks = by_count.select("total_activity_count", (higher + 1).cast("bigint").alias("activity_rank"))
    order = Window.orderBy(F.col("lifetime_distance_km").desc_nulls_last(), F.col("user_id").asc())
    return top.join(ranks, "total_activity_count").select(
        F.row_number().over(order).cast("int").alias("distance_rank"),
        "user_id",
        "lifetime_distance_km",
        "total_activity_count",
        "activity_rank",
    )


def activity_density(acts: DataFrame, cells_per_degree: int = 10) -> DataFrame:
    """Activities and distinct users per grid cell of activity start points."""
    return (
        acts.select(
            grid_cell(F.col("latitude_start"), cells_per_degree).alias("cell_lat"),
            grid_cell(F.col("longitude_start"), cells_per_degree).alias("cell_lon"),
            "user_id",
        )
        .groupBy("cell_lat", "cell_lon")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("activities"),
            F.count_distinct("user_id").cast("bigint").alias("users"),
        )
    )


def monthly_active_users(acts: DataFrame, user_table: DataFrame) -> DataFrame:
    """Per calendar month of activity start: active and new users, activities, km."""
    per_month = acts.groupBy(month_start(F.col("activity_started_date")).alias("month")).agg(
        F.count_distinct("user_id").cast("bigint").alias("active_users"),
        F.count(F.lit(1)).cast("bigint").alias("activities"),
        F.sum("total_distance_km").alias("distance_km"),
    )
    new = user_table.groupBy(month_start(F.col("first_activity_date")).alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("new_users")
    )
    return per_month.join(new, "month", "left").select(
        "month",
        "active_users",
        F.coalesce("new_users", F.lit(0)).cast("bigint").alias("new_users"),
        "activities",
        "distance_km",
    )


def growth_accounting(acts: DataFrame) -> DataFrame:
    """Per calendar month: active, new, retained, returning and lost users.

    Retained users were active in the month before too; returning ones were not,
    but earlier. Lost users were active in the month before only. Every month from
    the first to the last with an active user has a row.
    """
    months = acts.select("user_id", month_start(F.col("activity_started_date")).alias("month")).distinct()
    by_user = Window.partitionBy("user_id").orderBy("month")  # a row for each month at most
    months = months.withColumns({"before": F.lag("month").over(by_user), "after": F.lead("month").over(by_user)})
    following = F.add_months("month", 1)
    kind = (
        F.when(F.col("before").isNull(), "new")
        .when(F.col("before") == F.add_months("month", -1), "retained")
        .otherwise("returning")
    )
    here = months.select("month", kind.alias("kind"))
    gone = months.where(F.col("after").isNull() | (F.col("after") != following))
    events = here.union(gone.select(following, F.lit("lost")))
    counts = events.groupBy("month").agg(
        *(F.count_if(F.col("kind") == k).alias(f"{k}_users") for k in ("new", "retained", "returning", "lost"))
    )
    calendar = months.agg(F.min("month").alias("lo"), F.max("month").alias("hi")).where("lo is not null")
    calendar = calendar.select(F.explode(F.expr("sequence(lo, hi, interval 1 month)")).alias("month"))
    active = F.col("new_users") + F.col("retained_users") + F.col("returning_users")
    return (
        calendar.join(counts, "month", "left")
        .fillna(0)
        .select("month", active.alias("active_users"), "new_users", "retained_users", "returning_users", "lost_users")
    )


def user_monthly_activity(acts: DataFrame) -> DataFrame:
    """Per user and month of activity start: activities, km and minutes."""
    return acts.groupBy("user_id", month_start(F.col("activity_started_date")).alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("activities"),
        F.sum("total_distance_km").alias("distance_km"),
        F.sum("duration_minutes").cast("bigint").alias("minutes"),
    )


def user_home_cells(acts: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """The cell where most of each user's activities start (ties: smaller lat, then lon).

    Starts are counted per (user, cell) first, so a user with a huge number of
    activities is spread over many tasks before the per-user pick.
    """
    per_cell = acts.groupBy(
        "user_id",
        grid_cell(F.col("latitude_start"), cells_per_degree).alias("cell_lat"),
        grid_cell(F.col("longitude_start"), cells_per_degree).alias("cell_lon"),
    ).agg(F.count(F.lit(1)).alias("n"))
    best = F.max(F.struct(F.col("n"), -F.col("cell_lat"), -F.col("cell_lon"))).alias("best")
    return per_cell.groupBy("user_id").agg(best, F.sum("n").alias("total")).select(
        "user_id",
        (-F.col("best.col2")).cast("bigint").alias("cell_lat"),
        (-F.col("best.col3")).cast("bigint").alias("cell_lon"),
        F.col("best.n").cast("bigint").alias("activities_in_cell"),
        F.col("total").cast("bigint").alias("total_activities"),
    )


def popular_routes(acts: DataFrame, k: int = 20, cells_per_degree: int = 100) -> DataFrame:
    """The k most frequent (start cell, end cell) pairs of multi-point activities."""
    routes = (
        acts.where(F.col("total_gps_points") > 1)
        .select(
            grid_cell(F.col("latitude_start"), cells_per_degree).alias("start_lat"),
            grid_cell(F.col("longitude_start"), cells_per_degree).alias("start_lon"),
            grid_cell(F.col("latitude_end"), cells_per_degree).alias("end_lat"),
            grid_cell(F.col("longitude_end"), cells_per_degree).alias("end_lon"),
            "user_id",
        )
        .groupBy("start_lat", "start_lon", "end_lat", "end_lon")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("activities"),
            F.count_distinct("user_id").cast("bigint").alias("users"),
        )
    )
    order = [F.col("activities").desc(), "start_lat", "start_lon", "end_lat", "end_lon"]
    top = routes.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("route_rank"),
        "start_lat",
        "start_lon",
        "end_lat",
        "end_lon",
        "activities",
        "users",
    )


def travel_mode_by_speed(
    acts: DataFrame, walk_max: float = 7.0, cycle_max: float = 20.0, drive_max: float = 150.0
) -> DataFrame:
    """Travel type from average speed; a bound belongs to the faster class."""
    speed = F.col("avg_speed_kph")
    travel = (
        F.when(speed.isNull(), F.lit("unknown"))
        .when(speed < walk_max, F.lit("walking"))
        .when(speed < cycle_max, F.lit("cycling"))
        .when(speed < drive_max, F.lit("driving"))
        .otherwise(F.lit("flying"))
    )
    return acts.select("user_id", "activity_id", "avg_speed_kph", travel.alias("travel_type"))
