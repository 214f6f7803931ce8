"""Monthly retention cohorts.

A user's cohort is the month of their first activity. Retention counts, per
cohort and calendar-month offset, the users who started an activity in that
month; a user who lapses and returns counts again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackflow.functions.time import month_index, month_start


def _cohorts(user_table: DataFrame) -> DataFrame:
    return user_table.select("user_id", month_start(F.col("first_activity_date")).alias("cohort_month"))


def cohort_activity(user_table: DataFrame, acts: DataFrame) -> DataFrame:
    """Each activity with its user's cohort month and its own start month.

    An activity crossing a month end counts in its start month only. The user
    table is one row per user; adaptive execution broadcasts it when its
    measured size is small and falls back to a sort-merge join otherwise.
    """
    return acts.select(
        "user_id",
        "activity_id",
        month_start(F.col("activity_started_date")).alias("activity_month"),
    ).join(_cohorts(user_table), "user_id", "left").select(
        "user_id", "activity_id", "cohort_month", "activity_month"
    )


def retention(acts: DataFrame, user_table: DataFrame | None = None) -> DataFrame:
    """Distinct active users per (cohort_month, month_number); empty cells have no row.

    Activities are first reduced to distinct (user_id, activity_month) pairs,
    partially aggregated in every task before the shuffle. A user's cohort is
    the earliest of their months (the month of their first activity), taken by
    a window over that user's months, which hold at most one row per month;
    with a stored user table the cohort is joined from it instead. The final
    count sees at most users x months rows.
    """
    active = acts.select(
        "user_id", month_start(F.col("activity_started_date")).alias("activity_month")
    ).distinct()
    if user_table is None:
        first = F.min("activity_month").over(Window.partitionBy("user_id"))
        linked = active.select("*", first.alias("cohort_month"))
    else:
        linked = active.join(_cohorts(user_table), "user_id")
    offset = (month_index(F.col("activity_month")) - month_index(F.col("cohort_month"))).alias(
        "month_number"
    )
    return (
        linked.groupBy("cohort_month", offset)
        .agg(F.count(F.lit(1)).cast("bigint").alias("active_users"))
        .select("cohort_month", F.col("month_number").cast("bigint"), "active_users")
    )


def month_offsets(ret: DataFrame) -> list[int]:
    """The distinct month offsets present, in numeric order.

    At most one value per month of history reaches the driver: the column list
    of the pivot.
    """
    return sorted(r[0] for r in ret.select("month_number").distinct().collect())


def retention_matrix(ret: DataFrame, offsets: list[int] | None = None) -> DataFrame:
    """One row per cohort, one bigint column per month offset, 0 in empty cells.

    Columns are named by the offset's digits and placed in numeric order; an
    offset seen in no cohort gets no column. Passing ``offsets`` skips the
    discovery pass.
    """
    if offsets is None:
        offsets = month_offsets(ret)
    offsets = sorted(set(offsets) | {0})
    pivoted = ret.groupBy("cohort_month").pivot("month_number", offsets).agg(F.max("active_users"))
    cells = [F.coalesce(F.col(str(o)), F.lit(0)).cast("bigint").alias(str(o)) for o in offsets]
    return pivoted.select("cohort_month", *cells)


def retention_rates(ret: DataFrame) -> DataFrame:
    """Share of each cohort active at each offset; 1 at offset 0.

    The cohort size is the offset-0 count, spread over the cohort's rows by a
    window over the cohort (one row per month offset).
    """
    size = F.max(F.when(F.col("month_number") == 0, F.col("active_users"))).over(
        Window.partitionBy("cohort_month")
    )
    return ret.select("*", size.alias("cohort_size")).select(
        "cohort_month",
        "month_number",
        "active_users",
        "cohort_size",
        (F.col("active_users") / F.col("cohort_size")).alias("rate"),
    )


def cohort_summary(ret: DataFrame) -> DataFrame:
    """New users per cohort and how many were active the following month."""
    summary = ret.groupBy("cohort_month").agg(
        F.sum(F.when(F.col("month_number") == 0, F.col("active_users"))).alias("new_users"),
        F.coalesce(
            F.sum(F.when(F.col("month_number") == 1, F.col("active_users"))), F.lit(0)
        ).alias("next_month_active"),
    )
    return summary.select(
        "cohort_month",
        F.col("new_users").cast("bigint"),
        F.col("next_month_active").cast("bigint"),
        F.try_divide(F.col("next_month_active").cast("double"), F.col("new_users").cast("double")).alias(
            "next_month_share"
        ),
    )
