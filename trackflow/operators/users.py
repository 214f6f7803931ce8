"""The user dimension, rolled up from activities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackflow.schemas import USER_COLUMNS


def users(acts: DataFrame) -> DataFrame:
    """Lifetime span, activity count and distance of each user.

    The span runs from the earliest activity start to the latest activity end.
    Mean and total distance skip NULL distances, so the mean can differ from
    total / count, and both are NULL when every distance is NULL. Activities are
    unique per (user_id, activity_id), so counting non-NULL activity ids per
    user counts distinct ids without a second aggregation pass. A user with a
    very large share of activities costs nothing extra: each task aggregates its
    own rows before the shuffle.
    """
    return (
        acts.groupBy("user_id")
        .agg(
            F.min("activity_started_timestamp").alias("first_activity_timestamp"),
            F.max("activity_ended_timestamp").alias("last_activity_timestamp"),
            F.min("activity_started_date").alias("first_activity_date"),
            F.max("activity_ended_date").alias("last_activity_date"),
            F.count("activity_id").cast("bigint").alias("total_activity_count"),
            F.avg("total_distance_km").alias("avg_distance_per_activity_km"),
            F.sum("total_distance_km").alias("lifetime_distance_km"),
        )
        .select(*USER_COLUMNS)
    )
