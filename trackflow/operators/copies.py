"""Recordings that count twice: pairs of activities with nearly the same points.

Two activities can only share nine tenths of the smaller one's points if they
share one of its rarest tenth. So only these are looked up among all points, and
a point that very many activities pass through brings no two of them together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackflow.operators.components import stored

POINT = ["activity_timestamp", "latitude_deg", "longitude_deg"]


def copied_activities(staged: DataFrame, min_common: int = 10, min_percent: int = 90) -> DataFrame:
    """Pairs of activities, of one user or two, that share most of their points.

    Points are distinct combinations of time and position. A pair has at least
    min_common points in common, and these are at least min_percent of the points
    of the activity with fewer. Activity 1 has the smaller ids. n copies of a
    recording give all their pairs.
    """
    activity = F.struct("user_id", "activity_id").alias("activity")
    points = stored(staged.select(activity, F.struct(*POINT).alias("point")).distinct(), "points")
    # One pass counts the activities of each point and the points of each activity.
    counts = points.groupingSets([["point"], ["activity"]], "point", "activity").agg(F.count("*").alias("n"))
    counts = stored(counts.where("n > 1 OR point IS NULL"), "counts")
    shared = counts.where("point IS NOT NULL").select("point", F.col("n").alias("seen"))
    sizes = counts.where("point IS NULL").select("activity", F.col("n").alias("size"))
    shared = stored(points.join(shared, "point").join(sizes, "activity"), "shared-points")

    # Points of the activity alone are its rarest, so they use up places first.
    least = F.greatest(F.ceil(F.col("size") * min_percent / 100), F.lit(min_common))
    own = Window.partitionBy("activity")
    rare = (
        shared.withColumn("place", F.row_number().over(own.orderBy("seen", "point")))
        .withColumn("alone", F.col("size") - F.count("*").over(own))
        .where(F.col("alone") + F.col("place") <= F.col("size") - least + 1)
    )
    pairs = stored(
        rare.alias("s")
        .join(shared.alias("l"), F.col("s.point") == F.col("l.point"))
        .where(F.struct("s.size", "s.activity") < F.struct("l.size", "l.activity"))
        .select(F.col("s.activity").alias("small"), F.col("l.activity").alias("large"), F.col("s.size").alias("size"), F.col("l.size").alias("other_size"))
        .distinct(),
        "candidate-pairs",
    )
    found = (
        pairs.join(shared.select(F.col("activity").alias("small"), "point"), "small")
        .join(shared.select(F.col("activity").alias("large"), "point"), ["large", "point"])
        .groupBy("small", "large", "size", "other_size")
        .agg(F.count("*").alias("common_points"))
        .where((F.col("common_points") >= min_common) & (100 * F.col("common_points") >= min_percent * F.col("size")))
    )
    in_order = F.col("small") < F.col("large")
    first, second = (F.when(in_order, F.col(a)).otherwise(F.col(b)) for a, b in (("small", "large"), ("large", "small")))
    return found.select(
        first["user_id"].alias("user_id_1"),
        first["activity_id"].alias("activity_id_1"),
        second["user_id"].alias("user_id_2"),
        second["activity_id"].alias("activity_id_2"),
        F.when(in_order, F.col("size")).otherwise(F.col("other_size")).alias("points_1"),
        F.when(in_order, F.col("other_size")).otherwise(F.col("size")).alias("points_2"),
        "common_points",
    )
