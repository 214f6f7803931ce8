"""Travel-mode labels: cleaning, and matching label spans to activities and points.

Label spans and activities are intervals per user. Matching them is an
interval join; instead of pairing every span of a user with every activity of
that user, both sides are cut into the UTC days they cover and joined on
(user_id, day), so only intervals that share a day meet. A pair sharing
several days is kept once, on the first day they share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackflow.config import shared_dir
from trackflow.functions.text import strip_text
from trackflow.operators.approx import exact_median
from trackflow.schemas import TRAVEL_MODES


def clean_mode_labels(labels: DataFrame) -> DataFrame:
    """Distinct spans with a known, normalised mode and end not before start."""
    mode = F.lower(strip_text(F.col("mode")))
    return (
        labels.select("user_id", "started_at", "ended_at", mode.alias("mode"))
        .where(F.col("mode").isin(TRAVEL_MODES) & (F.col("ended_at") >= F.col("started_at")))
        .distinct()
    )


def _days(start: Column, end: Column) -> Column:
    return F.explode(F.sequence(F.to_date(start), F.to_date(end)))


def overlapping_spans(acts: DataFrame, spans: DataFrame) -> DataFrame:
    """(user_id, activity_id, mode) for every span overlapping an activity, bounds inclusive."""
    a = acts.select(
        "user_id",
        "activity_id",
        F.col("activity_started_timestamp").alias("a_start"),
        F.col("activity_ended_timestamp").alias("a_end"),
        _days(F.col("activity_started_timestamp"), F.col("activity_ended_timestamp")).alias("day"),
    )
    s = spans.select(
        F.col("user_id").alias("s_user"),
        "started_at",
        "ended_at",
        "mode",
        _days(F.col("started_at"), F.col("ended_at")).alias("s_day"),
    )
    pairs = a.join(s, (F.col("user_id") == F.col("s_user")) & (F.col("day") == F.col("s_day")))
    first_shared = F.greatest(F.to_date("a_start"), F.to_date("started_at"))
    return pairs.where(
        (F.col("started_at") <= F.col("a_end"))
        & (F.col("ended_at") >= F.col("a_start"))
        & (F.col("day") == first_shared)
    ).select("user_id", "activity_id", "mode")


def label_activities(acts: DataFrame, spans: DataFrame) -> DataFrame:
    """Activities whose overlapping spans all name one mode, with that mode."""
    return (
        overlapping_spans(acts, spans)
        .groupBy("user_id", "activity_id")
        .agg(F.count_distinct("mode").alias("modes"), F.min("mode").alias("mode"))
        .where(F.col("modes") == 1)
        .select("user_id", "activity_id", "mode")
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Union the spans of each (user, mode) into disjoint intervals.

    Spans are sorted by start within (user, mode); a span starting after every
    earlier span has ended opens a new interval. Label sets are per user and
    small, so the sort is cheap.
    """
    w = Window.partitionBy("user_id", "mode").orderBy("started_at", "ended_at")
    reach = F.max("ended_at").over(w.rowsBetween(Window.unboundedPreceding, -1))
    opened = spans.select("*", F.when(reach.isNull() | (F.col("started_at") > reach), 1).otherwise(0).alias("new"))
    grouped = opened.select("*", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("g"))
    return grouped.groupBy("user_id", "mode", "g").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at")
    ).drop("g")


def segments_by_mode(segs: DataFrame, spans: DataFrame) -> DataFrame:
    """Each segment once per mode whose spans cover its time, with that mode.

    Spans are merged per (user, mode) first, so a segment under several spans
    of one mode matches a single interval and is not counted twice.
    """
    merged = merge_spans(spans).select(
        F.col("user_id").alias("s_user"),
        "mode",
        "started_at",
        "ended_at",
        _days(F.col("started_at"), F.col("ended_at")).alias("s_day"),
    )
    pts = segs.select("*", F.to_date("activity_timestamp").alias("day"))
    return pts.join(
        merged, (F.col("user_id") == F.col("s_user")) & (F.col("day") == F.col("s_day"))
    ).where(F.col("activity_timestamp").between(F.col("started_at"), F.col("ended_at"))).drop(
        "s_user", "s_day", "day", "started_at", "ended_at"
    )


def label_segments(segs: DataFrame, spans: DataFrame) -> DataFrame:
    """Every segment with the mode of the spans that cover its time, bounds inclusive.

    label_status is 'none', 'single' or 'conflicting'; mode is set for 'single'.
    The merged spans of a user's day come as one list, at most a few intervals a
    mode, so a segment meets one row and is never multiplied.
    """
    daily = (
        merge_spans(spans)
        .select("user_id", "mode", "started_at", "ended_at", _days(F.col("started_at"), F.col("ended_at")).alias("day"))
        .groupBy("user_id", "day")
        .agg(F.collect_list(F.struct("started_at", "ended_at", "mode")).alias("spans"))
    )
    covering = F.filter("spans", lambda s: F.col("activity_timestamp").between(s["started_at"], s["ended_at"]))
    found = F.array_distinct(F.transform(covering, lambda s: s["mode"]))
    n = F.coalesce(F.size("modes"), F.lit(0))
    return (
        segs.withColumn("day", F.to_date("activity_timestamp"))
        .join(daily, ["user_id", "day"], "left")
        .withColumn("modes", F.coalesce(found, F.expr("cast(array() as array<string>)")))
        .select(
            "user_id",
            "activity_id",
            *(c for c in segs.columns if c not in ("user_id", "activity_id")),
            F.when(n == 0, "none").when(n == 1, "single").otherwise("conflicting").alias("label_status"),
            F.when(n == 1, F.get("modes", F.lit(0))).alias("mode"),
        )
    )


def labelled_mode_distance(segs: DataFrame, spans: DataFrame) -> DataFrame:
    """Segments, km and distinct users per labelled mode."""
    return (
        segments_by_mode(segs, spans)
        .groupBy("mode")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("segments"),
            F.sum("distance_from_prev_point_km").alias("distance_km"),
            F.count_distinct("user_id").cast("bigint").alias("users"),
        )
    )


def mode_speed_profile(acts: DataFrame, spans: DataFrame) -> DataFrame:
    """Count, mean, median and max average speed of labelled activities per mode.

    The median is exact but computed from a sketch-bracketed slice of each
    mode's speeds, so a mode with very many activities is never gathered whole.
    """
    labelled = label_activities(acts, spans).join(
        acts.select("user_id", "activity_id", "avg_speed_kph"), ["user_id", "activity_id"]
    ).where(F.col("avg_speed_kph").isNotNull())
    # The labelled set feeds the statistics and both median passes; it is
    # written once to the shared checkpoint folder instead of recomputed.
    shared_dir(labelled.sparkSession)
    labelled = labelled.checkpoint()
    stats = labelled.groupBy("mode").agg(
        F.count(F.lit(1)).cast("bigint").alias("activities"),
        F.avg("avg_speed_kph").alias("mean_kph"),
        F.max("avg_speed_kph").alias("max_kph"),
    )
    medians = exact_median(labelled, "mode", "avg_speed_kph").withColumnRenamed("median", "median_kph")
    return stats.join(medians, "mode").select("mode", "activities", "mean_kph", "median_kph", "max_kph")


def suspicious_activities(acts: DataFrame, spans: DataFrame, max_run_kph: float = 20.0) -> DataFrame:
    """Activities overlapped by a 'run' span whose average speed exceeds max_run_kph."""
    runs = (
        overlapping_spans(acts, spans.where(F.col("mode") == "run"))
        .select("user_id", "activity_id")
        .distinct()
    )
    return (
        acts.where(F.col("avg_speed_kph") > max_run_kph)
        .join(runs, ["user_id", "activity_id"], "left_semi")
        .select("user_id", "activity_id", "avg_speed_kph", "total_distance_km", "duration_minutes")
    )
