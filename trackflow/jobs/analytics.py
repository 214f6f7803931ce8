"""Quality checks, reports, approximate aggregates and travel-mode jobs."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.config import configure, shared_dir
from trackflow.operators import approx, clustering, modes, quality, reports, travel_mode
from trackflow.operators.activities import activities as build_activities
from trackflow.operators.cleaning import stage_points
from trackflow.operators.segments import segment_distances as build_segments
from trackflow.operators.users import users as build_users
from trackflow.sources.tables import load_mode_labels, load_raw_points


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return stage_points(load_raw_points(spark, data_dir))


def _activities(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_activities(_staged(spark, data_dir))


def _spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return modes.clean_mode_labels(load_mode_labels(spark, data_dir))


def _stored_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activities materialised once in the shared checkpoint folder.

    Jobs that read activities several times (directly and through users) reuse
    this copy instead of recomputing it from raw points, and a lost executor
    cannot force a rebuild from the raw table.
    """
    shared_dir(spark)
    return _activities(spark, data_dir).checkpoint()


# Data quality


def check_ids_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged points lacking a user or activity id."""
    return quality.check_any_null(_staged(spark, data_dir), ["user_id", "activity_id"])


def check_orphan_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activities whose user is missing from the user table."""
    acts = _stored_activities(spark, data_dir)
    return quality.check_relationship(acts, "user_id", build_users(acts), "user_id").select(
        "activity_sk", "user_id", "activity_id"
    )


def check_distance_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row when no activity has a distance."""
    return quality.check_at_least_one(_activities(spark, data_dir), "total_distance_km", "non_null_distances")


def check_distance_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activities with a total distance outside 0 to 5000 km (a warning)."""
    lo, hi = quality.DISTANCE_RANGE_KM
    return quality.check_between(_activities(spark, data_dir), "total_distance_km", lo, hi).select(
        "activity_sk", "user_id", "activity_id", "total_distance_km"
    )


def check_raw_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw points off the globe, before staging hides them."""
    configure(spark)
    return quality.check_coordinates(load_raw_points(spark, data_dir), "latitude", "longitude")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve assertions; raises QualityError when an error-severity one fails."""
    staged = _staged(spark, data_dir)
    acts = _stored_activities(spark, data_dir)
    report = quality.quality_report(staged, acts, build_users(acts)).checkpoint()
    quality.enforce(report)
    return report


# Reports


def engagement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline numbers: distinct users, activities, mean km and mean minutes."""
    return reports.engagement_summary(_activities(spark, data_dir))


def engagement_summary_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline numbers on the published distances, to compare with earlier reports."""
    staged = stage_points(load_raw_points(configure(spark), data_dir))
    return reports.engagement_summary(build_activities(staged, compat=True))


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 users with the longest lifetime distance, with their rank by activity count."""
    shared_dir(spark)
    return reports.top_users(build_users(_activities(spark, data_dir)).checkpoint(), k=10)


def activity_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activities and distinct users per 0.1-degree cell of activity start points."""
    return reports.activity_density(_activities(spark, data_dir))


def monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar month: active users, new users, activities and distance."""
    acts = _stored_activities(spark, data_dir)
    return reports.monthly_active_users(acts, build_users(acts))


def growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's active users as new, retained and returning ones, and those lost."""
    return reports.growth_accounting(_activities(spark, data_dir))


def user_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and month: activities, distance and minutes."""
    return reports.user_monthly_activity(_activities(spark, data_dir))


def user_home_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's 0.01-degree cell where most of their activities start."""
    return reports.user_home_cells(_activities(spark, data_dir))


def popular_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent (start cell, end cell) routes of multi-point activities."""
    return reports.popular_routes(_activities(spark, data_dir), k=20)


def travel_mode_by_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every activity tagged walking, cycling, driving or flying by its average speed."""
    return reports.travel_mode_by_speed(_activities(spark, data_dir))


# Approximate aggregates


def approx_users_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points and estimated distinct users per 0.1-degree cell of staged points."""
    return approx.approx_users_per_cell(_staged(spark, data_dir))


def approx_top_start_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 0.01-degree cells holding the most staged points."""
    return approx.approx_top_start_cells(_staged(spark, data_dir), k=20)


def approx_user_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 95th-percentile segment speed of every user, from quantile sketches."""
    return approx.approx_user_speed_quantiles(_staged(spark, data_dir))


# Travel-mode labels


def clean_mode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label spans with normalised modes, no impossible or repeated spans."""
    configure(spark)
    return _spans(spark, data_dir)


def segment_mode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every segment with the travel mode its user labelled at that time."""
    return modes.label_segments(build_segments(_staged(spark, data_dir)), _spans(spark, data_dir))


def labelled_mode_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance, segments and users per labelled mode.

    Only users with label spans can contribute, so their points are selected
    before the segment window (a semi join with at most one row per user);
    the other users' points are never shuffled.
    """
    spans = _spans(spark, data_dir)
    labelled_users = spans.select("user_id").distinct()
    staged = _staged(spark, data_dir).join(labelled_users, "user_id", "left_semi")
    return modes.labelled_mode_distance(build_segments(staged), spans)


def mode_speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, median and max average speed of labelled activities per mode."""
    return modes.mode_speed_profile(_stored_activities(spark, data_dir), _spans(spark, data_dir))


def suspicious_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activities labelled as runs whose average speed is beyond 20 km/h."""
    return modes.suspicious_activities(_stored_activities(spark, data_dir), _spans(spark, data_dir))


# Models and spatial grouping


def _model_root(spark: SparkSession, data_dir: str) -> str:
    """Where classifiers trained on a data folder are stored.

    The location depends on the folder and the feature list, so a model built
    from other features is never loaded.
    """
    source = os.path.abspath(data_dir) + "|" + ",".join(travel_mode.FEATURES)
    digest = hashlib.md5(source.encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/trackflow/travel-mode-model/{digest}"


def _mode_inputs(spark: SparkSession, data_dir: str):
    staged = _staged(spark, data_dir)
    acts = _stored_activities(spark, data_dir)
    spans = _spans(spark, data_dir)
    features = travel_mode.activity_features(staged, acts).checkpoint()
    return travel_mode, acts, spans, features


def _train_and_store(spark: SparkSession, data_dir: str, tm, acts, spans, features) -> tuple[DataFrame, str]:
    """Train a classifier into a new version folder and record it as the latest."""
    root = _model_root(spark, data_dir)
    path = f"{root}/v-{uuid.uuid4().hex[:12]}"
    metrics = tm.train_travel_mode_model(tm.labelled_examples(features, acts, spans), path).checkpoint()
    version = spark.createDataFrame([(path,)], "path string").select("path", F.current_timestamp().alias("stored_at"))
    version.write.mode("append").parquet(f"{root}/versions")
    return metrics, path


def _latest_model(spark: SparkSession, data_dir: str) -> str | None:
    """The most recently stored classifier for a data folder, if any."""
    try:
        versions = spark.read.parquet(f"{_model_root(spark, data_dir)}/versions")
    except AnalysisException:
        return None
    latest = versions.orderBy(F.col("stored_at").desc(), F.col("path").desc()).select("path").first()
    return latest[0] if latest else None


def train_travel_mode_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the travel-mode classifier, store it as a new version, and report held-out accuracy."""
    tm, acts, spans, features = _mode_inputs(spark, data_dir)
    metrics, _ = _train_and_store(spark, data_dir, tm, acts, spans, features)
    return metrics


def predict_travel_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the mode of every unlabelled activity with the latest stored classifier.

    The newest version stored by train_travel_mode_model for this data folder
    is used; when there is none yet, one is trained and stored first. Versions
    are never overwritten, so training and prediction can run side by side.
    """
    tm, acts, spans, features = _mode_inputs(spark, data_dir)
    path = _latest_model(spark, data_dir)
    if path is None:
        _, path = _train_and_store(spark, data_dir, tm, acts, spans, features)
    return tm.predict_travel_mode(path, tm.unlabelled_activities(features, acts, spans))


def start_point_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means regions (k = 8) of activity start points."""
    return clustering.start_point_clusters(_stored_activities(spark, data_dir), k=8, max_rounds=50)


def route_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes travelled more than once, grouped by the cells along their whole length."""
    return clustering.route_shape_clusters(_staged(spark, data_dir))
