"""Travel-mode classification of activities from their own GPS points.

Features describe how an activity moves: its average speed, distance and
duration, and the distribution of its segment speeds, pauses, sampling
intervals and altitudes. They are plain aggregates over the segments, so
building them costs the segments' one shuffle of the points, and very large
activities are handled by the segments' time-chunk split. The
classifier is an MLlib random forest trained on activities whose label spans
agree on one mode.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackflow.functions.time import elapsed_seconds
from trackflow.operators.modes import label_activities
from trackflow.operators.segments import with_previous_point

KEY = ["user_id", "activity_id"]
TEST_KEY_ENDINGS = ["0", "1", "2"]
FEATURES = [
    "avg_speed_kph",
    "total_distance_km",
    "duration_minutes",
    "total_gps_points",
    "speed_mean",
    "speed_std",
    "speed_p10",
    "speed_p50",
    "speed_p90",
    "speed_max",
    "pause_share",
    "interval_p50",
    "altitude_mean",
    "altitude_range",
]


def activity_features(staged: DataFrame, acts: DataFrame) -> DataFrame:
    """One feature row per activity with at least one timed segment."""
    seg = with_previous_point(staged)
    secs = elapsed_seconds(F.col("prev_timestamp"), F.col("activity_timestamp"))
    speed = F.when(secs > 0, F.col("distance_from_prev_point_km") / (secs / 3600.0))
    pts = seg.select(*KEY, "altitude", secs.alias("secs"), speed.alias("speed"))
    q = F.percentile_approx("speed", [0.1, 0.5, 0.9], 1000)
    per_activity = pts.groupBy(*KEY).agg(
        F.avg("speed").alias("speed_mean"),
        F.coalesce(F.stddev_pop("speed"), F.lit(0.0)).alias("speed_std"),
        q.alias("q"),
        F.max("speed").alias("speed_max"),
        F.avg(F.when(F.col("speed").isNotNull(), (F.col("speed") < 1.0).cast("double"))).alias("pause_share"),
        F.percentile_approx("secs", 0.5, 1000).alias("interval_p50"),
        F.coalesce(F.avg("altitude"), F.lit(0.0)).alias("altitude_mean"),
        F.coalesce(F.max("altitude") - F.min("altitude"), F.lit(0.0)).alias("altitude_range"),
    )
    feats = per_activity.where(F.col("speed_mean").isNotNull()).select(
        *KEY,
        "speed_mean",
        "speed_std",
        F.col("q")[0].alias("speed_p10"),
        F.col("q")[1].alias("speed_p50"),
        F.col("q")[2].alias("speed_p90"),
        "speed_max",
        "pause_share",
        F.col("interval_p50").cast("double"),
        "altitude_mean",
        "altitude_range",
    )
    base = acts.select(
        *KEY,
        "activity_sk",
        "avg_speed_kph",
        "total_distance_km",
        F.col("duration_minutes").cast("double"),
        F.col("total_gps_points").cast("double"),
    ).where(F.col("avg_speed_kph").isNotNull())
    return base.join(feats, KEY)


def labelled_examples(features: DataFrame, acts: DataFrame, spans: DataFrame) -> DataFrame:
    """Feature rows of labelled activities, with their mode and test-split flag.

    Test examples are those whose activity_sk ends in '0', '1' or '2', a split
    fixed by the key alone.
    """
    labels = label_activities(acts, spans)
    return features.join(labels, KEY).select(
        "*", F.substring("activity_sk", -1, 1).isin(TEST_KEY_ENDINGS).alias("is_test")
    )


def unlabelled_activities(features: DataFrame, acts: DataFrame, spans: DataFrame) -> DataFrame:
    """Feature rows of activities that no single mode labels."""
    return features.join(label_activities(acts, spans).select(*KEY), KEY, "left_anti")


def _pipeline(seed: int) -> Pipeline:
    indexer = StringIndexer(inputCol="mode", outputCol="label", handleInvalid="keep", stringOrderType="alphabetAsc")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    forest = RandomForestClassifier(
        labelCol="label", featuresCol="features", numTrees=100, maxDepth=8, seed=seed
    )
    return Pipeline(stages=[indexer, assembler, forest])


def train_travel_mode_model(examples: DataFrame, model_path: str, seed: int = 17) -> DataFrame:
    """Fit the classifier on the training examples, store it, and score the test examples.

    Returns one row: train_rows, test_rows, accuracy on the test examples and
    the accuracy of always answering the most frequent training mode (ties:
    alphabetically first).
    """
    train = examples.where(~F.col("is_test"))
    model = _pipeline(seed).fit(train)
    model.write().overwrite().save(model_path)
    majority = (
        train.groupBy("mode").count().orderBy(F.col("count").desc(), F.col("mode")).select("mode").first()
    )
    majority_mode = majority[0] if majority else None
    scored = predict_modes(PipelineModel.load(model_path), examples)
    test = F.col("is_test")
    n_test = F.count_if(test)
    return scored.agg(
        F.count_if(~test).cast("bigint").alias("train_rows"),
        n_test.cast("bigint").alias("test_rows"),
        F.try_divide(F.count_if(test & (F.col("predicted_mode") == F.col("mode"))).cast("double"), n_test.cast("double")).alias("accuracy"),
        F.try_divide(F.count_if(test & (F.col("mode") == F.lit(majority_mode))).cast("double"), n_test.cast("double")).alias("majority_accuracy"),
    )


def predict_modes(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add predicted_mode to feature rows using a trained pipeline."""
    labels = model.stages[0].labels
    to_mode = IndexToString(inputCol="prediction", outputCol="predicted_mode", labels=labels)
    return to_mode.transform(model.transform(features))


def predict_travel_mode(model_path: str, features: DataFrame) -> DataFrame:
    """Predicted mode of each given activity with the stored classifier."""
    model = PipelineModel.load(model_path)
    return predict_modes(model, features).select(*KEY, "predicted_mode")
