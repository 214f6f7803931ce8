"""k-means laws, travel-mode classifier quality, and route-shape grouping."""

import datetime as dt
import math
import os
import random

import pytest

from trackflow.jobs import analytics, marts
from trackflow.operators.cleaning import stage_points
from trackflow.schemas import TRAVEL_MODES


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_start_point_clusters_laws(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    rows = analytics.start_point_clusters(spark, data_dir).collect()
    acts = {(r.user_id, r.activity_id): r for r in marts.activities(spark, data_dir).collect()}
    assert len(rows) == len(acts)
    k = 8
    pts = {key: (a.latitude_start, a.longitude_start) for key, a in acts.items()}
    centers = {}
    for r in rows:
        centers.setdefault(r.cluster, (r.center_lat, r.center_lon))
        assert centers[r.cluster] == (r.center_lat, r.center_lon)
    if len(set(pts.values())) >= k:
        assert sorted(centers) == list(range(k))
    for c, (clat, clon) in centers.items():
        members = [pts[(r.user_id, r.activity_id)] for r in rows if r.cluster == c]
        assert abs(sum(m[0] for m in members) / len(members) - clat) < 1e-6
        assert abs(sum(m[1] for m in members) / len(members) - clon) < 1e-6
    for r in rows:
        lat, lon = pts[(r.user_id, r.activity_id)]
        own = (lat - r.center_lat) ** 2 + (lon - r.center_lon) ** 2
        assert all(own <= (lat - a) ** 2 + (lon - b) ** 2 + 1e-6 for a, b in centers.values())


def test_travel_mode_model_beats_majority(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    m = analytics.train_travel_mode_model(spark, data_dir).first()
    assert m.train_rows > 0 and m.test_rows > 0
    assert m.accuracy >= 0.6 and m.accuracy >= m.majority_accuracy + 0.2


def test_predictions_cover_unlabelled_activities(spark, sf001):
    first = {(r.user_id, r.activity_id): r.predicted_mode for r in analytics.predict_travel_mode(spark, sf001).collect()}
    again = {(r.user_id, r.activity_id): r.predicted_mode for r in analytics.predict_travel_mode(spark, sf001).collect()}
    assert first == again
    assert set(first.values()) <= set(TRAVEL_MODES)
    acts = marts.activities(spark, sf001).where("avg_speed_kph IS NOT NULL").count()
    assert 0 < len(first) <= acts
