"""Column expressions shared by the operators; all run inside the JVM."""

from trackflow.functions.geo import EARTH_RADIUS_KM, grid_cell, haversine_km
from trackflow.functions.keys import surrogate_key, with_surrogate_key
from trackflow.functions.text import coordinate_label, is_number, strip_text, with_coordinate_labels
from trackflow.functions.time import elapsed_seconds, month_index, month_start

__all__ = [
    "EARTH_RADIUS_KM",
    "coordinate_label",
    "elapsed_seconds",
    "grid_cell",
    "haversine_km",
    "is_number",
    "month_index",
    "month_start",
    "strip_text",
    "surrogate_key",
    "with_coordinate_labels",
    "with_surrogate_key",
]
