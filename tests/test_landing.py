"""Landing-folder jobs against independent DuckDB SQL."""

import os

import pytest

from tests.compare import assert_same, duck
from trackflow.jobs import landing, landing_sql

CASES = [
    ("scan_track_files", landing_sql.SCAN_TRACK_FILES_SQL),
    ("parse_track_points", landing_sql.PARSE_TRACK_POINTS_SQL),
    ("rejected_track_lines", landing_sql.REJECTED_TRACK_LINES_SQL),
    ("audit_track_files", landing_sql.AUDIT_TRACK_FILES_SQL),
    ("landing_inventory", landing_sql.LANDING_INVENTORY_SQL),
    ("late_arrivals", landing_sql.LATE_ARRIVALS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, folder, name, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same(getattr(landing, name)(spark, data_dir), duck(data_dir), sql)
