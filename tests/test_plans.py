"""Physical-plan checks: shuffles, pushdown and pruning of the main path."""

import contextlib
import io
import re

from trackflow.jobs import marts


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_points_to_activities_is_one_shuffle_without_python(spark, sf001):
    plan = _plan(marts.activities(spark, sf001))
    tree = plan.split("\n\n")[0]
    assert len(re.findall(r"\bExchange\b", tree)) == 1
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "hashpartitioning(user_id" in plan


def test_filters_reach_the_scan_and_altitude_is_not_read(spark, sf001):
    plan = _plan(marts.activities(spark, sf001))
    pushed = re.search(r"PushedFilters: \[(.*)\]", plan).group(1)
    for needle in ("GreaterThanOrEqual(latitude,-90.0)", "LessThanOrEqual(longitude,180.0)", "GreaterThanOrEqual(timestamp"):
        assert needle in pushed
    schema = re.search(r"ReadSchema: (struct<.*>)", plan).group(1)
    assert "altitude_ft" not in schema


def test_compat_ordering_is_one_shuffle(spark, sf001):
    for job in (marts.activities_compat, marts.distance_leak_report):
        tree = _plan(job(spark, sf001)).split("\n\n")[0]
        assert len(re.findall(r"\bExchange\b", tree)) == 1, job.__name__
