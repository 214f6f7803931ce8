"""Data-quality assertions: each returns its violations; empty means pass.

The report runs the twelve assertions on staged points, activities and users
with one aggregation pass per relation plus one grouping for each uniqueness
check and one anti join for the relationship check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackflow.operators.cleaning import off_globe

DISTANCE_RANGE_KM = (0.0, 5000.0)


class QualityError(RuntimeError):
    """Raised when an error-severity assertion has failures."""


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where the column is NULL."""
    return df.where(F.col(col).isNull())


def check_any_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows where any of the columns is NULL, in one pass."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return df.where(cond)


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """One row per non-NULL value occurring more than once, with its count."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("count"))
        .where(F.col("count") > 1)
    )


def check_relationship(child: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Child rows whose non-NULL key matches no parent key exactly."""
    keys = parent.select(F.col(parent_col).alias("__parent_key")).where(F.col("__parent_key").isNotNull())
    return child.where(F.col(col).isNotNull()).join(
        keys, F.col(col) == F.col("__parent_key"), "left_anti"
    )


def check_at_least_one(df: DataFrame, col: str, name: str = "non_null") -> DataFrame:
    """One row (count 0) when the column holds no non-NULL value; an empty table fails."""
    return df.agg(F.count(col).cast("bigint").alias(name)).where(F.col(name) == 0)


def check_between(df: DataFrame, col: str, lo: float, hi: float) -> DataFrame:
    """Rows whose non-NULL value lies outside [lo, hi]."""
    return df.where((F.col(col) < lo) | (F.col(col) > hi))


def check_coordinates(df: DataFrame, lat: str, lon: str) -> DataFrame:
    """Rows with a coordinate off the globe or NaN; NULL alone passes."""
    return df.where(off_globe(F.col(lat), F.col(lon)))


def _stacked(row: DataFrame, relation: str, entries: list[tuple[str, str, str, str]]) -> DataFrame:
    """Turn one aggregated row into report rows (relation, column, check, severity, failures)."""
    args = ", ".join(f"'{c}', '{k}', '{s}', CAST({v} AS BIGINT)" for c, k, s, v in entries)
    return row.selectExpr(
        f"'{relation}' AS relation",
        f"stack({len(entries)}, {args}) AS (column, check, severity, failures)",
    )


def _count_rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n"))


def quality_report(staged: DataFrame, acts: DataFrame, user_table: DataFrame) -> DataFrame:
    """The twelve assertions with failures and status 'pass', 'warn' or 'fail'."""
    lo, hi = DISTANCE_RANGE_KM
    staged_row = staged.agg(
        F.count_if(F.col("activity_id").isNull()).alias("a"),
        F.count_if(F.col("user_id").isNull()).alias("u"),
        F.count_if(F.coalesce(off_globe(F.col("latitude_deg"), F.col("longitude_deg")), F.lit(False))).alias("c"),
    )
    acts_row = acts.agg(
        F.count_if(F.col("activity_sk").isNull()).alias("sk"),
        F.count_if(F.col("activity_id").isNull()).alias("a"),
        F.count_if(F.col("user_id").isNull()).alias("u"),
        F.when(F.count("total_distance_km") == 0, 1).otherwise(0).alias("d1"),
        F.count_if((F.col("total_distance_km") < lo) | (F.col("total_distance_km") > hi)).alias("dr"),
    )
    users_row = user_table.agg(F.count_if(F.col("user_id").isNull()).alias("u"))
    parts = [
        _stacked(
            staged_row,
            "staged_points",
            [
                ("activity_id", "not_null", "error", "a"),
                ("user_id", "not_null", "error", "u"),
                ("coordinates", "valid_coordinates", "error", "c"),
            ],
        ),
        _stacked(_count_rows(check_unique(acts, "activity_sk")), "activities",
                 [("activity_sk", "unique", "error", "n")]),
        _stacked(
            acts_row,
            "activities",
            [
                ("activity_sk", "not_null", "error", "sk"),
                ("activity_id", "not_null", "error", "a"),
                ("user_id", "not_null", "error", "u"),
                ("total_distance_km", "at_least_one", "error", "d1"),
                ("total_distance_km", "between", "warn", "dr"),
            ],
        ),
        _stacked(_count_rows(check_relationship(acts, "user_id", user_table, "user_id")), "activities",
                 [("user_id", "relationships", "error", "n")]),
        _stacked(_count_rows(check_unique(user_table, "user_id")), "users",
                 [("user_id", "unique", "error", "n")]),
        _stacked(users_row, "users", [("user_id", "not_null", "error", "u")]),
    ]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    status = (
        F.when(F.col("failures") == 0, F.lit("pass"))
        .when(F.col("severity") == "warn", F.lit("warn"))
        .otherwise(F.lit("fail"))
    )
    return report.select("relation", "column", "check", "severity", "failures", status.alias("status"))


def enforce(report: DataFrame) -> None:
    """Raise QualityError when any error-severity assertion failed; warnings pass."""
    failed = report.where(F.col("status") == "fail").collect()
    if failed:
        detail = ", ".join(f"{r.relation}.{r.column} {r.check}: {r.failures}" for r in failed)
        raise QualityError(f"data-quality assertions failed: {detail}")
