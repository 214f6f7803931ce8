"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Stand-in text for a NULL part of a surrogate key, so that NULL and '' differ.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: str | Column) -> Column:
    """Lower-case hex MD5 of the parts as text, joined by '-'.

    A NULL part is replaced by a fixed token, so the key is never NULL. Parts
    that contain '-' can give the same key as others: 'a-b', 'c' and 'a', 'b-c'.
    """
    parts = [
        F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(NULL_KEY_PART))
        for c in cols
    ]
    return F.md5(F.concat_ws("-", *parts))


def with_surrogate_key(df: DataFrame, cols: list[str], name: str = "activity_sk") -> DataFrame:
    """df with a surrogate-key column built from the given columns, in that order."""
    return df.withColumn(name, surrogate_key(*cols))
