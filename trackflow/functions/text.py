"""Text parsing and formatting expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space as Unicode has it, and the separators that str.strip() removes too.
WHITE = r"[\s\x1C-\x1F\x85\u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"

# A number as Python's float() reads it, minus digit underscores: decimal or
# exponent notation, or nan/inf/infinity in any case, with an optional sign and
# surrounding white space.
NUMBER_PATTERN = rf"^{WHITE}*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity)){WHITE}*\z"


def strip_text(col: Column) -> Column:
    """Remove leading and trailing white space, carriage returns included."""
    return F.regexp_replace(col, rf"^{WHITE}+|{WHITE}+\z", "")


def is_number(col: Column) -> Column:
    """True when the text is a number; false for NULL or empty text."""
    return F.coalesce(col.rlike(NUMBER_PATTERN), F.lit(False))


def _plain_decimal(col: Column) -> Column:
    """A double rounded to 6 places in plain notation, without trailing zeros."""
    fixed = col.try_cast("decimal(10,6)").cast("string")
    return F.regexp_replace(fixed, r"\.?0+$", "")


def coordinate_label(lat: Column, lon: Column) -> Column:
    """'lat,lon' with no space, each rounded to 6 places; NULL if either is NULL."""
    return F.concat(_plain_decimal(lat), F.lit(","), _plain_decimal(lon))


def with_coordinate_labels(endpoints: DataFrame) -> DataFrame:
    """Endpoints with coord_start and coord_end labels of their start and end points."""
    return endpoints.withColumn(
        "coord_start", coordinate_label(F.col("latitude_start"), F.col("longitude_start"))
    ).withColumn("coord_end", coordinate_label(F.col("latitude_end"), F.col("longitude_end")))
