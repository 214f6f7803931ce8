"""Track files in the landing folder: selection, line parsing, rejects, audits.

A track file is text: 6 header lines, then one point per line with 7
comma-separated fields (latitude, longitude, a placeholder, altitude in feet,
a day count, date, time). Files arrive as rows of (path, generation,
uploaded_at, size_bytes, content). Lines are numbered by position inside each
file's own row, so numbering is exact however files are spread over tasks.
"""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.functions.text import NUMBER_PATTERN, is_number, strip_text
from trackflow.operators.cleaning import min_year_bound

HEADER_LINES = 6
FIELDS_PER_LINE = 7
LINE_BREAK = r"\r\n|\n|\r"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME_PATTERN = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
NAN_PATTERN = r"^[+-]?(?i:nan)\z"


def relative_path(file_path: Column, root: str) -> Column:
    """A file's path below root, decoded from the percent-encoded file URI.

    A literal '+' is protected first, since URL decoding would turn it into a
    space. Matching uses root's path part, so 'file:', 'hdfs://host' or
    's3a://bucket' prefixes do not matter.
    """
    root_path = urlparse(root).path.rstrip("/") or ""
    decoded = F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B")))
    return F.regexp_extract(decoded, r"\Q" + root_path + r"\E/(.*)$", 1)


def _folder_rows(files: DataFrame, root: str) -> DataFrame:
    meta = F.col("_metadata")
    return files.select(
        relative_path(meta.getField("file_path"), root).alias("path"),
        F.unix_micros(meta.getField("file_modification_time")).alias("generation"),
        meta.getField("file_modification_time").alias("uploaded_at"),
        meta.getField("file_size").alias("size_bytes"),
        F.col("value").alias("content"),
    )


def read_track_folder_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Track files arriving under root, as a stream shaped like the landing table."""
    reader = spark.readStream.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.plt")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _folder_rows(reader.text(root, wholetext=True), root)


def export_track_table(table: DataFrame, path: str) -> None:
    """Write the track table as CSV files with a header line."""
    table.write.mode("overwrite").option("header", True).csv(path)


def is_track_path(path: Column) -> Column:
    """Object names under 'Data/' ending in '.plt', case-sensitive, any depth."""
    return path.startswith("Data/") & path.endswith(".plt")


def user_from_path(path: Column) -> Column:
    """The second '/'-separated segment of the path ('Data/x.plt' gives 'x.plt')."""
    return F.get(F.split(path, "/"), 1)


def activity_from_path(path: Column) -> Column:
    """The last path segment without its final extension.

    As with a file-name split: leading dots belong to the name, so '.plt' keeps
    its text, and 'a (1).plt' gives 'a (1)'.
    """
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    return F.regexp_replace(name, r"^(.*[^.].*)\.[^.]*$", "$1")


def latest_versions(track_files: DataFrame) -> DataFrame:
    """One row per path: the row with the largest generation.

    Rows equal in path and generation are copies, so any of them serves. Each
    task keeps only its newest row per path before the shuffle by path.
    """
    newest = F.max(F.struct("generation", "uploaded_at", "content")).alias("v")
    return track_files.groupBy("path").agg(newest).select(
        "path", "v.generation", "v.uploaded_at", "v.content"
    )


def scan_track_files(track_files: DataFrame) -> DataFrame:
    """The current track files with the user and activity each belongs to."""
    tracks = latest_versions(track_files.where(is_track_path(F.col("path"))))
    return tracks.select(
        "path",
        user_from_path(F.col("path")).alias("user_id"),
        activity_from_path(F.col("path")).alias("activity_id"),
        "generation",
        "uploaded_at",
        "content",
    )


def split_lines(content: Column) -> Column:
    """Lines of a text at CRLF, LF or CR; a final line end does not start a line."""
    return F.split(F.regexp_replace(content, r"(\r\n|\n|\r)\z", ""), LINE_BREAK)


def _number(field: Column) -> Column:
    bare = strip_text(field)
    return F.when(bare.rlike(NAN_PATTERN), F.lit(float("nan"))).otherwise(bare.try_cast("double"))


def with_ids(files: DataFrame) -> DataFrame:
    """The track files among the files, with the user and activity each belongs to."""
    return files.where(is_track_path(F.col("path"))).select(
        "*", user_from_path(F.col("path")).alias("user_id"), activity_from_path(F.col("path")).alias("activity_id")
    )


def body_lines(files: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every body line of every file, with its parse outcome.

    A file may come in several rows, each with some of its lines as content and
    the number of lines before them as lines_before.

    Output: path, user_id, activity_id, line_no (1-based after the header),
    line (as read, without its line end), the parsed point columns and
    ``reason``, which is NULL for a point and otherwise the first of
    'field_count', 'bad_number', 'bad_timestamp' that applies. Columns named
    in ``carry`` are passed through from the file row.
    """
    # Each line is stripped and split once, inside the generator, so the
    # fields are a generated column that later predicates reference instead
    # of recomputing the split for every test.
    lines = F.transform(
        split_lines(F.col("content")),
        lambda l: F.struct(l.alias("line"), F.split(strip_text(l), ",").alias("f")),
    )
    before = ("lines_before",) if "lines_before" in files.columns else ()
    exploded = files.select(
        "path",
        "user_id",
        "activity_id",
        *carry,
        *before,
        F.posexplode(lines).alias("pos", "l"),
    )
    if before:
        exploded = exploded.withColumn("pos", F.col("pos") + F.col("lines_before"))
    exploded = exploded.where(F.col("pos") >= HEADER_LINES)
    parts = exploded.select(
        "path",
        "user_id",
        "activity_id",
        *carry,
        (F.col("pos") - HEADER_LINES + 1).cast("bigint").alias("line_no"),
        F.col("l.line").alias("line"),
        F.col("l.f").alias("f"),
    )
    return _parse_lines(parts, ("path", "line_no", "user_id", "activity_id", *carry))


def _parse_lines(parts: DataFrame, keep: tuple[str, ...] = ("path", "user_id", "activity_id")) -> DataFrame:
    """Parse rows holding ``line`` and its split fields ``f`` into point columns and a reason."""
    f = [F.get(F.col("f"), i) for i in range(FIELDS_PER_LINE)]
    stamp_text = F.concat(f[5], F.lit(" "), f[6])
    stamp = F.try_to_timestamp(stamp_text, F.lit("yyyy-MM-dd HH:mm:ss"))
    good_count = F.size("f") == FIELDS_PER_LINE
    good_numbers = is_number(f[0]) & is_number(f[1]) & is_number(f[3])
    good_stamp = (
        F.coalesce(f[5].rlike(DATE_PATTERN) & f[6].rlike(TIME_PATTERN), F.lit(False))
        & stamp.isNotNull()
    )
    reason = (
        F.when(~good_count, F.lit("field_count"))
        .when(~good_numbers, F.lit("bad_number"))
        .when(~good_stamp, F.lit("bad_timestamp"))
    )
    return parts.select(
        *keep,
        "line",
        _number(f[0]).alias("latitude"),
        _number(f[1]).alias("longitude"),
        _number(f[3]).alias("altitude_ft"),
        stamp.alias("timestamp"),
        reason.alias("reason"),
    )


def parse_track_points(files: DataFrame) -> DataFrame:
    """Points of the track files with their source path and line number.

    Out-of-range coordinates and the -777 altitude marker are kept as read;
    cleaning them is the staging step's job.
    """
    return body_lines(files).where(F.col("reason").isNull()).select(
        "path",
        "line_no",
        "user_id",
        "activity_id",
        "latitude",
        "longitude",
        "altitude_ft",
        "timestamp",
    )


def rejected_track_lines(files: DataFrame) -> DataFrame:
    """Body lines that cannot become a point, with the first reason that applies."""
    return body_lines(files).where(F.col("reason").isNotNull()).select(
        "path", "line_no", "line", "reason"
    )


def audit_track_files(files: DataFrame) -> DataFrame:
    """Body-line count, wrong-field-count lines and validity of each track file.

    Works on the line array of each file row with higher-order functions, so
    the audit needs no explode and no shuffle of its own; header-only and short
    files report 0 body lines.
    """
    out = files.select(
        "path",
        F.size(_body(F.col("content"))).cast("bigint").alias("body_lines"),
        _bad_line_count(F.col("content")).cast("bigint").alias("bad_lines"),
    )
    return out.select("*", (F.col("bad_lines") == 0).alias("is_valid"))


def _body(content: Column) -> Column:
    lines = split_lines(content)
    return F.slice(lines, HEADER_LINES + 1, F.greatest(F.size(lines) - HEADER_LINES, F.lit(0)))


def _bad_line_count(content: Column) -> Column:
    """Body lines of a file text that do not have exactly seven fields."""
    return F.size(F.filter(_body(content), lambda l: F.size(F.split(strip_text(l), ",")) != FIELDS_PER_LINE))


def track_table(files: DataFrame) -> DataFrame:
    """Body lines of valid files as seven named text columns, plus the ids.

    Every field stays text; a file with any wrongly sized line is left out.
    """
    lines = files.where(_bad_line_count(F.col("content")) == 0).select(
        "user_id",
        "activity_id",
        F.posexplode(split_lines(F.col("content"))).alias("pos", "line"),
    ).where(F.col("pos") >= HEADER_LINES)
    f = F.split(strip_text(F.col("line")), ",")
    names = ["lat", "long", "0", "altitude", "days since 18891230", "date", "time"]
    return lines.select(
        "user_id", "activity_id", *[F.get(f, i).alias(n) for i, n in enumerate(names)]
    )


def landing_inventory(track_files: DataFrame) -> DataFrame:
    """Versions, deliveries and latest state of every object in the landing folder.

    Only metadata columns are read. Deliveries are counted per (path,
    generation) and then rolled up per path; both steps combine rows in every
    task before shuffling, so an object delivered very many times is never
    gathered in one task.
    """
    per_version = (
        track_files.select("path", "generation", "uploaded_at", "size_bytes")
        .groupBy("path", "generation")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.max("uploaded_at").alias("uploaded_at"),
            F.max("size_bytes").alias("size_bytes"),
        )
    )
    return per_version.groupBy("path").agg(
        F.count(F.lit(1)).cast("bigint").alias("versions"),
        F.sum("deliveries").cast("bigint").alias("deliveries"),
        F.max("generation").alias("latest_generation"),
        F.max_by("uploaded_at", "generation").alias("latest_uploaded_at"),
        F.max_by("size_bytes", "generation").alias("latest_size_bytes"),
    ).select(
        "path",
        "versions",
        "deliveries",
        "latest_generation",
        "latest_uploaded_at",
        "latest_size_bytes",
        is_track_path(F.col("path")).alias("is_track_file"),
    )


def late_arrivals(files: DataFrame, threshold_days: int = 30) -> DataFrame:
    """Track files whose first valid-year point precedes the upload by threshold_days or more.

    ``files`` is the output of scan_track_files. The upload time rides along
    with each parsed line, and lines of a file are produced in the task that
    holds the file, so the per-file minimum is combined before its shuffle and
    the files are read once.
    """
    points = body_lines(files, carry=("uploaded_at",)).where(
        F.col("reason").isNull() & (F.col("timestamp") >= min_year_bound())
    )
    first = points.groupBy("path", "user_id", "activity_id", "uploaded_at").agg(
        F.min("timestamp").alias("first_point")
    )
    lag_days = (
        (F.unix_micros("uploaded_at") - F.unix_micros("first_point")) / F.lit(86_400_000_000.0)
    ).cast("bigint")
    return first.select(
        "path", "user_id", "activity_id", "first_point", "uploaded_at", lag_days.alias("lag_days")
    ).where(F.col("lag_days") >= threshold_days)


__all__ = [
    "NUMBER_PATTERN",
    "activity_from_path",
    "audit_track_files",
    "body_lines",
    "is_track_path",
    "landing_inventory",
    "late_arrivals",
    "latest_versions",
    "parse_track_points",
    "rejected_track_lines",
    "scan_track_files",
    "split_lines",
    "track_table",
    "user_from_path",
]
