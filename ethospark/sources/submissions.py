"""Reading submission CSV files whose headers differ.

Files come as a table of their lines, so that a bad line can be set aside with
its place.  Each file's header says where the needed columns stand, under
their own names or an alias, in any order and case.  Lines are split by
built-in expressions that respect quotes; nothing is parsed outside Spark's engine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ethospark.functions.ids import mouse_number

#: Needed columns, each with the name that stands in for it where it is absent.
INTERVAL_ALIASES = {
    "video_id": "video_id", "agent_id": "agent", "target_id": "target",
    "action": "behavior", "start_frame": "start", "stop_frame": "stop",
}

_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf'\s*+(?:{_QUOTED}\s*+|[^",]*+)'
_LINE = rf"^{_FIELD}(?:,{_FIELD})*+$"
_INTEGER = r"^[+-]?[0-9]+$"


def trimmed(text: Column) -> Column:
    """Without white space of any kind at both ends."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def csv_fields(line: Column) -> Column:
    """The fields of a CSV line, without quotes and outer white space; null if a quote stands where none may."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({_FIELD})"), F.lit(1))

    def value(field: Column) -> Column:
        outer = trimmed(field)
        inner = F.replace(F.substring(outer, F.lit(2), F.length(outer) - 2), F.lit('""'), F.lit('"'))
        return F.when(outer.startswith('"'), trimmed(inner)).otherwise(outer)

    return F.when(line.rlike(_LINE), F.transform(raw, value))


def integer(text: Column) -> Column:
    """A 64-bit integer written in digits, else null."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def headers(lines: DataFrame) -> DataFrame:
    """Per ``source_file``: ``width``, the header's number of fields, and ``places``, where each needed column stands (from 1).

    The header is the line number 0 with the smallest ``line_id``.  A file whose header
    lacks a needed column, or has a misplaced quote, has null for ``width``.
    """
    first = lines.where("line_no = 0").groupBy("source_file").agg(F.min_by("text", "line_id").alias("text"))
    named = first.select("source_file", F.transform(csv_fields(F.col("text")), F.lower).alias("names"))

    def place(name: str) -> Column:
        own, other = F.array_position("names", name), F.array_position("names", INTERVAL_ALIASES[name])
        return F.nullif(F.when(own > 0, own).otherwise(other), F.lit(0)).cast("int").alias(name)

    places = named.select("source_file", F.size("names").alias("n"), F.struct(*map(place, INTERVAL_ALIASES)).alias("places"))
    complete = F.lit(True)
    for name in INTERVAL_ALIASES:
        complete = complete & F.col(f"places.{name}").isNotNull()
    return places.select("source_file", F.when(complete, F.col("n")).alias("width"), "places")


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Every data line with ``valid`` and, where it is, its interval as typed columns.

    ``lines`` have ``line_id``, ``source_file``, ``line_no`` (0 for the header) and
    ``text``.  Blank lines are left out.  A line is valid if it has as many fields
    as its file's header, and integers for the video and both frames.
    """
    data = lines.where((F.col("line_no") > 0) & F.col("text").rlike(r"\S"))
    split = data.select("line_id", "source_file", "line_no", "text", csv_fields(F.col("text")).alias("fields"))
    joined = split.join(headers(lines), "source_file", "left")
    fits = F.col("width") == F.size("fields")
    field = {name: F.when(fits, F.try_element_at("fields", F.col(f"places.{name}"))) for name in INTERVAL_ALIASES}
    typed = joined.select(
        "line_id", "source_file", "line_no", "text",
        integer(field["video_id"]).alias("video_id"),
        mouse_number(field["agent_id"]).alias("agent_id"),
        mouse_number(field["target_id"]).alias("target_id"),
        field["action"].alias("action"),
        integer(field["start_frame"]).alias("start_frame"),
        integer(field["stop_frame"]).alias("stop_frame"),
    )
    numbers = F.col("video_id").isNotNull() & F.col("start_frame").isNotNull() & F.col("stop_frame").isNotNull()
    return typed.withColumn("valid", numbers)


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of all CSV files of a folder or glob, as ``parsed_lines`` takes them.

    ``line_id`` ascends within a file; ``line_no`` is 0 for a file's first line and 1 for others.
    """
    text = spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"), F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("text"))
    first = text.where("block = 0").groupBy(F.col("source_file").alias("file")).agg(F.min("line_id").alias("first"))
    return text.join(first, F.col("source_file") == F.col("file")).select(
        "line_id", "source_file", F.when(F.col("line_id") == F.col("first"), 0).otherwise(1).cast("bigint").alias("line_no"), "text")
