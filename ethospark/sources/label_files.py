"""Reading frame-label CSV files whose headers differ.

Every file's header says where its columns stand, under any of the names below,
in any order and case.  Values come back as they were written: commas, quotes,
line breaks and outer white space survive, and an empty text in quotes is no null.
Only in files whose lines end in CR LF does the same within a value become LF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ethospark.sources.storage import checkpointed
from ethospark.sources.submissions import csv_fields

#: Names that a header may use for each column, the preferred one first.
LABEL_NAMES = {
    "video": ["video_id", "video"],
    "Frame": ["frame", "frame_number"],
    "agent": ["agent_id", "agent", "mouse_id"],
    "target": ["target_id", "target"],
    "Behaviour": ["behavior", "behaviour", "action", "label"],
}


def label_headers(spark: SparkSession, path: str) -> DataFrame:
    """Per ``file``: ``width``, the header's number of fields, and ``places``, where each column stands (from 1, or null).

    The header is the first line that is not empty; it has no line breaks within quotes.
    """
    lines = spark.read.text(path).where("_metadata.file_block_start = 0 and value != ''").select(
        F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("at"), "value")
    first = lines.groupBy("file").agg(F.min_by("value", "at").alias("line"))
    named = first.select("file", F.transform(csv_fields(F.col("line")), F.lower).alias("names"))

    def place(column: str) -> Column:
        found = [F.nullif(F.array_position("names", name), F.lit(0)) for name in LABEL_NAMES[column]]
        return F.coalesce(*found).cast("int").alias(column)

    return named.select("file", F.size("names").alias("width"), F.struct(*map(place, LABEL_NAMES)).alias("places"))


def read_label_files(spark: SparkSession, path: str, folders: str = "") -> DataFrame:
    """The rows of all label files below ``path`` as text, in the columns of ``LABEL_NAMES``.

    ``folders`` types the columns that folder names such as ``lab=3`` hold, e.g.
    ``"lab int"``; they are returned too.  Besides, each row has its ``file``, the
    file's ``file_mtime``, all its ``fields``, and ``recognised``: whether the header
    names every column.  Columns that it does not name are null.  As values may hold
    line breaks, a file is read by one task, row by row.
    """
    headers = checkpointed(label_headers(spark, path))
    width = max(headers.agg(F.max("width")).first()[0] or 1, 1)
    columns = [f"_field_{i}" for i in range(width)]
    schema = ", ".join([f"{c} string" for c in columns] + [folders] * bool(folders))
    # fields without quotes or characters are read as this mark for null, and quoted ones stay empty texts
    rows = spark.read.schema(schema).options(header=True, multiLine=True, escape='"', nullValue="\0").csv(path)
    own = [c for c in rows.columns if c not in columns]
    fields = rows.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_modification_time").alias("file_mtime"),
        *own, F.array(*columns).alias("fields"))
    known = F.lit(True)
    for name in LABEL_NAMES:
        known = known & F.col(f"places.{name}").isNotNull()
    # one short row per file; so the files' own rows are not shuffled
    return fields.join(F.broadcast(headers), "file", "left").select(
        "file", "file_mtime", *own, "fields", F.coalesce(known, F.lit(False)).alias("recognised"),
        *[F.try_element_at("fields", F.col(f"places.{name}")).alias(name) for name in LABEL_NAMES])
