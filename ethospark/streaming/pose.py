"""Pose rows as a stream: resumable ingest and a running per-video profile.

Ingest stores each kept row with its file and row number; the input
position ``ord`` is derived when the table is read, from per-file row
counts, so it does not depend on the order in which files arrived.  The
profile keeps per (video, animal) partial aggregates in streaming state;
the per-video profile is their roll-up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ethospark.functions.vocab import is_body_part
from ethospark.operators.profile import EXTREME
from ethospark.sources.tables import POSE_COLUMNS, null_nan
from ethospark.streaming.common import read_stream, run, versioned_writer

RAW_POSE_SCHEMA = (
    "video_id bigint, video_frame bigint, mouse_id int, bodypart string, x double, y double"
)


def _positioned(stream: DataFrame) -> DataFrame:
    return stream.select(
        F.col("video_id").cast("bigint").alias("video_id"),
        F.col("video_frame").cast("bigint").alias("frame"),
        F.col("mouse_id").cast("int").alias("mouse_id"),
        "bodypart",
        null_nan(F.col("x")).alias("x"),
        null_nan(F.col("y")).alias("y"),
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.row_index").alias("source_row"),
    )


def ingest_pose_stream(spark: SparkSession, source: str, out_dir: str,
                       max_files_per_trigger: int | None = None,
                       timeout_sec: float | None = None) -> None:
    """Process every pose file not yet processed, then stop.

    Rows with an exact part name go to ``out_dir/pose`` (partitioned by
    video), others to ``out_dir/pose_quarantine``.  Both are file sinks
    whose commit logs, with the checkpoints under ``out_dir/_checkpoints``,
    make a restarted run skip what was committed and redo what was not.

    A task sorts its rows by video to write them, so rows are first dealt into parts of
    Spark's advisory size: its memory then does not follow the size of a file or video.
    """
    rows = _positioned(read_stream(spark, source, RAW_POSE_SCHEMA, max_files_per_trigger))
    part_ok = F.coalesce(is_body_part(F.col("bodypart")), F.lit(False))
    kept = (
        rows.where(part_ok).hint("rebalance", "video_id").writeStream.format("parquet")
        .option("path", f"{out_dir}/pose")
        .option("checkpointLocation", f"{out_dir}/_checkpoints/pose")
        .partitionBy("video_id")
        .trigger(availableNow=True)
        .start()
    )
    quarantined = (
        rows.where(~part_ok).writeStream.format("parquet")
        .option("path", f"{out_dir}/pose_quarantine")
        .option("checkpointLocation", f"{out_dir}/_checkpoints/pose_quarantine")
        .trigger(availableNow=True)
        .start()
    )
    run(kept, timeout_sec)
    run(quarantined, timeout_sec)


def read_ingested_pose(spark: SparkSession, out_dir: str) -> DataFrame:
    """The ingested pose table with ``ord``, as the batch ingest returns it.

    A file's offset is the number of input rows (kept or quarantined) in
    files whose names sort before it; ``ord`` is offset plus row number.
    """
    kept = spark.read.parquet(f"{out_dir}/pose")
    bad = spark.read.parquet(f"{out_dir}/pose_quarantine")
    files = kept.select("source_file", "source_row").unionByName(bad.select("source_file", "source_row"))
    sizes = files.groupBy("source_file").agg((F.max("source_row") + 1).alias("_n"))
    offsets = sizes.select(
        "source_file",
        (F.sum("_n").over(Window.orderBy("source_file")) - F.col("_n")).alias("_off"),
    )
    return kept.join(F.broadcast(offsets), "source_file").select(
        F.col("video_id").cast("bigint").alias("video_id"),
        *[c for c in POSE_COLUMNS if c not in ("video_id", "ord")],
        (F.col("_off") + F.col("source_row")).cast("bigint").alias("ord"),
    ).select(*POSE_COLUMNS)


def profile_stream(spark: SparkSession, source: str, out_dir: str,
                   max_files_per_trigger: int | None = None,
                   timeout_sec: float | None = None) -> None:
    """Update per (video, animal) partial profiles with every new pose file.

    Streaming state holds one row of running aggregates per (video_id,
    mouse_id); each micro-batch writes the rows it changed.  No watermark
    is set, so late or out-of-order rows are counted like any other.
    """
    raw = read_stream(spark, source, RAW_POSE_SCHEMA, max_files_per_trigger)
    x = null_nan(F.col("x"))
    y = null_nan(F.col("y"))
    partial = raw.groupBy("video_id", "mouse_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("video_frame").alias("min_frame"),
        F.max("video_frame").alias("max_frame"),
        F.count_if(x.isNull()).alias("null_x"),
        F.count_if(y.isNull()).alias("null_y"),
        F.min(x).alias("x_min"), F.max(x).alias("x_max"), F.sum(x).alias("x_sum"),
        F.min(y).alias("y_min"), F.max(y).alias("y_max"), F.sum(y).alias("y_sum"),
        F.count_if((F.abs(x) > EXTREME) | (F.abs(y) > EXTREME)).alias("n_extreme"),
        F.count_if(~F.coalesce(is_body_part(F.col("bodypart")), F.lit(False))).alias("n_bad_parts"),
    )
    query = (
        partial.writeStream.outputMode("update")
        .option("checkpointLocation", f"{out_dir}/_checkpoints/profile")
        .foreachBatch(versioned_writer(f"{out_dir}/profile_updates"))
        .trigger(availableNow=True)
        .start()
    )
    run(query, timeout_sec)


def read_profile(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per-video profile from the latest partial row of each (video, animal)."""
    updates = spark.read.parquet(f"{out_dir}/profile_updates")
    cols = [c for c in updates.columns if c not in ("video_id", "mouse_id", "batch_id")]
    latest = updates.groupBy("video_id", "mouse_id").agg(
        F.max_by(F.struct(*cols), F.col("batch_id")).alias("p")
    ).select("video_id", "mouse_id", "p.*")
    n_x = F.col("n_rows") - F.col("null_x")
    n_y = F.col("n_rows") - F.col("null_y")
    per_video = latest.groupBy("video_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.min("min_frame").alias("min_frame"),
        F.max("max_frame").alias("max_frame"),
        F.sum("null_x").alias("null_x"),
        F.sum("null_y").alias("null_y"),
        F.min("x_min").alias("x_min"), F.max("x_max").alias("x_max"),
        F.try_divide(F.sum("x_sum"), F.sum(n_x)).alias("x_mean"),
        F.min("y_min").alias("y_min"), F.max("y_max").alias("y_max"),
        F.try_divide(F.sum("y_sum"), F.sum(n_y)).alias("y_mean"),
        F.sum("n_extreme").alias("n_extreme"),
        F.count(F.lit(1)).alias("n_animals"),
        F.sum("n_bad_parts").alias("n_bad_parts"),
    )
    return per_video.select(
        "video_id",
        *[F.col(c).cast("bigint").alias(c) for c in ("n_rows", "min_frame", "max_frame", "null_x", "null_y")],
        "x_min", "x_max", "x_mean", "y_min", "y_max", "y_mean",
        *[F.col(c).cast("bigint").alias(c) for c in ("n_extreme", "n_animals", "n_bad_parts")],
    )
