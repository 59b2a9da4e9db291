"""Ingest jobs: conform raw tables and write them in their standard shape."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ethospark.functions.ids import mouse_number
from ethospark.functions.vocab import is_body_part
from ethospark.plans.io import write_and_read_parquet, write_json, write_parquet
from ethospark.sources.storage import work_folder
from ethospark.sources import tables as T
from ethospark.sources.label_files import read_label_files
from ethospark.sources.trial_logs import parse_logs, trial_rows


def ingest_videos(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed video metadata with the parsed behaviour list.

    Writes the conformed table and a report of videos whose behaviour list
    does not parse to ``out_dir`` (by default a new folder under the
    checkpoint folder) and returns the written table.
    """
    out_dir = out_dir or work_folder(spark, "videos")
    videos = write_and_read_parquet(T.read_videos(spark, data_dir), f"{out_dir}/videos")
    raw = T.read_table(spark, data_dir, "videos").select("video_id", "behaviors_labeled")
    bad = videos.where(~F.col("labels_valid")).select("video_id").join(raw, "video_id")
    write_json(bad.coalesce(1), f"{out_dir}/videos_unparsed")
    return videos


def ingest_tracking(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pose rows with exact part names, NaN as NULL, and their input position.

    Writes the pose table partitioned by video, the rows with unknown part
    names to a quarantine table, and row counts, to ``out_dir`` (by default
    a new folder under the checkpoint folder); returns the written pose table.
    """
    out_dir = out_dir or work_folder(spark, "pose")
    pose = T.read_pose_all(spark, data_dir)
    part_ok = F.coalesce(is_body_part(F.col("bodypart")), F.lit(False))
    kept = write_and_read_parquet(pose.where(part_ok).select(*T.POSE_COLUMNS), f"{out_dir}/pose", ["video_id"])
    bad = write_and_read_parquet(pose.where(~part_ok), f"{out_dir}/pose_quarantine")
    flags = kept.select(F.lit(True).alias("ok")).unionByName(bad.select(F.lit(False).alias("ok")))
    counts = flags.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if("ok").alias("rows_kept"),
        F.count_if(~F.col("ok")).alias("rows_quarantined"),
    )
    write_json(counts.coalesce(1), f"{out_dir}/pose_counts")
    return kept


def ingest_annotations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Annotation rows of known videos with the video's lab and behaviour list.

    Writes the table and the count of dropped rows per video without
    metadata to ``out_dir`` (by default a new folder under the checkpoint
    folder); returns the written table.
    """
    out_dir = out_dir or work_folder(spark, "annotations")
    ann = T.read_annotations(spark, data_dir)
    videos = T.read_table(spark, data_dir, "videos")
    out = write_and_read_parquet(T.attach_metadata(ann, videos), f"{out_dir}/annotations")
    orphans = ann.join(videos.select("video_id"), "video_id", "left_anti").groupBy("video_id").agg(
        F.count(F.lit(1)).alias("rows_dropped")
    )
    write_json(orphans.coalesce(1), f"{out_dir}/annotations_without_metadata")
    return out


def migrate_legacy_frame_labels(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Legacy frame-label rows converted to the standard shape.

    Writes the valid rows as Parquet, invalid rows to a quarantine table and
    rows read, rows valid and success rate per file to ``out_dir`` (by
    default a new folder under the checkpoint folder); returns the written
    frame labels.
    """
    out_dir = out_dir or work_folder(spark, "legacy-labels")
    legacy = T.read_table(spark, data_dir, "legacy_frame_labels")
    out = write_and_read_parquet(T.conform_legacy_labels(legacy), f"{out_dir}/frame_labels")
    write_parquet(legacy.where(~T.legacy_row_valid()), f"{out_dir}/frame_labels_quarantine")
    write_json(T.legacy_file_report(legacy).coalesce(1), f"{out_dir}/frame_labels_report")
    return out


def import_label_files(spark: SparkSession, path: str, out_dir: str | None = None, folders: str = "") -> DataFrame:
    """Frame labels of all CSV files below ``path``, whatever names their headers use.

    Rows are validated and conformed like those of the legacy table; a file whose
    header lacks a column has no valid rows.  Writes to ``out_dir`` (by default a
    new folder under the checkpoint folder) all rows under ``frame_labels``, where
    ``valid=false`` is the quarantine with each row's fields as read, and the rows
    read and valid per file under ``frame_labels_report``.  Returns the valid rows
    with their ``file`` and the columns that ``folders`` names (see
    ``read_label_files``); repeated rows are kept.
    """
    out_dir = out_dir or work_folder(spark, "label-files")
    raw = read_label_files(spark, path, folders)
    own = [c for c in raw.columns if c not in T.LEGACY_RAW_COLUMNS + ["file", "file_mtime", "fields", "recognised"]]
    valid = F.col("recognised") & T.legacy_row_valid()
    rows = raw.select("file", *own, *T.legacy_label_columns(valid), F.when(~valid, F.col("fields")).alias("fields"), valid.alias("valid"))
    # every task writes what it read: gathered by ``valid``, nearly all rows would meet in one task
    rows.write.mode("overwrite").partitionBy("valid").parquet(f"{out_dir}/frame_labels")
    stored = spark.read.schema(rows.schema).parquet(f"{out_dir}/frame_labels").select(*rows.columns)
    counts = stored.groupBy("file").agg(F.count(F.lit(1)).alias("rows_read"), F.count_if("valid").alias("rows_valid"))
    write_json(counts, f"{out_dir}/frame_labels_report")
    return stored.where("valid").drop("fields", "valid")


def latest_legacy_frame_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed rows of the newest legacy frame-label file."""
    return T.latest_legacy_labels(T.read_table(spark, data_dir, "legacy_frame_labels"))


def select_videos(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Annotation rows of the n training videos with the smallest ids."""
    chosen = (
        T.read_table(spark, data_dir, "videos").where(F.col("split") == "train")
        .select("video_id").orderBy("video_id").limit(n)
    )
    ann = T.read_annotations(spark, data_dir)
    return ann.join(F.broadcast(chosen), "video_id", "left_semi").select(
        "video_id", "agent_id", "target_id", "action", "start_frame", "stop_frame"
    )


def normalize_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct animal-id text with its animal number and cell count."""
    preds = T.read_table(spark, data_dir, "predictions")
    legacy = T.read_table(spark, data_dir, "legacy_frame_labels")
    cells = (
        preds.select(F.col("agent_id").alias("raw_id"))
        .unionAll(preds.select(F.col("target_id").alias("raw_id")))
        .unionAll(legacy.select(F.col("agent").alias("raw_id")))
        .unionAll(legacy.select(F.col("target").alias("raw_id")))
    )
    return cells.where(F.col("raw_id").isNotNull()).groupBy("raw_id").agg(
        F.count(F.lit(1)).alias("n_rows")
    ).select("raw_id", mouse_number(F.col("raw_id")).alias("mouse_id"), "n_rows")


def encode_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct action text with its class id and row counts per table."""
    from ethospark.functions.vocab import class_id

    ann = T.read_annotations(spark, data_dir).select("action", F.lit(1).alias("t"), F.lit(0).alias("p"))
    preds = T.read_table(spark, data_dir, "predictions").select("action", F.lit(0).alias("t"), F.lit(1).alias("p"))
    return ann.unionByName(preds).where(F.col("action").isNotNull()).groupBy("action").agg(
        F.sum("t").cast("bigint").alias("n_truth"), F.sum("p").cast("bigint").alias("n_predicted")
    ).select("action", class_id(F.col("action")).alias("class_id"), "n_truth", "n_predicted")


def import_trial_logs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed trial rows of all JSON tuning logs.

    Writes ``trials``, ``quarantine`` (documents that are no logs) and
    ``counts`` (trials per file) to ``out_dir``, by default a new folder under
    the checkpoint folder; returns the written trials.
    """
    out_dir = out_dir or work_folder(spark, "trial-logs")
    logs = T.read_table(spark, data_dir, "trial_logs")
    parsed = parse_logs(logs)
    write_parquet(parsed.where("trials is null").select(*logs.columns), f"{out_dir}/quarantine")
    write_parquet(parsed.select(
        "log_id", "source_file", F.col("trials").isNotNull().alias("readable"),
        F.coalesce(F.size("trials"), F.lit(0)).alias("n_trials")), f"{out_dir}/counts")
    return write_and_read_parquet(trial_rows(parsed), f"{out_dir}/trials")
