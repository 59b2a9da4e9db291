"""Pose jobs: centre points, gap-filled tracks, pairs, candidate grids, labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ethospark.operators import pose as P
from ethospark.operators import wide_pose as W
from ethospark.plans.io import write_and_read_parquet
from ethospark.sources.storage import checkpointed, stored, work_folder
from ethospark.sources import tables as T


def centers(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.body_center(T.read_pose(spark, data_dir))


def tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-filled tracks; the centres are stored first, as several branches read them."""
    return P.build_tracks(checkpointed(centers(spark, data_dir).drop("source_part")))


def body_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """One centre point per video, animal and frame."""
    return centers(spark, data_dir)


def build_tracks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gap-filled centre tracks, written partitioned by video to ``out_dir``
    (by default a new folder under the checkpoint folder); returns the
    written table."""
    out_dir = out_dir or work_folder(spark, "tracks")
    return write_and_read_parquet(tracks(spark, data_dir), f"{out_dir}/tracks", ["video_id"])


def pose_wide(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gap-filled wide pose rows, written as one table per video to ``out_dir``
    (by default a new folder under the checkpoint folder), with long rows
    of the same points beside them; returns the wide tables as read back."""
    out_dir = out_dir or work_folder(spark, "wide-pose")
    pose = stored(T.read_pose(spark, data_dir), work_folder(spark, "pose"))
    W.write_wide_pose(W.pose_wide(pose), f"{out_dir}/wide")
    wide = W.read_wide_pose(spark, f"{out_dir}/wide")
    W.wide_to_long(wide).write.parquet(f"{out_dir}/long")
    return wide


def animal_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered pairs of different animals to score in each video."""
    return P.animal_pairs(T.read_table(spark, data_dir, "videos"), T.read_pose_all(spark, data_dir, ordered=False))


def frame_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate frames of complete 30-frame windows for every pair."""
    videos = T.read_table(spark, data_dir, "videos")
    return P.frame_grid(videos, animal_pairs(spark, data_dir))


def build_frame_labels(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One label row per frame of each actively labelled interval, written to
    ``out_dir`` (by default a new folder under the checkpoint folder);
    returns the written table."""
    out_dir = out_dir or work_folder(spark, "frame-labels")
    out = P.build_frame_labels(T.read_annotations(spark, data_dir), T.read_table(spark, data_dir, "videos"))
    return write_and_read_parquet(out, f"{out_dir}/frame_labels", ["video_id"])


def tracking_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-video profile of all pose rows."""
    from ethospark.operators.profile import tracking_profile as profile

    return profile(T.read_table(spark, data_dir, "tracking"))


def tracking_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Videos with labels, tracking, or both."""
    ann = T.read_annotations(spark, data_dir).select("video_id").distinct().withColumn("has_labels", F.lit(True))
    trk = T.read_table(spark, data_dir, "tracking").select("video_id").distinct().withColumn("has_tracking", F.lit(True))
    j = ann.join(trk, "video_id", "full").fillna(False, ["has_labels", "has_tracking"])
    status = F.when(F.col("has_labels") & F.col("has_tracking"), "both").when(
        F.col("has_labels"), "labels_only"
    ).otherwise("tracking_only")
    return j.select("video_id", "has_labels", "has_tracking", status.alias("status"))
