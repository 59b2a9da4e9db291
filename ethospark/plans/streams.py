"""Streaming jobs over a table folder: one run processes everything new.

Each job keeps its checkpoints and outputs in ``out_dir`` (by default a new
folder under the session's checkpoint folder).  Calling a job again with
the same ``out_dir`` resumes: files already committed are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ethospark.sources.storage import work_folder
from ethospark.sources.tables import table_path
from ethospark.streaming import bouts as SB
from ethospark.streaming import pose as SP


def ingest_tracking_resume(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Pose ingest as a resumable stream; returns the ingested table with ``ord``."""
    out_dir = out_dir or work_folder(spark, "pose-ingest")
    SP.ingest_pose_stream(spark, table_path(data_dir, "tracking"), out_dir, max_files_per_trigger)
    return SP.read_ingested_pose(spark, out_dir)


def stream_tracking_profile(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-video pose profile maintained by a stream; returns the current profile."""
    out_dir = out_dir or work_folder(spark, "pose-profile")
    SP.profile_stream(spark, table_path(data_dir, "tracking"), out_dir, max_files_per_trigger)
    return SP.read_profile(spark, out_dir)


def stream_bouts_from_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Submission bouts built from frame scores arriving as a stream."""
    out_dir = out_dir or work_folder(spark, "score-bouts")
    SB.ensemble_stream(spark, table_path(data_dir, "frame_scores"), out_dir,
                       max_files_per_trigger=max_files_per_trigger)
    return SB.read_bouts(spark, out_dir)
