"""Report jobs over interval tables and tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ethospark.operators import reports as R
from ethospark.plans.pose import centers
from ethospark.sources import tables as T
from ethospark.sources.storage import checkpointed

COLUMNS = ["source", "video_id", "agent_id", "target_id", "action", "start_frame", "stop_frame"]


def _all_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """True intervals (source 'truth') and those of every prediction run."""
    truth = T.read_annotations(spark, data_dir).withColumn("source", F.lit("truth"))
    runs = T.read_predictions(spark, data_dir).withColumn("source", F.col("run_id"))
    return truth.select(*COLUMNS).unionByName(runs.select(*COLUMNS))


def bout_lengths_by_action(spark: SparkSession, data_dir: str, gap: int = 20, max_len: int = 200) -> DataFrame:
    """Bout lengths per run and action after merging and cutting, to tune both parameters."""
    return R.bout_lengths_by_action(T.read_predictions(spark, data_dir), gap, max_len)


def behavior_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which behaviour follows which between the same two animals, in truth and every run."""
    return R.behavior_transitions(_all_intervals(spark, data_dir))


def ethogram_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and how long each animal did or received each behaviour, in truth and every run."""
    return R.ethogram_report(_all_intervals(spark, data_dir), T.read_table(spark, data_dir, "videos"))


def track_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per video and animal, the frames that track filling had to supply."""
    return R.track_gap_report(checkpointed(centers(spark, data_dir)))


def pair_proximity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per video and ordered pair, the frames spent within each distance band."""
    return R.pair_proximity_profile(checkpointed(centers(spark, data_dir)))
