"""Feature jobs: spatial, kinematic and interaction features, training table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ethospark.functions.vocab import class_id
from ethospark.operators import features as FT
from ethospark.operators import pose as P
from ethospark.operators.profile import dummy_vector_rate as _dummy_rate
from ethospark.operators.profile import feature_parity as _parity
from ethospark.operators.profile import feature_profile as _profile
from ethospark.plans.io import write_and_read_parquet, write_json
from ethospark.sources.storage import work_folder
from ethospark.plans.pose import tracks
from ethospark.sources import tables as T

KEYS = ["video_id", "frame", "agent_id", "target_id"]


def animals_by_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.frame_animals(FT.kinematic_features(tracks(spark, data_dir)))


def points_by_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tracked animals at each frame without their kinematics."""
    return FT.frame_animals(tracks(spark, data_dir))


def score_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct candidate keys of the frame-score table."""
    fs = T.read_table(spark, data_dir, "frame_scores")
    return fs.select("video_id", F.col("video_frame").alias("frame"), "agent_id", "target_id").distinct()


def kinematic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed and acceleration statistics of every track row."""
    return FT.kinematic_features(tracks(spark, data_dir)).drop("x", "y")


def spatial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions, distance and bearing per candidate frame and pair."""
    parts = FT.with_frame_parts(score_keys(spark, data_dir), points_by_frame(spark, data_dir))
    return FT.spatial_columns(parts)


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance and bearing where both animals are tracked, else zeros."""
    parts = FT.with_frame_parts(score_keys(spark, data_dir), points_by_frame(spark, data_dir))
    return FT.interaction_columns(parts)


def frame_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 26-value feature vector per candidate frame and pair."""
    return FT.frame_features(score_keys(spark, data_dir), animals_by_frame(spark, data_dir))


def training_features(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(features of vocabulary label rows, all label rows with class ids)."""
    labels = P.build_frame_labels(T.read_annotations(spark, data_dir), T.read_table(spark, data_dir, "videos"))
    labels = labels.withColumn("class_id", class_id(F.col("behavior")))
    kept = labels.where(F.col("class_id").isNotNull()).select(*KEYS, "behavior", "class_id", "frame_position")
    feats = FT.frame_features(kept, animals_by_frame(spark, data_dir))
    return feats.select(*KEYS, "behavior", "class_id", "frame_position", "features", "has_tracking"), labels


def build_training_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Labelled frames with their class id and 26-value feature vector.

    Writes the table partitioned by video and a summary of class counts and
    of label rows dropped for an unknown behaviour to ``out_dir`` (by
    default a new folder under the checkpoint folder); returns the written
    table.
    """
    out_dir = out_dir or work_folder(spark, "training-features")
    feats, labels = training_features(spark, data_dir)
    feats = write_and_read_parquet(feats, f"{out_dir}/training_features", ["video_id"])
    summary = labels.groupBy(F.coalesce(F.col("behavior"), F.lit("")).alias("behavior"), "class_id").agg(
        F.count(F.lit(1)).alias("n")
    ).withColumn("dropped", F.col("class_id").isNull())
    write_json(summary.coalesce(1), f"{out_dir}/training_summary")
    return feats


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, spread, range and zero count of each feature slot."""
    feats, _ = training_features(spark, data_dir)
    return _profile(feats)


def dummy_vector_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many candidate feature vectors are all zeros or lack tracking."""
    return _dummy_rate(frame_features(spark, data_dir))


def feature_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agent kinematics against animal 1's kinematics, per candidate key."""
    keys = score_keys(spark, data_dir)
    animals = animals_by_frame(spark, data_dir)
    a = FT.frame_features(keys, animals)
    b = FT.frame_features(keys, animals, kin_animal="1")
    return _parity(a, b, KEYS)
