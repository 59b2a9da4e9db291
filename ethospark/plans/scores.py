"""Jobs over per-frame class scores: calibration, ensembles, decisions, bouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ethospark.operators import bouts as B
from ethospark.operators import scores as S
from ethospark.plans.io import write_csv, write_json
from ethospark.sources.storage import checkpointed, work_folder
from ethospark.sources.tables import read_table


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "frame_scores")


def softmax_scores(spark: SparkSession, data_dir: str, temperature: float = 1.0) -> DataFrame:
    """Class probabilities of every frame-score row with valid logits."""
    return S.softmax_scores(_scores(spark, data_dir), temperature)


def ensemble_scores(spark: SparkSession, data_dir: str, method: str = "max") -> DataFrame:
    """Models' probabilities combined per frame and pair."""
    return S.ensemble_scores(S.softmax_scores(_scores(spark, data_dir)), method)


def decide_actions(spark: SparkSession, data_dir: str, threshold: float = 0.05) -> DataFrame:
    """The confident most probable behaviour of each frame and pair."""
    return S.decide_actions(ensemble_scores(spark, data_dir, "max"), threshold)


def confidence_summary(spark: SparkSession, data_dir: str, threshold: float = 0.05) -> DataFrame:
    """Confidence statistics of each model."""
    return S.confidence_summary(S.softmax_scores(_scores(spark, data_dir)), threshold)


def classification_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted focal loss and weighted cross-entropy of each model."""
    return S.classification_loss(_scores(spark, data_dir))


def fit_temperature(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Softmax temperature per model minimising validation NLL, saved as JSON
    under ``out_dir`` (by default a new folder under the checkpoint folder)."""
    out_dir = out_dir or work_folder(spark, "temperatures")
    out = checkpointed(S.fit_temperature(_scores(spark, data_dir)))
    write_json(out.coalesce(1), f"{out_dir}/temperatures")
    return out


def calibration_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected calibration error of each model."""
    return S.calibration_error(_scores(spark, data_dir))


def accuracy_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation accuracy plus a bonus for predicting many behaviours."""
    return S.accuracy_diversity(_scores(spark, data_dir))


def frames_to_bouts(spark: SparkSession, data_dir: str, gap: int = 20, min_duration: int = 1) -> DataFrame:
    """Decided frames merged into bouts per pair and action."""
    return B.frames_to_bouts(decide_actions(spark, data_dir), gap, min_duration)


def split_long_bouts(spark: SparkSession, data_dir: str, max_len: int = 200) -> DataFrame:
    """Bouts cut into pieces of at most max_len frames."""
    return B.split_long_bouts(frames_to_bouts(spark, data_dir), max_len)


def bouts_from_scores(spark: SparkSession, data_dir: str, threshold: float = 0.05, gap: int = 20,
                      min_duration: int = 1, max_len: int = 200) -> DataFrame:
    """Submission bouts from the frame scores of all models."""
    decided = S.decide_actions(S.ensemble_scores(S.softmax_scores(_scores(spark, data_dir)), "max"), threshold)
    pieces = B.split_long_bouts(B.frames_to_bouts(decided, gap, min_duration), max_len)
    return pieces.drop("piece")


def export_submission(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bouts numbered with a dense row id, written as CSV with a header under
    ``out_dir`` (by default a new folder under the checkpoint folder)."""
    out_dir = out_dir or work_folder(spark, "submission")
    out = checkpointed(B.number_rows(bouts_from_scores(spark, data_dir), B.BOUT_KEY))
    write_csv(out.orderBy("row_id"), f"{out_dir}/submission")
    return out
