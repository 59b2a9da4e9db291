"""Evaluation jobs: frame and event scores of prediction runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ethospark.operators import evaluation as ev
from ethospark.operators.intervals import filter_labeled as _filter_labeled
from ethospark.plans.io import write_and_read_parquet, write_json, write_parquet
from ethospark.sources.storage import checkpointed, work_folder
from ethospark.sources.submissions import INTERVAL_ALIASES, parsed_lines
from ethospark.sources.tables import read_annotations, read_predictions, read_table


def _inputs(spark: SparkSession, data_dir: str):
    return (
        read_annotations(spark, data_dir),
        read_predictions(spark, data_dir),
        read_table(spark, data_dir, "videos"),
    )


def frame_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """True-positive, false-positive and false-negative frames per run, lab and action."""
    return ev.frame_confusion(*_inputs(spark, data_dir))


def frame_fbeta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frame F1 of each run: mean over actions within labs, then over labs."""
    return ev.frame_fbeta(*_inputs(spark, data_dir))


def frame_fbeta_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frame F1 recomputed on each action, video and lab slice, with slice means."""
    return ev.frame_fbeta_by(*_inputs(spark, data_dir))


def prediction_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored predictions that give one directed pair two behaviours on a frame."""
    return ev.prediction_conflicts(*_inputs(spark, data_dir))


def validate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation counts of the inputs of scoring."""
    return ev.validate_intervals(
        read_annotations(spark, data_dir),
        read_table(spark, data_dir, "predictions"),
        read_table(spark, data_dir, "videos"),
    )


def interval_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every matching pair of predicted and true intervals."""
    return ev.interval_matches(read_annotations(spark, data_dir), read_predictions(spark, data_dir))


def event_prf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event precision, recall and F-score per run."""
    return ev.event_prf(read_annotations(spark, data_dir), read_predictions(spark, data_dir))


def event_prf_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event precision, recall and F-score per action and per video of each run."""
    return ev.event_prf_by(read_annotations(spark, data_dir), read_predictions(spark, data_dir))


def compare_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts and event matching between every ordered pair of runs."""
    return ev.compare_predictions(read_predictions(spark, data_dir))


def action_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frame overlap per run, video and action, pooled over animal pairs."""
    return ev.action_overlap(read_annotations(spark, data_dir), read_predictions(spark, data_dir))


def filter_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """True intervals whose agent, target and action were actively labelled."""
    ann = read_annotations(spark, data_dir)
    videos = read_table(spark, data_dir, "videos")
    known = ann.join(videos.select("video_id"), "video_id", "left_semi")
    return _filter_labeled(known, videos).select(
        "video_id", "agent_id", "target_id", "action", "start_frame", "stop_frame"
    )


def conform_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted intervals with integer animal ids."""
    return read_predictions(spark, data_dir)


def evaluate_submission(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Evaluation job: validate, score overall and by slice, and save results.

    The validation report is written first, then the results as JSON
    partitioned by run and the ten best videos of each run, all under
    ``out_dir`` (by default a new folder under the checkpoint folder).  The
    frame metric is always used; there is no fallback to event scores.
    """
    out_dir = out_dir or work_folder(spark, "evaluation")
    ann, preds, videos = _inputs(spark, data_dir)
    report = ev.validate_intervals(ann, read_table(spark, data_dir, "predictions"), videos)
    write_json(report.coalesce(1), f"{out_dir}/validation")
    results = checkpointed(ev.evaluation_rows(ann, preds, videos))
    write_json(results, f"{out_dir}/results", ["run_id"])
    write_json(ev.best_videos(results), f"{out_dir}/best_videos", ["run_id"])
    return results


def score_submission_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scoring job: read submission files with differing headers and score each by frame F1.

    Valid lines are written as typed intervals to ``out_dir/intervals`` and
    all others with their place to ``out_dir/rejected_lines`` (by default in a
    new folder under the checkpoint folder).  One row per file with the number of data
    lines, of valid and of rejected ones; the score is null without valid lines.
    """
    out_dir = out_dir or work_folder(spark, "submission-files")
    lines = read_table(spark, data_dir, "submission_lines")
    parsed = write_and_read_parquet(parsed_lines(lines), f"{out_dir}/lines")
    preds = write_and_read_parquet(parsed.where("valid").select(
        F.col("line_id").alias("pred_id"), F.col("source_file").alias("run_id"), *INTERVAL_ALIASES), f"{out_dir}/intervals")
    write_parquet(parsed.where("not valid").select(*lines.columns), f"{out_dir}/rejected_lines")
    counts = parsed.groupBy("source_file").agg(F.count(F.lit(1)).alias("lines"), F.count_if("valid").alias("valid"))
    scores = ev.frame_fbeta(read_annotations(spark, data_dir), preds, read_table(spark, data_dir, "videos"))
    files = lines.select("source_file").distinct()
    joined = files.join(counts, "source_file", "left").join(scores.withColumnRenamed("run_id", "source_file"), "source_file", "left")
    n_lines, n_valid = F.coalesce("lines", F.lit(0)), F.coalesce("valid", F.lit(0))
    return joined.select("source_file", n_lines.alias("n_lines"), n_valid.alias("n_valid"), (n_lines - n_valid).alias("n_rejected"), "score")
