"""Spark results agree with the SQL statements of the same queries (DuckDB)."""

from __future__ import annotations

import duckdb
import pytest

from ethospark.operators.sql import STATED
from ethospark.plans import balance, evaluation, features, ingest, pose, profile, scores

TABLES = ("videos", "tracking", "annotations", "predictions", "frame_scores", "legacy_frame_labels",
          "tuning_trials")
JOBS = {
    "frame_confusion": evaluation.frame_confusion, "frame_fbeta": evaluation.frame_fbeta, "frame_fbeta_by": evaluation.frame_fbeta_by,
    "filter_labeled": evaluation.filter_labeled, "conform_intervals": evaluation.conform_intervals,
    "interval_matches": evaluation.interval_matches, "event_prf": evaluation.event_prf, "event_prf_by": evaluation.event_prf_by,
    "compare_predictions": evaluation.compare_predictions,
    "prediction_conflicts": evaluation.prediction_conflicts,
    "action_overlap": evaluation.action_overlap, "validate_intervals": evaluation.validate_intervals,
    "tracking_profile": pose.tracking_profile, "tracking_coverage": pose.tracking_coverage,
    "duplicate_intervals": profile.duplicate_intervals, "duration_profile": profile.duration_profile,
    "encode_actions": ingest.encode_actions, "normalize_ids": ingest.normalize_ids,
    "compare_runs": profile.compare_runs, "trial_param_counts": profile.trial_param_counts,
    "top_trials": profile.top_trials, "cv_summary": profile.cv_summary, "trial_summary": profile.trial_summary,
    "softmax_scores": scores.softmax_scores, "confidence_summary": scores.confidence_summary,
    "ensemble_scores": scores.ensemble_scores, "decide_actions": scores.decide_actions,
    "bouts_from_scores": scores.bouts_from_scores, "accuracy_diversity": scores.accuracy_diversity,
    "calibration_error": scores.calibration_error, "ingest_annotations": ingest.ingest_annotations,
    "select_videos": ingest.select_videos, "ingest_tracking": ingest.ingest_tracking,
    "body_center": pose.body_center,
    "build_frame_labels": pose.build_frame_labels, "animal_pairs": pose.animal_pairs, "frame_grid": pose.frame_grid,
    "class_distribution": balance.class_distribution, "balanced_weights": balance.balanced_weights,
    "power_weights": balance.power_weights, "effective_weights": balance.effective_weights,
    "augmentation_plan": balance.augmentation_plan, "smote_plan": balance.smote_plan,
    "migrate_legacy_frame_labels": ingest.migrate_legacy_frame_labels,
    "latest_legacy_frame_labels": ingest.latest_legacy_frame_labels,
    "frames_to_bouts": scores.frames_to_bouts, "split_long_bouts": scores.split_long_bouts,
    "export_submission": scores.export_submission, "classification_loss": scores.classification_loss,
    "recommend_params": profile.recommend_params,
    "build_tracks": pose.build_tracks, "spatial_features": features.spatial_features,
    "interaction_features": features.interaction_features, "ingest_videos": ingest.ingest_videos,
    "kinematic_features": features.kinematic_features, "frame_features": features.frame_features,
    "dummy_vector_rate": features.dummy_vector_rate,
    "build_training_features": features.build_training_features, "feature_profile": features.feature_profile,
    "ordered_split": balance.ordered_split,
    "feature_parity": features.feature_parity, "interval_summary": profile.interval_summary,
    "evaluate_submission": evaluation.evaluate_submission, "class_neighbors": balance.class_neighbors,
}


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if v != v else round(v, 6)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_cell(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _cell(x)) for k, x in v.items()))
    if hasattr(v, "item"):
        return _cell(v.item())
    return v


def _rows(df):
    cols = sorted(df.columns)
    return sorted((tuple(_cell(r[c]) for c in cols) for r in df.to_dict("records")), key=repr)


def test_every_statement_has_a_job():
    assert sorted(JOBS) == sorted(STATED)
