"""SQL statements (DuckDB dialect) that state what some operators return.

Each ``<name>.sql`` file beside the operators reads views named after the
tables (videos, tracking, annotations, predictions, frame_scores,
legacy_frame_labels, tuning_trials) and computes the operator's result by
a direct method, such as exploding intervals into frames, so tests can
compare the two.  ``{other}`` inside a file is replaced by the statement of
``other.sql`` as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_PLACEHOLDER = re.compile(r"\{([a-z_]+)\}")

# Queries whose result a statement here states.
STATED = [
    "frame_confusion", "frame_fbeta", "frame_fbeta_by", "filter_labeled", "conform_intervals", "interval_matches",
    "event_prf", "event_prf_by", "prediction_conflicts", "compare_predictions", "action_overlap", "validate_intervals", "tracking_profile", "tracking_coverage",
    "duplicate_intervals", "duration_profile", "encode_actions", "normalize_ids", "compare_runs",
    "trial_param_counts", "top_trials", "cv_summary", "trial_summary", "softmax_scores",
    "confidence_summary", "ensemble_scores", "decide_actions", "bouts_from_scores",
    "accuracy_diversity", "calibration_error", "ingest_annotations", "select_videos",
    "ingest_tracking", "body_center",
    "build_frame_labels", "class_distribution", "balanced_weights", "power_weights", "effective_weights", "augmentation_plan", "smote_plan", "animal_pairs", "frame_grid",
    "migrate_legacy_frame_labels", "latest_legacy_frame_labels",
    "frames_to_bouts", "split_long_bouts", "export_submission", "classification_loss", "recommend_params",
    "build_tracks", "spatial_features", "interaction_features", "ingest_videos",
    "kinematic_features", "frame_features", "dummy_vector_rate",
    "build_training_features", "feature_profile", "ordered_split",
    "feature_parity", "interval_summary", "evaluate_submission", "class_neighbors",
]


def statement(name: str) -> str:
    """The SQL text of ``name`` with every ``{other}`` expanded."""
    text = (_HERE / f"{name}.sql").read_text()
    return _PLACEHOLDER.sub(lambda m: statement(m.group(1)), text)
