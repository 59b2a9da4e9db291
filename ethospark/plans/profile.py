"""Profiling jobs over interval tables and tuning logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ethospark.operators import profile as PR
from ethospark.operators import trials as TR
from ethospark.sources.tables import read_annotations, read_table


def _sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.interval_sources(read_annotations(spark, data_dir), read_table(spark, data_dir, "predictions"))


def interval_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct actions and pairs, and rows per action of truth and each run."""
    return PR.interval_summary(_sources(spark, data_dir))


def duration_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration statistics and five-bin histogram of truth and each run."""
    return PR.duration_profile(_sources(spark, data_dir))


def duplicate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intervals occurring more than once in truth or a run."""
    return PR.duplicate_intervals(_sources(spark, data_dir))


def compare_runs(spark: SparkSession, data_dir: str, before: str = "baseline_t005",
                 after: str = "smote_t015") -> DataFrame:
    """Behaviour counts of one run against another."""
    return PR.compare_runs(read_table(spark, data_dir, "predictions"), before, after)


def trial_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed-trial statistics per study."""
    return TR.trial_summary(read_table(spark, data_dir, "tuning_trials"))


def trial_param_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed trials per study, parameter and value."""
    return TR.trial_param_counts(read_table(spark, data_dir, "tuning_trials"))


def top_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five best completed trials of each study."""
    return TR.top_trials(read_table(spark, data_dir, "tuning_trials"))


def recommend_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most common parameter values among each study's three best trials."""
    return TR.recommend_params(read_table(spark, data_dir, "tuning_trials"))


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of the best value over the folds of cross-validated studies."""
    return TR.cv_summary(read_table(spark, data_dir, "tuning_trials"))
