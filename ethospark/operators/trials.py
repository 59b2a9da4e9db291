"""Analysis of hyperparameter-search logs (one row per trial and fold)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def completed(trials: DataFrame) -> DataFrame:
    return trials.where(F.col("state") == "COMPLETE")


def trial_summary(trials: DataFrame) -> DataFrame:
    """Value statistics, diversity range and accuracy-diversity correlation per study."""
    t = completed(trials)
    acc = F.col("user_attrs.val_acc")
    div = F.col("user_attrs.diversity_score")
    both = acc.isNotNull() & div.isNotNull()
    a = F.when(both, acc)
    d = F.when(both, div)
    g = t.groupBy("study").agg(
        F.count(F.lit(1)).alias("n_trials"),
        F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("std_value"),
        F.min(div).alias("min_diversity"),
        F.max(div).alias("max_diversity"),
        F.count_if(both).alias("_n"),
        F.covar_samp(a, d).alias("_cov"),
        F.stddev_samp(a).alias("_sa"),
        F.stddev_samp(d).alias("_sd"),
    )
    ok = (F.col("_n") >= 2) & (F.col("_sa") > 0) & (F.col("_sd") > 0)
    corr = F.when(ok, F.try_divide(F.col("_cov"), F.col("_sa") * F.col("_sd")))
    return g.select("study", "n_trials", "mean_value", "std_value", "min_diversity", "max_diversity",
                    corr.alias("corr"))


def trial_param_counts(trials: DataFrame) -> DataFrame:
    """Completed trials per study, parameter and parameter text."""
    return completed(trials).select("study", F.explode("params").alias("param", "value")).groupBy(
        "study", "param", "value"
    ).agg(F.count(F.lit(1)).alias("n_trials"))


def top_trials(trials: DataFrame, k: int = 5) -> DataFrame:
    """The k best completed trials of each study by combined score."""
    score = F.col("user_attrs.combined_score")
    t = completed(trials).where(score.isNotNull()).withColumn("combined_score", score)
    w = Window.partitionBy("study").orderBy(F.desc("combined_score"), F.asc("number"), F.asc("trial_id"))
    return t.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "study", F.col("rank").cast("int"), "trial_id", "number", "combined_score"
    )


def recommend_params(trials: DataFrame, k: int = 3) -> DataFrame:
    """Most common value of each parameter among a study's k best trials.

    Ties go to the value of the best-ranked trial among the tied values.
    """
    best = top_trials(trials, k).join(trials.select("trial_id", "params"), "trial_id")
    votes = best.select("study", "rank", F.explode("params").alias("param", "value")).groupBy(
        "study", "param", "value"
    ).agg(F.count(F.lit(1)).alias("votes"), F.min("rank").alias("best_rank"))
    pick = votes.groupBy("study", "param").agg(
        F.max_by(F.struct("value", "votes"), F.struct(F.col("votes"), -F.col("best_rank"))).alias("p")
    )
    return pick.select("study", "param", F.col("p.value").alias("value"), F.col("p.votes").alias("votes"))


def cv_summary(trials: DataFrame) -> DataFrame:
    """Mean and population spread of each fold's best value per study."""
    t = completed(trials).where(F.col("fold").isNotNull() & F.col("value").isNotNull())
    folds = t.groupBy("study", "fold").agg(F.max("value").alias("best"))
    return folds.groupBy("study").agg(
        F.count(F.lit(1)).alias("n_folds"),
        F.avg("best").alias("mean_best"),
        F.stddev_pop("best").alias("std_best"),
    )
