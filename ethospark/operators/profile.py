"""Profiles of pose rows, feature vectors and interval tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ethospark.functions.vocab import BEHAVIOURS, N_FEATURES, is_body_part
from ethospark.sources.tables import null_nan

# Coordinates beyond this magnitude count as extreme.
EXTREME = 10000.0


def tracking_profile(tracking: DataFrame) -> DataFrame:
    """Per video: rows, frame range, NULL counts, coordinate ranges, extremes."""
    x = null_nan(F.col("x"))
    y = null_nan(F.col("y"))
    return tracking.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("video_frame").alias("min_frame"),
        F.max("video_frame").alias("max_frame"),
        F.count_if(x.isNull()).alias("null_x"),
        F.count_if(y.isNull()).alias("null_y"),
        F.min(x).alias("x_min"), F.max(x).alias("x_max"), F.avg(x).alias("x_mean"),
        F.min(y).alias("y_min"), F.max(y).alias("y_max"), F.avg(y).alias("y_mean"),
        F.count_if((F.abs(x) > EXTREME) | (F.abs(y) > EXTREME)).alias("n_extreme"),
        F.count_distinct("mouse_id").alias("n_animals"),
        F.count_if(~F.coalesce(is_body_part(F.col("bodypart")), F.lit(False))).alias("n_bad_parts"),
    )


def feature_profile(feats: DataFrame, col: str = "features") -> DataFrame:
    """Per slot: mean, population std, min, max, zero count, constant flag.

    All slots are aggregated in one pass over the vectors, then turned into
    one row per slot.
    """
    aggs = []
    for i in range(N_FEATURES):
        v = F.col(col)[i]
        aggs += [
            F.avg(v).alias(f"mean_{i}"), F.stddev_pop(v).alias(f"std_{i}"),
            F.min(v).alias(f"min_{i}"), F.max(v).alias(f"max_{i}"),
            F.count_if(v == 0).alias(f"zero_{i}"),
        ]
    wide = feats.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(i).alias("slot"), F.col(f"mean_{i}").alias("mean"), F.col(f"std_{i}").alias("std"),
            F.col(f"min_{i}").alias("min"), F.col(f"max_{i}").alias("max"), F.col(f"zero_{i}").alias("n_zero"),
        )
        for i in range(N_FEATURES)
    ])
    out = wide.select(F.explode(rows).alias("r")).select("r.*")
    return out.where(F.col("mean").isNotNull()).withColumn("constant", F.col("max") == F.col("min"))


def dummy_vector_rate(feats: DataFrame, tol: float = 1e-6) -> DataFrame:
    """Rows, all-zero (within tol) rows, their share, rows without tracking."""
    dummy = F.forall("features", lambda v: F.abs(v) <= tol)
    agg = feats.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.coalesce(dummy, F.lit(True))).alias("n_dummy"),
        F.count_if(~F.col("has_tracking")).alias("n_no_tracking"),
    )
    share = F.when(F.col("n_rows") > 0, F.col("n_dummy") / F.col("n_rows")).otherwise(0.0)
    return agg.select("n_rows", "n_dummy", share.alias("dummy_share"), "n_no_tracking")


def feature_parity(a: DataFrame, b: DataFrame, keys: list[str],
                   atol: float = 1e-8, rtol: float = 1e-5) -> DataFrame:
    """Per key: L1, L2, max difference and closeness of two feature tables."""
    zeros = F.array(*[F.lit(0.0)] * N_FEATURES)
    j = a.select(*keys, F.col("features").alias("_a")).join(
        b.select(*keys, F.col("features").alias("_b")), keys, "full"
    )
    va = F.coalesce("_a", zeros)
    vb = F.coalesce("_b", zeros)
    diff = F.zip_with(va, vb, lambda p, q: p - q)
    absd = F.transform(diff, lambda d: F.abs(d))
    close = F.forall(F.zip_with(absd, vb, lambda d, q: d <= F.lit(atol) + F.lit(rtol) * F.abs(q)), lambda c: c)
    return j.select(
        *keys,
        F.aggregate(absd, F.lit(0.0), lambda s, d: s + d).alias("l1"),
        F.sqrt(F.aggregate(diff, F.lit(0.0), lambda s, d: s + d * d)).alias("l2"),
        F.array_max(absd).alias("max_diff"),
        close.alias("all_close"),
    )


# --------------------------------------------------------------------------
# interval tables


def interval_sources(annotations: DataFrame, predictions: DataFrame) -> DataFrame:
    """Truth ('truth') and each prediction run as one table with text ids."""
    truth = annotations.select(
        F.lit("truth").alias("source"), "video_id",
        F.col("agent_id").cast("string").alias("agent_id"),
        F.col("target_id").cast("string").alias("target_id"),
        "action", "start_frame", "stop_frame",
    )
    runs = predictions.select(
        F.col("run_id").alias("source"), "video_id",
        F.col("agent_id").cast("string").alias("agent_id"),
        F.col("target_id").cast("string").alias("target_id"),
        "action", "start_frame", "stop_frame",
    )
    return truth.unionByName(runs)


def interval_summary(src: DataFrame) -> DataFrame:
    """Rows, distinct actions and pairs, and rows per action, per source."""
    per_action = src.groupBy("source", "action").agg(F.count(F.lit(1)).alias("n"))
    actions = per_action.groupBy("source").agg(
        F.count("action").alias("n_actions"),
        F.sort_array(F.collect_list("action")).alias("actions"),
        F.map_from_entries(F.collect_list(F.struct("action", "n"))).alias("action_counts"),
    )
    sizes = src.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct("video_id", "agent_id", "target_id")).alias("n_pairs"),
    )
    return sizes.join(actions, "source").select("source", "n_rows", "n_actions", "n_pairs", "actions", "action_counts")


def duration_profile(src: DataFrame) -> DataFrame:
    """Duration statistics and a five-bin histogram per source."""
    d = (F.col("stop_frame") - F.col("start_frame")).alias("d")
    durations = src.select("source", d)
    stats = durations.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("d").alias("mean"),
        F.min("d").alias("min"),
        F.max("d").alias("max"),
    ).join(exact_median(durations, "source", "d"), "source")
    width = (F.col("max") - F.col("min")) / F.lit(5.0)
    binned = durations.join(stats.select("source", "min", "max"), "source").select(
        "source",
        F.when(F.col("max") == F.col("min"), F.lit(0)).otherwise(
            F.least(F.floor((F.col("d") - F.col("min")) / width), F.lit(4))
        ).alias("b"),
    )
    counts = binned.groupBy("source").agg(
        F.array(*[F.count_if(F.col("b") == i) for i in range(5)]).alias("bins")
    )
    return stats.join(counts, "source").select(
        "source", "n_rows", "mean", "median", "min", "max", "bins",
        (F.col("mean") < 5).alias("short_flag"),
    )


def exact_median(df: DataFrame, group: str, value: str) -> DataFrame:
    """(group, median): the middle value, or the mean of the two middle values.

    Values are counted per distinct value (combined map-side), so a group
    is never gathered in one task; the middle positions are found with a
    running count over the distinct values of each group.
    """
    from pyspark.sql import Window

    counts = df.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(group).orderBy(value)
    ranged = counts.withColumn("_hi", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "_lo", F.col("_hi") - F.col("_c")
    ).withColumn("_n", F.sum("_c").over(Window.partitionBy(group)))
    lo_pos = F.floor((F.col("_n") - 1) / 2)
    hi_pos = F.floor(F.col("_n") / 2)

    def at(pos):
        """True on the distinct value covering 0-based rank ``pos``."""
        return (F.col("_lo") <= pos) & (pos < F.col("_hi"))

    picked = ranged.select(
        group,
        F.when(at(lo_pos), F.col(value).cast("double")).alias("_a"),
        F.when(at(hi_pos), F.col(value).cast("double")).alias("_b"),
    ).groupBy(group).agg(F.max("_a").alias("_a"), F.max("_b").alias("_b"))
    return picked.select(group, ((F.col("_a") + F.col("_b")) / 2).alias("median"))


def duplicate_intervals(src: DataFrame) -> DataFrame:
    """Intervals that occur more than once in a source, with their count."""
    cols = ["source", "video_id", "agent_id", "target_id", "action", "start_frame", "stop_frame"]
    return src.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def compare_runs(predictions: DataFrame, before: str, after: str) -> DataFrame:
    """Per action: counts before and after, percent change, missing flags."""
    runs = predictions.where(F.col("run_id").isin(before, after))
    counts = runs.groupBy("action").agg(
        F.count_if(F.col("run_id") == before).alias("count_before"),
        F.count_if(F.col("run_id") == after).alias("count_after"),
    )
    spark = predictions.sparkSession
    vocab = spark.createDataFrame([(a,) for a in BEHAVIOURS], "action string")
    rows = vocab.join(counts, "action", "full").fillna(0, ["count_before", "count_after"])
    b, a = F.col("count_before"), F.col("count_after")
    pct = F.when(b > 0, F.lit(100.0) * (a - b) / b).when(a > 0, F.lit(float("inf"))).otherwise(F.lit(0.0))
    return rows.select(
        "action", b.cast("bigint").alias("count_before"), a.cast("bigint").alias("count_after"),
        pct.alias("pct_change"), (b == 0).alias("missing_before"), (a == 0).alias("missing_after"),
    )
