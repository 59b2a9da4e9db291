"""Class balance: counts, weights, augmentation plans, resampling and splits.

Class tables have one row per vocabulary class (eight rows).  Row-level
operators draw their randomness from ``functions.random`` keyed by row
content and a copy number among identical rows, so results do not depend
on partitioning and identical rows still get independent draws.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ethospark.functions.random import normal_of, row_hash, uniform, uniform_of
from ethospark.functions.vocab import BEHAVIOURS, N_FEATURES, class_frame
from ethospark.operators.scan import dense_rank_index, repeat_rows
from ethospark.operators.selection import with_first

ROW_KEY = ["video_id", "frame", "agent_id", "target_id"]
# Hash buckets per class when numbering a class's rows (bounds one window partition).
RANK_BUCKETS = 4096


def class_counts(labelled: DataFrame) -> DataFrame:
    """(class_id, action, n, n_total, k_present, n_max) for all eight classes."""
    spark = labelled.sparkSession
    counts = labelled.groupBy("class_id").agg(F.count(F.lit(1)).alias("n"))
    rows = class_frame(spark).join(counts, "class_id", "left").fillna(0, ["n"])
    whole = Window.partitionBy()
    return rows.select(
        "class_id", "action", F.col("n").cast("bigint").alias("n"),
        F.sum("n").over(whole).alias("n_total"),
        F.sum(F.when(F.col("n") > 0, 1).otherwise(0)).over(whole).alias("k_present"),
        F.max("n").over(whole).alias("n_max"),
    )


def class_distribution(labelled: DataFrame) -> DataFrame:
    c = class_counts(labelled)
    pct = F.when(F.col("n_total") > 0, F.lit(100.0) * F.col("n") / F.col("n_total")).otherwise(F.lit(0.0))
    return c.select("class_id", "action", "n", pct.alias("percent"))


def _balanced(c: DataFrame) -> F.Column:
    return F.when(F.col("n") > 0, F.col("n_total") / (F.col("k_present") * F.col("n"))).otherwise(F.lit(1.0))


def balanced_weights(labelled: DataFrame) -> DataFrame:
    c = class_counts(labelled)
    return c.select("class_id", "action", "n", _balanced(c).alias("weight"))


def power_weights(labelled: DataFrame, p: float = 2.0) -> DataFrame:
    c = class_counts(labelled)
    if p == 1:
        return c.select("class_id", "action", "n", _balanced(c).alias("weight"))
    wp = F.pow(_balanced(c), F.lit(float(p)))
    return c.select("class_id", "action", "n", wp.alias("_wp")).select(
        "class_id", "action", "n", (F.col("_wp") / F.avg("_wp").over(Window.partitionBy())).alias("weight")
    )


def effective_weights(labelled: DataFrame, beta: float = 0.9999) -> DataFrame:
    c = class_counts(labelled)
    b = F.lit(float(beta))
    e = F.when(F.col("n") > 0, (F.lit(1.0) - F.pow(b, F.col("n"))) / (F.lit(1.0) - b)).otherwise(F.lit(1.0))
    inv = c.select("class_id", "action", "n", e.alias("effective_n")).withColumn("_inv", 1 / F.col("effective_n"))
    return inv.select(
        "class_id", "action", "n", "effective_n",
        (F.col("_inv") / F.avg("_inv").over(Window.partitionBy())).alias("weight"),
    )


def augmentation_plan(labelled: DataFrame, f: float = 3.0) -> DataFrame:
    c = class_counts(labelled)
    n = F.col("n")
    mult = (
        F.when(n < 1000, F.lit(f))
        .when(n < 5000, F.lit(0.75 * f))
        .when(n < F.lit(0.1) * F.col("n_max"), F.lit(0.5 * f))
        .otherwise(F.lit(1.0))
    )
    return c.select("class_id", "action", "n", mult.cast("double").alias("multiplier"))


def smote_plan(labelled: DataFrame, ratio: float = 0.3) -> DataFrame:
    c = class_counts(labelled)
    n, mx = F.col("n"), F.col("n_max")
    eligible = (n < 1000) | (n < F.lit(0.1) * mx)
    raw = (
        F.when(n == 0, F.lit(500))
        .when(n < 1000, F.floor(mx * F.lit(float(ratio))) - n)
        .otherwise(F.floor(mx * F.lit(0.3)) - n)
    )
    needed = F.when(eligible, F.greatest(raw, F.lit(0))).otherwise(F.lit(0))
    return c.select("class_id", "action", "n", eligible.alias("eligible"),
                    needed.cast("bigint").alias("needed"), (n >= 2).alias("has_seeds"))


# --------------------------------------------------------------------------
# row-level randomness


def with_copy_number(df: DataFrame) -> DataFrame:
    """Add ``copy``: 0..m-1 among the m rows equal in every column.

    Equal rows are counted (combined map-side) and regenerated in chunks
    spread over tasks, so a large group of copies is never gathered into one
    list or expanded by one task.
    """
    cols = df.columns
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_m"))
    return repeat_rows(groups, "_m", index="copy").drop("_m")


def _content(df: DataFrame, extra: list[str] = ()) -> list:
    return [F.col(c) for c in df.columns if c not in extra] + [F.col(c) for c in extra]


def random_split(feats: DataFrame, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Each row independently 'validation' with probability test_size, else 'train'."""
    cols = feats.columns
    c = with_copy_number(feats)
    u = uniform(seed, *[F.col(x) for x in cols], F.col("copy"))
    return c.select(*cols, F.when(u < test_size, "validation").otherwise("train").alias("split"))


def stratified_folds(feats: DataFrame, k: int = 3, seed: int = 42, label: str = "class_id") -> DataFrame:
    """Fold 0..k-1 per row: a seeded shuffle within each class dealt round-robin."""
    cols = feats.columns
    c = with_copy_number(feats)
    h = F.xxhash64(F.lit(int(seed)), *[F.col(x) for x in cols], F.col("copy"))
    c = c.withColumn("_h", h)
    idx = dense_rank_index(c, [label], F.shiftright(F.col("_h"), 52), [F.col("_h"), F.col("copy")])
    return idx.select(*cols, (F.col("idx") % k).cast("int").alias("fold"))


def ordered_split(feats: DataFrame, val_fraction: float = 0.2,
                  order: list[str] = ("video_id", "frame", "agent_id", "target_id", "class_id",
                                      "frame_position")) -> DataFrame:
    """The first floor(N (1 - val_fraction)) rows in ``order`` are 'train'."""
    import math

    cut = math.floor(feats.count() * (1 - val_fraction))
    placed = with_first(feats, list(order), cut, "_first")
    return placed.withColumn("split", F.when(F.col("_first"), "train").otherwise("validation")).drop("_first")


def balanced_resample(feats: DataFrame, n_draws: int | None = None, seed: int = 42) -> DataFrame:
    """``n_draws`` rows drawn with replacement, class c with weight 1/(n_c + 1) per row.

    A draw picks its class from the cumulative class mass and a uniform
    position inside the class; rows are then fetched by an equi-join on
    (class_id, position).
    """
    spark = feats.sparkSession
    counts = {r["class_id"]: r["count"] for r in feats.groupBy("class_id").count().collect()}
    total = sum(counts.values())
    n_draws = total if n_draws is None else n_draws
    classes = sorted(counts)
    mass = [counts[c] / (counts[c] + 1.0) for c in classes]
    z = sum(mass)
    cum, acc = [], 0.0
    for m in mass:
        acc += m / z
        cum.append(acc)
    cum[-1] = 1.0
    idx = dense_rank_index(
        feats, ["class_id"], F.pmod(F.xxhash64(*[F.col(c) for c in ROW_KEY]), F.lit(RANK_BUCKETS)),
        [F.col(c) for c in feats.columns],
    )
    u1 = uniform(seed, F.col("draw"), stream=0)
    u2 = uniform(seed, F.col("draw"), stream=1)
    pick = F.lit(classes[-1])
    for c, edge in reversed(list(zip(classes, cum))):
        pick = F.when(u1 < F.lit(edge), F.lit(c)).otherwise(pick)
    n_of = F.lit(0)
    for c in classes:
        n_of = F.when(F.col("class_id") == c, F.lit(counts[c])).otherwise(n_of)
    draws = spark.range(n_draws).withColumnRenamed("id", "draw").withColumn("class_id", pick.cast("int"))
    draws = draws.withColumn("idx", F.floor(u2 * n_of).cast("bigint"))
    out = draws.join(idx, ["class_id", "idx"])
    return out.select("draw", "video_id", "frame", "agent_id", "target_id", "class_id", "features")


def sample_rows(df: DataFrame, n: int = 10000, seed: int = 42, key: str = "score_id") -> DataFrame:
    """Exactly min(n, rows) rows without replacement, each equally likely.

    The rows with the n smallest keyed uniforms are kept.  The n-th of these is found
    by counting, so no rows are sorted or gathered, however large n is.
    """
    drawn = with_first(df.withColumn("_u", uniform(seed, F.col(key))), ["_u", key], n, "_first")
    return drawn.where("_first").drop("_u", "_first")


def jitter_features(feats: DataFrame, seed: int = 42, noise: float = 0.05, scale: float = 0.05,
                    position_sd: float = 0.1, col: str = "features") -> DataFrame:
    """Augmented copies: Gaussian noise with sd = noise x the vector's population sd,
    one scale factor U(1 - scale, 1 + scale) per vector, then N(0, position_sd)
    added to the twelve spatial slots."""
    cols = feats.columns
    c = with_copy_number(feats)
    c = c.withColumn("_h", row_hash(seed, *[F.col(x) for x in cols], F.col("copy")))
    h = F.col("_h")
    v = F.col(col)
    n = F.size(v)
    c = c.withColumn("_m", F.aggregate(v, F.lit(0.0), lambda a, x: a + x) / n)
    sd = F.sqrt(F.aggregate(v, F.lit(0.0), lambda a, x: a + (x - F.col("_m")) * (x - F.col("_m"))) / n)
    factor = F.lit(1.0 - scale) + F.lit(2 * scale) * uniform_of(h, stream=99)
    c = c.withColumn("_sd", sd).withColumn("_f", factor)

    def noisy(x: F.Column, i: F.Column) -> F.Column:
        moved = (x + F.lit(noise) * F.col("_sd") * normal_of(h, i, stream=1)) * F.col("_f")
        return moved + F.when(i < 12, F.lit(position_sd) * normal_of(h, i, stream=2)).otherwise(F.lit(0.0))

    # written out slot by slot, vectors of the usual length are many times faster than by a function over the array
    slots = F.array(*[noisy(F.get(v, F.lit(i)), F.lit(i)) for i in range(N_FEATURES)])
    jittered = F.when(n == N_FEATURES, slots).otherwise(F.transform(v, noisy))
    return c.withColumn(col, jittered).drop("_m", "_sd", "_f", "_h", "copy")


VOCAB = BEHAVIOURS
