"""Class scores of frames: softmax, ensembles, decisions, losses, calibration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ethospark.functions.probs import argmax, log_softmax_at, softmax, valid_logits
from ethospark.functions.vocab import N_CLASSES, action_name

SCORE_KEY = ["video_id", "video_frame", "agent_id", "target_id"]


def softmax_scores(frame_scores: DataFrame, temperature: float = 1.0) -> DataFrame:
    """Probabilities, confidence and predicted class of rows with valid logits."""
    p = softmax(F.col("logits"), temperature)
    out = frame_scores.where(valid_logits(F.col("logits"))).select(
        "score_id", "model", *SCORE_KEY, p.alias("probs")
    )
    return out.withColumn("confidence", F.array_max("probs")).withColumn("predicted", argmax(F.col("probs")))


def ensemble_scores(probs: DataFrame, method: str = "max") -> DataFrame:
    """Element-wise max (not renormalised) or mean of probabilities per key."""
    agg = F.max if method == "max" else F.avg
    if method not in ("max", "average"):
        raise ValueError(f"unknown ensemble method {method!r}")
    return probs.groupBy(*SCORE_KEY).agg(
        F.array(*[agg(F.col("probs")[i]) for i in range(N_CLASSES)]).alias("probs"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def decide_actions(ensembled: DataFrame, threshold: float = 0.05, more: list[str] = ()) -> DataFrame:
    """Most probable class per key (and the columns ``more``), kept when its probability reaches threshold."""
    out = ensembled.select(
        *more, *SCORE_KEY, argmax(F.col("probs")).alias("class_id"), F.array_max("probs").alias("confidence")
    ).where(F.col("confidence") >= threshold)
    return out.select(*more, *SCORE_KEY, "class_id", action_name(F.col("class_id")).alias("action"), "confidence")


def confidence_summary(probs: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Per model: rows, min, max and mean confidence, rows at or above threshold."""
    return probs.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("confidence").alias("min_conf"),
        F.max("confidence").alias("max_conf"),
        F.avg("confidence").alias("mean_conf"),
        F.count_if(F.col("confidence") >= threshold).alias("n_kept"),
    )


def labelled_validation(frame_scores: DataFrame) -> DataFrame:
    return frame_scores.where(
        (F.col("split") == "validation") & F.col("label").isNotNull() & valid_logits(F.col("logits"))
    )


def class_weights_by_model(frame_scores: DataFrame) -> DataFrame:
    """(model, weights array): N / (K n_c) from each model's labelled train rows."""
    train = frame_scores.where((F.col("split") == "train") & F.col("label").isNotNull())
    counts = train.groupBy("model").agg(
        *[F.count_if(F.col("label") == c).alias(f"n{c}") for c in range(N_CLASSES)]
    )
    n = [F.col(f"n{c}") for c in range(N_CLASSES)]
    total = sum(n[1:], n[0])
    k = sum((F.when(x > 0, 1).otherwise(0) for x in n[1:]), F.when(n[0] > 0, 1).otherwise(0))
    w = [F.when(x > 0, total / (k * x)).otherwise(F.lit(1.0)) for x in n]
    return counts.select("model", F.array(*w).alias("weights"))


def classification_loss(frame_scores: DataFrame, gamma: float = 2.0, alpha: float = 0.75,
                        temperature: float = 1.0) -> DataFrame:
    """Weighted focal loss and weighted cross-entropy per model on validation rows."""
    rows = labelled_validation(frame_scores).join(class_weights_by_model(frame_scores), "model", "left")
    wy = F.coalesce(F.element_at(F.coalesce("weights", F.array(*[F.lit(1.0)] * N_CLASSES)),
                                 F.col("label") + 1), F.lit(1.0))
    nll = -log_softmax_at(F.col("logits"), F.col("label"), temperature)
    ce = F.lit(alpha) * wy * nll
    focal = F.pow(F.lit(1.0) - F.exp(-ce), F.lit(gamma)) * ce
    return rows.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(focal).alias("focal_loss"),
        (F.sum(wy * nll) / F.sum(wy)).alias("weighted_ce"),
    )


def logit_columns(rows: DataFrame) -> DataFrame:
    """(model, l0..l7, ly, lmax): logits as scalar columns, the label's logit and the largest."""
    ls = [F.col("logits")[i].cast("double") for i in range(N_CLASSES)]
    return rows.select(
        "model", *[c.alias(f"l{i}") for i, c in enumerate(ls)],
        F.element_at("logits", F.col("label") + 1).cast("double").alias("ly"),
        F.greatest(*ls).alias("lmax"),
    )


def nll_at(cols: DataFrame, temps: DataFrame) -> DataFrame:
    """Mean negative log-likelihood per (model, T) for a small table of temperatures.

    ``cols`` comes from ``logit_columns``; the log-sum-exp is written over
    scalar columns so the whole pass stays in generated code.
    """
    t = F.col("T")
    lse = F.col("lmax") / t + F.log(sum(
        (F.exp((F.col(f"l{i}") - F.col("lmax")) / t) for i in range(1, N_CLASSES)),
        F.exp((F.col("l0") - F.col("lmax")) / t),
    ))
    j = cols.join(F.broadcast(temps), "model")
    return j.groupBy("model", "T").agg(F.avg(lse - F.col("ly") / t).alias("nll"))


def fit_temperature(frame_scores: DataFrame, lo: float = 0.05, hi: float = 20.0,
                    start: float = 1.5, points: int = 48, rounds: int = 4) -> DataFrame:
    """Temperature minimising validation NLL per model, by refining log-spaced grids.

    Each round evaluates a grid of temperatures per model in one pass over
    the validation rows (the grid is broadcast) and narrows the bracket
    around the best point; only the grid's few rows reach the driver.
    """
    import math

    spark = frame_scores.sparkSession
    rows = logit_columns(labelled_validation(frame_scores)).persist()
    models = [r["model"] for r in rows.select("model").distinct().collect()]
    bracket = {m: (math.log(lo), math.log(hi)) for m in models}
    best = {m: (start, None) for m in models}
    for number in range(rounds):
        grid = []
        for m, (a, b) in bracket.items():
            for i in range(points + 1):
                grid.append((m, float(math.exp(a + (b - a) * i / points))))
            if number == 0:  # later grids hold the best point already
                grid.append((m, float(start)))
        temps = spark.createDataFrame(grid, "model string, T double")
        res = nll_at(rows, temps).collect()
        by_model: dict[str, list] = {}
        for r in res:
            by_model.setdefault(r["model"], []).append((r["T"], r["nll"]))
        for m, vals in by_model.items():
            vals.sort()
            i = min(range(len(vals)), key=lambda j: vals[j][1])
            best[m] = vals[i]
            a = math.log(vals[max(i - 1, 0)][0])
            b = math.log(vals[min(i + 1, len(vals) - 1)][0])
            bracket[m] = (a, b if b > a else a + 1e-9)
    fitted = spark.createDataFrame([(m, float(t), float(v)) for m, (t, v) in best.items()],
                                   "model string, temperature double, nll double")
    at_one = nll_at(rows, spark.createDataFrame([(m, 1.0) for m in models], "model string, T double"))
    counts = rows.groupBy("model").agg(F.count(F.lit(1)).alias("n_rows"))
    out = counts.join(fitted, "model").join(at_one.select("model", F.col("nll").alias("nll_at_1")), "model")
    return out.select("model", "n_rows", "temperature", "nll", "nll_at_1")


def calibration_error(frame_scores: DataFrame, bins: int = 15, temperature: float = 1.0) -> DataFrame:
    """Expected calibration error and accuracy of the softmax confidence per model."""
    rows = labelled_validation(frame_scores)
    p = softmax(F.col("logits"), temperature)
    scored = rows.select("model", "label", p.alias("p")).select(
        "model",
        F.array_max("p").alias("conf"),
        (argmax(F.col("p")) == F.col("label")).cast("double").alias("correct"),
    ).withColumn("bin", F.greatest(F.ceil(F.col("conf") * bins), F.lit(1)))
    per_bin = scored.groupBy("model", "bin").agg(
        F.count(F.lit(1)).alias("n"), F.avg("conf").alias("c"), F.avg("correct").alias("a"),
        F.sum("correct").alias("k"),
    )
    return per_bin.groupBy("model").agg(
        F.sum("n").alias("n_rows"),
        (F.sum(F.col("n") * F.abs(F.col("c") - F.col("a"))) / F.sum("n")).alias("ece"),
        (F.sum("k") / F.sum("n")).alias("accuracy"),
    )


def accuracy_diversity(frame_scores: DataFrame, weight: float = 20.0) -> DataFrame:
    """Validation accuracy in percent plus weight x share of classes predicted."""
    rows = labelled_validation(frame_scores).select("model", "label", argmax(F.col("logits")).alias("pred"))
    g = rows.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.lit(100.0) * F.avg((F.col("pred") == F.col("label")).cast("double"))).alias("accuracy"),
        (F.count_distinct("pred") / F.lit(float(N_CLASSES))).alias("diversity"),
    )
    return g.withColumn("objective", F.col("accuracy") + F.lit(weight) * F.col("diversity"))
