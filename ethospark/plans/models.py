"""Model jobs: fit frame classifiers, score candidate frames, train and infer.

Fitting iterates from the Spark driver (MLlib estimators), but every pass
over the data is a distributed job; only class tables, fitted
coefficients and per-model metrics reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ethospark.functions.probs import softmax
from ethospark.operators import balance as BL
from ethospark.operators import bouts as B
from ethospark.operators import features as FT
from ethospark.operators import models as M
from ethospark.operators import scores as S
from ethospark.operators.oversample import smote
from ethospark.plans.balance import training_split
from ethospark.plans.features import animals_by_frame
from ethospark.plans.io import write_csv, write_json
from ethospark.plans.pose import frame_grid
from ethospark.sources.storage import checkpointed, exists, work_folder

KEYS = ["video_id", "frame", "agent_id", "target_id"]
# Folder beside the saved models with the class weights of their training rows.
WEIGHTS = "_class_weights"
PRED_COLUMNS = ["model", *KEYS, "class_id", "predicted", "probs"]


def fit_models(train: DataFrame, model_dir: str, estimators: dict | None = None,
               real: DataFrame | None = None) -> dict[str, str]:
    """Fit each estimator on class-weighted rows and save it; returns name -> path.

    Rows get the balanced class weights N / (K n_c) of ``train``, so the models learn
    from equal classes.  Saved beside them are the balanced weights of ``real``: rows with the
    class shares to expect (``train``, unless classes were oversampled).
    Dividing probabilities by these gives each class its real share again.
    """
    weights = checkpointed(BL.balanced_weights(train))
    saved = weights if real is None else BL.balanced_weights(real)
    write_json(saved.select("class_id", "weight").coalesce(1), f"{model_dir}/{WEIGHTS}")
    weighted = M.with_class_weights(train, weights).persist()
    paths = {}
    try:
        for name, est in (estimators or M.default_estimators()).items():
            path = f"{model_dir}/{name}"
            M.save(M.fit(est, weighted), path)
            paths[name] = path
    finally:
        weighted.unpersist()
    return paths


def saved_weights(spark: SparkSession, path: str) -> list[float] | None:
    """The class weights, by class id, that correct the probabilities of the model saved at ``path``, if they were saved."""
    folder = f"{path.rstrip('/').rsplit('/', 1)[0]}/{WEIGHTS}"
    if not exists(spark, folder):
        return None
    rows = spark.read.schema("class_id int, weight double").json(folder).collect()
    return [r["weight"] for r in sorted(rows, key=lambda r: r["class_id"])]


def validation_predictions(valid: DataFrame, paths: dict[str, str]) -> DataFrame:
    """Per model (loaded from its saved folder): predicted class and eight probabilities."""
    parts = [
        M.class_probabilities(
            M.load(path), valid, [*KEYS, "class_id"], saved_weights(valid.sparkSession, path)
        ).withColumn("model", F.lit(name))
        for name, path in paths.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*PRED_COLUMNS)


def accuracy_by_model(preds: DataFrame) -> DataFrame:
    return preds.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg((F.col("predicted") == F.col("class_id")).cast("double")).alias("accuracy"),
    )


def train_frame_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           estimators: dict | None = None) -> DataFrame:
    """Fit classifiers on the train split and predict the validation split.

    Models are saved under ``out_dir/models`` (by default a new folder under
    the checkpoint folder) and reloaded before predicting, so the returned
    predictions are those of the saved models.  Validation accuracy per
    model is written to ``out_dir/validation_accuracy``.
    """
    out_dir = out_dir or work_folder(spark, "classifier")
    split = training_split(spark, data_dir)
    train = split.where("split = 'train'").drop("split")
    valid = split.where("split = 'validation'").drop("split")
    paths = fit_models(train, f"{out_dir}/models", estimators)
    preds = checkpointed(validation_predictions(valid, paths))
    write_json(accuracy_by_model(preds).coalesce(1), f"{out_dir}/validation_accuracy")
    return preds


def candidate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature vectors of every candidate frame of the frame grid."""
    grid = frame_grid(spark, data_dir).select(*KEYS)
    return FT.frame_features(grid, animals_by_frame(spark, data_dir))


def score_candidates(candidates: DataFrame, paths: dict[str, str], keep: list[str] = KEYS) -> DataFrame:
    """(model, ``keep``, logits) of every candidate with every saved model.

    The models score a row one after the other, so its features are built once, however many models there are.
    """
    rows, scored = candidates, []
    for i, (name, path) in enumerate(paths.items()):
        weights = saved_weights(candidates.sparkSession, path)
        rows = M.class_logits(M.load(path), rows, [*keep, "features", *[c for _, c in scored]], weights)
        scored.append((name, f"_logits{i}"))
        rows = rows.withColumnRenamed("logits", f"_logits{i}")
    each = F.array(*[F.struct(F.lit(name).alias("model"), F.col(c).alias("logits")) for name, c in scored])
    return rows.select(*keep, F.inline(each)).select("model", *keep, "logits")


def score_frames(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Logits of every candidate frame and pair with each model.

    ``model_dir`` holds saved models, one folder per name; without it the
    default classifiers are first fitted on the folder's training labels.
    """
    paths = _model_paths(spark, data_dir, model_dir)
    return score_candidates(candidate_features(spark, data_dir), paths)


def _model_paths(spark: SparkSession, data_dir: str, model_dir: str | None) -> dict[str, str]:
    if model_dir is not None:
        return _saved_models(spark, model_dir)
    out_dir = work_folder(spark, "models")
    split = training_split(spark, data_dir)
    return fit_models(split.where("split = 'train'").drop("split"), out_dir)


def _saved_models(spark: SparkSession, model_dir: str) -> dict[str, str]:
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(model_dir)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return {
        st.getPath().getName(): st.getPath().toString()
        for st in fs.listStatus(root)
        if st.isDirectory() and not st.getPath().getName().startswith(("_", "."))
    }


def saved_temperatures(spark: SparkSession, model_dir: str) -> dict[str, float]:
    """Temperatures that the training job fitted for the models in ``model_dir``; empty if there are none."""
    folder = f"{model_dir.rstrip('/').rsplit('/', 1)[0]}/temperatures"
    if not exists(spark, folder):
        return {}
    rows = spark.read.schema("model string, temperature double").json(folder).collect()
    return {r["model"]: r["temperature"] for r in rows}


def run_inference(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  model_dir: str | None = None, temperatures: dict[str, float] | None = None,
                  threshold: float = 0.05, gap: int = 20, min_duration: int = 1,
                  max_len: int = 200) -> DataFrame:
    """Inference job: candidate frames, features, model scores, bouts, submission.

    Logits of each model are calibrated with its temperature: the given one,
    else that which the training job saved beside ``model_dir``, else 1. They are
    ensembled by element-wise max, decided by threshold, merged into bouts
    and cut to ``max_len``; the numbered submission is written as CSV to
    ``out_dir/submission`` (by default a new folder under the checkpoint
    folder).
    """
    out_dir = out_dir or work_folder(spark, "inference")
    paths = _model_paths(spark, data_dir, model_dir)
    logits = checkpointed(score_candidates(candidate_features(spark, data_dir), paths))
    if temperatures is None and model_dir is not None:
        temperatures = saved_temperatures(spark, model_dir)
    temps = spark.createDataFrame(
        [(name, float((temperatures or {}).get(name, 1.0))) for name in paths], "model string, T double"
    )
    probs = logits.join(F.broadcast(temps), "model").select(
        F.col("video_id"), F.col("frame").alias("video_frame"), "agent_id", "target_id",
        softmax(F.col("logits"), F.col("T")).alias("probs"),
    )
    decided = S.decide_actions(S.ensemble_scores(probs, "max"), threshold)
    bouts = B.split_long_bouts(B.frames_to_bouts(decided, gap, min_duration), max_len).drop("piece")
    submission = checkpointed(B.number_rows(bouts, B.BOUT_KEY))
    write_csv(submission.orderBy("row_id"), f"{out_dir}/submission")
    return submission


def run_training(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 estimators: dict | None = None, k: int = 3, ratio: float = 0.3,
                 seed: int = 42) -> DataFrame:
    """Training job: weighted, oversampled features, fitted and calibrated models.

    The train split is oversampled with SMOTE, class weights come from the
    oversampled rows, every model is fitted and saved, and a softmax
    temperature is fitted per model on the validation split.  Models,
    temperatures, unmet oversampling quotas and the history (one row per
    model) are written under ``out_dir``.
    """
    out_dir = out_dir or work_folder(spark, "training")
    split = training_split(spark, data_dir)
    train = split.where("split = 'train'").drop("split", "frame_position")
    valid = split.where("split = 'validation'").drop("split")
    rows, report = smote(train, BL.smote_plan(train, ratio), k, seed)
    rows = checkpointed(rows.drop("synthetic").withColumn("frame_position", F.lit(0.0)))
    write_json(report.coalesce(1), f"{out_dir}/smote_unmet")
    paths = fit_models(rows, f"{out_dir}/models", estimators, real=train)
    logits = checkpointed(score_candidates(valid.select(*KEYS, "class_id", "features"), paths, [*KEYS, "class_id"]))
    as_scores = logits.select(
        "model", F.lit("validation").alias("split"), F.col("class_id").alias("label"), "logits"
    )
    temps = S.fit_temperature(as_scores)
    write_json(temps.coalesce(1), f"{out_dir}/temperatures")
    acc = accuracy_by_model(validation_predictions(valid, paths))
    n_train = rows.count()
    history = acc.join(temps.select("model", "temperature", "nll", "nll_at_1"), "model").select(
        "model", F.lit(n_train).cast("bigint").alias("n_train"), F.col("n_rows").alias("n_validation"),
        F.col("accuracy").alias("val_accuracy"),
        "temperature", "nll", "nll_at_1",
        F.lit(f"{out_dir}/models").alias("model_dir"),
    )
    history = checkpointed(history)
    write_json(history.coalesce(1), f"{out_dir}/history")
    return history


def search_params(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 3,
                  seed: int = 42, powers=(0.5, 1.0, 2.0), reg_params=(0.001, 0.01),
                  weight: float = 20.0) -> DataFrame:
    """Cross-validated search over class-weight power and regularisation.

    Rows of the train split get stratified folds; each parameter set is
    scored by mean accuracy-plus-diversity over the folds.  Returns one
    logged trial per parameter set and writes the log as JSON under
    ``out_dir`` (by default a new folder under the checkpoint folder).
    """
    out_dir = out_dir or work_folder(spark, "search")
    split = training_split(spark, data_dir)
    train = split.where("split = 'train'").select(*KEYS, "class_id", "features")
    folded = checkpointed(BL.stratified_folds(train, k, seed))
    counts = BL.class_counts(folded).select("class_id", "n")
    trials = M.search(folded, counts, powers, reg_params, "fold", weight)
    best = max(t["value"] for t in trials)
    rows = [
        (t["number"], "COMPLETE", t["value"], t["std"], t["params"], t["value"] == best, k)
        for t in trials
    ]
    out = spark.createDataFrame(
        rows,
        "number int, state string, value double, std_value double, params map<string,string>, "
        "is_best boolean, n_folds int",
    )
    write_json(out.coalesce(1), f"{out_dir}/trials")
    return out
