"""Class-balance, sampling and split jobs over the training feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ethospark.operators import balance as BL
from ethospark.plans.features import training_features
from ethospark.sources.tables import read_table


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_features(spark, data_dir)[0]


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled frames per behaviour class, empty classes included."""
    return BL.class_distribution(_train(spark, data_dir))


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverse-frequency class weights."""
    return BL.balanced_weights(_train(spark, data_dir))


def power_weights(spark: SparkSession, data_dir: str, p: float = 2.0) -> DataFrame:
    """Balanced weights raised to a power and rescaled to mean one."""
    return BL.power_weights(_train(spark, data_dir), p)


def effective_weights(spark: SparkSession, data_dir: str, beta: float = 0.9999) -> DataFrame:
    """Class-balanced weights from the effective number of samples."""
    return BL.effective_weights(_train(spark, data_dir), beta)


def augmentation_plan(spark: SparkSession, data_dir: str, f: float = 3.0) -> DataFrame:
    """Augmentation multiplier per class."""
    return BL.augmentation_plan(_train(spark, data_dir), f)


def smote_plan(spark: SparkSession, data_dir: str, ratio: float = 0.3) -> DataFrame:
    """Which classes get synthetic rows and how many."""
    return BL.smote_plan(_train(spark, data_dir), ratio)


def ordered_split(spark: SparkSession, data_dir: str, val_fraction: float = 0.2) -> DataFrame:
    """First 80 percent of rows in key order train, the rest validate."""
    from ethospark.sources.storage import stored, work_folder

    feats = stored(_train(spark, data_dir).select(
        "video_id", "frame", "agent_id", "target_id", "class_id", "frame_position", "features"
    ), work_folder(spark, "split-input"))
    return BL.ordered_split(feats, val_fraction)


def random_split(spark: SparkSession, data_dir: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded random hold-out split."""
    feats = _train(spark, data_dir).select("video_id", "frame", "agent_id", "target_id", "class_id", "features")
    return BL.random_split(feats, test_size, seed)


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 42) -> DataFrame:
    """Shuffled cross-validation folds that keep class proportions."""
    feats = _train(spark, data_dir).select("video_id", "frame", "agent_id", "target_id", "class_id", "features")
    return BL.stratified_folds(feats, k, seed)


def balanced_resample(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Class-balanced sample of N rows with replacement."""
    return BL.balanced_resample(_train(spark, data_dir), None, seed)


def sample_rows(spark: SparkSession, data_dir: str, n: int = 10000, seed: int = 42) -> DataFrame:
    """Seeded sample of exactly n frame-score rows."""
    return BL.sample_rows(read_table(spark, data_dir, "frame_scores"), n, seed)


def jitter_features(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Training feature vectors with seeded noise and scaling."""
    return BL.jitter_features(_train(spark, data_dir), seed)


def class_neighbors(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Nearest same-class neighbours of every distinct training vector."""
    from ethospark.operators.neighbors import class_neighbors as neighbors

    feats = _train(spark, data_dir).select("video_id", "frame", "agent_id", "target_id", "class_id", "features")
    return neighbors(feats, k)


def training_split(spark: SparkSession, data_dir: str, val_fraction: float = 0.2) -> DataFrame:
    """The ordered train/validation split, materialised in the checkpoint folder."""
    from ethospark.sources.storage import stored, work_folder

    return stored(ordered_split(spark, data_dir, val_fraction), work_folder(spark, "split"))


def smote_rows(spark: SparkSession, data_dir: str, k: int = 3, ratio: float = 0.3, seed: int = 42,
               split: DataFrame | None = None):
    """(rows, report) of SMOTE over the train split."""
    from ethospark.operators.oversample import smote as oversample

    split = split if split is not None else training_split(spark, data_dir)
    train = split.where("split = 'train'").drop("split", "frame_position")
    plan = BL.smote_plan(train, ratio)
    return oversample(train, plan, k, seed)


def smote(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 3,
          ratio: float = 0.3, seed: int = 42) -> DataFrame:
    """Training rows plus synthetic rows of rare classes.

    Writes the classes whose quota cannot be met to ``out_dir`` (by default
    a new folder under the checkpoint folder).
    """
    from ethospark.plans.io import write_json
    from ethospark.sources.storage import work_folder

    out_dir = out_dir or work_folder(spark, "smote")
    rows, report = smote_rows(spark, data_dir, k, ratio, seed)
    write_json(report.coalesce(1), f"{out_dir}/smote_unmet")
    return rows


def smote_seed_report(spark: SparkSession, data_dir: str, k: int = 3, ratio: float = 0.3, seed: int = 42) -> DataFrame:
    """Per class, the seeds that SMOTE could use, the rows it added and dropped, and the quota left unmet."""
    from ethospark.operators import neighbors as NB
    from ethospark.operators import oversample as OS
    from ethospark.sources.storage import checkpointed, stored, work_folder

    train = training_split(spark, data_dir).where("split = 'train'").drop("split", "frame_position")
    plan = checkpointed(BL.smote_plan(train, ratio))
    near = stored(NB.class_neighbors(train, k), work_folder(spark, "nearest"))
    return OS.seed_report(train, plan, near, OS.smote(train, plan, k, seed, near)[1])


def synthetic_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid, all-zero and extreme counts of synthetic vectors per class."""
    from ethospark.operators.oversample import synthetic_audit as audit

    return audit(smote_rows(spark, data_dir)[0])
