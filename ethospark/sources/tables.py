"""Table readers and conformers.

Every reader takes the folder that holds the tables (a local path or any
Hadoop URI) and returns a lazy DataFrame.  Conforming happens once at the
boundary: NaN coordinates become NULL, animal ids become integers, JSON
behaviour lists become arrays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ethospark.functions.allowlist import parse_behaviours
from ethospark.functions.ids import mouse_number
from ethospark.functions.vocab import is_body_part

POSE_COLUMNS = ["video_id", "frame", "mouse_id", "bodypart", "x", "y", "ord"]


# File offsets are sent to every task up to this many files, and joined by a shuffle beyond.
MAX_BROADCAST_FILES = 100_000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table (file or folder of part files) of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def null_nan(c) -> F.Column:
    """NULL in place of NaN, so that aggregates skip missing coordinates."""
    return F.nanvl(c, F.lit(None).cast("double"))


# --------------------------------------------------------------------------
# videos


def conform_videos(videos: DataFrame) -> DataFrame:
    """Typed video metadata with the parsed behaviour list.

    ``total_frames`` is floor(fps * duration); ``behaviors`` is the strict
    JSON string array (NULL when the text does not parse) and
    ``labels_valid`` tells whether it parsed.
    """
    fps = F.col("frames_per_second")
    dur = F.col("video_duration_sec")
    behaviours = parse_behaviours(F.col("behaviors_labeled"))
    n_mice = sum(
        (F.col(f"mouse{m}_id").isNotNull().cast("int") for m in range(1, 5)), F.lit(0)
    )
    return videos.select(
        "video_id",
        "lab_id",
        fps.alias("frames_per_second"),
        dur.alias("video_duration_sec"),
        F.floor(fps * dur).cast("bigint").alias("total_frames"),
        behaviours.alias("behaviors"),
        behaviours.isNotNull().alias("labels_valid"),
        n_mice.cast("int").alias("n_mice"),
        "split",
    )


def read_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_videos(read_table(spark, data_dir, "videos"))


# --------------------------------------------------------------------------
# pose


def with_row_order(df: DataFrame) -> DataFrame:
    """Add ``ord``: the 0-based input position over files in name order.

    Per-file row counts (one row per file) are turned into file offsets;
    each row's position is its file offset plus its row index in the file,
    so no task ever sees more than its own split.
    """
    withmeta = df.select("*", F.col("_metadata.file_path").alias("_file"),
                         F.col("_metadata.row_index").alias("_row"))
    counts = withmeta.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_file",
        (F.sum("_n").over(Window.orderBy("_file")) - F.col("_n")).alias("_offset"),
    )
    if len(df.inputFiles()) <= MAX_BROADCAST_FILES:
        offsets = F.broadcast(offsets)
    return (
        withmeta.join(offsets, "_file")
        .withColumn("ord", (F.col("_offset") + F.col("_row")).cast("bigint"))
        .drop("_file", "_row", "_offset")
    )


def conform_pose(raw: DataFrame, ordered: bool = True) -> DataFrame:
    """Typed long pose rows (all part names, NaN as NULL), with ``ord`` unless not ``ordered``."""
    rows = with_row_order(raw) if ordered else raw
    return rows.select(
        F.col("video_id").cast("bigint").alias("video_id"),
        F.col("video_frame").cast("bigint").alias("frame"),
        F.col("mouse_id").cast("int").alias("mouse_id"),
        "bodypart",
        null_nan(F.col("x")).alias("x"),
        null_nan(F.col("y")).alias("y"),
        *["ord"] * ordered,
    )


def read_pose_all(spark: SparkSession, data_dir: str, ordered: bool = True) -> DataFrame:
    """Every pose row, known part name or not."""
    return conform_pose(read_table(spark, data_dir, "tracking"), ordered)


def read_pose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pose rows whose part name is exactly a known body part."""
    return read_pose_all(spark, data_dir).where(is_body_part(F.col("bodypart")))


# --------------------------------------------------------------------------
# intervals


def read_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "annotations")


def attach_metadata(annotations: DataFrame, videos_raw: DataFrame) -> DataFrame:
    """Annotation rows of known videos with the video's lab and behaviour list.

    The annotation's own lab column is replaced by the metadata's.
    """
    meta = videos_raw.select("video_id", "lab_id", "behaviors_labeled")
    return annotations.drop("lab_id").join(meta, "video_id").select(
        "video_id",
        "lab_id",
        "behaviors_labeled",
        F.col("agent_id").cast("int").alias("agent_id"),
        F.col("target_id").cast("int").alias("target_id"),
        "action",
        F.col("start_frame").cast("bigint").alias("start_frame"),
        F.col("stop_frame").cast("bigint").alias("stop_frame"),
    )


def conform_intervals(predictions: DataFrame) -> DataFrame:
    """Predicted intervals with integer animal ids (NULL when unreadable)."""
    return predictions.select(
        F.col("pred_id").cast("bigint").alias("pred_id"),
        "run_id",
        F.col("video_id").cast("bigint").alias("video_id"),
        mouse_number(F.col("agent_id")).alias("agent_id"),
        mouse_number(F.col("target_id")).alias("target_id"),
        "action",
        F.col("start_frame").cast("bigint").alias("start_frame"),
        F.col("stop_frame").cast("bigint").alias("stop_frame"),
    )


def read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_intervals(read_table(spark, data_dir, "predictions"))


# --------------------------------------------------------------------------
# legacy frame labels

LEGACY_RAW_COLUMNS = ["video", "Frame", "agent", "target", "Behaviour"]
LEGACY_COLUMNS = ["source_file", "video_id", "frame", "agent_id", "target_id", "behavior"]


def legacy_row_valid() -> F.Column:
    """A legacy row is valid with an all-digit video and a finite numeric frame."""
    video = F.trim(F.col("video"))
    frame_num = F.col("Frame").try_cast("double")
    finite = frame_num.isNotNull() & ~F.isnan(frame_num) & (F.abs(frame_num) < F.lit(9.0e18))
    return F.coalesce(video.rlike(r"^[0-9]+$") & video.try_cast("bigint").isNotNull() & finite, F.lit(False))


def legacy_label_columns(valid: F.Column) -> list[F.Column]:
    """The standard columns of legacy rows; only valid ones have a video and a frame, its number rounded down."""
    return [
        F.when(valid, F.trim(F.col("video")).try_cast("bigint")).alias("video_id"),
        F.when(valid, F.floor(F.col("Frame").try_cast("double"))).cast("bigint").alias("frame"),
        mouse_number(F.col("agent")).alias("agent_id"),
        mouse_number(F.col("target")).alias("target_id"),
        F.col("Behaviour").alias("behavior"),
    ]


def legacy_validity(legacy: DataFrame) -> DataFrame:
    """Legacy rows in the standard columns with a ``valid`` flag."""
    valid = legacy_row_valid()
    return legacy.select("source_file", *legacy_label_columns(valid), valid.alias("valid"), "file_mtime")


def conform_legacy_labels(legacy: DataFrame) -> DataFrame:
    """Valid legacy rows in the standard frame-label shape, repeats kept."""
    return legacy_validity(legacy).where("valid").select(*LEGACY_COLUMNS)


def legacy_file_report(legacy: DataFrame) -> DataFrame:
    """Rows read, rows valid and success rate per source file."""
    return (
        legacy_validity(legacy)
        .groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("rows_read"),
            F.count_if("valid").alias("rows_valid"),
        )
        .withColumn("success_rate", F.col("rows_valid") / F.col("rows_read"))
    )


def latest_legacy_labels(legacy: DataFrame) -> DataFrame:
    """Conformed rows of the newest file (greatest mtime, then greatest name)."""
    newest = legacy.agg(
        F.max(F.struct("file_mtime", "source_file")).alias("newest")
    ).select(F.col("newest.source_file").alias("source_file"))
    return conform_legacy_labels(legacy.join(F.broadcast(newest), "source_file"))
