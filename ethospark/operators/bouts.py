"""From decided frames to behaviour bouts, and numbering of submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ethospark.operators.scan import with_previous, with_running_max
from ethospark.sources.storage import checkpointed

PAIR = ["video_id", "agent_id", "target_id"]
BOUT_KEY = PAIR + ["action", "start_frame"]


def frames_to_bouts(decided: DataFrame, gap: int = 20, min_duration: int = 1,
                    frame_col: str = "video_frame") -> DataFrame:
    """Merge each pair's decided frames into bouts.

    Taken in frame order per pair, a frame continues the bout of the
    previous decided frame when both have the same action and the step is
    at most ``gap``; any frame of another action in between ends the bout.
    """
    d = decided.select(*PAIR, F.col(frame_col).alias("frame"), "action")
    d = with_previous(d, PAIR, "frame", ["action"])
    starts = (
        F.col("prev_frame").isNull()
        | (F.col("prev_action") != F.col("action"))
        | ((F.col("frame") - F.col("prev_frame")) > gap)
    )
    d = d.withColumn("_start", F.when(starts, F.col("frame")))
    d = with_running_max(d, PAIR, "frame", "_start", "_bout")
    bouts = d.groupBy(*PAIR, "action", "_bout").agg(
        F.min("frame").alias("start_frame"),
        F.max("frame").alias("_last"),
        F.count(F.lit(1)).alias("n_frames"),
    )
    return bouts.where(F.col("_last") - F.col("start_frame") + 1 >= min_duration).select(
        *PAIR, "action", "start_frame", (F.col("_last") + 1).alias("stop_frame"), "n_frames"
    )


def split_long_bouts(bouts: DataFrame, max_len: int = 200, keys: list[str] = PAIR) -> DataFrame:
    """Cut bouts, told apart by ``keys``, into consecutive pieces of at most ``max_len`` frames."""
    starts = F.sequence(F.col("start_frame"), F.col("stop_frame") - 1, F.lit(max_len).cast("bigint"))
    pieces = bouts.where(F.col("start_frame") < F.col("stop_frame")).select(
        *keys, "action", "stop_frame", F.posexplode(starts).alias("piece", "s")
    )
    return pieces.select(
        *keys, "action",
        F.col("s").alias("start_frame"),
        F.least(F.col("s") + max_len, F.col("stop_frame")).alias("stop_frame"),
        F.col("piece").cast("int").alias("piece"),
    )


def number_rows(df: DataFrame, order: list[str], name: str = "row_id") -> DataFrame:
    """Dense 0-based ``name`` in ``order``, computed without a single-task window.

    The rows are range-partitioned and sorted, each row's position inside
    its partition is read from ``monotonically_increasing_id`` (whose lower
    33 bits count rows within a partition), and partitions are shifted by
    the row counts of earlier partitions.
    """
    ordered = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    ordered = checkpointed(ordered)
    inner = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_off"))
    return ordered.join(F.broadcast(offsets), "_pid").select(
        (F.col("_off") + inner).alias(name), *df.columns
    )
