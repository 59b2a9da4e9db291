"""Pose reshaping: centre points, gap-filled tracks, animal pairs, frame grids.

Per-track scans (fills, running positions) work inside fixed frame blocks
and carry values between blocks through a small table with one row per
block, so one very long recording is processed by many tasks instead of
one window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ethospark.functions.allowlist import allowed_keys
from ethospark.functions.vocab import is_body_part

# Frames per block of a track scan.
TRACK_BLOCK = 4096


def _blk(frame) -> F.Column:
    return F.floor(frame / F.lit(TRACK_BLOCK)).cast("bigint")


def body_center(pose: DataFrame) -> DataFrame:
    """One centre point per (video_id, mouse_id, frame).

    The first body_center row by ``ord``; else the first nose or neck row;
    else the first row of any part.  A NULL centre does not fall back.
    """
    part = F.col("bodypart")
    priority = F.when(part == "body_center", 0).when(part.isin("nose", "neck"), 1).otherwise(2)
    # one number to order by, and one aggregate per column: so numbers alone are grouped without a sort
    place = priority.cast("bigint") * F.lit(2**60) + F.coalesce("ord", F.lit(-1))
    return pose.groupBy("video_id", "mouse_id", "frame").agg(
        F.min_by("x", place).alias("x"), F.min_by("y", place).alias("y"), F.min_by("bodypart", place).alias("source_part"))


def fill_gaps(df: DataFrame, keys: list[str], order: str, cols: list[str]) -> DataFrame:
    """Fill each column: own value, else nearest earlier, else nearest later, else 0.

    Inside a block the fills are running ``last(ignorenulls)`` in both
    directions; across blocks the last and first non-null value of every
    block is carried through a per-block table.
    """
    part = keys + ["_blk"]
    blocked = df.withColumn("_blk", _blk(F.col(order))).repartition(*part)
    fwd = Window.partitionBy(*part).orderBy(F.col(order).asc()).rowsBetween(Window.unboundedPreceding, 0)
    bwd = Window.partitionBy(*part).orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, 0)
    for c in cols:
        blocked = blocked.withColumn(f"_f_{c}", F.last(c, True).over(fwd)).withColumn(
            f"_b_{c}", F.last(c, True).over(bwd)
        )
    ends = blocked.groupBy(*part).agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(f"_last_{c}") for c in cols],
        *[F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(f"_first_{c}") for c in cols],
    )
    before = Window.partitionBy(*keys).orderBy(F.col("_blk").asc()).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*keys).orderBy(F.col("_blk").desc()).rowsBetween(Window.unboundedPreceding, -1)
    carries = ends.select(
        *part,
        *[F.last(f"_last_{c}", True).over(before).alias(f"_cf_{c}") for c in cols],
        *[F.last(f"_first_{c}", True).over(after).alias(f"_cb_{c}") for c in cols],
    )
    out = blocked.join(carries, part, "left")
    for c in cols:
        out = out.withColumn(
            c,
            F.coalesce(F.col(c), F.col(f"_f_{c}"), F.col(f"_cf_{c}"), F.col(f"_b_{c}"),
                       F.col(f"_cb_{c}"), F.lit(0.0)),
        )
    return out.drop("_blk", *[f"_{p}_{c}" for c in cols for p in ("f", "b", "cf", "cb")])


def build_tracks(centers: DataFrame) -> DataFrame:
    """Every animal of a video at every frame where any animal has a centre.

    Coordinates are filled per animal (see ``fill_gaps``); ``observed``
    marks frames where the animal had its own centre row.
    """
    frames = centers.select("video_id", "frame").distinct()
    animals = centers.select("video_id", "mouse_id").distinct()
    grid = frames.join(animals, "video_id")
    filled = grid.join(
        centers.select("video_id", "mouse_id", "frame", "x", "y", F.lit(True).alias("observed")),
        ["video_id", "mouse_id", "frame"],
        "left",
    ).fillna(False, ["observed"])
    filled = fill_gaps(filled, ["video_id", "mouse_id"], "frame", ["x", "y"])
    return filled.select("video_id", "mouse_id", "frame", "x", "y", "observed")


def frame_positions(tracks: DataFrame) -> DataFrame:
    """(video_id, frame, pos): 0-based position of each frame in its video.

    Rows per block are counted, turned into block offsets over the small
    per-block table, and added to the row number inside the block.
    """
    frames = tracks.select("video_id", "frame", _blk(F.col("frame")).alias("_blk")).repartition("video_id", "_blk").distinct()
    counts = frames.groupBy("video_id", "_blk").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "video_id", "_blk",
        (F.sum("_n").over(Window.partitionBy("video_id").orderBy("_blk")) - F.col("_n")).alias("_off"),
    )
    inner = Window.partitionBy("video_id", "_blk").orderBy("frame")
    return (
        frames.withColumn("_rn", F.row_number().over(inner))
        .join(offsets, ["video_id", "_blk"])
        .select("video_id", "frame", (F.col("_off") + F.col("_rn") - 1).alias("pos"))
    )


def animal_pairs(videos_raw: DataFrame, pose_all: DataFrame) -> DataFrame:
    """Ordered pairs of different animals per video.

    Animals come from tracking rows with exact part names; if they give no
    pair, from the non-null ``mouseN_id`` columns; else animals 1 and 2.
    """
    tracked = (
        pose_all.where(is_body_part(F.col("bodypart")))
        .select("video_id", "mouse_id").distinct()
        .join(videos_raw.select("video_id"), "video_id", "left_semi")
    )
    meta = videos_raw.select(
        "video_id",
        F.explode(F.array(*[F.when(F.col(f"mouse{m}_id").isNotNull(), F.lit(m)) for m in range(1, 5)])).alias("mouse_id"),
    ).where(F.col("mouse_id").isNotNull())
    default = videos_raw.select("video_id", F.explode(F.array(F.lit(1), F.lit(2))).alias("mouse_id"))

    def pairs(animals: DataFrame, source: str) -> DataFrame:
        a = animals.select("video_id", F.col("mouse_id").alias("agent_id"))
        t = animals.select("video_id", F.col("mouse_id").alias("target_id"))
        return a.join(t, "video_id").where(F.col("agent_id") != F.col("target_id")).withColumn(
            "source", F.lit(source)
        )

    from_tracking = pairs(tracked, "tracking")
    from_meta = pairs(meta, "metadata").join(from_tracking.select("video_id"), "video_id", "left_anti")
    first_two = from_tracking.select("video_id").unionByName(from_meta.select("video_id"))
    from_default = pairs(default, "default").join(first_two, "video_id", "left_anti")
    return from_tracking.unionByName(from_meta).unionByName(from_default).select(
        "video_id", F.col("agent_id").cast("int"), F.col("target_id").cast("int"), "source"
    )


def frame_grid(videos_raw: DataFrame, pairs: DataFrame, window: int = 30) -> DataFrame:
    """Every frame of each complete ``window``-frame window, for every pair.

    Pairs meet windows (one row per window) before frames are generated, so
    the join stays at window grain.
    """
    total = F.floor(F.col("frames_per_second") * F.col("video_duration_sec")).cast("bigint")
    n_windows = F.floor(total / F.lit(window)).cast("bigint")
    wins = videos_raw.where(total.isNotNull() & (n_windows > 0)).select(
        "video_id", F.explode(F.sequence(F.lit(0).cast("bigint"), n_windows - 1)).alias("w")
    ).select(
        "video_id",
        (F.col("w") * window).alias("window_start"),
        (F.col("w") * window + window).alias("window_stop"),
    )
    placed = pairs.select("video_id", "agent_id", "target_id").join(wins, "video_id")
    return placed.repartition("video_id", "window_start").select(
        "video_id", "agent_id", "target_id",
        F.explode(F.sequence(F.col("window_start"), F.col("window_stop") - 1)).alias("frame"),
        "window_start", "window_stop",
    )


def labeled_intervals(annotations: DataFrame, videos_raw: DataFrame) -> DataFrame:
    """Annotation rows of known videos whose key is in the video's allow-list."""
    known = annotations.join(videos_raw.select("video_id"), "video_id", "left_semi")
    return known.join(allowed_keys(videos_raw), ["video_id", "agent_id", "target_id", "action"], "left_semi")


def build_frame_labels(annotations: DataFrame, videos_raw: DataFrame) -> DataFrame:
    """One label row per frame of each allowed interval, stop inclusive."""
    return interval_frames(labeled_intervals(annotations, videos_raw))


def interval_frames(intervals: DataFrame, more: list[str] = ()) -> DataFrame:
    """One label row per frame of each interval, stop inclusive, with the columns ``more`` repeated."""
    s, e = F.col("start_frame"), F.col("stop_frame")
    return intervals.where(s <= e).select(
        "video_id",
        F.explode(F.sequence(s, e)).alias("frame"),
        F.col("agent_id").cast("int").alias("agent_id"),
        F.col("target_id").cast("int").alias("target_id"),
        F.col("action").alias("behavior"),
        s.alias("interval_start"),
        e.alias("interval_stop"),
        *more,
    ).withColumn(
        "frame_position",
        (F.col("frame") - F.col("interval_start"))
        / F.greatest(F.lit(1), F.col("interval_stop") - F.col("interval_start")).cast("double"),
    )
