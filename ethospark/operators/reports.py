"""Reports on behaviour bouts, social contact and the quality of tracks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAIR = ["video_id", "agent_id", "target_id"]


def merged_ranges(ranges: DataFrame, keys: list[str], gap: int = 0) -> DataFrame:
    """Per key, the ranges [start_frame, stop_frame) joined where they are at most ``gap`` frames apart.

    Repeated ranges change nothing; ranges without frames must be left out before.
    """
    distinct = ranges.select(*keys, "start_frame", "stop_frame").distinct()
    order = Window.partitionBy(*keys).orderBy("start_frame", "stop_frame")
    before = F.max("stop_frame").over(order.rowsBetween(Window.unboundedPreceding, -1))
    fresh = (before.isNull() | (F.col("start_frame") > before + gap)).cast("int")
    numbered = distinct.withColumn("_new", fresh).withColumn("_run", F.sum("_new").over(order))
    return numbered.groupBy(*keys, "_run").agg(
        F.min("start_frame").alias("start_frame"), F.max("stop_frame").alias("stop_frame")
    ).drop("_run")


def with_frames(intervals: DataFrame) -> DataFrame:
    """Intervals of known animals that hold a frame."""
    known = F.col("agent_id").isNotNull() & F.col("target_id").isNotNull()
    return intervals.where(known & (F.col("start_frame") < F.col("stop_frame")))


def bout_lengths_by_action(intervals: DataFrame, gap: int = 20, max_len: int = 200) -> DataFrame:
    """Lengths of each run's bouts after merging and cutting, per action.

    ``gap`` is the largest step between two covered frames of one bout, so
    ranges may have ``gap`` - 1 free frames between them.
    """
    rows = with_frames(intervals)
    merged = merged_ranges(rows, ["run_id", *PAIR, "action"], gap - 1)
    length = F.col("stop_frame") - F.col("start_frame")
    # all pieces but the last have the full length, so they are counted, not generated
    full, rest = F.floor(length / max_len), length % max_len
    pieces = merged.select("run_id", "action", F.explode(F.array(
        F.struct(F.lit(max_len).cast("bigint").alias("length"), full.alias("n")),
        F.struct(rest.alias("length"), (rest > 0).cast("bigint").alias("n")),
    )).alias("p")).where("p.n > 0").groupBy("run_id", "action", "p.length").agg(F.sum("p.n").alias("n"))
    order = Window.partitionBy("run_id", "action")
    ranked = pieces.withColumn("below", F.sum("n").over(order.orderBy("length"))).withColumn("total", F.sum("n").over(order))

    def reached(percent: int) -> Column:
        return F.min(F.when(F.col("below") * 100 >= F.col("total") * percent, F.col("length"))).alias(f"p{percent}")

    lengths = ranked.groupBy("run_id", "action").agg(
        F.sum("n").alias("n_bouts"), (F.sum(F.col("length") * F.col("n")) / F.sum("n")).alias("mean"), F.min("length").alias("min"),
        *map(reached, (25, 50, 75, 90)), F.max("length").alias("max"))
    counts = rows.groupBy("run_id", "action").agg(F.count(F.lit(1)).alias("n_intervals"))
    cuts = merged.groupBy("run_id", "action").agg(F.count(F.lit(1)).alias("n_merged"), F.count_if(length > max_len).alias("n_cut"))
    return counts.join(cuts, ["run_id", "action"]).join(lengths, ["run_id", "action"]).select(
        "run_id", "action", "n_intervals", "n_merged", "n_cut", "n_bouts", "mean", "min", "p25", "p50", "p75", "p90", "max")


def behavior_transitions(intervals: DataFrame) -> DataFrame:
    """How often one behaviour of a pair is followed by another, per source.

    ``intervals`` has the columns source, video_id, agent_id, target_id,
    action, start_frame and stop_frame.  Touching or overlapping intervals of
    one action are one bout.
    """
    bouts = merged_ranges(with_frames(intervals), ["source", *PAIR, "action"])
    order = Window.partitionBy("source", *PAIR).orderBy("start_frame", "stop_frame", "action")
    steps = bouts.select(
        "source", F.col("action").alias("from_action"), F.lead("action").over(order).alias("to_action"),
        (F.lead("start_frame").over(order) - F.col("stop_frame")).alias("gap"),
    ).where(F.col("gap").isNotNull())
    counts = steps.groupBy("source", "from_action", "to_action").agg(F.count(F.lit(1)).alias("n"), F.avg("gap").alias("mean_gap"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("source", "from_action"))
    return counts.select("source", "from_action", "to_action", "n", share.alias("share"), "mean_gap")


def ethogram_report(intervals: DataFrame, videos: DataFrame) -> DataFrame:
    """How often and how long each animal did (agent) or received (target) each behaviour."""
    sides = with_frames(intervals).select("source", "video_id", "action", "start_frame", "stop_frame", F.explode(F.array(
        F.struct(F.col("agent_id").alias("mouse_id"), F.col("target_id").alias("other"), F.lit("agent").alias("role")),
        F.struct(F.col("target_id").alias("mouse_id"), F.col("agent_id").alias("other"), F.lit("target").alias("role")),
    )).alias("s")).select("source", "video_id", "action", "start_frame", "stop_frame", "s.*")
    keys = ["source", "video_id", "mouse_id", "role", "action"]
    frames = merged_ranges(sides, keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_bouts"), F.sum(F.col("stop_frame") - F.col("start_frame")).alias("n_frames"))
    partners = sides.groupBy(*keys).agg(
        F.count_distinct(F.when(F.col("other") != F.col("mouse_id"), F.col("other"))).alias("n_partners"))
    rate = videos.select("video_id", F.when(F.col("frames_per_second") > 0, F.col("frames_per_second")).alias("_fps"))
    return frames.join(partners, keys).join(rate, "video_id", "left").select(
        *keys, "n_bouts", "n_frames", "n_partners", (F.col("n_frames") / F.col("_fps")).alias("seconds"))


def track_gap_report(centers: DataFrame) -> DataFrame:
    """Frames of each animal's track that filling had to supply, and the longest run of them.

    A track has a row for each frame in which any animal of the video has a
    centre.  An animal's known centres cut these frames into runs of
    filled ones; a run's length is the number of the video's frames between two
    known ones, read from the frames' positions.
    """
    from ethospark.operators.pose import frame_positions

    positions = frame_positions(centers)
    total = positions.groupBy("video_id").agg(F.count(F.lit(1)).alias("n_frames"))
    real = F.col("x").isNotNull() & F.col("y").isNotNull() & ~F.isnan("x") & ~F.isnan("y")
    rows = centers.select("video_id", "mouse_id", "frame", real.alias("known"))
    animals = rows.groupBy("video_id", "mouse_id").agg(F.count(F.lit(1)).alias("seen"), F.count_if("known").alias("n_known"))
    known = rows.where("known").join(positions, ["video_id", "frame"]).select("video_id", "mouse_id", "pos")
    # the places before the first frame and after the last one also end a run
    ends = animals.join(total, "video_id").select(
        "video_id", "mouse_id", F.explode(F.array(F.lit(-1).cast("bigint"), F.col("n_frames"))).alias("pos"))
    order = Window.partitionBy("video_id", "mouse_id").orderBy("pos")
    runs = known.unionByName(ends).withColumn("run", F.col("pos") - F.lag("pos").over(order) - 1)
    longest = runs.groupBy("video_id", "mouse_id").agg(F.max("run").alias("longest_run"))
    filled = F.col("n_frames") - F.col("n_known")
    return animals.join(total, "video_id").join(longest, ["video_id", "mouse_id"]).select(
        "video_id", "mouse_id", "n_frames", filled.alias("n_filled"), (F.col("n_frames") - F.col("seen")).alias("n_unseen"),
        (filled / F.col("n_frames")).alias("filled_share"), "longest_run")


def pair_proximity_profile(centers: DataFrame, edges: tuple[float, ...] = (50.0, 100.0, 200.0, 400.0)) -> DataFrame:
    """Frames that each ordered pair of animals spends within each band of distances.

    Bands end before the next edge; the last one has no end.  Each unordered
    pair is measured once and reported both ways.
    """
    lower, upper = [0.0, *edges], [*edges, None]
    animals = centers.select("video_id", "mouse_id").distinct()
    one = animals.select("video_id", F.col("mouse_id").alias("a"))
    other = animals.select("video_id", F.col("mouse_id").alias("b"))
    bands = F.explode(F.array(*[
        F.struct(F.lit(i).alias("band"), F.lit(lo).alias("min_distance"), F.lit(hi).cast("double").alias("max_distance"))
        for i, (lo, hi) in enumerate(zip(lower, upper))])).alias("band")
    grid = one.join(other, "video_id").where("a < b").select("video_id", "a", "b", bands).select("video_id", "a", "b", "band.*")
    points = centers.where("x is not null and y is not null and not isnan(x) and not isnan(y)")
    first = points.select("video_id", "frame", F.col("mouse_id").alias("a"), F.col("x").alias("ax"), F.col("y").alias("ay"))
    second = points.select("video_id", "frame", F.col("mouse_id").alias("b"), F.col("x").alias("bx"), F.col("y").alias("by"))
    distance = F.sqrt(F.pow(F.col("ax") - F.col("bx"), 2) + F.pow(F.col("ay") - F.col("by"), 2))
    band = sum(((distance >= e).cast("int") for e in edges), F.lit(0))
    counts = first.join(second, ["video_id", "frame"]).where("a < b").groupBy("video_id", "a", "b", band.alias("band")).agg(
        F.count(F.lit(1)).alias("n_frames"))
    full = grid.join(counts, ["video_id", "a", "b", "band"], "left").fillna(0, ["n_frames"])
    shared = F.sum("n_frames").over(Window.partitionBy("video_id", "a", "b"))
    measured = full.withColumn("share", F.when(shared > 0, F.col("n_frames") / shared).otherwise(F.lit(0.0)))
    ways = F.explode(F.array(F.struct(F.col("a").alias("agent_id"), F.col("b").alias("target_id")),
                             F.struct(F.col("b").alias("agent_id"), F.col("a").alias("target_id")))).alias("w")
    return measured.select("*", ways).select(
        "video_id", "w.agent_id", "w.target_id", "band", "min_distance", "max_distance", "n_frames", "share")
