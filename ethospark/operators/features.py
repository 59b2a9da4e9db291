"""Per-frame features of an (agent, target) pair: 26 values.

Slots 0-7 are positions, distance and bearing (a missing animal sits at
the origin), 8-11 are zero, 12-21 are the agent's speed and acceleration
statistics around the frame, 22-25 repeat distance and bearing only when
both animals are tracked.

Kinematics run over rows of a track in position order.  Tracks are cut
into chunks of ``CHUNK`` rows, each chunk carrying copies of the
``HALO`` rows on either side, so the rolling window never needs a whole
track in one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ethospark.functions.vocab import N_FEATURES
from ethospark.operators.pose import frame_positions

CHUNK = 4096
HALO = 5
KIN_NAMES = [
    "speed_mean", "speed_std", "speed_max", "speed_min", "speed_median",
    "accel_mean", "accel_std", "accel_max", "accel_min", "accel_median",
]


def _with_stats(df: DataFrame, values: list[str], names: list[str]) -> DataFrame:
    """Add mean, sample std, max, min and median of the non-null columns
    ``values`` as ``names`` (0 when there are too few), and drop ``values``.

    Each intermediate is its own projection, so it is computed once per row
    rather than once per use.  Dropping nulls by ``array_compact`` also keeps the code that
    Spark generates short: the JVM never compiles methods over 8000 bytes.
    """
    zero = F.lit(0.0)
    df = df.withColumns({
        "_sum": sum((F.coalesce(v, zero) for v in values), zero),
        "_srt": F.sort_array(F.array_compact(F.array(*values))),
    }).withColumn("_n", F.size("_srt"))
    n = F.col("_n")
    df = df.withColumn("_mean", F.when(n > 0, F.col("_sum") / n))
    df = df.withColumn("_sq", sum((F.coalesce((F.col(v) - F.col("_mean")) * (F.col(v) - F.col("_mean")), zero) for v in values), zero))

    def ranked(i: F.Column) -> F.Column:
        return F.get("_srt", i.cast("int"))

    half = F.floor(n / 2)
    median = F.when(n % 2 == 1, ranked(half)).otherwise((ranked(half - 1) + ranked(half)) / 2)
    has = n > 0
    stats = [
        F.when(has, F.col("_mean")).otherwise(zero),
        F.when(n > 1, F.sqrt(F.col("_sq") / (n - 1))).otherwise(zero),
        F.when(has, ranked(n - 1)).otherwise(zero),
        F.when(has, ranked(F.lit(0))).otherwise(zero),
        F.when(has, median).otherwise(zero),
    ]
    return df.withColumns(dict(zip(names, stats))).drop(*values, "_n", "_sum", "_srt", "_mean", "_sq")


def kinematic_features(tracks: DataFrame) -> DataFrame:
    """Speed and acceleration statistics over rows i-5..i+5 of each track."""
    pos = frame_positions(tracks)
    t = tracks.join(pos, ["video_id", "frame"])
    chunk = F.floor(F.col("pos") / CHUNK).cast("bigint")
    r = F.col("pos") % CHUNK
    copies = F.filter(
        F.array(
            F.struct(chunk.alias("c"), F.lit(True).alias("core")),
            F.when(r < HALO, F.struct((chunk - 1).alias("c"), F.lit(False).alias("core"))),
            F.when(r >= CHUNK - HALO, F.struct((chunk + 1).alias("c"), F.lit(False).alias("core"))),
        ),
        lambda s: s.isNotNull(),
    )
    spread = t.select("*", F.explode(copies).alias("_copy")).select(
        "video_id", "mouse_id", "frame", "x", "y", "pos",
        F.col("_copy.c").alias("_chunk"), F.col("_copy.core").alias("_core"),
    )
    w = Window.partitionBy("video_id", "mouse_id", "_chunk").orderBy("pos")

    # the way from the row before; the window of a row holds the ten between rows i-5 and i+5
    dx, dy = F.col("x") - F.lag("x").over(w), F.col("y") - F.lag("y").over(w)
    moved = spread.select("*", dx.alias("_dx"), dy.alias("_dy")).withColumn(
        "_moved", F.sqrt(F.col("_dx") ** 2 + F.col("_dy") ** 2))
    speed = [f"_speed{i}" for i in range(2 * HALO)]
    accel = [f"_accel{i}" for i in range(2 * HALO - 1)]
    pts = moved.select(
        "video_id", "mouse_id", "frame", "x", "y", "_core",
        *[F.lead("_moved", i - HALO + 1).over(w).alias(name) for i, name in enumerate(speed)],
    ).where("_core").drop("_core")
    pts = pts.withColumns({name: F.col(after) - F.col(before) for name, before, after in zip(accel, speed, speed[1:])})
    pts = _with_stats(pts, speed, KIN_NAMES[:5])
    pts = _with_stats(pts, accel, KIN_NAMES[5:])
    return pts.select("video_id", "mouse_id", "frame", "x", "y", *KIN_NAMES)


def frame_animals(kin: DataFrame) -> DataFrame:
    """(video_id, frame, animals): the tracked animals at each frame.

    ``animals`` is an array of (mouse_id, x, y, kin) with ``kin`` the ten
    kinematic statistics, or null for plain tracks, which have none; its length is
    bounded by the animals of a video.
    """
    measured = KIN_NAMES[0] in kin.columns
    stats = F.array(*[F.col(n) for n in KIN_NAMES]) if measured else F.lit(None).cast("array<double>")
    return kin.groupBy("video_id", "frame").agg(
        F.collect_list(F.struct("mouse_id", "x", "y", stats.alias("kin"))).alias("animals")
    )


def _pick(animals, mouse) -> F.Column:
    """The first record of ``mouse``, else null; by its position, as this compiles into generated code and a filter does not."""
    return F.get(animals, F.array_position(animals["mouse_id"], mouse).cast("int") - 1)


def with_frame_parts(keys: DataFrame, animals: DataFrame, kin_animal: str | None = None) -> DataFrame:
    """Join candidate keys (video_id, frame, agent_id, target_id) to their frame.

    Adds the agent and target records, ``has_tracking`` and the spatial and
    interaction columns.  ``kin_animal`` names a fixed animal whose
    kinematics replace the agent's (for parity checks).
    """
    j = keys.join(animals, ["video_id", "frame"], "left")
    ag = _pick(F.col("animals"), F.col("agent_id"))
    tg = _pick(F.col("animals"), F.col("target_id"))
    kin_src = ag if kin_animal is None else _pick(F.col("animals"), F.lit(int(kin_animal)))
    j = j.withColumn("_ag", ag).withColumn("_tg", tg).withColumn("_kin", kin_src["kin"])
    ax = F.coalesce(F.col("_ag.x"), F.lit(0.0))
    ay = F.coalesce(F.col("_ag.y"), F.lit(0.0))
    tx = F.coalesce(F.col("_tg.x"), F.lit(0.0))
    ty = F.coalesce(F.col("_tg.y"), F.lit(0.0))
    dx, dy = tx - ax, ty - ay
    j = j.withColumns({
        "ax": ax, "ay": ay, "tx": tx, "ty": ty,
        "distance": F.sqrt(dx * dx + dy * dy),
        "angle": F.atan2(dy, dx),
    })
    j = j.withColumns({
        "angle_sin": F.sin("angle"),
        "angle_cos": F.cos("angle"),
        "has_tracking": F.col("animals").isNotNull(),
        "both_present": F.col("_ag").isNotNull() & F.col("_tg").isNotNull(),
    })
    return j


def spatial_columns(parts: DataFrame) -> DataFrame:
    return parts.select(
        "video_id", "frame", "agent_id", "target_id",
        "ax", "ay", "tx", "ty", "distance", "angle", "angle_sin", "angle_cos",
    )


def interaction_columns(parts: DataFrame) -> DataFrame:
    both = F.col("both_present")
    zero = F.lit(0.0)
    return parts.select(
        "video_id", "frame", "agent_id", "target_id", "both_present",
        *[F.when(both, F.col(c)).otherwise(zero).alias(c) for c in ("distance", "angle", "angle_sin", "angle_cos")],
    )


def feature_vector(parts: DataFrame) -> F.Column:
    """The 26-value array of a joined key (all zeros without tracking)."""
    zero = F.lit(0.0)
    both = F.col("both_present")
    kin = F.coalesce(F.col("_kin"), F.array(*[zero] * 10))
    vec = F.array(
        F.col("ax"), F.col("ay"), F.col("tx"), F.col("ty"),
        F.col("distance"), F.col("angle"), F.col("angle_sin"), F.col("angle_cos"),
        zero, zero, zero, zero,
        *[kin[i] for i in range(10)],
        *[F.when(both, F.col(c)).otherwise(zero) for c in ("distance", "angle", "angle_sin", "angle_cos")],
    )
    return F.when(F.col("has_tracking"), vec).otherwise(F.array(*[zero] * N_FEATURES))


def frame_features(keys: DataFrame, animals: DataFrame, kin_animal: str | None = None) -> DataFrame:
    """(keys..., features, has_tracking) for candidate keys."""
    parts = with_frame_parts(keys, animals, kin_animal)
    extra = [c for c in keys.columns if c not in ("video_id", "frame", "agent_id", "target_id")]
    return parts.select(
        "video_id", "frame", "agent_id", "target_id", *extra,
        feature_vector(parts).alias("features"), "has_tracking",
    )
