"""Centre points, gap filling, grids, frame labels and the 26 feature values."""

from __future__ import annotations

import math

import pytest
from helpers import annotations, videos

from ethospark.operators import features as FT
from ethospark.operators import pose as P

POSE = "video_id bigint, frame bigint, mouse_id int, bodypart string, x double, y double, ord bigint"


def pose(spark, rows):
    return spark.createDataFrame(rows, POSE)


def test_centre_fallback_is_first_nose_or_neck(spark):
    rows = [(1, 0, 1, "tail_tip", 1.0, 1.0, 0), (1, 0, 1, "neck", 2.0, 2.0, 1), (1, 0, 1, "nose", 3.0, 3.0, 2)]
    r = P.body_center(pose(spark, rows)).collect()[0]
    assert (r["x"], r["source_part"]) == (2.0, "neck")


def test_null_centre_does_not_fall_back(spark):
    rows = [(1, 0, 1, "nose", 3.0, 3.0, 0), (1, 0, 1, "body_center", None, None, 1)]
    r = P.body_center(pose(spark, rows)).collect()[0]
    assert (r["x"], r["source_part"]) == (None, "body_center")


def test_fill_forward_then_backward_then_zero(spark):
    xs = [None, 3.0, None, 7.0, None]
    rows = [(1, f, 1, "body_center", x, None, f) for f, x in enumerate(xs)]
    tracks = P.build_tracks(P.body_center(pose(spark, rows))).orderBy("frame").collect()
    assert [r["x"] for r in tracks] == [3.0, 3.0, 3.0, 7.0, 7.0]
    assert [r["y"] for r in tracks] == [0.0] * 5


def test_fill_crosses_scan_blocks(spark):
    rows = [(1, 10, 1, "body_center", 5.0, 6.0, 0), (1, 9000, 1, "body_center", None, None, 1),
            (1, 9000, 2, "body_center", 1.0, 1.0, 2)]
    tracks = {(r["mouse_id"], r["frame"]): (r["x"], r["observed"])
              for r in P.build_tracks(P.body_center(pose(spark, rows))).collect()}
    assert tracks[(1, 9000)] == (5.0, True)
    assert tracks[(2, 10)] == (1.0, False)


def test_partial_window_dropped(spark):
    vids = spark.createDataFrame([(1, 1.0, 95.0)], "video_id bigint, frames_per_second double, video_duration_sec double")
    pairs = spark.createDataFrame([(1, 1, 2), (1, 2, 1)], "video_id bigint, agent_id int, target_id int")
    grid = P.frame_grid(vids, pairs)
    assert grid.count() == 180
    assert grid.agg({"frame": "max"}).collect()[0][0] == 89


def test_frame_labels_inclusive(spark):
    ann = annotations(spark, [(1, "lab1", 1, 2, "approach", 10, 20), (1, "lab1", 1, 2, "approach", 5, 5)])
    vids = videos(spark, {1: ["mouse1,mouse2,approach"]})
    labels = P.build_frame_labels(ann, vids).collect()
    long = sorted(r["frame_position"] for r in labels if r["interval_start"] == 10)
    assert len(long) == 11 and long[0] == 0.0 and long[-1] == 1.0
    assert [r["frame"] for r in labels if r["interval_start"] == 5] == [5]


def walk(spark, with_target=True):
    rows = []
    for f in range(5):
        rows.append((1, f, 1, "body_center", 100.0 + f, 200.0 + f, 2 * f))
        if with_target:
            rows.append((1, f, 2, "body_center", 300.0 + f, 400.0 + f, 2 * f + 1))
    tracks = P.build_tracks(P.body_center(pose(spark, rows)))
    return FT.frame_animals(FT.kinematic_features(tracks))


KEYS = "video_id bigint, frame bigint, agent_id int, target_id int"


def test_straight_walk_features(spark):
    keys = spark.createDataFrame([(1, 2, 1, 2)], KEYS)
    v = FT.frame_features(keys, walk(spark)).collect()[0]["features"]
    assert v[:8] == pytest.approx([102, 202, 302, 402, 282.842712, 0.785398, 0.707107, 0.707107], abs=1e-6)
    assert v[8:12] == [0, 0, 0, 0]
    assert v[12:17] == pytest.approx([math.sqrt(2), 0, math.sqrt(2), math.sqrt(2), math.sqrt(2)], abs=1e-6)
    assert v[17:22] == pytest.approx([0] * 5, abs=1e-9)
    assert v[22:26] == pytest.approx(v[4:8])


def test_missing_target_sits_at_origin(spark):
    keys = spark.createDataFrame([(1, 2, 1, 2)], KEYS)
    v = FT.frame_features(keys, walk(spark, with_target=False)).collect()[0]["features"]
    assert v[2:4] == [0, 0]
    assert v[4:6] == pytest.approx([226.291847, -2.038396], abs=1e-6)
    assert v[22:26] == [0, 0, 0, 0]


def test_missing_video_gives_zeros(spark):
    keys = spark.createDataFrame([(9, 2, 1, 2)], KEYS)
    r = FT.frame_features(keys, walk(spark)).collect()[0]
    assert r["features"] == [0.0] * 26 and r["has_tracking"] is False


def test_kinematics_match_slice_definition(spark):
    import random

    rnd = random.Random(3)
    pts = [(rnd.uniform(0, 50), rnd.uniform(0, 50)) for _ in range(30)]
    rows = [(1, f, 1, "body_center", x, y, f) for f, (x, y) in enumerate(pts)]
    kin = {r["frame"]: r for r in FT.kinematic_features(P.build_tracks(P.body_center(pose(spark, rows)))).collect()}
    for i in (0, 3, 15, 29):
        sl = pts[max(0, i - 5): i + 6]
        sp = [math.dist(sl[j], sl[j + 1]) for j in range(len(sl) - 1)]
        ac = [sp[j + 1] - sp[j] for j in range(len(sp) - 1)]
        mean = sum(sp) / len(sp)
        std = math.sqrt(sum((s - mean) ** 2 for s in sp) / (len(sp) - 1))
        srt = sorted(ac)
        med = (srt[len(srt) // 2] if len(srt) % 2 else (srt[len(srt) // 2 - 1] + srt[len(srt) // 2]) / 2)
        assert kin[i]["speed_mean"] == pytest.approx(mean)
        assert kin[i]["speed_std"] == pytest.approx(std)
        assert kin[i]["accel_median"] == pytest.approx(med)
        assert kin[i]["accel_max"] == pytest.approx(max(ac))


def test_centres_are_grouped_without_a_sort(spark):
    rows = [(1, 0, 1, "nose", 3.0, 3.0, 0), (1, 0, 1, "body_center", 4.0, 5.0, 1)]
    centres = P.body_center(pose(spark, rows)).drop("source_part")
    plan = centres._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
    assert [tuple(r) for r in centres.collect()] == [(1, 1, 0, 4.0, 5.0)]


def test_code_of_kinematics_is_short_enough_to_be_compiled(spark):
    """The JVM interprets methods over 8000 bytes, which takes several times as long."""
    tracks = spark.createDataFrame([(1, 1, 0, 0.0, 0.0)], "video_id bigint, mouse_id int, frame bigint, x double, y double")
    adaptive = "spark.sql.adaptive.enabled"
    spark.conf.set(adaptive, "false")  # a plan that adapts generates its code only as it runs
    try:
        stages = FT.kinematic_features(tracks)._jdf.queryExecution().debug().codegenToSeq()
    finally:
        spark.conf.unset(adaptive)
    assert stages.length() > 0
    assert max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.length())) < 8000
