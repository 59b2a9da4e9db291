"""Reports on bouts, contact and track gaps, with values worked out by hand."""

from __future__ import annotations

from ethospark.operators import reports as R

INTERVAL = "source string, run_id string, video_id long, agent_id int, target_id int, action string, start_frame long, stop_frame long"
CENTER = "video_id long, mouse_id int, frame long, x double, y double"


def intervals(spark, rows):
    return spark.createDataFrame([("r", "r", 1, a, t, act, s, e) for a, t, act, s, e in rows], INTERVAL)


def test_bouts_bridge_steps_up_to_the_gap(spark):
    rows = [(1, 2, "chase", 0, 10), (1, 2, "chase", 29, 40), (1, 2, "chase", 29, 40), (1, 3, "chase", 0, 10), (1, 3, "chase", 30, 450),
            (None, 2, "chase", 0, 9), (1, 2, "chase", 5, 5)]
    r = R.bout_lengths_by_action(intervals(spark, rows)).collect()
    assert [tuple(x) for x in r] == [("r", "chase", 5, 3, 1, 5, 94.0, 10, 20, 40, 200, 200, 200)]


def test_transitions_follow_merged_bouts(spark):
    rows = [(1, 2, "chase", 0, 10), (1, 2, "chase", 10, 20), (1, 2, "attack", 15, 30), (1, 2, "chase", 40, 50), (2, 1, "chase", 60, 70)]
    got = {(r["from_action"], r["to_action"]): (r["n"], r["share"], r["mean_gap"]) for r in R.behavior_transitions(intervals(spark, rows)).collect()}
    assert got == {("chase", "attack"): (1, 1.0, -5.0), ("attack", "chase"): (1, 1.0, 10.0)}


def test_ethogram_counts_frames_once(spark):
    rows = [(1, 2, "chase", 0, 10), (1, 3, "chase", 5, 20), (1, 1, "rear", 0, 5)]
    videos = spark.createDataFrame([(1, 10.0)], "video_id long, frames_per_second double")
    got = {(r["mouse_id"], r["role"], r["action"]): (r["n_bouts"], r["n_frames"], r["n_partners"], r["seconds"])
           for r in R.ethogram_report(intervals(spark, rows), videos).collect()}
    assert got == {(1, "agent", "chase"): (1, 20, 2, 2.0), (2, "target", "chase"): (1, 10, 1, 1.0), (3, "target", "chase"): (1, 15, 1, 1.5),
                   (1, "agent", "rear"): (1, 5, 0, 0.5), (1, "target", "rear"): (1, 5, 0, 0.5)}


def test_gaps_count_the_videos_frames(spark):
    rows = [(1, 1, 1, 0.0, 0.0), (1, 1, 8, 0.0, 0.0), (1, 1, 3, None, 1.0)] + [(1, 2, f, 1.0, 1.0) for f in (1, 2, 3, 7, 8)] + [(2, 1, 4, None, None)]
    got = {(r["video_id"], r["mouse_id"]): tuple(r)[2:] for r in R.track_gap_report(spark.createDataFrame(rows, CENTER)).collect()}
    assert got == {(1, 1): (5, 3, 2, 0.6, 3), (1, 2): (5, 0, 0, 0.0, 0), (2, 1): (1, 1, 0, 1.0, 1)}


def test_proximity_is_symmetric_and_lists_empty_bands(spark):
    rows = [(1, 1, f, 0.0, 0.0) for f in range(4)] + [(1, 2, 0, 49.9, 0.0), (1, 2, 1, 50.0, 0.0), (1, 2, 2, 300.0, 400.0), (1, 2, 3, None, 0.0), (1, 3, 9, 0.0, 0.0)]
    r = R.pair_proximity_profile(spark.createDataFrame(rows, CENTER)).collect()
    assert len(r) == 30
    for pair in ((1, 2), (2, 1)):
        assert [x["n_frames"] for x in sorted(r, key=lambda x: x["band"]) if (x["agent_id"], x["target_id"]) == pair] == [1, 1, 0, 0, 1]
    assert {x["share"] for x in r if 3 in (x["agent_id"], x["target_id"])} == {0.0}


def test_long_behaviour_lists_parse(spark):
    import json

    from pyspark.sql import functions as F

    from ethospark.functions.allowlist import parse_behaviours

    long = json.dumps([f"mouse1,mouse2,action{i}" for i in range(20_000)])
    bad = [long[:-5], long.replace('"', "'"), long[:-1] + ",]", long[:-1] + ",1]", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate([long, " [ ] ", *bad])], "i int, t string")
    sizes = {r["i"]: r["n"] for r in df.select("i", F.size(parse_behaviours(F.col("t"))).alias("n")).collect()}
    assert sizes[0] == 20_000 and sizes[1] == 0
    assert all(sizes[i] in (None, -1) for i in range(2, 8))


def test_power_one_keeps_balanced_weights(spark):
    from ethospark.operators import balance

    rows = spark.createDataFrame([(0,)] * 8 + [(1,)] * 2, "class_id int")
    assert [r["weight"] for r in balance.power_weights(rows, 1.0).orderBy("class_id").limit(2).collect()] == [0.625, 2.5]
