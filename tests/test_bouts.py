"""Bout merging, cutting and numbering."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from ethospark.operators.bouts import frames_to_bouts, number_rows, split_long_bouts

SCHEMA = "video_id bigint, agent_id int, target_id int, video_frame bigint, action string"


def decided(spark, frames):
    return spark.createDataFrame([(1, 1, 2, f, a) for f, a in frames], SCHEMA)


def spans(df):
    return sorted((r["action"], r["start_frame"], r["stop_frame"]) for r in df.collect())


def test_gap_boundary(spark):
    out = frames_to_bouts(decided(spark, [(0, "attack"), (1, "attack"), (21, "attack"), (42, "attack")]))
    assert spans(out) == [("attack", 0, 22), ("attack", 42, 43)]


def test_other_action_ends_bout(spark):
    out = frames_to_bouts(decided(spark, [(0, "attack"), (5, "chase"), (10, "attack")]))
    assert spans(out) == [("attack", 0, 1), ("attack", 10, 11), ("chase", 5, 6)]


def test_min_duration(spark):
    out = frames_to_bouts(decided(spark, [(0, "attack"), (2, "attack"), (40, "attack")]), min_duration=2)
    assert spans(out) == [("attack", 0, 3)]


def test_long_bout_pieces(spark):
    bouts = spark.createDataFrame([(1, 1, 2, "attack", 0, 450)],
                                  "video_id bigint, agent_id int, target_id int, action string, start_frame bigint, stop_frame bigint")
    out = split_long_bouts(bouts)
    assert spans(out) == [("attack", 0, 200), ("attack", 200, 400), ("attack", 400, 450)]


def test_bouts_across_scan_blocks(spark):
    frames = [(f, "attack") for f in range(4000, 4200, 10)]
    out = frames_to_bouts(decided(spark, frames))
    assert spans(out) == [("attack", 4000, 4191)]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 9000), st.sampled_from(["attack", "chase"])), min_size=1, max_size=40,
                unique_by=lambda t: t[0]))
def test_bouts_cover_frames_without_overlap(spark, frames):
    bouts = frames_to_bouts(decided(spark, frames), gap=20)
    pieces = split_long_bouts(bouts, max_len=7).collect()
    covered = {}
    for r in pieces:
        assert 0 < r["stop_frame"] - r["start_frame"] <= 7
        for f in range(r["start_frame"], r["stop_frame"]):
            assert f not in covered
            covered[f] = r["action"]
    for f, a in frames:
        assert covered[f] == a


def test_dense_row_numbers(spark):
    df = spark.range(0, 5000).selectExpr("id % 7 as a", "id as b").repartition(5)
    out = number_rows(df, ["a", "b"]).collect()
    got = sorted((r["row_id"], r["a"], r["b"]) for r in out)
    want = sorted((i, a, b) for i, (a, b) in enumerate(sorted((x % 7, x) for x in range(5000))))
    assert got == want
