"""Streaming jobs stopped and resumed give the batch results exactly once."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ethospark.operators.bouts import frames_to_bouts, split_long_bouts
from ethospark.operators.profile import tracking_profile
from ethospark.operators.scores import decide_actions, ensemble_scores, softmax_scores
from ethospark.sources.tables import conform_pose
from ethospark.streaming import bouts as SB
from ethospark.streaming import pose as SP


def split_files(spark, table, folder, n):
    """Write ``table`` as n Parquet files of a folder, in row order, named in order."""
    rows = table.collect()
    size = (len(rows) + n - 1) // n
    os.makedirs(folder, exist_ok=True)
    for i in range(n):
        part = spark.createDataFrame(rows[i * size:(i + 1) * size], table.schema)
        part.coalesce(1).write.parquet(f"{folder}/tmp{i:02d}")
        name = [f for f in os.listdir(f"{folder}/tmp{i:02d}") if f.endswith(".parquet")][0]
        os.replace(f"{folder}/tmp{i:02d}/{name}", f"{folder}/part-{i:02d}.parquet")


def test_pose_ingest_resumes(spark, small_dir, scratch):
    raw = spark.read.parquet(f"{small_dir}/tracking.parquet")
    src = f"{scratch}/src"
    split_files(spark, raw, src, 4)
    staged = f"{scratch}/stage"
    os.makedirs(staged)
    out = f"{scratch}/out"
    for i in range(4):
        os.link(f"{src}/part-{i:02d}.parquet", f"{staged}/part-{i:02d}.parquet")
        SP.ingest_pose_stream(spark, staged, out)
    SP.ingest_pose_stream(spark, staged, out)
    got = SP.read_ingested_pose(spark, out)
    batch = conform_pose(spark.read.parquet(staged))
    want = batch.where(batch.bodypart.isin(
        "body_center", "nose", "neck", "ear_left", "ear_right", "forepaw_left", "forepaw_right",
        "hindpaw_left", "hindpaw_right", "tail_base", "tail_midpoint", "tail_tip"))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_pose_ingest_deals_a_large_file_to_many_tasks(spark, scratch):
    rows = spark.range(400_000).selectExpr(
        "id % 20 AS video_id", "id AS video_frame", "1 AS mouse_id", "'nose' AS bodypart", "rand(1) AS x", "rand(2) AS y")
    rows.coalesce(1).write.parquet(f"{scratch}/src")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "1m")
    try:
        SP.ingest_pose_stream(spark, f"{scratch}/src", f"{scratch}/out")
    finally:
        spark.conf.unset(size)
    task = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1)
    per_task = [r["count"] for r in spark.read.parquet(f"{scratch}/out/pose").groupBy(task).count().collect()]
    assert sum(per_task) == 400_000
    assert max(per_task) < 200_000


def test_profile_counts_each_row_once(spark, small_dir, scratch):
    raw = spark.read.parquet(f"{small_dir}/tracking.parquet")
    src = f"{scratch}/src"
    split_files(spark, raw, src, 3)
    out = f"{scratch}/out"
    SP.profile_stream(spark, src, out, max_files_per_trigger=1)
    SP.profile_stream(spark, src, out)
    got = SP.read_profile(spark, out)
    want = tracking_profile(raw)
    cols = ["video_id", "n_rows", "min_frame", "max_frame", "null_x", "null_y", "n_extreme", "n_animals",
            "n_bad_parts"]
    assert got.select(cols).exceptAll(want.select(cols)).count() == 0
    assert want.select(cols).exceptAll(got.select(cols)).count() == 0


def test_bouts_from_stream_equal_batch(spark, small_dir, scratch):
    scores = spark.read.parquet(f"{small_dir}/frame_scores.parquet")
    shuffled = scores.orderBy("score_id").sample(fraction=1.0, seed=1)
    src = f"{scratch}/src"
    split_files(spark, shuffled.orderBy((shuffled.score_id * 7919) % 1009), src, 5)
    staged, out = f"{scratch}/stage", f"{scratch}/out"
    os.makedirs(staged)
    ensembles = ensemble_scores(softmax_scores(scores))
    want = split_long_bouts(frames_to_bouts(decide_actions(ensembles))).drop("piece")
    for arrived, most in ((2, 50), (4, 1), (5, 50)):  # stopped and resumed, with a base in between
        for i in range(arrived):
            if not os.path.exists(f"{staged}/part-{i:02d}.parquet"):
                os.link(f"{src}/part-{i:02d}.parquet", f"{staged}/part-{i:02d}.parquet")
        SB.ensemble_stream(spark, staged, out, max_files_per_trigger=1, most_batches=most)
    assert SB.newest_base(spark, out) == 3
    assert not os.path.exists(f"{out}/_checkpoints/ensemble/state")
    got, found = SB.read_bouts(spark, out), SB.read_ensemble(spark, out)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert found.exceptAll(ensembles).count() == 0 and ensembles.exceptAll(found).count() == 0
