"""Class weights, plans, splits and samples."""

from __future__ import annotations

import pytest

from ethospark.operators import balance as BL

SCHEMA = "video_id bigint, frame bigint, agent_id int, target_id int, class_id int, features array<double>"


def labelled(spark, counts: dict[int, int]):
    rows = []
    for c, n in counts.items():
        rows += [(c, i, 1, 2, c, [float(i), float(c)]) for i in range(n)]
    return spark.createDataFrame(rows, SCHEMA)


def by_class(df, col):
    return {r["class_id"]: r[col] for r in df.collect()}


def test_balanced_weights(spark):
    w = by_class(BL.balanced_weights(labelled(spark, {0: 8, 1: 2})), "weight")
    assert w[0] == pytest.approx(0.625) and w[1] == pytest.approx(2.5)
    assert all(w[c] == 1.0 for c in range(2, 8))


def test_power_weights_average_one(spark):
    w = by_class(BL.power_weights(labelled(spark, {0: 8, 1: 2, 3: 5}), 2.0), "weight")
    assert sum(w.values()) / 8 == pytest.approx(1.0)
    assert w[1] > w[3] > w[0]


def test_effective_weights_favour_empty_classes(spark):
    w = by_class(BL.effective_weights(labelled(spark, {0: 8, 1: 2})), "weight")
    assert sum(w.values()) / 8 == pytest.approx(1.0)
    assert w[5] > w[1] > w[0]


def test_smote_quotas(spark):
    counts = {0: 3826, 1: 15083, 2: 7311, 3: 5308, 4: 1579, 5: 4198}
    df = labelled(spark, counts)
    plan = {r["class_id"]: (r["eligible"], r["needed"], r["has_seeds"]) for r in BL.smote_plan(df).collect()}
    assert plan[6] == (True, 500, False) and plan[7] == (True, 500, False)
    assert not any(plan[c][0] for c in range(6))


def test_random_split_ignores_partitioning(spark):
    df = labelled(spark, {0: 300, 1: 200})
    a = BL.random_split(df).collect()
    b = BL.random_split(df.repartition(7)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    share = sum(r["split"] == "validation" for r in a) / len(a)
    assert abs(share - 0.2) < 4 * (0.16 / len(a)) ** 0.5 + 0.001


def test_stratified_folds_balanced(spark):
    df = labelled(spark, {0: 31, 1: 10, 2: 2})
    out = BL.stratified_folds(df, 3).collect()
    for c in (0, 1, 2):
        sizes = [sum(1 for r in out if r["class_id"] == c and r["fold"] == f) for f in range(3)]
        assert max(sizes) - min(sizes) <= 1


def test_ordered_split_cut(spark):
    rows = [(1, f, 1, 2, 0, 0.0, [0.0]) for f in range(10)]
    df = spark.createDataFrame(rows, "video_id bigint, frame bigint, agent_id int, target_id int, class_id int, "
                                     "frame_position double, features array<double>")
    out = sorted((r["frame"], r["split"]) for r in BL.ordered_split(df).collect())
    assert [s for _, s in out] == ["train"] * 8 + ["validation"] * 2


def test_sample_rows_exact(spark):
    df = spark.range(1000).withColumnRenamed("id", "score_id")
    a = BL.sample_rows(df, 37).collect()
    b = BL.sample_rows(df.repartition(5), 37).collect()
    assert len(a) == 37 and sorted(a) == sorted(b)


def test_balanced_resample_shares(spark):
    df = labelled(spark, {0: 400, 1: 100})
    out = BL.balanced_resample(df, 4000).collect()
    assert len(out) == 4000 and sorted(r["draw"] for r in out) == list(range(4000))
    q = (100 / 101) / (400 / 401 + 100 / 101)
    share = sum(r["class_id"] == 1 for r in out) / 4000
    assert abs(share - q) < 4 * (q * (1 - q) / 4000) ** 0.5 + 0.001


def test_jitter_keeps_shape_and_is_seeded(spark):
    df = labelled(spark, {0: 20})
    a = BL.jitter_features(df).orderBy("frame").collect()
    b = BL.jitter_features(df.repartition(3)).orderBy("frame").collect()
    assert [r["features"] for r in a] == [r["features"] for r in b]
    assert all(len(r["features"]) == 2 for r in a)
