"""Chunked row repetition, block-carried scans and distributed numbering."""

from __future__ import annotations

from pyspark.sql import functions as F

from ethospark.operators.profile import exact_median
from ethospark.operators.scan import dense_rank_index, repeat_rows


def test_repeat_rows_large_count(spark):
    df = spark.createDataFrame([("a", 200000), ("b", 3), ("c", 0)], "k string, n bigint")
    out = repeat_rows(df, "n", index="i", chunk=65536)
    got = {r["k"]: (r["c"], r["lo"], r["hi"], r["d"]) for r in out.groupBy("k").agg(
        F.count(F.lit(1)).alias("c"), F.min("i").alias("lo"), F.max("i").alias("hi"),
        F.count_distinct("i").alias("d")).collect()}
    assert got == {"a": (200000, 0, 199999, 200000), "b": (3, 0, 2, 3)}


def test_exact_median_even_odd_and_repeats(spark):
    rows = [("x", v) for v in [5, 1, 3]] + [("y", v) for v in [4, 1, 2, 10]] + [("z", 7)] * 1001 + [("z", 1)]
    df = spark.createDataFrame(rows, "g string, v bigint")
    got = {r["g"]: r["median"] for r in exact_median(df, "g", "v").collect()}
    assert got == {"x": 3.0, "y": 3.0, "z": 7.0}


def test_dense_rank_index_is_a_bijection(spark):
    df = spark.range(3000).select((F.col("id") % 3).alias("g"), F.col("id"))
    out = dense_rank_index(df, ["g"], F.pmod(F.xxhash64("id"), F.lit(16)), [F.col("id")]).collect()
    for g in range(3):
        idx = sorted(r["idx"] for r in out if r["g"] == g)
        assert idx == list(range(1000))
