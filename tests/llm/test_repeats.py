"""Runs of periodic text against a search of all periods, with texts made up for the test."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ethospark.llm import repeats


def all_runs(text):
    """Every run by definition: (start, length, period)."""
    w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    found = {}
    for q in range(1, len(w) // 2 + 1):
        i = 0
        while i + q < len(w):
            if w[i] != w[i + q]:
                i += 1
                continue
            start = i
            while i + q < len(w) and w[i] == w[i + q]:
                i += 1
            length = i - start + q
            if length >= max(12, 2 * q):
                found.setdefault((start, length), q)
    return sorted((s, n, q) for (s, n), q in found.items())


def without_repeats(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    gone = {i for s, n, q in all_runs(text) for i in range(s + q, s + n)}
    return " ".join(x for i, x in enumerate(w) if i not in gone)


def found_runs(texts):
    """The parts of all texts, stitched by hand."""
    own, parts = repeats.run_parts(pa.array(texts, pa.string()))
    out = [[] for _ in texts]
    for i in range(len(texts)):
        q, start, end = repeats.merged(*parts[:, own == i])
        keep = end - start + q >= np.maximum(12, 2 * q)
        out[i] = sorted(zip(start[keep].tolist(), (end - start + q)[keep].tolist(), q[keep].tolist()))
    return out


@settings(max_examples=400, deadline=None)
@given(st.lists(st.lists(st.tuples(st.lists(st.sampled_from("abc"), min_size=1, max_size=40), st.integers(1, 9)), max_size=5), max_size=4))
def test_runs_equal_the_definition(plans):
    texts = [" ".join(w for unit, times in plan for w in unit * times) for plan in plans]
    assert found_runs(texts) == [all_runs(t) for t in texts]


def test_small_matrices_leave_the_same_runs(monkeypatch):
    monkeypatch.setattr(repeats, "CELLS", 64)
    texts = ["x " * 700, " ".join("abcdefghijklmnopqrstuvwxyz" * 30), " ".join(map(str, [*range(300), *range(300), *range(170)]))]
    assert found_runs(texts) == [all_runs(t) for t in texts]


def test_one_word_over_and_over_takes_little():
    assert found_runs(["na " * 200_000]) == [[(0, 200_000, 1)]]


ODD = [None, "", " \n", "one", "a " * 11, "a " * 12, "a\tb\x0b\x0ca b\n" * 5, "A a " * 8 + "a A " * 8, "x y z " * 40 + "q " * 30 + "x y z " * 3,
       "é é " * 13, "go " * 20 + "stop " + "go " * 20]


def test_table_with_odd_rows(spark):
    rows = [(i, t, "own") for i, t in enumerate(ODD)] + [(None, "b " * 20, "own"), (3, "c " * 20, "own"), (3, "c " * 20, "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, mark string").repartition(3)
    found = repeats.find_runs(docs.withColumn("runs", F.lit(1)))
    assert found.columns == ["doc_id", "text", "mark", "runs"]
    got = found.withColumn("short", repeats.collapsed(F.col("text"), F.col("runs"))).collect()
    assert sorted(((r["doc_id"], r["text"]) for r in got), key=repr) == sorted(((i, t) for i, t, _ in rows), key=repr)
    for r in got:
        assert r["mark"] == "own"
        assert [tuple(x) for x in r["runs"]] == all_runs(r["text"])
        assert r["short"] == without_repeats(r["text"])
    assert repeats.find_runs(docs.limit(0)).count() == 0


def test_parts_from_several_tiles_are_stitched(spark, monkeypatch):
    words = [str(i) for i in range(50)] * 9
    docs = spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")
    assert [tuple(x) for x in repeats.find_runs(docs).first()["runs"]] == [(0, 450, 50)]
