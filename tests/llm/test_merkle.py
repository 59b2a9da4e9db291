"""The manifest's tree and proofs against a plain tree, with rows made up for the test."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from ethospark.llm import merkle


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def root_of(digests):
    while len(digests) > 1:
        digests = [sha("".join(digests[i : i + 16])) for i in range(0, len(digests), 16)]
    return digests[0]


def proved(rows):
    return merkle.prove_rows(rows, merkle.row_digest(F.col("doc_id"), F.col("text")))


@pytest.mark.parametrize("depth", [1, 2, 3])
def test_proofs_lead_to_the_plain_trees_root(spark, monkeypatch, depth):
    monkeypatch.setattr(merkle, "DEPTH", depth)  # smaller blocks, so that trees need several tables
    names = ["big"] * 600 + [None] * 17 + ["one"] + ["é"] * 16 + ["z"] * 257
    rows = [(i * 7 % 1009, s, f"text {i}", "own") for i, s in enumerate(names)]
    got = proved(spark.createDataFrame(rows, "doc_id long, source string, text string, root string")).withColumn(
        "folded", merkle.folded(F.col("leaf"), F.col("proof"))).withColumn("altered", merkle.folded(F.lit("0" * 64), F.col("proof"))).collect()
    leaves = {}
    for doc_id, source, text, _ in sorted(rows, key=lambda r: r[0]):
        leaves.setdefault(source, []).append(sha(f"{len(str(doc_id))}:{doc_id}{len(text.encode())}:{text}"))
    roots = {s: root_of(leaves[s]) for s in leaves}
    root = root_of([roots[s] for s in sorted(leaves, key=lambda s: (s is not None, (s or "").encode()))])
    assert len(got) == len(rows)
    for r in got:
        assert r["leaf"] in leaves[r["source"]] and r["subroot"] == roots[r["source"]]
        assert r["root"] == r["folded"] == root != r["altered"]


def test_nulls_and_lengths_tell_rows_apart(spark):
    rows = spark.createDataFrame([("a", None), (None, "a"), ("1:a", "b"), ("1", "ab"), ("-", ""), ("", "-"), (None, None)], "x string, y string")
    assert rows.select(merkle.row_digest(F.col("x"), F.col("y"))).distinct().count() == 7


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    rows = [(1, "s", "a"), (1, "s", "a"), (1, "s", "b"), (None, "s", "c"), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = proved(docs).withColumn("folded", merkle.folded(F.col("leaf"), F.col("proof"))).collect()
    assert sorted(((r["doc_id"], r["source"], r["text"]) for r in got), key=repr) == sorted(rows, key=repr)
    assert len({r["root"] for r in got} | {r["folded"] for r in got}) == 1
    assert proved(docs.limit(0)).count() == 0
    alone = proved(docs.where("text = 'b'")).first()
    assert alone["leaf"] == alone["subroot"] == alone["root"] and alone["proof"] == []
