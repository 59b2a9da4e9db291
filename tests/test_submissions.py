"""Submission files with differing headers; the lines are made up for the tests."""

from __future__ import annotations

import csv

import pytest
from pyspark.sql import functions as F
from ethospark.plans.evaluation import score_submission_files
from ethospark.plans.io import write_csv
from ethospark.sources import submissions as S
from helpers import all_allowed, annotations, videos

LINES = "line_id bigint, source_file string, line_no bigint, text string"


def table(spark, files: dict[str, list[str]]):
    rows = [(f, n, t) for f, lines in files.items() for n, t in enumerate(lines)]
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], LINES)


def fields_by_hand(line):
    """One character at a time: the fields, or None where a quote may not stand."""
    out, i = [], 0
    while True:
        while i < len(line) and line[i].isspace():
            i += 1
        if i < len(line) and line[i] == '"':
            text, i = "", i + 1
            while True:
                if i >= len(line):
                    return None
                if line[i] == '"' and line[i + 1 : i + 2] == '"':
                    text, i = text + '"', i + 2
                elif line[i] == '"':
                    i += 1
                    break
                else:
                    text, i = text + line[i], i + 1
            while i < len(line) and line[i].isspace():
                i += 1
            if i < len(line) and line[i] != ",":
                return None
        else:
            end = line.find(",", i) if "," in line[i:] else len(line)
            text, i = line[i:end], end
            if '"' in text:
                return None
        out.append(text.strip())
        if i >= len(line):
            return out
        i += 1


@pytest.mark.parametrize("seed", range(3))
def test_fields_of_random_lines(spark, seed):
    import random

    rng = random.Random(seed)
    lines = ["".join(rng.choice('a,, "" \r"b') for _ in range(rng.randrange(12))) for _ in range(1500)] + ["", ",", '"a""b",', '"a"x', " ,a"]
    got = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "i int, t string").select(
        "i", S.csv_fields(F.col("t")).alias("f")).orderBy("i").collect()
    assert [r["f"] for r in got] == [fields_by_hand(t) for t in lines]


@pytest.mark.parametrize("header, line", [
    ("video_id,agent_id,target_id,action,start_frame,stop_frame", "1,1,2,chase,5,9"),
    ("STOP, start ,Behavior,\"Target\",agent,Video_ID,note\r", "9,5,chase,mouse2,\" Mouse1 \",1,\"a, \"\"b\"\"\"\r"),
    ("agent,agent_id,video_id,target_id,action,start_frame,stop_frame", "7,1,+1,2, chase,5,9"),
])
def test_header_names_orders_and_quotes(spark, header, line):
    row = S.parsed_lines(table(spark, {"f": [header, "", line]})).collect()
    assert len(row) == 1 and row[0]["valid"]
    assert [row[0][c] for c in S.INTERVAL_ALIASES] == [1, 1, 2, "chase", 5, 9]


def test_scores_and_rejected_lines(spark, scratch):
    header = "video_id,agent_id,target_id,action,start_frame,stop_frame"
    good = ["1,1,2,approach,12,17", "1,1,2,attack,22,27"]
    bad = ["1,1,2,attack,22", "1,1,2,attack,n/a,27", "1,1,2,attack,22.0,27", '1,1,2,at"tack,22,27', "99999999999999999999,1,2,attack,22,27"]
    files = {
        "good": [header, *good, " \r"], "mixed": [header, *good, *bad], "bad": [header, *bad],
        "no_action": ["video_id,agent_id,target_id,start_frame,stop_frame", "1,1,2,3,4"], "header": [header], "stray": ['"' + header, *good],
    }
    table(spark, files).write.parquet(f"{scratch}/submission_lines.parquet")
    annotations(spark, [(1, "lab1", 1, 2, a, s, s + 5) for a, s in (("approach", 10), ("attack", 20), ("avoid", 30))]).write.parquet(
        f"{scratch}/annotations.parquet")
    videos(spark, {1: all_allowed(["approach", "attack", "avoid"])}).write.parquet(f"{scratch}/videos.parquet")
    got = {r["source_file"]: tuple(r)[1:] for r in score_submission_files(spark, scratch, f"{scratch}/out").collect()}
    assert got == {
        "good": (2, 2, 0, pytest.approx(0.4)), "mixed": (7, 2, 5, pytest.approx(0.4)), "bad": (5, 0, 5, None),
        "no_action": (1, 0, 1, None), "header": (0, 0, 0, None), "stray": (2, 0, 2, None),
    }
    kept, rejected = spark.read.parquet(f"{scratch}/out/intervals"), spark.read.parquet(f"{scratch}/out/rejected_lines")
    assert (kept.count(), rejected.count()) == (4, 13)
    assert dict(kept.dtypes)["start_frame"] == "bigint" and {r["text"] for r in rejected.where("source_file = 'bad'").collect()} == set(bad)


def test_a_plain_csv_reader_agrees_on_exported_files(spark, scratch):
    rows = [(0, 'say "hi", then go', " x ")]
    write_csv(spark.createDataFrame(rows, "a int, b string, c string"), f"{scratch}/q")
    lines = [r["value"] for r in spark.read.text(f"{scratch}/q").collect()]
    assert all(len(next(csv.reader([t], escapechar="\\"))) == 3 for t in lines)
