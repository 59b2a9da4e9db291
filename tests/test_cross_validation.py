"""Leave-one-out validation, on rows made up for the test and on the annotated clips."""

from __future__ import annotations

import random

import pytest

from ethospark.operators.cross_validation import group_report

ROWS = "lab_id string, class_id int, features array<double>"


def made_up(labs, seed=1, n=60):
    """Class c has its first feature around c; the other is noise."""
    rng = random.Random(seed)
    return [(lab, c, [c + rng.gauss(0, 0.1), rng.random()]) for lab in labs for _ in range(n) for c in (0, 1, 3)]


def test_report_by_hand(spark):
    rows = spark.createDataFrame([("a", 0, []), ("a", 1, []), ("a", 1, []), ("b", 2, []), ("b", 0, []), ("b", 0, [])], ROWS)
    predicted = spark.createDataFrame([("a", 0, 0), ("a", 1, 0), ("a", 1, 1), ("b", 2, 1), ("b", 0, 1), ("b", 0, 0)], "lab_id string, class_id int, predicted int")
    got = {r["lab_id"]: r for r in group_report(rows, predicted, "lab_id").collect()}
    none = [None] * 5
    assert tuple(got["a"])[1:] == (3, 3, pytest.approx(2 / 3), pytest.approx(1 / 3), [1.0, 0.5, None, *none])
    assert tuple(got["b"])[1:] == (3, 3, pytest.approx(1 / 3), 0.0, [0.5, None, 0.0, *none])
