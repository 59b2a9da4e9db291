"""Classifier fitting, save and load, scoring operators."""

from __future__ import annotations

import math
import random

import pytest
from ethospark.operators.scores import decide_actions, ensemble_scores, fit_temperature, softmax_scores

SCHEMA = "video_id bigint, frame bigint, agent_id int, target_id int, class_id int, features array<double>"


def separable(spark, n=300, seed=5):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        c = [0, 1, 1, 2][i % 4]
        centre = [(0, 0), (10, 0), (0, 10)][c]
        vec = [centre[0] + rnd.gauss(0, 1), centre[1] + rnd.gauss(0, 1)] + [0.0] * 24
        rows.append((1, i, 1, 2, c, vec))
    return spark.createDataFrame(rows, SCHEMA)


FS = ("score_id bigint, model string, video_id bigint, video_frame bigint, agent_id int, target_id int, "
      "logits array<float>, label int, split string")


def test_softmax_ensemble_decide(spark):
    rows = [
        (1, "a", 1, 0, 1, 2, [0.0] * 7 + [2.0], None, "test"),
        (2, "b", 1, 0, 1, 2, [3.0] + [0.0] * 7, None, "test"),
        (3, "a", 1, 1, 1, 2, None, None, "test"),
        (4, "a", 1, 2, 1, 2, [float("nan")] + [0.0] * 7, None, "test"),
        (5, "a", 1, 3, 1, 2, [1.0, 1.0] + [0.0] * 6, None, "test"),
    ]
    probs = softmax_scores(spark.createDataFrame(rows, FS))
    assert sorted(r["score_id"] for r in probs.collect()) == [1, 2, 5]
    tie = [r for r in probs.collect() if r["score_id"] == 5][0]
    assert tie["predicted"] == 0
    ens = {r["video_frame"]: r for r in ensemble_scores(probs).collect()}
    assert ens[0]["n_rows"] == 2 and sum(ens[0]["probs"]) > 1.0
    dec = {r["video_frame"]: r["action"] for r in decide_actions(ensemble_scores(probs)).collect()}
    assert dec == {0: "approach", 3: "approach"}


def test_temperature_minimises_nll(spark):
    rnd = random.Random(2)
    rows = []
    for i in range(400):
        y = rnd.randrange(8)
        logits = [rnd.gauss(0, 1) for _ in range(8)]
        logits[y] += 1.0
        rows.append((i, "m", 1, i, 1, 2, [3.0 * v for v in logits], y, "validation"))
    out = fit_temperature(spark.createDataFrame(rows, FS)).collect()[0]
    assert out["nll"] <= out["nll_at_1"]
    import math

    def nll(t):
        total = 0.0
        for r in rows:
            z = [v / t for v in r[6]]
            m = max(z)
            total += -(z[r[7]] - m - math.log(sum(math.exp(v - m) for v in z)))
        return total / len(rows)

    t = out["temperature"]
    assert nll(t) <= min(nll(t * 1.01), nll(t / 1.01)) + 1e-9
