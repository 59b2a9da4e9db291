"""Reading tuning logs: accepted shapes, typed fields, and documents that are set aside."""

from __future__ import annotations

from ethospark.plans import ingest
from ethospark.sources.trial_logs import parse_logs, trial_rows

# Made-up documents, some of them broken on purpose.
GOOD = {
    1: '[{"number": 3, "value": 1.5, "state": "COMPLETE", "params": {"lr": 0.1, "n": 2, "kind": "x"}, "user_attrs": {"val_acc": 7}}]',
    2: ' {"study": 1, "trials": [{"number": "3", "value": null, "state": 4, "params": []}, {}]} ',
    3: "[]",
}
BAD = [None, "", "null", "3", "[1]", "[null]", "{}", '{"trials": 1}', '[{"number": 1}, {"numb', "[{'number': 1}]", "[{}] ]", "[{}]}", "[{}] x"]


def test_shapes_and_types(spark):
    rows = [(i, "f", c) for i, c in GOOD.items()] + [(100 + i, "f", c) for i, c in enumerate(BAD)]
    parsed = parse_logs(spark.createDataFrame(rows, "log_id bigint, source_file string, content string"))
    assert {r[0] for r in parsed.where("trials is not null").select("log_id").collect()} == set(GOOD)
    got = [tuple(r) for r in trial_rows(parsed).collect()]
    assert sorted(got, key=lambda r: (r[0], str(r))) == [
        (1, "f", 3, "COMPLETE", 1.5, {"lr": 0.1, "n": 2.0, "kind": None}, 7.0, None, None),
        (2, "f", None, None, None, None, None, None, None),
        (2, "f", None, None, None, None, None, None, None),
    ]


def test_job_writes_quarantine_and_counts(spark, small_dir, scratch):
    trials = ingest.import_trial_logs(spark, small_dir, scratch)
    counts = spark.read.parquet(f"{scratch}/counts")
    logs = spark.read.parquet(f"{small_dir}/trial_logs.parquet")
    assert counts.count() == logs.count()
    assert counts.agg({"n_trials": "sum"}).first()[0] == trials.count() > 0
    assert spark.read.parquet(f"{scratch}/quarantine").count() == counts.where("not readable").count()
