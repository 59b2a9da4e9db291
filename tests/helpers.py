"""Builders of small input tables for the tests."""

from __future__ import annotations

import json

ANN_SCHEMA = ("video_id bigint, lab_id string, agent_id int, target_id int, action string, "
              "start_frame bigint, stop_frame bigint")
PRED_SCHEMA = ("pred_id bigint, run_id string, video_id bigint, agent_id int, target_id int, action string, "
               "start_frame bigint, stop_frame bigint")
VIDEO_SCHEMA = "video_id bigint, lab_id string, behaviors_labeled string"


def annotations(spark, rows):
    """rows: (video_id, lab_id, agent, target, action, start, stop)."""
    return spark.createDataFrame(rows, ANN_SCHEMA)


def predictions(spark, rows, run="r1"):
    """rows: (video_id, agent, target, action, start, stop); conformed predictions of one run."""
    return spark.createDataFrame(
        [(i, run, *r) for i, r in enumerate(rows)], PRED_SCHEMA
    )


def videos(spark, allowed: dict[int, list[str]], lab="lab1"):
    """One video per key, allowing the listed 'agent,target,action' entries."""
    return spark.createDataFrame(
        [(v, lab, json.dumps(entries)) for v, entries in allowed.items()], VIDEO_SCHEMA
    )


def all_allowed(actions, agent=1, target=2):
    return [f"mouse{agent},mouse{target},{a}" for a in actions]
