"""Refreshing a stored pose table; the rows are made up for the test."""

from __future__ import annotations

from pathlib import Path

from ethospark.sources.pose_store import read_store, refresh_store

SCHEMA = "frame bigint, x double, y double, video_id bigint"


def video(v, n, x=1.0):
    return [(f, x, None if f % 3 else 2.0, v) for f in range(n)]


def files(store):
    return {p.relative_to(store).as_posix(): p.stat().st_mtime_ns for p in Path(store).glob("video_id=*/*.parquet")}


def test_only_what_changed_is_written(spark, scratch):
    store = f"{scratch}/store"

    def refresh(rows):
        report = refresh_store(spark.createDataFrame(rows, SCHEMA).repartition(3), store)
        assert sorted(map(tuple, read_store(spark, store, SCHEMA).collect()), key=repr) == sorted(rows, key=repr)
        return {r["video_id"]: tuple(r)[1:] for r in report.collect()}

    first = video(1, 9) + video(2, 9) + video(3, 9) + video(4, 2) * 2
    assert refresh(first) == {1: ("added", 0, 9), 2: ("added", 0, 9), 3: ("added", 0, 9), 4: ("added", 0, 4)}
    before = files(store)
    swapped = [(f, y, x, v) for f, x, y, v in video(2, 9)]  # the same values in other columns
    second = video(1, 9)[::-1] + swapped + video(4, 2) + video(4, 2)[:1] + video(5, 1)
    assert refresh(second) == {1: ("unchanged", 9, 9), 2: ("changed", 9, 9), 3: ("removed", 9, 0), 4: ("changed", 4, 3), 5: ("added", 0, 1)}
    after = files(store)
    assert {f: t for f, t in after.items() if "=1/" in f} == {f: t for f, t in before.items() if "=1/" in f}
    assert not {f for f in before if "=2/" in f or "=3/" in f} & set(after)
    assert {s for s, *_ in refresh(second).values()} == {"unchanged"}
    assert files(store) == after
    assert refresh(video(3, 4))[3] == ("added", 0, 4)
