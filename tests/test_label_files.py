"""Frame-label files with differing headers; the files are made up for the tests."""

from __future__ import annotations

import itertools
import json
from pathlib import Path

from ethospark.plans.ingest import import_label_files
from ethospark.sources.label_files import LABEL_NAMES


def save(folder: str, files: dict[str, str]) -> str:
    for name, text in files.items():
        path = Path(folder, "in", name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return f"{folder}/in"


def test_every_name_in_any_case_and_order(spark, scratch):
    files, values = {}, ["7", "12.7", "mouse1", " 2 ", "chase"]
    for i, names in enumerate(itertools.product(*LABEL_NAMES.values())):
        pairs = list(zip(names, values))
        pairs = [("note", "x"), *pairs[i % 5 :], *pairs[: i % 5]][i % 2 :]
        head = ",".join(n.upper() if i % 3 else f'"{n}"' for n, _ in pairs)
        files[f"{i}.csv"] = head + "\n" + ",".join(v for _, v in pairs) + "\n"
    got = import_label_files(spark, save(scratch, files), f"{scratch}/out").collect()
    assert len(files) == 96 and len({r["file"] for r in got}) == 96
    assert {tuple(r)[1:] for r in got} == {(7, 12, 1, 2, "chase")}


def test_bad_rows_are_set_aside_and_counted(spark, scratch):
    files = {
        "lab=1/mixed.csv": 'label,video,frame,agent,target\r\n"a\r\nb",1,2,1,2\r\nrear,video_1,2,1,2\r\nrear,1,n/a,1,2\r\nrear,1\r\n',
        "lab=2/no_target.csv": "video,frame,agent,action\n1,2,1,rear\n",
        "lab=2/only_header.csv": "video,frame,agent,target,action\n",
        "lab=2/empty.csv": "",
        "lab=3/preferred.csv": "mouse_id,agent_id,video,frame,target,action\n3,1,1,2,x,rear\n3,1,1,2,x,rear\n",
    }
    got = import_label_files(spark, save(scratch, files), f"{scratch}/out", folders="lab string")
    assert sorted(tuple(r)[1:] for r in got.collect()) == [("1", 1, 2, 1, 2, "a\nb")] + [("3", 1, 2, 1, None, "rear")] * 2
    aside = spark.read.parquet(f"{scratch}/out/frame_labels").where("not valid").collect()
    assert sorted(r["fields"][:2] for r in aside) == [["1", "2"], ["rear", "1"], ["rear", "1"], ["rear", "video_1"]]
    report = [json.loads(r["value"]) for r in spark.read.text(f"{scratch}/out/frame_labels_report").collect()]
    assert {Path(r["file"]).name: (r["rows_read"], r["rows_valid"]) for r in report} == {
        "mixed.csv": (4, 1), "no_target.csv": (1, 0), "preferred.csv": (2, 2)}


def test_rows_of_all_files_do_not_meet_in_one_task(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for i in range(4):
        (tmp_path / "in" / f"{i}.csv").write_text(f"video,frame,agent,target,label\n{i},1,1,2,chase\n")
    found = import_label_files(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert sorted(r["video_id"] for r in found.collect()) == [0, 1, 2, 3]
    assert len(list((tmp_path / "out" / "frame_labels" / "valid=true").glob("*.parquet"))) > 1
