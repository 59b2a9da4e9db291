"""Benchmark search, near copies, archives and the whole pipeline on small tables made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from ethospark.llm import decontaminate, jaccard, warc
from ethospark.llm.words import BY_SIGN, BY_SPACE, words

DOC = "doc_id long, text string"


def split_words(text, pattern):
    return re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_word_hashes_tell_words_apart():
    texts = ["Ab aB\tc", None, "", "é.ab", "ab" * 400_000 + " x", "x"]
    for numbers, pattern in ((BY_SPACE, r"[^\x20\x09-\x0D]+"), (BY_SIGN, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")):
        got = words(pa.array(texts), numbers)
        want = [split_words(t, pattern) for t in texts]
        assert np.diff(got.first).tolist() == [len(w) for w in want]
        flat = [w for own in want for w in own]
        assert len(set(zip(flat, got.hash.tolist()))) == len(set(flat)) == len(set(got.hash.tolist()))


def test_benchmark_passages(spark, scratch):
    random.seed(2)
    word = lambda: random.choice("abcdefg") + random.choice("xyz")
    items = [(str(i), " ".join(word() for _ in range(n))) for i, n in enumerate((14, 12, 10, 3, 1, 0, 25))] + [("null", None), (None, "qq ww")]
    texts = [None, "", " ".join(word() for _ in range(3000)), "qq, WW"]
    texts += [" ".join(word() for _ in range(5)) + " " + (items[i][1] or "").upper().replace(" ", ", ") + " end" for i in range(7)]
    texts.append(items[0][1][:-2] + "\n" + items[0][1])
    docs = spark.createDataFrame(list(enumerate(texts)), DOC)
    decontaminate.build_index(docs.repartition(2), f"{scratch}/index", block_bytes=2000)
    bench = spark.createDataFrame(items, "item_id string, text string")
    want = {}
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    for i, text in enumerate(texts):
        own, hit, found = split_words(text, pattern), set(), set()
        for item, passage in items:
            w = split_words(passage, pattern)
            for k in range(max(len(w) - 10, 0) + 1 if w else 0):
                window = w[k : k + 10]
                for at in range(len(own) - len(window) + 1):
                    if own[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        found.add(item)
        want[i] = len(own), len(hit), sorted(x for x in found if x)
    for part_bytes in (1 << 20, 40):
        got = decontaminate.find_benchmark(spark, f"{scratch}/index", bench, part_bytes=part_bytes).collect()
        assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in got} == want


def test_words_close_together_are_near(spark, scratch):
    passage = [f"p{i}" for i in range(10)]
    moved = passage[:4] + ["x"] + passage[4:]
    docs = spark.createDataFrame([(1, " ".join(moved)), (2, " ".join(passage)), (3, " ".join(passage[:5])), (4, " ".join(passage[5:]))], DOC)
    decontaminate.build_index(docs.coalesce(1), f"{scratch}/near")
    bench = spark.createDataFrame([("a", " ".join(passage))], "item_id string, text string")
    got = {r["doc_id"]: (r["items"], r["near_items"]) for r in decontaminate.find_benchmark(spark, f"{scratch}/near", bench).collect()}
    assert got == {1: ([], ["a"]), 2: (["a"], ["a"]), 3: ([], []), 4: ([], [])}


def test_near_words_at_the_start_belong_to_their_own_document(spark, scratch):
    passage = [f"p{i}" for i in range(10)]
    swapped = " ".join([passage[1], passage[0], *passage[2:]])
    docs = spark.createDataFrame([(1, swapped), (2, "p0 p0 other"), (3, swapped), (4, "")], DOC)
    decontaminate.build_index(docs.coalesce(1), f"{scratch}/start")
    bench = spark.createDataFrame([("a", " ".join(passage))], "item_id string, text string")
    got = {r["doc_id"]: r["near_items"] for r in decontaminate.find_benchmark(spark, f"{scratch}/start", bench).collect()}
    assert got == {1: ["a"], 2: [], 3: ["a"], 4: []}


def grams(text, size):
    w = split_words(text, r"[^\x20\x09-\x0D]+")
    return {tuple(w[i : i + size]) for i in range(max(len(w) - size, 0) + 1)} if w else set()


def naive_components(rows, size, num, den):
    sets = {k: grams(t, size) for k, t in rows}
    label = {k: k for k in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and den * both >= num * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return {k: (len(sets[k]), label[k]) for k in sets}


def edited(rng, text, edits):
    w = text.split()
    for _ in range(edits):
        w[rng.randrange(len(w))] = f"e{rng.randrange(10**6)}"
    return " ".join(w)


@pytest.mark.parametrize(("size", "share", "block"), [(4, (85, 100), 2_000_000), (5, (80, 100), 3_000)])
def test_similar_documents(spark, size, share, block):
    rng = random.Random(size)
    rows = [(0, None), (1, ""), (2, "a b"), (3, "A\tb"), (4, "b a"), (5, "a b c d"), (6, " ")]
    for length in (6, 30, 70, 150, 400):
        base = " ".join(f"w{rng.randrange(3000)}" for _ in range(length))
        rows += [(len(rows) + k, edited(rng, base, rng.randrange(0, 1 + length // 25))) for k in range(40)]
    rng.shuffle(rows)
    docs = spark.createDataFrame([*rows, (None, "no key")], DOC).repartition(3)
    got = jaccard.similar_components(docs, size=size, share=share, block=block).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == naive_components(rows, size, *share)
    assert len(got) == len(rows)


@pytest.mark.parametrize("size", [4, 5])
def test_word_runs_of_a_single_short_text(size):
    for n in range(7):
        text = " ".join("abcdefg"[:n])
        alone, = jaccard.shingle_sets(pa.array([text]), size)
        among_others = jaccard.shingle_sets(pa.array(["x " * 9, text, "y " * 9]), size)[1]
        assert len(alone) == len(grams(text, size)) and alone.tolist() == among_others.tolist()


def test_similar_documents_of_an_empty_table(spark):
    assert jaccard.similar_components(spark.createDataFrame([], DOC)).count() == 0


def test_lists_are_read_from_the_first_set_that_can_match():
    lists = {0: [0, 2, 5], 1: [1], 2: [], 3: [2, 3, 4, 5]}
    entries = np.array([gram * 6 + x for gram, own in lists.items() for x in own])
    for least in range(7):
        got = jaccard.holders(entries, 6, np.array([3, 0, 2]), least)
        assert got.tolist() == [x for gram in (3, 0, 2) for x in lists[gram] if x >= least]


def test_similar_documents_with_repeated_keys(spark):
    rng = random.Random(7)
    a, b, c, d = (" ".join(f"w{rng.randrange(3000)}" for _ in range(60)) for _ in range(4))
    rows = [(1, a), (5, a), (5, b), (3, edited(rng, b, 1)), (7, ""), (7, c), (8, edited(rng, c, 1)), *[(10, d)] * 3, (9, edited(rng, d, 1)), (11, "x y")]
    got = jaccard.similar_components(spark.createDataFrame(rows, DOC).repartition(3), size=4).collect()
    component = {1: 1, 3: 1, 5: 1, 7: 7, 8: 7, 9: 9, 10: 9, 11: 11}
    assert sorted((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got) == sorted((k, len(grams(t, 4)), component[k]) for k, t in rows)


def test_near_copies_with_repeated_or_missing_ids(spark):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    rng = random.Random(8)
    a, b, c, d, e = (" ".join(f"w{rng.randrange(3000)}" for _ in range(60)) for _ in range(5))
    rows = [(None, a), (2, edited(rng, a, 1)), (1, a), (1, a), (2, b), (2, c), (None, d), (None, d), (3, e), (None, ""), (4, None)]
    docs = spark.createDataFrame(rows, DOC).repartition(3)
    kept = [tuple(r) for r in corpus_pipeline.drop_similar(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, a), (2, b), (2, c), (None, d), (3, e), (None, ""), (4, None)], key=str)


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 70), (70, 100)], "a long, b long")
    got = {r["key"]: r["component"] for r in jaccard.components(links).collect()}
    assert got == {i: 1 for i in range(1, 61)} | {100: 70, 70: 70}


ARC_1 = b"filedesc://x.arc 0.0.0.0 20010203040506 text/plain 73\n1 0 origin\nURL IP-address Archive-date Content-type Archive-length\n\n"


@pytest.mark.parametrize("held", [3, 1 << 20])
def test_components_do_not_depend_on_how_links_are_cut(spark, held):
    rng = random.Random(5)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(330)] + [(399, k) for k in range(0, 90, 3)] + [(7, 7), (8, 9), (8, 9)]
    wanted = {k: k for a, b in links if a != b for k in (a, b)}
    for _ in wanted:
        for a, b in links:
            if a != b:
                wanted[a] = wanted[b] = min(wanted[a], wanted[b])
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    try:
        found = jaccard.components(spark.createDataFrame(links, "a long, b long"), held=held).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(found) == len(wanted)
    assert {r["key"]: r["component"] for r in found} == wanted


def arc_record(url, body, date=b"20010203040506"):
    return b"%s 192.0.2.1 %s text/html %d\n%s\n" % (url, date, len(body), body)


def test_arc_to_warc_round_trip(spark, scratch):
    page = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
    start = ARC_1[: ARC_1.index(b"\n") + 1]
    block = ARC_1[len(start) :]
    start = start.replace(b" 73\n", b" %d\n" % len(block))
    payloads = [b"", b"<p>one</p>\r\n\r\nWARC/1.1\r\n", "<p>é</p>\n".encode(), b"<p>one</p>\r\n\r\nWARC/1.1\r\n", b""]
    files = [(i, start + block + arc_record(b"http://a.test/with space/%d" % i, page + p)) for i, p in enumerate(payloads)]
    files += [(9, start + block + arc_record(b"dns:a.test", b"a.test 1 IN A 192.0.2.1", b"2001")), (10, None), (11, start + block)]
    records = warc.read_arc(spark.createDataFrame(files, "key long, content binary"))
    warc.write_warc(warc.mark_revisits(records, "key"), f"{scratch}/w", "key", per_file=2)
    got = {int(r["source_key"]): r for r in warc.read_warc(spark, f"{scratch}/w").collect()}
    assert sorted(got) == [0, 1, 2, 3, 4, 9]
    for i, p in enumerate(payloads):
        assert (got[i]["payload_bytes"], got[i]["payload_digest"]) == (len(p), warc.payload_digest(p))
    kinds = {i: (r["record_type"], r["refers_to"]) for i, r in got.items()}
    assert kinds == {0: ("response", None), 1: ("response", None), 2: ("response", None), 3: ("revisit", "1"), 4: ("revisit", "0"), 9: ("resource", None)}
    assert got[9]["date"] == "2001-01-01T00:00:00Z" and got[1]["url"] == "http://a.test/with space/1"


def test_web_addresses_in_any_case_and_records_without_a_key(spark, scratch):
    page = b"HTTP/1.0 200 OK\r\n\r\nsame"
    files = [(1, arc_record(b"HTTPS://a.test/", page)), (None, arc_record(b"Http://b.test/", page)), (2, arc_record(b"dns:a.test", b"HTTP/ no page"))]
    records = warc.read_arc(spark.createDataFrame(files, "key long, content binary"))
    warc.write_warc(warc.mark_revisits(records.selectExpr("*", "1 as first"), "key"), f"{scratch}/w", "key")
    got = {r["source_key"]: (r["record_type"], r["payload_bytes"], r["refers_to"]) for r in warc.read_warc(spark, f"{scratch}/w").collect()}
    assert got == {"1": ("response", 4, None), None: ("response", 4, None), "2": ("resource", 13, None)}


def test_cut_arc_is_refused():
    with pytest.raises(ValueError, match="cut short"):
        list(warc.arc_records(arc_record(b"http://a.test/", b"x" * 50)[:-20]))


def test_pipeline_keeps_clean_documents(spark, scratch):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    rng = random.Random(4)
    text = lambda n=80: " ".join(f"w{rng.randrange(5000)}" for _ in range(n))
    passage, base = text(12), text()
    rows = [(i, text()) for i in range(60)]
    rows += [(100, base), (101, edited(rng, base, 1)), (102, base), (103, text() + " " + passage), (104, None), (105, ""),
             (106, text() + " password: abcdefgh1234")]  # a made-up password
    rows += [(200 + i, f"{text(20)} zonk {text(20)} grmpf {text(5)}") for i in range(60)]  # invented insults
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], DOC + ", lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i >= 200)) for i, _ in rows], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("b", passage)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept, columns = docs, docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, scratch)
        assert kept.columns == columns, name
    got = {r["doc_id"]: r["text"] for r in kept.collect()}
    assert sorted(got) == [*range(60), 100, 104, 105, 106]
    assert got[106].endswith(" [secret]") and got[3] == rows[3][1]
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, scratch).collect()} == set(got)


@pytest.mark.parametrize("size", [1, 3, 10])
def test_windows_of_items(size):
    texts = ["a b c d e", "", None, "b", "a b c", "c c c c", " ".join("abcdefghijkl")]
    w = decontaminate.item_windows(list(range(len(texts))), texts, size)
    got = [(w.items[o], [int(x) for x in w.terms[w.words[s : s + n]]]) for o, s, n in zip(w.owners, w.starts, w.sizes)]
    name = {t: int(words(pa.array([t]), BY_SIGN).hash[0]) for t in "abcdefghijkl"}
    split = [(i, (t or "").split()) for i, t in enumerate(texts)]
    assert got == [(i, [name[x] for x in t[s : s + size]]) for i, t in split if t for s in range(max(len(t) - size, 0) + 1)]
