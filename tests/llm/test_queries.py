"""The corpus jobs on whole tables, against plain Python versions with their patterns written out here."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ethospark.llm import queries

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


@pytest.fixture(scope="module")
def docs(spark, small_dir):
    return {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}


def results(spark, small_dir, job):
    rows = job(spark, small_dir).collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_token_digests_and_positions(spark, small_dir, docs):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokens, files, at = results(spark, small_dir, queries.bpe_round_trip), results(spark, small_dir, queries.token_file_index), 0
    assert tokens.keys() == files.keys() == docs.keys()
    for doc_id in sorted(docs):
        ids = library.encode(docs[doc_id] or "", add_special_tokens=False).ids
        row = tokens[doc_id]
        assert (row["n_tokens"], row["ids_sha256"]) == (len(ids), sha(np.array(ids, "<u4").tobytes()))
        assert row["decoded_sha256"] == sha(library.decode(ids, skip_special_tokens=False))
        ended = np.array([*ids, 1], "<u4").tobytes()
        assert (files[doc_id]["start"], files[doc_id]["n_tokens"], files[doc_id]["ids_crc32"]) == (at, len(ids) + 1, zlib.crc32(ended))
        at += len(ids) + 1


def test_licence_phrases(spark, small_dir, docs):
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    found = results(spark, small_dir, queries.license_scan)
    for doc_id, text in docs.items():
        words = WORD.findall(lower(text))
        places = [(i, label) for phrase, label in phrases.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        row, starts, labels = found[doc_id], [i for i, _ in places], {label for _, label in places}
        assert (row["n_words"], row["n_base"]) == (len(words), len(places))
        assert (row["first_word"], row["last_word"]) == (min(starts, default=None), max(starts, default=None))
        assert row["base_labels"] == ",".join(sorted(labels)) and labels <= set(row["labels"].split(",")) | {""}
        assert 0 <= row["score"] <= 1


def test_benchmark_windows(spark, small_dir, docs):
    windows = {}
    for item in spark.read.parquet(f"{small_dir}/benchmark.parquet").collect():
        words = WORD.findall(lower(item["text"]))
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i : i + 10]), set()).add(str(item["item_id"]))
    sizes = {len(w) for w in windows}
    found = results(spark, small_dir, queries.benchmark_overlap)
    for doc_id, text in docs.items():
        words, hit, items = WORD.findall(lower(text)), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if own := windows.get(tuple(words[i : i + size])):
                    hit.update(range(i, i + size))
                    items |= own
        row = found[doc_id]
        assert (row["n_words"], row["n_hit"], row["n_items"], row["contaminated"]) == (len(words), len(hit), len(items), bool(hit))
        assert row["items_sha256"] == sha(",".join(sorted(items)))


def test_quality_measures(spark, small_dir, docs):
    found = results(spark, small_dir, queries.quality_rules)
    for doc_id, text in docs.items():
        text = text or ""
        words = SPACED.findall(text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = {w for w, n in zip(*np.unique([" ".join(w) for w in windows] or [""], return_counts=True)) if n > 1}
        repeated = {k for i, w in enumerate(windows) if " ".join(w) in often for k in range(i, i + 8)}
        lines = [line for line in text.split("\n") if SPACED.search(line)]
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        row = found[doc_id]
        assert (row["n_words"], row["word_chars"], row["n_symbols"]) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (row["n_dup_lines"], row["n_repeat_words"], row["base_failed"]) == (len(lines) - len(set(lines)), len(repeated), failed)
        assert not (failed and row["kept"])


def test_secret_spans(spark, small_dir, docs):
    kinds = [
        ("assign", r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 8, re.I | re.A),
        ("access", r"(AKIA[A-Z0-9]+)", 16, 0), ("hex", r"([0-9a-f]+)", 32, 0),
    ]
    found = results(spark, small_dir, queries.secret_spans)
    for doc_id, text in docs.items():
        spans = [(m.start(), rank, kind, m.end()) for rank, (kind, pattern, least, flags) in enumerate(kinds)
                 for m in re.finditer(pattern, text or "", flags) if len(m[1]) >= least]
        base = [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]
        row = found[doc_id]
        assert [row[f"n_{k}"] for k, *_ in kinds] == [sum(s[2] == k for s in spans) for k, *_ in kinds]
        assert row["base_sha256"] == sha(",".join(base)) and set(base) <= set(row["spans"].split(",")) | {""}


def test_toxicity_columns(spark, small_dir, docs):
    found = results(spark, small_dir, queries.toxicity_scores)
    assert found.keys() == docs.keys()
    for doc_id, row in found.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)


def test_similar_documents(spark, small_dir, docs):
    sets = {}
    for doc_id, text in docs.items():
        words = SPACED.findall(lower(text))
        sets[doc_id] = {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    group = {d: d for d in docs}
    ids = sorted(docs)
    for i, a in enumerate(ids):
        for b in ids[:i]:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {d: new if g == old else g for d, g in group.items()}
    found = results(spark, small_dir, queries.similar_documents)
    assert {d: (r["n_shingles"], r["component_id"]) for d, r in found.items()} == {d: (len(sets[d]), group[d]) for d in docs}


def test_url_rules(spark, small_dir):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
    found = {r["page_id"]: r for r in queries.url_verdicts(spark, small_dir).collect()}
    for page in spark.read.parquet(f"{small_dir}/pages.parquet").collect():
        match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", page["url"] or "")
        host, path = (lower(match[1]), match[2]) if match else ("", "")
        fits = [(len(h + p), h + p, verdict) for h, p, verdict in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        row = found[page["page_id"]]
        assert (row["host"], row["path"]) == (host, path) and row["verdict"] in ("allow", "block")
        assert row["rule"] == (max(fits)[1] if fits else None) and (not fits or row["verdict"] == max(fits)[2])
