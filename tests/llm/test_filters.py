"""Quality rules, licence notices, secrets, url lists and toxicity on small tables made up for the test."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import functions as F

from ethospark.llm import licenses, line_quality, secret_scan, toxicity, url_filter

DOC = "doc_id long, text string"


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def repeated_words(text: str, size: int = 8) -> int:
    """Words in windows that occur twice or more, by definition."""
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(w[i : i + size]) for i in range(len(w) - size + 1)]
    return len({k for i, x in enumerate(windows) if windows.count(x) > 1 for k in range(i, i + size)})


def test_quality_measures(spark):
    words = " ".join(f"w{i}" for i in range(30))
    texts = [None, "", " \n ", words, f"{words}\n{words}", "a b c d e f g h " * 2 + words, "x " * 400,
             f"{words}.\nHome | About | Contact | Help\n", "Home | About | News | Help\n" * 9 + words, "é#*$ <b>&|% ü"]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], DOC + ", kept string")
    got = by_id(line_quality.clean_lines(docs))
    for i, text in enumerate(texts):
        text = text or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\x0c\r")]
        assert got[i]["n_words"] == len(found)
        assert got[i]["word_chars"] == sum(map(len, found))
        assert got[i]["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert got[i]["n_dup_lines"] == len(lines) - len(set(lines))
        assert got[i]["n_repeat_words"] == repeated_words(text)
    assert [i for i in got if got[i]["kept"]] == [3, 7]
    assert got[7]["clean_text"] == f"{words}."
    assert line_quality.clean_lines(docs.limit(0)).count() == 0


def test_licence_places_and_notices(spark):
    filler = "word " * 100
    texts = [None, "", "CC BY cc-by. All  Rights, reserved", "general public licence", filler + "Released under the MIT License." + filler,
             "This work is licensed under the GNU General Public License, version 3.", "rights reserved all", "all rights " * 40 + "reserved",
             "K by cc"]
    docs = spark.createDataFrame(list(enumerate(texts)), DOC)
    got = by_id(licenses.find_licenses(docs))
    places = {i: [(p["start"], p["label"]) for p in r["places"]] for i, r in got.items()}
    assert places[2] == [(0, "cc-by"), (2, "cc-by"), (4, "reserved")]
    assert places[5] == [(7, "gpl")] and places[7] == [(78, "reserved")]
    assert not any(places[i] for i in (0, 1, 3, 4, 6, 8))
    assert {m["label"] for m in got[4]["matches"]} == {"mit"}
    assert {m["label"] for m in got[5]["matches"]} == {"gpl-3"}
    assert got[0]["n_words"] == 0 and got[2]["n_words"] == 7
    assert licenses.find_licenses(docs.limit(0)).count() == 0


def test_long_notices_are_found_wherever_they_stand(spark):
    notices = {" ".join(f"{c}{i}" for i in range(n)): c for c, n in (("a", 20), ("b", 45), ("c", 150))}
    docs = spark.createDataFrame([(k, "x " * k + " y ".join(notices) + " x" * 40) for k in range(0, 64, 7)], DOC)
    for r in licenses.find_licenses(docs, notices=notices).collect():
        assert {m["label"] for m in r["matches"] if m["containment"] == 1} == {"a", "b", "c"}


def naive_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, rank, end) of the first three rules with Python's own search."""
    out = []
    for rank, (_, pattern, group, least) in enumerate(secret_scan.RULES[:3]):
        out += [(m.start(), rank, m.end()) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return sorted(out)


def test_secrets_and_ledger(spark, scratch):
    # none of these is a real credential
    texts = [None, "", "é🙂 password: secret: abcdefgh1234", 'token = "' + "0a" * 20 + '" AKIA' + "A1" * 8, "AKIA1 " + "f" * 31 + " " + "e" * 33,
             "API-KEY api_key=12345678 APIKEY: 'x'", "gh" + "p_" + "Zz" * 18, 'token = "' + "0a" * 20 + '" AKIA' + "A1" * 8]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], DOC + ", secrets string")
    got = by_id(secret_scan.find_secrets(docs, f"{scratch}/ledger"))
    for i, text in enumerate(texts):
        assert [(s["start"], s["rank"], s["end"]) for s in got[i]["secrets"] if s["rank"] < 3] == naive_secrets(text or "")
    assert [s["kind"] for s in got[6]["secrets"]] == ["github"]
    scanned = lambda: spark.read.parquet(f"{scratch}/ledger/scanned").count()
    assert scanned() == 6  # the null text equals the empty one, and one text stands twice
    more = docs.select("doc_id", "text").unionByName(spark.createDataFrame([(50, "passwd=12345678")], DOC))
    assert len(by_id(secret_scan.find_secrets(more, f"{scratch}/ledger"))[50]["secrets"]) == 1
    assert scanned() == 7


def test_private_keys_with_header_lines(spark, scratch):
    # made-up keys
    body = "\n".join(["Ab1+" * 16] * 3000)
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n"
    line = lambda side, kind: f"-----{side} {kind}-----"
    rsa, pgp = "RSA PRIVATE KEY", "PGP PRIVATE KEY BLOCK"
    keys = [f"{line('BEGIN', rsa)}\n{headers}{body}\n{line('END', rsa)}", f"{line('BEGIN', pgp)}\nVersion: x 1.0 (y)\n\n{body}\n=a1B2\n{line('END', pgp)}",
            f"{line('BEGIN', rsa)}\n{headers}{body}", f"{line('BEGIN', rsa)}\\n{'Ab1+' * 16}\\n{line('END', rsa)}"]
    docs = spark.createDataFrame([(i, f"before {k}, after") for i, k in enumerate(keys)] + [(9, line("BEGIN", rsa) + " - and so on. " * 9000)], DOC)
    found = secret_scan.find_secrets(docs, f"{scratch}/keys")
    got = by_id(found.withColumn("text", secret_scan.redacted(F.col("text"), F.col("secrets"))))
    assert [got[i]["text"] for i in range(4)] == ["before [secret], after"] * 4
    assert got[9]["secrets"] == []


def test_redaction_merges_overlaps(spark, scratch):
    text = 'é token = "' + "0a" * 20 + '" and ' + "b" * 40 + " end"  # made up
    found = secret_scan.find_secrets(spark.createDataFrame([(1, text), (2, "plain"), (3, None)], DOC), f"{scratch}/l")
    got = by_id(found.withColumn("text", secret_scan.redacted(F.col("text"), F.col("secrets"))))
    assert [got[i]["text"] for i in (1, 2, 3)] == ['é [secret]" and [secret] end', "plain", None]


def test_url_rules(spark):
    urls = [None, "no scheme", "HTTP://A.Example.COM/de/x?q", "http://example.com/d", "https://x.example.net/en/", "http://net/", "http://y.net",
            "http://notnet/", "http://a.org/fr/1#x", "http://www.bad-site.test/?a", "ftp://z.net?/", "http://deep.bad-site.test/p"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    hosts = spark.createDataFrame([("bad-site.test",), ("bad-site.test",), (None,)], "key string")
    got = by_id(url_filter.judge_urls(pages, ["net/", "example.com/de/"], ["example.net/en/", "org/fr/"], hosts), "page_id")
    assert [(got[i]["host"], got[i]["path"]) for i in (0, 1, 2, 6)] == [("", ""), ("", ""), ("a.example.com", "/de/x"), ("y.net", "")]
    rules = {2: "example.com/de/", 4: "example.net/en/", 5: "net/", 8: "org/fr/"}
    assert {i: r["rule"] for i, r in got.items() if r["rule"]} == rules
    assert sorted(i for i, r in got.items() if r["verdict"] == "block") == [2, 5, 9, 11]


def test_cascade_is_exact_over_its_keys(spark):
    keys = spark.range(20_000).select(F.concat(F.lit("host"), "id").alias("key"))
    listed = keys.where("substr(key, 5) % 7 = 0")
    cascade = url_filter.build_cascade(listed, keys)
    found = cascade.find(np.array([f"host{i}" for i in range(20_000)], object))
    assert np.flatnonzero(found).tolist() == list(range(0, 20_000, 7))
    assert len(cascade.levels) > 1 and sum(x.nbytes for x in cascade.levels) < 20_000
    assert not url_filter.build_cascade(listed.limit(0), keys).find(np.array(["host0"], object)).any()


def chain_by_enumeration(level, emit, move):
    """Each word's chance of the toxic state from all state sequences."""
    n, total, toxic = len(level), 0.0, np.zeros(len(level))
    weight = toxicity.emissions(np.array([level]), emit)[0]
    for code in range(1 << n):
        states = [code >> i & 1 for i in range(n)]
        p = np.exp(sum(weight[i] for i in range(n) if states[i]) + sum(move[a, b] for a, b in zip(states, states[1:])))
        total += p
        toxic += p * np.array(states)
    return toxic / total


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(1)
    emit, move = rng.normal(size=(3, 5)), rng.normal(size=(2, 2))
    level = np.array([0, 3, 0, 4, 1, 2])
    got = toxicity.marginals(np.array([[*level, -1, -1]]), emit, move)[0][0]
    assert np.allclose(got, [*chain_by_enumeration(level, emit, move), 0, 0])


def test_long_texts_are_one_chain():
    rng = np.random.default_rng(2)
    sizes = [0, 150, 1, 64, 0, 700, 65, 0]
    first = np.concatenate([[0], np.cumsum(sizes)])
    level = rng.integers(0, 5, first[-1]) * (rng.random(first[-1]) < 0.2)
    for move in (rng.normal(size=(2, 2)), np.array([[3.0, -3.0], [-3.0, 3.0]])):
        emit = rng.normal(size=(3, 5))
        got = toxicity.tag(level, first, emit, move)
        want = [toxicity.marginals(level[None, a:b], emit, move)[0][0] for a, b in zip(first, first[1:]) if b > a]
        assert np.allclose(got, np.concatenate(want), atol=1e-9)
    assert len(toxicity.tag(level[:0], np.zeros(3, int), emit, move)) == 0


def test_toxic_words_are_learnt(spark):
    # invented insults between invented words
    rng = np.random.default_rng(5)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for i in range(600):
        text = rng.choice(vocabulary, rng.integers(5, 200)).tolist()
        if i % 3 == 0:
            for _ in range(2):
                text.insert(int(rng.integers(len(text))), str(rng.choice(["grmpf", "blöd🙂", "zonk"])))
        rows.append((i, " ".join(text), int(i % 3 == 0)))
    train = [r for r in rows if r[0] % 5]
    model = toxicity.fit([r[1] for r in train], [r[2] == 1 for r in train])
    docs = spark.createDataFrame(rows + [(1000, None, 0), (1001, "", 0), (1002, "é ZONK, zonk!", 1)], DOC + ", score int")
    got = by_id(toxicity.score_texts(docs, model))
    right = [(got[r[0]]["score"] >= 0.5) == (r[2] == 1) for r in rows if r[0] % 5 == 0]
    assert np.mean(right) > 0.97
    assert got[1000]["score"] == got[1001]["score"] < 0.5 and got[1000]["toxic_spans"] == []
    assert [(s["start"], s["end"]) for s in got[1002]["toxic_spans"]] == [(2, 12)]


def test_chains_are_drawn_from_all_texts(monkeypatch):
    # invented insults; texts that come first in the alphabet are shorter
    texts = [f"{start}{i} {'w ' * n}{'zonk' if i % 2 else 'fine'}" for start, n in (("a", 5), ("z", 20)) for i in range(200)]
    seen = []
    fit_chain = toxicity.fit_chain
    monkeypatch.setattr(toxicity, "fit_chain", lambda table, marks: seen.append(table) or fit_chain(table, marks))
    toxicity.fit(texts, ["zonk" in t for t in texts], most_chains=40)
    listed = seen[0][seen[0].max(axis=1) > 0]
    assert len(listed) == 40 and set((listed >= 0).sum(axis=1).tolist()) == {7, 22}


def test_toxicity_without_both_labels():
    for labels in ([], [True] * 5, [False] * 5):
        model = toxicity.fit([f"text {i}" for i in range(len(labels))], labels)
        assert len(model.terms) == 0
