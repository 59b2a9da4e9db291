"""Byte-pair encoding and token files against the tokenizers library, with texts made up for the test."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ethospark.llm import bpe, token_files

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [
    None, "", " ", "\n\t", "don't we'll 're ''''s", "ΑΣ ΟΔΟΣ İstanbul ǅ ﬁ ẞ", "é ́x", "a\x1cb\x1f\x85\xa0　c",
    "x<|endoftext|>y <|startoftext|><|ENDOFTEXT|>", "日本語 한국어 🙂🙂 ½²٣ 12345", "a" * 3000, "the " * 5000, "\x00\x7f",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(VOCABULARY)


def expected(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("abcdeghinorst'. ,!09éüñßΣ\n<|>"), max_size=60))
def test_ids_equal_the_librarys(text):
    library = Tokenizer.from_file(VOCABULARY) if not hasattr(test_ids_equal_the_librarys, "t") else test_ids_equal_the_librarys.t
    test_ids_equal_the_librarys.t = library
    assert np.frombuffer(bpe.text_encoder(VOCABULARY)(text), "<u4").tolist() == expected(library, text)


def test_encode_and_decode_odd_texts(spark, library):
    docs = spark.createDataFrame([(i, t, "old", b"x") for i, t in enumerate(ODD)], "doc_id long, text string, decoded string, ids binary")
    rows = bpe.encode_texts(docs, VOCABULARY, decoded=True).orderBy("doc_id").collect()
    assert rows[0].asDict().keys() == {"doc_id", "ids", "decoded"}
    for text, row in zip(ODD, rows):
        ids = expected(library, text)
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_encode_empty_table(spark):
    assert bpe.encode_texts(spark.createDataFrame([], "doc_id long, text string"), VOCABULARY).count() == 0


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 32])
def test_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001).astype(np.uint32)
    packed = token_files.pack(ids, bits)
    assert len(packed) == -(-1001 * bits // 8)
    assert (token_files.unpack(packed, 1001, bits) == ids).all()


def test_random_access_crosses_blocks():
    ids = np.arange(50_000, dtype="<u4") % 8191
    file = token_files.TokenFile(token_files.file_bytes([3, None], [ids[:20_000].tobytes(), ids[20_000:].tobytes()], 13))
    assert file.doc_ids == [3, None] and file.starts.tolist() == [0, 20_000, 50_000]
    for a, b in ((0, 1), (16_383, 16_385), (10, 49_999), (7, 7)):
        assert (file.ids(a, b) == ids[a:b]).all()


def test_token_files_hold_the_corpus_in_order(spark, library, scratch):
    texts = [(i, t) for i, t in enumerate(ODD)] + [(99, "last"), (None, "without an id")]
    docs = spark.createDataFrame(texts[::-1], "doc_id long, text string").repartition(3)
    token_files.write_token_files(docs, f"{scratch}/t", VOCABULARY, file_ids=500)
    found = {r["doc_id"]: r for r in token_files.read_token_files(spark, f"{scratch}/t").collect()}
    at = 0
    for key, text in [(None, "without an id"), *texts[:-1]]:
        ids = np.array([*expected(library, text), 1], "<u4")
        assert (found[key]["start"], found[key]["n_tokens"], found[key]["ids_crc32"]) == (at, len(ids), zlib.crc32(ids))
        at += len(ids)
    assert len(found) == len(texts)


def test_more_than_a_thousand_files_of_one_task_keep_their_order(spark, library, scratch):
    docs = spark.range(1100).selectExpr("id as doc_id", "'a' as text").coalesce(1)
    token_files.write_token_files(docs, f"{scratch}/t", VOCABULARY, file_ids=1)
    assert [r["start"] for r in token_files.read_token_files(spark, f"{scratch}/t").orderBy("doc_id").collect()] == list(range(0, 2200, 2))
