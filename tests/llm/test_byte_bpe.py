"""Byte-level encoding against the tiktoken library, with texts made up for the test."""

from __future__ import annotations

import base64
import os

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ethospark.llm import byte_bpe

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = [
    None, "", " ", "\n\t ", "don't we'll 're ''''s", "a\x1cb\x1f\x85\xa0　c  d", "<|endoftext|>", "日本語 한국어 🙂🙂 ½²٣ 12345",
    "a" * 3000, "ab" * 2000 + "c", "日" * 700, "the " * 5000, "\x00\x7f", "é" * 128, "é" * 129, "x\n\n\n  y   ",
]


@pytest.fixture(scope="module")
def library():
    with open(RANKS, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_librarys(library):
    encoder = byte_bpe.byte_encoder(RANKS)

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.text(st.sampled_from("abcdeghinorst'. ,!09éüñßΣ\n\t\x1c\xa0日한🙂"), max_size=80), max_size=5))
    def check(texts):
        for text, ids in zip(texts, encoder.encode(texts)):
            assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
            assert encoder.decode(ids) == text.encode()

    check()


def test_every_token_is_the_merge_of_two_others(library):
    encoder = byte_bpe.byte_encoder(RANKS)
    for rank in range(0, library.n_vocab, 97):
        token = library.decode_single_token_bytes(rank)
        assert encoder._merge_long(encoder._bytes[np.frombuffer(token, np.uint8)]).tolist() == [rank]


def test_small_memory_changes_nothing(library):
    encoder = byte_bpe.ByteEncoder(RANKS, limit=3)
    for text in ["one two three four five", "two six", "", "one seven eight nine two"]:
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == library.encode_ordinary(text)


def test_table_with_odd_texts_and_clashing_columns(spark, library):
    docs = spark.createDataFrame([(i, t, "old", b"x") for i, t in enumerate(ODD)] * 2, "doc_id long, text string, decoded string, ids binary")
    rows = byte_bpe.encode_texts(docs, RANKS, decoded=True).collect()
    assert len(rows) == 2 * len(ODD) and rows[0].asDict().keys() == {"doc_id", "ids", "decoded"}
    for row in rows:
        text = ODD[row["doc_id"]] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode_ordinary(text)
        assert row["decoded"] == text.encode()
    assert byte_bpe.encode_texts(docs.limit(0), RANKS).count() == 0
