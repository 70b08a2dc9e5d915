"""Encoding and decoding against another implementation of the same vocabulary, on texts made up for these tests."""

from __future__ import annotations

import os

import numpy as np
import pytest
import tiktoken

from sellerlake.llm import byte_pairs
from tests.llm.conftest import prose


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def reference(ranks):
    return tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})


TEXTS = [
    "It's the dog's 12,345th day...  two  spaces\n\n\tand a tab ", "<|endoftext|> is text", "über Straße 東京都 🙂🙂 é", "a" * 700,
    "=" * 90 + " " * 50, "  x", " ", "\r\n", "\x00\x01",
]


def test_ids_equal_and_bytes_return(spark, docs, ranks, reference, nothing):
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()] + [(500 + i, t) for i, t in enumerate(TEXTS)]
    table = spark.createDataFrame([(*r, b"x") for r in rows], "doc_id long, text string, bytes binary").repartition(3)
    tokens = byte_pairs.encode(table, ranks)
    got = byte_pairs.decode(tokens, ranks).collect()
    want = [(i, np.array(reference.encode_ordinary(t or ""), dtype="<u4").tobytes(), (t or "").encode()) for i, t in rows]
    key = lambda r: (r[0] is None, r[0], r[1])
    assert sorted(((r["doc_id"], bytes(r["ids"]), bytes(r["bytes"])) for r in got), key=key) == sorted(want, key=key)
    assert all(4 * r["n_tokens"] == len(r["ids"]) for r in got)
    assert byte_pairs.decode(byte_pairs.encode(nothing, ranks), ranks).count() == 0


def test_long_texts_in_parts_give_the_same_ids(monkeypatch, ranks, reference):
    monkeypatch.setattr(byte_pairs, "BLOCK", 50)
    monkeypatch.setattr(byte_pairs, "REMEMBERED", 20)
    single = np.array([ranks[bytes([i])] for i in range(256)], dtype=np.int32)
    encoder = byte_pairs.Encoder(byte_pairs.merges_of(ranks), single, byte_pairs.PATTERN)
    texts = [" ".join(prose(1, 300)), "", "x  y " * 60, *TEXTS, "\n ".join(prose(2, 90))]
    assert encoder.encode(texts) == [np.array(reference.encode_ordinary(t), dtype="<u4").tobytes() for t in texts]


def test_the_leftmost_of_equal_pairs_is_merged_first():
    vocabulary = {bytes([i]): i for i in range(256)} | {b"aa": 256, b"aab": 257, b"ab": 258}
    single = np.arange(256, dtype=np.int32)
    encoder = byte_pairs.Encoder(byte_pairs.merges_of(vocabulary), single, byte_pairs.PATTERN)
    assert np.frombuffer(encoder.encode(["aaab"])[0], dtype="<u4").tolist() == [256, 258]


def test_unknown_ids_are_an_error(spark, ranks):
    tokens = spark.createDataFrame([(1, np.array([60000], dtype="<u4").tobytes())], "doc_id long, ids binary")
    with pytest.raises(Exception, match="ids without a token"):
        byte_pairs.decode(tokens, ranks).collect()
