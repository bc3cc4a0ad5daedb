"""Byte-level BPE against the library that defines the rank files. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken

from tradewind.llm import byte_bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)


@pytest.fixture(scope="module")
def reference():
    return tiktoken.Encoding("reference", pat_str=byte_bpe.SPLIT, mergeable_ranks=byte_bpe.read_ranks(PATH), special_tokens={})


def _texts():
    rng = random.Random(5)
    odd = [None, "", " ", "\n\n  \t", "a" * 5000, " " * 3000 + "x", "naïve 𝔘𝔫𝔦 的中文 👩‍👩‍👧 it's 12³ <|endoftext|>", "é\x1c\x85b"]
    return odd + ["".join(rng.choice(["the", " ", "é", "的", "'s", "\n", "👍", "12", "#!"]) for _ in range(rng.randrange(80)))
                  for _ in range(200)]


def test_ids_bytes_and_offsets(spark, reference):
    texts = _texts()
    rows = spark.createDataFrame([(k, t, 7, "x") for k, t in enumerate(texts)], "doc_id long, text string, IDS int, decoded string")
    got = byte_bpe.decode_ids(byte_bpe.encode_texts(rows, PATH), PATH).withColumn(
        "read", byte_bpe.decoded_text(byte_bpe.F.col("decoded"))).collect()
    assert len(got) == len(texts)
    for r in got:
        text = texts[r["doc_id"]] or ""
        assert r["ids"] == reference.encode_ordinary(text)
        assert r["read"] == text and bytes(r["decoded"]) == text.encode() and r["text"] == texts[r["doc_id"]]
        for number, start, end in zip(r["ids"], r["starts"], r["ends"], strict=True):
            token = reference.decode_single_token_bytes(number)
            assert token in text[start:end].encode() and 0 <= start < end <= len(text)


def test_blocks_of_a_long_text_give_the_same_ids(reference, monkeypatch):
    texts = [" ".join(t for t in _texts() if t) * 3, "", "a b", "x" * 300]
    whole = byte_bpe.piece_encoder(PATH).encode(texts)
    for name, value in (("BLOCK", 50), ("MOST_PIECES", 20), ("MOST_WAITING", 30)):
        monkeypatch.setattr(byte_bpe, name, value)
    parts = byte_bpe.piece_encoder(PATH).encode(texts)
    assert all(a.tolist() == b.tolist() for a, b in zip(whole, parts, strict=True))
    assert whole[1].tolist() == [number for text in texts for number in reference.encode_ordinary(text)]


def test_split_characters_and_unknown_ids(spark, reference):
    rows = byte_bpe.encode_texts(spark.createDataFrame([("a𝔘𝔘b",), ("ab",), (None,)], "text string"), PATH)
    counts = rows.select(byte_bpe.split_characters(rows.starts, rows.ends).alias("n")).collect()
    assert [r["n"] for r in counts] == [2, 0, 0]
    ids = spark.createDataFrame([([10 ** 8, 5],), (None,), ([],), ([5, None],), ([-1],), ([64, 65],)], "ids array<int>")
    assert [r["decoded"] for r in byte_bpe.decode_ids(ids, PATH).collect()] == [
        None, None, b"", None, None, reference.decode_bytes([64, 65])]
    assert byte_bpe.encode_texts(rows.limit(0), PATH).count() == 0
