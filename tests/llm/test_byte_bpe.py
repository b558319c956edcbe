"""Byte-level BPE against the tiktoken library, and round trips, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import struct

import pytest
import tiktoken

from logsignal.llm import byte_bpe
from tests.conftest import sf_dir

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module", params=["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"])
def rank_lines(request):
    return byte_bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], request.param))


@pytest.fixture(scope="module")
def direct(rank_lines):
    ranks = byte_bpe.Vocabulary(rank_lines).ranks
    return tiktoken.Encoding("direct", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def made_up_texts():
    rng = random.Random(8)
    letters = ["a", "ab", "aA '", " \n", "é", "=-", "0 ", "\n\t  　", "日本語", "eE st", "👩‍💻🏽", "\x00\x1c\x85", "ßçñ."]
    texts = ["".join(rng.choices(rng.choice(letters), k=rng.randint(1, 80))) for _ in range(400)]
    long = "".join(rng.choices("abc é日\n  ..", k=700_000))
    return [None, "", *texts, "<|endoftext|>", "x" * 300_000 + " y", long, long[::-1]]


def test_ids_match_tiktoken_and_decode(spark, rank_lines, direct):
    rows = spark.createDataFrame(list(enumerate(made_up_texts())), "decoded long, text string")
    encoded = byte_bpe.encode_texts(rows.repartition(2), rank_lines)
    for row in byte_bpe.decode_tokens(encoded.withColumnRenamed("decoded", "id"), rank_lines).collect():
        text = row.text or ""
        ids, starts = direct.encode_ordinary(text), []
        assert row.token_ids == ids
        assert bytes(row.decoded) == text.encode() and row.decoded_text == text
        if len(text) < 100:
            for i in range(len(ids)):
                before = len(direct.decode_bytes(ids[:i]))
                starts.append(next(c for c in range(len(text)) if len(text[:c + 1].encode()) > before))
            assert row.token_starts == starts


def test_stored_documents(spark, rank_lines, direct):
    documents = spark.read.parquet(os.path.join(sf_dir("sf0.01"), "documents.parquet")).select("doc_id", "text")
    for row in byte_bpe.encode_texts(documents, rank_lines).collect():
        assert row.token_ids == direct.encode_ordinary(row.text or "")


def test_round_trip_digests(spark, rank_lines, direct):
    texts = dict(enumerate(made_up_texts()))
    rows = spark.createDataFrame(list(texts.items()), "n_tokens long, text string").coalesce(2)
    for i, n, ids_sum, bytes_sum in byte_bpe.round_trip_digests(rows.withColumnRenamed("n_tokens", "id"), rank_lines, "id").collect():
        ids = direct.encode_ordinary(texts[i] or "")
        assert n == len(ids) and ids_sum == hashlib.sha256(struct.pack(f"<{n}I", *ids)).hexdigest()
        assert bytes_sum == hashlib.sha256((texts[i] or "").encode()).hexdigest()


def test_odd_ids(spark, rank_lines, direct):
    split = direct.encode_ordinary("語")[:1] if len(direct.encode_ordinary("語")) > 1 else direct.encode_ordinary("👩")[:1]
    lists = [None, [], [None, -4, 10**9], direct.encode_ordinary("ab "), split]
    rows = spark.createDataFrame([(x,) for x in lists], "token_ids array<int>").coalesce(1)
    found = [(bytes(r.decoded), r.decoded_text) for r in byte_bpe.decode_tokens(rows, rank_lines).collect()]
    assert found[:4] == [(b"", ""), (b"", ""), (b"", ""), (b"ab ", "ab ")]
    assert found[4] == (direct.decode_bytes(split), "�")


def test_no_rows(spark, rank_lines):
    rows = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.decode_tokens(byte_bpe.encode_texts(rows, rank_lines), rank_lines).count() == 0
