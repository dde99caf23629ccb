"""BPE encoding and packing against the tokenizers library."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from staykit.llm import bpe, packing
from staykit.llm.queries import tokenizer_path

ODD = ["", "a\x1c b \x1f  c\x00\x0b\x0c d_e", "  a  b\n\n c \n", "I'm  <|endoftext|> x", "a" * 40, "日本語 ½ x\x85 y\xa0z \x1c b", "'s''t 've 123abc  ", "😀😀 ñ", "==== \\\\ ...", "ab" * 30_000]


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(3)
    wide = [" ".join(chr(i) + chr(i + 1) + "  " + chr(i) * 2 for i in range(k, k + 900, 2)) for k in (0x20, 0x600, 0x3000, 0x1F300)]
    return [*ODD, *wide, *("".join(pick.choice("ab e\n'stx0 1.,  thein") for _ in range(pick.randint(0, 4000))) for _ in range(60))]


@pytest.fixture(scope="module")
def wanted(texts):
    return [e.ids for e in Tokenizer.from_file(tokenizer_path()).encode_batch(texts, add_special_tokens=False)]


def test_round_trip(spark, texts, wanted):
    docs = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in bpe.decode(bpe.encode(docs, tokenizer_path()), tokenizer_path()).collect()}
    assert [rows[i].ids for i in range(len(texts))] == wanted
    assert [rows[i].decoded for i in range(len(texts))] == texts
    assert (rows[-1].ids, rows[-1].decoded) == ([], "")


def test_every_id_is_packed_once(spark, texts, wanted):
    docs = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string").coalesce(1)
    pieces = packing.pack(docs, tokenizer_path(), size=256, pool=32).orderBy("doc_id", "start").collect()
    ids: dict[int, list[int]] = {}
    for p in pieces:
        assert p.start == len(ids.setdefault(p.doc_id, []))
        ids[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
    assert ids == {i: [*w, 0] for i, w in enumerate(wanted)} | {-1: [0]}
    room: dict[int, int] = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == room.get(p.sequence_id, 0)
        room[p.sequence_id] = p.offset + p.length
    assert max(room.values()) <= 256
    assert sum(n < 256 for n in room.values()) <= -(-len(texts) // 32) + 1


def test_heavy_documents_are_spread():
    placed = packing.place([90, 90, 10, 10], 100, hidden=1)
    assert {k for piece, _, _, k in placed if piece < 2} == {0, 1}
    assert os.path.exists(tokenizer_path())


def test_very_long_white_space_is_packed(spark):
    text = "a" + " " * 1_000_001
    ids = Tokenizer.from_file(tokenizer_path()).encode(text, add_special_tokens=False).ids
    pieces = packing.pack(spark.createDataFrame([(1, text)], "doc_id long, text string"), tokenizer_path()).orderBy("start").collect()
    assert np.frombuffer(b"".join(p.ids for p in pieces), "<u4").tolist() == [*ids, 0]
