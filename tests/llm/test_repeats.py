"""Removal of repeated strings and passages against a search of every window."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from staykit.llm.substring_dedup import WORD, remove_repeated_words
from staykit.llm.suffix_dedup import remove_repeated_bytes


def covered(rows, size):
    """For each row of units: which lie in a window that starts more than once."""
    seen = Counter(row[i : i + size] for row in rows for i in range(len(row) - size + 1))
    out = []
    for row in rows:
        starts = [i for i in range(len(row) - size + 1) if seen[row[i : i + size]] > 1]
        gone = {k for i in starts for k in range(i, i + size)}
        out.append([k in gone for k in range(len(row))])
    return out


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with shared passages, whole copies, runs of one letter, and empty ones."""
    pick = random.Random(5)
    passages = ["".join(pick.choice("abcdé \n") for _ in range(600)) for _ in range(5)]
    rows = []
    for i in range(120):
        text = "".join(pick.choice("abcdefghijé \n") for _ in range(pick.randint(0, 300)))
        for _ in range(pick.randint(0, 3)):
            start = pick.randint(0, 400)
            text += pick.choice(passages)[start : start + pick.randint(0, 400)] + "".join(pick.choice("xyz ") for _ in range(pick.randint(0, 60)))
        rows.append((i, text))
    return [*rows, (200, None), (201, ""), (202, "a" * 700), (203, "ab " * 300), (204, rows[5][1]), (205, passages[0]), (None, passages[1]), (206, "z" * 199)]


def test_repeated_bytes(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, kept string")
    found = {r.doc_id: r for r in remove_repeated_bytes(docs).collect()}
    rows = [(t or "").encode() for _, t in texts]
    for (i, _), row, gone in zip(texts, rows, covered(rows, 200), strict=True):
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        assert (bytes(found[i].kept), found[i].n_bytes, found[i].n_spans) == (bytes(b for b, g in zip(row, gone, strict=True) if not g), len(row), runs)


def test_repeated_words(spark, texts):
    found = {r.doc_id: r for r in remove_repeated_words(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    rows = [tuple(re.findall(WORD, t or "")) for _, t in texts]
    for (i, _), row, gone in zip(texts, rows, covered(rows, 35), strict=True):
        assert (found[i].kept, found[i].n_removed) == (" ".join(w for w, g in zip(row, gone, strict=True) if not g), sum(gone))


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_bytes(none).count() == remove_repeated_words(none).count() == 0
