"""SimHash groups, fingerprint search and components against comparisons of every pair."""

from __future__ import annotations

import random

import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from staykit.llm.components import components
from staykit.llm.fingerprints import add_fingerprints, compare, search
from staykit.llm.hamming import in_tables
from staykit.llm.simhash_near_dups import in_parts, near_duplicates, near_links


def smallest_reachable(nodes, near):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and near(a, b):
                x, y = find(a), find(b)
                parent[max(x, y)] = min(x, y)
    return {n: find(n) for n in nodes}


def fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark):
    pick = random.Random(2)
    base = [[pick.choice("abcdefghijklmnop") for _ in range(200)] for _ in range(15)]
    rows = [(900, None), (901, ""), (902, " \n"), (903, "One"), (904, "one"), (905, "one two")]
    for i in range(300):
        words = list(pick.choice(base))
        for _ in range(pick.randint(0, 6)):
            words[pick.randrange(200)] = pick.choice("QRSTabc")
        rows.append((i * 7 % 311, " ".join(words)))
    found = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    prints = {i: fingerprint(t) for i, t in rows}
    assert {i: r.fingerprint % 2**64 for i, r in found.items()} == prints
    assert {i: r.component_id for i, r in found.items()} == smallest_reachable(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 60), (60, 50), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 50: 50, 60: 50}


def test_search_finds_all_within_the_radius(spark):
    pick = random.Random(4)
    prints = [pick.getrandbits(63) for _ in range(60)]
    prints += [p ^ sum(1 << pick.randrange(63) for _ in range(k)) for p in prints for k in (1, 3, 5)]
    wanted = spark.createDataFrame([(p,) for p in prints[:60]], "fingerprint long")
    found = sorted(map(tuple, search(wanted, spark.createDataFrame([(p,) for p in [*prints, *prints[:5], None]], "fingerprint long"), 3).collect()))
    assert found == sorted((a, b, prints[:5].count(b) + 1) for a in prints[:60] for b in prints if (a ^ b).bit_count() <= 3)


def test_near_documents_are_counted(spark):
    # Made-up texts: ids from 0 to 39 in two groups of copies, and one text alone.
    texts = ["a common text with a few words", "quite another story told elsewhere"]
    rows = [(k, (k + 1) % 42, texts[k % 4 == 0], "x") for k in range(40)] + [(40, 41, "alone here", None), (41, 0, None, "")]
    found = {r.doc_id: r for r in compare(spark.createDataFrame(rows, "doc_id long, next_id long, text string, edited string")).collect()}
    assert {k: r.n_near for k, r in found.items() if r.n_near is not None} == {0: 9, 20: 9, 40: 0}
    assert len(found) == 42 and found[1].near_next == 1 and found[40].near_edited < 1


def test_large_buckets_are_compared_in_several_tasks(spark):
    pick = random.Random(6)
    prints = sorted({sum(1 << b for b in pick.sample(range(40, 63), 5)) for _ in range(900)})
    rows = spark.createDataFrame(list(enumerate(prints)), "id long, fingerprint long")
    parts = in_parts(in_tables(rows, 3), 50).groupBy("part").agg(F.count("*").alias("n")).toPandas().n
    assert len(parts) > 100 and parts.max() < 200
    found = {r.node: r.component for r in components(near_links(rows, 3, 50)).collect()}
    wanted = smallest_reachable(range(len(prints)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {k: found.get(k, k) for k in wanted} == wanted


def test_equal_texts_have_equal_fingerprints(spark):
    docs = spark.createDataFrame([("a few words",), ("a few words",), (None,), ("",)], "text string")
    a, b, none, empty = (r.print for r in add_fingerprints(docs, {"print": "text"}).collect())
    assert a == b and none == empty == 0


def test_near_copies_without_ids_are_dropped(spark):
    # Made-up texts; a copy differs in white space, so it has the same fingerprint.
    first, second, third = (" ".join(f"{name}{k}" for k in range(80)) for name in ("ox", "elm", "tin"))
    rows = [(None, first), (None, first + " "), (None, second), (7, third), (None, third + " ")]
    left = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r.doc_id or 0, r.text.strip()) for r in left) == sorted([(0, first), (0, second), (7, third)])
