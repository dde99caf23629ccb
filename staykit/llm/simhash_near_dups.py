"""Group documents whose SimHash fingerprints differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staykit.llm.batches import bounded
from staykit.llm.components import components
from staykit.llm.hamming import BITS, in_tables

ALL = np.uint64(2**64 - 1)


def majority_bits(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each text, whose hashes end at `ends`, the bits that more than half of its hashes have."""
    sizes = np.diff(np.r_[0, ends])
    out = np.zeros(len(ends), np.uint64)
    some = np.flatnonzero(sizes)
    if len(some):
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes = np.add.reduceat(bits, np.r_[0, ends[:-1]][some], axis=0, dtype=np.int32)
        out[some] = np.packbits(2 * votes > sizes[some, None], axis=1, bitorder="little").view("<u8")[:, 0]
    return out


def shingle_hashes(text: str, words: int) -> list[int]:
    """XXH64 with seed 42 of every run of `words` words; of all words if there are fewer."""
    found = text.encode().lower().split()  # of bytes, both know ASCII only
    if len(found) <= words:
        return [xxhash.xxh64_intdigest(b" ".join(found), 42)] if found else []
    row, ends, at = b" ".join(found), [], -1
    for word in found:
        at += len(word) + 1
        ends.append(at)
    digest = xxhash.xxh64_intdigest
    starts = [0, *(e + 1 for e in ends)]
    return [digest(row[a:b], 42) for a, b in zip(starts, ends[words - 1 :], strict=False)]


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """doc_id and the SimHash `fingerprint` (a signed 64-bit number) of each text; 0 for a text without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text", 2 << 20):
            each = [shingle_hashes(x or "", words) for x in batch.column("text").to_pylist()]
            row = np.fromiter((h for hashes in each for h in hashes), np.uint64)
            bits = majority_bits(row, np.cumsum([len(h) for h in each]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits.view(np.int64))], names=["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint long")


def root(parent: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The roots of some rows in a forest of parents; shortens the paths to them."""
    up = parent[at]
    while (parent[up] != up).any():
        up = parent[up]
    parent[at] = up
    return up


def nearby(prints: np.ndarray, ends: np.ndarray, radius: int) -> np.ndarray:
    """Join rows whose fingerprints differ in at most `radius` bits; returns the first row of each row's group.

    Each row is compared with the rows up to `ends`, where its bucket ends. Fingerprints are stored as
    64 planes, one bit of 64 rows in each word, so one operation compares a bit of 64 pairs. Carries
    run through a few counter planes, and a comparison ends as soon as every pair is past the radius.
    """
    n = len(prints)
    parent = np.arange(n)
    words = -(-n // 64)
    bits = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T
    planes = np.zeros((BITS, 8 * words), np.uint8)
    planes[:, : -(-n // 8)] = np.packbits(bits, axis=1, bitorder="little")
    planes = planes.view("<u8")
    counters = radius.bit_length()
    start = (1 << counters) - 1 - radius  # so that one more than the radius overflows
    for first in range(0, n, 64):
        rows = slice(first, min(n, first + 64))
        # A wide bucket is taken piece by piece, so that memory doesn't grow with it.
        for left in range(first // 64, -(-int(ends[rows].max()) // 64), 4096):
            part = slice(left, min(left + 4096, -(-int(ends[rows].max()) // 64)))
            shape = rows.stop - first, part.stop - left
            count = [np.full(shape, ALL if start >> c & 1 else 0, np.uint64) for c in range(counters)]
            over = np.zeros(shape, np.uint64)
            for b in range(BITS):
                carry = planes[b, part][None, :] ^ np.where(bits[b, rows], ALL, np.uint64(0))[:, None]
                for c in range(counters):
                    count[c], carry = count[c] ^ carry, count[c] & carry
                over |= carry
                if b % 4 == 3 and b > 8 and (over == ALL).all():
                    break
            hits = ~over
            for row in np.flatnonzero(hits.any(axis=1)):
                near = np.flatnonzero(np.unpackbits(hits[row].view(np.uint8), bitorder="little")) + 64 * left
                near = near[(near > first + row) & (near < n)]
                if len(near):
                    roots = root(parent, np.r_[first + row, near])
                    parent[roots] = roots.min()
    return root(parent, np.arange(n))


def in_parts(rows: DataFrame, most: int) -> DataFrame:
    """Each row (id, fingerprint, table, bucket) with the `part` in which it is compared.

    A bucket is one part. One with more than `most` rows is dealt into blocks, and each two of them are a part, so no task
    compares a large bucket alone.
    """
    large = rows.groupBy("table", "bucket").agg(F.ceil(F.count("*") / most).cast("int").alias("blocks")).where("blocks > 1")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: k != F.col("own"))
    pairs = F.when(F.col("blocks").isNull(), F.array(F.lit(0).cast("long"))).otherwise(F.transform(others, lambda k: F.xxhash64(F.least(k, "own"), F.greatest(k, "own"))))
    dealt = rows.join(large, ["table", "bucket"], "left").withColumn("own", own).select("id", "fingerprint", "table", "bucket", F.explode(pairs).alias("pair"))
    return dealt.select("id", "fingerprint", F.xxhash64("table", "bucket", "pair").alias("part"))


def near_links(prints: DataFrame, radius: int, most: int = 1 << 15) -> DataFrame:
    """Links (a, b) that connect all rows (id, fingerprint) whose fingerprints differ in at most `radius` bits.

    Where many rows are near each other, each gets one link to their first row, not one to each. A task holds
    a few parts of up to about 2 * `most` rows at once.
    """

    def links(rows: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
        ids, bits = (rows.column(c).to_numpy() for c in ("id", "fingerprint"))
        to = nearby(bits.view(np.uint64), np.repeat(np.r_[starts[1:], len(ids)], np.diff(np.r_[starts, len(ids)])), radius)
        moved = np.flatnonzero(to != np.arange(len(ids)))
        return pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[to[moved]])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in chain(batches, [None]):
            held += [batch] if batch else []
            if held and (batch is None or sum(map(len, held)) > 8 * most):
                rows = pa.Table.from_batches(held)
                part = rows.column("part").to_numpy()
                starts = np.r_[0, np.flatnonzero(part[1:] != part[:-1]) + 1]
                if batch is None:
                    yield links(rows, starts)
                elif len(starts) > 1:  # the last part may go on in the next batch
                    yield links(rows.slice(0, starts[-1]), starts[:-1])
                    held = rows.slice(starts[-1]).to_batches()

    return in_parts(in_tables(prints, radius), most).repartition("part").sortWithinPartitions("part", "id").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """For each document (doc_id, text): its `fingerprint` and `component_id`.

    Fingerprints of `words`-word shingles that differ in at most `radius` bits are linked, and
    component_id is the smallest doc_id that links lead to. Equal fingerprints are compared once.
    Texts that are null or have no words share fingerprint 0. A row without an id belongs to the
    component of its fingerprint.
    """
    prints = fingerprints(docs, words).checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").cast("long").alias("id"))
    groups = components(near_links(classes.where("id is not null"), radius))
    classes = classes.join(groups, F.col("id") == F.col("node"), "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")
