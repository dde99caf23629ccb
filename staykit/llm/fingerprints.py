"""SimHash fingerprints of documents by weighted terms, their likeness, and a search among them.

Every distinct word of a text votes on each bit with the word's hash: for the bit if it is set in the
hash, else against it. Long words have more votes, since short ones are in every text. Texts that
share words so get fingerprints that differ in few bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import pi

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staykit.llm.batches import bounded, texts
from staykit.llm.hamming import BITS, signed, table_masks


def simhashes(many: list[str], most_votes: int = 12) -> np.ndarray:
    """The fingerprint of each text, as an unsigned 64-bit number; 0 for a text without words."""
    terms: dict[str, int] = {}
    each = [[terms.setdefault(word, len(terms)) for word in set(text.lower().split())] for text in many]
    sizes = np.array([len(x) for x in each])
    out = np.zeros(len(many), np.uint64)
    some = np.flatnonzero(sizes)
    if len(some):
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, terms), np.uint64, len(terms))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.int8)
        weights = np.minimum(np.fromiter(map(len, terms), np.int64, len(terms)), most_votes).astype(np.int8)
        votes = (2 * bits - 1) * weights[:, None]
        row = np.fromiter((t for found in each for t in found), np.int64, sizes.sum())
        sums = np.add.reduceat(votes[row], np.r_[0, np.cumsum(sizes)[:-1]][some], axis=0, dtype=np.int64)
        out[some] = np.packbits(sums > 0, axis=1, bitorder="little").view("<u8")[:, 0]
    return out


def add_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add a fingerprint (a signed 64-bit number) for each text column: {new column: text column}.

    Null texts and texts without words have fingerprint 0. Existing columns with the new names are replaced.
    """
    source = docs.drop(*columns)
    schema = T.StructType([*source.schema.fields, *(T.StructField(name, T.LongType()) for name in columns)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, next(iter(columns.values())), 2 << 20):
            new = [pa.array(simhashes(texts(batch, text)).view(np.int64)) for text in columns.values()]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=[*batch.schema.names, *columns])

    return source.mapInArrow(run, schema)


def likeness(a: str, b: str) -> Column:
    """How like two fingerprints' texts are, from 0 to 1: the cosine that their differing bits stand for."""
    return F.greatest(F.lit(0.0), F.cos(F.bit_count(F.col(a).bitwiseXOR(F.col(b))) * pi / BITS))


def search(wanted: DataFrame, prints: DataFrame, radius: int = 3) -> DataFrame:
    """All (wanted, found) pairs of fingerprints that differ in at most `radius` bits, and how many `rows` have the found one.

    Both tables have a column `fingerprint`; repeated ones are counted first. Tables that each compare some
    blocks of bits bring the pairs together, so nothing within the radius is missed. A pair that several
    tables bring together is taken from the first of them.
    """
    wanted = wanted.select("fingerprint").where("fingerprint is not null").distinct()
    prints = prints.where("fingerprint is not null").groupBy("fingerprint").agg(F.count("*").alias("rows"))
    masks = table_masks(radius, prints.count(), bucket=256)

    def keyed(rows: DataFrame, name: str, *more: str) -> DataFrame:
        return rows.select(F.col("fingerprint").alias(name), *more, F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(signed(m))) for m in masks))).alias("table", "bits"))

    a, b = keyed(wanted, "wanted").alias("a"), keyed(prints, "found", "rows").alias("b")
    differ = F.col("wanted").bitwiseXOR(F.col("found"))
    first = F.coalesce(*(F.when(differ.bitwiseAND(F.lit(signed(m))) == 0, F.lit(k)) for k, m in enumerate(masks)))
    same = (F.col("a.table") == F.col("b.table")) & (F.col("a.bits") == F.col("b.bits"))
    return a.join(b, same & (F.bit_count(differ) <= radius) & (first == F.col("a.table"))).select("wanted", "found", "rows")


def count_near(wanted: DataFrame, docs: DataFrame, radius: int = 3) -> DataFrame:
    """For each row of `wanted` (doc_id, fingerprint): how many other rows of `docs` are within `radius` bits, as `n_near`.

    `wanted` is a part of `docs`. Rows without a fingerprint are left out; rows that share an id get one result.
    """
    found = search(wanted, docs, radius).groupBy("wanted").agg((F.sum("rows") - 1).alias("n_near"))
    return wanted.join(found, F.col("fingerprint") == F.col("wanted")).groupBy("doc_id").agg(F.max("n_near").alias("n_near"))


def compare(docs: DataFrame) -> DataFrame:
    """Fingerprints of documents (doc_id, next_id, text, edited) beside those of an edited copy and of the next document.

    near_edited and near_next tell how like those two are, from 0 to 1. n_near is how many other documents are within three
    bits; it is worked out for ids divisible by 20 and null for the rest. If ids repeat, the next document is any one of its id.
    """
    both = add_fingerprints(docs, {"fingerprint": "text", "edited_fingerprint": "edited"})
    prints = both.select("doc_id", "next_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint").checkpoint()
    following = prints.groupBy(F.col("doc_id").alias("next_id")).agg(F.min("fingerprint").alias("next_fingerprint"))
    near = count_near(prints.where("doc_id % 20 = 0").select("doc_id", "fingerprint"), prints)
    likes = likeness("fingerprint", "edited_fingerprint").alias("near_edited"), likeness("fingerprint", "next_fingerprint").alias("near_next")
    return prints.join(following, "next_id").join(near, "doc_id", "left").select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", *likes, "n_near")
