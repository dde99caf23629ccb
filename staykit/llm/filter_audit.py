"""What each filter removes from a corpus, in every order in which the filters can be applied.

A filter removes a document if it is the first in the order that the document fails. Orders, sorted as words, have
ranks (Lehmer codes), and orders that begin alike have neighbouring ranks. So the orders in which one filter comes
first among those that a document fails are a few intervals of ranks. Documents are counted by the set of filters that
they fail; each set's count is added where its intervals begin and taken off where they end, and running sums along the
ranks give the number removed in every order at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staykit.llm.batches import bounded

FILTERS = "ABCDE"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#$%&*|"
INNER_BYTES = bytes(range(0x80, 0xC0))  # bytes of a UTF-8 character after its first
COUNTS = ["n", "good", "toxic"]


def failed_alone(text: bytes) -> int:
    """The filters A to D that a text fails, as bits 0 to 3.

    A: under 50 words. B: under 65 % of the words are different. C: over 5 % capitals A-Z. D: any of the signs #$%&*|.
    """
    words = text.split()  # bytes are split at the space and at codes 9 to 13 only
    length = len(text.translate(None, INNER_BYTES))
    capitals = len(text) - len(text.translate(None, CAPITALS))
    marked = len(text.translate(None, SYMBOLS)) < len(text)
    return (len(words) < 50) | (100 * len(set(words)) < 65 * len(words)) << 1 | (100 * capitals > 5 * length) << 2 | marked << 3


def failure_counts(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """Documents of each part by the set of filters A to E that they fail: part, failed (bits), n, good, toxic.

    E is failed by a text that a document with a smaller doc_id has too, in any part. Documents are (doc_id, text, `part`);
    a null text counts as empty. Of rows that share text and id, one passes E; a missing id counts as the largest.
    good and toxic are documents that labels (doc_id, quality, toxic) mark with 1; several labels of a document add up
    to one. Only digests of texts are shuffled, and equal texts are reduced to one row before that.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            texts = [x or b"" for x in batch.column("text").cast(pa.binary()).to_pylist()]
            failed = pa.array(map(failed_alone, texts), pa.int32())
            digests = pa.array((hashlib.blake2b(x, digest_size=16).digest() for x in texts), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("part"), failed, digests], names=["doc_id", "part", "failed", "digest"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(part).cast("string").alias("part"), "text")
    rows = rows.mapInArrow(run, "doc_id long, part string, failed int, digest binary")
    one = [F.max(F.when(F.col(mark) == 1, 1).otherwise(0)).alias(name) for mark, name in (("quality", "good"), ("toxic", "toxic"))]
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(*one)
    rows = rows.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"]).checkpoint()

    alone = rows.groupBy("part", "failed").agg(F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))
    # All documents count as copies first; then the first document of each text moves over to those that pass E.
    order = F.struct(F.coalesce("doc_id", F.lit((1 << 63) - 1)), "part", "failed", "good", "toxic")
    firsts = rows.groupBy("digest").agg(F.min(order).alias("first")).select("first.*")
    firsts = firsts.groupBy("part", "failed").agg(F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))
    copy = 1 << FILTERS.index("E")
    moved = firsts.select("part", F.explode(F.array(F.struct("failed", F.lit(1).alias("sign")), F.struct((F.col("failed") + copy).alias("failed"), F.lit(-1).alias("sign")))).alias("to"), *COUNTS)
    moved = moved.select("part", "to.failed", *((F.col("to.sign") * F.col(c)).alias(c) for c in COUNTS))
    every = alone.select("part", (F.col("failed") + copy).alias("failed"), *COUNTS).unionByName(moved)
    return every.groupBy("part", "failed").agg(*(F.sum(c).alias(c) for c in COUNTS)).where("n > 0")


def removal_intervals(filters: str) -> Iterator[tuple[int, int, int, int]]:
    """(failed, step, first, end): documents that fail these filters (bits) go at this step in the orders first to end - 1."""
    n = len(filters)
    for failed in range(1, 1 << n):
        fails = [k for k in range(n) if failed >> k & 1]
        passes = [k for k in range(n) if not failed >> k & 1]
        for before in range(len(passes) + 1):
            alike = factorial(n - 1 - before)  # orders that begin with the same before + 1 filters
            for begin in ((*start, k) for start in permutations(passes, before) for k in fails):
                first = sum((k - sum(other < k for other in begin[:at])) * factorial(n - 1 - at) for at, k in enumerate(begin))
                yield failed, before + 1, first, first + alike


def audit(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What each step of each order of the filters removes, for every part.

    counts: (part, failed, n, good, toxic), where `failed` holds the filters that n documents fail, the first letter of
    `filters` in the lowest bit; good and toxic of them are marked so. Rows for the same set add up. Null is a part of
    its own. `filters` are different letters in ascending order, few enough to list all their orders.

    Returns a row for each part, filter_order and step, zeros included: kept (after the step), removed (by it),
    redundant (fail its filter, removed before), unique_fails (fail only its filter), good_lost and toxic_lost (removed
    by it), shapley (removed by its filter in all orders together). No counts give no rows.
    """
    n = len(filters)
    spark = counts.sparkSession
    counts = counts.select("part", "failed", *COUNTS).checkpoint()

    def failing(only: bool) -> Column:
        def fails(k: int) -> Column:
            return F.col("failed") == 1 << k if only else F.col("failed").bitwiseAND(F.lit(1 << k)) != 0

        return F.create_map(*(x for k, letter in enumerate(filters) for x in (F.lit(letter), F.sum(F.when(fails(k), F.col("n")).otherwise(0)))))

    # A row for every part, order and step, with all that does not depend on the order.
    parts = counts.groupBy("part").agg(F.sum("n").alias("total"), failing(only=False).alias("fails"), failing(only=True).alias("alone"))
    orders = F.lit(["".join(p) for p in permutations(filters)])
    places = parts.select("*", F.posexplode(orders).alias("rank", "filter_order")).select("*", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("step"))
    places = places.withColumn("filter", F.substr("filter_order", "step", F.lit(1)))
    places = places.select("part", "rank", "step", "filter_order", "filter", "total", F.col("fails")[F.col("filter")].alias("fails"), F.col("alone")[F.col("filter")].alias("alone"))

    # The changes of each step's count from one order to the next.
    intervals = spark.createDataFrame(list(removal_intervals(filters)), "failed int, step int, first int, end int")
    ends = F.inline(F.array(F.struct(F.col("first").alias("rank"), F.lit(1).alias("sign")), F.struct(F.col("end").alias("rank"), F.lit(-1).alias("sign"))))
    changes = counts.join(F.broadcast(intervals), "failed").select("part", "step", *COUNTS, ends).where(F.col("rank") < factorial(n))
    changes = changes.select("part", "rank", "step", *((F.col("sign") * F.col(c)).alias(c) for c in COUNTS))

    facts = ["filter_order", "filter", "total", "fails", "alone"]
    rows = places.unionByName(changes, allowMissingColumns=True).groupBy("part", "rank", "step")
    rows = rows.agg(*(F.max(c).alias(c) for c in facts), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS))
    along = Window.partitionBy("part", "step").orderBy("rank")
    rows = rows.select("part", "rank", "step", *facts, *(F.sum(c).over(along).alias(c) for c in COUNTS))
    so_far, of_filter = Window.partitionBy("part", "rank").orderBy("step"), Window.partitionBy("part", "filter")
    results = {
        "kept": F.col("total") - F.sum("n").over(so_far),
        "removed": F.col("n"),
        "redundant": F.col("fails") - F.col("n"),
        "unique_fails": F.col("alone"),
        "good_lost": F.col("good"),
        "toxic_lost": F.col("toxic"),
        "shapley": F.sum("n").over(of_filter),
    }
    return rows.select("part", "filter_order", "step", *(value.alias(name) for name, value in results.items()))
