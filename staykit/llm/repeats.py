"""Find every window of a text that starts somewhere else too, without a row per window.

A window is a fixed number of consecutive units (bytes or words) of one document. Each window picks
an anchor: the short run of units inside it with the smallest hash. Equal windows pick equal anchors
at equal distances, so only windows around repeated anchors need comparing. Neighbouring windows
mostly share their anchor and are handled as one block. Rounds then compare blocks by the string
that all their windows share. A block whose shared string is unique is done, one whose whole string
occurs twice repeats throughout, and any other is cut into smaller blocks. The shared string so grows
until it is the window itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staykit.llm.batches import bounded
from staykit.llm.tables import Members, members, stored

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
LOW = np.uint64((1 << 32) - 1)
BLOCK = "key long, first long, n long, lead long, shared long, whole long"


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Powers:
    """Powers of the hash's base and of its inverse, as many as were needed so far."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def to(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, 2 * len(cls.up))
            cls.up, cls.down = (np.multiply.accumulate(np.r_[np.uint64(1), np.full(size - 1, base, np.uint64)]) for base in (BASE, INVERSE))
        return cls.up[:n], cls.down[:n]


class Hashes:
    """Hashes of any stretch of a row of 64-bit units, each in constant time."""

    def __init__(self, units: np.ndarray):
        up, self.down = Powers.to(len(units) + 1)
        self.sums = np.zeros(len(units) + 1, np.uint64)
        np.cumsum(units * up[:-1], out=self.sums[1:])

    def runs(self, length: int) -> np.ndarray:
        """Of every stretch of this length, by its start."""
        return mixed((self.sums[length:] - self.sums[:-length]) * self.down[: len(self.sums) - length])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.down[starts])


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every `width` values in a row, by its start."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :])


def blocks(units: np.ndarray, ends: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """Blocks of windows that share an anchor, for documents joined in one row and ending at `ends`.

    Returns for each block its document, first window, number of windows, distance from that window
    to the anchor, and the hashes of the anchor and of all that the windows cover.
    """
    if len(units) < window:
        return tuple(np.zeros(0, np.uint64 if k > 3 else np.int64) for k in range(6))
    hashes = Hashes(units)
    grams = hashes.runs(gram)
    anchors = (smallest((grams & ~LOW) | np.arange(len(grams), dtype=np.uint64), window - gram + 1) & LOW).astype(np.int64)
    starts = np.arange(len(anchors))
    document = np.searchsorted(ends, starts, side="right")
    inside = starts + window <= ends[document]
    starts, anchors, document = starts[inside], anchors[inside], document[inside]
    if not len(starts):
        return blocks(units[:0], ends, window, gram)
    new = np.r_[True, (anchors[1:] != anchors[:-1]) | (document[1:] != document[:-1])]
    at = np.flatnonzero(new)
    first, n, anchor, document = starts[at], np.diff(np.r_[at, len(starts)]), anchors[at], document[at]
    lead = anchor - first
    whole = hashes.of(first, first + n - 1 + window) + mixed((lead * window + n).astype(np.uint64))
    return document, first - np.r_[0, ends][document], n, lead, grams[anchor], whole


def anchored(docs: DataFrame, units: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], window: int, gram: int, anchors: Members | None = None) -> DataFrame:
    """The blocks of all documents (key, text), or only those around some anchors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text", 1 << 18):
            keys = batch.column("key").to_numpy(zero_copy_only=False)
            row, ends = units(batch.column("text").cast(pa.binary()).to_pylist())
            document, *rest = blocks(row, ends, window, gram)
            if anchors and len(document):
                some = anchors.of(rest[3].view(np.int64))
                document, rest = document[some], [x[some] for x in rest]
            if len(document):
                yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64) if x.dtype != np.uint64 else x.view(np.int64)) for x in (keys[document], *rest)], names=[c.split()[0] for c in BLOCK.split(", ")])

    return docs.where("text is not null").mapInArrow(run, BLOCK)


def common(found: DataFrame) -> Members:
    """The shared strings that several blocks have. Without all other blocks there is little to move."""
    return members(found.groupBy("shared").count().where("count > 1"), "shared")


def judged(found: DataFrame) -> DataFrame:
    """Blocks that repeat or may repeat in part, with two flags: `repeated` and `open`.

    An open block meets blocks that share its inner string but not all of it. Of repeated blocks one
    stands for all in later rounds. Counting goes before joining, so a string that a third of all
    documents have reaches the joins as one row.
    """
    strings = found.groupBy("shared", "whole").agg(F.count("*").alias("times"), F.min(F.struct("key", "first")).alias("stands"))
    kinds = strings.groupBy("shared").agg(F.count("*").alias("kinds"), F.max("times").alias("most")).where("kinds > 1 or most > 1")
    live = strings.join(kinds, "shared").select("shared", "whole", "times", "stands", (F.col("kinds") > 1).alias("several"))
    return found.join(live, ["shared", "whole"]).select(
        *(c for c in found.columns if c not in ("shared", "whole")),
        (F.col("times") > 1).alias("repeated"),
        (F.col("several") & ((F.col("times") == 1) | (F.struct("key", "first") == F.col("stands")))).alias("open"),
    )


def narrowed(open_blocks: DataFrame, size: int, window: int, cut: Callable[[Column, Column, Column], Column]) -> DataFrame:
    """Cut open blocks into blocks of `size` windows and hash those.

    open_blocks: key, first, n, lead, `around` (the units around the anchor), `reach` (how many of these
    come before it) and `origin` (where they start). Windows are counted back from their anchor, so equal windows come to lie
    in equal blocks.
    """
    last = F.col("lead") - F.col("n") + 1
    parts = open_blocks.select("*", F.explode(F.sequence(F.floor(last / size), F.floor(F.col("lead") / size))).alias("part"))
    near, far = F.greatest(last, F.col("part") * size), F.least(F.col("lead"), F.col("part") * size + size - 1)
    parts = parts.select("key", "origin", "around", "reach", "part", (F.col("first") + F.col("lead") - far).alias("first"), (far - near + 1).alias("n"), far.alias("lead"))
    shared = cut(F.col("around"), F.col("reach") - F.col("part") * size, F.lit(window - size + 1))
    whole = cut(F.col("around"), F.col("reach") - F.col("lead"), F.col("n") - 1 + window)
    return parts.select("key", "origin", "first", "n", "lead", F.xxhash64(shared, "part").alias("shared"), F.xxhash64(whole, "lead", "n").alias("whole"))


def doubtful(docs: DataFrame, found: DataFrame, parts: Callable[[Column], Column], cut: Callable, window: int) -> DataFrame:
    """The open blocks of `found`, each with the units its windows cover."""
    blocks_of = found.where("open").groupBy("key").agg(F.collect_set(F.struct("first", "n", "lead")).alias("blocks"))

    def surroundings(units: Column) -> Column:
        return F.transform("blocks", lambda b: F.struct(b["first"].alias("first"), b["first"].alias("origin"), b["n"].alias("n"), b["lead"].alias("lead"), b["lead"].alias("reach"), cut(units, b["first"], b["n"] - 1 + window).alias("around")))

    blocks_of = stored(blocks_of)
    docs = docs.where(members(blocks_of, "key").column("key"))
    # The array of one element names the text's units, so that they are taken apart once a text.
    return docs.join(blocks_of, "key").select("key", F.explode(F.transform(F.array(parts(F.col("text"))), surroundings)[0]).alias("b")).select("key", "b.*")


def repeated_windows(docs: DataFrame, units: Callable, parts: Callable[[Column], Column], cut: Callable, window: int, gram: int, sizes: tuple[int, ...]) -> DataFrame:
    """For each document (key, text) with windows that start elsewhere too: its key and `spans`.

    spans: an array of (first, n), n windows in a row from the first on. units: hashes the units of a
    batch of texts. parts and cut: a text's units as a column, and a stretch of them. sizes: windows
    in a block in each later round, down to 1.
    """
    anchors = common(anchored(docs, units, window, gram))
    found = stored(judged(stored(anchored(docs, units, window, gram, anchors))))
    repeated = found.where("repeated").select("key", "first", "n")
    rounds = stored(doubtful(docs, found, parts, cut, window))
    for size in sizes:
        found = narrowed(rounds, size, window, cut)
        found = judged(stored(found.where(common(found).column("shared"))))
        if size > 1:
            found = stored(found)
            still = found.where("open").select("key", "origin", "first", "n", "lead").distinct()
            rounds = rounds.select("key", "origin", "reach", "around").join(still, ["key", "origin"])
        repeated = repeated.unionAll(found.where("repeated").select("key", "first", "n"))
    return stored(repeated.groupBy("key").agg(F.collect_set(F.struct("first", "n")).alias("spans")))


def with_spans(rows: DataFrame, spans: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: T.StructType) -> DataFrame:
    """What `run` makes of rows (row, text) with the spans found for their key, null if there are none.

    Only texts that may have spans are shuffled.
    """
    some, kind = members(spans, "key"), pa.list_(pa.struct([("first", pa.int64()), ("n", pa.int64())]))

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(~some.of(batch.column("key").to_numpy())))
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("text"), pa.nulls(batch.num_rows, kind)], names=["row", "text", "spans"])

    found = rows.where(some.column("key")).join(spans, "key", "left").select("row", "text", "spans")
    return found.mapInArrow(run, schema).unionByName(rows.mapInArrow(lambda batches: run(others(batches)), schema))


def covered(spans: list[dict] | None, window: int) -> list[tuple[int, int]]:
    """The stretches of units that the windows cover, in order and apart from each other."""
    out: list[tuple[int, int]] = []
    for first, n in sorted((s["first"], s["n"]) for s in spans or ()):
        end = first + n - 1 + window
        if out and first <= out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], end)
        else:
            out.append((first, end))
    return out
