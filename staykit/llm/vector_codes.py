"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a learned codebook.

Codebooks are learned by k-means on whole numbers, so results are exact and the same in every run. Most
distances need not be computed, since most parts keep their entry. For that, every part keeps its b closest
entries with lower bounds of their distances, in order, and one outer bound for all other entries. When entries
move, the bounds are loosened by as much; a part is looked at again only where the bounds leave its nearest entry
open, and then its distances are compared as whole numbers.

Each round is one pass over the vectors. It writes them with their new bounds and deletes what the round before wrote.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staykit.session import shared_dir

SLACK = 1e-6  # far more than the rounding of distances, so that bounds never rule out an entry at equal distance


@dataclass
class Near:
    """For one part of many vectors: the closest entries, and what is known of their distances."""

    entry: np.ndarray  # b entries for each vector, the nearest first
    above: np.ndarray  # upper bound of the distance to the nearest entry
    below: np.ndarray  # b lower bounds: for the second entry and all behind it, for the third and all behind it, ..., for the rest

    def after(self, moved: np.ndarray, b: int) -> Near:
        """The bounds after the entries moved by these distances, for only the b closest entries."""
        below = self.below - np.c_[moved[self.entry[:, 1:]], np.full(len(self.entry), moved.max())]
        below = np.minimum.accumulate(below[:, ::-1], axis=1)[:, ::-1]
        return Near(self.entry[:, :b], self.above + moved[self.entry[:, 0]], below[:, :b])


def squares(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of points (n, width) to entries (n or 1, k, width), as whole numbers."""
    out = np.zeros((len(points), entries.shape[1]), np.int64)
    for place in range(points.shape[1]):
        out += (points[:, place, None] - entries[:, :, place]) ** 2
    return out


def search(points: np.ndarray, book: np.ndarray, b: int) -> Near:
    """The b closest of all entries; at equal distance the first entry of the book is nearer."""
    far = squares(points, book[None])
    order = np.argsort(far, axis=1, kind="stable")[:, : b + 1]
    far = np.sqrt(np.take_along_axis(far, order, axis=1).astype(np.float64))
    return Near(order[:, :b].astype(np.uint8), far[:, 0], np.c_[far[:, 1:], np.full((len(far), b + 1 - far.shape[1]), np.inf)])


def update(points: np.ndarray, book: np.ndarray, near: Near) -> tuple[Near, int]:
    """The closest entries after the book moved, and the furthest place from which an entry became the nearest.

    Bounds settle most points, distances to the known closest entries most others, and distances to all the rest.
    """
    entry, above, below = near.entry.copy(), near.above.copy(), near.below.copy()
    unsure = np.flatnonzero(above >= below[:, 0] - SLACK * (1 + above))
    far = squares(points[unsure], book[entry[unsure]])
    order = np.lexsort((entry[unsure], far), axis=1)
    far = np.sqrt(np.take_along_axis(far, order, axis=1).astype(np.float64))
    inside = far[:, 0] < below[unsure, -1] - SLACK * (1 + far[:, 0])
    some, order, far = unsure[inside], order[inside], far[inside]
    entry[some], above[some] = np.take_along_axis(entry[some], order, axis=1), far[:, 0]
    below[some] = np.minimum(np.c_[far[:, 1:], below[some, -1]], below[some, -1:])
    rest = unsure[~inside]
    found = search(points[rest], book, entry.shape[1])
    entry[rest], above[rest], below[rest] = found.entry, found.above, found.below
    return Near(entry, above, below), int(order[:, 0].max(initial=0))


@dataclass
class Codebooks:
    """The entries of every part position."""

    entries: np.ndarray  # part, entry, place
    moved: np.ndarray  # part, entry: how far the entry moved in the last round
    keeps: int  # how many closest entries are kept for each part of a vector

    def learned(self, sums: np.ndarray, furthest: int) -> Codebooks:
        """Each entry replaced by the mean of its parts, rounded down; entries without parts stay.

        sums: for each part and entry, how many parts it has and their sum at each place. From now on only as many closest
        entries are kept as were of use, but at least an eighth of all.
        """
        n = sums[:, :, :1]
        entries = np.where(n > 0, sums[:, :, 1:] // np.maximum(n, 1), self.entries)
        moved = np.sqrt(((entries - self.entries) ** 2).sum(axis=2).astype(np.float64))
        return Codebooks(entries, moved, min(self.keeps, max(furthest + 1, entries.shape[1] // 8, 1)))


def assign(state: DataFrame, books: Codebooks, kept: int) -> DataFrame:
    """One pass: every vector with the nearest entries of its parts, their bounds and its error, and a row of sums from each task.

    kept: how many closest entries the state has for each part, 0 if it has none yet.
    """
    parts, k, width = books.entries.shape
    names = ["row", "points", "entries", "bounds", "error", "sums"]

    def binary(values: list[np.ndarray], kind: type) -> pa.Array:
        return pa.array([x.tobytes() for x in np.stack(values, axis=1).astype(kind)], pa.binary())

    def stored(batch: pa.RecordBatch, name: str, kind: str) -> np.ndarray:
        return np.frombuffer(b"".join(batch.column(name).to_pylist()), kind).reshape(batch.num_rows, parts, -1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, furthest, schema = np.zeros((parts, k, 1 + width), np.int64), 0, None
        for batch in (b for b in batches if b.num_rows):
            points = batch.column("points").flatten().to_numpy().reshape(-1, parts, width).astype(np.int64)
            if kept:
                entries, bounds = stored(batch, "entries", "u1"), stored(batch, "bounds", "<f4").astype(np.float64)
            near, error = [], np.zeros(len(points), np.int64)
            for p, book in enumerate(books.entries):
                if kept:
                    old = Near(entries[:, p], bounds[:, p, 0], bounds[:, p, 1:]).after(books.moved[p], books.keeps)
                    new, place = update(points[:, p], book, old)
                    furthest = max(furthest, place)
                else:
                    new = search(points[:, p], book, books.keeps)
                nearest = new.entry[:, 0]
                error += ((points[:, p] - book[nearest]) ** 2).sum(axis=1)
                np.add.at(sums[p], nearest, np.c_[np.ones(len(points), np.int64), points[:, p]])
                near.append(new)
            # Bounds are stored in four bytes, rounded to the safe side.
            safe = [np.c_[np.nextafter(x.above.astype("f4"), np.float32(np.inf)), np.nextafter(x.below.astype("f4"), np.float32(-np.inf))] for x in near]
            columns = [batch.column("row"), batch.column("points"), binary([x.entry for x in near], np.uint8), binary(safe, np.float32), pa.array(error)]
            out = pa.RecordBatch.from_arrays([*columns, pa.nulls(len(points), pa.list_(pa.int64()))], names=names)
            schema = out.schema
            yield out
        if schema:
            yield pa.RecordBatch.from_arrays([*(pa.nulls(1, field.type) for field in list(schema)[:-1]), pa.array([[furthest, *sums.ravel().tolist()]], schema.field("sums").type)], schema=schema)

    row = state.schema["row"].dataType.simpleString()
    return state.mapInArrow(run, f"row {row}, points array<int>, entries binary, bounds binary, error long, sums array<long>")


def gathered(state: DataFrame) -> tuple[np.ndarray, int]:
    """The sums of all tasks, and the furthest place of all."""
    places = state.where("sums is not null").select(F.posexplode("sums").alias("place", "value")).groupBy("place")
    found = sorted(places.agg(F.sum("value"), F.max("value")).collect())
    return np.array([total for _, total, _ in found[1:]], np.int64), found[0][2]


def remove(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def compress(vectors: DataFrame, id: str, vector: str, keep: list[str], parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """Learn codebooks from all vectors and code every vector with them.

    Returns a table of the columns `keep`, `code` (the entry of each part, two hexadecimal digits each) and `error` (the
    squared distances of the parts to their entries, added up), and the codebooks (part, entry, place).

    Vectors that are null or hold null, NaN or infinite values are left out. A value x counts as floor(scale * x), within
    limits that keep sums of squares below 2^63 (for 64 values: x up to 45,000 either way). Shorter vectors are filled up
    with zeros, also to a multiple of `parts`. Codebooks start with the first vectors in the order of `id`, null last, and
    have fewer entries if there are fewer vectors; `entries` is at most 256. At equal distance the first entry is taken.
    Without vectors the table and the codebooks are empty.
    """
    spark = vectors.sparkSession
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(vector).isNotNull()).where(finite)
    width = -(-(usable.agg(F.max(F.size(vector))).first()[0] or 1) // parts)
    most = float(min(1 << 30, isqrt((2**63 - 1) // (parts * width)) // 2))

    def whole(x: Column) -> Column:
        return F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(most)), F.lit(-most))).cast("int")

    points = F.slice(F.concat(F.transform(vector, whole), F.array_repeat(F.lit(0), parts * width)), 1, parts * width)
    state = usable.select(F.struct(*keep).alias("row"), F.col(id).alias("id"), points.alias("points"))
    first = state.orderBy(F.col("id").asc_nulls_last(), "points").limit(entries).select("points").collect()
    start = np.array([r.points for r in first], np.int64).reshape(-1, parts, width).transpose(1, 0, 2)
    books = Codebooks(start, np.zeros(start.shape[:2]), max(1, min(len(first), entries // 4)))
    state, kept, last = state.select("row", "points"), 0, None
    if not first:
        return state.select("row.*", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), start

    folder = f"{shared_dir(spark)}/vector-codes-{uuid.uuid4().hex}"
    for step in range(rounds + 1):
        path = f"{folder}/round={step}"
        written = assign(state, books, kept)
        written.write.parquet(path)
        written = spark.read.schema(written.schema).parquet(path)
        if last:
            remove(spark, last)
        state, kept, last = written.where("sums is null").drop("sums"), books.keeps, path
        if step < rounds:
            sums, furthest = gathered(written)
            books = books.learned(sums.reshape(parts, len(first), 1 + width), furthest if step else kept)
    digits = F.lower(F.hex("entries"))
    code = F.concat(*(F.substring(digits, 1 + 2 * kept * p, 2) for p in range(parts)))
    return state.select("row.*", code.alias("code"), "error"), books.entries


def with_label_errors(coded: DataFrame, label: str = "label") -> DataFrame:
    """Add `label_error`: the errors of all vectors with the same label, null included, added up.

    The sums are written first, so that Spark knows their size when it chooses the join.
    """
    spark = coded.sparkSession
    sums = coded.groupBy(F.col(label).alias("of")).agg(F.try_sum("error").alias("label_error"))
    path = f"{shared_dir(spark)}/label-errors-{uuid.uuid4().hex}"
    sums.write.parquet(path)
    sums = spark.read.schema(sums.schema).parquet(path)
    return coded.join(sums, coded[label].eqNullSafe(sums["of"])).drop("of")
