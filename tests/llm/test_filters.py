"""Line quality, the audit of filter orders and vector codes."""

from __future__ import annotations

from itertools import product
from pathlib import Path

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from staykit.llm import filter_audit, queries, vector_codes

AUDIT_SQL = Path(queries.__file__).with_name("filter_order_audit.sql")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_filter_audit_matches_sql(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    con = duckdb.connect()
    for table in ("documents", "labels"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    found = queries.filter_order_audit(spark, folder)
    wanted = con.execute(AUDIT_SQL.read_text())
    assert found.columns == [column[0] for column in wanted.description]
    assert sorted(map(tuple, found.collect())) == sorted(wanted.fetchall())


def test_filter_audit_of_odd_rows(spark):
    texts = [(1, None, None), (2, "", "a"), (2, "", "a"), (None, "", "a"), (3, "A#", "a"), (4, "one two " * 200_000, "a")]
    docs = spark.createDataFrame([(*row, 0) for row in texts], "doc_id long, text string, source string, failed int")
    labels = spark.createDataFrame([(3, 1, 0), (3, 0, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    counts = {(r.part, r.failed): (r.n, r.good, r.toxic) for r in filter_audit.failure_counts(docs, labels).collect()}
    assert counts == {(None, 0b00001): (1, 0, 0), ("a", 0b10001): (3, 0, 0), ("a", 0b01101): (1, 1, 1), ("a", 0b00010): (1, 0, 0)}
    assert filter_audit.audit(filter_audit.failure_counts(docs.limit(0), labels)).count() == 0
    two = filter_audit.audit(spark.createDataFrame([("p", 3, 4, 1, 0), ("p", 2, 5, 0, 0), ("p", 0, 6, 0, 0)], "part string, failed int, n long, good long, toxic long"), "XY")
    assert sorted(map(tuple, two.collect())) == [
        ("p", "XY", 1, 11, 4, 0, 0, 1, 0, 4),
        ("p", "XY", 2, 6, 5, 4, 5, 0, 0, 14),
        ("p", "YX", 1, 6, 9, 0, 5, 1, 0, 14),
        ("p", "YX", 2, 6, 0, 4, 0, 0, 0, 4),
    ]


def plain_codes(points, parts, entries, rounds):
    """k-means by comparing every part with every entry."""
    points = points.reshape(len(points), parts, -1)
    books = points[:entries].transpose(1, 0, 2).copy()

    def distances():
        return np.stack([((points[:, p, None] - books[p]) ** 2).sum(axis=2) for p in range(parts)], axis=1)

    for _ in range(rounds):
        nearest = distances().argmin(axis=2)
        for p, k in product(range(parts), range(len(books[0]))):
            if (own := nearest[:, p] == k).any():
                books[p, k] = points[own, p].sum(axis=0) // own.sum()
    far = distances()
    return ["".join(f"{k:02x}" for k in row) for row in far.argmin(axis=2)], far.min(axis=2).sum(axis=1), books


@pytest.mark.parametrize("spread", [2, 40, 4000])
def test_vector_codes_equal_plain_k_means(spark, spread):
    draw = np.random.default_rng(spread)
    points = draw.integers(-spread, spread, (900, 12))  # a small spread makes many equal distances
    points[100:200] = points[100]
    rows = spark.createDataFrame([(k, [x / 4096 for x in row.tolist()]) for k, row in enumerate(points)], "id long, vector array<double>").repartition(5)
    coded, books = vector_codes.compress(rows, "id", "vector", ["id"], parts=4, entries=20, rounds=6)
    codes, errors, wanted = plain_codes(points, 4, 20, 6)
    found = sorted(map(tuple, coded.collect()))
    assert (books == wanted).all()
    assert found == [(k, code, error) for k, (code, error) in enumerate(zip(codes, errors.tolist(), strict=True))]


def test_vector_codes_of_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, 1.0, -2.0], 7), (2, None, 7), (3, [nan, 0.0, 0.0], None), (4, [inf, 0.0, 0.0], None), (5, [None, 0.0, 0.0], 7), (6, [1e30, 0.0], None), (None, [], None), (1, [0.5, 1.0, -2.0], 7)]
    vectors = spark.createDataFrame(rows, "id long, vector array<float>, error int")
    coded, books = vector_codes.compress(vectors.withColumnRenamed("error", "points"), "id", "vector", ["id", "points"], parts=2, entries=3)
    found = vector_codes.with_label_errors(coded, "points").select("id", "points", "error", "label_error").collect()
    assert sorted((r.id or 0, r.points or 0) for r in found) == [(0, 0), (1, 7), (1, 7), (6, 0)]
    assert books.shape == (2, 3, 2) and all(r.error is not None and r.label_error is not None for r in found)
    none, books = vector_codes.compress(vectors.limit(0), "id", "vector", ["id"])
    assert none.columns == ["id", "code", "error"] and none.count() == 0 and books.size == 0


def test_label_errors_add_up_for_null_labels_too(spark):
    coded = spark.createDataFrame([(None, 1), (None, 2), ("a", 5)], "label string, error long")
    assert sorted(vector_codes.with_label_errors(coded).select("error", F.col("label_error")).collect()) == [(1, 3), (2, 3), (5, 5)]
