"""Tables that bring together fingerprints of 64 bits that differ in few bits.

Fingerprints are cut into blocks of bits. If two differ in at most `radius` bits, then at least
`blocks - radius` blocks are equal, so one table for each choice of that many blocks finds them.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 64


def block_masks(blocks: int) -> list[int]:
    edges = [BITS * k // blocks for k in range(blocks + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]


def table_masks(radius: int, rows: int, bucket: int = 16) -> list[int]:
    """The bits that each table compares: the fewest tables whose keys leave about `bucket` unrelated fingerprints together."""
    blocks = radius + 1
    while rows / 2 ** (BITS * (blocks - radius) / blocks) > bucket and comb(blocks + 1, radius) <= 120:
        blocks += 1
    return [sum(chosen) for chosen in combinations(block_masks(blocks), blocks - radius)]


def signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def in_tables(fingerprints: DataFrame, radius: int, column: str = "fingerprint") -> DataFrame:
    """Each row once for each table, with `table` and the bits it has there as `bucket`."""
    masks = table_masks(radius, fingerprints.count())
    buckets = F.array(*(F.col(column).bitwiseAND(F.lit(signed(m))) for m in masks))
    return fingerprints.select("*", F.posexplode(buckets).alias("table", "bucket"))
