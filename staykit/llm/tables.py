"""Tables that several steps read, and a filter that keeps most rows out of a join."""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staykit.session import shared_dir


def stored(rows: DataFrame) -> DataFrame:
    """Write rows as Parquet into the session's shared folder and read them back.

    Smaller than a checkpoint, and Spark knows the table's size when it chooses joins.
    """
    path = f"{shared_dir(rows.sparkSession)}/table-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class Members:
    """A bitmap of 64-bit hashes: true for all that it was made from, and for few others."""

    def __init__(self, bitmap: np.ndarray):
        self.bitmap = bitmap

    def of(self, values: np.ndarray) -> np.ndarray:
        at = values & (64 * len(self.bitmap) - 1)
        return (self.bitmap[at >> 6] >> (at & 63)) & 1 == 1

    def column(self, name: str) -> Column:
        @F.pandas_udf("boolean")
        def test(values: pd.Series) -> pd.Series:
            return pd.Series(self.of(values.to_numpy(np.int64)))

        return test(name)


def members(hashes: DataFrame, column: str, bits: int = 24) -> Members:
    """The values of a column as a bitmap of 2^bits bits (2 MB).

    Its size does not depend on how many there are: the more, the more others pass too. So it only saves
    work before an exact join.
    """
    word = F.expr(f"cast(shiftright({column} & {(1 << bits) - 1}, 6) as int)").alias("word")
    bit = F.expr(f"shiftleft(1L, cast({column} & 63 as int))").alias("bit")
    found = hashes.select(word, bit).groupBy("word").agg(F.bit_or("bit").alias("bit")).toArrow()
    bitmap = np.zeros(1 << (bits - 6), np.int64)
    bitmap[found["word"].to_numpy()] = found["bit"].to_numpy()
    return Members(bitmap)


def small_enough(rows: DataFrame, most_bytes: int = 64 << 20) -> DataFrame:
    """Marks a table for broadcasting if its rows take at most `most_bytes` as text.

    Joined with texts, such a table then saves a shuffle of all texts. A larger table is returned as it
    is, and Spark shuffles both sides.
    """
    size = rows.agg(F.sum(F.length(F.to_json(F.struct("*"))))).first()[0]
    return F.broadcast(rows) if (size or 0) <= most_bytes else rows
