"""Typed scans of the stores.

A store is a Parquet folder ``{location}/{name}.parquet`` (or any DataFrame,
e.g. from ``spark.read.jdbc``).  ``conform`` casts every declared column to its
type and adds the declared default for columns the source lacks, so
downstream operators see one fixed schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staykit.schemas import STORE_COLUMNS


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, name: str) -> DataFrame:
    """Cast to the declared schema; absent columns get their default."""
    present = set(df.columns)
    cols: list[Column] = []
    for col, dtype, default in STORE_COLUMNS[name]:
        if col in present:
            expr = F.col(col)
        else:
            expr = F.lit(default)
        cols.append(expr.cast(dtype).alias(col))
    return df.select(*cols)


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Scan one store table with the declared types and defaults."""
    return conform(spark.read.parquet(table_path(location, name)), name)


def read_hotels_with_defaults(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "hotels")


class Stores:
    """Lazy accessor for the store tables under one location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in STORE_COLUMNS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.location, name)
        return self._cache[name]
