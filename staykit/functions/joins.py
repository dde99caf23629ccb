"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_lookup(facts: DataFrame, key: str, dim: DataFrame, dim_key: str, spread: str) -> DataFrame:
    """Left join on a text key that may be NULL.

    Rows whose key is NULL match nothing, but a shuffled join would hash all of them to
    one partition.  They get a key of their own made from the column ``spread``; its
    leading NUL keeps it apart from real keys.
    """
    looked = dim.withColumnRenamed(dim_key, "__lookup_key")
    own = F.concat(F.lit("\0"), F.coalesce(F.col(spread).cast("string"), F.lit("")))
    return facts.join(looked, F.coalesce(F.col(key), own) == F.col("__lookup_key"), "left").drop("__lookup_key")
