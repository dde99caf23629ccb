"""Declared constraints of the stores, checked and enforced as table operations.

Parquet stores have no constraints of their own, so key, unique, not-null,
foreign-key and check rules become a violations table, and the declared ON
DELETE cascades become joins that mark the rows to delete or to change.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from staykit.functions import rules
from staykit.functions.joins import left_lookup

UNIQUE = [("hotels", "id"), ("hotels", "external_id"), ("rooms", "id"), ("rooms", "external_room_id"),
          ("reservations", "id"), ("reservations", "external_id"), ("expenses", "id"),
          ("monthly_reports", "id"), ("owner_access", "user_id")]
UNIQUE_PAIRS = [("monthly_reports", ("property_id", "month"))]
NOT_NULL = UNIQUE + [("hotels", "name"), ("hotels", "owner_email"), ("rooms", "name"),
                     ("reservations", "check_in"), ("reservations", "check_out"),
                     ("expenses", "month"), ("expenses", "category"), ("expenses", "amount"),
                     ("monthly_reports", "month")]
FOREIGN_KEYS = [("rooms", "property_id", "hotels", "id"),
                ("reservations", "property_id", "hotels", "id"),
                ("expenses", "property_id", "hotels", "id"),
                ("monthly_reports", "property_id", "hotels", "id"),
                ("owner_access", "property_id", "hotels", "id"),
                ("reservations", "unit_id", "rooms", "id")]
FIRST_COLUMN = {"hotels": "id", "rooms": "id", "reservations": "id", "expenses": "id",
                "monthly_reports": "id", "owner_access": "user_id"}


def _as_text(df: DataFrame, col: str) -> Column:
    dtype = dict(df.dtypes)[col]
    if dtype == "date":
        return F.date_format(F.col(col), "yyyy-MM-dd")
    return F.col(col).cast("string")


def _claims(table: str, df: DataFrame) -> DataFrame:
    """What each row of a table claims under the rules that concern it, in one scan.

    Claims are (rule, row_id, value, kind).  Kind 'only': no other row may claim the value; 'needs': a parent
    must have it; 'has': the row is such a parent; 'wrong': the value itself breaks the rule.
    """
    claims = []

    def claim(rule: str, value: Column, kind: str, made: Column) -> None:
        claims.append(F.when(made, F.struct(F.lit(rule).alias("rule"), value.alias("value"), F.lit(kind).alias("kind"))))

    for _, col in (x for x in UNIQUE if x[0] == table):
        claim(f"{table}.{col}.unique", _as_text(df, col), "only", F.col(col).isNotNull())
    for _, cols in (x for x in UNIQUE_PAIRS if x[0] == table):
        value = F.concat_ws("|", *[_as_text(df, c) for c in cols])
        claim(f"{table}.{'+'.join(cols)}.unique", value, "only", F.col(cols[0]).isNotNull() & F.col(cols[1]).isNotNull())
    for _, col in (x for x in NOT_NULL if x[0] == table):
        claim(f"{table}.{col}.not_null", F.lit(None).cast("string"), "wrong", F.col(col).isNull())
    for child, col, parent, parent_col in FOREIGN_KEYS:
        if child == table:
            claim(f"{child}.{col}.foreign_key", _as_text(df, col), "needs", F.col(col).isNotNull())
        if parent == table:
            claim(f"{child}.{col}.foreign_key", _as_text(df, parent_col), "has", F.col(parent_col).isNotNull())
    if table == "expenses":
        allowed = F.col("category").isin(*rules.EXPENSE_CATEGORIES)
        claim("expenses.category.check", F.col("category"), "wrong", F.col("category").isNotNull() & ~allowed)
    row_id = F.col(FIRST_COLUMN[table]).cast("string").alias("row_id")
    return df.select(row_id, F.explode(F.array_compact(F.array(*claims))).alias("claim")) \
        .select("claim.rule", "row_id", "claim.value", "claim.kind")


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per violating row and constraint; rule = table.column.kind.

    All rules share one grouping of (rule, value) pairs that finds the broken ones; a second scan of each
    table names their rows.  Spark combines the pairs before the shuffle, so a value that very many rows
    have is no burden, and rows are never gathered by value.
    """
    claims = reduce(DataFrame.unionByName, [_claims(t, tables[t]) for t in FIRST_COLUMN])

    def n(kind: str) -> Column:
        return F.count_if(F.col("kind") == kind)

    broken = (claims.groupBy("rule", "value")
              .agg(n("only").alias("only"), n("wrong").alias("wrong"), n("needs").alias("needs"), n("has").alias("has"))
              .filter("only > 1 or wrong > 0 or (needs > 0 and has = 0)")
              .select(F.col("rule").alias("broken_rule"), F.col("value").alias("broken_value")))
    hit = (F.col("rule") == F.col("broken_rule")) & F.col("value").eqNullSafe(F.col("broken_value"))
    return claims.filter("kind != 'has'").join(broken, hit, "left_semi").select("rule", "row_id", "value")


CASCADE_TABLES = ["hotels", "rooms", "reservations", "expenses", "monthly_reports", "owner_access"]


def cascade_deletes(tables: dict[str, DataFrame], property_ids: DataFrame,
                    unit_ids: DataFrame) -> tuple[dict[str, DataFrame], dict[str, Observation]]:
    """Delete properties and units with the declared cascades.

    ``property_ids`` and ``unit_ids`` are one-column DataFrames (``id``).
    Returns the new tables and, for ``deletion_report``, counts that Spark takes while it
    writes (or first computes) each of them.
    """
    pid = (property_ids.select(F.col("id").alias("property_id")).filter(F.col("property_id").isNotNull())
           .distinct().withColumn("_gone", F.lit(True)))
    units = (unit_ids.select(F.col("id").alias("unit_id"))
             .unionByName(tables["rooms"].join(pid, "property_id", "left_semi").select(F.col("id").alias("unit_id")))
             .filter(F.col("unit_id").isNotNull()).distinct().withColumn("_no_unit", F.lit(True)))
    unit_column = {"rooms": "id", "reservations": "unit_id"}
    new, seen = {}, {}
    for t in CASCADE_TABLES:
        columns = tables[t].columns
        rows = left_lookup(tables[t], "id" if t == "hotels" else "property_id", pid, "property_id", spread=FIRST_COLUMN[t])
        gone, nulled = F.col("_gone").isNotNull(), F.lit(False)
        if t in unit_column:
            rows = left_lookup(rows, unit_column[t], units, "unit_id", spread="id")
            if t == "rooms":
                gone = gone | F.col("_no_unit").isNotNull()
            else:
                nulled = ~gone & F.col("_no_unit").isNotNull()
                rows = rows.withColumn("unit_id", F.when(F.col("_no_unit").isNull(), F.col("unit_id")))
        seen[t] = Observation()
        rows = rows.observe(seen[t], F.count_if(gone).alias("deleted"), F.count_if(nulled).alias("nulled"))
        new[t] = rows.filter(~gone).select(*columns)
    return new, seen


def deletion_report(spark: SparkSession, seen: dict[str, Observation]) -> DataFrame:
    """Rows deleted from each table and rows that lost their unit, once the new tables are written."""
    rows = [(t, counts.get["deleted"], counts.get["nulled"]) for t, counts in seen.items()]
    return spark.createDataFrame(rows, "table_name string, deleted long, nulled long")
