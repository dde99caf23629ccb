"""Upserts into the stores.

Parquet has no MERGE, so an upsert is a full outer join of the current
snapshot with the collapsed incoming batch, written as a new snapshot.
Incoming duplicates collapse by arrival order with ``min_by`` / ``max_by``
(first record supplies the kept columns, last the overwritten ones), which
is a map-side-combinable aggregate, so a key repeated many times in a batch
never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staykit.functions import rules
from staykit.functions.exprs import as_ts, month_start
from staykit.operators.ingest import arrival_order


def stable_id(kind: str, key: Column) -> Column:
    """Deterministic id for a new row from its natural key (same on every rerun)."""
    h = F.sha2(F.concat(F.lit(kind + "|"), key), 256)
    return F.concat_ws("-", h.substr(1, 8), h.substr(9, 4), h.substr(13, 4), h.substr(17, 4),
                       h.substr(21, 12))


ROOM_COLUMNS = ["id", "property_id", "external_room_id", "name", "max_occupancy", "active"]


def merge_units(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert rooms on external_room_id; a match updates only name and capacity."""
    o = arrival_order()
    inc = incoming.groupBy("external_room_id").agg(
        F.min_by(F.col("property_id"), o).alias("_first_property"),
        F.max_by(F.struct("name", "max_occupancy"), o).alias("_last"),
        F.lit(True).alias("_inc"))
    cur = current.select(*ROOM_COLUMNS).withColumn("_cur", F.lit(True))
    j = cur.join(inc, "external_room_id", "full_outer")
    hit = F.col("_inc").isNotNull()
    known = F.col("_cur").isNotNull()
    return j.select(
        F.when(known, F.col("id")).otherwise(stable_id("room", F.col("external_room_id"))).alias("id"),
        F.when(known, F.col("property_id")).otherwise(F.col("_first_property")).alias("property_id"),
        "external_room_id",
        F.when(hit, F.col("_last.name")).otherwise(F.col("name")).alias("name"),
        F.when(hit, F.col("_last.max_occupancy")).otherwise(F.col("max_occupancy"))
        .cast("int").alias("max_occupancy"),
        F.when(known, F.col("active")).otherwise(F.lit(True)).alias("active"))


# Columns a repeated booking overwrites (from its last record) and keeps (first-written).
OVERWRITTEN = ["status", "check_in", "check_out", "gross_amount", "net_amount", "ota_commission",
               "modified_at", "payload"]
KEPT = ["property_id", "unit_id", "source", "guest_name", "cleaning_fee_charged", "currency",
        "booked_at"]
STORE_COLUMNS = ["id", "external_id", "property_id", "unit_id", "source", "status", "check_in",
                 "check_out", "nights", "guest_name", "gross_amount", "net_amount",
                 "ota_commission", "cleaning_fee_charged", "currency", "booked_at",
                 "modified_at", "payload", "synced_at"]


def collapse_bookings(incoming: DataFrame) -> DataFrame:
    """One row per external_id: kept columns from the first record, the rest from the last."""
    o = arrival_order()
    return incoming.groupBy("external_id").agg(
        F.min_by(F.struct(*KEPT), o).alias("_first"),
        F.max_by(F.struct(*OVERWRITTEN), o).alias("_last"),
        F.count("*").alias("_records"),
        F.lit(True).alias("_inc"))


def merge_reservations(current: DataFrame, incoming: DataFrame, synced_at) -> DataFrame:
    """Upsert bookings on external_id with the partial update list.

    A match overwrites status, dates, amounts, commission, modified_at, payload
    and synced_at, even with NULL, and keeps every other stored column.
    Bookings absent from the input are unchanged.

    The collapsed batch is written once to the session's checkpoint folder.
    """
    return merge_collapsed(current, collapse_bookings(incoming).checkpoint(), synced_at)


def merge_collapsed(current: DataFrame, inc: DataFrame, synced_at) -> DataFrame:
    """Upsert a batch that ``collapse_bookings`` has reduced to one row per booking.

    The store is joined to it from the left and new bookings are found from the
    store's key column, so Spark can broadcast a batch whose bytes allow it and
    shuffles otherwise.
    """
    cur = current.select(*STORE_COLUMNS).withColumn("_cur", F.lit(True))
    seen = current.select("external_id").join(inc.select("external_id"), "external_id", "left_semi")
    new = inc.join(seen, "external_id", "left_anti")
    j = cur.join(inc, "external_id", "left").unionByName(new, allowMissingColumns=True)
    hit = F.col("_inc").isNotNull()
    known = F.col("_cur").isNotNull()
    cols = {"id": F.when(known, F.col("id")).otherwise(stable_id("reservation", F.col("external_id"))),
            "external_id": F.col("external_id")}
    for c in KEPT:
        cols[c] = F.when(known, F.col(c)).otherwise(F.col(f"_first.{c}"))
    for c in OVERWRITTEN:
        cols[c] = F.when(hit, F.col(f"_last.{c}")).otherwise(F.col(c))
    cols["synced_at"] = F.when(hit, as_ts(synced_at)).otherwise(F.col("synced_at"))
    out = j.select(*[v.alias(k) for k, v in cols.items()])
    out = out.withColumn("nights", F.datediff(F.col("check_out"), F.col("check_in")).cast("int"))
    return out.select(*STORE_COLUMNS)


# ------------------------------------------------------------------ expenses

EXPENSE_COLUMNS = ["id", "property_id", "month", "category", "amount", "note", "created_by",
                   "created_at"]


def expense_entry_problem(categories=rules.EXPENSE_CATEGORIES) -> Column:
    """The first rule an expense form entry breaks, NULL when valid."""
    return (F.when(F.col("month").isNull(), F.lit("month_missing"))
            .when(F.col("amount").isNull(), F.lit("amount_missing"))
            .when(F.col("amount") < 0, F.lit("amount_negative"))
            .when(~F.coalesce(F.col("category").isin(*categories), F.lit(False)),
                  F.lit("category_not_allowed")))


def invalid_expense_entries(entries: DataFrame) -> DataFrame:
    """Entries that fail validation, once per entry_id, with the failed rule."""
    return _one_per_entry(entries.withColumn("problem", expense_entry_problem())
                          .filter(F.col("problem").isNotNull()))


def _one_per_entry(entries: DataFrame) -> DataFrame:
    """One row per entry_id: the smallest by its columns, so reruns pick the same one."""
    rest = [c for c in entries.columns if c != "entry_id"]
    return (entries.groupBy("entry_id").agg(F.min(F.struct(*rest)).alias("_e"))
            .select("entry_id", *[F.col(f"_e.{c}").alias(c) for c in rest]))


def append_expenses(current: DataFrame, entries: DataFrame) -> DataFrame:
    """Current expenses plus each valid, not yet recorded entry once."""
    valid = _one_per_entry(entries.filter(expense_entry_problem().isNull()))
    new = valid.select(F.col("entry_id").alias("id"), "property_id",
                       month_start(F.col("month")).alias("month"), "category", "amount", "note",
                       "created_by", "created_at")
    new = new.join(current.select("id"), "id", "left_anti")
    return current.select(*EXPENSE_COLUMNS).unionByName(new.select(*EXPENSE_COLUMNS))
