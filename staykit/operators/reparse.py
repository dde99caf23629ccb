"""Reread stored bookings from the raw records they came from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staykit.functions.json_fields import field
from staykit.operators.ingest import classify_reservations
from staykit.operators.merges import OVERWRITTEN, STORE_COLUMNS

REREAD = [c for c in OVERWRITTEN if c != "payload"]
COMPARED = [c for c in REREAD if c != "modified_at"]


def reparse_bookings(res: DataFrame) -> DataFrame:
    """All bookings as today's parsing rules read their payload, with an ``outcome``.

    The columns that a sync overwrites take the payload's values, even NULL.  A booking whose payload
    can't be read or belongs to another booking is 'unreadable' and stays as it is; otherwise it is
    'corrected' when its status, a date or an amount differs, else 'same'.
    """
    rec = F.try_parse_json("payload")
    # One record a page: bookings have no page any more.
    records = res.select(F.struct(*STORE_COLUMNS).alias("stored"), rec.alias("rec")).select(
        "stored", "rec", field(F.col("rec"), "$.total").alias("total_v"), field(F.col("rec"), "$.grandTotal").alias("grand_v"),
        *(F.lit(None).cast(kind).alias(name) for name, kind in (("batch", "long"), ("page", "int"), ("position", "int"), ("property_external_id", "string"))))
    read = classify_reservations(records, carry=("stored",))
    usable = F.col("reason").isNull() & F.coalesce(F.col("external_id") == F.col("stored.external_id"), F.lit(False))
    differs = F.lit(False)
    for c in COMPARED:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"stored.{c}"))
    outcome = F.when(~usable, F.lit("unreadable")).when(differs, F.lit("corrected")).otherwise(F.lit("same"))
    values = {c: F.when(usable, F.col(c)).otherwise(F.col(f"stored.{c}")) if c in REREAD else F.col(f"stored.{c}") for c in STORE_COLUMNS}
    values["nights"] = F.when(usable, F.datediff("check_out", "check_in")).otherwise(F.col("stored.nights"))
    return read.select(outcome.alias("outcome"), *(value.alias(c) for c, value in values.items()))
