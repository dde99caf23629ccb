"""Declared schemas of the stores, landed pages and derived tables.

Each store schema lists (name, type, default).  A default applies only when
the source lacks the column altogether; a NULL in a present column stays NULL.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
PCT = T.DecimalType(5, 2)
SHARE = T.DecimalType(18, 6)
MONTH_SUM = T.DecimalType(28, 6)

# table -> list of (column, type, default literal or None)
STORE_COLUMNS: dict[str, list[tuple[str, T.DataType, object]]] = {
    "hotels": [
        ("id", T.StringType(), None),
        ("external_id", T.StringType(), None),
        ("name", T.StringType(), None),
        ("location", T.StringType(), None),
        ("owner_name", T.StringType(), None),
        ("owner_email", T.StringType(), None),
        ("currency", T.StringType(), "GBP"),
        ("mgmt_fee_pct", PCT, "20.00"),
        ("active", T.BooleanType(), True),
        ("created_at", T.TimestampType(), None),
        ("total_units", T.IntegerType(), None),
        ("cleaning_fee_per_turnover", MONEY, None),
        ("linen_fee_per_turnover", MONEY, None),
    ],
    "rooms": [
        ("id", T.StringType(), None),
        ("property_id", T.StringType(), None),
        ("external_room_id", T.StringType(), None),
        ("name", T.StringType(), None),
        ("max_occupancy", T.IntegerType(), None),
        ("active", T.BooleanType(), True),
    ],
    "reservations": [
        ("id", T.StringType(), None),
        ("external_id", T.StringType(), None),
        ("property_id", T.StringType(), None),
        ("unit_id", T.StringType(), None),
        ("source", T.StringType(), None),
        ("status", T.StringType(), None),
        ("check_in", T.DateType(), None),
        ("check_out", T.DateType(), None),
        ("nights", T.IntegerType(), None),
        ("guest_name", T.StringType(), None),
        ("gross_amount", MONEY, None),
        ("net_amount", MONEY, None),
        ("ota_commission", MONEY, "0.00"),
        ("cleaning_fee_charged", MONEY, "0.00"),
        ("currency", T.StringType(), None),
        ("booked_at", T.TimestampType(), None),
        ("modified_at", T.TimestampType(), None),
        ("payload", T.StringType(), None),
        ("synced_at", T.TimestampType(), None),
    ],
    "expenses": [
        ("id", T.StringType(), None),
        ("property_id", T.StringType(), None),
        ("month", T.DateType(), None),
        ("category", T.StringType(), None),
        ("amount", MONEY, None),
        ("note", T.StringType(), None),
        ("created_by", T.StringType(), None),
        ("created_at", T.TimestampType(), None),
    ],
    "expense_entries": [
        ("entry_id", T.StringType(), None),
        ("property_id", T.StringType(), None),
        ("month", T.DateType(), None),
        ("category", T.StringType(), None),
        ("amount", MONEY, None),
        ("note", T.StringType(), None),
        ("created_by", T.StringType(), None),
        ("created_at", T.TimestampType(), None),
    ],
    "sync_log": [
        ("run_id", T.StringType(), None),
        ("event_at", T.TimestampType(), None),
        ("status", T.StringType(), None),
        ("records_upserted", T.IntegerType(), 0),
        ("error_message", T.StringType(), None),
    ],
    "owner_access": [
        ("user_id", T.StringType(), None),
        ("property_id", T.StringType(), None),
        ("is_admin", T.BooleanType(), False),
        ("created_at", T.TimestampType(), None),
    ],
    "app_users": [
        ("id", T.StringType(), None),
        ("email", T.StringType(), None),
    ],
    "monthly_reports": [
        ("id", T.StringType(), None),
        ("property_id", T.StringType(), None),
        ("month", T.DateType(), None),
        ("pdf_url", T.StringType(), None),
        ("ai_commentary", T.StringType(), None),
        ("kpis_snapshot", T.StringType(), None),
        ("emailed_at", T.TimestampType(), None),
        ("emailed_to", T.StringType(), None),
    ],
    "commentary_drafts": [
        ("draft_id", T.StringType(), None),
        ("property_id", T.StringType(), None),
        ("month", T.DateType(), None),
        ("body", T.StringType(), None),
        ("written_at", T.TimestampType(), None),
    ],
    "unit_availability": [
        ("date", T.DateType(), None),
        ("unit_id", T.StringType(), None),
        ("is_available", T.BooleanType(), None),
    ],
}

# Landed API responses: one row per response page.
API_PAGES = T.StructType([
    T.StructField("batch", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("property_external_id", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("body", T.StringType()),
])


def struct_of(table: str) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t, _ in STORE_COLUMNS[table]])


RESERVATION_COLUMNS = [n for n, _, _ in STORE_COLUMNS["reservations"]]
