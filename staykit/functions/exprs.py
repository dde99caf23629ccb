"""Reusable Column expressions: statuses, channels, dates and text formats.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; nothing here evaluates Python per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from staykit.functions import rules


def as_date(value) -> Column:
    """A literal date from a date, ISO string or Column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def as_ts(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp")


def month_start(col: Column) -> Column:
    return F.trunc(col, "month")


def realised(status: Column | None = None,
             statuses=rules.REALISED_STATUSES) -> Column:
    """Status exactly one of the revenue-earning ones; for filters, which drop NULL.

    The plain test reaches the Parquet scan.
    """
    status = F.col("status") if status is None else status
    return status.isin(*statuses)


def is_true(col: Column) -> Column:
    """Exactly true; for filters, which drop NULL."""
    return col == F.lit(True)


def channel_rate(source: Column) -> Column:
    """Commission rate of a channel, after trimming and lower-casing."""
    key = F.lower(F.trim(source))
    return (F.when(key.isin(*rules.OTA_RATE_15), F.lit(0.15))
            .when(key.isin(*rules.OTA_RATE_8), F.lit(0.08))
            .otherwise(F.lit(0.0)))


def channel_rate_decimal(source: Column) -> Column:
    key = F.lower(F.trim(source))
    return (F.when(key.isin(*rules.OTA_RATE_15), F.lit(0.15).cast("decimal(3,2)"))
            .when(key.isin(*rules.OTA_RATE_8), F.lit(0.08).cast("decimal(3,2)"))
            .otherwise(F.lit(0).cast("decimal(3,2)")))


def source_or_direct(source: Column | None = None) -> Column:
    source = F.col("source") if source is None else source
    return F.coalesce(source, F.lit("direct"))


def units_or_one(total_units: Column | None = None) -> Column:
    """Unit count for capacity; NULL or 0 counts as one unit."""
    total_units = F.col("total_units") if total_units is None else total_units
    return F.when(F.coalesce(total_units, F.lit(0)) == 0, F.lit(1)).otherwise(total_units)


# ---------------------------------------------------------------- text formats

def currency_symbol(currency: Column) -> Column:
    expr = F.lit("")
    for code, sym in rules.CURRENCY_SYMBOLS.items():
        expr = F.when(currency == code, F.lit(sym)).otherwise(expr)
    return F.coalesce(expr, F.lit(""))


def money_text(value: Column, currency: Column, decimals: int = 2,
               null_text: str = "—") -> Column:
    """Symbol, then the half-up rounded value with comma thousands ('£-1,234.50')."""
    rounded = F.round(value.cast("decimal(38,10)"), decimals)
    return F.when(value.isNull(), F.lit(null_text)).otherwise(
        F.concat(currency_symbol(currency), F.format_number(rounded, decimals)))


def pct_text(value: Column, null_text: str = "—") -> Column:
    """A fraction as a percent when |v| <= 1, otherwise the value as is; 1 dp."""
    v = value.cast("double")
    scaled = F.when(F.abs(v) <= 1, v * 100).otherwise(v)
    return F.when(value.isNull(), F.lit(null_text)).otherwise(
        F.format_string("%.1f%%", scaled))


def change_text(value: Column, null_text: str = "—") -> Column:
    """A signed change with one decimal ('+175.0%')."""
    return F.when(value.isNull(), F.lit(null_text)).otherwise(
        F.format_string("%+.1f%%", value.cast("double")))


def pct_change(now: Column, then: Column) -> Column:
    """(now - then) / then * 100; NULL when now is NULL or then is NULL or 0."""
    n = now.cast("double")
    t = then.cast("double")
    return F.when(n.isNull() | t.isNull() | (t == 0), F.lit(None).cast("double")) \
        .otherwise((n - t) / t * 100)


def month_label_long(month: Column) -> Column:
    """'May 2025'."""
    return F.date_format(month, "MMMM yyyy")


def month_label_short(month: Column) -> Column:
    """'May 25'."""
    return F.date_format(month, "MMM yy")


def weekday_num(day: Column) -> Column:
    """Sunday 0 ... Saturday 6."""
    return F.dayofweek(day) - 1
