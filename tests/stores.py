"""Small stores made up for tests, with a row for each dict and NULL for all that it leaves out."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from types import SimpleNamespace

from pyspark.sql import types as T

from staykit.schemas import STORE_COLUMNS


def day(text):
    return dt.date.fromisoformat(text)


def _value(value, kind):
    if value is None:
        return None
    if isinstance(kind, T.DecimalType):
        return Decimal(str(value))
    if isinstance(kind, T.DateType) and isinstance(value, str):
        return day(value)
    if isinstance(kind, T.TimestampType) and isinstance(value, str):
        return dt.datetime.fromisoformat(value)
    return value


def table(spark, name, rows):
    columns = [(column, kind) for column, kind, _ in STORE_COLUMNS[name]]
    assert all(set(row) <= {column for column, _ in columns} for row in rows)
    return spark.createDataFrame([tuple(_value(row.get(column), kind) for column, kind in columns) for row in rows],
                                 T.StructType([T.StructField(column, kind) for column, kind in columns]))


def stay(number, property_id, check_in, nights, net, **more):
    """A confirmed direct booking."""
    start = day(check_in)
    return {"id": f"b{number}", "external_id": str(number), "property_id": property_id, "source": "direct", "status": "confirmed",
            "check_in": start, "check_out": start + dt.timedelta(nights), "nights": nights, "net_amount": net,
            "gross_amount": net, "ota_commission": 0} | more


def stores(spark, **tables):
    """All stores as `sources.tables.Stores` has them; those not named are empty."""
    return SimpleNamespace(**{name: table(spark, name, tables.get(name, [])) for name in STORE_COLUMNS})


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)
