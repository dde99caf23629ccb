"""Rebuild and publish the derived KPI tables.

``unit_nights``, ``monthly_kpis`` and ``monthly_source_mix`` are kept in parts, one for
each month, and published together.  After a sync only the months whose nights changed
are rebuilt; the new version goes on using the other months' files.  The monthly tables
are rolled up from one aggregate of stay-month segments (identical sums to rolling up
the nightly rows, with a fraction of the shuffle volume).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staykit.functions.exprs import as_date
from staykit.operators import kpis as K
from staykit.operators import nights as N
from staykit.plans.store import SnapshotStore

CAPACITY = "kpi_capacity"


def changed_months(before: DataFrame, after: DataFrame) -> set[dt.date]:
    """Months in which any stay night differs between two versions of the bookings.

    Each version is reduced to a count and a sum of row hashes per month, so the versions
    are compared without joining them.
    """

    def digests(res: DataFrame, sign: int) -> DataFrame:
        stays = N.spreadable(res)
        row = F.xxhash64("id", "property_id", "unit_id", "source", "check_in", "check_out", "nights", "net_amount", "ota_commission")
        return stays.select(F.explode(N.stay_months()).alias("month"), (row.cast("decimal(20,0)") * sign).alias("digest"), F.lit(sign).alias("n"))

    both = digests(before, -1).unionByName(digests(after, 1)).groupBy("month").agg(F.sum("digest").alias("digest"), F.sum("n").alias("n"))
    return {row["month"] for row in both.filter("digest != 0 or n != 0").collect()}


def changed_capacity(store: SnapshotStore, available: DataFrame) -> set[dt.date]:
    """Months in which any property's capacity differs from the last published one."""
    last = store.read(CAPACITY, schema=available.schema)
    if last is None:
        return set()
    rows = last.withColumn("n", F.lit(-1)).unionByName(available.withColumn("n", F.lit(1)))
    rows = rows.groupBy(*available.columns).agg(F.sum("n").alias("n")).filter("n != 0")
    return {row["month"] for row in rows.select("month").distinct().collect()}


def refresh_kpis(res: DataFrame, rooms: DataFrame, as_of, store: SnapshotStore,
                 changed: set[dt.date] | None = None, also: dict | None = None) -> DataFrame:
    """Write the KPI tables and publish them together; return monthly_kpis.

    ``changed`` names the months whose nights differ from the last published tables; only
    they are rebuilt, and monthly KPIs also where capacity differs.  None rebuilds all.
    ``also`` holds further versions to publish with the tables.
    """
    snap = uuid.uuid4().hex
    available = N.available_room_nights(rooms, as_of)
    kpi_months = None if changed is None else changed | changed_capacity(store, available)

    def of(months: set[dt.date] | None, make) -> DataFrame:
        """Rows of the months; only stays between the first and the last of them are read."""
        if months is None:
            return make(None, None)
        window = [as_date(m) for m in (min(months), max(months))] if months else [as_date("1900-01-01")] * 2
        return make(*window).filter(F.col("month").isin(sorted(months)))

    def nights(first, last) -> DataFrame:
        stays = res if first is None else res.filter((F.col("check_out") > first) & (F.col("check_in") < F.add_months(last, 1)))
        return N.unit_nights(stays).withColumn("month", F.trunc("night", "month"))

    facts = of(kpi_months, lambda first, last: K.channel_month_facts(N.stay_month_segments(res, first_month=first, last_month=last))).checkpoint()
    tables = {
        "unit_nights": (of(changed, nights), changed),
        "monthly_kpis": (K.kpis_of_facts(facts, available), kpi_months),
        "monthly_source_mix": (K.source_mix_of_facts(facts), kpi_months),
    }
    versions = {}
    for table, (rows, months) in tables.items():
        kept = {} if months is None else {p: s for p, s in (store.parts(table) or {}).items() if p not in {str(m) for m in months}}
        versions[table] = kept | (store.write_parts(rows, table, snap, "month") if months is None or months else {})
    store.write(available, CAPACITY, snap)
    store.publish({**versions, CAPACITY: snap, **(also or {})}, key=f"kpis:{snap}")
    return store.read_parts("monthly_kpis", versions["monthly_kpis"], "month", tables["monthly_kpis"][0].schema)
