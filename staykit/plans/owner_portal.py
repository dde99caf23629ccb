"""The owner dashboard for every login, published in one run.

Each dataset of the dashboard is computed once for all properties and then joined to the
access rights, so that a login's folder holds exactly the properties it may see.  The
portal reads one folder per page and needs no rights of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staykit.functions.exprs import as_date, month_start
from staykit.operators import kpis as K
from staykit.operators import nights as N
from staykit.operators import owners as O
from staykit.operators.pnl import ledger_pnl
from staykit.operators.reports import report_history
from staykit.plans.store import SnapshotStore

NET_LINE = 9


def owner_portal(store: SnapshotStore, stores, as_of, email: str | None = None, property_id: str | None = None) -> DataFrame:
    """Write KPI history, bookings, P&L and past reports per email; return one row per email and property.

    ``stores`` holds the tables (``sources.tables.Stores``).  With an ``email`` or a ``property_id`` only its data is
    read and written, equal to that of a full run.
    """
    access = O.user_access(stores.app_users, stores.owner_access, stores.hotels, email).select("email", "property_id", "is_admin")
    if property_id is not None:
        access = access.filter(F.col("property_id") == property_id)
    access = access.checkpoint()
    seen = access.select("property_id").distinct()

    def own(rows: DataFrame) -> DataFrame:
        """Only rows of the asked properties; a full run reads all."""
        return rows if email is None and property_id is None else rows.join(seen, "property_id", "left_semi")

    d = as_date(as_of)
    this_month = month_start(d)
    bookings = own(stores.reservations)
    segments = N.stay_month_segments(bookings, first_month=F.add_months(this_month, -12))
    kpis = K.monthly_kpis(segments, N.available_room_nights(stores.rooms, as_of)).checkpoint()
    hotels = own(stores.hotels.withColumn("property_id", F.col("id"))).drop("property_id")
    pages = {
        "kpi_history": O.kpi_overview(kpis, as_of),
        "bookings": O.list_reservations(bookings, F.add_months(d, -3), F.add_months(d, 2)),
        "pnl": ledger_pnl(kpis, own(stores.expenses), hotels, F.add_months(this_month, -1)),
        "reports": report_history(own(stores.monthly_reports)),
    }
    snap = store.new_snapshot(f"portal-{as_of}")
    written = {}
    for name, rows in pages.items():
        rows = access.select("email", "property_id").join(rows, "property_id").hint("rebalance", "email")
        store.write(rows, name, snap, partition_by="email")
        # An empty email has no folder name of its own and is read back as NULL; no login has a NULL email.
        written[name] = store.spark.read.schema(rows.schema).parquet(store.path(name, snap)).fillna("", ["email"])
    store.publish(dict.fromkeys(pages, snap), key=snap)

    # One grouping over all pages, each giving its own figures.
    login = ["email", "property_id"]
    figures = [
        access,
        written["kpi_history"].filter("latest").select(*login, F.col("month").alias("latest_month"), F.col("room_revenue").alias("latest_revenue")),
        written["bookings"].groupBy(*login).agg(F.count("*").alias("bookings")),
        written["pnl"].filter(F.col("line_order") == NET_LINE).select(*login, F.col("amount").alias("net")),
        written["reports"].groupBy(*login).agg(F.count("*").alias("reports")),
    ]
    every = figures[0]
    for rows in figures[1:]:
        every = every.unionByName(rows, allowMissingColumns=True)
    found = every.groupBy(*login).agg(*(F.max(c).alias(c) for c in every.columns if c not in login))
    return found.select(*login, "is_admin", "latest_month", "latest_revenue", F.coalesce("bookings", F.lit(0)).alias("bookings"), "net", F.coalesce("reports", F.lit(0)).alias("reports"))
