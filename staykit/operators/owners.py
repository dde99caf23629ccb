"""Owner dashboard queries: properties, access, KPI history, bookings list."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staykit.functions.exprs import as_date, is_true, month_start


def active_properties(hotels: DataFrame, property_id: str | None = None) -> DataFrame:
    """Hotels whose active flag is exactly true, optionally just one."""
    h = hotels.filter(is_true(F.col("active")))
    if property_id is not None:
        h = h.filter(F.col("id") == F.lit(property_id))
    return h.select("id", "external_id", "name", "currency", "mgmt_fee_pct", "owner_name",
                    "owner_email", "total_units")


def property_catalog(hotels: DataFrame) -> DataFrame:
    """All hotels, inactive ones too, with fee settings, ordered by name then id."""
    return hotels.select("id", "name", "location", "total_units", "mgmt_fee_pct",
                         "cleaning_fee_per_turnover", "linen_fee_per_turnover", "active") \
        .orderBy("name", "id")


def user_access(users: DataFrame, access: DataFrame, hotels: DataFrame,
                email: str | None = None) -> DataFrame:
    """Active properties each login email reaches, with one admin flag per email."""
    u = users.filter(F.col("email").isNotNull()).select(F.col("id").alias("user_id"), "email")
    if email is not None:
        u = u.filter(F.col("email") == F.lit(email))
    h = hotels.filter(is_true(F.col("active"))).select(
        F.col("id").alias("property_id"), "name", "location", "currency", "mgmt_fee_pct")
    reach = (u.join(access.select("user_id", "property_id", "is_admin"), "user_id")
             .join(h, "property_id"))
    admin = reach.groupBy("email").agg(
        F.coalesce(F.bool_or(F.coalesce(F.col("is_admin"), F.lit(False))), F.lit(False))
        .alias("is_admin"))
    pairs = reach.select("email", "property_id", "name", "location", "currency",
                         "mgmt_fee_pct").distinct()
    return (pairs.join(admin, "email")
            .select("email", "property_id", "name", "location", "currency", "mgmt_fee_pct",
                    "is_admin")
            .orderBy("name", "property_id", "email"))


def kpi_overview(kpis: DataFrame, as_of) -> DataFrame:
    """KPI rows after as_of's month - 13 months (no upper bound), latest flagged."""
    lo = F.add_months(month_start(as_date(as_of)), -13)
    k = kpis.filter(F.col("month") > lo)
    last = F.max("month").over(Window.partitionBy("property_id"))
    return k.select("property_id", "month", "room_revenue", "occupancy_rate", "adr", "revpar",
                    "bookings", (F.col("month") == last).alias("latest"))


def owner_kpi_view(overview: DataFrame, access: DataFrame) -> DataFrame:
    """KPI overview rows of the properties each email may see."""
    pairs = access.select("email", "property_id").distinct()
    return pairs.join(overview, "property_id").select(
        "email", "property_id", "month", "room_revenue", "occupancy_rate", "adr", "revpar",
        "bookings", "latest")


def list_reservations(res: DataFrame, start, end, property_id: str | None = None) -> DataFrame:
    """Bookings of every status with start <= check_in <= end, newest check-in first."""
    r = res.filter(F.col("check_in").between(as_date(start), as_date(end)))
    if property_id is not None:
        r = r.filter(F.col("property_id") == F.lit(property_id))
    return r.select("id", "property_id", "check_in", "check_out", "source", "status",
                    "guest_name", "net_amount", "ota_commission", "nights") \
        .orderBy(F.col("check_in").desc(), F.col("id"))
