"""Portfolio analyses: channels, repeat agency guests, revenue matrix, weekday and lead time.

Portfolio totals (a channel's share of all revenue, the number of stored
bookings) are scalar subqueries: Spark evaluates the one-row aggregate once
and folds it into the projection, with no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staykit.functions import rules
from staykit.functions.exprs import (as_date, channel_rate, channel_rate_decimal, month_start,
                                     realised, source_or_direct, weekday_num)

SUM_MONEY = "decimal(28,2)"


def channel_mix(res: DataFrame, as_of, days_back: int = 90) -> DataFrame:
    """Bookings, revenue, share and fees per channel since as_of - days_back."""
    if not 30 <= days_back <= 365:
        raise ValueError("days_back must be within 30..365")
    d = as_date(as_of)
    r = res.filter(realised(F.col("status")) & (F.col("check_in") >= F.date_sub(d, days_back)))
    g = r.groupBy(source_or_direct(F.col("source")).alias("source")).agg(
        F.count("*").alias("bookings"),
        F.coalesce(F.sum("net_amount"), F.lit(0)).cast(SUM_MONEY).alias("revenue"))
    total = g.select(F.sum("revenue")).scalar()
    share = F.round(F.col("revenue") * 100 / total, 1).cast("double")
    fee = F.round(F.col("revenue") * channel_rate_decimal(F.col("source")), 2).cast(SUM_MONEY)
    return g.filter(total != 0).select(
        "source", "bookings", "revenue", share.alias("share_pct"),
        channel_rate(F.col("source")).alias("fee_rate"), fee.alias("fee_paid")) \
        .orderBy(F.col("revenue").desc(), F.col("source"))


def channel_summary(mix: DataFrame, target: float = 0.25) -> DataFrame:
    """Total revenue and fees, direct share, and the saving at a target direct share."""
    direct = F.lower(F.col("source")).isin(*rules.SUMMARY_DIRECT_CHANNELS)
    g = mix.agg(F.sum("revenue").cast(SUM_MONEY).alias("total_revenue"),
                F.sum("fee_paid").cast(SUM_MONEY).alias("total_fees"),
                F.coalesce(F.sum(F.when(direct, F.col("revenue"))), F.lit(0)).alias("_direct"))
    pct = 100.0 * F.col("_direct").cast("double") / F.col("total_revenue").cast("double")
    g = g.filter(F.col("total_revenue").isNotNull()).withColumn("direct_share_pct", pct)
    saving = F.greatest(F.lit(0.0), (F.lit(target) - F.col("direct_share_pct") / 100)
                        * F.col("total_revenue").cast("double") * rules.SAVING_COMMISSION_RATE)
    return g.select("total_revenue", "total_fees", "direct_share_pct", saving.alias("saving"))


def repeat_ota_guests(res: DataFrame, k: int = 50) -> DataFrame:
    """Guests with two or more agency stays, top k by stays then recency."""
    guest = F.trim(F.col("guest_name"))
    src = F.lower(source_or_direct(F.col("source")))
    r = res.filter(realised(F.col("status")) & F.col("guest_name").isNotNull()
                   & (F.length(guest) > 1) & ~src.isin(*rules.REPEAT_GUEST_NON_OTA))
    g = r.groupBy(guest.alias("guest"), "source").agg(
        F.count("*").alias("stays"), F.max("check_in").alias("last_stay"),
        F.coalesce(F.sum("net_amount"), F.lit(0)).cast(SUM_MONEY).alias("total_spent"))
    g = g.filter(F.col("stays") >= 2)
    fee = F.round(F.col("total_spent") * F.lit(rules.REPEAT_GUEST_FEE_RATE).cast("decimal(3,2)"), 2)
    return g.select("guest", "source", "stays", "last_stay", "total_spent",
                    fee.cast(SUM_MONEY).alias("fee_paid")) \
        .orderBy(F.col("stays").desc(), F.col("last_stay").desc(), "guest", "source").limit(k)


def revenue_matrix(kpis: DataFrame, hotels: DataFrame, as_of, months: int = 14) -> DataFrame:
    """Stay-night revenue per property and month over the last 14 months, gaps as 0.

    Each property with a row in the window gets the fixed 14-month spine by
    ``explode``; months without any row are then dropped with a semi join.
    """
    end = month_start(as_date(as_of))
    start = F.add_months(end, -(months - 1))
    h = hotels.select(F.col("id").alias("property_id"), "name")
    k = kpis.filter((F.col("month") >= start) & (F.col("month") <= end)) \
        .select("property_id", "month", "room_revenue") \
        .join(h.select("property_id"), "property_id", "left_semi")
    props = k.select("property_id").distinct().join(h, "property_id")
    spine = props.select("property_id", "name",
                         F.explode(F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    spine = spine.join(k.select("month").distinct(), "month", "left_semi")
    j = spine.join(k, ["property_id", "month"], "left")
    return j.select("property_id", "name", "month",
                    F.coalesce(F.col("room_revenue"), F.lit(0)).cast("decimal(28,6)").alias("revenue"))


def day_of_week_profile(res: DataFrame, as_of, months: int = 6) -> DataFrame:
    """Bookings and mean nightly rate by check-in weekday over the last six months."""
    d = as_date(as_of)
    r = res.filter(realised(F.col("status"))
                   & F.col("check_in").between(F.add_months(d, -months), d))
    rate = F.when(F.col("nights") != 0, F.col("net_amount") / F.col("nights"))
    g = r.groupBy(weekday_num(F.col("check_in")).alias("dow_num")).agg(
        F.count("*").alias("bookings"), F.avg(rate).alias("_avg"),
        F.min("check_in").alias("_any_day"))
    return g.select(F.col("dow_num").cast("int").alias("dow_num"),
                    F.date_format(F.col("_any_day"), "EEEE").alias("dow_name"), "bookings",
                    F.round(F.coalesce(F.col("_avg"), F.lit(0)), 2).cast("decimal(18,2)")
                    .alias("avg_rate"))


def lead_time_distribution(res: DataFrame, as_of, months: int = 12) -> DataFrame:
    """Bookings and mean value by days between booking and check-in."""
    d = as_date(as_of)
    r = res.filter(realised(F.col("status")) & F.col("booked_at").isNotNull()
                   & (F.col("check_in") >= F.add_months(d, -months)))
    lead = F.datediff(F.col("check_in"), F.to_date(F.col("booked_at")))
    bucket = (F.when(lead < 0, 0).when(lead <= 7, 1).when(lead <= 30, 2)
              .when(lead <= 90, 3).otherwise(4))
    g = r.groupBy(bucket.alias("bucket")).agg(F.count("*").alias("bookings"),
                                              F.avg("net_amount").alias("_avg"))
    label = F.lit(None).cast("string")
    for b, text in reversed(rules.LEAD_TIME_BUCKETS):
        label = F.when(F.col("bucket") == b, F.lit(text)).otherwise(label)
    return g.select(F.col("bucket").cast("int").alias("bucket"), label.alias("lead_time"),
                    "bookings",
                    F.round(F.coalesce(F.col("_avg"), F.lit(0)), 2).cast("decimal(18,2)")
                    .alias("avg_value"))


def source_quality(res: DataFrame, as_of, months: int = 6) -> DataFrame:
    """Per channel over all statuses: volume, mean value and length, cancellation rate."""
    d = as_date(as_of)
    r = res.filter(F.col("check_in").between(F.add_months(d, -months), F.add_months(d, months)))
    g = r.groupBy(source_or_direct(F.col("source")).alias("source")).agg(
        F.count("*").alias("bookings"), F.avg("net_amount").alias("_v"),
        F.avg(F.col("nights").cast("decimal(10,0)")).alias("_n"),
        F.count_if(F.col("status") == "cancelled").alias("_c"))
    cancel = F.round(F.col("_c").cast("decimal(20,0)") * 100 / F.col("bookings").cast("decimal(20,0)"), 1)
    return g.select(
        "source", "bookings",
        F.round(F.coalesce(F.col("_v"), F.lit(0)), 2).cast("decimal(18,2)").alias("avg_value"),
        F.round(F.coalesce(F.col("_n"), F.lit(0)), 2).cast("decimal(18,2)").alias("avg_nights"),
        cancel.cast("decimal(10,1)").alias("cancel_pct")) \
        .orderBy(F.col("bookings").desc(), "source")


def commission_gaps(segments: DataFrame) -> DataFrame:
    """Expected against recorded commission per property, month and commissioned channel.

    ``segments`` are stay-month segments.  A booking counts as unrecorded when it
    carries no fee; a large gap makes the dashboard P&L show too little in fees.
    """
    commissioned = segments.filter(channel_rate_decimal(F.col("source")) > 0)

    def money(col: Column) -> Column:
        return F.round(col, 2).cast("decimal(28,2)")

    # A segment is one booking in one month.
    sums = commissioned.groupBy("property_id", "month", F.lower(F.trim("source")).alias("channel")).agg(
        F.count("*").alias("bookings"),
        F.count_if(F.coalesce(F.col("seg_fees"), F.lit(0)) == 0).alias("unrecorded"),
        money(F.coalesce(F.sum("seg_revenue"), F.lit(0))).alias("revenue"),
        money(F.coalesce(F.sum("seg_fees"), F.lit(0))).alias("recorded"))
    expected = money(F.col("revenue") * channel_rate_decimal(F.col("channel")))
    return sums.withColumn("expected", expected).withColumn(
        "gap", (F.col("expected") - F.col("recorded")).cast("decimal(28,2)"))
