"""Which owner reports to send, or to send again, after a sync."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staykit.functions.exprs import as_date, is_true, month_start
from staykit.operators import nights as N
from staykit.plans.store import Parts
from staykit.plans.sync import SyncJob

MONEY = "decimal(28,2)"


def monthly_sales(job: SyncJob, before: Parts, after: Parts, first_month=None, last_month=None) -> DataFrame:
    """Revenue and nights sold per property and month in two versions of the bookings.

    Parts that both versions share are read once and count for both.
    """
    shared = [p for p in job.all_parts if before.get(p) == after.get(p)]
    rest = [p for p in job.all_parts if p not in shared]
    sides = [(after, shared, True, True), (before, rest, True, False), (after, rest, False, True)]
    segments = None
    for version, parts, old, new in sides:
        if not parts:
            continue
        rows = N.stay_month_segments(job.read_version(version, parts), first_month=first_month, last_month=last_month)
        rows = rows.select("property_id", "month", "seg_revenue", "seg_nights", F.lit(old).alias("old"), F.lit(new).alias("new"))
        segments = rows if segments is None else segments.unionByName(rows)

    def total(column: str, side: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col(side), F.col(column))), F.lit(0))

    return segments.groupBy("property_id", "month").agg(
        F.round(total("seg_revenue", "old"), 2).cast(MONEY).alias("revenue_before"),
        F.round(total("seg_revenue", "new"), 2).cast(MONEY).alias("revenue_after"),
        total("seg_nights", "old").alias("nights_before"),
        total("seg_nights", "new").alias("nights_after"))


def reports_due(sales: DataFrame, hotels: DataFrame, reports: DataFrame, as_of, from_month=None) -> DataFrame:
    """Reports of past months that were never made or never sent, or whose figures have changed since.

    ``sales`` are ``monthly_sales`` before and after the sync.  A month without revenue only needs a report
    if an earlier one told otherwise.
    """
    past = F.col("month") < month_start(as_date(as_of))
    if from_month is not None:
        past = past & (F.col("month") >= as_date(from_month))
    active = hotels.filter(is_true(F.col("active"))).select(F.col("id").alias("property_id"))
    audit = reports.groupBy("property_id", "month").agg(F.count("emailed_at").alias("sent"))
    rows = sales.filter(past).join(active, "property_id", "left_semi").join(audit, ["property_id", "month"], "left")
    changed = (F.col("revenue_before") != F.col("revenue_after")) | (F.col("nights_before") != F.col("nights_after"))
    earned = F.col("revenue_after") != 0
    reason = (F.when((F.col("sent") > 0) & changed, F.lit("restated"))
              .when((F.col("sent") == 0) & earned, F.lit("unsent"))
              .when(F.col("sent").isNull() & earned, F.lit("missing")))
    return (rows.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("property_id", "month", "reason", "revenue_before", "revenue_after", "nights_before", "nights_after"))
