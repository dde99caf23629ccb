"""Booking pace: how coming months fill up, compared with the same months a year earlier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staykit.functions import rules
from staykit.functions.exprs import as_date, month_start, realised
from staykit.operators.nights import stay_month_segments

MONTHS_AHEAD = 11
MONEY = "decimal(28,2)"


def on_the_books(day: Column) -> Column:
    """Whether a booking had been made by a day and not been cancelled by then.

    A booking without a booking time counts as an early one.  The time of a cancellation is that of the
    last change.
    """
    made = F.coalesce(F.to_date("booked_at") <= day, F.lit(True))
    cancelled_later = (F.col("status") == "cancelled") & (F.to_date("modified_at") > day)
    return made & F.coalesce(realised(F.col("status")) | cancelled_later, F.lit(False))


def booking_pace(res: DataFrame, as_of) -> DataFrame:
    """Nights and revenue booked for the eleven months after as_of's, and a forecast of their final revenue.

    The forecast adds what the same month gained a year earlier between this point in time and its end.
    One pass over the bookings serves both years: a stay's months are counted for the year they lie in.
    """
    d = as_date(as_of)
    first = F.add_months(month_start(d), 1)
    stays = res.select("*", on_the_books(d).alias("now"), on_the_books(F.add_months(d, -12)).alias("then"),
                       realised(F.col("status")).alias("final"))
    seg = stay_month_segments(stays, (*rules.REALISED_STATUSES, "cancelled"), F.add_months(first, -12),
                              F.add_months(first, MONTHS_AHEAD - 1), carry=("now", "then", "final"))
    ahead = F.col("month") >= first
    seg = seg.filter(F.col("month") != month_start(d)).select(
        "property_id", F.when(ahead, F.col("month")).otherwise(F.add_months("month", 12)).alias("month"),
        "seg_nights", "seg_revenue", (ahead & F.col("now")).alias("now"), (~ahead & F.col("then")).alias("then"),
        (~ahead & F.col("final")).alias("final"))

    def total(column: str, flag: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col(flag), F.col(column))), F.lit(0))

    sums = []
    for flag, suffix in (("now", ""), ("then", "_then"), ("final", "_final")):
        sums += [total("seg_nights", flag).alias(f"nights{suffix}"), F.round(total("seg_revenue", flag), 2).cast(MONEY).alias(f"revenue{suffix}")]
    out = seg.filter("now or then or final").groupBy("property_id", "month").agg(*sums)
    forecast = F.col("revenue") + F.col("revenue_final") - F.col("revenue_then")
    return out.withColumn("forecast", forecast.cast(MONEY))
