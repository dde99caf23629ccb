"""Stay nights and capacity.

``unit_nights`` is the nightly revenue fact: each realised stay spread into one
row per night.  Monthly roll-ups do not need one row per night, though: the
nights of a stay that fall in one month all carry the same share, so
``stay_month_segments`` explodes each stay by *month* instead (1-2 rows per
booking rather than ~8) and multiplies the share by the nights in that month.
The sums are identical to summing ``unit_nights`` because the share is an
exact 6-decimal value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staykit.functions import rules
from staykit.functions.exprs import as_date, is_true, month_start, realised
from staykit.schemas import SHARE


def nightly_share(amount: Column, nights: Column) -> Column:
    """amount / nights rounded half-up to 6 decimals (NULL stays NULL)."""
    return F.round(amount / nights, 6).cast(SHARE)


def spreadable(res: DataFrame, statuses=rules.REALISED_STATUSES) -> DataFrame:
    """Realised stays with at least one night."""
    return res.filter(realised(F.col("status"), statuses)
                      & (F.col("nights") > 0)
                      & (F.col("check_out") > F.col("check_in")))


def stay_months() -> Column:
    """The months in which a stay has nights."""
    return F.sequence(month_start(F.col("check_in")), month_start(F.date_sub(F.col("check_out"), 1)),
                      F.expr("INTERVAL 1 MONTH"))


def unit_nights(res: DataFrame, statuses=rules.REALISED_STATUSES) -> DataFrame:
    """One row per realised night; the check-out night is excluded."""
    stays = spreadable(res, statuses)
    return stays.select(
        F.col("id").alias("reservation_id"),
        F.explode(F.sequence(F.col("check_in"), F.date_sub(F.col("check_out"), 1))).alias("night"),
        "property_id", "unit_id", "source",
        nightly_share(F.col("net_amount"), F.col("nights")).alias("room_revenue_for_night"),
        nightly_share(F.col("ota_commission"), F.col("nights")).alias("ota_fee_for_night"),
    )


def stay_month_segments(res: DataFrame, statuses=rules.REALISED_STATUSES,
                        first_month: Column | None = None,
                        last_month: Column | None = None,
                        carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per realised stay and calendar month it touches.

    Columns: reservation_id, property_id, source, month, seg_nights,
    seg_revenue, seg_fees (the sums of the nightly shares in that month).

    ``first_month`` / ``last_month`` (month starts, inclusive) limit the
    segments to a window: only stays overlapping it are read (the date
    comparisons reach the parquet scan) and each stay is cut to it, so a
    report over one month never spreads the whole history.  ``carry`` names further
    columns of the stays to keep.
    """
    stays = spreadable(res, statuses)
    lo = month_start(F.col("check_in"))
    hi = month_start(F.date_sub(F.col("check_out"), 1))
    if first_month is not None:
        stays = stays.filter(F.col("check_out") > first_month)
        lo = F.greatest(lo, first_month)
    if last_month is not None:
        stays = stays.filter(F.col("check_in") < F.add_months(last_month, 1))
        hi = F.least(hi, last_month)
    stays = stays.select(
        F.col("id").alias("reservation_id"), "property_id", "source", "check_in", "check_out", *carry,
        nightly_share(F.col("net_amount"), F.col("nights")).alias("rev_share"),
        nightly_share(F.col("ota_commission"), F.col("nights")).alias("fee_share"),
        lo.alias("_lo"), hi.alias("_hi"),
    )
    months = F.sequence(F.col("_lo"), F.col("_hi"), F.expr("INTERVAL 1 MONTH"))
    seg = stays.select("*", F.explode(months).alias("month"))
    n = F.datediff(F.least(F.col("check_out"), F.add_months(F.col("month"), 1)),
                   F.greatest(F.col("check_in"), F.col("month")))
    return seg.select(
        "reservation_id", "property_id", "source", "month", *carry,
        n.cast("long").alias("seg_nights"),
        (F.col("rev_share") * n).alias("seg_revenue"),
        (F.col("fee_share") * n).alias("seg_fees"),
    )


def double_bookings(nights: DataFrame) -> DataFrame:
    """Units sold to several bookings for the same nights, one row per unbroken run of nights.

    ``nights`` is the nightly fact.  A run ends when a booking joins or leaves the
    clash.  Nights meet on unit and night, so a unit with very many bookings is
    still spread over all tasks; only the clashing nights go on.
    """
    clashes = (nights.filter(F.col("unit_id").isNotNull()).groupBy("unit_id", "night")
               .agg(F.sort_array(F.collect_set("reservation_id")).alias("reservation_ids"))
               .filter(F.size("reservation_ids") > 1))
    in_order = Window.partitionBy("unit_id", "reservation_ids").orderBy("night")
    runs = clashes.withColumn("_run", F.date_sub(F.col("night"), F.row_number().over(in_order)))
    return (runs.groupBy("unit_id", "reservation_ids", "_run")
            .agg(F.min("night").alias("first_night"), F.max("night").alias("last_night"),
                 F.count("*").alias("nights"))
            .select("unit_id", "first_night", "last_night", "nights", "reservation_ids"))


def capacity_months(as_of) -> Column:
    """The 38-month spine: as_of's month - 36 months .. the month after as_of."""
    first = month_start(as_date(as_of))
    return F.sequence(F.add_months(first, -rules.CAPACITY_MONTHS_BACK),
                      F.add_months(first, 1), F.expr("INTERVAL 1 MONTH"))


def available_room_nights(rooms: DataFrame, as_of, legacy: bool = False) -> DataFrame:
    """Nights of capacity per property and month from currently active units.

    ``legacy=True`` gives the month after as_of one day of capacity, as the
    original materialised view did.
    """
    units = (rooms.filter(is_true(F.col("active")) & F.col("property_id").isNotNull())
             .groupBy("property_id").agg(F.count("*").alias("units")))
    spine = units.select("property_id", "units", F.explode(capacity_months(as_of)).alias("month"))
    days = F.dayofmonth(F.last_day(F.col("month")))
    if legacy:
        next_month = F.add_months(month_start(as_date(as_of)), 1)
        days = F.when(F.col("month") == next_month, F.lit(1)).otherwise(days)
    return spine.select("property_id", "month", F.col("units").cast("long").alias("units"),
                        (F.col("units") * days).cast("long").alias("available_room_nights"))
