"""Monthly KPIs by stay night: occupancy, ADR, RevPAR, channel mix, ALOS."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staykit.functions.exprs import as_date, month_label_short, month_start, realised
from staykit.schemas import MONTH_SUM

KPI_COLUMNS = ["property_id", "month", "bookings", "room_nights_sold", "available_room_nights",
               "room_revenue", "ota_fees", "adr", "occupancy_rate", "revpar"]


def channel_month_facts(segments: DataFrame) -> DataFrame:
    """Segments rolled up per property, month and stored source.

    Both the monthly KPIs and the channel mix are sums over this one
    aggregate, so a plan that needs both shuffles the stay segments once
    (Spark reuses the identical exchange).  Each segment is one booking in
    one month, so ``segments`` summed over channels is the booking count.
    """
    return (segments.groupBy("property_id", "month", "source")
            .agg(F.count("*").alias("segments"),
                 F.sum("seg_nights").alias("nights"),
                 F.sum("seg_revenue").alias("revenue"),
                 F.sum("seg_fees").alias("fees")))


def monthly_kpis(segments: DataFrame, available: DataFrame) -> DataFrame:
    """One row per property and month with sold nights.

    ``segments`` are stay-month segments (see ``nights.stay_month_segments``);
    ``available`` is ``available_room_nights``.  The fact side is aggregated
    before it meets the capacity table, so the join sees one row per
    property-month on each side.
    """
    return kpis_of_facts(channel_month_facts(segments), available)


def kpis_of_facts(facts: DataFrame, available: DataFrame) -> DataFrame:
    """Monthly KPIs from ``channel_month_facts``."""
    sold = (facts.groupBy("property_id", "month")
            .agg(F.sum("segments").alias("bookings"),
                 F.sum("nights").alias("room_nights_sold"),
                 F.sum("revenue").cast(MONTH_SUM).alias("room_revenue"),
                 F.sum("fees").cast(MONTH_SUM).alias("ota_fees")))
    cap = available.select("property_id", "month", "available_room_nights")
    joined = sold.join(cap, ["property_id", "month"], "left")
    avail = F.coalesce(F.col("available_room_nights"), F.lit(0)).cast("long")
    rev = F.col("room_revenue").cast("double")
    return joined.select(
        "property_id", "month", F.col("bookings").cast("long").alias("bookings"),
        F.col("room_nights_sold").cast("long").alias("room_nights_sold"),
        avail.alias("available_room_nights"), "room_revenue", "ota_fees",
        (rev / F.col("room_nights_sold")).alias("adr"),
        F.when(avail > 0, F.col("room_nights_sold") / avail).alias("occupancy_rate"),
        F.when(avail > 0, rev / avail).alias("revpar"),
    )


def monthly_source_mix(segments: DataFrame) -> DataFrame:
    """Stay-night revenue and nights per property, month and channel as stored."""
    return source_mix_of_facts(channel_month_facts(segments))


def source_mix_of_facts(facts: DataFrame) -> DataFrame:
    """The monthly channel mix from ``channel_month_facts``."""
    return (facts
            .groupBy("property_id", "month",
                     F.coalesce(F.col("source"), F.lit("direct")).alias("source"))
            .agg(F.sum("revenue").cast(MONTH_SUM).alias("revenue"),
                 F.sum("nights").cast("long").alias("nights")))


def distinct_targets(targets: DataFrame) -> DataFrame:
    return targets.select("property_id", F.col("month").cast("date").alias("month")).distinct()


def month_kpis(kpis: DataFrame, targets: DataFrame) -> DataFrame:
    """KPIs for requested property-months; a month without sales is all zeros.

    Only a missing row becomes zeros: NULLs inside an existing row stay NULL.
    """
    t = distinct_targets(targets)
    k = kpis.withColumn("_hit", F.lit(True))
    j = t.join(k, ["property_id", "month"], "left")
    hit = F.col("_hit").isNotNull()

    def z(name, zero):
        return F.when(hit, F.col(name)).otherwise(zero).alias(name)

    return j.select(
        "property_id", "month",
        z("bookings", F.lit(0).cast("long")),
        z("room_nights_sold", F.lit(0).cast("long")),
        z("available_room_nights", F.lit(0).cast("long")),
        z("room_revenue", F.lit(0).cast(MONTH_SUM)),
        z("ota_fees", F.lit(0).cast(MONTH_SUM)),
        z("adr", F.lit(0.0)),
        z("occupancy_rate", F.lit(0.0)),
        z("revpar", F.lit(0.0)),
    )


def alos(res: DataFrame, first_month: Column | None = None,
         last_month: Column | None = None) -> DataFrame:
    """Mean nights of realised stays by property and check-in month, 2 dp half-up.

    ``first_month`` / ``last_month`` (inclusive) limit it to those check-in months.
    """
    r = res.filter(realised(F.col("status")))
    if first_month is not None:
        r = r.filter(F.col("check_in") >= first_month)
    if last_month is not None:
        r = r.filter(F.col("check_in") < F.add_months(last_month, 1))
    g = r.groupBy("property_id", month_start(F.col("check_in")).alias("month")).agg(
        F.count("*").alias("stays"),
        F.sum(F.col("nights").cast("long")).alias("_n"))
    mean = F.col("_n").cast("decimal(20,0)") / F.col("stays").cast("decimal(20,0)")
    return g.select("property_id", "month", "stays",
                    F.round(mean, 2).cast("decimal(10,2)").alias("alos"))


def source_mix(mix: DataFrame, targets: DataFrame) -> DataFrame:
    """Channels of each requested property-month ranked by revenue (NULLs last)."""
    t = distinct_targets(targets)
    m = mix.join(t, ["property_id", "month"], "left_semi")
    rev = F.round(F.col("revenue"), 2).cast("decimal(18,2)")
    w = Window.partitionBy("property_id", "month").orderBy(
        F.col("revenue").desc_nulls_last(), F.col("source").asc())
    return m.select("property_id", "month", "source", rev.alias("revenue"), "nights") \
        .withColumn("rank", F.row_number().over(w).cast("int")) \
        .select("property_id", "month", "source", "rank", "revenue", "nights")


def revenue_trend(kpis: DataFrame, end_month, months_back: int = 13) -> DataFrame:
    """Revenue, ADR and occupancy % for months in (end - N months, end]; gaps unfilled."""
    end = month_start(as_date(end_month))
    k = kpis.filter((F.col("month") > F.add_months(end, -months_back)) & (F.col("month") <= end))
    return k.select(*trend_columns())


def trend_columns():
    rev = F.col("room_revenue")
    sold = F.col("room_nights_sold").cast("decimal(20,0)")
    avail = F.col("available_room_nights").cast("decimal(20,0)")
    return [
        "property_id", "month",
        month_label_short(F.col("month")).alias("label"),
        F.round(rev, 2).cast("decimal(18,2)").alias("revenue"),
        F.round(F.when(sold != 0, rev / sold), 2).cast("decimal(18,2)").alias("adr"),
        F.round(F.when(avail != 0, sold * 100 / avail), 1).cast("decimal(10,1)").alias("occupancy_pct"),
    ]
