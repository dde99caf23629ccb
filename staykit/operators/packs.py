"""Period comparison pack and KPI changes for the monthly owner report.

The pack compares a report month with the month before and the same month a
year earlier.  Months are sparse (a month without sales has no KPI row), so
periods are looked up by equi-joining on the shifted month, never with ``lag``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staykit.functions.exprs import pct_change
from staykit.operators.kpis import distinct_targets, month_kpis, trend_columns

# (period name, month offset from the report month)
PERIODS = (("current", 0), ("previous", -1), ("last_year", -12))
TREND_MONTHS = 13


def target_periods(targets: DataFrame) -> DataFrame:
    """One row per target and period with its period_month."""
    arr = F.array(*[F.struct(F.lit(p).alias("period"), F.lit(o).alias("offset"))
                    for p, o in PERIODS])
    t = distinct_targets(targets)
    return t.select("property_id", "month", F.inline(arr)).select(
        "property_id", "month", "period",
        F.add_months(F.col("month"), F.col("offset")).alias("period_month"))


def mix_arrays(source_mix_rows: DataFrame) -> DataFrame:
    """Each target's ranked channels as one array (channels per target are few)."""
    s = F.struct("rank", "source", "revenue", "nights")
    return (source_mix_rows.groupBy("property_id", "month")
            .agg(F.sort_array(F.collect_list(s)).alias("_mix"))
            .select("property_id", "month",
                    F.transform("_mix", lambda x: F.struct(
                        x["source"].alias("source"), x["revenue"].alias("revenue"),
                        x["nights"].alias("nights"))).alias("source_mix")))


def trend_arrays(kpis: DataFrame, targets: DataFrame, months: int = TREND_MONTHS) -> DataFrame:
    """Each target's revenue trend (months in (m - 13, m]) as an ascending array."""
    t = distinct_targets(targets).withColumnRenamed("month", "target_month")
    k = kpis.join(t, "property_id").filter(
        (F.col("month") > F.add_months(F.col("target_month"), -months))
        & (F.col("month") <= F.col("target_month")))
    rows = k.select("target_month", *trend_columns())
    s = F.struct("month", "revenue", "adr", "occupancy_pct")
    return (rows.groupBy("property_id", F.col("target_month").alias("month"))
            .agg(F.sort_array(F.collect_list(s)).alias("trend")))


def comparison_pack(targets: DataFrame, kpis: DataFrame, pnl: DataFrame, alos: DataFrame,
                    source_mix_rows: DataFrame) -> DataFrame:
    """KPIs, P&L and ALOS for three periods per target, plus mix and trend arrays.

    ``pnl`` must cover every (property, period_month) of the targets, e.g.
    ``owner_pnl`` over ``target_periods``; ``source_mix_rows`` is ``source_mix``
    for the targets.
    """
    tp = target_periods(targets)
    pm = tp.select("property_id", F.col("period_month").alias("month")).distinct()
    mk = month_kpis(kpis, pm).drop("ota_fees").withColumnRenamed("month", "period_month")
    p = pnl.select("property_id", F.col("month").alias("period_month"), "gross", "ota_fees", "net")
    a = alos.select("property_id", F.col("month").alias("period_month"), "alos")
    keys = ["property_id", "period_month"]
    out = (tp.join(mk, keys, "left").join(a, keys, "left").join(p, keys, "left")
           .join(mix_arrays(source_mix_rows), ["property_id", "month"], "left")
           .join(trend_arrays(kpis, targets), ["property_id", "month"], "left"))
    empty_mix = F.array().cast("array<struct<source:string,revenue:decimal(18,2),nights:bigint>>")
    empty_trend = F.array().cast(
        "array<struct<month:date,revenue:decimal(18,2),adr:decimal(18,2),occupancy_pct:decimal(10,1)>>")
    return out.select(
        "property_id", "month", "period", "period_month", "bookings", "room_nights_sold",
        "available_room_nights", "room_revenue", "adr", "occupancy_rate", "revpar", "alos",
        "gross", "ota_fees", "net",
        F.coalesce(F.col("source_mix"), empty_mix).alias("source_mix"),
        F.coalesce(F.col("trend"), empty_trend).alias("trend"))


# (metric, pack column, has direction marks)
DELTA_METRICS = (("revenue", "room_revenue", True), ("occupancy", "occupancy_rate", True),
                 ("adr", "adr", True), ("revpar", "revpar", False), ("bookings", "bookings", False))


def pack_wide(pack: DataFrame, columns) -> DataFrame:
    """The three periods of each target side by side: col__current, col__previous, ..."""
    aggs = []
    for c in columns:
        for p, _ in PERIODS:
            aggs.append(F.max(F.when(F.col("period") == p, F.col(c))).alias(f"{c}__{p}"))
    return pack.groupBy("property_id", "month").agg(*aggs)


def kpi_deltas(pack: DataFrame) -> DataFrame:
    """Month-on-month and year-on-year changes with 'pos' / 'neg' marks."""
    cols = sorted({c for _, c, _ in DELTA_METRICS})
    w = pack_wide(pack, cols)

    def direction(now, then, marked):
        if not marked:
            return F.lit(None).cast("string")
        ok = now.isNotNull() & then.isNotNull() & (now != 0) & (then != 0) & (now >= then)
        return F.when(ok, F.lit("pos")).otherwise(F.lit("neg"))

    rows = []
    for metric, c, marked in DELTA_METRICS:
        now = F.col(f"{c}__current").cast("double")
        prev = F.col(f"{c}__previous").cast("double")
        ly = F.col(f"{c}__last_year").cast("double")
        rows.append(F.struct(
            F.lit(metric).alias("metric"), now.alias("now"), prev.alias("prev"),
            ly.alias("last_year"), pct_change(now, prev).alias("mom_pct"),
            pct_change(now, ly).alias("yoy_pct"),
            direction(now, prev, marked).alias("mom_dir"),
            direction(now, ly, marked).alias("yoy_dir")))
    return w.select("property_id", "month", F.inline(F.array(*rows)))
