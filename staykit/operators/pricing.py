"""Rule-based nightly price advice.

Forward occupancy is an interval ("stay covers night") join.  Instead of a
theta join, each stay is clipped to the horizon and exploded into its nights
(at most horizon + 1 rows per stay), counted per property-night, and
equi-joined onto the property x night spine of active hotels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staykit.functions import rules
from staykit.functions.exprs import as_date, is_true, realised, units_or_one, weekday_num

HORIZON_MIN, HORIZON_MAX = 14, 90


def baseline_rates(res: DataFrame, as_of, days: int = 90) -> DataFrame:
    """Unweighted mean nightly rate per property and check-in weekday, and overall (dow NULL)."""
    d = as_date(as_of)
    r = res.filter(realised(F.col("status")) & (F.col("check_in") >= F.date_sub(d, days))
                   & (F.col("net_amount") > 0) & (F.col("nights") > 0))
    r = r.select("property_id", weekday_num(F.col("check_in")).alias("dow"),
                 (F.col("net_amount") / F.col("nights")).alias("_rate"))
    g = r.rollup("property_id", "dow").agg(
        F.avg("_rate").alias("_avg"), F.count("*").alias("bookings"),
        F.grouping_id().alias("_gid"))
    return g.filter(F.col("_gid") < 3).select(
        "property_id", F.when(F.col("_gid") == 0, F.col("dow")).cast("int").alias("dow"),
        F.col("_avg").cast("double").alias("rate"), "bookings")


def forward_occupancy(res: DataFrame, hotels: DataFrame, as_of, horizon: int = 60,
                      property_id: str | None = None, legacy: bool = False) -> DataFrame:
    """Booked share of units per active property and night, as_of .. as_of + horizon.

    ``legacy=True`` counts an empty night as one booked unit, as the original
    dashboard's outer-join count did.
    """
    if not HORIZON_MIN <= horizon <= HORIZON_MAX:
        raise ValueError(f"horizon must be within {HORIZON_MIN}..{HORIZON_MAX} days")
    d = as_date(as_of)
    stop = F.date_add(d, horizon + 1)
    h = hotels.filter(is_true(F.col("active")))
    if property_id is not None:
        h = h.filter(F.col("id") == F.lit(property_id))
    spine = h.select(F.col("id").alias("property_id"),
                     units_or_one(F.col("total_units")).cast("int").alias("units"),
                     F.explode(F.sequence(d, F.date_add(d, horizon))).alias("night"))
    r = res.filter(realised(F.col("status")) & (F.col("check_in") < stop)
                   & (F.col("check_out") > d))
    if property_id is not None:
        r = r.filter(F.col("property_id") == F.lit(property_id))
    lo = F.greatest(F.col("check_in"), d)
    hi = F.least(F.col("check_out"), stop)
    nights = (r.select("property_id", lo.alias("_lo"), hi.alias("_hi"))
              .filter(F.col("_hi") > F.col("_lo"))
              .select("property_id",
                      F.explode(F.sequence(F.col("_lo"), F.date_sub(F.col("_hi"), 1))).alias("night")))
    booked = nights.groupBy("property_id", "night").agg(F.count("*").alias("booked"))
    j = spine.join(booked, ["property_id", "night"], "left")
    b = F.coalesce(F.col("booked"), F.lit(0)).cast("long")
    if legacy:
        b = F.greatest(b, F.lit(1)).cast("long")
    out = j.select("property_id", "night", F.datediff(F.col("night"), d).cast("int").alias("days_out"),
                   b.alias("booked"), "units")
    return out.withColumn("occupancy_pct", F.col("booked") / F.col("units") * 100.0)


def _tier(occ: Column, days_out: Column) -> Column:
    def t(tier):
        bucket, adj, text = tier
        return F.struct(F.lit(bucket).alias("bucket"), F.lit(adj).cast("double").alias("adjustment"),
                        F.lit(text).alias("suggestion"))

    close_and_thin = (days_out <= 14) & (occ <= 30)
    return (F.when(occ >= 95, t(rules.TIER_RAISE_95))
            .when(occ >= 85, t(rules.TIER_RAISE_85))
            .when(occ >= 70, t(rules.TIER_RAISE_70))
            .when(close_and_thin & (occ == 0) & (days_out <= 7), t(rules.TIER_DROP_EMPTY))
            .when(close_and_thin & (occ <= 15), t(rules.TIER_DROP_15))
            .when(close_and_thin, t(rules.TIER_DROP_30))
            .otherwise(t(rules.TIER_STEADY)))


def price_recommendations(occupancy: DataFrame, baselines: DataFrame) -> DataFrame:
    """Tier advice and target rate per property-night (first matching tier wins)."""
    by_dow = baselines.filter(F.col("dow").isNotNull()).select(
        "property_id", "dow", F.col("rate").alias("_dow_rate"))
    overall = baselines.filter(F.col("dow").isNull()).select(
        "property_id", F.col("rate").alias("_all_rate"))
    o = occupancy.withColumn("dow", weekday_num(F.col("night")).cast("int"))
    j = o.join(by_dow, ["property_id", "dow"], "left").join(overall, "property_id", "left")
    baseline = F.when(F.col("_dow_rate") > 0, F.col("_dow_rate")) \
        .otherwise(F.coalesce(F.col("_all_rate"), F.lit(0.0)))
    j = j.withColumn("baseline", baseline.cast("double")) \
        .withColumn("_tier", _tier(F.col("occupancy_pct"), F.col("days_out")))
    adj = F.col("_tier.adjustment")
    target = F.when((F.col("baseline") > 0) & (adj != 0), F.col("baseline") * (1 + adj))
    return j.select("property_id", "night", "days_out", "booked", "units", "occupancy_pct",
                    F.date_format(F.col("night"), "EEE").alias("dow_name"),
                    F.col("_tier.bucket").alias("bucket"), adj.alias("adjustment"),
                    F.col("_tier.suggestion").alias("suggestion"), "baseline",
                    target.alias("target_rate"))


def pricing_buckets(recs: DataFrame) -> DataFrame:
    """Property-nights per bucket (all three always present) with their date range."""
    g = recs.groupBy("bucket").agg(
        F.count("*").alias("property_nights"),
        F.count_distinct("property_id").alias("properties"),
        F.min("night").alias("first_night"), F.max("night").alias("last_night"))
    names = recs.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(b) for b in rules.PRICING_BUCKETS])).alias("bucket"))
    j = names.join(g, "bucket", "left")
    return j.select("bucket",
                    F.coalesce(F.col("property_nights"), F.lit(0)).cast("long").alias("property_nights"),
                    F.coalesce(F.col("properties"), F.lit(0)).cast("long").alias("properties"),
                    "first_night", "last_night")
