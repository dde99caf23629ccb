"""Revenue dashboard: headline figures, alerts and property cards.

Here revenue is the whole booking value counted on its check-in date (unlike
the stay-night KPIs).  Each query is one conditional aggregate over a
check-in range that Catalyst pushes into the Parquet scan, so the headline
figures share a single pass over the bookings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staykit.functions import rules
from staykit.functions.exprs import as_date, is_true, month_start, realised, units_or_one

SUM_MONEY = "decimal(28,2)"


def _realised(res: DataFrame, property_id: str | None) -> DataFrame:
    r = res.filter(realised(F.col("status")))
    if property_id is not None:
        r = r.filter(F.col("property_id") == F.lit(property_id))
    return r


def _mtd(as_of) -> Column:
    d = as_date(as_of)
    return F.col("check_in").between(month_start(d), d)


def _ahead(as_of, days: int) -> Column:
    d = as_date(as_of)
    return (F.col("check_in") > d) & (F.col("check_in") <= F.date_add(d, days))


def _leaked(as_of) -> Column:
    src = F.lower(F.coalesce(F.col("source"), F.lit("")))
    return _mtd(as_of) & src.isin(*rules.LEAKAGE_OTAS)


def _sum_if(cond: Column, col: str = "net_amount") -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col(col))), F.lit(0)).cast(SUM_MONEY)


def _forecast(revenue_mtd: Column, as_of) -> Column:
    d = as_date(as_of)
    return revenue_mtd.cast("double") / F.dayofmonth(d) * F.dayofmonth(F.last_day(d))


def revenue_headline(res: DataFrame, as_of, property_id: str | None = None,
                     days: int = 90) -> DataFrame:
    """Revenue and bookings MTD, pace forecast, OTA leakage and forward revenue, in one pass."""
    sums = _headline_bookings(res, property_id, as_of, days).agg(*_headline_sums(as_of, days))
    return _headline_columns(sums, as_of)


def _headline_bookings(res: DataFrame, property_id: str | None, as_of, days: int) -> DataFrame:
    d = as_date(as_of)
    return _realised(res, property_id).filter(
        F.col("check_in").between(month_start(d), F.date_add(d, days)))


def _headline_sums(as_of, days: int) -> list[Column]:
    return [
        _sum_if(_mtd(as_of)).alias("revenue_mtd"),
        F.count_if(_mtd(as_of)).alias("bookings_mtd"),
        _sum_if(_leaked(as_of)).alias("ota_revenue"),
        _sum_if(_ahead(as_of, days)).alias("booked_ahead"),
        F.count_if(_ahead(as_of, days)).alias("bookings_ahead"),
    ]


def _headline_columns(sums: DataFrame, as_of, *keys: str) -> DataFrame:
    return sums.select(
        *keys, "revenue_mtd", "bookings_mtd",
        _forecast(F.col("revenue_mtd"), as_of).alias("forecast"),
        (F.col("ota_revenue").cast("double") * rules.LEAKAGE_RATE).alias("lost_to_ota"),
        "ota_revenue", "booked_ahead", "bookings_ahead")


def headline_by_choice(res: DataFrame, hotels: DataFrame, as_of, days: int = 90) -> DataFrame:
    """The headline figures of every active hotel and, with NULL as property, of all bookings.

    One scan of the bookings serves all choices.  The total also counts bookings of inactive
    and unknown hotels; hotels without bookings have zeros.
    """
    sums = (_headline_bookings(res, None, as_of, days).rollup("property_id")
            .agg(*_headline_sums(as_of, days), F.grouping("property_id").alias("total")))
    choices = (_active_hotels(hotels, None).select(F.col("id").alias("property_id"), F.lit(0).alias("total"))
               .unionByName(hotels.sparkSession.range(1).select(F.lit(None).cast("string").alias("property_id"), F.lit(1).alias("total"))))
    same = choices["property_id"].eqNullSafe(sums["property_id"]) & (choices["total"] == sums["total"])
    rows = choices.join(sums, same, "left").select(choices["property_id"], *sums.columns[1:-1])
    rows = rows.fillna(0, ["bookings_mtd", "bookings_ahead"])
    for money in ("revenue_mtd", "ota_revenue", "booked_ahead"):
        rows = rows.withColumn(money, F.coalesce(money, F.lit(0).cast(SUM_MONEY)))
    return _headline_columns(rows, as_of, "property_id").select(
        "property_id", "revenue_mtd", "bookings_mtd", "forecast", "lost_to_ota",
        F.col("booked_ahead").alias(f"booked_next_{days}"))


def mtd_summary(res: DataFrame, as_of, property_id: str | None = None) -> DataFrame:
    return revenue_headline(res, as_of, property_id).select("revenue_mtd", "bookings_mtd")


def pace_forecast(res: DataFrame, as_of, property_id: str | None = None) -> DataFrame:
    return revenue_headline(res, as_of, property_id).select("forecast")


def ota_leakage(res: DataFrame, as_of, property_id: str | None = None) -> DataFrame:
    return revenue_headline(res, as_of, property_id).select("ota_revenue", "lost_to_ota")


def forward_revenue(res: DataFrame, as_of, property_id: str | None = None,
                    days: int = 90) -> DataFrame:
    return revenue_headline(res, as_of, property_id, days).select(
        F.col("booked_ahead").alias("revenue"), F.col("bookings_ahead").alias("bookings"))


def headline_figures(res: DataFrame, as_of, property_id: str | None = None) -> DataFrame:
    """The dashboard's five headline figures."""
    return revenue_headline(res, as_of, property_id, 90).select(
        "revenue_mtd", "bookings_mtd", "forecast", "lost_to_ota",
        F.col("booked_ahead").alias("booked_next_90"))


def _active_hotels(hotels: DataFrame, property_id: str | None) -> DataFrame:
    h = hotels.filter(is_true(F.col("active")))
    if property_id is not None:
        h = h.filter(F.col("id") == F.lit(property_id))
    return h


def unsold_alerts(res: DataFrame, hotels: DataFrame, as_of, property_id: str | None = None,
                  sold_days: int = 8, capacity_days: int = 7) -> DataFrame:
    """Active hotels with many unsold nights in the coming week.

    Sold nights are counted over ``sold_days`` nights from as_of (as_of .. as_of
    + 7) but capacity over ``capacity_days``; both are parameters.
    """
    d = as_date(as_of)
    end = F.date_add(d, sold_days)
    overlap = F.datediff(F.least(F.col("check_out"), end), F.greatest(F.col("check_in"), d))
    r = _realised(res, property_id).filter((F.col("check_in") < end) & (F.col("check_out") > d))
    sold = r.groupBy("property_id").agg(
        F.sum(F.greatest(overlap, F.lit(0))).cast("long").alias("sold"))
    h = _active_hotels(hotels, property_id).select(F.col("id").alias("property_id"), "name",
                                                   "total_units")
    j = h.join(sold, "property_id", "left")
    avail = (units_or_one(F.col("total_units")) * capacity_days).cast("long")
    sold_c = F.coalesce(F.col("sold"), F.lit(0)).cast("long")
    out = j.select("property_id", "name", sold_c.alias("sold"), avail.alias("available"))
    pct = 100.0 * (F.col("available") - F.col("sold")) / F.col("available")
    out = out.withColumn("unsold_pct", pct)
    level = (F.when(F.col("unsold_pct") > rules.UNSOLD_RED_PCT, F.lit("red"))
             .when(F.col("unsold_pct") > rules.UNSOLD_YELLOW_PCT, F.lit("yellow")))
    msg = F.concat((F.col("available") - F.col("sold")).cast("string"),
                   F.lit(f" unsold nights in next {capacity_days} days ("),
                   F.bround(F.col("unsold_pct"), 0).cast("long").cast("string"),
                   F.lit("% empty)"))
    return out.withColumn("level", level).filter(F.col("level").isNotNull()) \
        .select("property_id", "name", "sold", "available", "unsold_pct", "level",
                msg.alias("message"))


def direct_share_alerts(res: DataFrame, hotels: DataFrame, as_of,
                        property_id: str | None = None, days: int = 30) -> DataFrame:
    """Active hotels whose recent revenue is almost all from agencies."""
    d = as_date(as_of)
    r = _realised(res, property_id).filter(F.col("check_in").between(F.date_sub(d, days), d))
    src = F.lower(F.coalesce(F.col("source"), F.lit("direct")))
    sums = r.groupBy("property_id").agg(
        F.sum("net_amount").alias("total"),
        F.coalesce(F.sum(F.when(src.isin(*rules.ALERT_DIRECT_CHANNELS), F.col("net_amount"))),
                   F.lit(0)).alias("direct"))
    h = _active_hotels(hotels, property_id).select(F.col("id").alias("property_id"), "name")
    j = h.join(sums, "property_id")
    pct = 100.0 * F.col("direct").cast("double") / F.col("total").cast("double")
    j = j.filter(F.col("total") > 0).withColumn("direct_pct", pct) \
        .filter(F.col("direct_pct") < rules.DIRECT_SHARE_MIN_PCT)
    msg = F.concat(F.lit("Direct bookings only "),
                   F.format_string("%.1f", F.bround(F.col("direct_pct"), 1)),
                   F.lit("% of revenue — heavy OTA dependence"))
    return j.select("property_id", "name", "direct_pct", F.lit("yellow").alias("level"),
                    msg.alias("message"))


def alert_feed(unsold: DataFrame, direct: DataFrame) -> DataFrame:
    """Both alert kinds as one ordered list.

    The feed holds at most two rows per property, so numbering it with one
    ordered window touches a dimension-sized input, not a fact.
    """
    from pyspark.sql import Window

    a = unsold.select(F.lit("unsold").alias("kind"), "level", "property_id", "name", "message",
                      F.lit(0).alias("_k"))
    b = direct.select(F.lit("direct_share").alias("kind"), "level", "property_id", "name",
                      "message", F.lit(1).alias("_k"))
    u = a.unionByName(b)
    w = Window.orderBy(F.col("name").asc_nulls_last(), F.col("property_id"), F.col("_k"))
    return u.select(F.row_number().over(w).cast("int").alias("seq"), "kind", "level",
                    "property_id", "name", "message")


def property_cards(res: DataFrame, hotels: DataFrame, as_of,
                   property_id: str | None = None, days: int = 30) -> DataFrame:
    """Per active hotel: month-to-date and next-30-day revenue and bookings."""
    d = as_date(as_of)
    r = _realised(res, property_id).filter(
        F.col("check_in").between(month_start(d), F.date_add(d, days)))
    sums = r.groupBy("property_id").agg(
        _sum_if(_mtd(as_of)).alias("revenue_mtd"),
        F.count_if(_mtd(as_of)).alias("bookings_mtd"),
        _sum_if(_ahead(as_of, days)).alias("revenue_next_30"),
        F.count_if(_ahead(as_of, days)).alias("bookings_next_30"))
    h = _active_hotels(hotels, property_id).select(F.col("id").alias("property_id"), "name",
                                                   "total_units")
    j = h.join(sums, "property_id", "left")
    zero_money = F.lit(0).cast(SUM_MONEY)
    return j.select("property_id", "name", "total_units",
                    F.coalesce(F.col("revenue_mtd"), zero_money).alias("revenue_mtd"),
                    F.coalesce(F.col("bookings_mtd"), F.lit(0)).cast("long").alias("bookings_mtd"),
                    F.coalesce(F.col("revenue_next_30"), zero_money).alias("revenue_next_30"),
                    F.coalesce(F.col("bookings_next_30"), F.lit(0)).cast("long")
                    .alias("bookings_next_30"))
