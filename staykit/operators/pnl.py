"""Owner profit-and-loss: estimated channel fees, turnover costs, manual expenses.

Two statements exist.  The owner report (``owner_pnl``) estimates channel
fees from the channel mix and charges cleaning and linen per turnover; the
dashboard ledger (``ledger_pnl``) uses the recorded commissions and manual
expense lines only.  Both are left joins of per-property-month aggregates, so
nothing here touches more than one row per property and month per input.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staykit.functions import rules
from staykit.functions.exprs import as_date, channel_rate_decimal, month_start
from staykit.operators.kpis import distinct_targets

PNL_MONEY = "decimal(12,2)"


def estimated_ota_fees(mix: DataFrame) -> DataFrame:
    """Σ(channel revenue rounded to 2 dp × channel rate), rounded to 2 dp."""
    fee = F.round(F.coalesce(F.col("revenue"), F.lit(0)), 2) * channel_rate_decimal(F.col("source"))
    return (mix.groupBy("property_id", "month")
            .agg(F.round(F.sum(fee), 2).cast("decimal(18,2)").alias("estimated_ota_fees")))


def turnover_costs(kpis: DataFrame, hotels: DataFrame) -> DataFrame:
    """Bookings × per-turnover cleaning and linen rates; a NULL rate counts 0."""
    rates = hotels.select(F.col("id").alias("property_id"),
                          "cleaning_fee_per_turnover", "linen_fee_per_turnover")
    j = kpis.select("property_id", "month", "bookings").join(rates, "property_id", "left")

    def cost(rate: str) -> Column:
        return F.round(F.col("bookings") * F.coalesce(F.col(rate), F.lit(0)), 2).cast("decimal(18,2)")

    return j.select("property_id", "month", "bookings",
                    cost("cleaning_fee_per_turnover").alias("cleaning_cost"),
                    cost("linen_fee_per_turnover").alias("linen_cost"))


def expenses_by_category(expenses: DataFrame, month_col: Column | None = None) -> DataFrame:
    """Manual expenses per property and month, one column per allowed category."""
    month = month_start(F.col("month")) if month_col is None else month_col
    aggs = [F.coalesce(F.sum(F.when(F.col("category") == c, F.col("amount"))), F.lit(0))
            .cast("decimal(12,2)").alias(c) for c in rules.EXPENSE_CATEGORIES]
    return expenses.groupBy("property_id", month.alias("month")).agg(*aggs)


def owner_pnl(targets: DataFrame, kpis: DataFrame, fees: DataFrame, turnover: DataFrame,
              manual: DataFrame, hotels: DataFrame) -> DataFrame:
    """Report P&L per requested property-month (see the module docstring)."""
    t = distinct_targets(targets)
    pct = hotels.select(F.col("id").alias("property_id"), "mgmt_fee_pct",
                        F.lit(True).alias("_known"))
    j = (t.join(kpis.select("property_id", "month", "room_revenue"), ["property_id", "month"], "left")
         .join(fees, ["property_id", "month"], "left")
         .join(turnover.select("property_id", "month", "cleaning_cost", "linen_cost"),
               ["property_id", "month"], "left")
         .join(manual, ["property_id", "month"], "left")
         .join(pct, "property_id", "left"))

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0))

    gross = F.round(z("room_revenue"), 2).try_cast(PNL_MONEY)
    cols = {
        "gross": gross,
        "ota_fees": z("estimated_ota_fees").try_cast(PNL_MONEY),
        "cleaning": (z("cleaning_cost") + z("cleaning")).try_cast(PNL_MONEY),
        "linen": (z("linen_cost") + z("linen")).try_cast(PNL_MONEY),
        "maintenance": z("maintenance").try_cast(PNL_MONEY),
        "other": (z("utilities") + z("other")).try_cast(PNL_MONEY),
    }
    out = j.select("property_id", "month", "mgmt_fee_pct", "_known",
                   *[v.alias(k) for k, v in cols.items()])
    fee = F.round(F.col("gross") * F.col("mgmt_fee_pct") / 100, 2)
    fee = F.when(F.col("_known").isNotNull(), fee).try_cast(PNL_MONEY)
    out = out.withColumn("mgmt_fee", fee)
    net = F.round(F.col("gross") - F.col("ota_fees") - F.col("cleaning") - F.col("linen")
                  - F.col("maintenance") - F.col("other") - F.col("mgmt_fee"), 2).try_cast(PNL_MONEY)
    return out.select("property_id", "month", "gross", "ota_fees", "cleaning", "linen",
                      "maintenance", "other", "mgmt_fee", net.alias("net"))


def is_complete() -> Column:
    """Whether every amount of a P&L row could be stored; without a fee percent, fee and net are NULL."""
    amounts = [F.col(c).isNotNull() for c in ("gross", "ota_fees", "cleaning", "linen", "maintenance", "other")]
    return reduce(and_, amounts) & (F.col("net").isNotNull() | F.col("mgmt_fee").isNull())


def fee_label(pct: Column) -> Column:
    """'Management Fee (20.00%)' with the percent as stored."""
    return F.concat(F.lit("Management Fee ("),
                    F.coalesce(pct.cast("decimal(5,2)").cast("string"), F.lit("")),
                    F.lit("%)"))


def ledger_pnl(kpis: DataFrame, expenses: DataFrame, hotels: DataFrame, month) -> DataFrame:
    """Dashboard P&L for one month: nine signed lines per hotel."""
    m = as_date(month)
    k = kpis.filter(F.col("month") == m).select("property_id", "room_revenue", "ota_fees")
    e = expenses_by_category(expenses.filter(F.col("month") == m), F.col("month")) \
        .drop("month")
    h = hotels.select(F.col("id").alias("property_id"), "mgmt_fee_pct")
    j = h.join(k, "property_id", "left").join(e, "property_id", "left")
    amt = "decimal(28,6)"

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast(amt)

    gross = z("room_revenue")
    mgmt = F.round(gross * F.col("mgmt_fee_pct") / 100, 2)
    net = F.round(gross - z("ota_fees") - z("cleaning") - z("linen") - z("maintenance")
                  - z("utilities") - z("other") - mgmt, 2)
    lines = [
        (1, F.lit("Gross Revenue"), gross),
        (2, F.lit("OTA Fees"), -z("ota_fees")),
        (3, F.lit("Cleaning"), -z("cleaning")),
        (4, F.lit("Linen"), -z("linen")),
        (5, F.lit("Maintenance"), -z("maintenance")),
        (6, F.lit("Utilities"), -z("utilities")),
        (7, F.lit("Other"), -z("other")),
        (8, fee_label(F.col("mgmt_fee_pct")), -mgmt),
        (9, F.lit("Net Profit for Owner"), net),
    ]
    arr = F.array(*[F.struct(F.lit(o).cast("int").alias("line_order"), label.alias("line"),
                             a.cast(amt).alias("amount")) for o, label, a in lines])
    return j.select("property_id", F.inline(arr))
