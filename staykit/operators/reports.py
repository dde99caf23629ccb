"""Monthly owner-report datasets: targets, cards, statement, payload, commentary, outbox.

Rendering (HTML, PDF, charts) and delivery are outside the engine; these
operators produce the table-shaped content those steps consume, for all
reported properties in one plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staykit.functions.exprs import (as_date, as_ts, change_text, is_true, month_label_long,
                                     month_start, money_text, pct_change, pct_text)
from staykit.operators.packs import PERIODS, pack_wide
from staykit.operators.pnl import fee_label

TARGET_COLUMNS = ["property_id", "month", "month_label", "name", "location", "owner_name",
                  "owner_email", "currency", "mgmt_fee_pct"]


def report_month(as_of, month=None) -> Column:
    """The override month, else the month before as_of's."""
    if month is not None:
        return month_start(as_date(month))
    return F.add_months(month_start(as_date(as_of)), -1)


def report_targets(hotels: DataFrame, kpis: DataFrame, as_of, month=None,
                   test_mode: bool = False) -> DataFrame:
    """Active hotels that sold something in the report month (all of them in test mode)."""
    m = report_month(as_of, month)
    h = hotels.filter(is_true(F.col("active"))).select(
        F.col("id").alias("property_id"), "name", "location", "owner_name", "owner_email",
        "currency", "mgmt_fee_pct")
    rev = kpis.filter(F.col("month") == m).select("property_id", "room_revenue")
    t = h.join(rev, "property_id", "left")
    if not test_mode:
        t = t.filter(F.coalesce(F.col("room_revenue"), F.lit(0)) != 0)
    return t.select(
        "property_id", m.alias("month"), month_label_long(m).alias("month_label"),
        "name", "location", "owner_name", "owner_email", "currency", "mgmt_fee_pct")


def _wide_pack(pack: DataFrame) -> DataFrame:
    return pack_wide(pack, ["room_revenue", "occupancy_rate", "adr", "revpar", "bookings", "alos"])


def _wide_deltas(deltas: DataFrame) -> DataFrame:
    aggs = []
    for metric in ("revenue", "occupancy", "adr", "revpar", "bookings"):
        for c in ("mom_pct", "yoy_pct", "mom_dir", "yoy_dir"):
            aggs.append(F.max(F.when(F.col("metric") == metric, F.col(c))).alias(f"{metric}__{c}"))
    return deltas.groupBy("property_id", "month").agg(*aggs)


def _alos_text(col: Column, null_text: str) -> Column:
    return F.when(col.isNull() | (col == 0), F.lit(null_text)).otherwise(
        F.format_number(col.cast("decimal(10,2)"), 2))


def report_cards(targets: DataFrame, pack: DataFrame, deltas: DataFrame) -> DataFrame:
    """Six formatted headline cards per target with changes and direction classes."""
    t = targets.select("property_id", "month", "currency")
    j = t.join(_wide_pack(pack), ["property_id", "month"]) \
        .join(_wide_deltas(deltas), ["property_id", "month"], "left")
    cur = F.col("currency")

    def card(order, title, value, metric):
        return F.struct(
            F.lit(order).cast("int").alias("card_order"), F.lit(title).alias("card"),
            value.alias("value"),
            change_text(F.col(f"{metric}__mom_pct")).alias("mom"),
            change_text(F.col(f"{metric}__yoy_pct")).alias("yoy"),
            F.col(f"{metric}__mom_dir").alias("mom_class"),
            F.col(f"{metric}__yoy_dir").alias("yoy_class"))

    cards = [
        card(1, "Revenue", money_text(F.col("room_revenue__current"), cur), "revenue"),
        card(2, "Occupancy", pct_text(F.col("occupancy_rate__current")), "occupancy"),
        card(3, "ADR", money_text(F.col("adr__current"), cur), "adr"),
        card(4, "RevPAR", money_text(F.col("revpar__current"), cur), "revpar"),
        card(5, "Bookings", F.coalesce(F.col("bookings__current").cast("string"), F.lit("—")),
             "bookings"),
        F.struct(F.lit(6).alias("card_order"), F.lit("Avg Length of Stay").alias("card"),
                 _alos_text(F.col("alos__current"), "—").alias("value"),
                 _alos_text(F.col("alos__previous"), "—").alias("mom"),
                 _alos_text(F.col("alos__last_year"), "—").alias("yoy"),
                 F.lit(None).cast("string").alias("mom_class"),
                 F.lit(None).cast("string").alias("yoy_class")),
    ]
    return j.select("property_id", F.inline(F.array(*cards)))


def statement_lines(targets: DataFrame, pnl: DataFrame) -> DataFrame:
    """Signed P&L lines 1-8 of the report; 'Other' only when it is not 0."""
    t = targets.select("property_id", "month", "mgmt_fee_pct")
    j = t.join(pnl, ["property_id", "month"])
    money = "decimal(12,2)"
    lines = [
        (1, F.lit("Gross Revenue"), F.col("gross")),
        (2, F.lit("OTA Fees"), -F.col("ota_fees")),
        (3, F.lit("Cleaning Wages"), -F.col("cleaning")),
        (4, F.lit("Linen (weighted avg)"), -F.col("linen")),
        (5, F.lit("Maintenance"), -F.col("maintenance")),
        (6, F.lit("Other"), -F.col("other")),
        (7, fee_label(F.col("mgmt_fee_pct")), -F.col("mgmt_fee")),
        (8, F.lit("Net Profit for Owner"), F.col("net")),
    ]
    arr = F.array(*[F.struct(F.lit(o).cast("int").alias("line_order"), lbl.alias("line"),
                             amt.cast(money).alias("amount")) for o, lbl, amt in lines])
    out = j.select("property_id", "other", F.inline(arr))
    keep = (F.col("line_order") != 6) | (F.coalesce(F.col("other"), F.lit(0)) != 0)
    return out.filter(keep).select("property_id", "line_order", "line", "amount")


def top_sources(targets: DataFrame, source_mix_rows: DataFrame, k: int = 5) -> DataFrame:
    """The k best channels of each target month (ranks come from ``source_mix``)."""
    t = targets.select("property_id", "month")
    return (source_mix_rows.filter(F.col("rank") <= k)
            .join(t, ["property_id", "month"], "left_semi")
            .select("property_id", "month", "rank", "source", "revenue", "nights"))


def commentary_payload(targets: DataFrame, pack: DataFrame, top: DataFrame) -> DataFrame:
    """The text block an outside writer turns into the report commentary."""
    t = targets.select("property_id", "month", "name", "location", "month_label", "currency")
    srcs = (top.groupBy("property_id", "month")
            .agg(F.sort_array(F.collect_list(F.struct("rank", "source", "revenue"))).alias("_top")))
    j = t.join(_wide_pack(pack), ["property_id", "month"]) \
        .join(srcs, ["property_id", "month"], "left")
    cur = F.col("currency")

    def money(c):
        return money_text(c, cur, decimals=0, null_text="n/a")

    def pct(c):
        return pct_text(c, null_text="n/a")

    def v(metric, p):
        return F.col(f"{metric}__{p}")

    def chg(metric, p):
        return change_text(pct_change(v(metric, "current"), v(metric, p)), null_text="n/a")

    def row(label, fmt, metric, with_change=False):
        parts = [F.lit(f"{label} | "), fmt(v(metric, "current")), F.lit(" | "),
                 fmt(v(metric, "previous"))]
        if with_change:
            parts += [F.lit(" ("), chg(metric, "previous"), F.lit(")")]
        parts += [F.lit(" | "), fmt(v(metric, "last_year"))]
        if with_change:
            parts += [F.lit(" ("), chg(metric, "last_year"), F.lit(")")]
        return F.concat(*parts)

    def bookings(c):
        return F.coalesce(c.cast("string"), F.lit("n/a"))

    def alos_fmt(c):
        return _alos_text(c, "n/a")

    head = F.array(
        F.concat(F.lit("Property: "), F.col("name"), F.lit(", "),
                 F.coalesce(F.col("location"), F.lit(""))),
        F.concat(F.lit("Month: "), F.col("month_label")),
        F.lit(""),
        F.lit("Metric | This | Prev month (Δ) | Last year (Δ)"),
        row("Revenue", money, "room_revenue", with_change=True),
        row("Occupancy", pct, "occupancy_rate"),
        row("ADR", money, "adr"),
        row("RevPAR", money, "revpar"),
        row("Bookings", bookings, "bookings"),
        row("ALOS nights", alos_fmt, "alos"),
        F.lit(""),
        F.lit("Source mix (revenue):"),
    )
    src_lines = F.transform(F.coalesce(F.col("_top"), F.array()),
                            lambda s: F.concat(F.lit("  "), s["source"], F.lit(": "),
                                               money(s["revenue"])))
    tail = F.array(F.lit(""), F.lit("Write the 3 paragraphs now."))
    payload = F.array_join(F.concat(head, src_lines, tail), "\n")
    return j.select("property_id", "month", payload.alias("payload"))


def latest_drafts(drafts: DataFrame) -> DataFrame:
    """The latest draft per property and month (ties: greatest draft_id)."""
    return (drafts.groupBy("property_id", "month")
            .agg(F.max_by(F.col("body"), F.struct("written_at", "draft_id")).alias("body")))


def attach_commentary(targets: DataFrame, drafts: DataFrame) -> DataFrame:
    """Stripped commentary split into paragraphs, or the fallback sentence."""
    t = targets.select("property_id", "month", "name", "month_label")
    j = t.join(latest_drafts(drafts), ["property_id", "month"], "left")
    body = F.regexp_replace(F.col("body"), r"^\s+|\s+$", "")
    fallback_text = F.concat(F.lit("Performance commentary for "), F.col("name"),
                             F.lit(" was unavailable for "), F.col("month_label"),
                             F.lit(". Please refer to the KPI and P&L tables above."))
    use_fallback = body.isNull() | (body == "")
    text = F.when(use_fallback, fallback_text).otherwise(body)
    out = j.select("property_id", use_fallback.alias("fallback"),
                   F.posexplode(F.split(text, "\n\n", -1)).alias("pos", "text"))
    return out.select("property_id", (F.col("pos") + 1).cast("int").alias("paragraph"),
                      "text", "fallback")


def report_outbox(targets: DataFrame, dashboard_url: str = "https://owners.example/dashboard",
                  sender_name: str = "Reports", test_recipient: str | None = None) -> DataFrame:
    """One outgoing message per report; nothing is sent."""
    name, label = F.col("name"), F.col("month_label")
    first = F.regexp_extract(F.coalesce(F.col("owner_name"), F.lit("")), r"^\s*(\S+)", 1)
    first = F.when(first == "", F.lit("there")).otherwise(first)
    recipient = F.lit(test_recipient) if test_recipient else F.col("owner_email")
    body = F.concat(
        F.lit("Hi "), first, F.lit(",\n\nYour "), label, F.lit(" performance report for "), name,
        F.lit(" is attached.\n\nYou can also view live KPIs and past reports in your dashboard:\n"),
        F.lit(dashboard_url),
        F.lit("\n\nAny questions, just reply to this email.\n\n— "), F.lit(sender_name))
    return targets.select(
        "property_id",
        recipient.alias("recipient"),
        F.concat(name, F.lit(" — "), label, F.lit(" Owner Report")).alias("subject"),
        body.alias("body"),
        F.concat(F.translate(name, " ", "_"), F.lit("_"), F.translate(label, " ", "_"),
                 F.lit(".pdf")).alias("file_name"),
        F.concat(F.col("property_id"), F.lit("/"), F.date_format(F.col("month"), "yyyy-MM"),
                 F.lit(".pdf")).alias("path"))


AUDIT_COLUMNS = ["property_id", "month", "pdf_url", "ai_commentary", "kpis_snapshot",
                 "emailed_at", "emailed_to"]


def audit_rows(targets: DataFrame, commentary: DataFrame, outbox: DataFrame, pack: DataFrame,
               emailed_at, url_prefix: str = "https://files.example/monthly-reports/") -> DataFrame:
    """This run's audit rows, one per target."""
    text = (commentary.groupBy("property_id")
            .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("paragraph", "text"))),
                                          lambda x: x["text"]), "\n\n").alias("ai_commentary")))
    current = pack.filter(F.col("period") == PERIODS[0][0])
    snap = current.select("property_id", "month",
                          F.to_json(F.struct(*[F.col(c) for c in current.columns]),
                                    {"ignoreNullFields": "false"}).alias("kpis_snapshot"))
    t = targets.select("property_id", "month")
    j = (t.join(outbox.select("property_id", "recipient", "path"), "property_id", "left")
         .join(text, "property_id", "left")
         .join(snap, ["property_id", "month"], "left"))
    return j.select("property_id", "month",
                    F.concat(F.lit(url_prefix), F.col("path")).alias("pdf_url"),
                    "ai_commentary", "kpis_snapshot",
                    as_ts(emailed_at).alias("emailed_at"),
                    F.col("recipient").alias("emailed_to"))


def audit_id(property_id: Column, month: Column) -> Column:
    """Stable id of a new audit row, derived from its natural key."""
    key = F.concat_ws("|", F.coalesce(property_id, F.lit("")), F.date_format(month, "yyyy-MM-dd"))
    return F.sha2(F.concat(F.lit("monthly_report|"), key), 256).substr(1, 32)


def merge_report_audit(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert on (property_id, month): a match keeps its id and takes the five new values."""
    cur = current.select("id", *AUDIT_COLUMNS).withColumn("_cur", F.lit(True))
    inc = incoming.select(*AUDIT_COLUMNS).withColumn("_inc", F.lit(True))
    keys = ["property_id", "month"]
    j = cur.alias("c").join(inc.alias("i"),
                            (F.col("c.property_id").eqNullSafe(F.col("i.property_id")))
                            & (F.col("c.month") == F.col("i.month")), "full_outer")
    hit = F.col("i._inc").isNotNull()
    out = [F.coalesce(F.col("c.id"), audit_id(F.col("i.property_id"), F.col("i.month"))).alias("id")]
    for k in keys:
        out.append(F.when(hit, F.col(f"i.{k}")).otherwise(F.col(f"c.{k}")).alias(k))
    for c in AUDIT_COLUMNS[2:]:
        out.append(F.when(hit, F.col(f"i.{c}")).otherwise(F.col(f"c.{c}")).alias(c))
    return j.select(*out)


def report_history(reports: DataFrame, k: int = 24) -> DataFrame:
    """The k latest reports per property (NULL property is its own group)."""
    w = Window.partitionBy("property_id").orderBy(F.col("month").desc(), F.col("id").desc())
    r = reports.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= k)
    return r.select("property_id", "month", "id", month_label_long(F.col("month")).alias("month_label"),
                    "pdf_url", F.col("pdf_url").isNotNull().alias("has_pdf"), "emailed_at")
