"""The monthly owner-report job, for every reported property in one plan.

The stays of the report window (the report month and the year before it) are
spread once: the window's monthly KPIs and channel mix are written first, and
targets, P&L, channel ranks and the comparison pack derive from those written
tables; the cards, statement, commentary payload, commentary paragraphs and
outbox derive from the written pack (so the big joins run once).  The
report audit is merged and published as a new snapshot.  Nothing is rendered
or sent.  A property missing any of its pieces is left out of the result,
and the others still ship.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staykit.operators import kpis as K
from staykit.operators import nights as N
from staykit.operators import packs as PK
from staykit.operators import pnl as P
from staykit.operators import reports as R
from staykit.plans.store import SnapshotStore


def pack_window(month: Column) -> tuple[Column, Column]:
    """Months a pack for ``month`` reads: the year before it through the month itself."""
    return F.add_months(month, -(PK.TREND_MONTHS - 1)), month


def window_aggregates(res: DataFrame, rooms: DataFrame, as_of,
                      window: tuple[Column, Column] | None = None) -> tuple[DataFrame, DataFrame]:
    """(monthly KPIs, monthly channel mix) of the months in ``window`` (all when None)."""
    first, last = window if window is not None else (None, None)
    segments = N.stay_month_segments(res, first_month=first, last_month=last)
    return (K.monthly_kpis(segments, N.available_room_nights(rooms, as_of)),
            K.monthly_source_mix(segments))


def pnl_and_ranks(kpis: DataFrame, mix: DataFrame, hotels: DataFrame, expenses: DataFrame,
                  targets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(owner P&L of every target period, ranked channel rows of the targets)."""
    periods = PK.target_periods(targets).select("property_id",
                                                F.col("period_month").alias("month"))
    pnl = P.owner_pnl(periods, kpis, P.estimated_ota_fees(mix), P.turnover_costs(kpis, hotels),
                      P.expenses_by_category(expenses), hotels)
    return pnl, K.source_mix(mix, targets)


def build_pack(res: DataFrame, rooms: DataFrame, hotels: DataFrame, expenses: DataFrame,
               targets: DataFrame, as_of,
               window: tuple[Column, Column] | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(pack, owner P&L of the target months, ranked channel rows of the targets).

    ``window`` (first, last month) must hold every target month and the year
    before each; only stays in it are spread.
    """
    kpis, mix = window_aggregates(res, rooms, as_of, window)
    pnl, mix_rows = pnl_and_ranks(kpis, mix, hotels, expenses, targets)
    first, last = window if window is not None else (None, None)
    pack = PK.comparison_pack(targets, kpis, pnl, K.alos(res, first, last), mix_rows)
    return pack, pnl, mix_rows


def monthly_report_run(store: SnapshotStore, hotels: DataFrame, rooms: DataFrame,
                       res: DataFrame, expenses: DataFrame, drafts: DataFrame,
                       reports: DataFrame, as_of, month=None, test_mode: bool = False,
                       emailed_at: dt.datetime | None = None,
                       dashboard_url: str = "https://owners.example/dashboard",
                       test_recipient: str | None = None,
                       url_prefix: str = "https://files.example/monthly-reports/") -> DataFrame:
    spark = store.spark
    date = str(month or as_of)
    run = store.new_snapshot(date)

    def keep(df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as this run's snapshot and read it back (schema known, no footer scan)."""
        store.write(df, name, run)
        return spark.read.schema(df.schema).parquet(store.path(name, run))

    m = R.report_month(as_of, month)
    window = pack_window(m)
    # The window's two aggregates are written once; targets, P&L, ranks and
    # the pack are all derived from the written tables.
    kpis, mix = window_aggregates(res, rooms, as_of, window)
    kpis = keep(kpis, "pack_kpis")
    mix = keep(mix, "pack_source_mix")
    targets = keep(R.report_targets(hotels, kpis, as_of, month, test_mode), "report_targets")
    pnl, mix_rows = pnl_and_ranks(kpis, mix, hotels, expenses, targets)
    pnl = keep(pnl, "owner_pnl")
    mix_rows = keep(mix_rows, "source_mix")
    pack = keep(PK.comparison_pack(targets, kpis, pnl, K.alos(res, *window), mix_rows),
                   "comparison_pack")

    deltas = PK.kpi_deltas(pack)
    top = R.top_sources(targets, mix_rows)
    outputs = {
        "report_cards": R.report_cards(targets, pack, deltas),
        "statement_lines": R.statement_lines(targets, pnl),
        "commentary_payload": R.commentary_payload(targets, pack, top),
        "commentary": R.attach_commentary(targets, drafts),
    }
    written = {name: keep(df, name) for name, df in outputs.items()}
    # Only complete reports are sent and audited.
    complete = targets.join(pnl.filter(P.is_complete()), ["property_id", "month"], "left_semi")
    for name in ("report_cards", "statement_lines", "commentary_payload", "commentary"):
        complete = complete.join(written[name], "property_id", "left_semi")
    outbox = keep(R.report_outbox(complete, dashboard_url, test_recipient=test_recipient), "outbox")
    complete = targets.join(outbox, "property_id", "left_semi")

    sent_at = emailed_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    incoming = R.audit_rows(complete, written["commentary"], outbox, pack, sent_at,
                            url_prefix)
    store.write(R.merge_report_audit(reports, incoming), "monthly_reports", run)
    store.publish({n: run for n in ["pack_kpis", "pack_source_mix", "report_targets", "owner_pnl",
                                    "source_mix", "comparison_pack", *outputs, "outbox", "monthly_reports"]},
                  key=f"report:{date}")

    cards = written["report_cards"].groupBy("property_id").agg(F.count("*").cast("int").alias("cards"))
    lines = written["statement_lines"].groupBy("property_id").agg(
        F.count("*").cast("int").alias("lines"))
    paras = written["commentary"].groupBy("property_id").agg(
        F.count("*").cast("int").alias("paragraphs"), F.bool_or("fallback").alias("fallback"))
    net = pnl.join(targets.select("property_id", "month"), ["property_id", "month"], "left_semi") \
        .select("property_id", "net")
    return (targets.select("property_id", "month")
            .join(outbox.select("property_id", "recipient", "path"), "property_id")
            .join(net, "property_id").join(paras, "property_id")
            .join(cards, "property_id").join(lines, "property_id")
            .select("property_id", "month", "recipient", "path", "net", "paragraphs", "fallback",
                    "cards", "lines"))
