"""Ready-to-run queries over a folder of store tables.

Each function takes ``(spark, location)``, reads the stores it needs from
``location`` and returns the query's DataFrame with the default parameters of
the dashboards and jobs (``AS_OF`` as the run date, the report month before
it).  They are thin: all the work is in ``staykit.operators``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staykit.functions.exprs import as_date, is_true, month_start
from staykit.operators import kpis as K
from staykit.operators import nights as N
from staykit.sources.tables import Stores

# Run date of the default queries and the report month that follows from it.
AS_OF = dt.date(2025, 6, 15)
REPORT_MONTH = dt.date(2025, 5, 1)


def _stores(spark: SparkSession, location: str) -> Stores:
    return Stores(spark, location)


# ------------------------------------------------------------------ KPI core

def segments_of(s: Stores, window: tuple | None = None) -> DataFrame:
    """Stay-month segments, all months or only those of ``window`` (first, last)."""
    first, last = window if window is not None else (None, None)
    return N.stay_month_segments(s.reservations, first_month=first, last_month=last)


def kpis_of(s: Stores, as_of=AS_OF, legacy: bool = False, window: tuple | None = None) -> DataFrame:
    return K.monthly_kpis(segments_of(s, window), N.available_room_nights(s.rooms, as_of, legacy))


def report_window() -> tuple:
    """The report month alone: what targets, P&L and channel ranks read."""
    m = as_date(REPORT_MONTH)
    return m, m


def overview_window() -> tuple:
    """The owner overview's months: the twelve before as_of's month and every later one."""
    return F.add_months(month_start(as_date(AS_OF)), -12), None


def pack_window() -> tuple:
    """The report month and the year before it: what comparison packs and trends read."""
    from staykit.plans.reporting import pack_window as window
    return window(as_date(REPORT_MONTH))


def default_targets(s: Stores, month=REPORT_MONTH) -> DataFrame:
    """Every active hotel for the report month."""
    return s.hotels.filter(is_true(F.col("active"))).select(
        F.col("id").alias("property_id"), F.lit(month).cast("date").alias("month"))


def _published(store, rows, table, partition_by=None):
    """Write rows as a table's new version, publish it and read it back."""
    snap = store.new_snapshot(table)
    path = store.write(rows, table, snap, partition_by=partition_by)
    store.publish({table: snap}, key=snap)
    return store.spark.read.schema(rows.schema).parquet(path)


def unit_nights(spark, location):
    """Nightly rows, written as a table partitioned by the month of the night."""
    nights = N.unit_nights(_stores(spark, location).reservations)
    store = _work_store(spark, "unit_nights")
    by_month = nights.withColumn("month", F.trunc("night", "month")).repartitionByRange("month", "property_id")
    return _published(store, by_month, "unit_nights", "month").select(*nights.columns)


def available_room_nights(spark, location):
    return N.available_room_nights(_stores(spark, location).rooms, AS_OF)


def available_room_nights_legacy(spark, location):
    return N.available_room_nights(_stores(spark, location).rooms, AS_OF, legacy=True)


def monthly_kpis(spark, location):
    return kpis_of(_stores(spark, location))


def monthly_kpis_legacy(spark, location):
    return kpis_of(_stores(spark, location), legacy=True)


def monthly_source_mix(spark, location):
    return K.monthly_source_mix(segments_of(_stores(spark, location)))


def month_kpis(spark, location):
    s = _stores(spark, location)
    return K.month_kpis(kpis_of(s, window=report_window()), default_targets(s))


def alos(spark, location):
    return K.alos(_stores(spark, location).reservations)


def source_mix(spark, location):
    s = _stores(spark, location)
    return K.source_mix(K.monthly_source_mix(segments_of(s, report_window())), default_targets(s))


def revenue_trend(spark, location):
    return K.revenue_trend(kpis_of(_stores(spark, location), window=pack_window()), REPORT_MONTH, 13)


# ------------------------------------------------------------------ P&L

def read_hotels_with_defaults(spark, location):
    from staykit.sources.tables import read_hotels_with_defaults
    return read_hotels_with_defaults(spark, location)


def active_properties(spark, location):
    from staykit.operators.owners import active_properties as op
    return op(_stores(spark, location).hotels)


def estimated_ota_fees(spark, location):
    from staykit.operators.pnl import estimated_ota_fees as op
    return op(K.monthly_source_mix(segments_of(_stores(spark, location))))


def turnover_costs(spark, location):
    from staykit.operators.pnl import turnover_costs as op
    s = _stores(spark, location)
    return op(kpis_of(s), s.hotels)


def expenses_by_category(spark, location):
    from staykit.operators.pnl import expenses_by_category as op
    return op(_stores(spark, location).expenses)


def pnl_of(s: Stores, targets: DataFrame, kpis: DataFrame | None = None,
           mix: DataFrame | None = None, window: tuple | None = None) -> DataFrame:
    """Owner P&L of the targets; ``window`` must hold every target month."""
    from staykit.operators import pnl as P
    window = report_window() if window is None else window
    kpis = kpis_of(s, window=window) if kpis is None else kpis
    mix = K.monthly_source_mix(segments_of(s, window)) if mix is None else mix
    return P.owner_pnl(targets, kpis, P.estimated_ota_fees(mix), P.turnover_costs(kpis, s.hotels),
                       P.expenses_by_category(s.expenses), s.hotels)


def owner_pnl(spark, location):
    s = _stores(spark, location)
    return pnl_of(s, default_targets(s))


def ledger_pnl(spark, location):
    from staykit.operators.pnl import ledger_pnl as op
    s = _stores(spark, location)
    return op(kpis_of(s, window=report_window()), s.expenses, s.hotels, REPORT_MONTH)


# ------------------------------------------------------------------ report pack

def pack_figures(s: Stores) -> tuple[DataFrame, DataFrame]:
    """Monthly KPIs and channel mix of the months that packs read.

    They have a row per property, month and channel, so they are kept from one scan of the bookings;
    everything else in a report is made from them.
    """
    facts = K.channel_month_facts(segments_of(s, pack_window())).checkpoint()
    return K.kpis_of_facts(facts, N.available_room_nights(s.rooms, AS_OF)).checkpoint(), K.source_mix_of_facts(facts)


def pack_of(s: Stores, targets: DataFrame, figures: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    from staykit.operators import packs as PK
    window = pack_window()
    kpis, mix = figures or pack_figures(s)
    periods = PK.target_periods(targets).select("property_id", F.col("period_month").alias("month"))
    pnl = pnl_of(s, periods, kpis, mix)
    return PK.comparison_pack(targets, kpis, pnl, K.alos(s.reservations, *window),
                              K.source_mix(mix, targets))


def comparison_pack(spark, location):
    s = _stores(spark, location)
    return pack_of(s, default_targets(s))


def kpi_deltas(spark, location):
    from staykit.operators.packs import kpi_deltas as op
    s = _stores(spark, location)
    return op(pack_of(s, default_targets(s)))


# ------------------------------------------------------------------ owner dashboard

def user_access(spark, location):
    from staykit.operators.owners import user_access as op
    s = _stores(spark, location)
    return op(s.app_users, s.owner_access, s.hotels)


def kpi_overview(spark, location):
    from staykit.operators.owners import kpi_overview as op
    return op(kpis_of(_stores(spark, location), window=overview_window()), AS_OF)


def owner_kpi_view(spark, location):
    from staykit.operators import owners as O
    s = _stores(spark, location)
    return O.owner_kpi_view(O.kpi_overview(kpis_of(s, window=overview_window()), AS_OF),
                            O.user_access(s.app_users, s.owner_access, s.hotels))


def list_reservations(spark, location):
    from staykit.operators.owners import list_reservations as op
    return op(_stores(spark, location).reservations, dt.date(2025, 3, 15), dt.date(2025, 8, 15))


def owner_portal(spark, location):
    """Publish the owner dashboard of every login."""
    from staykit.plans.owner_portal import owner_portal as job
    return job(_work_store(spark, "owner_portal"), _stores(spark, location), AS_OF)


def property_catalog(spark, location):
    from staykit.operators.owners import property_catalog as op
    return op(_stores(spark, location).hotels)


# ------------------------------------------------------------------ report datasets

def targets_of(s: Stores, kpis: DataFrame | None = None) -> DataFrame:
    from staykit.operators.reports import report_targets as op
    return op(s.hotels, kpis_of(s, window=report_window()) if kpis is None else kpis, AS_OF)


def report_targets(spark, location):
    return targets_of(_stores(spark, location))


def report_cards(spark, location):
    from staykit.operators.packs import kpi_deltas as deltas
    from staykit.operators.reports import report_cards as op
    s = _stores(spark, location)
    figures = pack_figures(s)
    t = targets_of(s, figures[0])
    pack = pack_of(s, t, figures).checkpoint()
    return op(t, pack, deltas(pack))


def statement_lines(spark, location):
    from staykit.operators.reports import statement_lines as op
    s = _stores(spark, location)
    t = targets_of(s)
    return op(t, pnl_of(s, t))


def top_sources(spark, location):
    from staykit.operators.reports import top_sources as op
    s = _stores(spark, location)
    t = targets_of(s)
    return op(t, K.source_mix(K.monthly_source_mix(segments_of(s, report_window())), t))


def commentary_payload(spark, location):
    from staykit.operators.reports import commentary_payload as op
    from staykit.operators.reports import top_sources as top
    s = _stores(spark, location)
    figures = pack_figures(s)
    t = targets_of(s, figures[0])
    return op(t, pack_of(s, t, figures), top(t, K.source_mix(figures[1], t)))


def attach_commentary(spark, location):
    from staykit.operators.reports import attach_commentary as op
    s = _stores(spark, location)
    return op(targets_of(s), s.commentary_drafts)


def report_outbox(spark, location):
    from staykit.operators.reports import report_outbox as op
    return _published(_work_store(spark, "report_outbox"), op(targets_of(_stores(spark, location))), "outbox")


def report_history(spark, location):
    from staykit.operators.reports import report_history as op
    return op(_stores(spark, location).monthly_reports)


# ------------------------------------------------------------------ revenue dashboard

def mtd_summary(spark, location):
    from staykit.operators.revenue import mtd_summary as op
    return op(_stores(spark, location).reservations, AS_OF)


def pace_forecast(spark, location):
    from staykit.operators.revenue import pace_forecast as op
    return op(_stores(spark, location).reservations, AS_OF)


def ota_leakage(spark, location):
    from staykit.operators.revenue import ota_leakage as op
    return op(_stores(spark, location).reservations, AS_OF)


def forward_revenue(spark, location):
    from staykit.operators.revenue import forward_revenue as op
    return op(_stores(spark, location).reservations, AS_OF)


def revenue_headline(spark, location):
    from staykit.operators.revenue import headline_figures as op
    return op(_stores(spark, location).reservations, AS_OF)


def unsold_alerts(spark, location):
    from staykit.operators.revenue import unsold_alerts as op
    s = _stores(spark, location)
    return op(s.reservations, s.hotels, AS_OF)


def direct_share_alerts(spark, location):
    from staykit.operators.revenue import direct_share_alerts as op
    s = _stores(spark, location)
    return op(s.reservations, s.hotels, AS_OF)


def alert_feed(spark, location):
    from staykit.operators import revenue as R
    s = _stores(spark, location)
    return R.alert_feed(R.unsold_alerts(s.reservations, s.hotels, AS_OF),
                        R.direct_share_alerts(s.reservations, s.hotels, AS_OF))


def property_cards(spark, location):
    from staykit.operators.revenue import property_cards as op
    s = _stores(spark, location)
    return op(s.reservations, s.hotels, AS_OF)


def revenue_dashboard(spark, location):
    """Publish the revenue dashboard for every choice of its property filter."""
    from staykit.plans.revenue_dashboard import revenue_dashboard as job
    s = _stores(spark, location)
    return job(_work_store(spark, "revenue_dashboard"), s.reservations, s.hotels, AS_OF)


# ------------------------------------------------------------------ pricing

def baseline_rates(spark, location):
    from staykit.operators.pricing import baseline_rates as op
    return op(_stores(spark, location).reservations, AS_OF, 90)


def forward_occupancy(spark, location):
    from staykit.operators.pricing import forward_occupancy as op
    s = _stores(spark, location)
    return op(s.reservations, s.hotels, AS_OF, 60)


def forward_occupancy_legacy(spark, location):
    from staykit.operators.pricing import forward_occupancy as op
    s = _stores(spark, location)
    return op(s.reservations, s.hotels, AS_OF, 60, legacy=True)


def recommendations_of(s: Stores, legacy: bool = False) -> DataFrame:
    from staykit.operators import pricing as PR
    return PR.price_recommendations(
        PR.forward_occupancy(s.reservations, s.hotels, AS_OF, 60, legacy=legacy),
        PR.baseline_rates(s.reservations, AS_OF, 90))


def price_recommendations(spark, location):
    return recommendations_of(_stores(spark, location))


def price_recommendations_legacy(spark, location):
    return recommendations_of(_stores(spark, location), legacy=True)


def pricing_buckets(spark, location):
    from staykit.operators.pricing import pricing_buckets as op
    return op(recommendations_of(_stores(spark, location)))


# ------------------------------------------------------------------ portfolio analyses

def channel_mix(spark, location):
    from staykit.operators.channels import channel_mix as op
    return op(_stores(spark, location).reservations, AS_OF, 90)


def channel_summary(spark, location):
    from staykit.operators import channels as C
    return C.channel_summary(C.channel_mix(_stores(spark, location).reservations, AS_OF, 90))


def repeat_ota_guests(spark, location):
    from staykit.operators.channels import repeat_ota_guests as op
    return op(_stores(spark, location).reservations, 50)


def revenue_matrix(spark, location):
    from staykit.operators.channels import revenue_matrix as op
    s = _stores(spark, location)
    end = month_start(as_date(AS_OF))
    return op(kpis_of(s, window=(F.add_months(end, -13), end)), s.hotels, AS_OF)


def day_of_week_profile(spark, location):
    from staykit.operators.channels import day_of_week_profile as op
    return op(_stores(spark, location).reservations, AS_OF)


def lead_time_distribution(spark, location):
    from staykit.operators.channels import lead_time_distribution as op
    return op(_stores(spark, location).reservations, AS_OF)


def source_quality(spark, location):
    from staykit.operators.channels import source_quality as op
    return op(_stores(spark, location).reservations, AS_OF)


def commission_gaps(spark, location):
    from staykit.operators.channels import commission_gaps as op
    return op(segments_of(_stores(spark, location)))


def double_bookings(spark, location):
    from staykit.operators.nights import double_bookings as op
    return op(N.unit_nights(_stores(spark, location).reservations))


def booking_pace(spark, location):
    from staykit.operators.pace import booking_pace as op
    return op(_stores(spark, location).reservations, AS_OF)


# ------------------------------------------------------------------ sync runs

def sync_run_log(spark, location):
    from staykit.operators.runs import sync_run_log as op
    return op(_stores(spark, location).sync_log)


def last_successful_sync(spark, location):
    from staykit.operators import runs as RU
    return RU.last_successful_sync(RU.sync_run_log(_stores(spark, location).sync_log))


def sync_status(spark, location):
    from staykit.operators import runs as RU
    s = _stores(spark, location)
    return RU.sync_status(RU.sync_run_log(s.sync_log), s.reservations, 10)


# ------------------------------------------------------------------ ingest

SYNCED_AT = dt.datetime(2025, 6, 15, 3, 0)


def _pages(spark, location):
    from staykit.sources.api_pages import read_api_pages
    return read_api_pages(spark, location)


def _records(spark, location):
    from staykit.sources.api_pages import page_records
    return page_records(_pages(spark, location))


def _classified(spark, location):
    from staykit.operators import ingest as I
    return I.classify_reservations(I.backfill_records(_records(spark, location)))


def _work_store(spark, job: str):
    import uuid

    from staykit.plans.store import SnapshotStore
    from staykit.session import shared_dir
    return SnapshotStore(spark, f"{shared_dir(spark)}/staykit/{job}/{uuid.uuid4().hex}")


def parse_api_pages(spark, location):
    from staykit.sources.api_pages import parse_api_pages as op
    return op(_pages(spark, location))


def api_fields(spark, location):
    from staykit.sources.api_pages import api_fields as op
    return op(_pages(spark, location))


def api_page_errors(spark, location):
    from staykit.sources.api_pages import api_page_errors as op
    return op(_pages(spark, location))


def backfill_totals(spark, location):
    from staykit.operators.ingest import backfill_totals as op
    return op(_records(spark, location))


def normalize_rooms(spark, location):
    from staykit.operators.ingest import normalize_rooms as op
    return op(_records(spark, location), _stores(spark, location).hotels)


def normalize_reservations(spark, location):
    from staykit.operators import ingest as I
    return I.normalize_reservations(_classified(spark, location)).select(*I.NORMALIZED_COLUMNS)


def rejected_reservations(spark, location):
    from staykit.operators.ingest import rejected_reservations as op
    return op(_classified(spark, location))


def _windowed(spark, location):
    from staykit.operators import ingest as I
    s = _stores(spark, location)
    return I.sync_window(I.normalize_reservations(_classified(spark, location)), s.hotels,
                         AS_OF, 365)


def sync_window(spark, location):
    return _windowed(spark, location).select(
        "batch", "page", "position", "property_external_id", "property_id", "external_id",
        "check_in", "modified_at")


def resolve_units(spark, location):
    from staykit.operators import ingest as I
    s = _stores(spark, location)
    n = I.normalize_reservations(_classified(spark, location))
    return I.resolve_units(n, s.rooms).select(
        "batch", "property_external_id", "page", "position", "external_id",
        "room_external_id", "unit_id")


def merge_units(spark, location):
    from staykit.operators import ingest as I
    from staykit.operators import merges as M
    s = _stores(spark, location)
    merged = M.merge_units(s.rooms, I.normalize_rooms(_records(spark, location), s.hotels))
    store = _work_store(spark, "merge_units")
    store.write(merged, "rooms", "merged")
    store.publish({"rooms": "merged"}, key="merge_units")
    return store.read("rooms").select("external_room_id", "property_id", "name",
                                      "max_occupancy", "active")


def merge_reservations(spark, location):
    from staykit.operators import ingest as I
    from staykit.operators import merges as M
    s = _stores(spark, location)
    incoming = I.resolve_units(_windowed(spark, location), s.rooms)
    merged = M.merge_reservations(s.reservations, incoming, SYNCED_AT)
    store = _work_store(spark, "merge_reservations")
    store.write(merged, "reservations", "merged")
    store.publish({"reservations": "merged"}, key="merge_reservations")
    cols = [c for c in M.STORE_COLUMNS if c not in ("id", "payload")]
    return store.read("reservations").select(*cols)


def append_expenses(spark, location):
    from staykit.operators import merges as M
    s = _stores(spark, location)
    store = _work_store(spark, "append_expenses")
    store.append(M.invalid_expense_entries(s.expense_entries), "invalid_expense_entries")
    store.write(M.append_expenses(s.expenses, s.expense_entries), "expenses", "appended")
    store.publish({"expenses": "appended"}, key="append_expenses")
    return store.read("expenses")


def _integrity_tables(s: Stores) -> dict:
    return {t: getattr(s, t) for t in ("hotels", "rooms", "reservations", "expenses",
                                       "monthly_reports", "owner_access")}


def constraint_violations(spark, location):
    from staykit.operators.integrity import constraint_violations as op
    return op(_integrity_tables(_stores(spark, location)))


def cascade_deletes(spark, location):
    """Purge offboarded properties (active exactly false) and retired units (active false)."""
    from staykit.operators.integrity import CASCADE_TABLES, deletion_report
    from staykit.operators.integrity import cascade_deletes as op
    s = _stores(spark, location)
    props = s.hotels.filter(F.col("active") == F.lit(False)).select("id")
    units = s.rooms.filter(F.col("active") == F.lit(False)).select("id")
    new, counts = op(_integrity_tables(s), props, units)
    store = _work_store(spark, "cascade_deletes")
    for t in CASCADE_TABLES:
        store.write(new[t], t, "purged")
    store.publish({t: "purged" for t in CASCADE_TABLES}, key="cascade_deletes")
    return deletion_report(spark, counts)


def reparse_bookings(spark, location):
    """Reread all bookings from their stored records, write the corrected store and rebuild its KPIs."""
    from staykit.operators.reparse import REREAD
    from staykit.operators.reparse import reparse_bookings as op
    from staykit.plans.kpi_refresh import refresh_kpis as refresh
    s, store = _stores(spark, location), _work_store(spark, "reparse_bookings")
    corrected = _published(store, op(s.reservations), "reservations")
    refresh(corrected, s.rooms, AS_OF, store)
    shown = [c for c in REREAD if c not in ("status", "check_in", "check_out")]
    return corrected.select("external_id", "outcome", "status", "check_in", "check_out", "nights", *shown)


def booking_changes(spark, location):
    """Sync the landed pages and list what each pull changed."""
    from staykit.plans.booking_changes import booking_changes as op
    job = _sync_job(spark, location, "booking_changes")
    job.run(_pages(spark, location))
    return op(job)


def refresh_kpis(spark, location):
    from staykit.plans.kpi_refresh import refresh_kpis as job
    s = _stores(spark, location)
    return job(s.reservations, s.rooms, AS_OF, _work_store(spark, "refresh_kpis"))


def _sync_job(spark, location, job_name):
    from staykit.plans.sync import SyncJob
    s = _stores(spark, location)
    return SyncJob(spark, _work_store(spark, job_name), s.hotels, s.rooms, s.reservations)


def daily_sync(spark, location):
    from staykit.plans.sync import SYNC_COLUMNS
    job = _sync_job(spark, location, "daily_sync")
    store = job.run(_pages(spark, location))
    job.refresh(AS_OF)
    return store.select(*SYNC_COLUMNS)


def sync_history(spark, location):
    """Sync the landed pages and show their runs in one history with the earlier ones."""
    job = _sync_job(spark, location, "sync_history")
    job.run(_pages(spark, location))
    return job.history(_stores(spark, location).sync_log).withColumnRenamed("run_id", "run")


def streaming_sync(spark, location):
    from staykit.plans.sync import SYNC_COLUMNS
    from staykit.streaming.sync_stream import run_stream
    job = _sync_job(spark, location, "streaming_sync")
    # A glob with a character class names the single landed file exactly.
    run_stream(spark, job, f"{location.rstrip('/')}/api_page[s].parquet",
               f"{job.store.root}/_stream_checkpoint", as_of=AS_OF)
    return job.reservations().select(*SYNC_COLUMNS)


def reports_due(spark, location):
    """Sync the landed pages, then list the owner reports that are missing, unsent or outdated."""
    from staykit.plans import reports_due as D
    s = _stores(spark, location)
    job = _sync_job(spark, location, "reports_due")
    job.run(_pages(spark, location))
    last = F.add_months(month_start(as_date(AS_OF)), -1)
    return D.reports_due(D.monthly_sales(job, {}, job.version(), last_month=last), s.hotels, s.monthly_reports, AS_OF)


# ------------------------------------------------------------------ report and pricing jobs

EMAILED_AT = dt.datetime(2025, 6, 15, 6, 0)


def monthly_report_run(spark, location):
    from staykit.plans.reporting import monthly_report_run as job
    s = _stores(spark, location)
    return job(_work_store(spark, "monthly_report_run"), s.hotels, s.rooms, s.reservations,
               s.expenses, s.commentary_drafts, s.monthly_reports, AS_OF, emailed_at=EMAILED_AT)


def merge_report_audit(spark, location):
    from staykit.operators import reports as R
    s = _stores(spark, location)
    figures = pack_figures(s)
    t = targets_of(s, figures[0])
    pack = pack_of(s, t, figures)
    incoming = R.audit_rows(t, R.attach_commentary(t, s.commentary_drafts), R.report_outbox(t),
                            pack, EMAILED_AT)
    store = _work_store(spark, "merge_report_audit")
    store.write(R.merge_report_audit(s.monthly_reports, incoming), "monthly_reports", "merged")
    store.publish({"monthly_reports": "merged"}, key="merge_report_audit")
    return store.read("monthly_reports").select(*R.AUDIT_COLUMNS)


def nightly_pricing(spark, location):
    from staykit.plans.pricing_job import nightly_pricing as job
    s = _stores(spark, location)
    return job(_work_store(spark, "nightly_pricing"), s.reservations, s.hotels, AS_OF)
