"""The bookings store and the KPI tables are kept in parts, and a sync writes only those that it changes."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from staykit.operators import merges
from staykit.plans.booking_changes import booking_changes
from staykit.plans.kpi_refresh import changed_months, refresh_kpis
from staykit.plans.reports_due import monthly_sales, reports_due
from staykit.plans.store import SnapshotStore
from staykit.plans.sync import SyncJob
from staykit.schemas import API_PAGES, STORE_COLUMNS

HOTEL, ROOM = "h", "r"


def day(text):
    return dt.date.fromisoformat(text)


def booking(spark, rows):
    """Stored bookings made up for the test: (number, check-in, nights, net amount)."""
    types = {name: kind.simpleString() for name, kind, _ in STORE_COLUMNS["reservations"]}
    made = []
    for number, check_in, nights, net in rows:
        values = dict.fromkeys(types)
        values |= {"id": f"i{number}", "external_id": str(number), "property_id": HOTEL, "source": "direct", "status": "confirmed",
                   "check_in": day(check_in), "check_out": day(check_in) + dt.timedelta(nights), "nights": nights,
                   "gross_amount": Decimal(net), "net_amount": Decimal(net), "ota_commission": Decimal(0)}
        made.append(tuple(values.values()))
    return spark.createDataFrame(made, ", ".join(f"{k} {v}" for k, v in types.items()))


def page(spark, batch, number, bookings):
    """A landed page made up for the test: (number, check-in, check-out, total)."""
    data = [{"reservationID": str(n), "startDate": a, "endDate": b, "grandTotal": total, "status": "confirmed", "sourceName": "direct"} for n, a, b, total in bookings]
    row = {"batch": batch, "endpoint": "getReservationsWithRateDetails", "property_external_id": "H", "page": number, "body": json.dumps({"success": True, "data": data})}
    return spark.createDataFrame([tuple(row[name] for name in API_PAGES.names)], API_PAGES)


@pytest.fixture
def job(spark, tmp_path):
    hotels = spark.createDataFrame([(HOTEL, "H", True)], "id string, external_id string, active boolean")
    rooms = spark.createDataFrame([(ROOM, HOTEL, "R", "Loft", 2, True)], "id string, property_id string, external_room_id string, name string, max_occupancy int, active boolean")
    stored = booking(spark, [(n, f"2025-0{1 + n % 4}-10", 2, 100) for n in range(40)])
    return SyncJob(spark, SnapshotStore(spark, str(tmp_path / "store")), hotels, rooms, stored, parts=8)


def rows(df):
    return sorted(map(repr, df.drop("synced_at", "payload").collect()))


def test_a_small_pull_writes_only_its_parts(spark, job):
    pages = page(spark, 202506010300, 1, [(n, "2025-03-10", "2025-03-12", 150) for n in range(0, 60, 2)])
    job.run(pages)
    first = job.version()
    job.run(pages.unionByName(page(spark, 202506020300, 1, [(7, "2025-03-10", "2025-03-13", 90), (900, "2025-05-30", "2025-06-02", 300)])))
    second = job.version()
    changed = {part for part in job.all_parts if first.get(part) != second.get(part)}
    own = spark.createDataFrame([("7",), ("900",)], "external_id string").select(job.part).distinct().collect()
    assert changed == {str(r[0]) for r in own} and len(changed) < 8

    found = {r.external_id: r for r in job.reservations().collect()}
    assert len(found) == 40 + 10 + 1  # stored ones, the new ones of the first pull and one of the second
    assert (found["7"].nights, found["7"].gross_amount, found["7"].id) == (3, 90, "i7")
    assert (found["2"].check_in, found["2"].gross_amount) == (day("2025-03-10"), 150)
    assert (found["1"].check_in, found["1"].gross_amount) == (day("2025-02-10"), 100)
    assert (found["900"].check_in, found["900"].property_id) == (day("2025-05-30"), HOTEL)


def test_parts_hold_the_same_as_a_whole_rewrite(spark, job):
    from staykit.operators import ingest
    from staykit.sources.api_pages import page_records

    pulled = page(spark, 202506010300, 1, [(n, "2025-03-10", "2025-03-12", 150) for n in range(30, 50)])
    classified = ingest.classify_reservations(ingest.backfill_records(page_records(pulled)))
    incoming = ingest.resolve_units(ingest.sync_window(ingest.normalize_reservations(classified), job.hotels, "2025-06-01"), job.seed_rooms)
    whole = merges.merge_reservations(job.seed_reservations, incoming, dt.datetime(2025, 6, 1, 3))
    assert rows(job.run(pulled)) == rows(whole)


def test_only_changed_months_are_rebuilt(spark, job, tmp_path):
    job.refresh("2025-06-15")
    before = job.store.parts("unit_nights")
    assert set(before) == {f"2025-0{m}-01" for m in range(1, 5)}
    # Booking 0 moves from January to a stay over the end of May; booking 1 comes again unchanged.
    job.run(page(spark, 202506010300, 1, [(0, "2025-05-31", "2025-06-02", 100), (1, "2025-02-10", "2025-02-12", 100)]))
    found = job.refresh("2025-06-15")
    after = job.store.parts("unit_nights")
    assert {month for month in after if after[month] != before.get(month)} == {"2025-01-01", "2025-05-01", "2025-06-01"}

    whole = SnapshotStore(spark, str(tmp_path / "whole"))
    wanted = refresh_kpis(job.reservations(), job.rooms(), "2025-06-15", whole)
    assert rows(found) == rows(wanted)
    assert [(r.month, r.room_nights_sold) for r in found.orderBy("month").collect()] == [(day(f"2025-0{m}-01"), n) for m, n in zip(range(1, 7), (18, 20, 20, 20, 1, 1), strict=True)]
    for table in ("unit_nights", "monthly_source_mix"):
        schema = spark.read.parquet(f"{whole.root}/{table}").drop("snapshot").schema
        assert rows(job.store.read_parts(table, job.store.parts(table), "month", schema)) == rows(whole.read_parts(table, whole.parts(table), "month", schema))


def test_a_month_without_nights_left_has_no_rows(spark, job):
    job.refresh("2025-06-15")
    job.run(page(spark, 202506010300, 1, [(n, "2025-02-10", "2025-02-12", 100) for n in range(0, 40, 4)]))
    assert "2025-01-01" not in {str(r.month) for r in job.refresh("2025-06-15").collect()}
    assert "2025-01-01" not in job.store.parts("monthly_source_mix")


def test_changed_months_see_every_night_column(spark):
    stored = booking(spark, [(1, "2025-01-30", 4, 100), (2, "2025-03-01", 1, 50), (3, "2025-07-01", 0, 50)])
    assert changed_months(stored, stored) == set()
    assert changed_months(stored, stored.replace("direct", "expedia", "source").where("id = 'i1'").unionByName(stored.where("id != 'i1'"))) == {day("2025-01-01"), day("2025-02-01")}
    assert changed_months(stored, stored.limit(0)) == {day("2025-01-01"), day("2025-02-01"), day("2025-03-01")}


def test_reports_due_after_late_changes(spark, job):
    # Ten stays of two nights for 100 in each month from January to April. One in January becomes dearer, and May gets its first.
    job.run(page(spark, 202506010300, 1, [(0, "2025-01-10", "2025-01-12", 150), (900, "2025-05-30", "2025-06-02", 300)]))
    sent = dt.datetime(2025, 2, 1)
    audit = spark.createDataFrame([(HOTEL, day("2025-01-01"), sent), (HOTEL, day("2025-01-01"), None), (HOTEL, day("2025-02-01"), sent), (HOTEL, day("2025-03-01"), None)], "property_id string, month date, emailed_at timestamp")
    sales = monthly_sales(job, {}, job.version())
    found = reports_due(sales, job.hotels, audit, "2025-06-15")
    assert rows(found.drop("property_id").selectExpr("string(month)", "reason", "int(revenue_before)", "int(revenue_after)", "nights_before", "nights_after")) == [
        "Row(month='2025-01-01', reason='restated', revenue_before=1000, revenue_after=1050, nights_before=20, nights_after=20)",
        "Row(month='2025-03-01', reason='unsent', revenue_before=1000, revenue_after=1000, nights_before=20, nights_after=20)",
        "Row(month='2025-04-01', reason='missing', revenue_before=1000, revenue_after=1000, nights_before=20, nights_after=20)",
        "Row(month='2025-05-01', reason='missing', revenue_before=0, revenue_after=200, nights_before=0, nights_after=2)",
    ]
    assert reports_due(sales, job.hotels, audit, "2025-06-15", from_month="2025-05-01").count() == 1
    unchanged = monthly_sales(job, job.version(), job.version())
    assert "restated" not in {r.reason for r in reports_due(unchanged, job.hotels, audit, "2025-06-15").collect()}


def test_changes_of_each_pull(spark, job):
    # Pull 1 lists all stored bookings but 1 and 2, one of them cancelled and one moved; pull 2 lists all but its own new one.
    stored = [(n, f"2025-0{1 + n % 4}-10", f"2025-0{1 + n % 4}-12", 100) for n in range(40)]
    first = [(3, "2025-04-10", "2025-04-13", 100), *(x for x in stored if x[0] not in (1, 2, 3)), (900, "2025-05-30", "2025-06-02", 300)]
    job.run(page(spark, 202506010300, 1, first).unionByName(page(spark, 202506020300, 1, stored)))
    found = booking_changes(job).selectExpr("batch % 202506000000 div 10000", "external_id", "change", "string(check_out_before)", "string(check_out_after)", "int(net_before)", "int(net_after)")
    assert sorted((tuple(r) for r in found.collect()), key=repr) == [
        (1, "1", "missing", "2025-02-12", "2025-02-12", 100, 100),
        (1, "2", "missing", "2025-03-12", "2025-03-12", 100, 100),
        (1, "3", "changed", "2025-04-12", "2025-04-13", 100, 100),
        (1, "900", "new", None, "2025-06-02", None, 300),
        (2, "3", "changed", "2025-04-13", "2025-04-12", 100, 100),
        (2, "900", "missing", "2025-06-02", "2025-06-02", 300, 300),
    ]


def test_nothing_is_missing_where_a_page_failed(spark, job):
    broken = page(spark, 202506010300, 2, []).selectExpr("batch", "endpoint", "property_external_id", "page", "'{\"success\": false}' body")
    job.run(page(spark, 202506010300, 1, [(1, "2025-02-10", "2025-02-12", 100)]).unionByName(broken))
    assert booking_changes(job).count() == 0
