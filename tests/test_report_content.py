"""One owner report and the pull window, worked out by hand on made-up stores."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal as D

import pytest
from stores import day, rows, stay, stores

from staykit.operators.ingest import sync_window
from staykit.operators.owners import kpi_overview
from staykit.plans.reporting import monthly_report_run
from staykit.plans.store import SnapshotStore

SENT = dt.datetime(2025, 6, 15, 6)
MAY = day("2025-05-01")


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Two runs of the same report on one store; returns the stores and what the second one wrote."""
    s = stores(
        spark,
        hotels=[
            {"id": "h1", "name": "The Loft", "owner_name": " Ada B", "owner_email": "ada@x", "currency": "GBP", "mgmt_fee_pct": 20, "active": True, "total_units": 1, "cleaning_fee_per_turnover": 10, "linen_fee_per_turnover": 5},
            {"id": "h2", "name": "Quay 9", "location": "Leith", "owner_email": "q@x", "mgmt_fee_pct": 10, "active": True},
            {"id": "h3", "name": "Sold nothing", "owner_email": "n@x", "mgmt_fee_pct": 10, "active": True},
        ],
        rooms=[{"id": "r1", "property_id": "h1", "active": True}],
        reservations=[
            stay(1, "h1", "2025-05-10", 4, 400, source="booking.com", ota_commission=44),
            stay(2, "h1", "2025-05-20", 2, 250),
            stay(3, "h1", "2024-05-03", 5, 500),
            stay(4, "h1", "2025-05-21", 2, 999, status="cancelled"),
            stay(5, "h2", "2025-05-31", 2, 100),
        ],
        expenses=[{"id": "e1", "property_id": "h1", "month": "2025-05-01", "category": "maintenance", "amount": 7.5}],
        commentary_drafts=[
            {"draft_id": "d1", "property_id": "h1", "month": "2025-05-01", "body": "Old.", "written_at": "2025-06-01 08:00:00"},
            {"draft_id": "d2", "property_id": "h1", "month": "2025-05-01", "body": "\n One.\n\nTwo. \n", "written_at": "2025-06-02 08:00:00"},
            {"draft_id": "d3", "property_id": "h2", "month": "2025-05-01", "body": " \n", "written_at": "2025-06-02 08:00:00"},
        ],
        monthly_reports=[
            {"id": "m0", "property_id": "h1", "month": "2025-04-01", "pdf_url": "april.pdf"},
            {"id": "m1", "property_id": "h1", "month": "2025-05-01", "pdf_url": "draft.pdf"},
        ],
    )
    store = SnapshotStore(spark, str(tmp_path_factory.mktemp("reports") / "store"))
    first = monthly_report_run(store, s.hotels, s.rooms, s.reservations, s.expenses, s.commentary_drafts, s.monthly_reports, "2025-06-15", emailed_at=SENT)
    summary, audit = rows(first), rows(store.read("monthly_reports"))
    again = monthly_report_run(store, s.hotels, s.rooms, s.reservations, s.expenses, s.commentary_drafts, store.read("monthly_reports"), "2025-06-15", emailed_at=SENT)
    assert rows(again) == summary and rows(store.read("monthly_reports")) == audit
    return summary, store


def test_summary_of_the_run(run):
    assert run[0] == [
        ("h1", MAY, "ada@x", "h1/2025-05.pdf", D("422.50"), 2, False, 6, 7),
        ("h2", MAY, "q@x", "h2/2025-05.pdf", D("45.00"), 1, True, 6, 7),
    ]


def test_comparison_pack(run):
    pack = {r.period: r for r in run[1].read("comparison_pack").where("property_id = 'h1'").collect()}
    columns = ("period_month", "bookings", "room_nights_sold", "available_room_nights", "room_revenue", "alos", "gross", "ota_fees", "net")
    found = {period: tuple(r[c] for c in columns) for period, r in pack.items()}
    assert found == {
        "current": (MAY, 2, 6, 31, 650, 3, 650, 60, D("422.50")),
        "previous": (day("2025-04-01"), 0, 0, 0, 0, None, 0, 0, 0),
        "last_year": (day("2024-05-01"), 1, 5, 31, 500, 5, 500, 0, 385),
    }
    assert (pack["current"].adr, pack["current"].occupancy_rate, pack["current"].revpar) == pytest.approx((650 / 6, 6 / 31, 650 / 31))
    for r in pack.values():
        assert [tuple(x) for x in r.source_mix] == [("booking.com", 400, 4), ("direct", 250, 2)]
        assert [tuple(x) for x in r.trend] == [(day("2024-05-01"), 500, 100, D("16.1")), (MAY, 650, D("108.33"), D("19.4"))]


def test_report_cards(run):
    cards = run[1].read("report_cards").where("property_id = 'h1'").drop("property_id")
    assert rows(cards) == [
        (1, "Revenue", "£650.00", "—", "+30.0%", "neg", "pos"),
        (2, "Occupancy", "19.4%", "—", "+20.0%", "neg", "pos"),
        (3, "ADR", "£108.33", "—", "+8.3%", "neg", "pos"),
        (4, "RevPAR", "£20.97", "—", "+30.0%", None, None),
        (5, "Bookings", "2", "—", "+100.0%", None, None),
        (6, "Avg Length of Stay", "3.00", "—", "5.00", None, None),
    ]


def test_commentary_payload_and_text(run):
    payload = run[1].read("commentary_payload").where("property_id = 'h1'").first().payload
    assert payload.split("\n") == [
        "Property: The Loft, ",
        "Month: May 2025",
        "",
        "Metric | This | Prev month (Δ) | Last year (Δ)",
        "Revenue | £650 | £0 (n/a) | £500 (+30.0%)",
        "Occupancy | 19.4% | 0.0% | 16.1%",
        "ADR | £108 | £0 | £100",
        "RevPAR | £21 | £0 | £16",
        "Bookings | 2 | 0 | 1",
        "ALOS nights | 3.00 | n/a | 5.00",
        "",
        "Source mix (revenue):",
        "  booking.com: £400",
        "  direct: £250",
        "",
        "Write the 3 paragraphs now.",
    ]
    missing = "Performance commentary for Quay 9 was unavailable for May 2025. Please refer to the KPI and P&L tables above."
    assert rows(run[1].read("commentary")) == [("h1", 1, "One.", False), ("h1", 2, "Two.", False), ("h2", 1, missing, True)]


def test_outbox(run):
    found = {r.property_id: r for r in run[1].read("outbox").collect()}
    assert set(found) == {"h1", "h2"}
    sent = found["h1"]
    assert (sent.recipient, sent.subject, sent.file_name, sent.path) == ("ada@x", "The Loft — May 2025 Owner Report", "The_Loft_May_2025.pdf", "h1/2025-05.pdf")
    assert sent.body == (
        "Hi Ada,\n\nYour May 2025 performance report for The Loft is attached.\n\n"
        "You can also view live KPIs and past reports in your dashboard:\nhttps://owners.example/dashboard\n\n"
        "Any questions, just reply to this email.\n\n— Reports"
    )
    assert found["h2"].body.startswith("Hi there,\n")


def test_audit(run):
    found = {(r.property_id, str(r.month)): r for r in run[1].read("monthly_reports").collect()}
    assert set(found) == {("h1", "2025-04-01"), ("h1", "2025-05-01"), ("h2", "2025-05-01")}
    old, new = found["h1", "2025-04-01"], found["h1", "2025-05-01"]
    assert (old.id, old.pdf_url, old.kpis_snapshot, old.emailed_at) == ("m0", "april.pdf", None, None)
    assert (new.id, new.pdf_url, new.ai_commentary, new.emailed_at, new.emailed_to) == ("m1", "https://files.example/monthly-reports/h1/2025-05.pdf", "One.\n\nTwo.", SENT, "ada@x")
    kept = json.loads(new.kpis_snapshot)
    assert (kept["period"], kept["bookings"], kept["net"]) == ("current", 2, 422.5)
    assert json.loads(found["h2", "2025-05-01"].kpis_snapshot)["occupancy_rate"] is None


def test_sync_window_bounds(spark):
    hotels = stores(spark, hotels=[{"id": "h1", "external_id": "H1", "active": True}, {"id": "h2", "external_id": "H2", "active": False}, {"id": "h3", "external_id": "H3"}]).hotels
    seen = dt.datetime(2025, 6, 1)
    made = [
        ("first day", "H1", "2025-06-05", seen), ("last day", "H1", "2025-06-25", seen), ("early", "H1", "2025-06-04", seen), ("late", "H1", "2025-06-26", seen),
        ("inactive", "H2", "2025-06-15", seen), ("unknown state", "H3", "2025-06-15", seen), ("no hotel", "H9", "2025-06-15", seen),
        ("old", "H1", "2025-06-15", seen - dt.timedelta(seconds=1)), ("never modified", "H1", "2025-06-15", None),
    ]
    bookings = spark.createDataFrame([(name, hotel, day(start), at) for name, hotel, start, at in made], "external_id string, property_external_id string, check_in date, modified_at timestamp")
    assert rows(sync_window(bookings, hotels, "2025-06-15", 10), "external_id", "property_id") == [(n, "h1") for n in ("first day", "last day", "never modified", "old")]
    assert rows(sync_window(bookings, hotels, "2025-06-15", 10, seen), "external_id") == [("first day",), ("last day",)]


def test_latest_month_of_the_overview(spark):
    kpis = spark.createDataFrame([("a", "2024-05-01"), ("a", "2024-06-01"), ("a", "2027-01-01"), (None, "2025-01-01"), (None, "2025-02-01")], "property_id string, month string")
    kpis = kpis.selectExpr("property_id", "date(month) month", *(f"0 {c}" for c in ("room_revenue", "occupancy_rate", "adr", "revpar", "bookings")))
    found = kpi_overview(kpis, "2025-06-15").selectExpr("property_id", "string(month)", "latest")
    assert rows(found) == [("a", "2024-06-01", False), ("a", "2027-01-01", True), (None, "2025-01-01", False), (None, "2025-02-01", True)]
