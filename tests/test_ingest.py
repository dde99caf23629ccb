"""Landed-page parsing, backfill, normalisation and rejection on hand-built pages.

All payloads below are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from staykit.operators import ingest as I
from staykit.schemas import API_PAGES
from staykit.sources.api_pages import api_page_errors, page_records, parse_api_pages

BATCH = 202406010300
PROP = "900"


def _page(spark, rows):
    return spark.createDataFrame(rows, API_PAGES)


def _res_page(records, page=1, body_extra=None):
    body = {"success": True, "message": "", "data": records}
    body.update(body_extra or {})
    return (BATCH, "getReservationsWithRateDetails", PROP, page, json.dumps(body))


def _detail(rec):
    return (BATCH, "getReservation", PROP, 1, json.dumps({"success": True, "data": rec}))


def _base(rid, **kw):
    rec = {"reservationID": rid, "startDate": "2024-06-10", "endDate": "2024-06-12",
           "status": "confirmed"}
    rec.update(kw)
    return rec


@pytest.fixture(scope="module")
def normalized(spark):
    records = [
        _base("r1", grandTotal=0, total=120),
        _base("r2", grandTotal="0.00", total=120),
        _base("r3", totalRevenue=90),
        _base("r4"),
        _base("r5", grandTotal=None),
        {"reservationID": "r6", "startDate": "", "checkin": "2024-02-01", "endDate": "2024-02-03"},
        {"reservationID": "r7", "startDate": "2024-02-01"},
        _base("r8", assigned=[], total=10),
        _base("r9", commissions=[5], total=10),
        _base("r10", sourceName="Booking.com", status="Confirmed", total=10),
        _base("r11", commissions={"total": None}, total=10),
        _base("r12", commissions={"other": 1}, total=10),
        {"startDate": "2024-02-01", "endDate": "2024-02-03"},
        _base("r14", startDate="2024-02-30"),
        _base("r15", firstName="Ann", total=10),
        _base("r16", assigned=[{"roomID": "room-7"}], total=10),
        _base("r17", checkIn="2024-05-01", startDate=None),
    ]
    pages = _page(spark, [
        _res_page(records),
        _detail({"reservationID": "r4", "total": 80, "balanceDetailed": {"grandTotal": 95}}),
        _detail({"reservationID": "r5", "total": 80, "balanceDetailed": {"grandTotal": 95}}),
        (BATCH, "getReservationsWithRateDetails", PROP, 2,
         json.dumps({"success": False, "message": "rate limited", "data": []})),
        (BATCH, "getRooms", PROP, 1, "{not json"),
    ])
    classified = I.classify_reservations(I.backfill_records(page_records(pages)))
    rows = {r["external_id"]: r for r in I.normalize_reservations(classified).collect()}
    rejected = {(r["reservation_id"], r["reason"]) for r in
                I.rejected_reservations(classified).collect()}
    return pages, rows, rejected


def test_alias_chains_skip_falsy_values(normalized):
    _, rows, _ = normalized
    assert rows["r1"]["gross_amount"] == Decimal("120.00") and rows["r1"]["net_amount"] == Decimal("120.00")
    assert rows["r2"]["gross_amount"] == Decimal("0.00") and rows["r2"]["net_amount"] == Decimal("0.00")
    assert rows["r3"]["gross_amount"] == Decimal("90.00") and rows["r3"]["net_amount"] == Decimal("0.00")
    assert rows["r6"]["check_in"] == dt.date(2024, 2, 1)
    assert rows["r17"]["check_in"] == dt.date(2024, 5, 1)


def test_backfill_from_detail(normalized):
    _, rows, _ = normalized
    assert rows["r4"]["gross_amount"] == Decimal("95.00") and rows["r4"]["net_amount"] == Decimal("95.00")
    # grandTotal key present (null): only total is backfilled
    assert rows["r5"]["gross_amount"] == Decimal("80.00") and rows["r5"]["net_amount"] == Decimal("80.00")


def test_commissions_source_status_guest(normalized):
    _, rows, _ = normalized
    assert rows["r9"]["ota_commission"] == Decimal("0.00")
    assert rows["r11"]["ota_commission"] is None
    assert rows["r12"]["ota_commission"] == Decimal("0.00")
    assert rows["r10"]["source"] == "booking.com" and rows["r10"]["status"] == "confirmed"
    assert rows["r1"]["source"] == "direct"
    assert rows["r15"]["guest_name"] == "Ann "
    assert rows["r1"]["guest_name"] == " "
    assert rows["r1"]["nights"] == 2


def test_rejections_are_complementary(normalized):
    _, rows, rejected = normalized
    assert ("r7", "missing_dates") in rejected
    assert (None, "missing_id") in rejected
    assert ("r14", "bad_date") in rejected
    assert not ({r for r, _ in rejected} & set(rows))
    assert len(rows) + len(rejected) == 17


def test_page_errors_and_parse(spark, normalized):
    pages, _, _ = normalized
    errors = {(r["page"], r["endpoint"], r["reason"], r["message"])
              for r in api_page_errors(pages).collect()}
    assert errors == {(2, "getReservationsWithRateDetails", "failed", "rate limited"),
                      (1, "getRooms", "unparseable", None)}
    parsed = parse_api_pages(pages).collect()
    assert len(parsed) == 19  # 17 records + 2 detail objects; failed pages add nothing
    detail = [r for r in parsed if r["endpoint"] == "getReservation"]
    assert all(r["position"] == 0 for r in detail)
    assert json.loads(detail[0]["record"])["balanceDetailed"] == {"grandTotal": 95}


def test_resolve_units_with_and_without_room(spark, normalized):
    pages, _, _ = normalized
    classified = I.classify_reservations(I.backfill_records(page_records(pages)))
    rooms = spark.createDataFrame([("u7", "room-7"), ("u8", "room-8")],
                                  "id string, external_room_id string")
    out = {r["external_id"]: r["unit_id"] for r in
           I.resolve_units(I.normalize_reservations(classified), rooms).collect()}
    assert out["r16"] == "u7"
    assert out["r8"] is None


def test_normalize_rooms_alias_chains(spark):
    pages = _page(spark, [(BATCH, "getRooms", PROP, 1, json.dumps({"data": [
        {"roomID": "a", "maxOccupancy": 4},
        {"roomTypeID": "b", "roomTypeName": "Suite", "maxGuests": 0, "maxOccupancy": 3},
        {"roomID": "", "roomTypeID": 0, "roomName": "nobody"},
    ]}))])
    hotels = spark.createDataFrame([("h1", PROP)], "id string, external_id string")
    rows = {r["external_room_id"]: r for r in I.normalize_rooms(page_records(pages), hotels).collect()}
    assert set(rows) == {"a", "b"}
    assert rows["a"]["name"] == "Unit" and rows["a"]["max_occupancy"] == 4
    assert rows["b"]["name"] == "Suite" and rows["b"]["max_occupancy"] == 3
    assert rows["a"]["property_id"] == "h1" and rows["a"]["active"] is True
