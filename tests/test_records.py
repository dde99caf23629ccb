"""Reports on landed records and bookings reread from them, on made-up records."""

from __future__ import annotations

import json

from stores import rows, stay, table

from staykit.operators.reparse import reparse_bookings
from staykit.schemas import API_PAGES
from staykit.sources.api_pages import api_fields


def test_fields_of_landed_records(spark):
    data = [
        {"total": 0, "checkIn": "2025-01-01", "tags": []},
        {"total": "0.00", "checkin": None, "tags": ["a"], "paid": False},
        {"total": 12.5, "checkIn": "", "room": {"id": 1}, "paid": True},
        "no record",
    ]
    bodies = [(1, {"success": True, "data": data}), (2, {"success": True, "data": data[:1]}), (3, {"success": False, "data": data}), (4, {"data": {"total": None}})]
    pages = spark.createDataFrame([(7, "e" if n < 4 else "detail", "H", n, json.dumps(body)) for n, body in bodies], API_PAGES)
    assert rows(api_fields(pages).drop("batch")) == sorted([
        ("detail", "total", 1, 1, 0, ["null"]),
        ("e", "checkIn", 4, 3, 2, ["string"]),
        ("e", "checkin", 4, 1, 0, ["null"]),
        ("e", "paid", 4, 2, 1, ["boolean"]),
        ("e", "room", 4, 1, 1, ["object"]),
        ("e", "tags", 4, 3, 1, ["array"]),
        ("e", "total", 4, 4, 2, ["number", "string"]),
    ], key=repr)


def test_bookings_reread_from_their_records(spark):
    def record(number, **more):
        return json.dumps({"reservationID": str(number), "startDate": "2025-05-01", "endDate": "2025-05-03", "status": "Confirmed", "grandTotal": 100} | more)

    texts = {
        1: record(1),
        2: record(2, grandTotal="120.005", dateModified="2025-05-04 10:00:00"),
        3: record(3, endDate="2025-05-08", commissions={"total": 9}),
        4: record(5),
        5: None,
        6: "[1]",
        7: record(7, startDate="soon"),
        8: record(8, dateModified="2025-05-04 10:00:00"),
        9: "{",
    }
    stored = table(spark, "reservations", [stay(n, "h1", "2025-05-01", 2, 100, payload=text, guest_name="Kept", source="expedia") for n, text in texts.items()])
    found = reparse_bookings(stored).cache()
    assert rows(found.selectExpr("int(external_id)", "outcome", "nights", "double(gross_amount)", "double(ota_commission)", "modified_at is not null")) == [
        (1, "same", 2, 100.0, 0.0, False),
        (2, "corrected", 2, 120.01, 0.0, True),
        (3, "corrected", 7, 100.0, 9.0, False),
        *((n, "unreadable", 2, 100.0, 0.0, False) for n in (4, 5, 6, 7)),
        (8, "same", 2, 100.0, 0.0, True),
        (9, "unreadable", 2, 100.0, 0.0, False),
    ]
    assert {(r.guest_name, r.source, r.property_id) for r in found.collect()} == {("Kept", "expedia", "h1")}
    assert reparse_bookings(found.drop("outcome")).where("outcome = 'corrected'").count() == 0
