"""Upserts, expense appends, constraint checks and cascades on hand-built rows.

Each operator is compared with a plain-Python version of its rule written
row by row over the same small input (keys repeated, out of arrival order,
NULLs, case and space variants). All ids, names and amounts are made up.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from staykit.operators import integrity as G
from staykit.operators import merges as M
from staykit.schemas import struct_of

D = Decimal
T0 = dt.datetime(2025, 6, 15, 3, 0)


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


# ------------------------------------------------------------------ units

ROOM_IN = ("batch long, page int, position int, property_external_id string, property_id string, "
           "external_room_id string, name string, max_occupancy int")

CURRENT_ROOMS = [
    ("u1", "p1", "R1", "Old one", 2, True),
    ("u2", "p1", "R2", "Old two", 3, False),
    ("u3", "p2", " R1", "Spaced", 2, True),
    ("u4", "p2", None, "No external id", 1, True),
]
INCOMING_ROOMS = [
    (2, 1, 0, "E1", "p1", "R1", "Last name", None),
    (1, 1, 5, "E1", "p1", "R1", "First name", 5),
    (1, 2, 0, "E4", "p4", "R9", "New later", 3),
    (1, 1, 0, "E3", "p3", "R9", "New first", 2),
    (1, 1, 1, "E1", "p1", "r2", "Lower case", 4),
]


def _merge_units_by_hand(current, incoming):
    out = {}
    keyed = {}
    for r in current:
        if r[2] is None:
            out[("null", r[0])] = (r[2], r[1], r[3], r[4], r[5])
        else:
            keyed[r[2]] = r
    groups = {}
    for r in sorted(incoming, key=lambda x: (x[0], x[1], x[2], x[3])):
        groups.setdefault(r[5], []).append(r)
    for ext in set(keyed) | set(groups):
        cur, inc = keyed.get(ext), groups.get(ext)
        if inc is None:
            out[ext] = (ext, cur[1], cur[3], cur[4], cur[5])
        elif cur is None:
            out[ext] = (ext, inc[0][4], inc[-1][6], inc[-1][7], True)
        else:
            out[ext] = (ext, cur[1], inc[-1][6], inc[-1][7], cur[5])
    return sorted(out.values(), key=repr)


def test_merge_units_matches_row_by_row_rule(spark):
    cur = spark.createDataFrame(CURRENT_ROOMS, struct_of("rooms"))
    inc = spark.createDataFrame(INCOMING_ROOMS, ROOM_IN)
    got = M.merge_units(cur, inc)
    cols = ["external_room_id", "property_id", "name", "max_occupancy", "active"]
    assert _rows(got, cols) == _merge_units_by_hand(CURRENT_ROOMS, INCOMING_ROOMS)
    ids = {r["external_room_id"]: r["id"] for r in got.collect()}
    assert ids["R1"] == "u1" and ids[" R1"] == "u3"


def test_merge_units_is_idempotent_and_ids_are_stable(spark):
    cur = spark.createDataFrame(CURRENT_ROOMS, struct_of("rooms"))
    inc = spark.createDataFrame(INCOMING_ROOMS, ROOM_IN)
    once = M.merge_units(cur, inc)
    twice = M.merge_units(once, inc)
    cols = M.ROOM_COLUMNS
    assert _rows(once, cols) == _rows(twice, cols)
    again = M.merge_units(cur, inc)
    assert _rows(once, cols) == _rows(again, cols)


# ------------------------------------------------------------------ reservations

BOOKING_IN = ("batch long, page int, position int, property_external_id string, external_id string, "
              "property_id string, unit_id string, source string, status string, check_in date, "
              "check_out date, guest_name string, gross_amount decimal(12,2), "
              "net_amount decimal(12,2), ota_commission decimal(12,2), "
              "cleaning_fee_charged decimal(12,2), currency string, booked_at timestamp, "
              "modified_at timestamp, payload string")


def _d(day):
    return dt.date(2025, 6, day)


def _stored(rid, ext, prop, unit, status, ci, co, net):
    return (rid, ext, prop, unit, "direct", status, ci, co, (co - ci).days, "Stored Guest",
            net, net, D("0.00"), D("10.00"), "GBP", dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1),
            "{}", dt.datetime(2025, 5, 1))


CURRENT_BOOKINGS = [
    _stored("b1", "X1", "p1", "u1", "confirmed", _d(1), _d(3), D("100.00")),
    _stored("b2", "X2", "p1", "u2", "confirmed", _d(4), _d(6), D("50.00")),
    _stored("b3", None, "p1", None, "cancelled", _d(7), _d(8), None),
]


def _inc(batch, page, pos, ext, prop, unit, status, ci, co, net, guest, modified):
    return (batch, page, pos, "E1", ext, prop, unit, "booking.com", status, ci, co, guest, net, net,
            None, D("5.00"), "EUR", dt.datetime(2025, 3, 1), modified, f'{{"id": "{ext}"}}')


INCOMING_BOOKINGS = [
    # X1 twice, out of arrival order; the later record carries NULL amounts.
    _inc(2, 1, 0, "X1", "pX", "uX", "checked_out", _d(2), _d(5), None, "Late Guest", None),
    _inc(1, 1, 3, "X1", "pY", "uY", "confirmed", _d(1), _d(4), D("90.00"), "Early Guest",
         dt.datetime(2025, 6, 1)),
    # New booking seen twice: kept columns from the first, the rest from the last.
    _inc(1, 2, 0, "X9", "p9", "u9", "confirmed", _d(10), _d(12), D("80.00"), "First Seen",
         dt.datetime(2025, 6, 2)),
    _inc(1, 3, 0, "X9", "p8", "u8", "cancelled", _d(11), _d(14), D("70.00"), "Second Seen",
         dt.datetime(2025, 6, 3)),
    # Case counts: x2 is a different booking from X2.
    _inc(1, 1, 0, "x2", "p1", None, "confirmed", _d(4), _d(5), D("20.00"), "Lower", None),
]

STORE = M.STORE_COLUMNS
KEPT = M.KEPT
OVER = M.OVERWRITTEN
IN_COLS = [c.split(" ")[0] for c in BOOKING_IN.split(", ")]


def _merge_bookings_by_hand(current, incoming, synced_at):
    out = []
    keyed = {}
    for r in current:
        row = dict(zip(STORE, r))
        if row["external_id"] is None:
            out.append(row)
        else:
            keyed[row["external_id"]] = row
    groups = {}
    for r in sorted(incoming, key=lambda x: (x[0], x[1], x[2], x[3])):
        row = dict(zip(IN_COLS, r))
        groups.setdefault(row["external_id"], []).append(row)
    for ext in set(keyed) | set(groups):
        cur, inc = keyed.get(ext), groups.get(ext)
        if inc is None:
            out.append(cur)
            continue
        first, last = inc[0], inc[-1]
        row = dict(cur) if cur is not None else {"id": None, "external_id": ext}
        if cur is None:
            row.update({c: first[c] for c in KEPT})
        row.update({c: last[c] for c in OVER})
        row["synced_at"] = synced_at
        row["nights"] = (row["check_out"] - row["check_in"]).days
        out.append(row)
    cols = [c for c in STORE if c != "id"]
    return sorted((tuple(r[c] for c in cols) for r in out), key=repr)


def test_merge_reservations_matches_row_by_row_rule(spark):
    cur = spark.createDataFrame(CURRENT_BOOKINGS, struct_of("reservations"))
    inc = spark.createDataFrame(INCOMING_BOOKINGS, BOOKING_IN)
    got = M.merge_reservations(cur, inc, T0)
    cols = [c for c in STORE if c != "id"]
    assert _rows(got, cols) == _merge_bookings_by_hand(CURRENT_BOOKINGS, INCOMING_BOOKINGS, T0)
    ids = {r["external_id"]: r["id"] for r in got.collect()}
    assert ids["X1"] == "b1" and ids["X2"] == "b2"
    assert ids["X9"] is not None and ids["X9"] != ids["x2"]


def test_merge_reservations_same_with_a_shuffled_join(spark):
    cur = spark.createDataFrame(CURRENT_BOOKINGS, struct_of("reservations"))
    inc = spark.createDataFrame(INCOMING_BOOKINGS, BOOKING_IN)
    small = _rows(M.merge_reservations(cur, inc, T0), STORE)
    limits = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    for limit in limits:
        spark.conf.set(limit, "-1")
    try:
        assert _rows(M.merge_reservations(cur, inc, T0), STORE) == small
    finally:
        for limit in limits:
            spark.conf.unset(limit)


def test_merge_reservations_twice_changes_nothing(spark):
    cur = spark.createDataFrame(CURRENT_BOOKINGS, struct_of("reservations"))
    inc = spark.createDataFrame(INCOMING_BOOKINGS, BOOKING_IN)
    once = M.merge_reservations(cur, inc, T0)
    twice = M.merge_reservations(once, inc, T0)
    assert _rows(once, STORE) == _rows(twice, STORE)


# ------------------------------------------------------------------ expenses

ENTRIES = [
    ("e1", "p1", dt.date(2025, 5, 17), "cleaning", D("12.50"), "ok", "a", dt.datetime(2025, 5, 18)),
    ("e1", "p1", dt.date(2025, 5, 17), "cleaning", D("12.50"), "ok", "a", dt.datetime(2025, 5, 18)),
    ("e2", "p1", dt.date(2025, 5, 1), "Cleaning", D("3.00"), "case", "a", None),
    ("e3", "p1", None, "linen", D("3.00"), "no month", "a", None),
    ("e4", "p2", dt.date(2025, 4, 30), "other", D("-1.00"), "negative", "b", None),
    ("e5", "p2", dt.date(2025, 4, 30), "utilities", None, "no amount", "b", None),
    ("e6", "p2", dt.date(2025, 4, 30), "utilities", D("0.00"), "zero", "b", None),
    ("x1", "p3", dt.date(2025, 3, 9), "maintenance", D("7.00"), "already in", "c", None),
]
RECORDED = [("x1", "p3", dt.date(2025, 3, 1), "maintenance", D("7.00"), "already in", "c", None)]


def test_append_expenses_keeps_valid_entries_once(spark):
    cur = spark.createDataFrame(RECORDED, struct_of("expenses"))
    ent = spark.createDataFrame(ENTRIES, struct_of("expense_entries"))
    got = M.append_expenses(cur, ent)
    ids = sorted(r["id"] for r in got.collect())
    assert ids == ["e1", "e6", "x1"]
    months = {r["id"]: r["month"] for r in got.collect()}
    assert months["e1"] == dt.date(2025, 5, 1) and months["e6"] == dt.date(2025, 4, 1)
    again = M.append_expenses(got, ent)
    assert sorted(r["id"] for r in again.collect()) == ids
    bad = {r["entry_id"]: r["problem"] for r in M.invalid_expense_entries(ent).collect()}
    assert bad == {"e2": "category_not_allowed", "e3": "month_missing", "e4": "amount_negative",
                   "e5": "amount_missing"}


# ------------------------------------------------------------------ constraints and cascades

def _tables(spark):
    hotels = [("h1", "E1", "One", None, "O", "o@x", "GBP", D("20.00"), True, None, 2, None, None),
              ("h1", "E2", None, None, "O", None, "GBP", D("20.00"), False, None, 1, None, None),
              ("h3", "E2", "Three", None, "O", "t@x", "GBP", None, None, None, None, None, None)]
    rooms = [("r1", "h1", "R1", "A", 2, True), ("r2", "h9", "R1", None, 2, False),
             ("r3", "h3", None, "C", 2, True)]
    res = [_stored("b1", "X1", "h1", "r1", "confirmed", _d(1), _d(3), D("1.00")),
           _stored("b1", "X2", "h3", "r2", "confirmed", _d(1), _d(3), D("1.00")),
           _stored("b3", "X3", None, "r9", "confirmed", _d(1), _d(3), D("1.00"))]
    exp = [("x1", "h1", dt.date(2025, 5, 1), "Linen", D("1.00"), None, None, None),
           ("x2", "h7", None, "other", None, None, None, None)]
    reports = [("m1", "h1", dt.date(2025, 5, 1), None, None, None, None, None),
               ("m2", "h1", dt.date(2025, 5, 1), None, None, None, None, None),
               ("m3", None, None, None, None, None, None, None)]
    access = [("a1", "h1", False, None), ("a1", "h8", True, None)]
    data = {"hotels": hotels, "rooms": rooms, "reservations": res, "expenses": exp,
            "monthly_reports": reports, "owner_access": access}
    return data, {t: spark.createDataFrame(v, struct_of(t)) for t, v in data.items()}


def _violations_by_hand(data):
    cols = {t: [f.name for f in struct_of(t).fields] for t in data}
    rows = {t: [dict(zip(cols[t], r)) for r in v] for t, v in data.items()}
    first = G.FIRST_COLUMN
    out = []

    def text(v):
        return None if v is None else (v.isoformat() if isinstance(v, dt.date) else str(v))

    for t, c in G.UNIQUE:
        vals = [r[c] for r in rows[t] if r[c] is not None]
        out += [(f"{t}.{c}.unique", r[first[t]], text(r[c])) for r in rows[t]
                if r[c] is not None and vals.count(r[c]) > 1]
    for t, (a, b) in G.UNIQUE_PAIRS:
        pairs = [(r[a], r[b]) for r in rows[t] if r[a] is not None and r[b] is not None]
        out += [(f"{t}.{a}+{b}.unique", r[first[t]], f"{text(r[a])}|{text(r[b])}") for r in rows[t]
                if r[a] is not None and r[b] is not None and pairs.count((r[a], r[b])) > 1]
    for t, c in G.NOT_NULL:
        out += [(f"{t}.{c}.not_null", r[first[t]], None) for r in rows[t] if r[c] is None]
    for t, c, p, pc in G.FOREIGN_KEYS:
        keys = {r[pc] for r in rows[p] if r[pc] is not None}
        out += [(f"{t}.{c}.foreign_key", r[first[t]], text(r[c])) for r in rows[t]
                if r[c] is not None and r[c] not in keys]
    out += [("expenses.category.check", r["id"], r["category"]) for r in rows["expenses"]
            if r["category"] is not None and r["category"] not in
            ("cleaning", "linen", "maintenance", "utilities", "other")]
    return sorted(out, key=repr)


def test_constraint_violations_match_row_by_row_rules(spark):
    data, tables = _tables(spark)
    got = G.constraint_violations(tables)
    expected = _violations_by_hand(data)
    assert _rows(got, ["rule", "row_id", "value"]) == expected
    assert len(expected) > 15


def test_cascade_deletes_report_and_tables(spark):
    data, tables = _tables(spark)
    props = spark.createDataFrame([("h3",), ("nope",), (None,)], "id string")
    units = spark.createDataFrame([("r1",)], "id string")
    new, counts = G.cascade_deletes(tables, props, units)
    new = {t: df.checkpoint() for t, df in new.items()}
    report = G.deletion_report(spark, counts)
    rep = {r["table_name"]: (r["deleted"], r["nulled"]) for r in report.collect()}
    # h3 goes with its room r3 and booking b1/X2; r1 is deleted so X1 loses its unit.
    assert rep == {"hotels": (1, 0), "rooms": (2, 0), "reservations": (1, 1), "expenses": (0, 0),
                   "monthly_reports": (0, 0), "owner_access": (0, 0)}
    units_left = {r["unit_id"] for r in new["reservations"].collect()}
    assert units_left == {None, "r9"}
    again, counts = G.cascade_deletes(new, props, units)
    again = {t: df.checkpoint() for t, df in again.items()}
    rep2 = G.deletion_report(spark, counts)
    assert {r["table_name"]: (r["deleted"], r["nulled"]) for r in rep2.collect()} == {
        t: (0, 0) for t in G.CASCADE_TABLES}
    for t in G.CASCADE_TABLES:
        assert again[t].count() == new[t].count()
