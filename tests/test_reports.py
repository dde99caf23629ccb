"""Report packs, deltas and card text.

A pack built from the report's month window must equal one built from the
whole history; deltas are recomputed from the pack in plain Python; the
text helpers are checked on hand-picked values.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from staykit.functions.exprs import as_date, change_text, money_text, pct_text
from staykit.operators import packs as PK
from staykit.operators import reports as R
from staykit.plans.reporting import build_pack, pack_window
from staykit.sources.tables import Stores

AS_OF = dt.date(2025, 6, 15)
MONTH = dt.date(2025, 5, 1)


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_windowed_pack_equals_whole_history(spark, data_root, scale):
    s = Stores(spark, f"{data_root}/{scale}")
    hotels = s.hotels
    targets = hotels.filter(F.col("active") == F.lit(True)).select(
        F.col("id").alias("property_id"), F.lit(MONTH).alias("month"))
    args = (s.reservations, s.rooms, hotels, s.expenses, targets, AS_OF)
    full = build_pack(*args)
    cut = build_pack(*args, window=pack_window(as_date(MONTH)))
    for a, b in zip(full, cut):
        assert _sorted(a) == _sorted(b)
    assert full[0].count() > 0


def _pct(now, then):
    if now is None or then is None or then == 0:
        return None
    return (now - then) / then * 100


def test_kpi_deltas_match_the_pack(spark, sf001):
    s = Stores(spark, sf001)
    targets = s.hotels.filter(F.col("active") == F.lit(True)).select(
        F.col("id").alias("property_id"), F.lit(MONTH).alias("month"))
    pack = build_pack(s.reservations, s.rooms, s.hotels, s.expenses, targets, AS_OF,
                      window=pack_window(as_date(MONTH)))[0]
    values = {}
    for r in pack.collect():
        for metric, col, _ in PK.DELTA_METRICS:
            v = r[col]
            values[(r["property_id"], metric, r["period"])] = None if v is None else float(v)
    marked = {m for m, _, flag in PK.DELTA_METRICS if flag}
    got = {(r["property_id"], r["metric"]): r for r in PK.kpi_deltas(pack).collect()}
    assert len(got) == len({(p, m) for p, m, _ in values})
    for (pid, metric), r in got.items():
        now = values[(pid, metric, "current")]
        prev = values[(pid, metric, "previous")]
        ly = values[(pid, metric, "last_year")]
        assert (r["now"], r["prev"], r["last_year"]) == (now, prev, ly)
        for field, then in (("mom_pct", prev), ("yoy_pct", ly)):
            want = _pct(now, then)
            assert (r[field] is None) == (want is None)
            if want is not None:
                assert abs(r[field] - want) <= 1e-9 * max(1.0, abs(want))
        for field, then in (("mom_dir", prev), ("yoy_dir", ly)):
            if metric not in marked:
                assert r[field] is None
            else:
                up = now is not None and then is not None and now != 0 and then != 0 and now >= then
                assert r[field] == ("pos" if up else "neg")


def test_card_text(spark):
    rows = [(Decimal("-1234.505"), "GBP", 0.4567, 175.0),
            (Decimal("1000000"), "USD", 1.5, -2.25),
            (Decimal("0.004"), "EUR", -0.5, 0.0),
            (Decimal("12.5"), "CHF", None, None),
            (None, None, 1.0, 0.05)]
    df = spark.createDataFrame(rows, "v decimal(20,3), cur string, occ double, chg double")
    out = df.select(money_text(F.col("v"), F.col("cur")).alias("money"),
                    pct_text(F.col("occ")).alias("occ"),
                    change_text(F.col("chg")).alias("chg")).collect()
    assert [tuple(r) for r in out] == [
        ("£-1,234.51", "45.7%", "+175.0%"),
        ("$1,000,000.00", "1.5%", "-2.3%"),
        ("€0.00", "-50.0%", "+0.0%"),
        ("12.50", "—", "—"),
        ("—", "100.0%", "+0.1%"),
    ]


def test_report_month_is_the_month_before_the_run(spark):
    got = spark.range(1).select(R.report_month(AS_OF).alias("m"),
                                R.report_month(AS_OF, "2024-02-17").alias("o")).first()
    assert got["m"] == MONTH and got["o"] == dt.date(2024, 2, 1)
