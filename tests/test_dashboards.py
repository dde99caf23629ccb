"""The owner portal and the revenue dashboard on made-up stores."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from stores import day, rows, stay, stores

from staykit.operators import pricing, revenue
from staykit.plans.owner_portal import owner_portal
from staykit.plans.revenue_dashboard import revenue_dashboard
from staykit.plans.store import SnapshotStore

AS_OF = "2025-06-15"


@pytest.fixture(scope="module")
def lodging(spark):
    return stores(
        spark,
        hotels=[{"id": "h1", "name": "Loft", "mgmt_fee_pct": 10, "active": True, "total_units": 1}, {"id": "h2", "name": "Quay", "active": True}, {"id": "h3", "name": "Left", "active": False}],
        rooms=[{"id": "r1", "property_id": "h1", "active": True}],
        app_users=[{"id": "u1", "email": "a@x"}, {"id": "u2", "email": "a@x"}, {"id": "u3", "email": "A@x"}, {"id": "u4"}, {"id": "u5", "email": ""}],
        owner_access=[{"user_id": "u1", "property_id": "h1"}, {"user_id": "u2", "property_id": "h1", "is_admin": True}, {"user_id": "u2", "property_id": "h3"}, {"user_id": "u3", "property_id": "h2"}, {"user_id": "u4", "property_id": "h2"}, {"user_id": "u5", "property_id": "h1"}],
        reservations=[
            stay(1, "h1", "2025-05-10", 2, 200, ota_commission=20),
            stay(2, "h1", "2025-07-30", 2, 100, status="cancelled"),
            stay(3, "h1", "2025-09-01", 1, 80),
            stay(4, "h2", "2025-05-01", 1, 50),
            stay(5, "h1", "2025-06-10", 2, 100, source="Booking.com"),
            stay(6, "h3", "2025-06-11", 1, 40),
            stay(7, None, "2025-06-12", 1, 60),
            stay(8, "h1", "2025-06-20", 3, 300),
        ],
        expenses=[{"id": "e1", "property_id": "h1", "month": "2025-05-01", "category": "cleaning", "amount": 30}],
        monthly_reports=[{"id": "m1", "property_id": "h1", "month": "2025-03-01"}, {"id": "m2", "property_id": "h1", "month": "2025-04-01"}, {"id": "m3", "property_id": "h3", "month": "2025-04-01"}],
    )


def test_owner_portal(spark, lodging, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "store"))
    loft = (day("2025-09-01"), D("80"), 4, D("130"), 2)
    quay = (day("2025-05-01"), D("50"), 1, None, 0)
    assert rows(owner_portal(store, lodging, AS_OF)) == [("", "h1", False, *loft), ("A@x", "h2", False, *quay), ("a@x", "h1", True, *loft)]
    # No login's folder holds a property that it may not see.
    allowed = {("", "h1"), ("A@x", "h2"), ("a@x", "h1")}
    for page in ("kpi_history", "bookings", "pnl", "reports"):
        assert {tuple(r) for r in store.read(page).fillna("", ["email"]).select("email", "property_id").collect()} <= allowed
    whole = {page: rows(store.read(page).where("email = 'a@x'")) for page in ("bookings", "pnl")}
    assert rows(owner_portal(store, lodging, AS_OF, email="a@x")) == [("a@x", "h1", True, *loft)]
    assert {page: rows(store.read(page)) for page in whole} == whole
    assert rows(owner_portal(store, lodging, AS_OF, property_id="h2")) == [("A@x", "h2", False, *quay)]


def test_revenue_dashboard(spark, lodging, tmp_path):
    found = {r.property_id: r for r in revenue_dashboard(SnapshotStore(spark, str(tmp_path / "store")), lodging.reservations, lodging.hotels, AS_OF).collect()}
    assert {p: tuple(r)[1:6] for p, r in found.items()} == {
        "h1": (100, 1, 200.0, 15.0, 380),
        "h2": (0, 0, 0.0, 0.0, 0),
        None: (200, 3, 400.0, 15.0, 380),
    }
    assert {p: r.baseline for p, r in found.items()} == {"h1": pytest.approx((100 + 80 + 50 + 100) / 4), "h2": 50.0, None: None}

    alerts = revenue.alert_feed(revenue.unsold_alerts(lodging.reservations, lodging.hotels, AS_OF), revenue.direct_share_alerts(lodging.reservations, lodging.hotels, AS_OF)).collect()
    nights = pricing.price_recommendations(pricing.forward_occupancy(lodging.reservations, lodging.hotels, AS_OF, 60), pricing.baseline_rates(lodging.reservations, AS_OF, 90)).collect()
    for p, r in found.items():
        own = [x for x in nights if p in (None, x.property_id)]
        assert r.alerts == sum(p in (None, x.property_id) for x in alerts)
        assert (r.raise_nights, r.drop_nights) == tuple(sum(x.bucket == b for x in own) for b in ("raise", "drop"))
    assert found["h1"].raise_nights == 3 and found[None].alerts == found["h1"].alerts + found["h2"].alerts > 0
