"""Jobs that write can run again for the same date, and their tables can be read back."""

from __future__ import annotations

from pyspark.sql import functions as F

from staykit.plans import queries as Q
from staykit.plans.pricing_job import nightly_pricing
from staykit.plans.reporting import monthly_report_run
from staykit.plans.store import SnapshotStore
from staykit.sources.tables import Stores


def test_nightly_pricing_runs_again_for_the_same_date(spark, sf0001, tmp_path):
    s = Stores(spark, sf0001)
    store = SnapshotStore(spark, str(tmp_path / "store"))
    first, again = (sorted(map(repr, nightly_pricing(store, s.reservations, s.hotels, "2025-06-15").collect())) for _ in range(2))
    assert first == again
    assert sorted(map(repr, store.read("price_recommendations").select("night").distinct().collect()))


def test_unit_nights_are_written_by_month(spark, sf0001):
    nights = Q.unit_nights(spark, sf0001)
    path = nights.select(F.input_file_name()).first()[0]
    assert "/unit_nights/snapshot=" in path and "/month=" in path


def test_outbox_is_written(spark, sf0001):
    assert all("/outbox/snapshot=" in r[0] for r in Q.report_outbox(spark, sf0001).select(F.input_file_name()).collect())


def test_one_failing_report_leaves_the_others_and_the_audit_right(spark, sf0001, tmp_path):
    s = Stores(spark, sf0001)

    def run(reservations, name):
        store = SnapshotStore(spark, str(tmp_path / name))
        out = monthly_report_run(store, s.hotels, s.rooms, reservations, s.expenses, s.commentary_drafts, s.monthly_reports.limit(0), "2025-06-15")
        return [sorted(r[0] for r in df.select("property_id").collect()) for df in (out, store.read("outbox"), store.read("monthly_reports"))]

    sent, *others = run(s.reservations, "all")
    assert len(sent) > 1 and others == [sent, sent]
    # An amount made up for this test, too large for the report's money type.
    huge = F.when(F.col("property_id") == sent[0], F.lit("99999999999.99").cast("decimal(13,2)")).otherwise(F.col("net_amount"))
    assert run(s.reservations.withColumn("net_amount", huge), "one fails") == [sent[1:]] * 3
