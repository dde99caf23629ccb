"""The nightly pricing job for all active properties at once.

Baselines and forward occupancy feed the tier rules; the recommendations are
written partitioned by bucket (so the dashboard's raise / drop / hold lists
read one partition each) and the bucket summary is written beside them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from staykit.operators import pricing as PR
from staykit.plans.store import SnapshotStore


def nightly_pricing(store: SnapshotStore, res: DataFrame, hotels: DataFrame, as_of,
                    horizon: int = 60, days: int = 90, legacy: bool = False) -> DataFrame:
    snap = store.new_snapshot(str(as_of))
    recs = PR.price_recommendations(
        PR.forward_occupancy(res, hotels, as_of, horizon, legacy=legacy),
        PR.baseline_rates(res, as_of, days))
    store.write(recs, "price_recommendations", snap, partition_by="bucket")
    written = store.spark.read.parquet(store.path("price_recommendations", snap))
    store.write(PR.pricing_buckets(written), "pricing_buckets", snap)
    store.publish({"price_recommendations": snap, "pricing_buckets": snap}, key=f"pricing:{as_of}")
    return written.select(*recs.columns)
