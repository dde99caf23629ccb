"""The revenue team's dashboard for every choice of its property filter, published in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staykit.functions.exprs import is_true
from staykit.operators import pricing as PR
from staykit.operators import revenue as R
from staykit.plans.store import SnapshotStore


def revenue_dashboard(store: SnapshotStore, res: DataFrame, hotels: DataFrame, as_of,
                      horizon: int = 60, days: int = 90) -> DataFrame:
    """Write headline figures, alerts, property cards, baselines and price advice; return a row per filter choice.

    A choice is each active property, or all together (``property_id`` NULL).
    """
    snap = store.new_snapshot(f"dashboard-{as_of}")
    baselines = PR.baseline_rates(res, as_of, days)
    advice = PR.price_recommendations(PR.forward_occupancy(res, hotels, as_of, horizon), baselines)
    alerts = R.alert_feed(R.unsold_alerts(res, hotels, as_of), R.direct_share_alerts(res, hotels, as_of))
    tables = {
        "headline": R.headline_by_choice(res, hotels, as_of),
        "alerts": alerts,
        "property_cards": R.property_cards(res, hotels, as_of),
        "baseline_rates": baselines,
        "price_recommendations": advice,
    }
    for name, rows in tables.items():
        path = store.write(rows, name, snap)
        tables[name] = store.spark.read.schema(rows.schema).parquet(path)
    store.publish(dict.fromkeys(tables, snap), key=snap)

    def nights(bucket: str):
        return F.count_if(F.col("bucket") == bucket).alias(f"{bucket}_nights")

    # What is known of each property apart from its headline figures, and the sums of all of them.
    counts = (tables["alerts"].groupBy("property_id").agg(F.count("*").alias("alerts"))
              .unionByName(tables["price_recommendations"].groupBy("property_id").agg(nights("raise"), nights("drop")), allowMissingColumns=True)
              .unionByName(tables["baseline_rates"].filter("dow is null").select("property_id", F.col("rate").alias("baseline")), allowMissingColumns=True))
    active = hotels.filter(is_true(F.col("active"))).select(F.col("id").alias("property_id"))
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("alerts", "raise_nights", "drop_nights")]
    counts = (counts.join(active, "property_id", "left_semi").rollup("property_id")
              .agg(*sums, F.max("baseline").alias("baseline"), F.grouping("property_id").alias("all_together")))
    head, more = tables["headline"], counts.withColumnRenamed("property_id", "of")
    more = more.withColumn("baseline", F.when(F.col("all_together") == 0, F.col("baseline")))
    found = head.join(more, head["property_id"].eqNullSafe(more["of"]), "left")
    zero = [F.coalesce(c, F.lit(0)).alias(c) for c in ("alerts", "raise_nights", "drop_nights")]
    return found.select(*head.columns, *zero, "baseline")
