"""What each pull changed in the bookings store, and which bookings it no longer lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staykit.functions.exprs import is_true
from staykit.functions.json_fields import as_text, field
from staykit.plans.sync import SyncJob, pull_time
from staykit.sources.api_pages import RESERVATIONS_ENDPOINT, api_page_errors, page_records

WATCHED = {"status": "status", "check_in": "check_in", "check_out": "check_out", "net_amount": "net"}


def _row(change, before: str | None, after: str) -> list:
    """The output columns from the bookings under two aliases."""
    def old(c: str):
        return F.col(f"{before}.{c}") if before else F.lit(None)

    values = [v for c, name in WATCHED.items() for v in (old(c).alias(f"{name}_before"), F.col(f"{after}.{c}").alias(f"{name}_after"))]
    return [F.col(f"{after}.external_id"), F.col(f"{after}.property_id"), change.alias("change"), *values]


def changed_bookings(job: SyncJob, before: dict, after: dict) -> DataFrame:
    """Bookings that are new, or whose status, dates or net amount differ, between two versions of the store.

    Only parts that differ are read.
    """
    parts = [p for p in job.all_parts if before.get(p) != after.get(p)]
    old, new = job.read_version(before, parts).alias("old"), job.read_version(after, parts).alias("new")
    both = new.join(old, F.col("new.external_id") == F.col("old.external_id"), "left")
    differs = F.lit(False)
    for c in WATCHED:
        differs = differs | ~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))
    change = F.when(F.col("old.external_id").isNull(), F.lit("new")).when(differs, F.lit("changed"))
    return both.select(*_row(change, "old", "new")).filter(F.col("change").isNotNull())


def missing_bookings(job: SyncJob, before: dict, pages: DataFrame, batch: int) -> DataFrame:
    """Stored bookings that a pull should list but doesn't.

    A hotel is only judged if the pull has pages of its bookings and all of them can be read.
    """
    lists = pages.filter(F.col("endpoint") == RESERVATIONS_ENDPOINT)
    broken = api_page_errors(lists).select("property_external_id").distinct()
    whole = lists.select("property_external_id").distinct().join(broken, "property_external_id", "left_anti")
    hotels = (job.hotels.filter(is_true(F.col("active"))).select(F.col("id").alias("property_id"), F.col("external_id").alias("property_external_id"))
              .join(whole, "property_external_id", "left_semi").select("property_id"))
    day = F.lit(pull_time(batch).date())
    stored = job.read_version(before, job.all_parts).filter(F.col("check_in").between(F.date_sub(day, job.window_days), F.date_add(day, job.window_days)))
    listed = page_records(lists).select(as_text(field(F.col("rec"), "$.reservationID")).alias("external_id")).distinct()
    gone = stored.join(hotels, "property_id", "left_semi").join(listed, "external_id", "left_anti").alias("old")
    return gone.select(*_row(F.lit("missing"), "old", "old"))


def booking_changes(job: SyncJob) -> DataFrame:
    """One row per pull and booking with a change, for every pull that the job has applied.

    Each pull's changes are written before the next pull is looked at.
    """
    path = f"{job.store.root}/booking_changes/{job.store.new_snapshot('changes')}"
    schema = None
    for batch, key, after in job.pulls():
        before, now = job.version(after), job.version(key)
        pages = job.landed().filter(F.col("batch") == batch)
        rows = changed_bookings(job, before, now).unionByName(missing_bookings(job, before, pages, batch))
        rows = rows.select(F.lit(batch).cast("long").alias("batch"), "*")
        rows.write.mode("append").parquet(path)
        schema = rows.schema
    if schema is None:
        raise ValueError("no pull has landed")
    return job.spark.read.schema(schema).parquet(path)
