"""The daily and the streaming sync agree, survive a restart and ignore replays."""

from __future__ import annotations

from pyspark.sql import functions as F

from staykit.operators.runs import sync_status
from staykit.plans.store import SnapshotStore
from staykit.plans.sync import SYNC_COLUMNS, SyncJob
from staykit.sources.api_pages import read_api_pages
from staykit.sources.tables import Stores
from staykit.streaming.sync_stream import run_stream

AS_OF = "2025-06-15"


def _job(spark, location, root):
    s = Stores(spark, location)
    return SyncJob(spark, SnapshotStore(spark, str(root)), s.hotels, s.rooms, s.reservations)


def _store_rows(df):
    cols = [c for c in SYNC_COLUMNS if c != "id"]
    return sorted((tuple(r[c] for c in cols) for r in df.select(*cols).collect()), key=repr)


def test_streaming_after_restart_equals_daily(spark, sf0001, tmp_path):
    pages = read_api_pages(spark, sf0001)
    batches = sorted(r["batch"] for r in pages.select("batch").distinct().collect())
    assert len(batches) >= 2

    daily = _job(spark, sf0001, tmp_path / "daily")
    expected = _store_rows(daily.run(pages))

    landing = tmp_path / "landing"
    stream = _job(spark, sf0001, tmp_path / "stream")
    checkpoint = str(tmp_path / "stream_checkpoint")
    # First run sees only the first pull; the second resumes from the saved
    # progress once the later pulls have landed.
    pages.filter(F.col("batch") == batches[0]).coalesce(1).write.parquet(str(landing / "p0"))
    run_stream(spark, stream, str(landing / "*"), checkpoint, as_of=AS_OF)
    first = _store_rows(stream.reservations())
    for i, b in enumerate(batches[1:], start=1):
        pages.filter(F.col("batch") == b).coalesce(1).write.parquet(str(landing / f"p{i}"))
    run_stream(spark, stream, str(landing / "*"), checkpoint, as_of=AS_OF)
    assert _store_rows(stream.reservations()) == expected
    assert first != expected

    events = stream.store.read_appended("sync_log", "run_id string, status string")
    statuses = sorted((r["status"], ) for r in events.collect())
    assert statuses.count(("running",)) == len(batches)
    assert statuses.count(("success",)) == len(batches)


def test_replayed_pull_changes_nothing(spark, sf0001, tmp_path):
    pages = read_api_pages(spark, sf0001)
    b = min(r["batch"] for r in pages.select("batch").distinct().collect())
    pull = pages.filter(F.col("batch") == b)
    job = _job(spark, sf0001, tmp_path / "store")
    assert job.apply(pull, b, str(b)) is True
    once = _store_rows(job.reservations())
    log_rows = job.store.log().count()
    assert job.apply(pull, b, str(b)) is False
    assert job.store.log().count() == log_rows
    # The same pull landed again under a new key merges to the same store.
    assert job.apply(pull, b, f"{b}-again") is True
    assert _store_rows(job.reservations()) == once


def test_daily_sync_keeps_every_stored_booking(spark, sf0001, tmp_path):
    s = Stores(spark, sf0001)
    job = _job(spark, sf0001, tmp_path / "store")
    out = job.run(read_api_pages(spark, sf0001))
    stored = {r["external_id"] for r in s.reservations.select("external_id").collect()}
    synced = [r["external_id"] for r in out.select("external_id").collect()]
    assert stored - {None} <= set(synced)
    non_null = [e for e in synced if e is not None]
    assert len(non_null) == len(set(non_null))
    bad = out.filter(F.col("nights") != F.datediff("check_out", "check_in")).count()
    assert bad == 0


def test_late_pages_give_the_same_store_as_the_whole_pull(spark, sf0001, tmp_path):
    pages = read_api_pages(spark, sf0001)
    whole = _job(spark, sf0001, tmp_path / "whole")
    expected = _store_rows(whole.run(pages))
    # Half of all pages, details and rooms among them, land after every pull has been applied in part.
    late = _job(spark, sf0001, tmp_path / "late")
    assert _store_rows(late.run(pages.filter("xxhash64(body) % 2 = 0"))) != expected
    assert _store_rows(late.run(pages)) == expected
    assert late.catch_up() == []


def test_runs_join_the_history(spark, sf0001, tmp_path):
    s = Stores(spark, sf0001)
    pages = read_api_pages(spark, sf0001).filter("endpoint != 'getRooms'")
    batches = sorted(r[0] for r in pages.select("batch").distinct().collect())
    hotel = s.hotels.filter("active").first()["external_id"]
    # A failed page made up for this test.
    broken = spark.createDataFrame([(batches[-1], "getRooms", hotel, 1, '{"success": false, "message": "made up"}')], "batch long, endpoint string, property_external_id string, page int, body string")
    job = _job(spark, sf0001, tmp_path / "store")
    job.run(pages.unionByName(broken.select([F.col(c).cast(pages.schema[c].dataType) for c in pages.columns])))
    history = job.history(s.sync_log)
    runs = {r["run_id"]: r for r in history.collect()}
    assert len(runs) == s.sync_log.select("run_id").distinct().count() + len(batches)
    new = runs[str(batches[-1])]
    assert new["status"] == "failed" and "made up" in new["error_message"] and new["started_at"] <= new["finished_at"]
    assert str(batches[-1]) in [r["run_id"] for r in sync_status(history, job.reservations(), 10).collect()]
