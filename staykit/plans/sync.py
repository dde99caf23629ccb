"""The daily sync: apply landed API pages to the stores, batch by batch.

For each pull (``batch`` = yyyymmddHHMM) in ascending order:

1. report failed pages; keep only pages of active hotels;
2. merge landed rooms into the units store (new snapshot);
3. backfill, normalise and quarantine reservation records; keep check-ins
   within the pull day ± 365 days; resolve room ids against the new units;
4. merge bookings into the reservations store and publish units and
   reservations together, reservations being written last;
5. append run events: ``running`` first, then ``success`` with the accepted
   count, or ``failed`` when a step or a page of rooms or bookings failed.
   Applying a pull again updates its run.

Pages may arrive late and in any split.  All landed pages are kept, and each
published version is keyed by the pages of its pull and of all pulls before it.
When pages of a pull arrive later, the pull and those after it are applied again
from the version before it; pulls without news are skipped.  The KPI tables are
brought up to date with the final store.

The reservations store is kept in parts by a hash of the booking's external id.  A
pull reads and writes only the parts of its own bookings; parts that no pull has
touched yet are read from the seed table.
The loop on the driver is over pull ids only; every step is a Spark job.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from staykit.functions.exprs import is_true
from staykit.operators import ingest as I
from staykit.operators import merges as M
from staykit.operators import runs as RU
from staykit.plans.kpi_refresh import changed_months, refresh_kpis
from staykit.plans.store import Parts, SnapshotStore, literal_rows
from staykit.schemas import API_PAGES
from staykit.sources.api_pages import DETAIL_ENDPOINT, api_page_errors, page_records

RUN_EVENT_SCHEMA = ("run_id string, event_at timestamp, status string, records_upserted int, "
                    "error_message string")
WINDOW_DAYS = 365
LANDED = "landed_pages"
BEFORE_ALL = "before all pulls"
KPI_BOOKINGS = "kpi_bookings"


def pull_time(batch: int) -> dt.datetime:
    return dt.datetime.strptime(str(batch), "%Y%m%d%H%M")


class SyncJob:
    """Applies pulls to a snapshot store seeded from the current stores."""

    """``parts`` is the number of parts of the reservations store; it stays the same for the
    life of a store.  A part should take some gigabytes at most.
    """

    def __init__(self, spark: SparkSession, store: SnapshotStore, hotels: DataFrame,
                 rooms: DataFrame, reservations: DataFrame, window_days: int = WINDOW_DAYS,
                 parts: int = 16):
        self.spark = spark
        self.store = store
        self.hotels = hotels
        self.seed_rooms = rooms.select(*M.ROOM_COLUMNS)
        self.seed_reservations = reservations.select(*M.STORE_COLUMNS)
        self.window_days = window_days
        self.part = F.pmod(F.xxhash64("external_id"), F.lit(parts)).cast("int")
        self.all_parts = [str(k) for k in range(parts)]

    def rooms(self, after: str | None = None) -> DataFrame:
        """The units store after the pulls of a key; the published one if no key is given."""
        if after is None:
            current = self.store.read("rooms", schema=self.seed_rooms.schema)
            return self.seed_rooms if current is None else current
        if after == BEFORE_ALL:
            return self.seed_rooms
        path = self.store.path("rooms", self.store.snapshot_of("rooms", after))
        return self.spark.read.schema(self.seed_rooms.schema).parquet(path)

    def version(self, after: str | None = None) -> Parts:
        """Where the parts of the reservations store lie after the pulls of a key, or now."""
        return {} if after == BEFORE_ALL else self.store.parts("reservations", after) or {}

    def read_version(self, version: Parts, parts: list[str]) -> DataFrame:
        """The bookings of some parts of a version; what it has no files for comes from the seed."""
        seed = [int(p) for p in parts if p not in version]
        held = {p: version[p] for p in parts if p in version}
        schema = StructType([*self.seed_reservations.schema.fields, StructField("part", IntegerType())])
        rows = self.store.read_parts("reservations", held, "part", schema).drop("part")
        if not seed:
            return rows
        untouched = self.seed_reservations
        if len(seed) < len(self.all_parts):
            untouched = untouched.filter(self.part.isin(seed))
        return untouched.unionByName(rows) if held else untouched

    def reservations(self, after: str | None = None) -> DataFrame:
        """The reservations store after the pulls of a key; the published one if no key is given."""
        return self.read_version(self.version(after), self.all_parts)

    def _event(self, run_id: str, status: str, count: int, error: str | None) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self.store.append(literal_rows(self.spark, [(run_id, now, status, count, error)],
                                       RUN_EVENT_SCHEMA), "sync_log")

    def apply(self, pages: DataFrame, batch: int, key: str, after: str | None = None) -> bool:
        """Apply one pull's pages under ``key``; False when the key was applied before.

        They are merged into the version of the key ``after``, or into the published one.
        """
        if self.store.applied(key):
            return False
        run_id = str(batch)
        self._event(run_id, "running", 0, None)
        try:
            accepted, error = self._apply(pages, batch, key, after)
        except Exception as exc:
            self._event(run_id, "failed", 0, str(exc)[:500])
            raise
        self._event(run_id, "failed" if error else "success", accepted, error)
        return True

    def _apply(self, pages: DataFrame, batch: int, key: str, after: str | None) -> tuple[int, str | None]:
        pulled_at = pull_time(batch)
        snap = self.store.new_snapshot(key)
        problems = api_page_errors(pages)
        problems = self.spark.read.schema(problems.schema).parquet(self.store.write(problems, "page_errors", snap))
        active = self.hotels.filter(is_true(F.col("active"))).select(
            F.col("external_id").alias("property_external_id"))
        failed = (problems.filter(F.col("endpoint") != DETAIL_ENDPOINT)
                  .join(active, "property_external_id", "left_semi"))
        error = failed.agg(F.min(F.concat_ws(" ", "endpoint", "property_external_id", "page", "reason", "message"))).first()[0]
        records = page_records(pages).join(active, "property_external_id", "left_semi").persist()
        try:
            units = M.merge_units(self.rooms(after), I.normalize_rooms(records, self.hotels))
            self.store.write(units, "rooms", snap)
            units = self.spark.read.schema(units.schema).parquet(self.store.path("rooms", snap))

            classified = I.classify_reservations(I.backfill_records(records)).persist()
            self.store.write(I.rejected_reservations(classified), "quarantine", snap)
            windowed = I.sync_window(I.normalize_reservations(classified), self.hotels,
                                     pulled_at.date(), self.window_days)
            incoming = M.collapse_bookings(I.resolve_units(windowed, units)).checkpoint()
            classified.unpersist()
        finally:
            records.unpersist()
        before = self.version(after)
        accepted = {str(part): n for part, n in incoming.groupBy(self.part).agg(F.sum("_records")).collect()}
        merged = M.merge_collapsed(self.read_version(before, list(accepted)), incoming, pulled_at)
        written = self.store.write_parts(merged.withColumn("part", self.part), "reservations", snap, "part") if accepted else {}
        self.store.publish({"page_errors": snap, "quarantine": snap, "rooms": snap, "reservations": before | written}, key=key)
        return sum(accepted.values()), error and error[:500]

    def land(self, pages: DataFrame) -> None:
        """Keep the pages that have not landed before."""
        digest = F.xxhash64("endpoint", "property_external_id", "page", "body")
        known = self.landed().select("batch", "digest").distinct()
        new = pages.select(*API_PAGES.names, digest.alias("digest")).join(known, ["batch", "digest"], "left_anti")
        new.write.mode("append").partitionBy("batch").parquet(f"{self.store.root}/{LANDED}")

    def landed(self) -> DataFrame:
        return self.store.read_appended(LANDED, StructType([*API_PAGES.fields, StructField("digest", LongType())]))

    def pulls(self) -> list[tuple[int, str, str]]:
        """Every landed pull in order: its id, the key of its version and the key of the version before it."""
        found = (self.landed().select("batch", "digest").distinct().groupBy("batch")
                 .agg(F.count("*").alias("n"), F.sum(F.col("digest").cast("decimal(38,0)")).alias("s"))
                 .orderBy("batch").collect())
        after, pulls = BEFORE_ALL, []
        for p in found:
            seen = hashlib.sha256(f"{after} {p['n']} {p['s']}".encode()).hexdigest()[:16]
            pulls.append((p["batch"], f"{p['batch']}-{seen}", after))
            after = pulls[-1][1]
        return pulls

    def catch_up(self) -> list[int]:
        """Apply every pull with new pages, and the pulls after it, in order; return their ids."""
        landed, known = self.landed(), self.store.keys()
        return [batch for batch, key, after in self.pulls()
                if key not in known and self.apply(landed.filter(F.col("batch") == batch).drop("digest"), batch, key, after)]

    def run(self, pages: DataFrame) -> DataFrame:
        """Land the pages, apply every pull that has news, and return the store."""
        self.land(pages)
        self.catch_up()
        return self.reservations()

    def refresh(self, as_of) -> DataFrame:
        """Bring the KPI tables up to date with the bookings; months without changes keep their files.

        The tables are published with the version of the bookings that they were made from.  Only parts
        of the store that were written since then are compared.
        """
        before, now = self.store.parts(KPI_BOOKINGS), self.version()
        changed = None
        if before is not None:
            written = [p for p in self.all_parts if before.get(p) != now.get(p)]
            changed = changed_months(self.read_version(before, written), self.read_version(now, written)) if written else set()
        return refresh_kpis(self.reservations(), self.rooms(), as_of, self.store, changed, {KPI_BOOKINGS: now})

    def run_log(self, seed_events: DataFrame) -> DataFrame:
        events = self.store.read_appended("sync_log", RUN_EVENT_SCHEMA)
        return seed_events.select(*events.columns).unionByName(events)

    def history(self, seed_events: DataFrame) -> DataFrame:
        """One row per run, earlier ones and those of this store."""
        return RU.sync_run_log(self.run_log(seed_events))


SYNC_COLUMNS = ["external_id", "property_id", "unit_id", "source", "status", "check_in",
                "check_out", "nights", "guest_name", "gross_amount", "net_amount",
                "ota_commission", "cleaning_fee_charged", "currency", "booked_at", "modified_at"]
