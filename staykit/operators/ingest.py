"""From landed API records to typed units and bookings.

Every step is a projection or an equi-join over all properties' records at
once; the per-record rules (alias chains, truthiness, date validation) are
VARIANT expressions evaluated inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staykit.functions.exprs import as_date, as_ts, is_true
from staykit.functions.joins import left_lookup
from staykit.functions.json_fields import (as_iso_date, as_money, as_number, as_text,
                                           as_timestamp, extract_fields, field, is_json_null,
                                           pick)
from staykit.sources.api_pages import DETAIL_ENDPOINT, RESERVATIONS_ENDPOINT, ROOMS_ENDPOINT

ORDER_KEYS = ["batch", "page", "position", "property_external_id"]

CHECK_IN_ALIASES = ("$.startDate", "$.checkIn", "$.checkin", "$.arrivalDate", "$.start_date")
CHECK_OUT_ALIASES = ("$.endDate", "$.checkOut", "$.checkout", "$.departureDate", "$.end_date")


def arrival_order() -> Column:
    """Arrival order of a record: (batch, page, position), then the property's pages."""
    return F.struct(*[F.col(c) for c in ORDER_KEYS])


# ------------------------------------------------------------------ backfill

def backfill_records(records: DataFrame) -> DataFrame:
    """Reservation records with totals backfilled from same-pull detail lookups.

    ``records`` are ``page_records`` rows of every endpoint.  Output: one row
    per reservation record with ``rec`` plus the effective ``total_v`` and
    ``grand_v`` VARIANTs that the normaliser reads instead of the record's own
    ``total`` / ``grandTotal``, and ``backfilled``.
    """
    res = records.filter(F.col("endpoint") == RESERVATIONS_ENDPOINT)
    rec = F.col("rec")
    totals = {"_gt": "$.grandTotal", "_t": "$.total", "_tr": "$.totalRevenue", "_rr": "$.roomRevenue"}
    res = extract_fields(res, "rec", totals)
    needs = ~(F.col("_gt__ok") | F.col("_t__ok") | F.col("_tr__ok") | F.col("_rr__ok"))
    res = res.select("batch", "property_external_id", "page", "position", "rec",
                     as_text(field(rec, "$.reservationID")).alias("reservation_id"),
                     needs.alias("_needs"))
    det = records.filter(F.col("endpoint") == DETAIL_ENDPOINT).select(
        "batch", "property_external_id",
        as_text(field(F.col("rec"), "$.reservationID")).alias("reservation_id"),
        field(F.col("rec"), "$.total").alias("d_total"),
        field(F.col("rec"), "$.balanceDetailed.grandTotal").alias("d_grand"))
    det = det.filter(F.col("reservation_id").isNotNull())
    # One detail per lookup key, so the join never multiplies records.
    det = det.groupBy("batch", "property_external_id", "reservation_id").agg(
        F.first("d_total").alias("d_total"), F.first("d_grand").alias("d_grand"),
        F.lit(True).alias("_found"))
    keys = ["batch", "property_external_id", "reservation_id"]
    j = res.join(det, keys, "left")
    hit = F.col("_needs") & F.col("_found").isNotNull()
    d_total_ok = F.col("d_total").isNotNull() & ~is_json_null(F.col("d_total"))
    d_grand_ok = F.col("d_grand").isNotNull() & ~is_json_null(F.col("d_grand"))
    grand_absent = field(rec, "$.grandTotal").isNull()
    use_total = hit & d_total_ok
    use_grand = hit & d_grand_ok & grand_absent
    return j.select(
        "batch", "property_external_id", "page", "position", "reservation_id", "rec",
        F.when(use_total, F.col("d_total")).otherwise(field(rec, "$.total")).alias("total_v"),
        F.when(use_grand, F.col("d_grand")).otherwise(field(rec, "$.grandTotal")).alias("grand_v"),
        (use_total | use_grand).alias("backfilled"))


def backfill_totals(records: DataFrame) -> DataFrame:
    b = backfill_records(records)
    return b.select("batch", "property_external_id", "page", "position", "reservation_id",
                    "backfilled", as_number(F.col("total_v")).alias("total"),
                    as_number(F.col("grand_v")).alias("grand_total"))


# ------------------------------------------------------------------ rooms

def normalize_rooms(records: DataFrame, hotels: DataFrame) -> DataFrame:
    """Typed units from getRooms records; records without a room id are dropped."""
    rooms = records.filter(F.col("endpoint") == ROOMS_ENDPOINT)
    rec = F.col("rec")
    h = hotels.select(F.col("external_id").alias("property_external_id"),
                      F.col("id").alias("property_id"))
    rooms = extract_fields(rooms, "rec", {
        "_rid": "$.roomID", "_rtid": "$.roomTypeID", "_rn": "$.roomName", "_rtn": "$.roomTypeName",
        "_mg": "$.maxGuests", "_mo": "$.maxOccupancy"})
    out = rooms.join(h, "property_external_id", "left").select(
        "batch", "page", "position", "property_external_id", "property_id",
        as_text(pick("_rid", "_rtid")).alias("external_room_id"),
        F.coalesce(as_text(pick("_rn", "_rtn")), F.lit("Unit")).alias("name"),
        F.try_variant_get(pick("_mg", "_mo"), "$", "int").alias("max_occupancy"),
        F.lit(True).alias("active"))
    return out.filter(F.col("external_room_id").isNotNull())


# ------------------------------------------------------------------ reservations

RESERVATION_PATHS = {
    "_rid": "$.reservationID",
    **{f"_ci{i}": p for i, p in enumerate(CHECK_IN_ALIASES)},
    **{f"_co{i}": p for i, p in enumerate(CHECK_OUT_ALIASES)},
    "_src_name": "$.sourceName", "_src": "$.source", "_status": "$.status",
    "_guest": "$.guestName", "_first": "$.firstName", "_last": "$.lastName",
    "_total_rev": "$.totalRevenue", "_room_rev": "$.roomRevenue", "_balance": "$.balance",
    "_comm": "$.commissions", "_comm_total": "$.commissions.total", "_clean": "$.cleaningFee",
    "_currency": "$.currency", "_created": "$.dateCreated", "_booked": "$.bookedAt",
    "_dmod": "$.dateModified", "_mod": "$.modifiedAt", "_room": "$.roomID",
    "_assigned_room": "$.assigned[0].roomID",
}


def _reservation_fields(b: DataFrame, carry: tuple[str, ...]) -> DataFrame:
    f = extract_fields(b, "rec", RESERVATION_PATHS, extra=("grand_v", "total_v"))
    # Resolve every alias chain once into its own column, then convert.
    chains = f.select(
        *carry, "batch", "page", "position", "property_external_id", "rec", "_rid", "_status", "_first",
        "_last", "_comm", "_comm_total", "_clean", "_currency",
        pick(*[f"_ci{i}" for i in range(len(CHECK_IN_ALIASES))]).alias("_ci"),
        pick(*[f"_co{i}" for i in range(len(CHECK_OUT_ALIASES))]).alias("_co"),
        pick("_src_name", "_src").alias("_source"),
        pick("_status").alias("_status_v"),
        pick("_guest").alias("_guest_v"),
        pick("grand_v", "_total_rev", "_room_rev", "total_v").alias("_gross"),
        pick("grand_v", "total_v", "_balance").alias("_net"),
        pick("_created", "_booked").alias("_booked_v"),
        pick("_dmod", "_mod").alias("_mod_v"),
        pick("_room", "_assigned_room").alias("_room_v"))
    rid = F.col("_rid")
    is_obj = F.startswith(F.to_json(F.col("_comm")), F.lit("{"))
    zero = F.lit(0).cast("decimal(12,2)")
    commission = (F.when(~F.coalesce(is_obj, F.lit(False)), zero)
                  .when(F.col("_comm_total").isNull(), zero)
                  .otherwise(as_money(F.col("_comm_total"))))
    first_name = F.coalesce(as_text(F.col("_first")), F.lit(""))
    last_name = F.coalesce(as_text(F.col("_last")), F.lit(""))
    guest = F.coalesce(as_text(F.col("_guest_v")), F.concat(first_name, F.lit(" "), last_name))
    rid_text = as_text(rid)
    return chains.select(
        *carry, "batch", "page", "position", "property_external_id",
        rid_text.alias("external_id"),
        (rid.isNull() | is_json_null(rid) | (F.coalesce(rid_text, F.lit("")) == "")).alias("_no_id"),
        (F.col("_ci").isNull() | F.col("_co").isNull()).alias("_no_dates"),
        as_iso_date(F.col("_ci")).alias("check_in"), as_iso_date(F.col("_co")).alias("check_out"),
        as_text(F.col("_status")).alias("_raw_status"),
        F.lower(F.coalesce(as_text(F.col("_source")), F.lit("direct"))).alias("source"),
        F.lower(F.coalesce(as_text(F.col("_status_v")), F.lit(""))).alias("status"),
        guest.alias("guest_name"),
        F.coalesce(as_money(F.col("_gross")), zero).alias("gross_amount"),
        F.coalesce(as_money(F.col("_net")), zero).alias("net_amount"),
        commission.alias("ota_commission"),
        F.when(F.col("_clean").isNull(), zero).otherwise(as_money(F.col("_clean")))
        .alias("cleaning_fee_charged"),
        as_text(F.col("_currency")).alias("currency"),
        as_timestamp(F.col("_booked_v")).alias("booked_at"),
        as_timestamp(F.col("_mod_v")).alias("modified_at"),
        as_text(F.col("_room_v")).alias("room_external_id"),
        F.to_json(F.col("rec")).alias("payload"),
    )


NORMALIZED_COLUMNS = ["batch", "page", "position", "property_external_id", "external_id", "source",
                      "status", "check_in", "check_out", "nights", "guest_name", "gross_amount",
                      "net_amount", "ota_commission", "cleaning_fee_charged", "currency",
                      "booked_at", "modified_at"]


def classify_reservations(backfilled: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Typed fields plus the rejection reason (NULL for storable records); ``carry`` names columns to keep."""
    f = _reservation_fields(backfilled, carry)
    reason = (F.when(F.col("_no_id"), F.lit("missing_id"))
              .when(F.col("_no_dates"), F.lit("missing_dates"))
              .when(F.col("check_in").isNull() | F.col("check_out").isNull(), F.lit("bad_date")))
    return f.withColumn("reason", reason) \
        .withColumn("nights", F.datediff(F.col("check_out"), F.col("check_in")).cast("int"))


def _storable() -> Column:
    """reason IS NULL, stated on the typed dates (a missing chain gives no date).

    Spark pushes this filter below the typed projection; this form repeats each
    date chain once there instead of once per use inside ``reason``.
    """
    return ~F.col("_no_id") & F.col("check_in").isNotNull() & F.col("check_out").isNotNull()


def normalize_reservations(classified: DataFrame) -> DataFrame:
    """Storable bookings (with room and payload kept for the merge)."""
    return classified.filter(_storable()).select(
        *NORMALIZED_COLUMNS, "room_external_id", "payload")


def rejected_reservations(classified: DataFrame) -> DataFrame:
    """Records that cannot be stored, with the first failing reason."""
    return classified.filter(~_storable()).select(
        "batch", "property_external_id", "page", "position",
        F.col("external_id").alias("reservation_id"),
        F.col("_raw_status").alias("status"), "reason")


def sync_window(normalized: DataFrame, hotels: DataFrame, as_of, days: int = 365,
                modified_from=None) -> DataFrame:
    """Bookings of active hotels with check-in within as_of ± days (optionally modified since)."""
    d = as_date(as_of)
    h = hotels.filter(is_true(F.col("active"))).select(
        F.col("external_id").alias("property_external_id"), F.col("id").alias("property_id"))
    n = normalized.filter(F.col("check_in").between(F.date_sub(d, days), F.date_add(d, days)))
    if modified_from is not None:
        n = n.filter(F.col("modified_at") >= as_ts(modified_from))
    return n.join(h, "property_external_id")


def resolve_units(bookings: DataFrame, rooms: DataFrame) -> DataFrame:
    """unit_id of each booking's external room id, across all properties; NULL if unknown.

    Bookings without a room id are spread over all tasks (see ``left_lookup``).
    """
    r = rooms.filter(F.col("external_room_id").isNotNull()) \
        .groupBy("external_room_id").agg(F.min("id").alias("unit_id"))
    return left_lookup(bookings, "room_external_id", r, "external_room_id", spread="external_id")

