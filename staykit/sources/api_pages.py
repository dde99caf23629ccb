"""Landed channel-manager API responses.

Each landed page is one row ``(batch, endpoint, property_external_id, page,
body)`` whose body is the JSON response ``{success, message, data}``.  Bodies
are parsed once into Spark's VARIANT type; field access is by case-sensitive
JSON path, which keeps aliases such as ``checkIn`` and ``checkin`` apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staykit.functions.json_fields import truthy_json
from staykit.schemas import API_PAGES
from staykit.sources.tables import table_path

PAGE_KEYS = ["batch", "endpoint", "property_external_id", "page"]

ROOMS_ENDPOINT = "getRooms"
RESERVATIONS_ENDPOINT = "getReservationsWithRateDetails"
DETAIL_ENDPOINT = "getReservation"


def read_api_pages(spark: SparkSession, location: str) -> DataFrame:
    """Batch scan of the landed pages with the declared schema."""
    return spark.read.schema(API_PAGES).parquet(table_path(location, "api_pages"))


def _parsed(pages: DataFrame) -> DataFrame:
    v = F.try_parse_json(F.col("body"))
    success = F.try_variant_get(v, "$.success", "variant")
    failed = F.schema_of_variant(success) == "BOOLEAN"
    failed = failed & ~F.try_variant_get(success, "$", "boolean")
    return pages.select(*PAGE_KEYS, v.alias("_v"),
                        F.coalesce(failed, F.lit(False)).alias("_failed"))


def api_page_errors(pages: DataFrame) -> DataFrame:
    """Pages whose body is not JSON ('unparseable') or says success: false ('failed')."""
    p = _parsed(pages)
    reason = (F.when(F.col("_v").isNull(), F.lit("unparseable"))
              .when(F.col("_failed"), F.lit("failed")))
    message = F.try_variant_get(F.col("_v"), "$.message", "string")
    return p.select(*PAGE_KEYS, reason.alias("reason"), message.alias("message")) \
        .filter(F.col("reason").isNotNull())


def page_records(pages: DataFrame) -> DataFrame:
    """One row per record in ``data`` of every readable, non-failed page.

    Columns: batch, endpoint, property_external_id, page, position, rec (VARIANT).
    An array gives one row per element; an object (detail lookup) one row at
    position 0; absent, null or empty data gives none.  Unreadable and failed
    pages explode to nothing rather than being filtered, so the body is parsed
    exactly once (a filter on the parsed value would be pushed below the parse
    and evaluate it again).
    """
    p = _parsed(pages)
    ok = F.col("_v").isNotNull() & ~F.col("_failed")
    data = F.try_variant_get(F.col("_v"), "$.data", "variant")
    as_array = F.try_variant_get(F.col("_v"), "$.data", "array<variant>")
    is_object = F.startswith(F.to_json(data), F.lit("{"))
    items = F.when(ok & as_array.isNotNull(), as_array).when(ok & is_object, F.array(data))
    return p.select(*PAGE_KEYS, F.posexplode(items).alias("position", "rec")) \
        .withColumn("position", F.col("position").cast("int"))


def parse_api_pages(pages: DataFrame) -> DataFrame:
    """Records as JSON text with their page coordinates."""
    return page_records(pages).select(*PAGE_KEYS, "position",
                                      F.to_json(F.col("rec")).alias("record"))


def api_fields(pages: DataFrame) -> DataFrame:
    """The top-level fields of the landed records by pull and endpoint: how many records have and fill them.

    A value is filled unless it is null, false, 0, "" or an empty array or object.
    """
    fields = F.try_variant_get("rec", "$", "map<string,variant>")
    # A NULL field stands for the record itself, so that one grouping counts records too.
    itself = F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit(None).cast("variant").alias("value")))
    rows = page_records(pages).select("batch", "endpoint", fields.alias("fields")).filter(F.col("fields").isNotNull())
    rows = rows.select("batch", "endpoint", F.inline(F.concat(itself, F.map_entries("fields"))))
    text = F.to_json("value")
    kind = F.coalesce(F.create_map(*(F.lit(x) for x in ('"', "string", "[", "array", "{", "object", "t", "boolean", "f", "boolean", "n", "null")))[F.left(text, F.lit(1))], F.lit("number"))
    found = rows.groupBy("batch", "endpoint", F.col("key").alias("field")).agg(
        F.count("*").alias("present"), F.count_if(truthy_json(F.col("value"))).alias("filled"), F.sort_array(F.collect_set(kind)).alias("types"))
    records = F.max(F.when(F.col("field").isNull(), F.col("present"))).over(Window.partitionBy("batch", "endpoint"))
    return found.withColumn("records", records).filter(F.col("field").isNotNull()).select("batch", "endpoint", "field", "records", "present", "filled", "types")
