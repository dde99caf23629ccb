"""Sync run log: fold start / finish events into one row per run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staykit.functions import rules

RUN_COLUMNS = ["run_id", "started_at", "finished_at", "status", "records_upserted", "error_message"]


def sync_run_log(events: DataFrame) -> DataFrame:
    """One row per run: first start, the latest finish event's outcome, error cut to 500 chars."""
    e = events.select("run_id", "event_at", "status", "records_upserted", "error_message").distinct()
    finishing = F.col("status") != "running"
    finish = F.struct("event_at", "status", "records_upserted", "error_message")
    g = e.groupBy("run_id").agg(
        F.min(F.when(F.col("status") == "running", F.col("event_at"))).alias("started_at"),
        F.max_by(F.when(finishing, finish), F.when(finishing, F.col("event_at"))).alias("_fin"))
    has_finish = F.col("_fin").isNotNull()
    return g.select(
        "run_id", "started_at",
        F.col("_fin.event_at").alias("finished_at"),
        F.when(has_finish, F.col("_fin.status")).otherwise(F.lit("running")).alias("status"),
        F.when(has_finish, F.col("_fin.records_upserted")).otherwise(F.lit(0)).cast("int")
        .alias("records_upserted"),
        F.substring(F.col("_fin.error_message"), 1, rules.ERROR_MESSAGE_MAX_CHARS)
        .alias("error_message"))


def last_successful_sync(runs: DataFrame) -> DataFrame:
    """The latest finish over successful runs, NULL when there is none."""
    return runs.agg(F.max(F.when(F.col("status") == "success", F.col("finished_at")))
                    .alias("last_success"))


def sync_status(runs: DataFrame, res: DataFrame, k: int = 10) -> DataFrame:
    """The k latest runs next to the number of stored reservations."""
    total = res.select(F.count("*")).scalar()
    return (runs.orderBy(F.col("started_at").desc_nulls_first(), F.col("run_id")).limit(k)
            .select(*RUN_COLUMNS, total.alias("total_reservations")))
