"""The sync as a restartable Structured Streaming query.

Landed API pages are read as a file stream with the declared schema.  Each
micro-batch lands its pages with ``foreachBatch``, and every pull that has new
pages is applied again as a whole, so the store does not depend on how files are
split into micro-batches.  Then the KPI tables are rebuilt.  Progress is saved in
the checkpoint location, so a stopped query resumes where it left off; a
micro-batch that runs again, even with a fresh checkpoint, finds its pages landed
and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staykit.schemas import API_PAGES


def pages_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(API_PAGES)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def micro_batch_applier(job, as_of=None):
    """The foreachBatch function: land the micro-batch, apply its pulls, then rebuild KPIs."""

    def apply(df: DataFrame, epoch_id: int) -> None:
        job.land(df)
        applied = job.catch_up()
        if applied:
            from staykit.plans.sync import pull_time
            job.refresh(as_of or pull_time(max(applied)).date())

    return apply


def run_stream(spark: SparkSession, job, source: str, checkpoint: str, as_of=None,
               max_files: int | None = None):
    """Process every available landed file, then stop (``availableNow``)."""
    q = (pages_stream(spark, source, max_files).writeStream
         .foreachBatch(micro_batch_applier(job, as_of))
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True)
         .start())
    q.awaitTermination()
    return q
