"""Streaming ingestion of the CRM customer change log.

Redelivered copies of a change share its ``change_seq``; they are dropped with
``dropDuplicatesWithinWatermark`` on an event-time watermark over
``change_ts``, so the deduplication state only holds the watermark's window.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.silver import cleanse_customer_attributes
from strata.sources.schemas import CHANGE_LOG_SCHEMA
from strata.sources.warehouse import StepResult, Warehouse
from strata.streaming import start_query

#: How late a change may arrive, in event time, and still be deduplicated.
WATERMARK_DELAY = "7 days"

CHANGE_COLUMNS = ["change_seq", "op", "change_ts"]


def change_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Cleansed changes from change-log files arriving under ``folder``, redeliveries dropped."""
    raw = (spark.readStream.schema(CHANGE_LOG_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
           .parquet(folder).select(*CHANGE_LOG_SCHEMA.fieldNames()))
    # Watermarks need a time-zone-aware timestamp; the change time itself stays as delivered.
    timed = raw.withColumn("_event_time", F.col("change_ts").cast("timestamp"))
    unique = timed.withWatermark("_event_time", WATERMARK_DELAY).dropDuplicatesWithinWatermark(["change_seq"])
    return cleanse_customer_attributes(unique, keep=CHANGE_COLUMNS)


def _session_keeping_progress(spark: SparkSession) -> SparkSession:
    """A copy of the session whose queries keep the progress of every batch, not only of the last ones."""
    own = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    own.conf.set("spark.sql.streaming.numRecentProgressUpdates", str(2**31 - 1))
    return own


def ingest_change_stream(spark: SparkSession, folder: str, target: str, files_per_batch: int = 1,
                         state_partitions: int | None = None) -> DataFrame:
    """Append cleansed, deduplicated changes to the table at ``target`` and return it.

    Runs until the files present at start are processed; the checkpoint lets a
    later call (or a restart) continue without loss or duplicates.
    ``state_partitions`` sets the deduplication state's partitions at first start.
    Files are read by modification time. A change that arrives later than the watermark
    allows is left out; the audit under ``target`` counts such rows of all batches as rejected.
    """
    own = _session_keeping_progress(spark)
    stream = change_stream(own, folder, files_per_batch)
    writer = (stream.writeStream.format("parquet")
              .option("path", f"{target}/data").option("checkpointLocation", f"{target}/_checkpoint")
              .outputMode("append").trigger(availableNow=True))
    query = start_query(own, writer, state_partitions)
    query.awaitTermination()
    progress = query.recentProgress
    late = sum(op.numRowsDroppedByWatermark for batch in progress for op in batch.stateOperators)
    read = sum(batch.numInputRows for batch in progress)
    Warehouse(spark, target).record("silver", StepResult("crm_cust_changes", read - late, "ok", 0, rejected=late))
    return spark.read.parquet(f"{target}/data").select(*stream.columns)
