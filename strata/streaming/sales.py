"""Streaming ingestion of arriving sales feed files.

Files are read with the fixed bronze schema (never inferred), cleansed with the
silver rules, and written with a checkpoint, so a restarted query resumes from
the last committed batch without losing or repeating rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import month_start
from strata.plans.silver import cleanse_sales
from strata.sources.feeds import CSV_OPTIONS
from strata.sources.schemas import BRONZE_SCHEMAS, TEXT_LIMIT
from strata.sources.warehouse import Warehouse
from strata.streaming import start_query

SALES_SCHEMA = BRONZE_SCHEMAS["crm_sales_details"]


def ingest_sales(warehouse: Warehouse, folder: str, files_per_batch: int = 1000, file_format: str = "csv",
                 stream: str = "sales", text_limit: int | None = TEXT_LIMIT) -> None:
    """Take every sales file that has arrived under ``folder`` into the warehouse.

    A micro-batch adds a part to the bronze and silver sales tables. Rows with a text beyond ``text_limit`` (if
    given) go to the quarantine instead. A batch's rows and its number are committed as one snapshot, so a batch delivered again after a stop adds
    nothing, and gold objects show its lines at once. The checkpoint lies in the warehouse, under ``stream``.
    """
    spark = warehouse.spark
    options = {**CSV_OPTIONS, "mode": "FAILFAST"} if file_format == "csv" else {}
    arriving = (spark.readStream.format(file_format).options(**options).option("maxFilesPerTrigger", files_per_batch)
                .schema(SALES_SCHEMA).load(folder).select(*SALES_SCHEMA.fieldNames()))

    def take(batch: DataFrame, number: int) -> None:
        part = f"{stream}-{number}"

        def store() -> tuple[int, int]:
            if text_limit is None:
                counts = warehouse.publish(batch, "bronze", "crm_sales_details", part=part), 0
            else:
                counts = warehouse.publish_checked(batch, "bronze", "crm_sales_details", text_limit, part)
            lines = cleanse_sales(warehouse.read("bronze", "crm_sales_details", [part]))
            load_time = F.current_timestamp().alias("dwh_create_date")
            warehouse.publish(lines.select("*", load_time), "silver", "crm_sales_details", part=part)
            return counts

        with warehouse.stream_batch(stream, number) as new:
            if new:
                warehouse.run_step("silver", f"crm_sales_details ({part})", store)

    query = (arriving.writeStream.foreachBatch(take).trigger(availableNow=True)
             .option("checkpointLocation", f"{warehouse.root}/_streams/{stream}").start())
    query.awaitTermination()


def sales_stream(spark: SparkSession, folder: str, files_per_batch: int = 8) -> DataFrame:
    """Cleansed sales lines from feed files arriving under ``folder``."""
    raw = (spark.readStream.options(**CSV_OPTIONS).option("mode", "FAILFAST")
           .option("maxFilesPerTrigger", files_per_batch).schema(SALES_SCHEMA).csv(folder))
    return cleanse_sales(raw.select(*SALES_SCHEMA.fieldNames()))


def monthly_revenue_stream(spark: SparkSession, folder: str, target: str, files_per_batch: int = 8,
                           state_partitions: int | None = None) -> DataFrame:
    """Maintain revenue and line counts per order month over arriving sales files.

    A streaming aggregation with no watermark, so late lines still update old
    months; its state holds one row per calendar month. After every batch the
    complete totals are written as a new version keyed by batch id (rewriting
    the same version if a batch is replayed after a restart); the newest
    committed version is the current table. ``state_partitions`` sets the
    state's partitions at first start.
    """
    lines = sales_stream(spark, folder, files_per_batch).where(F.col("sls_order_dt").isNotNull())
    totals = lines.groupBy(month_start("sls_order_dt").alias("month")).agg(
        F.coalesce(F.sum("sls_sales"), F.lit(0)).cast("long").alias("revenue"), F.count(F.lit(1)).alias("lines"))

    def write_version(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/totals/batch={batch_id:012d}")

    writer = (totals.writeStream.outputMode("complete").foreachBatch(write_version)
              .option("checkpointLocation", f"{target}/_checkpoint").trigger(availableNow=True))
    query = start_query(spark, writer, state_partitions)
    query.awaitTermination()
    return latest_version(spark, f"{target}/totals")


def latest_version(spark: SparkSession, folder: str) -> DataFrame:
    """The newest committed ``batch=<id>`` version under ``folder``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory())
    committed = [n for n in names if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{folder}/{n}/_SUCCESS"))]
    return spark.read.parquet(f"{folder}/{committed[-1]}")
