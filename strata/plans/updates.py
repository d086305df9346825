"""Bring a stored warehouse up to date: first load, arriving sales, the next customer extract, and undoing a load.

Rows with a text beyond the declared limit are held back in the ``quarantine`` layer and go nowhere else. Every
step commits silver tables and the gold objects that follow from them as one snapshot.
"""

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.columns import stamp_load_time
from strata.plans import loads, silver
from strata.sources.buckets import merge_rows
from strata.sources.schemas import FEEDS, TEXT_LIMIT
from strata.sources.warehouse import StepResult, Warehouse
from strata.streaming.sales import ingest_sales

LOAD_TIME = "dwh_create_date"


def load_checked(warehouse: Warehouse, feeds: Mapping[str, DataFrame], as_of: _dt.datetime | None = None) -> list[StepResult]:
    """Load all six feeds into bronze, silver and gold, without rows that hold an over-length text.

    The audit counts stored and held-back rows of each feed. ``as_of`` is the load time, the current one by default.
    """
    as_of = as_of or loads.now(warehouse.spark)
    with warehouse.transaction("first load"):
        stored = warehouse.run_batch("bronze", [
            (name, lambda name=name: warehouse.publish_checked(feeds[name], "bronze", name, TEXT_LIMIT)) for name in FEEDS])
        loads.load_silver_tables(warehouse, {name: warehouse.read("bronze", name) for name in FEEDS}, as_of)
        loads.publish_gold(warehouse)
    return stored


def update_customers(warehouse: Warehouse, extract: DataFrame, as_of: _dt.datetime | None = None) -> int:
    """Let the next customer extract overwrite and add silver customers; customers missing from it stay.

    Returns how many customers changed. The customer dimension follows if any did; otherwise silver and gold
    stay as they are. Only changed customers get the new load time.
    """
    as_of = as_of or loads.now(warehouse.spark)
    changed = []

    def merge() -> int:
        newest = stamp_load_time(silver.cleanse_customers(warehouse.read("bronze", "crm_cust_info_new")), as_of, LOAD_TIME)
        changed.append(merge_rows(warehouse, "silver", "crm_cust_info", newest, ["cst_id"], ignored=[LOAD_TIME]))
        return changed[0]

    with warehouse.transaction("customer update"):
        warehouse.run_step("bronze", "crm_cust_info_new", lambda: warehouse.publish_checked(
            extract, "bronze", "crm_cust_info_new", TEXT_LIMIT))
        warehouse.run_step("silver", "crm_cust_info", merge)
        if changed[0]:
            loads.publish_gold(warehouse)
    return changed[0]


def update_warehouse(warehouse: Warehouse, arrivals: str, extract: DataFrame, as_of: _dt.datetime | None = None,
                     file_format: str = "csv") -> DataFrame:
    """Take in the sales files that arrived under ``arrivals`` and the next customer ``extract``; return the sales fact.

    Run again with the same inputs, it changes nothing. After a stop it takes up where it was.
    """
    ingest_sales(warehouse, arrivals, file_format=file_format)
    update_customers(warehouse, extract, as_of)
    return warehouse.read("gold", "fact_sales")


def restore_load(warehouse: Warehouse, number: int) -> StepResult:
    """Put all tables and views back to snapshot ``number``; the audit records how many tables it holds."""
    return warehouse.run_step("gold", f"(restore of snapshot {number})", lambda: len(warehouse.restore(number).tables))


#: Names in reports of the tables that a restore brings back, by layer and table.
REPORTED_TABLES = {
    ("silver", "crm_cust_info"): "silver_customers", ("silver", "crm_prd_info"): "silver_products",
    ("silver", "crm_sales_details"): "silver_sales", ("silver", "erp_cust_az12"): "silver_demographics",
    ("silver", "erp_loc_a101"): "silver_locations", ("silver", "erp_px_cat_g1v2"): "silver_categories",
    ("gold", "dim_customer"): "dim_customer", ("gold", "dim_product"): "dim_product", ("gold", "fact_sales"): "fact_sales",
}


def _digests(warehouse: Warehouse, stage: str) -> DataFrame:
    """Rows of each table as a reader gets them, with two sums over hashes of whole rows."""
    def digest(layer: str, name: str) -> DataFrame:
        table = warehouse.read(layer, name)
        row = F.to_json(F.struct(*table.columns), {"ignoreNullFields": "false"})
        sums = [F.coalesce(F.sum(h.cast("decimal(38,0)")), F.lit(0)) for h in (F.xxhash64(row), F.xxhash64(row, F.lit(1)))]
        return table.agg(F.count(F.lit(1)).alias("row_count"), F.array(*sums).alias("digest")).select(
            F.lit(stage).alias("stage"), F.lit(REPORTED_TABLES[layer, name]).alias("table_name"), "row_count", "digest")

    parts = [digest(*table) for table in REPORTED_TABLES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def compare_restored(warehouse: Warehouse, loaded: int, faulty: int) -> DataFrame:
    """Row counts of every table after a good load, after a faulty one and now, and whether it holds the first rows again."""
    before = _digests(warehouse.at(loaded), "loaded")
    now = _digests(warehouse.at(), "restored").alias("now")
    compared = now.join(before.alias("before"), "table_name").select(
        "now.stage", "table_name", "now.row_count",
        ((F.col("now.row_count") == F.col("before.row_count")) & (F.col("now.digest") == F.col("before.digest"))).alias("same_rows"))
    unknown = F.lit(None).cast("boolean").alias("same_rows")
    return before.unionByName(_digests(warehouse.at(faulty), "faulty")).select(
        "stage", "table_name", "row_count", unknown).unionByName(compared)
