"""Updates of a stored warehouse: one snapshot per load, restarts, key buckets, quarantine and restores."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from strata.plans import loads, updates
from strata.sources.buckets import merge_rows, store_by_key
from strata.sources.schemas import FEEDS
from strata.sources.tables import read_feed
from strata.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, duck_connection

AS_OF = dt.datetime(2025, 1, 1)


@pytest.fixture()
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), in_catalog=False)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _changed_parts(before, after, name):
    old, new = before.tables[name].parts, after.tables[name].parts
    return {part for part in {*old, *new} if old.get(part) != new.get(part)}


def test_readers_see_all_tables_of_a_load_or_none(spark, warehouse):
    one, two = spark.range(1).selectExpr("id AS a"), spark.range(2).selectExpr("id AS a")
    with warehouse.transaction():
        warehouse.publish(one, "silver", "x")
        warehouse.publish(one, "gold", "y")
    with pytest.raises(RuntimeError, match="stopped"):
        with warehouse.transaction():
            warehouse.publish(two, "silver", "x")
            assert warehouse.read("silver", "x").count() == 2  # the load itself sees its own tables
            assert Warehouse(spark, warehouse.root, in_catalog=False).read("silver", "x").count() == 1
            raise RuntimeError("stopped")  # made up: a stop between two tables
    assert warehouse.read("silver", "x").count() == warehouse.read("gold", "y").count() == 1
    assert warehouse.snapshots.numbers() == [1]


def test_two_loads_at_once_cannot_both_commit(spark, warehouse):
    other = Warehouse(spark, warehouse.root, in_catalog=False)
    with pytest.raises(RuntimeError, match="another load"):
        with warehouse.transaction():
            warehouse.publish(spark.range(1), "silver", "x")
            other.publish(spark.range(5), "silver", "x")
    assert warehouse.read("silver", "x").count() == 5


def test_the_catalog_is_mended_after_a_stop(spark, tmp_path):
    shown = Warehouse(spark, str(tmp_path / "shown"))
    shown.publish(spark.range(1), "silver", "mended")
    hidden = Warehouse(spark, shown.root, in_catalog=False)
    hidden.publish(spark.range(3), "silver", "mended")  # as if a load had stopped before it reached the catalog
    assert spark.table("silver.mended").count() == 1
    shown.sync_catalog()
    assert spark.table("silver.mended").count() == 3


def test_a_merge_rewrites_only_buckets_that_change(spark, warehouse):
    table = spark.range(1000).selectExpr("id", "id + 1 AS number", "'old' AS name", "1 AS loaded")
    store_by_key(warehouse, table, "gold", "t", ["id"], buckets=50)
    before = warehouse.snapshot()
    rows = spark.createDataFrame([(5, "new", 2), (6, "old", 2), (2000, "more", 2), (1999, None, 2)], "id long, name string, loaded int")
    gone = spark.createDataFrame([(7,), (5000,)], "id long")
    assert merge_rows(warehouse, "gold", "t", rows, ["id"], "number", gone, ignored=["loaded"]) == 4
    assert 1 <= len(_changed_parts(before, warehouse.snapshot(), "gold.t")) <= 4
    got = {r.id: tuple(r)[1:] for r in warehouse.read("gold", "t").collect()}
    assert len(got) == 1001 and 7 not in got
    assert (got[5], got[6], got[1999], got[2000]) == ((6, "new", 2), (7, "old", 1), (1001, None, 2), (1002, "more", 2))
    number = warehouse.snapshot().number
    assert merge_rows(warehouse, "gold", "t", rows, ["id"], "number", gone, ignored=["loaded"]) == 0
    assert warehouse.snapshot().number == number


def test_second_customer_loads_build_on_the_first(spark, data_root, warehouse):
    folder = os.path.join(data_root, "sf0.001")
    for load in (loads.load_upsert_customers, loads.merge_customer_changes, loads.load_scd0_customers):
        first = _rows(load(spark, folder, warehouse=warehouse))
        number = warehouse.snapshot().number
        assert _rows(load(spark, folder, warehouse=warehouse)) == first
        assert warehouse.snapshot().number <= number + 1
    loads.load_scd2_customers(spark, folder, warehouse=warehouse)
    later = dt.date(2025, 3, 1)
    # Made up: the next extract renames one customer.
    renamed = read_feed(spark, folder, "crm_cust_info_new").withColumn("cst_firstname", F.lit("Renamed"))
    history = warehouse.read("gold", "customers_scd2")
    versions = history.count()
    one = history.where("is_current").select("cst_id").orderBy("cst_id").first()[0]
    extract = str(warehouse.root) + "/extract"
    kept = read_feed(spark, folder, "crm_cust_info_new")
    kept.where(F.col("cst_id") != one).unionByName(renamed.where(F.col("cst_id") == one)).write.parquet(
        f"{extract}/crm_cust_info_new.parquet")
    kept.limit(0).write.parquet(f"{extract}/crm_cust_info.parquet")
    updated = loads.load_scd2_customers(spark, extract, second_load=later, warehouse=warehouse)
    assert updated.count() == versions + 1
    assert updated.where((F.col("valid_from") == later) & (F.col("cst_id") == one)).count() == 1


@pytest.fixture()
def arrivals(spark, data_root, tmp_path):
    """The irregular feeds, with sales from 2024 on as two arriving files."""
    folder = os.path.join(data_root, "odd")
    folder = folder if os.path.isdir(folder) else os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    feeds = {name: read_feed(spark, folder, name) for name in FEEDS}
    late = F.coalesce(F.col("sls_order_dt") >= 20240101, F.lit(False))
    feeds["crm_sales_details"].where(late).repartition(2).write.parquet(str(tmp_path / "arrivals"))
    feeds["crm_sales_details"] = feeds["crm_sales_details"].where(~late)
    return folder, feeds, str(tmp_path / "arrivals")


def test_update_takes_in_arrivals_once(spark, warehouse, arrivals, monkeypatch):
    folder, feeds, files = arrivals
    long_name = feeds["crm_cust_info"].limit(1).withColumn("cst_lastname", F.lit("x" * 51))  # made-up over-length name
    feeds["crm_cust_info"] = feeds["crm_cust_info"].unionByName(long_name)
    updates.load_checked(warehouse, feeds, AS_OF)
    assert warehouse.read("quarantine", "crm_cust_info").where(F.length("cst_lastname") > 50).count() >= 1
    assert warehouse.read("bronze", "crm_cust_info").where(F.length("cst_lastname") > 50).count() == 0
    held = {r.table_name: (r.rows, r.rejected) for r in warehouse.audit().where("layer = 'bronze'").collect()}
    assert sum(held["crm_cust_info"]) == feeds["crm_cust_info"].count() and held["crm_cust_info"][1] >= 1

    before = _rows(warehouse.read("gold", "dim_customer"))
    extract = read_feed(spark, folder, "crm_cust_info_new")
    with monkeypatch.context() as broken:
        broken.setattr(loads, "publish_gold", lambda _: 1 / 0)  # made up: a stop between silver and gold
        with pytest.raises(ZeroDivisionError):
            updates.update_warehouse(warehouse, files, extract, AS_OF, "parquet")
    assert _rows(warehouse.read("gold", "dim_customer")) == before
    assert warehouse.read("silver", "crm_cust_info").join(extract, "cst_id").count() > 0

    fact = _rows(updates.update_warehouse(warehouse, files, extract, AS_OF, "parquet"))
    lines = read_feed(spark, folder, "crm_sales_details").where(
        "coalesce(char_length(sls_ord_num), 0) <= 50 AND coalesce(char_length(sls_prd_key), 0) <= 50").count()
    assert warehouse.read("silver", "crm_sales_details").count() == lines <= len(fact)
    last = sorted(glob.glob(f"{warehouse.root}/_streams/sales/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))[-1]
    for path in (last, os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")):
        os.remove(path)  # as if the stream had stopped after it had stored its last batch
    assert _rows(updates.update_warehouse(warehouse, files, extract, AS_OF, "parquet")) == fact


def test_restore_brings_back_all_tables(spark, warehouse, arrivals):
    _, feeds, _ = arrivals
    updates.load_checked(warehouse, feeds, AS_OF)
    good = warehouse.snapshot().number
    updates.load_checked(warehouse, {**feeds, "crm_sales_details": feeds["crm_sales_details"].limit(0)}, AS_OF)
    faulty = warehouse.snapshot().number
    for _ in range(2):
        updates.restore_load(warehouse, good)
        rows = updates.compare_restored(warehouse, good, faulty).collect()
        assert all(r.same_rows for r in rows if r.stage == "restored") and len(rows) == 27
    assert {r.row_count for r in rows if r.stage == "faulty" and r.table_name in ("silver_sales", "fact_sales")} == {0}
    assert warehouse.audit().where("table_name LIKE '(restore%'").count() == 2


def test_fact_view_matches_its_reference(spark, data_root, tmp_path):
    from strata.plans import gold
    folder = os.path.join(data_root, "sf0.001")
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.publish(spark.range(1), "gold", "dim_customer")
    loads.load_silver(spark, folder, AS_OF, warehouse)
    assert_same_rows(spark.table("gold.fact_sales"), duck_connection(folder), gold.FACT_SALES_SQL)


def test_changes_are_sought_only_in_buckets_with_new_files(spark, warehouse):
    from strata.operators.scd import capture_changes
    from strata.sources.buckets import changed_rows
    table = spark.range(500).selectExpr("id", "'old' AS name")
    store_by_key(warehouse, table, "gold", "t", ["id"], buckets=40)
    since = warehouse.snapshot().number
    merge_rows(warehouse, "gold", "t", spark.createDataFrame([(5, "new"), (900, "more")], "id long, name string"), ["id"],
               deleted=spark.createDataFrame([(7,)], "id long"))
    found = changed_rows(warehouse, "gold", "t", ["id"], since)
    assert _rows(found) == _rows(capture_changes(table, warehouse.read("gold", "t"), ["id"])) and found.count() == 3
    read = {os.path.basename(os.path.dirname(f)) for f in found.inputFiles()}
    assert len(read) <= 3


def test_daily_extract_opens_only_files_of_newer_months(spark, data_root, warehouse):
    from strata.plans import silver
    sales = silver.silver_sales(spark, os.path.join(data_root, "sf0.001"))
    warehouse.publish(sales, "silver", "crm_sales_details")
    assert loads.arrange_sales_by_month(warehouse) == sales.count()
    mark = dt.date(2024, 10, 15)
    parts = warehouse.snapshot().tables["silver.crm_sales_details"].parts
    assert len(parts) > 70
    opened = []
    read = warehouse.read

    def watched(layer, name, wanted=None):
        table = read(layer, name, wanted)
        opened.extend(table.inputFiles() if layer == "silver" else [])
        return table

    warehouse.read = watched
    extracted = loads.extract_stored_sales(warehouse, mark)
    assert {f.split("month=")[1][:7] for f in opened} == {"2024-10", "2024-11", "2024-12"}
    assert _rows(extracted) == _rows(sales.where(F.col("sls_order_dt") > mark))
    assert loads.extract_stored_sales(warehouse, mark).count() == 0


def test_summaries_follow_replaced_batches(spark, warehouse):
    from strata.plans import summaries
    columns = "sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt date, sls_sales int, sls_quantity int"
    day = dt.date(2024, 5, 6)
    first = spark.createDataFrame([("A", "p ", 1, day, 10, 1), ("A", "P", 1, day, None, None), (None, None, None, day, 5, 1)], columns)
    second = spark.createDataFrame([("A", "P", 1, day, 7, 1), ("B", "P", 2, day, 1, 1)], columns)  # order A goes on here
    summaries.apply_batch(warehouse, first, "1")
    summaries.apply_batch(warehouse, second, "2")
    totals = {(r.summary, r.entity): (r.lines, r.orders, r.units, r.revenue) for r in summaries.sales_totals(warehouse).collect()}
    assert totals["customer", "1"] == (3, 1, 2, 17) and totals["product", "P"] == (4, 2, 3, 18)
    assert totals["month", "2024-05-01"] == (5, 2, 4, 23) and totals["customer", None] == (1, 0, 1, 5)
    before = _rows(summaries.sales_totals(warehouse))
    summaries.apply_batch(warehouse, second, "2")
    assert _rows(summaries.sales_totals(warehouse)) == before
    summaries.apply_batch(warehouse, second.limit(0), "2")
    assert {r.entity for r in summaries.sales_totals(warehouse).where("summary = 'customer'").collect()} == {"1", None}


def test_merged_sketches_place_quartiles_closely(spark, warehouse):
    from strata.plans import summaries
    sales = spark.range(60_000).selectExpr(
        "CAST(id AS STRING) AS sls_ord_num", "'p' AS sls_prd_key", "id AS sls_cust_id", "DATE '2024-01-01' AS sls_order_dt",
        "CAST((id * 7919) % 60000 AS INT) AS sls_sales", "1 AS sls_quantity")
    for batch in range(3):
        summaries.apply_batch(warehouse, sales.where(f"sls_cust_id % 3 = {batch}"), str(batch))
    quartiles = summaries.product_quartiles(warehouse).first()
    assert abs(quartiles.q1 / 60_000 - 0.25) < 0.01 and abs(quartiles.q3 / 60_000 - 0.75) < 0.01


def test_lines_meet_by_order_before_they_are_repeated_for_each_entity(spark, warehouse, monkeypatch):
    from strata.plans import summaries
    plans = {}
    publish = warehouse.publish

    def watched(df, layer, name, **options):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return publish(df, layer, name, **options)

    monkeypatch.setattr(warehouse, "publish", watched)
    lines = spark.range(100).selectExpr(
        "IF(id < 50, NULL, CAST(id % 7 AS STRING)) AS sls_ord_num", "'p' AS sls_prd_key", "id % 3 AS sls_cust_id",
        "DATE '2024-01-01' AS sls_order_dt", "1 AS sls_sales", "1 AS sls_quantity")
    summaries.apply_batch(warehouse, lines, "1")
    shares = plans["order_shares"]
    assert shares.count("Exchange") == 1 and shares.index("Generate") < shares.index("Exchange")  # the scan comes last
    product = summaries.sales_totals(warehouse).where("summary = 'product'").first()
    assert (product.lines, product.orders, product.units) == (100, 7, 100)
