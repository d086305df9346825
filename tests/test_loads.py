"""Load jobs: results against reference SQL, reruns, failures and the high-water mark."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from strata.plans import loads
from strata.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, duck_connection


@pytest.fixture(scope="module")
def small(data_root):
    folder = os.path.join(data_root, "sf0.001")
    return folder, duck_connection(folder)


@pytest.fixture()
def warehouse(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="strata-wh-"))


@pytest.mark.parametrize("name", ["load_scd0_customers", "load_upsert_customers", "load_scd2_customers",
                                  "historize_customer_changes",
                                  "capture_customer_changes", "merge_customer_changes",
                                  "extract_incremental_sales", "load_append_sales"])
def test_load_matches_reference_sql(spark, small, name):
    folder, con = small
    job = getattr(loads, name)
    assert_same_rows(job(spark, folder), con, getattr(loads, name.upper() + "_SQL"))


def test_applying_the_change_log_again_keeps_the_history(spark, small, warehouse):
    folder, con = small
    for _ in range(2):
        history = loads.historize_customer_changes(spark, folder, warehouse=warehouse)
    assert_same_rows(history, con, loads.HISTORIZE_CUSTOMER_CHANGES_SQL)
    assert history.where("NOT is_current").count()


def test_load_silver_counts_and_stamp(spark, small, warehouse):
    folder, con = small
    as_of = dt.datetime(2025, 1, 1)
    audit = loads.load_silver(spark, folder, as_of, warehouse)
    assert_same_rows(audit.select("table_name", "rows_written", "status"), con, loads.LOAD_SILVER_ROWS_SQL)
    stamps = warehouse.read("silver", "crm_sales_details").select("dwh_create_date").distinct().collect()
    assert [r[0] for r in stamps] == [as_of]


def test_load_silver_rerun_replaces(spark, small, warehouse):
    folder, _ = small
    first = {r.table_name: r.rows_written for r in loads.load_silver(spark, folder, warehouse=warehouse).collect()}
    second = {r.table_name: r.rows_written for r in loads.load_silver(spark, folder, warehouse=warehouse).collect()}
    assert first == second
    assert warehouse.read("silver", "crm_cust_info").count() == first["crm_cust_info"]


def test_failed_write_keeps_previous_version(spark, warehouse):
    good = spark.createDataFrame([(1,), (2,)], "x int")
    warehouse.publish(good, "silver", "t")
    # A division by zero under ANSI mode makes the write fail part-way.
    bad = spark.range(10).select((F.lit(1) / (F.col("id") - 5)).cast("int").alias("x"))
    with pytest.raises(Exception):
        warehouse.run_step("silver", "t", lambda: warehouse.publish(bad, "silver", "t"))
    assert sorted(r.x for r in warehouse.read("silver", "t").collect()) == [1, 2]
    failed = warehouse.audit().where(F.col("status") == "failed").collect()
    assert len(failed) == 1 and failed[0].table_name == "t" and failed[0].error


def test_incremental_mark_advances_only_after_write(spark, small, warehouse):
    folder, _ = small
    first = loads.extract_incremental_sales(spark, folder, warehouse=warehouse)
    assert first.count() > 0
    mark = warehouse.read("state", "sales_mark").first()["mark"]
    assert mark == first.agg(F.max("sls_order_dt")).first()[0]
    assert loads.extract_incremental_sales(spark, folder, warehouse=warehouse).count() == 0


def test_append_replay_adds_nothing(spark, small):
    folder, _ = small
    target = tempfile.mkdtemp(prefix="strata-batches-") + "/t"
    once = loads.load_append_sales(spark, folder, replay=(), target=target).count()
    target2 = tempfile.mkdtemp(prefix="strata-batches-") + "/t"
    replayed = loads.load_append_sales(spark, folder, replay=(2023, 2021), target=target2).count()
    assert once == replayed


def test_merge_reapplied_changes_nothing(spark, small, warehouse):
    folder, _ = small
    once = loads.merge_customer_changes(spark, folder, warehouse=warehouse)
    rows = sorted(map(tuple, once.collect()), key=str)
    again = loads.merge_customer_changes(spark, folder, warehouse=warehouse)
    assert sorted(map(tuple, again.collect()), key=str) == rows


def test_text_limit_refuses_and_keeps_previous_version(spark, warehouse):
    ok = spark.createDataFrame([("short",)], "name string")
    warehouse.publish(ok, "silver", "names", text_limit=10)
    # Made-up over-length value for the test.
    long = spark.createDataFrame([("short",), ("x" * 11,)], "name string")
    with pytest.raises(Exception, match="longer than 10"):
        warehouse.publish(long, "silver", "names", text_limit=10)
    assert [r.name for r in warehouse.read("silver", "names").collect()] == ["short"]


def test_quarantine_over_length(spark):
    from strata.operators.limits import quarantine_over_length
    df = spark.createDataFrame([("a", "b"), ("a" * 60, None), (None, "é" * 50)], "x string, y string")
    good, bad = quarantine_over_length(df, 50)
    assert sorted(map(tuple, good.collect()), key=str) == sorted([("a", "b"), (None, "é" * 50)], key=str)
    assert [r.x for r in bad.collect()] == ["a" * 60]


def test_silver_load_with_text_limit_refuses_long_values(spark, data_root, warehouse):
    from strata.sources.schemas import FEEDS, TEXT_LIMIT
    from strata.sources.tables import read_feed
    folder = os.path.join(data_root, "odd")
    bronze = {name: read_feed(spark, folder, name) for name in FEEDS}
    as_of = dt.datetime(2025, 1, 1)
    loads.load_silver_tables(warehouse, bronze, as_of)
    before = warehouse.read("silver", "crm_cust_info").count()
    with pytest.raises(Exception, match="longer than 50"):
        loads.load_silver_tables(warehouse, bronze, as_of, text_limit=TEXT_LIMIT)
    assert warehouse.read("silver", "crm_cust_info").count() == before
    failed = warehouse.audit().where(F.col("status") == "failed").select("table_name").collect()
    assert {r.table_name for r in failed} >= {"(batch)"}
