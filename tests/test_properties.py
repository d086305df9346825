"""Properties of the model: partition independence, one open version per key, change round trips."""

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.functions import match_key
from strata.operators.keys import dense_key
from strata.operators.scd import capture_changes, merge_changes
from strata.operators.validity import derive_validity
from strata.plans import silver
from strata.sources.tables import read_feed


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(st.none(), st.integers(-5, 5)), min_size=1, max_size=60),
       input_parts=st.integers(1, 6), key_parts=st.integers(1, 5))
def test_dense_key_independent_of_partitioning(spark, values, input_parts, key_parts):
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "k int, i int").repartition(input_parts)
    keyed = dense_key(df, [F.col("k").asc_nulls_first(), F.col("i")], "key", partitions=key_parts)
    got = {r.i: r.key for r in keyed.collect()}
    order = sorted(range(len(values)), key=lambda i: (values[i] is not None, values[i] or 0, i))
    assert got == {i: rank + 1 for rank, i in enumerate(order)}


def test_silver_customers_independent_of_partitioning(spark, data_root):
    bronze = read_feed(spark, os.path.join(data_root, "odd"), "crm_cust_info")
    one = silver.cleanse_customers(bronze.coalesce(1)).collect()
    many = silver.cleanse_customers(bronze.repartition(7)).collect()
    assert sorted(map(tuple, one), key=str) == sorted(map(tuple, many), key=str)


def test_each_product_has_one_open_version(spark, data_root):
    bronze = read_feed(spark, os.path.join(data_root, "odd"), "crm_prd_info")
    dated = derive_validity(bronze, match_key("prd_key"), "prd_start_dt", "end", [F.col("prd_id")])
    per_key = dated.groupBy(match_key("prd_key")).agg(F.count_if(F.col("end").isNull()).alias("open"))
    assert per_key.where(F.col("open") != 1).count() == 0


def test_spellings_of_a_product_key_share_one_history(spark):
    # Made-up versions whose keys differ in case and trailing spaces, and two without a key.
    rows = [(1, "CA-TN-AB1", "2020-01-01"), (2, "ca-tn-ab1 ", "2021-01-01"), (3, "CA-TN-AB1  ", "2022-01-01"),
            (4, " CA-TN-AB1", "2020-05-01"), (5, None, "2020-01-01"), (6, None, "2020-03-01")]
    bronze = spark.createDataFrame(rows, "prd_id long, prd_key string, start string").selectExpr(
        "prd_id", "prd_key", "'x' AS prd_nm", "1 AS prd_cost", "'M' AS prd_line",
        "CAST(start AS TIMESTAMP_NTZ) AS prd_start_dt", "CAST(NULL AS TIMESTAMP_NTZ) AS prd_end_dt")
    ends = {r.prd_id: str(r.prd_end_dt) for r in silver.cleanse_products(bronze).collect()}
    assert ends == {1: "2020-12-31", 2: "2021-12-31", 3: "None", 4: "None", 5: "2020-02-29", 6: "None"}


def test_captured_changes_merge_into_new_snapshot(spark, data_root):
    folder = os.path.join(data_root, "odd")
    old = silver.cleanse_customers(read_feed(spark, folder, "crm_cust_info"))
    new = silver.cleanse_customers(read_feed(spark, folder, "crm_cust_info_new"))
    changes = capture_changes(old, new, ["cst_id"])
    images = changes.where(F.col("change_type") != "delete").drop("change_type")
    merged = merge_changes(old, changes, ["cst_id"], images)
    assert merged.exceptAll(new).count() == 0 and new.exceptAll(merged).count() == 0
