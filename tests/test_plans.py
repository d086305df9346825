"""Physical plans: no Python evaluation, pruned scans, and per-partition limits before shuffles."""

import os
import re

import pytest

from strata.plans import recommendations, reports
from tests.test_queries_sql import CASES

PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", sorted(CASES))
def test_no_python_in_plan(spark, small, name):
    job, _ = CASES[name]
    plan = executed_plan(job(spark, small))
    assert not [node for node in PYTHON_NODES if node in plan]


def test_flagship_scan_reads_only_needed_sales_columns(spark, small):
    from strata.plans import gold
    plan = executed_plan(gold.revenue_by_category_country(spark, small))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    sales = [s for s in schemas if "sls_cust_id" in s]
    assert sales, plan
    for schema in sales:
        assert "sls_ord_num" not in schema and "sls_ship_dt" not in schema and "sls_due_dt" not in schema


def test_customer_dedup_limits_rows_before_the_shuffle(spark, small):
    from strata.plans import silver
    plan = silver.silver_customers(spark, small)._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_customer_summary_sums_sales_before_joining_customers(spark, small):
    from strata.plans import reports
    plan = reports.agg_customers(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join ") < plan.index("Aggregate "), plan  # the join stands above all sums


def test_segments_are_learned_from_stored_customer_sums(spark, small):
    from strata.plans import reports
    plan = reports.customer_segments_learned(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate " not in plan and "sls_sales" not in plan, plan


def test_reference_check_joins_only_lines_with_unmatched_keys(spark):
    from strata.plans import gold, quality
    customers = spark.createDataFrame([(1, 7)], "customer_key long, customer_id long")
    products = spark.createDataFrame([(1, "AB-1")], "product_key long, product_number string")
    sales = spark.createDataFrame(
        [("sound", "ab-1 ", 7)] * 2000 + [("customer", "AB-1", 8), ("product", "AB-2", 7), ("both", None, None)],
        "sls_ord_num string, sls_prd_key string, sls_cust_id long").selectExpr(
        "*", *[f"DATE '2024-01-01' AS sls_{day}_dt" for day in ("order", "ship", "due")],
        *[f"1 AS sls_{amount}" for amount in ("sales", "quantity", "price")])
    found = quality.fact_reference_violations(gold.Star(customers, products, sales))
    assert sorted(tuple(r)[:3] for r in found.collect()) == sorted(
        [("customer", None, 1), ("product", 1, None), ("both", None, None)], key=lambda r: r[0])
    assert [path for path in found.inputFiles() if "unmatched_keys" in path]  # they are looked up before the join


def _exchange_keys(spark, query, folder):
    """Keys that rows are dealt by, where only tables that are marked for it are sent to all tasks."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = query(spark, folder)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    return re.findall(r"Exchange hashpartitioning\(([a-z_]+)#", plan)


def test_product_pairs_move_sales_lines_once(spark, small):
    assert _exchange_keys(spark, reports.product_pairs, small).count("order") == 1


def test_recommended_products_are_looked_up_without_moving_candidates(spark, small):
    assert not {"place", "category_place"} & set(_exchange_keys(spark, recommendations.recommend_products, small))
