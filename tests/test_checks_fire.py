"""Checks must fire on data that breaks their rules, not only agree on empty results."""

import os

import pytest

from strata.operators import quality as q
from strata.plans import gold, quality
from strata.sources.tables import read_feed

FIRING_ON_IRREGULAR_DATA = [
    "check_customer_key_spaces", "check_product_id_keys", "check_product_date_order", "check_bronze_due_dates",
    "check_sales_date_order", "check_sales_amounts", "check_birthdate_range", "check_category_spaces",
    "check_fact_references", "check_customer_fanout", "check_product_number_unique",
]


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.mark.parametrize("name", FIRING_ON_IRREGULAR_DATA)
def test_check_fires(spark, odd, name):
    assert getattr(quality, name)(spark, odd).count() > 0


def test_key_check_on_bronze_lists_null_and_repeated_ids(spark, odd):
    bronze = read_feed(spark, odd, "crm_cust_info")
    found = {r.cst_id: r.row_count for r in q.check_primary_key(bronze, "cst_id").collect()}
    repeated = {r.cst_id for r in bronze.groupBy("cst_id").count().where("count > 1 AND cst_id IS NOT NULL").collect()}
    assert None in found and repeated and repeated <= set(found)


def test_report_statuses(spark, odd):
    rows = {r.check_name: r for r in quality.quality_report(spark, odd).collect()}
    assert set(rows) == set(quality.CHECK_TABLES)
    assert all(rows[n].status == "info" for n in quality.LISTINGS)
    assert all(rows[n].status == "fail" for n in FIRING_ON_IRREGULAR_DATA)
    assert rows["check_customer_key_unique"].status == "pass"


def test_reference_count_sums_lines_of_a_customer_over_products(spark, monkeypatch):
    customers = spark.createDataFrame([(1, 10), (2, 11), (3, 11)], "customer_key long, customer_id long")
    products = spark.range(40).selectExpr("id AS product_key", "concat('p', id) AS product_number")
    sales = spark.range(100).selectExpr("IF(id < 90, 10 + id % 2, 99) AS sls_cust_id", "concat('P', id % 50) AS sls_prd_key",
                                        "1 AS sls_sales", "1 AS sls_quantity")
    summed = []
    line_totals = gold.Star.line_totals

    def watched(*args, **options):
        summed.append(line_totals(*args, **options))
        return summed[-1]

    monkeypatch.setattr(gold.Star, "line_totals", watched)
    found = quality.fact_reference_count(gold.Star(customers, products, sales)).first()["violations"]
    # Ten lines have an unknown customer. Ten others have an unknown product; five of them match two customer rows.
    assert found == 10 + 5 + 5 * 2
    assert summed[0].count() <= 8  # known and unknown products of four customer rows
