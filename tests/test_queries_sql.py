"""Each query against its reference SQL, run by DuckDB over the same feed tables.

Runs on the smallest scale and on the deliberately irregular tables (NULLs,
repeated rows and keys), so checks are exercised on data that violates them.
"""

import os

import pytest

from strata.plans import audits, gold, outlook, quality, reports, silver
from tests.compare import assert_same_rows, duck_connection

CASES = {
    "silver_customers": (silver.silver_customers, silver.SILVER_CUSTOMERS_SQL),
    "silver_products": (silver.silver_products, silver.SILVER_PRODUCTS_SQL),
    "silver_sales": (silver.silver_sales, silver.SILVER_SALES_SQL),
    "silver_demographics": (silver.silver_demographics, silver.SILVER_DEMOGRAPHICS_SQL),
    "silver_locations": (silver.silver_locations, silver.SILVER_LOCATIONS_SQL),
    "silver_categories": (silver.silver_categories, silver.SILVER_CATEGORIES_SQL),
    "dim_customer": (gold.dim_customer, gold.DIM_CUSTOMER_SQL),
    "dim_product": (gold.dim_product, gold.DIM_PRODUCT_SQL),
    "fact_sales": (gold.fact_sales, gold.FACT_SALES_SQL),
    "fact_sales_keyed": (gold.fact_sales_keyed, gold.FACT_SALES_KEYED_SQL),
    "revenue_by_category_country": (gold.revenue_by_category_country, gold.REVENUE_BY_CATEGORY_COUNTRY_SQL),
    "quality_report": (quality.quality_report, quality.QUALITY_REPORT_SQL),
    **{name: (getattr(quality, name), sql) for name, sql in quality.CHECK_SQL.items()},
    **{name[:-4].lower(): (getattr(module, name[:-4].lower()), getattr(module, name))
       for module in (reports, audits, outlook) for name in dir(module) if name.endswith("_SQL") and not name.startswith("_")},
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    return folder, duck_connection(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, tables, name):
    folder, con = tables
    job, sql = CASES[name]
    assert_same_rows(job(spark, folder), con, sql)
