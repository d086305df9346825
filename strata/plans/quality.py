"""Warehouse data-quality checks over silver and gold, and the combined report.

Each ``check_*`` / ``*_domain`` job returns the rows its rule finds. The
report counts them all in one Spark job: row rules on the same table are
fused into a single aggregation per table, so each table is scanned once for them.
"""

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import DEFAULT_AS_OF
from strata.functions import match_key
from strata.operators import quality as q
from strata.plans import gold, silver
from strata.sources.storage import materialize
from strata.sources.tables import read_feed

#: Oldest plausible birth date.
EARLIEST_BIRTHDATE = _dt.date(1924, 1, 1)



def check_customer_id_keys(spark: SparkSession, source: str) -> DataFrame:
    """Customer ids in silver customers that are NULL or repeated."""
    return q.check_primary_key(silver.silver_customers(spark, source), "cst_id")


def check_customer_key_spaces(spark: SparkSession, source: str) -> DataFrame:
    """Silver customer numbers with leading or trailing spaces."""
    return q.check_outer_spaces(silver.silver_customers(spark, source), ["cst_key"], ["cst_key"])


def customer_marital_domain(spark: SparkSession, source: str) -> DataFrame:
    """Distinct marital status values in silver customers."""
    return q.profile_domain(silver.silver_customers(spark, source), "cst_marital_status")


def check_product_id_keys(spark: SparkSession, source: str) -> DataFrame:
    """Product version ids in silver products that are NULL or repeated."""
    return q.check_primary_key(silver.silver_products(spark, source), "prd_id")


def check_product_name_spaces(spark: SparkSession, source: str) -> DataFrame:
    """Silver product names with leading or trailing spaces."""
    return q.check_outer_spaces(silver.silver_products(spark, source), ["prd_nm"], ["prd_nm"])


def check_product_cost(spark: SparkSession, source: str) -> DataFrame:
    """Silver product costs that are negative or missing."""
    return q.check_non_negative(silver.silver_products(spark, source), "prd_cost")


def product_line_domain(spark: SparkSession, source: str) -> DataFrame:
    """Distinct product line values in silver products."""
    return q.profile_domain(silver.silver_products(spark, source), "prd_line")


def check_product_date_order(spark: SparkSession, source: str) -> DataFrame:
    """Silver product versions whose end date falls before their start date."""
    return q.check_validity_range(silver.silver_products(spark, source), "prd_start_dt", "prd_end_dt")


def check_bronze_due_dates(spark: SparkSession, source: str) -> DataFrame:
    """Raw integer due dates that are not positive, not eight digits, or out of range."""
    return q.check_int_dates(read_feed(spark, source, "crm_sales_details"), "sls_due_dt")


def check_sales_date_order(spark: SparkSession, source: str) -> DataFrame:
    """Silver sales lines ordered after their ship or due date."""
    return q.check_date_order(silver.silver_sales(spark, source), "sls_order_dt", ["sls_ship_dt", "sls_due_dt"])


def check_sales_amounts(spark: SparkSession, source: str) -> DataFrame:
    """Distinct inconsistent, missing or non-positive (amount, quantity, price) triples."""
    return q.check_amount(silver.silver_sales(spark, source), "sls_sales", "sls_quantity", "sls_price")


def check_birthdate_range(spark: SparkSession, source: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Distinct silver birth dates before 1924-01-01 or after the run date."""
    return q.check_date_range(silver.silver_demographics(spark, source, as_of), "bdate", EARLIEST_BIRTHDATE, as_of)


def gender_domain(spark: SparkSession, source: str) -> DataFrame:
    """Distinct gender values in silver demographics."""
    return q.profile_domain(silver.silver_demographics(spark, source), "gen")


def country_domain(spark: SparkSession, source: str) -> DataFrame:
    """Distinct country values in silver locations, in code-point order."""
    return q.profile_domain(silver.silver_locations(spark, source), "cntry").orderBy("cntry")


def check_category_spaces(spark: SparkSession, source: str) -> DataFrame:
    """Silver category rows with outer spaces in category, subcategory or maintenance."""
    df = silver.silver_categories(spark, source)
    return q.check_outer_spaces(df, ["cat", "subcat", "maintenance"], df.columns)


def maintenance_domain(spark: SparkSession, source: str) -> DataFrame:
    """Distinct maintenance flag values in silver categories."""
    return q.profile_domain(silver.silver_categories(spark, source), "maintenance")


def check_customer_key_unique(spark: SparkSession, source: str) -> DataFrame:
    """Customer surrogate keys that occur more than once."""
    return q.check_unique(gold.dim_customer(spark, source), "customer_key")


def check_product_key_unique(spark: SparkSession, source: str) -> DataFrame:
    """Product surrogate keys that occur more than once."""
    return q.check_unique(gold.dim_product(spark, source), "product_key")


def _unmatched(keys: DataFrame, dimension: DataFrame, key: Column, flag: str) -> DataFrame:
    """The distinct ``keys`` (one column) that no row of ``dimension`` has, with a true column ``flag``."""
    name = keys.columns[0]
    missing = keys.where(F.col(name).isNotNull()).distinct().join(dimension.select(key.alias(name)), name, "left_anti")
    return materialize(missing.withColumn(flag, F.lit(True)), "unmatched_keys")


def fact_reference_violations(star: gold.Star) -> DataFrame:
    """Fact rows without a customer or product key; the keys come from the dimensions, so any other one exists there.

    Only sales lines with an unmatched key become fact rows. These keys are few, so sound lines needn't be shuffled.
    """
    sales = star.sales.withColumns({"_c": F.col("sls_cust_id"), "_p": match_key("sls_prd_key")})
    customers = _unmatched(sales.select("_c"), star.dim_customer, F.col("customer_id"), "_no_customer")
    products = _unmatched(sales.select("_p"), star.dim_product, match_key("product_number"), "_no_product")
    lines = sales.join(customers, "_c", "left").join(products, "_p", "left").where(
        "_c IS NULL OR _p IS NULL OR _no_customer OR _no_product").select(*star.sales.columns)
    return star.fact_sales_keyed(lines).where(F.col("customer_key").isNull() | F.col("product_key").isNull()).select(
        "order_number", "customer_key", "product_key", "sales_amount")


def fact_reference_count(star: gold.Star) -> DataFrame:
    """The number of keyed fact rows with a missing customer or product key.

    Counted from summed lines (see :meth:`strata.plans.gold.Star.line_totals`): keys come from the
    dimensions themselves, so a row violates exactly when a key is NULL, and the
    join fan-out is carried by the summed line counts.
    """
    # Only whether a key is there matters. Sums for every customer and product would be almost as many as the lines.
    keyed = gold.Star(star.dim_customer.select("customer_id", F.col("customer_key").isNotNull().alias("keyed")),
                      star.dim_product.select("product_number", F.col("product_key").isNotNull().alias("keyed")), star.sales)
    totals = keyed.line_totals(customer_cols=["keyed"], product_cols=["keyed"])
    missing = ~(F.coalesce("c_keyed", F.lit(False)) & F.coalesce("p_keyed", F.lit(False)))
    return totals.agg(F.coalesce(F.sum(F.when(missing, F.col("lines"))), F.lit(0)).alias("violations")).select(
        F.lit("check_fact_references").alias("check_name"), "violations")


def check_fact_references(spark: SparkSession, source: str) -> DataFrame:
    """Keyed fact rows whose customer or product is missing from its dimension."""
    return fact_reference_violations(gold.star_from_feeds(spark, source))


def check_customer_fanout(spark: SparkSession, source: str) -> DataFrame:
    """Customer ids on more than one dimension row because ERP rows repeat."""
    return q.check_unique(gold.customer_dimension_rows(spark, source), "customer_id", "row_count")


def check_product_number_unique(spark: SparkSession, source: str) -> DataFrame:
    """Product numbers with more than one current dimension row."""
    return q.check_unique(gold.product_dimension_rows(spark, source), "product_number", "row_count")


def _row_count(name: str, df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(name).alias("check_name"), "violations")


def quality_report_from(bronze_sales: DataFrame, customers: DataFrame, products: DataFrame, sales: DataFrame,
                        demographics: DataFrame, locations: DataFrame, categories: DataFrame, star: gold.Star,
                        as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """All checks as ``(check_name, table_name, violations, status)`` rows."""
    parts = [
        q.count_rules(customers, {"check_customer_key_spaces": q.outer_spaces_rule(["cst_key"])}),
        _row_count("check_customer_id_keys", q.check_primary_key(customers, "cst_id")),
        _row_count("customer_marital_domain", q.profile_domain(customers, "cst_marital_status")),
        q.count_rules(products, {
            "check_product_name_spaces": q.outer_spaces_rule(["prd_nm"]),
            "check_product_cost": q.negative_or_missing_rule("prd_cost"),
            "check_product_date_order": q.ends_before_start_rule("prd_start_dt", "prd_end_dt"),
        }),
        _row_count("check_product_id_keys", q.check_primary_key(products, "prd_id")),
        _row_count("product_line_domain", q.profile_domain(products, "prd_line")),
        q.count_rules(bronze_sales, {"check_bronze_due_dates": q.bad_int_date_rule("sls_due_dt", 19000101, 20500101)}),
        q.count_rules(sales, {"check_sales_date_order": q.date_order_rule("sls_order_dt", ["sls_ship_dt", "sls_due_dt"])}),
        _row_count("check_sales_amounts", q.check_amount(sales, "sls_sales", "sls_quantity", "sls_price")),
        _row_count("check_birthdate_range", q.check_date_range(demographics, "bdate", EARLIEST_BIRTHDATE, as_of)),
        _row_count("gender_domain", q.profile_domain(demographics, "gen")),
        _row_count("country_domain", q.profile_domain(locations, "cntry")),
        q.count_rules(categories, {"check_category_spaces": q.outer_spaces_rule(["cat", "subcat", "maintenance"])}),
        _row_count("maintenance_domain", q.profile_domain(categories, "maintenance")),
        _row_count("check_customer_key_unique", q.check_unique(star.dim_customer, "customer_key")),
        _row_count("check_product_key_unique", q.check_unique(star.dim_product, "product_key")),
        fact_reference_count(star),
        _row_count("check_customer_fanout", q.check_unique(star.dim_customer, "customer_id")),
        _row_count("check_product_number_unique", q.check_unique(star.dim_product, "product_number")),
    ]
    counts = reduce(DataFrame.unionByName, parts)
    tables = F.create_map(*[F.lit(x) for pair in CHECK_TABLES.items() for x in pair])
    status = (F.when(F.col("check_name").isin(*LISTINGS), F.lit("info"))
              .when(F.col("violations") == 0, F.lit("pass")).otherwise(F.lit("fail")))
    return counts.select("check_name", tables[F.col("check_name")].alias("table_name"),
                         F.col("violations").cast("long").alias("violations"), status.alias("status"))


def quality_report(spark: SparkSession, source: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every check over the warehouse built from the feeds in ``source``."""
    customers = silver.silver_customers(spark, source)
    products = silver.silver_products(spark, source)
    sales = silver.silver_sales(spark, source)
    demographics = silver.silver_demographics(spark, source, as_of)
    locations = silver.silver_locations(spark, source)
    categories = silver.silver_categories(spark, source)
    star = gold.build_star(customers, products, sales, demographics, locations, categories)
    return quality_report_from(read_feed(spark, source, "crm_sales_details"), customers, products, sales,
                               demographics, locations, categories, star, as_of)


#: Check name -> the object it reads.
CHECK_TABLES = {
    "check_customer_id_keys": "silver_customers",
    "check_customer_key_spaces": "silver_customers",
    "customer_marital_domain": "silver_customers",
    "check_product_id_keys": "silver_products",
    "check_product_name_spaces": "silver_products",
    "check_product_cost": "silver_products",
    "product_line_domain": "silver_products",
    "check_product_date_order": "silver_products",
    "check_bronze_due_dates": "crm_sales_details",
    "check_sales_date_order": "silver_sales",
    "check_sales_amounts": "silver_sales",
    "check_birthdate_range": "silver_demographics",
    "gender_domain": "silver_demographics",
    "country_domain": "silver_locations",
    "check_category_spaces": "silver_categories",
    "maintenance_domain": "silver_categories",
    "check_customer_key_unique": "dim_customer",
    "check_product_key_unique": "dim_product",
    "check_fact_references": "fact_sales_keyed",
    "check_customer_fanout": "dim_customer",
    "check_product_number_unique": "dim_product",
}

#: Checks that list values rather than report violations.
LISTINGS = ("customer_marital_domain", "product_line_domain", "gender_domain", "country_domain",
            "maintenance_domain")


# Reference SQL (DuckDB dialect): each check's query over the silver and gold CTEs.
CHECK_QUERIES_SQL = {
    "check_customer_id_keys": "SELECT cst_id, count(*) AS row_count FROM silver_customers GROUP BY cst_id "
                              "HAVING count(*) > 1 OR cst_id IS NULL",
    "check_customer_key_spaces": "SELECT cst_key FROM silver_customers WHERE cst_key != trim(cst_key)",
    "customer_marital_domain": "SELECT DISTINCT cst_marital_status FROM silver_customers",
    "check_product_id_keys": "SELECT prd_id, count(*) AS row_count FROM silver_products GROUP BY prd_id "
                             "HAVING count(*) > 1 OR prd_id IS NULL",
    "check_product_name_spaces": "SELECT prd_nm FROM silver_products WHERE prd_nm != trim(prd_nm)",
    "check_product_cost": "SELECT prd_cost FROM silver_products WHERE prd_cost < 0 OR prd_cost IS NULL",
    "product_line_domain": "SELECT DISTINCT prd_line FROM silver_products",
    "check_product_date_order": "SELECT * FROM silver_products WHERE prd_end_dt < prd_start_dt",
    "check_bronze_due_dates": "SELECT nullif(sls_due_dt, 0) AS sls_due_dt FROM crm_sales_details "
                              "WHERE sls_due_dt <= 0 OR length(CAST(sls_due_dt AS VARCHAR)) != 8 "
                              "OR sls_due_dt > 20500101 OR sls_due_dt < 19000101",
    "check_sales_date_order": "SELECT * FROM silver_sales WHERE sls_order_dt > sls_ship_dt "
                              "OR sls_order_dt > sls_due_dt",
    "check_sales_amounts": "SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM silver_sales "
                           "WHERE sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL "
                           "OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0 "
                           "OR sls_sales != sls_quantity * sls_price",
    "check_birthdate_range": "SELECT DISTINCT bdate FROM silver_demographics "
                             "WHERE bdate < DATE '1924-01-01' OR bdate > DATE '2025-01-01'",
    "gender_domain": "SELECT DISTINCT gen FROM silver_demographics",
    "country_domain": "SELECT DISTINCT cntry FROM silver_locations ORDER BY cntry",
    "check_category_spaces": "SELECT id, cat, subcat, maintenance FROM silver_categories "
                             "WHERE cat != trim(cat) OR subcat != trim(subcat) OR maintenance != trim(maintenance)",
    "maintenance_domain": "SELECT DISTINCT maintenance FROM silver_categories",
    "check_customer_key_unique": "SELECT customer_key, count(*) AS duplicate_count FROM dim_customer "
                                 "GROUP BY customer_key HAVING count(*) > 1",
    "check_product_key_unique": "SELECT product_key, count(*) AS duplicate_count FROM dim_product "
                                "GROUP BY product_key HAVING count(*) > 1",
    "check_fact_references": "SELECT sls_ord_num AS order_number, c_customer_key AS customer_key, "
                             "p_product_key AS product_key, sls_sales AS sales_amount FROM star_lines "
                             "WHERE c_customer_key IS NULL OR p_product_key IS NULL "
                             "OR c_customer_key NOT IN (SELECT customer_key FROM dim_customer) "
                             "OR p_product_key NOT IN (SELECT product_key FROM dim_product)",
    "check_customer_fanout": "SELECT customer_id, count(*) AS row_count FROM dim_customer "
                             "GROUP BY customer_id HAVING count(*) > 1",
    "check_product_number_unique": "SELECT product_number, count(*) AS row_count FROM dim_product "
                                   "GROUP BY product_number HAVING count(*) > 1",
}

#: Full reference SQL per check.
CHECK_SQL = {name: gold.GOLD_CTES + body for name, body in CHECK_QUERIES_SQL.items()}

QUALITY_REPORT_SQL = gold.GOLD_CTES + "SELECT check_name, table_name, violations, CASE WHEN kind = 'info' " \
    "THEN 'info' WHEN violations = 0 THEN 'pass' ELSE 'fail' END AS status FROM (" + " UNION ALL ".join(
        f"SELECT '{name}' AS check_name, '{CHECK_TABLES[name]}' AS table_name, "
        f"(SELECT count(*) FROM ({body})) AS violations, "
        f"'{'info' if name in LISTINGS else 'check'}' AS kind"
        for name, body in CHECK_QUERIES_SQL.items()) + ")"
