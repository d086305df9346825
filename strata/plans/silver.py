"""Silver layer: one cleansed table per bronze feed, no aggregation.

Each ``cleanse_*`` function is a lazy ``DataFrame -> DataFrame`` transform over
the bronze table. Only customers and products shuffle (deduplication and
version dating); the other four are single projections that stay in the scan's
codegen stage. The ``silver_*`` jobs read the feed tables from a folder.
"""

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import DEFAULT_AS_OF
from strata.functions import (
    GENDER_CODES,
    GENDER_WORDS,
    MARITAL_STATUS_CODES,
    PRODUCT_LINE_CODES,
    category_id,
    decode,
    match_key,
    normalize_country,
    null_after,
    parse_yyyymmdd,
    product_number,
    repair_amount,
    repair_price,
    strip_prefix,
    strip_separator,
    strip_spaces,
)
from strata.operators.columns import drop_null_keys, fill_missing
from strata.operators.dedup import dedup_latest
from strata.operators.validity import derive_validity
from strata.sources.tables import read_feed

#: Prefix of customer numbers from the legacy ERP system.
LEGACY_CUSTOMER_PREFIX = "NAS"

CUSTOMER_COLUMNS = ["cst_id", "cst_key", "cst_firstname", "cst_lastname",
                    "cst_marital_status", "cst_gndr", "cst_create_date"]
SALES_COLUMNS = ["sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt",
                 "sls_due_dt", "sls_sales", "sls_quantity", "sls_price"]


def cleanse_customer_attributes(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Trim names of spaces and decode marital status and gender codes.

    ``keep`` names extra columns passed through in front of the customer columns.
    """
    return df.select(
        *keep, "cst_id", "cst_key",
        strip_spaces("cst_firstname").alias("cst_firstname"),
        strip_spaces("cst_lastname").alias("cst_lastname"),
        decode("cst_marital_status", MARITAL_STATUS_CODES).alias("cst_marital_status"),
        decode("cst_gndr", GENDER_CODES).alias("cst_gndr"),
        "cst_create_date",
    )


def cleanse_customers(bronze: DataFrame) -> DataFrame:
    """One row per customer id: the newest record, names trimmed, codes decoded.

    Rows without an id are dropped. NULL create dates lose to any date; ties
    on the date are settled by the remaining columns so reruns are repeatable.
    """
    newest_first = [F.col("cst_create_date").desc_nulls_last()] + [
        F.col(c).desc_nulls_last() for c in CUSTOMER_COLUMNS[1:6]]
    latest = dedup_latest(drop_null_keys(bronze, ["cst_id"]), ["cst_id"], newest_first)
    return cleanse_customer_attributes(latest)


def cleanse_products(bronze: DataFrame) -> DataFrame:
    """Product versions: category id and product number split from the key,
    missing cost as 0, line decoded, validity derived from the next version's start.

    Versions are grouped by the raw key before it is shortened, so a product
    number filed under two categories keeps two histories. Letter case and trailing spaces of
    the key don't matter, as everywhere in the model, and versions without a key form one history.
    """
    tie_break = [F.col(c).asc_nulls_first() for c in ("prd_id", "prd_nm", "prd_cost", "prd_line", "prd_end_dt")]
    dated = fill_missing(derive_validity(bronze, match_key("prd_key"), "prd_start_dt", "_end", tie_break), {"prd_cost": 0})
    return dated.select(
        "prd_id",
        category_id("prd_key").alias("cat_id"),
        product_number("prd_key").alias("prd_key"),
        "prd_nm",
        "prd_cost",
        decode("prd_line", PRODUCT_LINE_CODES).alias("prd_line"),
        F.col("prd_start_dt").cast("date").alias("prd_start_dt"),
        F.col("_end").alias("prd_end_dt"),
    )


def cleanse_sales(bronze: DataFrame, strict_dates: bool = False) -> DataFrame:
    """Order lines: integer dates parsed, amount and price repaired from the raw values.

    Every line is kept. One projection, so it fuses with the scan.
    """
    return bronze.select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id",
        parse_yyyymmdd("sls_order_dt", strict_dates).alias("sls_order_dt"),
        parse_yyyymmdd("sls_ship_dt", strict_dates).alias("sls_ship_dt"),
        parse_yyyymmdd("sls_due_dt", strict_dates).alias("sls_due_dt"),
        repair_amount("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        "sls_quantity",
        repair_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"),
    )


def cleanse_demographics(bronze: DataFrame, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """ERP demographics: legacy ``NAS`` prefix removed once, future birth dates
    cleared, gender spellings standardised. Repeats are kept."""
    return bronze.select(
        strip_prefix("cid", LEGACY_CUSTOMER_PREFIX).alias("cid"),
        null_after("bdate", as_of).alias("bdate"),
        decode("gen", GENDER_WORDS).alias("gen"),
    )


def cleanse_locations(bronze: DataFrame) -> DataFrame:
    """ERP locations: separators removed from customer numbers, country codes named."""
    return bronze.select(
        strip_separator("cid", "-").alias("cid"),
        normalize_country("cntry").alias("cntry"),
    )


def cleanse_categories(bronze: DataFrame) -> DataFrame:
    """The category lookup passes through unchanged."""
    return bronze.select("id", "cat", "subcat", "maintenance")


#: bronze feed name -> silver transform taking (bronze DataFrame, as_of).
SILVER_TRANSFORMS = {
    "crm_cust_info": lambda df, as_of: cleanse_customers(df),
    "crm_prd_info": lambda df, as_of: cleanse_products(df),
    "crm_sales_details": lambda df, as_of: cleanse_sales(df),
    "erp_cust_az12": cleanse_demographics,
    "erp_loc_a101": lambda df, as_of: cleanse_locations(df),
    "erp_px_cat_g1v2": lambda df, as_of: cleanse_categories(df),
}


def silver_customers(spark: SparkSession, source: str) -> DataFrame:
    """Silver CRM customers from the feed tables in ``source``."""
    return cleanse_customers(read_feed(spark, source, "crm_cust_info"))


def silver_products(spark: SparkSession, source: str) -> DataFrame:
    """Silver CRM product versions from the feed tables in ``source``."""
    return cleanse_products(read_feed(spark, source, "crm_prd_info"))


def silver_sales(spark: SparkSession, source: str) -> DataFrame:
    """Silver CRM order lines from the feed tables in ``source``."""
    return cleanse_sales(read_feed(spark, source, "crm_sales_details"))


def silver_demographics(spark: SparkSession, source: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Silver ERP demographics from the feed tables in ``source``."""
    return cleanse_demographics(read_feed(spark, source, "erp_cust_az12"), as_of)


def silver_locations(spark: SparkSession, source: str) -> DataFrame:
    """Silver ERP locations from the feed tables in ``source``."""
    return cleanse_locations(read_feed(spark, source, "erp_loc_a101"))


def silver_categories(spark: SparkSession, source: str) -> DataFrame:
    """Silver ERP category lookup from the feed tables in ``source``."""
    return cleanse_categories(read_feed(spark, source, "erp_px_cat_g1v2"))


# Reference SQL (DuckDB dialect) stating each silver table over the raw feed
# tables; tests compare the Spark jobs against it.

SILVER_CUSTOMERS_SQL = """
SELECT cst_id, cst_key, trim(cst_firstname) AS cst_firstname, trim(cst_lastname) AS cst_lastname,
       CASE upper(trim(cst_marital_status)) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' ELSE 'n/a' END
           AS cst_marital_status,
       CASE upper(trim(cst_gndr)) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'n/a' END AS cst_gndr,
       cst_create_date
FROM (SELECT *, row_number() OVER (
          PARTITION BY cst_id
          ORDER BY cst_create_date DESC NULLS LAST, cst_key DESC NULLS LAST, cst_firstname DESC NULLS LAST,
                   cst_lastname DESC NULLS LAST, cst_marital_status DESC NULLS LAST, cst_gndr DESC NULLS LAST
      ) AS rn
      FROM crm_cust_info WHERE cst_id IS NOT NULL) ranked
WHERE rn = 1
"""

SILVER_PRODUCTS_SQL = """
SELECT prd_id, replace(substring(raw_key, 1, 5), '-', '_') AS cat_id, substring(raw_key, 7) AS prd_key,
       prd_nm, coalesce(prd_cost, 0) AS prd_cost,
       CASE upper(trim(prd_line)) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other Sales'
            WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
       CAST(prd_start_dt AS DATE) AS prd_start_dt,
       CAST(lead(prd_start_dt) OVER (
           PARTITION BY upper(rtrim(raw_key))
           ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST, prd_nm ASC NULLS FIRST,
                    prd_cost ASC NULLS FIRST, prd_line ASC NULLS FIRST, prd_end_dt ASC NULLS FIRST
       ) AS DATE) - 1 AS prd_end_dt
FROM (SELECT *, prd_key AS raw_key FROM crm_prd_info) p
"""

_YMD = "CASE WHEN {c} BETWEEN 10000000 AND 99999999 THEN CAST(try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END"

SILVER_SALES_SQL = f"""
SELECT sls_ord_num, sls_prd_key, sls_cust_id,
       {_YMD.format(c='sls_order_dt')} AS sls_order_dt,
       {_YMD.format(c='sls_ship_dt')} AS sls_ship_dt,
       {_YMD.format(c='sls_due_dt')} AS sls_due_dt,
       CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales != sls_quantity * abs(sls_price)
            THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS sls_sales,
       sls_quantity,
       CASE WHEN sls_price IS NULL OR sls_price <= 0
            THEN CAST(sls_sales // nullif(sls_quantity, 0) AS INTEGER) ELSE sls_price END AS sls_price
FROM crm_sales_details
"""

SILVER_DEMOGRAPHICS_SQL = """
SELECT CASE WHEN starts_with(upper(cid), 'NAS') THEN substring(cid, 4) ELSE cid END AS cid,
       CASE WHEN bdate <= DATE '2025-01-01' THEN bdate END AS bdate,
       CASE upper(trim(gen)) WHEN 'M' THEN 'Male' WHEN 'MALE' THEN 'Male' WHEN 'F' THEN 'Female'
            WHEN 'FEMALE' THEN 'Female' ELSE 'n/a' END AS gen
FROM erp_cust_az12
"""

SILVER_LOCATIONS_SQL = """
SELECT replace(cid, '-', '') AS cid,
       CASE WHEN cntry IS NULL OR trim(cntry) = '' THEN 'n/a'
            WHEN upper(trim(cntry)) = 'DE' THEN 'Germany'
            WHEN upper(trim(cntry)) IN ('US', 'USA') THEN 'United States'
            ELSE cntry END AS cntry
FROM erp_loc_a101
"""

SILVER_CATEGORIES_SQL = "SELECT id, cat, subcat, maintenance FROM erp_px_cat_g1v2"

#: Common table expressions naming every silver table, for composing reference SQL.
SILVER_CTES = f"""
silver_customers AS ({SILVER_CUSTOMERS_SQL}),
silver_products AS ({SILVER_PRODUCTS_SQL}),
silver_sales AS ({SILVER_SALES_SQL}),
silver_demographics AS ({SILVER_DEMOGRAPHICS_SQL}),
silver_locations AS ({SILVER_LOCATIONS_SQL}),
silver_categories AS ({SILVER_CATEGORIES_SQL})
"""
