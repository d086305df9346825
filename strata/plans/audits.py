"""Audits of the feeds and layers: repeats, conflicts, unmatched lookups, limits, reconciliation,
plus order-level and version-level views of the sales lines."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import DEFAULT_AS_OF
from strata.functions import NOT_AVAILABLE, match_key, month_start, parse_yyyymmdd, repair_amount
from strata.operators.joins import salted_left_join
from strata.plans import gold, silver
from strata.sources.schemas import BRONZE_SCHEMAS, FEEDS, TEXT_LIMIT
from strata.sources.tables import read_feed


def duplicate_sales_lines(spark: SparkSession, source: str) -> DataFrame:
    """Raw order lines delivered more than once, identical in all columns, with their copy count."""
    bronze = read_feed(spark, source, "crm_sales_details")
    counts = bronze.groupBy(*bronze.columns).agg(F.count(F.lit(1)).alias("copies"))
    return counts.where(F.col("copies") > 1)


def conflicting_erp_rows(spark: SparkSession, source: str) -> DataFrame:
    """Cleansed ERP customer numbers with more than one demographics or location row,
    with the number of rows and of differing variants."""
    demo = silver.silver_demographics(spark, source).groupBy("cid").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct(F.struct("bdate", "gen")).alias("variant_count"))
    loc = silver.silver_locations(spark, source).groupBy("cid").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct(F.struct("cntry")).alias("variant_count"))
    both = demo.select(F.lit("demographics").alias("source"), "*").unionByName(
        loc.select(F.lit("locations").alias("source"), "*"))
    return both.where(F.col("row_count") > 1)


def reconcile_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Revenue of each order month from the raw feed to the gold fact, and what changes it on the way.

    ``source_revenue + repair_effect + fanout_effect = gold_revenue``. The fan-out effect is revenue counted again
    because a line matches several dimension rows. Two more columns say how much revenue comes from repeated lines
    (all but one of each set of equal raw lines) and from fact rows without a customer or product.
    """
    bronze = read_feed(spark, source, "crm_sales_details")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    copies = bronze.groupBy(*bronze.columns).agg(F.count(F.lit(1)).alias("copies")).withColumn(
        "repaired", repair_amount("sls_sales", "sls_quantity", "sls_price"))
    feed = copies.groupBy(month_start(parse_yyyymmdd("sls_order_dt")).alias("month")).agg(
        total(F.col("copies") * F.col("sls_sales")).alias("source_revenue"),
        total(F.col("copies") * F.col("repaired")).alias("silver_revenue"),
        total((F.col("copies") - 1) * F.col("repaired")).alias("repeated_revenue"))

    known = F.lit(True).alias("known")
    star = gold.Star(gold.customer_dimension_rows(spark, source).select("customer_id", known),
                     gold.product_dimension_rows(spark, source).select("product_number", known),
                     silver.silver_sales(spark, source))
    lines = star.line_totals(month_start("sls_order_dt").alias("month"), customer_cols=["known"], product_cols=["known"])
    matched = F.col("c_known").isNotNull() & F.col("p_known").isNotNull()
    fact = lines.groupBy("month").agg(total("revenue").alias("gold_revenue"),
                                      total(F.when(~matched, F.col("revenue"))).alias("unmatched_revenue"))
    # Both sides have one row a month, and every month of one is in the other.
    both = feed.join(fact.withColumnRenamed("month", "_month"), F.col("month").eqNullSafe(F.col("_month")))
    return both.select(
        "month", "source_revenue", (F.col("silver_revenue") - F.col("source_revenue")).alias("repair_effect"),
        (F.col("gold_revenue") - F.col("silver_revenue")).alias("fanout_effect"), "gold_revenue", "repeated_revenue",
        "unmatched_revenue")


def unmatched_categories(spark: SparkSession, source: str) -> DataFrame:
    """Category ids derived from product keys with no lookup row, and how many product rows use each."""
    products = silver.silver_products(spark, source).withColumn("_k", match_key("cat_id"))
    lookup = silver.silver_categories(spark, source).select(match_key("id").alias("_k"))
    missing = products.join(lookup, "_k", "left_anti")
    return missing.groupBy("cat_id").agg(F.count(F.lit(1)).alias("product_rows"))


def enforce_text_limits(spark: SparkSession, source: str, limit: int = TEXT_LIMIT) -> DataFrame:
    """Every text value in the feeds longer than the declared column limit.

    One scan per feed: rows with any long value are expanded into one row per
    offending column.
    """
    parts = []
    for name in FEEDS:
        cols = [f.name for f in BRONZE_SCHEMAS[name].fields if f.dataType.typeName() == "string"]
        df = read_feed(spark, source, name)
        cells = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"),
                     F.char_length(c).cast("int").alias("value_length")) for c in cols]))
        any_long = reduce(lambda a, b: a | b, [F.coalesce(F.char_length(c) > limit, F.lit(False)) for c in cols])
        parts.append(df.where(any_long).select(cells.alias("cell")).select(
            F.lit(name).alias("table_name"), "cell.column_name", "cell.value", "cell.value_length"))
    return reduce(DataFrame.unionByName, parts).where(F.col("value_length") > limit)


def layer_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Rows per feed in bronze and in silver, and how many cleansing removed."""
    parts = []
    for name in FEEDS:
        bronze = read_feed(spark, source, name)
        silver_df = silver.SILVER_TRANSFORMS[name](bronze, DEFAULT_AS_OF)
        for layer, df in (("bronze", bronze), ("silver", silver_df)):
            parts.append(df.agg(F.count(F.lit(1)).alias("n")).select(
                F.lit(name).alias("table_name"), F.lit(layer).alias("layer"), "n"))
    counts = reduce(DataFrame.unionByName, parts)
    rows = counts.groupBy("table_name").agg(
        F.sum(F.when(F.col("layer") == "bronze", F.col("n"))).alias("bronze_rows"),
        F.sum(F.when(F.col("layer") == "silver", F.col("n"))).alias("silver_rows"))
    return rows.withColumn("removed_rows", F.col("bronze_rows") - F.col("silver_rows"))


def order_summary(spark: SparkSession, source: str) -> DataFrame:
    """One row per order: lines, units, revenue, customer, order date and days to first shipment."""
    s = silver.silver_sales(spark, source)
    rows = s.groupBy("sls_ord_num").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sls_quantity").cast("long").alias("units"),
        F.sum("sls_sales").cast("long").alias("revenue"), F.min("sls_cust_id").alias("customer_id"),
        F.min("sls_order_dt").alias("order_date"), F.min("sls_ship_dt").alias("first_ship_date"))
    return rows.withColumn("days_to_ship", F.datediff("first_ship_date", "order_date"))


def sales_at_product_version(spark: SparkSession, source: str) -> DataFrame:
    """Each sales line with the product version valid on its order date, its cost and the margin.

    An equi-join on the product key with the validity range as a join condition,
    so versions pair with lines inside the join rather than after an expansion;
    products with a large share of lines are salted over several tasks.
    """
    s = silver.silver_sales(spark, source).withColumn("_k", match_key("sls_prd_key"))
    v = silver.silver_products(spark, source).select(
        match_key("prd_key").alias("_vk"), "prd_id", "prd_cost", "prd_start_dt", "prd_end_dt")
    d = F.col("sls_order_dt")
    in_range = (F.col("prd_start_dt") <= d) & (F.col("prd_end_dt").isNull() | (F.col("prd_end_dt") >= d))
    rows = salted_left_join(s, v, "_k", "_vk", extra=in_range)
    margin = F.col("sls_sales").cast("long") - F.col("sls_quantity").cast("long") * F.col("prd_cost")
    return rows.select("sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_sales", "sls_quantity",
                       "prd_id", "prd_cost", margin.alias("margin"))


#: Customer dimension attributes profiled for completeness.
PROFILED_CUSTOMER_ATTRIBUTES = ["firstname", "last_name", "country", "marital_status", "gender", "birthday"]


def customer_profile_completeness(spark: SparkSession, source: str) -> DataFrame:
    """Per customer-dimension attribute: rows whose value is unknown and their share.

    A value is unknown when it is NULL, blank after trimming spaces, or ``n/a``.
    All attributes are counted in one pass over the dimension rows.
    """
    dim = gold.customer_dimension_rows(spark, source)
    types = dict(dim.dtypes)

    def unknown(c: str):
        if types[c] != "string":
            return F.col(c).isNull()
        return F.col(c).isNull() | (F.trim(c) == "") | (F.col(c) == NOT_AVAILABLE)

    counts = dim.agg(F.count(F.lit(1)).alias("total_rows"),
                     *[F.count_if(unknown(c)).alias(c) for c in PROFILED_CUSTOMER_ATTRIBUTES])
    pairs = [F.struct(F.lit(c).alias("attribute"), F.col(c).alias("unknown_rows")) for c in PROFILED_CUSTOMER_ATTRIBUTES]
    rows = counts.select("total_rows", F.explode(F.array(*pairs)).alias("p"))
    return rows.select("p.attribute", "p.unknown_rows", "total_rows",
                       F.when(F.col("total_rows") > 0, F.col("p.unknown_rows") / F.col("total_rows")).alias("unknown_share"))


# Reference SQL (DuckDB dialect) over the raw feed tables and the silver CTEs.

def _silver(body: str) -> str:
    return "WITH " + silver.SILVER_CTES + body


DUPLICATE_SALES_LINES_SQL = (
    "SELECT " + ", ".join(silver.SALES_COLUMNS) + ", count(*) AS copies FROM crm_sales_details GROUP BY "
    + ", ".join(silver.SALES_COLUMNS) + " HAVING count(*) > 1")

CONFLICTING_ERP_ROWS_SQL = _silver("""
SELECT 'demographics' AS source, cid, count(*) AS row_count, count(DISTINCT struct_pack(b := bdate, g := gen))
       AS variant_count
FROM silver_demographics GROUP BY cid HAVING count(*) > 1
UNION ALL
SELECT 'locations' AS source, cid, count(*) AS row_count, count(DISTINCT struct_pack(c := cntry)) AS variant_count
FROM silver_locations GROUP BY cid HAVING count(*) > 1""")

UNMATCHED_CATEGORIES_SQL = _silver("""
SELECT cat_id, count(*) AS product_rows FROM silver_products p
WHERE NOT EXISTS (SELECT 1 FROM silver_categories c WHERE upper(rtrim(c.id)) = upper(rtrim(p.cat_id)))
GROUP BY cat_id""")

ENFORCE_TEXT_LIMITS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, '{f.name}' AS column_name, {f.name} AS value, "
    f"CAST(length({f.name}) AS INTEGER) AS value_length FROM {name} WHERE length({f.name}) > {TEXT_LIMIT}"
    for name in FEEDS for f in BRONZE_SCHEMAS[name].fields if f.dataType.typeName() == "string")

_SILVER_NAMES = {"crm_cust_info": "silver_customers", "crm_prd_info": "silver_products",
                 "crm_sales_details": "silver_sales", "erp_cust_az12": "silver_demographics",
                 "erp_loc_a101": "silver_locations", "erp_px_cat_g1v2": "silver_categories"}

LAYER_RECONCILIATION_SQL = _silver(" SELECT table_name, bronze_rows, silver_rows, bronze_rows - silver_rows AS "
                                   "removed_rows FROM (" + " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS bronze_rows, "
    f"(SELECT count(*) FROM {_SILVER_NAMES[name]}) AS silver_rows" for name in FEEDS) + ")")

ORDER_SUMMARY_SQL = _silver("""
SELECT sls_ord_num, count(*) AS lines, CAST(sum(sls_quantity) AS BIGINT) AS units,
       CAST(sum(sls_sales) AS BIGINT) AS revenue, min(sls_cust_id) AS customer_id, min(sls_order_dt) AS order_date,
       min(sls_ship_dt) AS first_ship_date, CAST(min(sls_ship_dt) - min(sls_order_dt) AS INTEGER) AS days_to_ship
FROM silver_sales GROUP BY sls_ord_num""")

SALES_AT_PRODUCT_VERSION_SQL = _silver("""
SELECT s.sls_ord_num, s.sls_prd_key, s.sls_order_dt, s.sls_sales, s.sls_quantity, p.prd_id, p.prd_cost,
       CAST(s.sls_sales AS BIGINT) - CAST(s.sls_quantity AS BIGINT) * p.prd_cost AS margin
FROM silver_sales s
LEFT JOIN silver_products p ON upper(rtrim(s.sls_prd_key)) = upper(rtrim(p.prd_key))
     AND p.prd_start_dt <= s.sls_order_dt AND (p.prd_end_dt IS NULL OR p.prd_end_dt >= s.sls_order_dt)""")

CUSTOMER_PROFILE_COMPLETENESS_SQL = gold.GOLD_CTES + " SELECT attribute, unknown_rows, " \
    "total_rows, CASE WHEN total_rows > 0 THEN unknown_rows / total_rows END AS unknown_share FROM (" + " UNION ALL ".join(
        f"SELECT '{c}' AS attribute, count(*) FILTER (WHERE {c} IS NULL"
        + ("" if c == "birthday" else f" OR trim({c}) = '' OR {c} = 'n/a'")
        + f") AS unknown_rows, count(*) AS total_rows FROM customer_rows" for c in PROFILED_CUSTOMER_ATTRIBUTES) + ")"

_RAW_COLUMNS = ", ".join(BRONZE_SCHEMAS["crm_sales_details"].fieldNames())
_RAW_AND_SILVER = silver.SILVER_SALES_SQL.replace(
    "FROM crm_sales_details",
    f", sls_sales AS raw_sales, row_number() OVER (PARTITION BY {_RAW_COLUMNS}) AS copy FROM crm_sales_details")

RECONCILE_REVENUE_SQL = gold.GOLD_CTES + f""", feed AS (
    SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS month, coalesce(sum(raw_sales), 0) AS source,
           coalesce(sum(sls_sales), 0) AS silver, coalesce(sum(sls_sales) FILTER (copy > 1), 0) AS repeated
    FROM ({_RAW_AND_SILVER}) GROUP BY 1
), fact AS (
    SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS month, coalesce(sum(sls_sales), 0) AS gold,
           coalesce(sum(sls_sales) FILTER (c_customer_id IS NULL OR p_product_number IS NULL), 0) AS unmatched
    FROM star_lines GROUP BY 1
)
SELECT month, CAST(source AS BIGINT) AS source_revenue, CAST(silver - source AS BIGINT) AS repair_effect,
       CAST(gold - silver AS BIGINT) AS fanout_effect, CAST(gold AS BIGINT) AS gold_revenue,
       CAST(repeated AS BIGINT) AS repeated_revenue, CAST(unmatched AS BIGINT) AS unmatched_revenue
FROM (SELECT feed.*, gold, unmatched FROM feed JOIN fact ON feed.month IS NOT DISTINCT FROM fact.month)"""
