"""Gold layer: customer and product dimensions and the sales fact.

Dimensions carry dense surrogate keys numbered by :func:`dense_key`, so they
are materialised (checkpointed) when built; the fact is a lazy join of silver
sales to both dimensions on natural keys. Reports that only need dimension
attributes use :meth:`Star.line_totals`, which sums the sales lines before anything
is shuffled, so hot customers and products cannot skew a join.
"""

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import DEFAULT_AS_OF
from strata.functions import NOT_AVAILABLE, match_key, prefer_source
from strata.operators.columns import project_rename
from strata.operators.joins import hot_keys_of, loose_left_join, salted_left_join, salted_loose_left_join
from strata.operators.keys import dense_key
from strata.operators.validity import current_versions
from strata.plans import silver
from strata.sources.storage import materialize

DIM_CUSTOMER_COLUMNS = ["customer_key", "customer_id", "customer_number", "firstname", "country",
                        "last_name", "marital_status", "gender", "birthday", "create_date"]
DIM_PRODUCT_COLUMNS = ["product_key", "product_id", "product_number", "product_name", "category_id",
                       "category", "subcategory", "maintenance", "cost", "product_line", "start_date"]
FACT_COLUMNS = ["order_number", "product_number", "customer_id", "order_date", "ship_date",
                "due_date", "sales_amount", "quantity", "price"]
FACT_KEYED_COLUMNS = ["order_number", "product_key", "customer_key", "order_date", "shipping_date",
                      "due_date", "sales_amount", "quantity", "price"]


#: Source column -> business name of the customer dimension, in column order.
CUSTOMER_NAMES = {"cst_id": "customer_id", "cst_key": "customer_number", "cst_firstname": "firstname",
                  "cntry": "country", "cst_lastname": "last_name", "cst_marital_status": "marital_status",
                  "_gender": "gender", "bdate": "birthday", "cst_create_date": "create_date"}

#: Source column -> business name of the product dimension, in column order.
PRODUCT_NAMES = {"prd_id": "product_id", "prd_key": "product_number", "prd_nm": "product_name",
                 "cat_id": "category_id", "cat": "category", "subcat": "subcategory", "maintenance": "maintenance",
                 "prd_cost": "cost", "prd_line": "product_line", "prd_start_dt": "start_date"}


def _asc(cols) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def customer_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Silver customers enriched with ERP birth date, gender fallback and country.

    Every matching ERP row yields a row, so repeated ERP customer numbers
    multiply customers; the fan-out check reports them.
    """
    demo = demographics.select(F.col("cid").alias("_demo_cid"), "bdate", "gen")
    loc = locations.select(F.col("cid").alias("_loc_cid"), "cntry")
    rows = loose_left_join(customers, demo, "cst_key", "_demo_cid")
    rows = loose_left_join(rows, loc, "cst_key", "_loc_cid")
    gender = prefer_source("cst_gndr", "gen", NOT_AVAILABLE)
    return project_rename(rows.withColumn("_gender", gender), CUSTOMER_NAMES)


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions with category, subcategory and maintenance flag."""
    rows = loose_left_join(current_versions(products, "prd_end_dt"), categories, "cat_id", "id")
    return project_rename(rows, PRODUCT_NAMES)


def key_customers(rows: DataFrame) -> DataFrame:
    """Number customer rows 1..N by customer id (ties settled by the other columns)."""
    order = _asc(DIM_CUSTOMER_COLUMNS[1:])
    return dense_key(rows, order, "customer_key").select(*DIM_CUSTOMER_COLUMNS)


def key_products(rows: DataFrame) -> DataFrame:
    """Number product rows 1..N by start date (ties settled by the other columns)."""
    order = _asc(["start_date", "product_number", "product_id", "category_id", "product_name",
                  "category", "subcategory", "maintenance", "cost", "product_line"])
    return dense_key(rows, order, "product_key").select(*DIM_PRODUCT_COLUMNS)


@dataclass
class Star:
    """The gold star schema of one run: keyed dimensions and silver sales lines."""

    dim_customer: DataFrame
    dim_product: DataFrame
    sales: DataFrame

    def lines(self, some: DataFrame | None = None) -> DataFrame:
        """Every sales line, or only ``some`` of them, joined to every matching customer and product row.

        Columns: the silver line, plus ``c_*`` and ``p_*`` dimension columns that
        are NULL when nothing matched.
        """
        cust = self.dim_customer.select([F.col(c).alias("c_" + c) for c in self.dim_customer.columns])
        prod = self.dim_product.select([F.col(c).alias("p_" + c) for c in self.dim_product.columns])
        # A wholesale customer or a best-seller may hold a large part of all lines, so hot keys are salted.
        hot = hot_keys_of(self.sales, {"customer": F.col("sls_cust_id"), "product": match_key("sls_prd_key")})
        rows = salted_left_join(self.sales if some is None else some, cust, "sls_cust_id", "c_customer_id", hot["customer"])
        return salted_loose_left_join(rows, prod, "sls_prd_key", "p_product_number", hot["product"])

    def fact_sales(self) -> DataFrame:
        """Order-line fact with natural keys taken from the matched dimension rows."""
        return self.lines().select(
            F.col("sls_ord_num").alias("order_number"),
            F.col("p_product_number").alias("product_number"),
            F.col("c_customer_id").alias("customer_id"),
            F.col("sls_order_dt").alias("order_date"),
            F.col("sls_ship_dt").alias("ship_date"),
            F.col("sls_due_dt").alias("due_date"),
            F.col("sls_sales").alias("sales_amount"),
            F.col("sls_quantity").alias("quantity"),
            F.col("sls_price").alias("price"),
        )

    def fact_sales_keyed(self, some: DataFrame | None = None) -> DataFrame:
        """Order-line fact carrying the dimensions' surrogate keys, of all sales lines or ``some`` of them."""
        return self.lines(some).select(
            F.col("sls_ord_num").alias("order_number"),
            F.col("p_product_key").alias("product_key"),
            F.col("c_customer_key").alias("customer_key"),
            F.col("sls_order_dt").alias("order_date"),
            F.col("sls_ship_dt").alias("shipping_date"),
            F.col("sls_due_dt").alias("due_date"),
            F.col("sls_sales").alias("sales_amount"),
            F.col("sls_quantity").alias("quantity"),
            F.col("sls_price").alias("price"),
        )

    def line_totals(self, *grain: Column, customer_cols=(), product_cols=()) -> DataFrame:
        """Sales totals per ``grain`` and matched dimension attributes.

        The result equals aggregating the fact row by row, including the fan-out of repeated dimension rows: a
        dimension is first reduced to its distinct attributes per key and how many rows have them, and totals are
        multiplied by that number. Where no attribute of a dimension is asked for, only repeated keys are left of it.

        A reduced dimension of at most :data:`SMALL_DIMENSION` rows is sent to the sales lines, which are then summed
        by its attributes without a shuffle of lines. With a larger one, lines are summed by its key before the join.
        Returns the grain columns, the requested ``c_*``/``p_*`` attributes, and
        ``lines``, ``revenue`` and ``units`` (NULL sums when every value is NULL).
        """
        rows = self.sales.select(F.col("sls_cust_id").alias("_c"), match_key("sls_prd_key").alias("_p"), *grain,
                                 F.lit(1).cast("long").alias("lines"), F.col("sls_sales").cast("long").alias("revenue"),
                                 F.col("sls_quantity").cast("long").alias("units"))
        groups = rows.columns[2:-3]
        large = []
        for key, dimension, own_key, wanted in (("_p", self.dim_product, match_key("product_number"), product_cols),
                                                ("_c", self.dim_customer, F.col("customer_id"), customer_cols)):
            names = [f"{key[1]}_{c}" for c in wanted]
            reduced = dimension.where(own_key.isNotNull()).groupBy(
                own_key.alias(key), *[F.col(c).alias(name) for c, name in zip(wanted, names)]).agg(F.count(F.lit(1)).alias("_n"))
            small = False
            if dimension is self.dim_product or not wanted:  # customers with attributes are too many to try
                reduced = materialize(reduced if wanted else reduced.where("_n > 1"), "reduced_dimension")
                small = reduced.count() <= SMALL_DIMENSION
            if small:
                rows = _weighted(rows.join(F.broadcast(reduced), key, "left")).drop(key)
                groups += names
            else:
                large.append((key, reduced, names))
        rows = rows.groupBy(*[key for key, _, _ in large], *groups).agg(*[F.sum(c).alias(c) for c in TOTALS])
        for key, reduced, names in large:
            rows = _weighted(rows.join(reduced, key, "left")).drop(key)
            groups += names
        return rows.select(*groups, *TOTALS)


#: Rows of a reduced dimension (a key, a few attributes and a count) that are sent to all tasks, at most.
SMALL_DIMENSION = 500_000
TOTALS = ("lines", "revenue", "units")


def _weighted(rows: DataFrame) -> DataFrame:
    """Totals times the dimension rows that match, if any do."""
    n = F.coalesce("_n", F.lit(1))
    return rows.withColumns({c: F.col(c) * n for c in TOTALS}).drop("_n")


def build_star(customers: DataFrame, products: DataFrame, sales: DataFrame, demographics: DataFrame,
               locations: DataFrame, categories: DataFrame, keyed: bool = True) -> Star:
    """Build both dimensions over silver inputs.

    With ``keyed`` the dimensions carry surrogate keys and are materialised.
    Without, they are lazy rows with natural keys only: enough for the natural
    key fact and for reports on dimension attributes, whose rows (including
    fan-out) do not depend on the keys, and the whole report stays one plan.
    """
    dim_customer = customer_rows(customers, demographics, locations)
    dim_product = product_rows(products, categories)
    if keyed:
        dim_customer, dim_product = key_customers(dim_customer), key_products(dim_product)
    return Star(dim_customer, dim_product, sales)


def star_from_feeds(spark: SparkSession, source: str, as_of: _dt.date = DEFAULT_AS_OF, keyed: bool = True) -> Star:
    """The star schema computed from the feed tables in ``source``."""
    return build_star(
        silver.silver_customers(spark, source),
        silver.silver_products(spark, source),
        silver.silver_sales(spark, source),
        silver.silver_demographics(spark, source, as_of),
        silver.silver_locations(spark, source),
        silver.silver_categories(spark, source),
        keyed=keyed,
    )


def customer_dimension_rows(spark: SparkSession, source: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The customer dimension's rows without surrogate keys (a lazy plan)."""
    return customer_rows(silver.silver_customers(spark, source), silver.silver_demographics(spark, source, as_of),
                         silver.silver_locations(spark, source))


def product_dimension_rows(spark: SparkSession, source: str) -> DataFrame:
    """The product dimension's rows without surrogate keys (a lazy plan)."""
    return product_rows(silver.silver_products(spark, source), silver.silver_categories(spark, source))


def dim_customer(spark: SparkSession, source: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Customer dimension over the feeds in ``source``."""
    return key_customers(customer_dimension_rows(spark, source, as_of))


def dim_product(spark: SparkSession, source: str) -> DataFrame:
    """Product dimension over the feeds in ``source``."""
    return key_products(product_dimension_rows(spark, source))


def fact_sales(spark: SparkSession, source: str) -> DataFrame:
    """Sales fact with natural keys over the feeds in ``source``."""
    return star_from_feeds(spark, source, keyed=False).fact_sales()


def fact_sales_keyed(spark: SparkSession, source: str) -> DataFrame:
    """Sales fact with surrogate keys over the feeds in ``source``."""
    return star_from_feeds(spark, source).fact_sales_keyed()


def revenue_by_category_country(spark: SparkSession, source: str) -> DataFrame:
    """Revenue, units and lines per product category and customer country."""
    totals = star_from_feeds(spark, source, keyed=False).line_totals(
        customer_cols=["country"], product_cols=["category"])
    return totals.groupBy(F.col("p_category").alias("category"), F.col("c_country").alias("country")).agg(
        F.sum("revenue").cast("long").alias("revenue"),
        F.sum("units").cast("long").alias("units"),
        F.sum("lines").cast("long").alias("lines"),
    )


# Reference SQL (DuckDB dialect) for the gold objects, composed over the silver CTEs.

_CUSTOMER_ROWS = """
customer_rows AS (
    SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS firstname,
           l.cntry AS country, c.cst_lastname AS last_name, c.cst_marital_status AS marital_status,
           coalesce(nullif(c.cst_gndr, 'n/a'), d.gen, 'n/a') AS gender, d.bdate AS birthday,
           c.cst_create_date AS create_date
    FROM silver_customers c
    LEFT JOIN silver_demographics d ON upper(rtrim(c.cst_key)) = upper(rtrim(d.cid))
    LEFT JOIN silver_locations l ON upper(rtrim(c.cst_key)) = upper(rtrim(l.cid))
),
dim_customer AS (
    SELECT CAST(row_number() OVER (ORDER BY customer_id ASC NULLS FIRST, customer_number ASC NULLS FIRST,
               firstname ASC NULLS FIRST, country ASC NULLS FIRST, last_name ASC NULLS FIRST,
               marital_status ASC NULLS FIRST, gender ASC NULLS FIRST, birthday ASC NULLS FIRST,
               create_date ASC NULLS FIRST) AS BIGINT) AS customer_key, *
    FROM customer_rows
)"""

_PRODUCT_ROWS = """
product_rows AS (
    SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name,
           p.cat_id AS category_id, c.cat AS category, c.subcat AS subcategory, c.maintenance,
           p.prd_cost AS cost, p.prd_line AS product_line, p.prd_start_dt AS start_date
    FROM silver_products p
    LEFT JOIN silver_categories c ON upper(rtrim(p.cat_id)) = upper(rtrim(c.id))
    WHERE p.prd_end_dt IS NULL
),
dim_product AS (
    SELECT CAST(row_number() OVER (ORDER BY start_date ASC NULLS FIRST, product_number ASC NULLS FIRST,
               product_id ASC NULLS FIRST, category_id ASC NULLS FIRST, product_name ASC NULLS FIRST,
               category ASC NULLS FIRST, subcategory ASC NULLS FIRST, maintenance ASC NULLS FIRST,
               cost ASC NULLS FIRST, product_line ASC NULLS FIRST) AS BIGINT) AS product_key, *
    FROM product_rows
)"""

#: CTEs naming silver tables, both dimensions and ``star_lines`` (lines with matched dimension rows).
GOLD_CTES = f"""WITH {silver.SILVER_CTES}, {_CUSTOMER_ROWS}, {_PRODUCT_ROWS},
star_lines AS (
    SELECT s.*, c.customer_key AS c_customer_key, c.customer_id AS c_customer_id, c.country AS c_country,
           c.birthday AS c_birthday, p.product_key AS p_product_key, p.product_number AS p_product_number,
           p.category AS p_category
    FROM silver_sales s
    LEFT JOIN dim_customer c ON s.sls_cust_id = c.customer_id
    LEFT JOIN dim_product p ON upper(rtrim(s.sls_prd_key)) = upper(rtrim(p.product_number))
)
"""

DIM_CUSTOMER_SQL = GOLD_CTES + "SELECT " + ", ".join(DIM_CUSTOMER_COLUMNS) + " FROM dim_customer"
DIM_PRODUCT_SQL = GOLD_CTES + "SELECT " + ", ".join(DIM_PRODUCT_COLUMNS) + " FROM dim_product"

FACT_SALES_SQL = GOLD_CTES + """
SELECT sls_ord_num AS order_number, p_product_number AS product_number, c_customer_id AS customer_id,
       sls_order_dt AS order_date, sls_ship_dt AS ship_date, sls_due_dt AS due_date,
       sls_sales AS sales_amount, sls_quantity AS quantity, sls_price AS price
FROM star_lines"""

FACT_SALES_KEYED_SQL = GOLD_CTES + """
SELECT sls_ord_num AS order_number, p_product_key AS product_key, c_customer_key AS customer_key,
       sls_order_dt AS order_date, sls_ship_dt AS shipping_date, sls_due_dt AS due_date,
       sls_sales AS sales_amount, sls_quantity AS quantity, sls_price AS price
FROM star_lines"""

REVENUE_BY_CATEGORY_COUNTRY_SQL = GOLD_CTES + """
SELECT p_category AS category, c_country AS country, CAST(sum(sls_sales) AS BIGINT) AS revenue,
       CAST(sum(sls_quantity) AS BIGINT) AS units, count(*) AS lines
FROM star_lines GROUP BY 1, 2"""
