"""Reports that explain or project revenue: change drivers, a monthly forecast and customer lifetime value."""

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import DEFAULT_AS_OF
from strata.plans import gold, silver

#: First year of sales that a forecast learns from.
FIRST_YEAR = 2019


def _total(c) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("long")


def customer_lifetime_value(spark: SparkSession, source: str, as_of: _dt.date = DEFAULT_AS_OF,
                            horizon: int = 365) -> DataFrame:
    """Per customer: revenue and orders to date, and the revenue expected in the ``horizon`` days after ``as_of``.

    Revenue goes on at its rate since the first order (over ``horizon`` days at least), times the
    chance that the customer still buys. That falls with the silence since the last order, measured
    in the customer's usual gap between orders.
    """
    sales = silver.silver_sales(spark, source).where(F.col("sls_cust_id").isNotNull() & (F.col("sls_order_dt") <= F.lit(as_of)))
    customers = sales.groupBy(F.col("sls_cust_id").alias("customer_id")).agg(
        _total("sls_sales").alias("revenue"), F.count_distinct("sls_ord_num").alias("orders"),
        F.datediff(F.lit(as_of), F.max("sls_order_dt")).alias("days_since_last"),
        F.datediff(F.lit(as_of), F.min("sls_order_dt")).alias("_days"))
    observed = F.greatest("_days", F.lit(horizon))
    still_buys = 1 / (1 + F.col("days_since_last") * F.col("orders") / (2 * observed))
    expected = F.greatest("revenue", F.lit(0)) * horizon / observed * still_buys
    return customers.select("customer_id", "revenue", "orders", "days_since_last", expected.alias("projected_value"))


def revenue_change_drivers(spark: SparkSession, source: str) -> DataFrame:
    """Each category's yearly revenue change, split into volume, price, and products gained and lost.

    The volume effect values the change in units at last year's price; the price effect is the rest
    for products sold in both years. The four parts add up to the whole change.
    """
    star = gold.Star(gold.customer_dimension_rows(spark, source), gold.dim_product(spark, source),
                     silver.silver_sales(spark, source))
    totals = star.line_totals(F.year("sls_order_dt").alias("order_year"), product_cols=["product_key", "category"])
    yearly = totals.where(F.col("order_year").isNotNull()).groupBy("p_category", "p_product_key", "order_year").agg(
        _total("revenue").alias("r"), _total("units").alias("u"))
    # Every product year counts as this year and, one year on, as the year before.
    zero = F.lit(0).cast("long")
    now = yearly.select("p_category", "p_product_key", "order_year", F.col("r").alias("r1"), F.col("u").alias("u1"),
                        zero.alias("r0"), zero.alias("u0"), F.lit(True).alias("now"))
    before = yearly.select("p_category", "p_product_key", (F.col("order_year") + 1).alias("order_year"),
                           zero.alias("r1"), zero.alias("u1"), F.col("r").alias("r0"), F.col("u").alias("u0"),
                           F.lit(False).alias("now"))
    paired = now.unionByName(before).groupBy("p_category", "p_product_key", "order_year").agg(
        *[F.sum(c).alias(c) for c in ("r1", "u1", "r0", "u0")],
        F.max("now").alias("has_now"), F.min("now").alias("all_now"))
    kept = (F.col("u0") > 0) & (F.col("u1") > 0)
    at_old_price = F.col("u1") * F.col("r0") / F.col("u0")
    effect = lambda value: F.coalesce(F.sum(F.when(kept, value)), F.lit(0.0))
    return paired.groupBy(F.col("p_category").alias("category"), "order_year").agg(
        F.sum("r1").alias("revenue"), F.sum("r0").alias("previous_revenue"),
        effect(at_old_price - F.col("r0")).alias("volume_effect"),
        effect(F.col("r1") - at_old_price).alias("price_effect"),
        _total(F.when(~kept, F.col("r1"))).alias("gained"), _total(F.when(~kept, F.col("r0"))).alias("lost"),
        F.max("has_now").alias("_now"), F.min("all_now").alias("_only_now"),
    ).where(F.col("_now") & ~F.col("_only_now")).drop("_now", "_only_now")


def sales_forecast(spark: SparkSession, source: str, year: int = 2025) -> DataFrame:
    """Monthly revenue per category forecast for ``year``, and for the year before beside what was sold.

    The mean revenue of the last two years is spread over the months as all earlier years were.
    Only years before the forecast year are read for it.
    """
    totals = gold.star_from_feeds(spark, source, keyed=False).line_totals(
        F.year("sls_order_dt").alias("y"), F.month("sls_order_dt").alias("m"), product_cols=["category"])
    monthly = totals.where(F.col("y").between(FIRST_YEAR, year - 1)).groupBy(
        F.col("p_category").alias("category"), "y", "m").agg(_total("revenue").alias("r"))
    # From here on there are at most twelve rows for a category and year.
    revenue = lambda rows: _total(F.when(rows, F.col("r")))
    y, in_month = F.col("y"), lambda m: F.col("m") == m

    def months(target: int):
        past, known = y < target, F.min("y") < target
        level = revenue(past & (y >= target - 2)) / F.least(F.lit(target) - F.min("y"), F.lit(2))
        every = revenue(past)
        share = lambda m: F.when(every != 0, revenue(past & in_month(m)) / every).otherwise(0.0)
        actual = lambda m: revenue((y == target) & in_month(m)) if target < year else F.lit(None).cast("long")
        return [F.struct(F.lit(_dt.date(target, m, 1)).alias("month"), actual(m).alias("revenue"),
                         F.when(known, level * share(m)).alias("forecast")) for m in range(1, 13)]

    rows = monthly.groupBy("category").agg(F.array(*months(year - 1), *months(year)).alias("rows"))
    return rows.select("category", F.inline("rows"))


# Reference SQL (DuckDB dialect) over the silver and gold CTEs.

CUSTOMER_LIFETIME_VALUE_SQL = gold.GOLD_CTES + """, c AS (
    SELECT sls_cust_id AS customer_id, CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS revenue,
           count(DISTINCT sls_ord_num) AS orders,
           CAST(DATE '2025-01-01' - max(sls_order_dt) AS INTEGER) AS days_since_last,
           greatest(DATE '2025-01-01' - min(sls_order_dt), 365) AS observed
    FROM silver_sales WHERE sls_cust_id IS NOT NULL AND sls_order_dt <= DATE '2025-01-01' GROUP BY 1)
SELECT customer_id, revenue, orders, days_since_last,
       greatest(revenue, 0) * 365 / observed / (1 + days_since_last * orders / (2 * observed)) AS projected_value
FROM c"""

REVENUE_CHANGE_DRIVERS_SQL = gold.GOLD_CTES + """, y AS (
    SELECT p_category AS category, p_product_key AS k, CAST(year(sls_order_dt) AS INTEGER) AS order_year,
           coalesce(sum(sls_sales), 0) AS r, coalesce(sum(sls_quantity), 0) AS u
    FROM star_lines WHERE sls_order_dt IS NOT NULL GROUP BY 1, 2, 3),
years AS (SELECT DISTINCT a.category, a.order_year FROM y a JOIN y b
          ON a.category IS NOT DISTINCT FROM b.category AND b.order_year = a.order_year - 1),
products AS (SELECT DISTINCT category, k FROM y),
p AS (SELECT t.category, t.order_year, coalesce(a.r, 0) AS r1, coalesce(a.u, 0) AS u1, coalesce(b.r, 0) AS r0,
             coalesce(b.u, 0) AS u0, coalesce(a.u, 0) > 0 AND coalesce(b.u, 0) > 0 AS kept
      FROM years t JOIN products q ON t.category IS NOT DISTINCT FROM q.category
      LEFT JOIN y a ON a.category IS NOT DISTINCT FROM t.category AND a.k IS NOT DISTINCT FROM q.k AND a.order_year = t.order_year
      LEFT JOIN y b ON b.category IS NOT DISTINCT FROM t.category AND b.k IS NOT DISTINCT FROM q.k
                   AND b.order_year = t.order_year - 1)
SELECT category, order_year, CAST(sum(r1) AS BIGINT) AS revenue, CAST(sum(r0) AS BIGINT) AS previous_revenue,
       coalesce(sum((u1 - u0) * r0 / u0) FILTER (kept), 0) AS volume_effect,
       coalesce(sum(r1 - u1 * r0 / u0) FILTER (kept), 0) AS price_effect,
       CAST(coalesce(sum(r1) FILTER (NOT kept), 0) AS BIGINT) AS gained,
       CAST(coalesce(sum(r0) FILTER (NOT kept), 0) AS BIGINT) AS lost
FROM p GROUP BY category, order_year"""
