"""Analytics over the star schema: customer, product and trend reports.

Reports that read dimension attributes start from :meth:`Star.line_totals`,
which sums sales lines by these attributes before any shuffle. Global
orderings (ranks over all customers) use :func:`prefix_sum` instead of an
unpartitioned window; windows without a partition appear only over tables
bounded by the calendar (one row per month or year).
"""

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata import DEFAULT_AS_OF
from strata.functions import match_key, month_index, month_start
from strata.operators.keys import prefix_sum
from strata.operators.quantiles import approx_quantiles, exact_quantiles, iqr_outliers
from strata.plans import gold, silver
from strata.sources.storage import materialize

#: Months covered by the sales trend fit: January 2019 through December 2024.
TREND_START = _dt.date(2019, 1, 1)
TREND_MONTHS = 72


def _sum_long(c: str, zero_if_empty: bool = False):
    s = F.sum(c).cast("long")
    return F.coalesce(s, F.lit(0).cast("long")) if zero_if_empty else s


def _dated(sales: DataFrame) -> DataFrame:
    return sales.where(F.col("sls_order_dt").isNotNull())


def product_revenue(dim_product: DataFrame, sales: DataFrame) -> DataFrame:
    """Per dimension product row with at least one matching line: revenue and units."""
    per_key = sales.groupBy(match_key("sls_prd_key").alias("_pk")).agg(
        F.sum("sls_sales").alias("revenue"), F.sum("sls_quantity").alias("units"))
    prod = dim_product.withColumn("_pk", match_key("product_number"))
    return prod.join(per_key, "_pk").drop("_pk")


def _of_known_customers(per_customer: DataFrame, spark: SparkSession, source: str) -> DataFrame:
    """The rows of customers known to the CRM, of a table with one row per ``customer_id``.

    An inner join, because Spark moves a semi join below the aggregation before it. There it would sort every sales
    line by customer, with all lines of a wholesale customer in one task.
    """
    known = silver.silver_customers(spark, source).select(F.col("cst_id").alias("customer_id"))  # each id once
    return per_customer.join(known, "customer_id")


def agg_customers(spark: SparkSession, source: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per known customer with sales: orders, revenue, units, first and last order, days since the last."""
    sales = silver.silver_sales(spark, source)
    per_customer = sales.groupBy(F.col("sls_cust_id").alias("customer_id")).agg(
        F.count_distinct("sls_ord_num").alias("orders"),
        _sum_long("sls_sales").alias("revenue"),
        _sum_long("sls_quantity").alias("units"),
        F.min("sls_order_dt").alias("first_order"),
        F.max("sls_order_dt").alias("last_order"),
    )
    return _of_known_customers(per_customer, spark, source).withColumn(
        "days_since_last", F.datediff(F.lit(as_of), F.col("last_order")))


def agg_products(spark: SparkSession, source: str) -> DataFrame:
    """Per current product with sales: revenue, units, margin at current cost, dense revenue rank in category."""
    rows = product_revenue(gold.product_dimension_rows(spark, source), silver.silver_sales(spark, source))
    rank = F.dense_rank().over(Window.partitionBy("category").orderBy(F.col("revenue").desc_nulls_last()))
    return rows.select(
        "product_id", "product_number", "category",
        F.col("revenue").cast("long").alias("revenue"), F.col("units").cast("long").alias("units"),
        (F.col("revenue") - F.col("units") * F.col("cost")).cast("long").alias("margin"),
        rank.alias("category_rank"),
    )


def top_products_per_category(spark: SparkSession, source: str, top: int = 5) -> DataFrame:
    """The ``top`` products by revenue in each category, ties included."""
    rows = product_revenue(gold.product_dimension_rows(spark, source), silver.silver_sales(spark, source))
    rank = F.rank().over(Window.partitionBy("category").orderBy(F.col("revenue").desc()))
    ranked = rows.where(F.col("revenue").isNotNull()).withColumn("revenue_rank", rank)
    return ranked.where(F.col("revenue_rank") <= top).select(
        "category", "product_id", "product_number", F.col("revenue").cast("long").alias("revenue"), "revenue_rank")


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Revenue (0 when all NULL) and lines per order month of dated lines."""
    return _dated(sales).groupBy(month_start("sls_order_dt").alias("month")).agg(
        _sum_long("sls_sales", zero_if_empty=True).alias("revenue"), F.count(F.lit(1)).alias("lines"))


def agg_sales_monthly(spark: SparkSession, source: str) -> DataFrame:
    """Revenue and lines per month with a running total and the change from the previous month."""
    monthly = monthly_sales(silver.silver_sales(spark, source))
    by_month = Window.orderBy("month")  # one row per calendar month
    return monthly.select(
        "month", "revenue", "lines",
        F.sum("revenue").over(by_month.rowsBetween(Window.unboundedPreceding, 0)).cast("long").alias("running_revenue"),
        (F.col("revenue") - F.lag("revenue").over(by_month)).alias("change_from_previous"),
    )


def sales_summary_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Revenue, units and lines by category, country and order year with prefix subtotals and a total."""
    totals = gold.star_from_feeds(spark, source, keyed=False).line_totals(
        F.year("sls_order_dt").alias("order_year"), customer_cols=["country"], product_cols=["category"])
    rolled = totals.rollup(F.col("p_category").alias("category"), F.col("c_country").alias("country"),
                           "order_year").agg(
        F.grouping_id().alias("_gid"), _sum_long("revenue").alias("revenue"), _sum_long("units").alias("units"),
        _sum_long("lines").alias("lines"))
    return rolled.select("category", "country", "order_year",
                         F.bit_count("_gid").cast("int").alias("rollup_level"), "revenue", "units", "lines")


def sales_by_country_month(spark: SparkSession, source: str) -> DataFrame:
    """Monthly revenue per customer country with the country's share of the month."""
    totals = gold.star_from_feeds(spark, source, keyed=False).line_totals(
        month_start("sls_order_dt").alias("month"), customer_cols=["country"])
    rows = totals.where(F.col("month").isNotNull()).groupBy(F.col("c_country").alias("country"), "month").agg(
        _sum_long("revenue", zero_if_empty=True).alias("revenue"), _sum_long("lines").alias("lines"))
    month_total = F.sum("revenue").over(Window.partitionBy("month"))
    return rows.withColumn("share", F.when(month_total != 0, F.col("revenue") / month_total))


def _category_periods(spark: SparkSession, source: str, period) -> DataFrame:
    totals = gold.star_from_feeds(spark, source, keyed=False).line_totals(period.alias("period"), product_cols=["category"])
    return totals.where(F.col("period").isNotNull()).groupBy(F.col("p_category").alias("category"), "period").agg(
        _sum_long("revenue", zero_if_empty=True).alias("revenue"))


def category_yoy(spark: SparkSession, source: str) -> DataFrame:
    """Yearly revenue per category with the change from the previous calendar year."""
    yearly = _category_periods(spark, source, F.year("sls_order_dt")).withColumnRenamed("period", "order_year")
    prev_year = Window.partitionBy("category").orderBy("order_year").rangeBetween(-1, -1)
    prev = F.sum("revenue").over(prev_year).cast("long")
    return yearly.withColumn("previous_revenue", prev).withColumn(
        "yoy_change", F.when(F.col("previous_revenue") != 0,
                             (F.col("revenue") - F.col("previous_revenue")) / F.col("previous_revenue")))


def category_moving_average(spark: SparkSession, source: str) -> DataFrame:
    """Monthly revenue per category with a three-calendar-month moving average."""
    monthly = _category_periods(spark, source, month_start("sls_order_dt")).withColumnRenamed("period", "month")
    idx = month_index("month", TREND_START)
    window = Window.partitionBy("category").orderBy(idx).rangeBetween(-2, 0)
    return monthly.withColumn("moving_avg_3m", F.sum("revenue").over(window) / 3.0)


def category_sales_trend(spark: SparkSession, source: str) -> DataFrame:
    """Least-squares slope and intercept of monthly revenue per category over 2019..2024.

    With months t = 0..71 fixed, the fit needs only sum(y) and sum(t * y), so months
    without sales need no rows. Both sums are exact integers, so the result does not
    depend on the order in which partial sums are combined.
    """
    t = month_index("sls_order_dt", TREND_START)
    totals = gold.star_from_feeds(spark, source, keyed=False).line_totals(t.alias("t"), product_cols=["category"])
    in_range = totals.where((F.col("t") >= 0) & (F.col("t") < TREND_MONTHS))
    y = F.coalesce(F.col("revenue"), F.lit(0)).cast("long")
    sums = in_range.groupBy(F.col("p_category").alias("category")).agg(
        F.sum(F.col("t").cast("long") * y).alias("_sty"), F.sum(y).alias("_sy"))
    mean_t = (TREND_MONTHS - 1) / 2.0
    s_tt = sum((i - mean_t) ** 2 for i in range(TREND_MONTHS))
    slope = (F.col("_sty").cast("double") - F.lit(mean_t) * F.col("_sy").cast("double")) / F.lit(s_tt)
    mean_y = F.col("_sy").cast("double") / F.lit(float(TREND_MONTHS))
    return sums.select("category", slope.alias("slope"), (mean_y - slope * F.lit(mean_t)).alias("intercept"),
                       mean_y.alias("mean_revenue"))


def customer_demographics_cube(spark: SparkSession, source: str) -> DataFrame:
    """Distinct customers by country, gender and marital status with every subtotal."""
    dim = gold.customer_dimension_rows(spark, source)
    return dim.cube("country", "gender", "marital_status").agg(
        F.grouping_id().cast("int").alias("grouping_id"), F.count_distinct("customer_id").alias("customers"))


#: Age bands: (label, lowest age in the band); ages below the first bound are "under 25".
AGE_BANDS = [("65+", 65), ("55-64", 55), ("45-54", 45), ("35-44", 35), ("25-34", 25)]


def age_band_revenue(spark: SparkSession, source: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Revenue, lines and buying customers by customer age band on ``as_of``."""
    totals = gold.star_from_feeds(spark, source, as_of, keyed=False).line_totals(customer_cols=["customer_id", "birthday"])
    b = F.col("c_birthday")
    day = F.lit(as_of)
    birthday_not_reached = (F.month(day) < F.month(b)) | ((F.month(day) == F.month(b)) & (F.dayofmonth(day) < F.dayofmonth(b)))
    age = F.year(day) - F.year(b) - F.when(birthday_not_reached, 1).otherwise(0)
    band = F.when(b.isNull(), F.lit("unknown"))
    for label, low in AGE_BANDS:
        band = band.when(age >= low, F.lit(label))
    band = band.otherwise(F.lit("under 25"))
    return totals.groupBy(band.alias("age_band")).agg(
        _sum_long("lines").alias("lines"), F.count_distinct("c_customer_id").alias("customers"),
        _sum_long("revenue", zero_if_empty=True).alias("revenue"))


def delivery_performance(spark: SparkSession, source: str) -> DataFrame:
    """Per order month, the share of fully dated lines shipped after their due date."""
    s = silver.silver_sales(spark, source)
    dated = s.where(F.col("sls_order_dt").isNotNull() & F.col("sls_ship_dt").isNotNull() & F.col("sls_due_dt").isNotNull())
    rows = dated.groupBy(month_start("sls_order_dt").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("sls_ship_dt") > F.col("sls_due_dt")).alias("late_lines"))
    return rows.withColumn("late_share", F.col("late_lines") / F.col("lines"))


def shipping_lag_quantiles_approx(spark: SparkSession, source: str) -> DataFrame:
    """Per order month: lines, and approximate median and 90th percentile of days to ship."""
    s = silver.silver_sales(spark, source)
    lags = s.where(F.col("sls_order_dt").isNotNull() & F.col("sls_ship_dt").isNotNull()).select(
        month_start("sls_order_dt").alias("month"), F.datediff("sls_ship_dt", "sls_order_dt").alias("lag"))
    q = F.percentile_approx("lag", [0.5, 0.9], 10_000)
    rows = lags.groupBy("month").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
    return rows.select("month", "lines", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"))


def distinct_customers_approx(spark: SparkSession, source: str, rsd: float = 0.01) -> DataFrame:
    """Per order month: lines, and a HyperLogLog++ estimate of distinct buying customers."""
    s = silver.silver_sales(spark, source)
    rows = s.where(F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt").isNotNull())
    return rows.groupBy(month_start("sls_order_dt").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), F.approx_count_distinct("sls_cust_id", rsd).alias("customers_estimate"))


def customer_cohorts(spark: SparkSession, source: str) -> DataFrame:
    """Per first-order month and months since: active customers, cohort size and retention."""
    s = silver.silver_sales(spark, source)
    active = s.where(F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt").isNotNull()).select(
        F.col("sls_cust_id").alias("customer_id"), month_start("sls_order_dt").alias("month")).distinct()
    cohort = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    since = month_index("month", TREND_START) - month_index("cohort_month", TREND_START)
    counts = active.join(cohort, "customer_id").groupBy("cohort_month", since.cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "active_customers", "cohort_size",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"))


def rfm_table(sales: DataFrame, as_of: _dt.date) -> DataFrame:
    """Recency, frequency and monetary value per customer with dated lines."""
    rows = sales.where(F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt").isNotNull())
    return rows.groupBy(F.col("sls_cust_id").alias("customer_id")).agg(
        F.datediff(F.lit(as_of), F.max("sls_order_dt")).alias("recency_days"),
        F.count_distinct("sls_ord_num").alias("frequency"),
        _sum_long("sls_sales", zero_if_empty=True).alias("monetary"))


#: RFM metrics: (column, True when a larger value is worse, score column).
RFM_METRICS = (("recency_days", True, "r_score"), ("frequency", False, "f_score"), ("monetary", False, "m_score"))


def _worse_counts(rfm: DataFrame) -> DataFrame:
    """Per metric and distinct value: how many customers hold a strictly worse value.

    The three value histograms are stacked into one table ordered by (metric,
    value) and summed in a single distributed prefix-sum pass; each metric's
    offset (the rows of the metrics before it) is then subtracted.
    """
    hists = None
    for i, (col, larger_is_worse, _) in enumerate(RFM_METRICS):
        h = rfm.groupBy(F.col(col).cast("long").alias("value")).agg(F.count(F.lit(1)).alias("_n")).select(
            F.lit(i).alias("metric"), "value", "_n",
            (-F.col("value") if larger_is_worse else F.col("value")).alias("_order"))
        hists = h if hists is None else hists.unionByName(h)
    summed = prefix_sum(hists, ["metric", "_order"], "_n", "_before")
    metric_start = summed.groupBy("metric").agg(F.min("_before").alias("_start"), F.sum("_n").alias("_total"))
    return summed.join(F.broadcast(metric_start), "metric").select(  # one row per metric
        "metric", "value", (F.col("_before") - F.col("_start")).alias("_worse"), "_total")


def rfm_segments(spark: SparkSession, source: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Score customers 1..5 on recency, frequency and monetary value by their standing among all customers.

    A score is ``1 + floor(5 * w / n)`` with ``w`` the customers holding a strictly
    worse value; ``w`` comes from one distributed prefix sum over value histograms.
    """
    rfm = rfm_table(silver.silver_sales(spark, source), as_of)
    worse = _worse_counts(rfm)
    scored = rfm
    for i, (col, _, score) in enumerate(RFM_METRICS):
        w = worse.where(F.col("metric") == i).select(
            F.col("value").alias("_v" + col), F.col("_worse").alias("_w" + col), F.col("_total").alias("_n" + col))
        scored = scored.join(w, F.col(col).cast("long") == F.col("_v" + col), "left")
        scored = scored.withColumn(score, (F.lit(1) + F.floor(F.col("_w" + col) * 5 / F.col("_n" + col))).cast("int"))
    return scored.select("customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")


def _outlier_lines(spark: SparkSession, source: str) -> DataFrame:
    return silver.silver_sales(spark, source).where(F.col("sls_sales").isNotNull()).select(
        "sls_ord_num", "sls_prd_key", "sls_sales")


def detect_sales_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Lines more than 1.5 interquartile ranges outside their product's exact quartiles."""
    lines = _outlier_lines(spark, source)
    quartiles = exact_quantiles(lines, "sls_prd_key", "sls_sales", {"q1": 0.25, "q3": 0.75})
    return iqr_outliers(lines, quartiles, "sls_prd_key", "sls_sales").select(
        "sls_ord_num", "sls_prd_key", "sls_sales", "q1", "q3")


def approx_sales_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Lines outside the interquartile fences of their product, using sketched quartiles."""
    lines = _outlier_lines(spark, source)
    quartiles = approx_quantiles(lines, "sls_prd_key", "sls_sales", {"q1": 0.25, "q3": 0.75})
    return iqr_outliers(lines, quartiles, "sls_prd_key", "sls_sales").select(
        "sls_ord_num", "sls_prd_key", "sls_sales", "q1", "q3")


#: Orders with more distinct frequent products than this are split into chunks of about
#: this many products, so pairs of one very wide order are formed by many tasks.
PAIR_CHUNK_PRODUCTS = 64


def product_pairs(spark: SparkSession, source: str, min_orders: int = 10,
                  chunk_products: int = PAIR_CHUNK_PRODUCTS) -> DataFrame:
    """Pairs of products bought in at least ``min_orders`` common orders.

    Baskets are distinct (order, product) pairs. Each product is paired with those
    before it in its order, which takes one exchange of sales lines. Orders with
    more than ``chunk_products`` lines are found first and paired by
    :func:`_pairs_in_chunks`, so that a very wide order is spread over many tasks.
    """
    lines = silver.silver_sales(spark, source).select(
        F.col("sls_ord_num").alias("order"), match_key("sls_prd_key").alias("product")).dropna()
    wide = materialize(lines.groupBy("order").agg(F.count(F.lit(1)).alias("_lines")).where(
        F.col("_lines") > chunk_products).select("order"), "wide_orders")
    n_wide = wide.count()
    if n_wide <= gold.SMALL_DIMENSION:
        wide = F.broadcast(wide)
    others = lines.join(wide, "order", "left_anti") if n_wide else lines
    before = Window.partitionBy("order").orderBy("product").rowsBetween(Window.unboundedPreceding, -1)
    pairs = others.repartition("order").dropDuplicates(["order", "product"]).withColumn(
        "_before", F.collect_list("product").over(before)).select(
            F.explode("_before").alias("product_a"), F.col("product").alias("product_b"))
    if n_wide:
        baskets = lines.join(wide, "order", "left_semi").dropDuplicates(["order", "product"])
        pairs = pairs.unionByName(_pairs_in_chunks(baskets, chunk_products))
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders")).where(
        F.col("orders") >= min_orders)


def _pairs_in_chunks(baskets: DataFrame, chunk_products: int) -> DataFrame:
    """Pairs of products of each order, once an order.

    An order's products are dealt to chunks by a hash, and each pair of chunks becomes its own join key.
    """
    width = F.count(F.lit(1)).over(Window.partitionBy("order"))
    chunks = F.ceil(width / chunk_products).cast("int")
    chunked = baskets.select("order", "product", chunks.alias("_chunks")).withColumn(
        "_chunk", F.pmod(F.xxhash64("product"), F.col("_chunks")).cast("int"))
    every_chunk = F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1))
    a = chunked.select("order", F.col("product").alias("product_a"), F.col("_chunk").alias("_ca"),
                       every_chunk.alias("_cb"))
    b = chunked.select("order", F.col("product").alias("product_b"), every_chunk.alias("_ca"),
                       F.col("_chunk").alias("_cb"))
    return a.join(b, ["order", "_ca", "_cb"]).where(F.col("product_a") < F.col("product_b")).select("product_a", "product_b")


def segment_model(rfm: DataFrame, segments: int = 4, seed: int = 7):
    """Fit the segmentation: k-means on standardised log recency, frequency and spend.

    Returns a fitted Spark ML pipeline whose ``transform`` adds ``segment``.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler

    logs = SQLTransformer(statement=(
        "SELECT *, log1p(greatest(recency_days, 0)) AS _r, log1p(frequency) AS _f, "
        "log1p(greatest(monetary, 0)) AS _m FROM __THIS__"))
    stages = [logs, VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw"),
              StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
              KMeans(k=segments, seed=seed, featuresCol="_x", predictionCol="segment")]
    return Pipeline(stages=stages).fit(rfm)


def segment_customers(rfm: DataFrame, segments: int = 4, seed: int = 7) -> DataFrame:
    """Assign each row of a recency/frequency/monetary table to a learned segment."""
    scored = segment_model(rfm, segments, seed).transform(rfm)
    return scored.select("customer_id", "recency_days", "frequency", "monetary",
                         F.col("segment").cast("int").alias("segment"))


def customer_segments_learned(spark: SparkSession, source: str, segments: int = 4, seed: int = 7,
                              as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Behaviour segments learned from recency, frequency and spend of CRM customers.

    Only customers known to the CRM are segmented. Spark ML trains the model
    with distributed passes over the customer table, which is stored first so that no pass sums sales lines again.
    """
    rfm = _of_known_customers(rfm_table(silver.silver_sales(spark, source), as_of), spark, source)
    return segment_customers(materialize(rfm, "customer_behaviour"), segments, seed)


def product_cost_changes(spark: SparkSession, source: str) -> DataFrame:
    """Each product version with the cost of the version before it and the change.

    A product is its category id and product number, so a number filed under two
    categories has two histories; versions are ordered by start date, ties by id.
    """
    versions = silver.silver_products(spark, source).withColumn("_product", F.struct("cat_id", "prd_key"))
    cols = ["prd_start_dt", "prd_id", "prd_nm", "prd_cost", "prd_end_dt"]
    order = Window.partitionBy("_product").orderBy(*[F.col(c).asc_nulls_first() for c in cols])
    versions = versions.withColumn("previous_cost", F.lag("prd_cost").over(order))
    return versions.select("cat_id", "prd_key", "prd_id", "prd_start_dt", "prd_end_dt", "prd_cost", "previous_cost",
                           (F.col("prd_cost") - F.col("previous_cost")).alias("cost_change"))


# Reference SQL (DuckDB dialect) over the silver and gold CTEs.

_MONTH = "CAST(date_trunc('month', sls_order_dt) AS DATE)"

AGG_CUSTOMERS_SQL = gold.GOLD_CTES + """
SELECT sls_cust_id AS customer_id, count(DISTINCT sls_ord_num) AS orders, CAST(sum(sls_sales) AS BIGINT) AS revenue,
       CAST(sum(sls_quantity) AS BIGINT) AS units, min(sls_order_dt) AS first_order, max(sls_order_dt) AS last_order,
       CAST(DATE '2025-01-01' - max(sls_order_dt) AS INTEGER) AS days_since_last
FROM silver_sales WHERE sls_cust_id IN (SELECT cst_id FROM silver_customers) GROUP BY sls_cust_id"""

_PRODUCT_REVENUE = """, product_revenue AS (
    SELECT p.product_key, p.product_id, p.product_number, p.category, p.cost, sum(s.sls_sales) AS revenue,
           sum(s.sls_quantity) AS units
    FROM dim_product p JOIN silver_sales s ON upper(rtrim(s.sls_prd_key)) = upper(rtrim(p.product_number))
    GROUP BY p.product_key, p.product_id, p.product_number, p.category, p.cost)
"""

AGG_PRODUCTS_SQL = gold.GOLD_CTES + _PRODUCT_REVENUE + """
SELECT product_id, product_number, category, CAST(revenue AS BIGINT) AS revenue, CAST(units AS BIGINT) AS units,
       CAST(revenue - units * cost AS BIGINT) AS margin,
       CAST(dense_rank() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS category_rank
FROM product_revenue"""

TOP_PRODUCTS_PER_CATEGORY_SQL = gold.GOLD_CTES + _PRODUCT_REVENUE + """
SELECT category, product_id, product_number, revenue, revenue_rank FROM (
    SELECT category, product_id, product_number, CAST(revenue AS BIGINT) AS revenue,
           CAST(rank() OVER (PARTITION BY category ORDER BY revenue DESC) AS INTEGER) AS revenue_rank
    FROM product_revenue WHERE revenue IS NOT NULL) WHERE revenue_rank <= 5"""

AGG_SALES_MONTHLY_SQL = gold.GOLD_CTES + f""", monthly AS (
    SELECT {_MONTH} AS month, CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS revenue, count(*) AS lines
    FROM silver_sales WHERE sls_order_dt IS NOT NULL GROUP BY 1)
SELECT month, revenue, lines, CAST(sum(revenue) OVER (ORDER BY month ROWS UNBOUNDED PRECEDING) AS BIGINT)
       AS running_revenue, revenue - lag(revenue) OVER (ORDER BY month) AS change_from_previous
FROM monthly"""

SALES_SUMMARY_ROLLUP_SQL = gold.GOLD_CTES + """, f AS (
    SELECT p_category AS category, c_country AS country, CAST(year(sls_order_dt) AS INTEGER) AS order_year,
           sls_sales, sls_quantity FROM star_lines)
SELECT category, country, order_year,
       CAST(grouping(category) + grouping(country) + grouping(order_year) AS INTEGER) AS rollup_level,
       CAST(sum(sls_sales) AS BIGINT) AS revenue, CAST(sum(sls_quantity) AS BIGINT) AS units, count(*) AS lines
FROM f GROUP BY ROLLUP (category, country, order_year)"""

SALES_BY_COUNTRY_MONTH_SQL = gold.GOLD_CTES + f""", m AS (
    SELECT c_country AS country, {_MONTH} AS month, CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS revenue,
           count(*) AS lines
    FROM star_lines WHERE sls_order_dt IS NOT NULL GROUP BY 1, 2)
SELECT country, month, revenue, lines,
       CASE WHEN sum(revenue) OVER (PARTITION BY month) != 0
            THEN revenue / sum(revenue) OVER (PARTITION BY month) END AS share
FROM m"""

CATEGORY_YOY_SQL = gold.GOLD_CTES + """, y AS (
    SELECT p_category AS category, CAST(year(sls_order_dt) AS INTEGER) AS order_year,
           CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS revenue
    FROM star_lines WHERE sls_order_dt IS NOT NULL GROUP BY 1, 2)
SELECT a.category, a.order_year, a.revenue, b.revenue AS previous_revenue,
       CASE WHEN b.revenue != 0 THEN (a.revenue - b.revenue) / b.revenue END AS yoy_change
FROM y a LEFT JOIN y b ON a.category IS NOT DISTINCT FROM b.category AND b.order_year = a.order_year - 1"""

CATEGORY_MOVING_AVERAGE_SQL = gold.GOLD_CTES + f""", m AS (
    SELECT p_category AS category, {_MONTH} AS month, CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS revenue
    FROM star_lines WHERE sls_order_dt IS NOT NULL GROUP BY 1, 2)
SELECT a.category, a.month, a.revenue,
       (SELECT sum(b.revenue) FROM m b WHERE b.category IS NOT DISTINCT FROM a.category
          AND b.month BETWEEN a.month - INTERVAL 2 MONTH AND a.month) / 3.0 AS moving_avg_3m
FROM m a"""

_TREND_LINES = """, lines AS (
    SELECT p_category AS category, (year(sls_order_dt) - 2019) * 12 + month(sls_order_dt) - 1 AS t, sls_sales
    FROM star_lines WHERE sls_order_dt BETWEEN DATE '2019-01-01' AND DATE '2024-12-31')"""

CATEGORY_SALES_TREND_SQL = gold.GOLD_CTES + _TREND_LINES + """,
sums AS (SELECT category, sum(CAST(t AS BIGINT) * coalesce(sls_sales, 0)) AS sty, sum(coalesce(sls_sales, 0)) AS sy
         FROM lines GROUP BY category)
SELECT category, (CAST(sty AS DOUBLE) - 35.5 * CAST(sy AS DOUBLE)) / 31098.0 AS slope,
       CAST(sy AS DOUBLE) / 72.0 - ((CAST(sty AS DOUBLE) - 35.5 * CAST(sy AS DOUBLE)) / 31098.0) * 35.5 AS intercept,
       CAST(sy AS DOUBLE) / 72.0 AS mean_revenue
FROM sums"""

#: The same fit stated as a regression over all 72 months, zero-filled.
CATEGORY_SALES_TREND_REGRESSION = gold.GOLD_CTES + _TREND_LINES + """,
cats AS (SELECT DISTINCT category FROM lines),
grid AS (SELECT category, t FROM cats, range(72) r(t)),
y AS (SELECT g.category, g.t, CAST(coalesce(sum(l.sls_sales), 0) AS DOUBLE) AS y
      FROM grid g LEFT JOIN lines l ON g.category IS NOT DISTINCT FROM l.category AND g.t = l.t
      GROUP BY g.category, g.t)
SELECT category, regr_slope(y, t) AS slope, regr_intercept(y, t) AS intercept, avg(y) AS mean_revenue
FROM y GROUP BY category"""

CUSTOMER_DEMOGRAPHICS_CUBE_SQL = gold.GOLD_CTES + """
SELECT country, gender, marital_status, CAST(grouping(country, gender, marital_status) AS INTEGER) AS grouping_id,
       count(DISTINCT customer_id) AS customers
FROM dim_customer GROUP BY CUBE (country, gender, marital_status)"""

AGE_BAND_REVENUE_SQL = gold.GOLD_CTES + """, aged AS (
    SELECT *, date_part('year', age(DATE '2025-01-01', c_birthday)) AS age FROM star_lines)
SELECT CASE WHEN age IS NULL THEN 'unknown' WHEN age >= 65 THEN '65+' WHEN age >= 55 THEN '55-64'
            WHEN age >= 45 THEN '45-54' WHEN age >= 35 THEN '35-44' WHEN age >= 25 THEN '25-34'
            ELSE 'under 25' END AS age_band,
       count(*) AS lines, count(DISTINCT c_customer_id) AS customers,
       CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS revenue
FROM aged GROUP BY 1"""

DELIVERY_PERFORMANCE_SQL = gold.GOLD_CTES + f"""
SELECT {_MONTH} AS month, count(*) AS lines, count(*) FILTER (WHERE sls_ship_dt > sls_due_dt) AS late_lines,
       count(*) FILTER (WHERE sls_ship_dt > sls_due_dt) / count(*) AS late_share
FROM silver_sales
WHERE sls_order_dt IS NOT NULL AND sls_ship_dt IS NOT NULL AND sls_due_dt IS NOT NULL GROUP BY 1"""

CUSTOMER_COHORTS_SQL = gold.GOLD_CTES + f""", active AS (
    SELECT DISTINCT sls_cust_id AS customer_id, {_MONTH} AS month FROM silver_sales
    WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL),
cohort AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohort GROUP BY 1)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS months_since,
       count(*) AS active_customers, z.cohort_size, count(*) / z.cohort_size AS retention
FROM active a JOIN cohort c USING (customer_id) JOIN sizes z USING (cohort_month)
GROUP BY c.cohort_month, months_since, z.cohort_size"""

RFM_SEGMENTS_SQL = gold.GOLD_CTES + """, rfm AS (
    SELECT sls_cust_id AS customer_id, CAST(DATE '2025-01-01' - max(sls_order_dt) AS INTEGER) AS recency_days,
           count(DISTINCT sls_ord_num) AS frequency, CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS monetary
    FROM silver_sales WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL GROUP BY 1)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / count(*) OVER ()) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / count(*) OVER ()) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / count(*) OVER ()) AS INTEGER) AS m_score
FROM rfm"""

DETECT_SALES_OUTLIERS_SQL = gold.GOLD_CTES + """, l AS (
    SELECT sls_ord_num, sls_prd_key, sls_sales FROM silver_sales WHERE sls_sales IS NOT NULL),
q AS (SELECT sls_prd_key, quantile_cont(sls_sales, 0.25) AS q1, quantile_cont(sls_sales, 0.75) AS q3
      FROM l GROUP BY sls_prd_key)
SELECT l.sls_ord_num, l.sls_prd_key, l.sls_sales, q.q1, q.q3
FROM l JOIN q ON l.sls_prd_key IS NOT DISTINCT FROM q.sls_prd_key
WHERE l.sls_sales < q.q1 - 1.5 * (q.q3 - q.q1) OR l.sls_sales > q.q3 + 1.5 * (q.q3 - q.q1)"""

PRODUCT_PAIRS_SQL = gold.GOLD_CTES + """, baskets AS (
    SELECT DISTINCT sls_ord_num AS ord, upper(rtrim(sls_prd_key)) AS product FROM silver_sales
    WHERE sls_prd_key IS NOT NULL)
SELECT x.product AS product_a, y.product AS product_b, count(*) AS orders
FROM baskets x JOIN baskets y ON x.ord = y.ord AND x.product < y.product
GROUP BY 1, 2 HAVING count(*) >= 10"""

PRODUCT_COST_CHANGES_SQL = gold.GOLD_CTES + """
SELECT cat_id, prd_key, prd_id, prd_start_dt, prd_end_dt, prd_cost,
       lag(prd_cost) OVER w AS previous_cost, prd_cost - lag(prd_cost) OVER w AS cost_change
FROM silver_products
WINDOW w AS (PARTITION BY cat_id, prd_key ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST,
             prd_nm ASC NULLS FIRST, prd_cost ASC NULLS FIRST, prd_end_dt ASC NULLS FIRST)"""
