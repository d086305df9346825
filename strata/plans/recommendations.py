"""Products to recommend to each customer, learned from what all customers bought.

A product's score is the chance that the customer's next line is for it: how often the customer buys from the
product's category, times the product's share of that category's lines. A customer with few lines is taken to
choose categories partly as all others do.

No customer is compared with every product. The best products not yet bought are among the most sold ones of all,
and among those of each category that the customer buys from. These are found by their places in the lists of
most sold products: the free places between those that the customer's own products hold.
"""

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import match_key
from strata.operators.keys import dense_key
from strata.plans import silver
from strata.sources.storage import materialize

#: Lines of average customers that are added to each customer's own.
PRIOR_LINES = 5.0

#: Products (names, places and shares) that are sent to all tasks, at most. With more of them, customers' rows are sent to theirs.
LARGEST_SENT_CATALOGUE = 1_000_000


def _most_sold(history: DataFrame) -> DataFrame:
    """Products by lines sold: their place and share of lines, among all and in their category. Places start from 1."""
    sold = history.groupBy("product", "category").agg(F.sum("n").alias("sold"))
    overall = dense_key(sold, [F.desc("sold"), F.asc("product")], "place")
    ordered = dense_key(overall, [F.asc_nulls_first("category"), F.asc("place")], "_at")
    categories = ordered.groupBy(F.col("category").alias("_c")).agg(F.min("_at").alias("_first"), F.sum("sold").alias("_sold"))
    total = sold.agg(F.sum("sold").alias("_all"))  # one row
    return materialize(
        ordered.join(categories, F.col("category").eqNullSafe(F.col("_c"))).crossJoin(F.broadcast(total)).select(
            "product", "category", "place", (F.col("_at") - F.col("_first") + 1).alias("category_place"),
            (F.col("sold") / F.col("_all")).alias("share"), (F.col("sold") / F.col("_sold")).alias("share_in_category")),
        "most_sold")


def _free_places(owned: DataFrame, group: Sequence[str], place: str, wanted: int) -> DataFrame:
    """The first ``wanted`` places from 1 on that no row of a ``group`` holds, as rows of ``group`` and ``place``."""
    start = owned.select(*group).distinct().withColumn(place, F.lit(0).cast("long"))
    order = Window.partitionBy(*group).orderBy(place)
    # Behind the k-th place held, free places go on up to k + wanted or the next one held.
    held = owned.select(*group, place).unionByName(start).withColumns({
        "_last": F.row_number().over(order) - 1 + wanted, "_next": F.lead(place).over(order)})
    last = F.least(F.col("_last").cast("long"), F.col("_next") - 1)
    return held.where(last > F.col(place)).select(*group, F.explode(F.sequence(F.col(place) + 1, last)).alias(place))


def recommend(lines: DataFrame, products: DataFrame, cutoff: _dt.date, wanted: int = 10) -> DataFrame:
    """``wanted`` products for each customer that hadn't bought them by ``cutoff``: ``rank``, ``score``, ``bought_later``.

    ``lines`` has ``customer_id``, ``product`` and ``day``, none of them null; ``products`` has each product once with its
    ``category``. Others are left out. Only lines up to ``cutoff`` decide which products are recommended.
    """
    early = F.col("day") <= F.lit(cutoff)
    bought = materialize(lines.groupBy("customer_id", "product").agg(
        F.count_if(early).alias("n"), F.max(~early).alias("later")).join(products, "product"), "bought_products")
    history = bought.where("n > 0")
    catalogue = _most_sold(history)
    if catalogue.count() <= LARGEST_SENT_CATALOGUE:
        catalogue = F.broadcast(catalogue)
    # All that follows looks at one customer at a time, so rows move between tasks only here.
    by_customer, by_habit = Window.partitionBy("customer_id"), Window.partitionBy("customer_id", "category")
    owned = history.join(catalogue.select("product", "place", "category_place"), "product").select(
        "customer_id", "category", "place", "category_place", "n").repartition("customer_id").withColumns({
            "all_own": F.sum("n").over(by_customer), "own": F.sum("n").over(by_habit)})

    def best_of(places: DataFrame, own: Column) -> DataFrame:
        chance = (own * F.col("share_in_category") + PRIOR_LINES * F.col("share")) / (F.col("all_own") + PRIOR_LINES)
        order = by_customer.orderBy(F.desc("score"), "product")
        return places.withColumn("score", chance).withColumn("rank", F.row_number().over(order)).where(
            F.col("rank") <= wanted).select("customer_id", "product", "score")

    # A product of a category that the customer buys from is also among the best of that category, with its full score.
    of_all = best_of(_free_places(owned, ["customer_id", "all_own"], "place", wanted).join(catalogue, "place"), F.lit(0))
    own_places = _free_places(owned, ["customer_id", "all_own", "category", "own"], "category_place", wanted)
    of_own = best_of(own_places.withColumnRenamed("category", "_c").join(
        catalogue, "category_place").where(F.col("category").eqNullSafe(F.col("_c"))), F.col("own"))
    scored = of_all.unionByName(of_own).groupBy("customer_id", "product").agg(F.max("score").alias("score"))
    best = scored.withColumn("rank", F.row_number().over(by_customer.orderBy(F.desc("score"), "product"))).where(
        F.col("rank") <= wanted)
    later = bought.where("later AND n = 0").select("customer_id", "product", F.lit(True).alias("later"))
    return best.join(later, ["customer_id", "product"], "left").select(
        "customer_id", "rank", F.col("product").alias("product_number"), "score",
        F.coalesce("later", F.lit(False)).alias("bought_later"))


def recommend_products(spark: SparkSession, source: str, cutoff: _dt.date = _dt.date(2024, 6, 30)) -> DataFrame:
    """Ten products for every customer, from sales up to ``cutoff``, and which of them were bought after it."""
    products = silver.silver_products(spark, source).groupBy(match_key("prd_key").alias("product")).agg(
        F.min("cat_id").alias("category")).where(F.col("product").isNotNull())
    lines = silver.silver_sales(spark, source).select(
        F.col("sls_cust_id").alias("customer_id"), match_key("sls_prd_key").alias("product"), F.col("sls_order_dt").alias("day"))
    return recommend(lines.dropna(), products, cutoff)
