"""Sales summaries that stay current as batches of sales arrive, are delivered again or are corrected.

Each batch leaves its own share of the summaries in the warehouse: totals per customer, product and month, the
order numbers it holds, and a quantile sketch of the amounts of each product. Shares merge, so the summaries are
put together from them and earlier sales lines are never read again. A corrected batch replaces its share.

Orders are counted exactly. An order whose lines lie in several batches is in several shares, so the
order numbers of the batches are compared, and what is counted twice is taken out again.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import match_key, month_start
from strata.sources.warehouse import Warehouse

LAYER = "summaries"
#: Sketches of this size place quantiles within about half a percent of all ranks.
SKETCH_SIZE = 400
#: Groups that the lines without an order number are spread over, so that they don't all meet in one task.
UNNUMBERED_GROUPS = 1_000
SUMMARY_COLUMNS = ["summary", "entity", "lines", "orders", "units", "revenue", "first_order", "last_order"]


def _entities() -> Column:
    """What a sales line counts for: its customer, its product and its order month, as text."""
    named = {"customer": F.col("sls_cust_id").cast("string"), "product": match_key("sls_prd_key"),
             "month": month_start("sls_order_dt").cast("string")}
    return F.array(*[F.struct(F.lit(name).alias("summary"), entity.alias("entity")) for name, entity in named.items()])


def _sums() -> list[Column]:
    """How totals merge; NULL where all values are."""
    return [F.sum("lines").alias("lines"), F.sum("orders").alias("orders"), F.sum("units").alias("units"),
            F.sum("revenue").alias("revenue"), F.min("first_order").alias("first_order"), F.max("last_order").alias("last_order")]


def apply_batch(warehouse: Warehouse, lines: DataFrame, batch: str) -> int:
    """Put the silver sales ``lines`` of ``batch`` in the place of what it held before; return the summary rows.

    The shares of the batch and the new summaries are committed together.
    """
    columns = ["sls_ord_num", "sls_cust_id", "sls_prd_key", "sls_order_dt", "sls_quantity", "sls_sales"]
    group = F.when(F.col("sls_ord_num").isNull(), F.pmod(F.xxhash64(*columns), F.lit(UNNUMBERED_GROUPS)))
    # The lines of an order meet in one task before they are repeated for each entity, so they are shuffled only once.
    by_order = lines.select(*columns, group.alias("_group")).repartition("sls_ord_num", "_group")
    orders = by_order.select("*", F.explode(_entities()).alias("e")).groupBy("e.summary", "e.entity", "sls_ord_num", "_group").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sls_quantity").alias("units"), F.sum("sls_sales").alias("revenue"),
        F.min("sls_order_dt").alias("first_order"), F.max("sls_order_dt").alias("last_order")) \
        .withColumn("orders", F.when(F.col("sls_ord_num").isNotNull(), 1).otherwise(0).cast("long")).drop("_group")
    amounts = lines.where(F.col("sls_sales").isNotNull()).groupBy(match_key("sls_prd_key").alias("product")).agg(
        F.kll_sketch_agg_bigint(F.col("sls_sales").cast("long"), SKETCH_SIZE).alias("sketch"))
    with warehouse.transaction(f"summaries of batch {batch}"):
        warehouse.publish(orders.withColumn("batch", F.lit(batch)), LAYER, "order_shares", part=batch)
        held = warehouse.read(LAYER, "order_shares", [batch])
        warehouse.publish(held.groupBy("summary", "entity").agg(*_sums()), LAYER, "batch_totals", part=batch)
        warehouse.publish(amounts, LAYER, "amount_sketches", part=batch)
        return warehouse.publish(_merged(warehouse), LAYER, "sales_totals")


def _merged(warehouse: Warehouse) -> DataFrame:
    """The summaries over all batches, from their shares."""
    shares = warehouse.read(LAYER, "order_shares")
    # Every line has a month, so the months' rows name all orders of a batch.
    split = shares.where((F.col("summary") == "month") & F.col("sls_ord_num").isNotNull()).groupBy("sls_ord_num").agg(
        F.min("batch").alias("first"), F.max("batch").alias("last")).where("first <> last").select("sls_ord_num")
    totals = warehouse.read(LAYER, "batch_totals")
    if not split.isEmpty():
        again = shares.join(split, "sls_ord_num", "left_semi").groupBy("summary", "entity", "sls_ord_num").agg(
            (1 - F.count(F.lit(1))).alias("orders")).where("orders < 0")
        totals = totals.unionByName(again.select("summary", "entity", F.lit(0).cast("long").alias("lines"), "orders"),
                                    allowMissingColumns=True)
    return totals.groupBy("summary", "entity").agg(*_sums()).select(SUMMARY_COLUMNS)


def sales_totals(warehouse: Warehouse) -> DataFrame:
    """The current summaries, one row per summary (``customer``, ``product`` or ``month``) and entity."""
    return warehouse.read(LAYER, "sales_totals")


def product_quartiles(warehouse: Warehouse) -> DataFrame:
    """Approximate quartiles ``q1`` and ``q3`` of the amounts of each product's lines, from the merged sketches."""
    merged = warehouse.read(LAYER, "amount_sketches").groupBy("product").agg(F.kll_merge_agg_bigint("sketch").alias("sketch"))
    return merged.select("product", *[F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank)).alias(name)
                                      for name, rank in (("q1", 0.25), ("q3", 0.75))])
