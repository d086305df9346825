"""Load jobs: bronze and silver loads, the full refresh, tolerant ingestion,
incremental extraction, batch appends and customer dimension loads.

All writes go through :class:`Warehouse`. A load commits the tables that belong together as one
snapshot, so a failed or stopped load never exposes a partial table or new tables beside old ones. Loads into
a target that exists build on it.
"""

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import scd
from strata.operators.columns import stamp_load_time
from strata.operators.keys import dense_key
from strata.plans import gold, quality, silver
from strata.sources.buckets import merge_rows, store_by_key
from strata.sources.feeds import ingest_csv, ingest_csv_tolerant
from strata.sources.schemas import BRONZE_SCHEMAS, FEEDS
from strata.sources.storage import scratch_path
from strata.sources.tables import read_feed
from strata.sources.warehouse import StepResult, Warehouse, step_rows

#: Customer attributes whose change opens a new type 2 version.
TRACKED_CUSTOMER_COLUMNS = ["cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]


def scratch_warehouse(spark: SparkSession) -> Warehouse:
    """A new warehouse that leaves the session catalog alone."""
    return Warehouse(spark, scratch_path(spark, "warehouse"), in_catalog=False)


# -- bronze, silver, gold --------------------------------------------------------------

def load_bronze_feeds(warehouse: Warehouse, feeds: Mapping[str, str]) -> list[StepResult]:
    """Load each feed file into its bronze table, in order, stopping at the first failure.

    ``feeds`` maps a feed name to the path of its file (or folder of files).
    Each table is replaced by a new version; rows are counted during the write.
    """
    steps = []
    for name in FEEDS:
        df = ingest_csv(warehouse.spark, feeds[name], BRONZE_SCHEMAS[name])
        steps.append((name, lambda df=df, name=name: warehouse.publish(df, "bronze", name)))
    return warehouse.run_batch("bronze", steps)


def load_bronze(spark: SparkSession, feeds: Mapping[str, str], warehouse: Warehouse | None = None) -> DataFrame:
    """Load the six feed files into bronze; one audit row per feed (table_name, rows_loaded, status, seconds)."""
    warehouse = warehouse or scratch_warehouse(spark)
    return step_rows(spark, load_bronze_feeds(warehouse, feeds), "rows_loaded")


def stamped_silver(bronze: Mapping[str, DataFrame], as_of: _dt.datetime) -> dict[str, DataFrame]:
    """Silver tables from bronze tables, each stamped with the one load time ``as_of``."""
    return {name: stamp_load_time(silver.SILVER_TRANSFORMS[name](bronze[name], as_of.date()), as_of)
            for name in FEEDS}


def now(spark: SparkSession) -> _dt.datetime:
    """The current time in the session's time zone, which load times are stated in."""
    return spark.sql("SELECT CAST(localtimestamp() AS STRING) AS now").select(
        F.to_timestamp_ntz("now").alias("now")).first()["now"]


def load_silver_tables(warehouse: Warehouse, bronze: Mapping[str, DataFrame], as_of: _dt.datetime,
                       text_limit: int | None = None) -> list[StepResult]:
    """Cleanse and publish the six silver tables, stopping at the first failure.

    With ``text_limit`` (such as :data:`TEXT_LIMIT`), a table holding a longer
    text value fails its write and keeps its previous version.
    """
    steps = [(name, lambda df=df, name=name: warehouse.publish(df, "silver", name, text_limit))
             for name, df in stamped_silver(bronze, as_of).items()]
    return warehouse.run_batch("silver", steps)


def load_silver(spark: SparkSession, source: str, as_of: _dt.datetime | None = None,
                warehouse: Warehouse | None = None) -> DataFrame:
    """Cleanse the bronze tables in ``source`` into silver; one audit row per table
    (table_name, rows_written, status, seconds). ``as_of`` is the load time, the current one by default. A
    warehouse that has gold objects gets them rebuilt from the new silver tables; readers see both change at once."""
    warehouse = warehouse or scratch_warehouse(spark)
    bronze = {name: read_feed(spark, source, name) for name in FEEDS}
    with warehouse.transaction("silver load"):
        loaded = load_silver_tables(warehouse, bronze, as_of or now(spark))
        if warehouse.has("gold", "dim_customer"):
            publish_gold(warehouse)
    return step_rows(spark, loaded, "rows_written")


#: The gold fact as a catalog view over the current silver sales and gold dimensions.
FACT_SALES_VIEW_SQL = """
SELECT s.sls_ord_num AS order_number, p.product_number, c.customer_id, s.sls_order_dt AS order_date,
       s.sls_ship_dt AS ship_date, s.sls_due_dt AS due_date, s.sls_sales AS sales_amount,
       s.sls_quantity AS quantity, s.sls_price AS price
FROM silver.crm_sales_details s
LEFT JOIN gold.dim_customer c ON s.sls_cust_id = c.customer_id
LEFT JOIN gold.dim_product p ON upper(rtrim(s.sls_prd_key)) = upper(rtrim(p.product_number))
"""

GOLD_OBJECTS = ("dim_customer", "dim_product", "fact_sales")


def publish_gold(warehouse: Warehouse) -> list[StepResult]:
    """Rebuild both dimensions from current silver tables and publish them with the fact view."""
    def current(name: str) -> DataFrame:
        return warehouse.read("silver", name).drop("dwh_create_date")

    def customers() -> int:
        rows = gold.customer_rows(current("crm_cust_info"), current("erp_cust_az12"), current("erp_loc_a101"))
        return warehouse.publish(gold.key_customers(rows), "gold", "dim_customer")

    def products() -> int:
        rows = gold.product_rows(current("crm_prd_info"), current("erp_px_cat_g1v2"))
        return warehouse.publish(gold.key_products(rows), "gold", "dim_product")

    def fact_view() -> int:
        warehouse.publish_view("fact_sales", FACT_SALES_VIEW_SQL)
        return warehouse.read("gold", "fact_sales").count()

    return warehouse.run_batch("gold", [
        ("dim_customer", customers), ("dim_product", products), ("fact_sales", fact_view)])


def publish_quality_report(warehouse: Warehouse, as_of: _dt.date) -> StepResult:
    """Run every check over the current bronze, silver and gold tables and store the report."""
    def current(layer: str, name: str) -> DataFrame:
        return warehouse.read(layer, name).drop("dwh_create_date")

    star = gold.Star(current("gold", "dim_customer"), current("gold", "dim_product"),
                     current("silver", "crm_sales_details"))
    report = quality.quality_report_from(
        current("bronze", "crm_sales_details"), current("silver", "crm_cust_info"), current("silver", "crm_prd_info"),
        star.sales, current("silver", "erp_cust_az12"), current("silver", "erp_loc_a101"),
        current("silver", "erp_px_cat_g1v2"), star, as_of)
    return warehouse.run_step("gold", "quality_report", lambda: warehouse.publish(report, "gold", "quality_report"))


def refresh_warehouse(spark: SparkSession, feeds: Mapping[str, str], warehouse: Warehouse | None = None,
                      as_of: _dt.datetime | None = None) -> DataFrame:
    """Run bronze, silver and gold in order, store the quality report, and report the
    row count of each gold object. Silver and gold become visible together."""
    warehouse = warehouse or Warehouse(spark, scratch_path(spark, "warehouse"))
    as_of = as_of or now(spark)
    load_bronze_feeds(warehouse, feeds)
    with warehouse.transaction("refresh"):
        load_silver_tables(warehouse, {name: warehouse.read("bronze", name) for name in FEEDS}, as_of)
        publish_gold(warehouse)
        publish_quality_report(warehouse, as_of.date())
    parts = [warehouse.read("gold", name).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("object_name"), "row_count") for name in GOLD_OBJECTS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_sales_tolerant(spark: SparkSession, path: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Load a sales feed file tolerantly: good lines to bronze, malformed lines to
    ``bronze.crm_sales_details_rejects``; returns the rejects."""
    warehouse = warehouse or scratch_warehouse(spark)
    rows, rejects = ingest_csv_tolerant(spark, path, BRONZE_SCHEMAS["crm_sales_details"])

    def write():
        with warehouse.transaction("tolerant load"):
            loaded = warehouse.publish(rows, "bronze", "crm_sales_details")
            rejected = warehouse.publish(rejects, "bronze", "crm_sales_details_rejects")
        return loaded, rejected

    warehouse.run_step("bronze", "crm_sales_details", write)
    return warehouse.read("bronze", "crm_sales_details_rejects")


# -- incremental and batch loads --------------------------------------------------------

def stored_mark(warehouse: Warehouse, name: str, initial_mark: _dt.date) -> _dt.date:
    """The high-water mark of extract ``name``, or ``initial_mark`` before its first run."""
    if not warehouse.has("state", f"{name}_mark"):
        return initial_mark
    return warehouse.read("state", f"{name}_mark").first()["mark"]


def extract_incremental(warehouse: Warehouse, df: DataFrame, column: str, name: str,
                        initial_mark: _dt.date) -> DataFrame:
    """Extract rows with ``column`` past the stored high-water mark, then advance the mark.

    The mark is a one-row table ``state.<name>_mark``, committed together with the extract: the
    largest value extracted (unchanged when nothing was extracted). A run that fails leaves both as they were.
    """
    mark = stored_mark(warehouse, name, initial_mark)
    with warehouse.transaction(f"extract {name}"):
        warehouse.publish(df.where(F.col(column) > F.lit(mark)), "extracts", name)
        extracted = warehouse.read("extracts", name)
        latest = extracted.agg(F.max(column).alias("m")).first()["m"] or mark
        warehouse.publish(warehouse.spark.createDataFrame([(latest,)], "mark date"), "state", f"{name}_mark")
    return extracted


def extract_incremental_sales(spark: SparkSession, source: str, initial_mark: _dt.date = _dt.date(2024, 6, 30),
                              warehouse: Warehouse | None = None) -> DataFrame:
    """Silver sales lines ordered after the stored mark (first run: ``initial_mark``)."""
    warehouse = warehouse or scratch_warehouse(spark)
    mark = stored_mark(warehouse, "sales", initial_mark)
    # The integer date filters the Parquet scan; the parsed date is the exact rule.
    recent = read_feed(spark, source, "crm_sales_details").where(F.col("sls_order_dt") > int(mark.strftime("%Y%m%d")))
    return extract_incremental(warehouse, silver.cleanse_sales(recent), "sls_order_dt", "sales", initial_mark)


def arrange_sales_by_month(warehouse: Warehouse) -> int:
    """Rewrite the stored silver sales with files of their own for each order month; return the lines.

    It also gathers the small parts that streams leave, so run it from time to time.
    """
    month = F.coalesce(F.date_format("sls_order_dt", "yyyy-MM"), F.lit(_UNDATED))
    lines = warehouse.read("silver", "crm_sales_details").withColumn("month", month)
    return warehouse.publish_buckets(lines, "silver", "crm_sales_details", "month")


_UNDATED = "0000-00"


def extract_stored_sales(warehouse: Warehouse, initial_mark: _dt.date) -> DataFrame:
    """Stored silver sales ordered after the high-water mark; see :func:`extract_incremental`.

    Of sales arranged by month, only files of months that may hold newer lines are opened.
    """
    oldest = f"month={stored_mark(warehouse, 'stored_sales', initial_mark):%Y-%m}"
    parts = warehouse.snapshot().tables["silver.crm_sales_details"].parts
    newer = [part for part in parts if not part.startswith("month=") or part >= oldest]
    return extract_incremental(warehouse, warehouse.read("silver", "crm_sales_details", newer), "sls_order_dt",
                               "stored_sales", initial_mark)


def load_batch(df: DataFrame, target: str, batch_col: str, batch_id: int) -> None:
    """Write ``df`` as batch ``batch_id`` of a target partitioned by ``batch_col``.

    The batch's own folder is overwritten, so replaying a batch replaces it, also if it has
    become empty.
    """
    df.write.mode("overwrite").parquet(f"{target}/{batch_col}={batch_id}")


def load_append_sales(spark: SparkSession, source: str, years=range(2019, 2025), replay=(2023,),
                      target: str | None = None) -> DataFrame:
    """Load silver sales in yearly batches (then replay some) into a batch-partitioned target."""
    target = target or scratch_path(spark, "sales_batches")
    bronze = read_feed(spark, source, "crm_sales_details")
    for year in [*years, *replay]:
        # The integer range is pushed to the Parquet scan; the parsed year is the exact rule.
        raw = bronze.where(F.col("sls_order_dt").between(year * 10000 + 101, year * 10000 + 1231))
        batch = silver.cleanse_sales(raw).where(F.year("sls_order_dt") == year)
        load_batch(batch, target, "batch_id", year)
    return spark.read.parquet(target).select(*silver.SALES_COLUMNS, F.col("batch_id").cast("int"))


# -- customer dimension loads -------------------------------------------------------------

def _customer_snapshots(spark: SparkSession, source: str) -> tuple[DataFrame, DataFrame]:
    return (silver.cleanse_customers(read_feed(spark, source, "crm_cust_info")),
            silver.cleanse_customers(read_feed(spark, source, "crm_cust_info_new")))


def _rewrite(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    warehouse.publish(df, "gold", name)
    return warehouse.read("gold", name)


def load_scd0_customers(spark: SparkSession, source: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Add customers new in the later extract to the stored ones, which never change.

    A warehouse without the table starts from the earlier extract.
    """
    warehouse = warehouse or scratch_warehouse(spark)
    old, new = _customer_snapshots(spark, source)
    target = warehouse.read("gold", "customers_scd0") if warehouse.has("gold", "customers_scd0") else old
    return _rewrite(warehouse, "customers_scd0", scd.insert_new(target, new, ["cst_id"]))


def load_upsert_customers(spark: SparkSession, source: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The later extract overwrites and adds customers in the stored table; surrogate keys are kept.

    Only key buckets in which a customer changed are rewritten. A warehouse without the table starts from the
    earlier extract.
    """
    warehouse = warehouse or scratch_warehouse(spark)
    old, new = _customer_snapshots(spark, source)
    with warehouse.transaction("customer upsert"):
        if not warehouse.has("gold", "customers_scd1"):
            store_by_key(warehouse, dense_key(old, [F.col("cst_id").asc()], "customer_key"), "gold", "customers_scd1",
                         ["cst_id"], buckets=_buckets(spark))
        merge_rows(warehouse, "gold", "customers_scd1", new, ["cst_id"], "customer_key")
    return warehouse.read("gold", "customers_scd1").select("customer_key", *silver.CUSTOMER_COLUMNS)


def _buckets(spark: SparkSession) -> int:
    """As many key buckets as a shuffle has partitions, which are sized for the cluster's tables."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def load_scd2_customers(spark: SparkSession, source: str, first_load: _dt.date = _dt.date(2024, 12, 31),
                        second_load: _dt.date = _dt.date(2025, 1, 31),
                        warehouse: Warehouse | None = None) -> DataFrame:
    """Type 2 history: the later extract, loaded on ``second_load``, extends the stored versions.

    A warehouse without a history starts from the earlier extract, loaded on ``first_load``.
    """
    warehouse = warehouse or scratch_warehouse(spark)
    old, new = _customer_snapshots(spark, source)
    stored = warehouse.has("gold", "customers_scd2")
    history = warehouse.read("gold", "customers_scd2") if stored else scd.open_versions(old, first_load)
    updated = scd.apply_scd2(history, new, ["cst_id"], TRACKED_CUSTOMER_COLUMNS, second_load)
    return _rewrite(warehouse, "customers_scd2", updated).select(
        *silver.CUSTOMER_COLUMNS, "valid_from", "valid_to", "is_current")


def historize_customer_changes(spark: SparkSession, source: str, first_load: _dt.date = _dt.date(2024, 12, 31),
                               warehouse: Warehouse | None = None) -> DataFrame:
    """Extend the stored customer history with the change log, so that any past state can be looked up by date.

    A warehouse without a history starts from silver customers as of ``first_load``. The last change
    of a customer's day counts. The new history is published once, complete.
    """
    warehouse = warehouse or scratch_warehouse(spark)
    if warehouse.has("gold", "customer_history"):
        history = warehouse.read("gold", "customer_history")
    else:
        history = scd.open_versions(silver.silver_customers(spark, source), first_load)
    log = read_feed(spark, source, "crm_cust_changes").withColumn("valid_from", F.to_date("change_ts"))
    latest = scd.latest_changes(log, ["cst_id", "valid_from"], "change_seq")
    images = silver.cleanse_customer_attributes(latest, ["valid_from", "op"]).withColumn("deleted", F.col("op") == "D")
    return _rewrite(warehouse, "customer_history",
                    scd.extend_history(history, images, ["cst_id"], TRACKED_CUSTOMER_COLUMNS))


def capture_customer_changes(spark: SparkSession, source: str) -> DataFrame:
    """Inserts, updates and deletes between the two customer extracts."""
    old, new = _customer_snapshots(spark, source)
    return scd.capture_changes(old, new, ["cst_id"]).select(
        "cst_id", "change_type", *silver.CUSTOMER_COLUMNS[1:])


def merge_customer_changes(spark: SparkSession, source: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Apply the customer change log to the stored customers: last change per customer wins.

    A warehouse without the table starts from silver customers. Only key buckets with changes are rewritten.
    """
    warehouse = warehouse or scratch_warehouse(spark)
    latest = scd.latest_changes(read_feed(spark, source, "crm_cust_changes"), ["cst_id"], "change_seq")
    images = silver.cleanse_customer_attributes(latest.where(F.col("op") != "D"))
    with warehouse.transaction("customer changes"):
        if not warehouse.has("gold", "customers_merged"):
            store_by_key(warehouse, silver.silver_customers(spark, source), "gold", "customers_merged", ["cst_id"],
                         buckets=_buckets(spark))
        merge_rows(warehouse, "gold", "customers_merged", images, ["cst_id"], deleted=latest.where(F.col("op") == "D"))
    return warehouse.read("gold", "customers_merged")


# Reference SQL (DuckDB dialect) for the loads whose result is fixed by their inputs.

_NEW_CUSTOMERS_SQL = silver.SILVER_CUSTOMERS_SQL.replace("FROM crm_cust_info WHERE", "FROM crm_cust_info_new WHERE")
_CUSTOMER_COLS = ", ".join(silver.CUSTOMER_COLUMNS)
_SNAPSHOTS = f"WITH old AS ({silver.SILVER_CUSTOMERS_SQL}), new AS ({_NEW_CUSTOMERS_SQL})"

LOAD_SCD0_CUSTOMERS_SQL = _SNAPSHOTS + f"""
SELECT {_CUSTOMER_COLS} FROM old
UNION ALL SELECT {_CUSTOMER_COLS} FROM new WHERE cst_id NOT IN (SELECT cst_id FROM old)"""

LOAD_UPSERT_CUSTOMERS_SQL = _SNAPSHOTS + f""",
keyed AS (SELECT CAST(row_number() OVER (ORDER BY cst_id) AS BIGINT) AS customer_key, * FROM old),
added AS (SELECT * FROM new WHERE cst_id NOT IN (SELECT cst_id FROM old))
SELECT k.customer_key, k.cst_id, CASE WHEN n.cst_id IS NULL THEN k.cst_key ELSE n.cst_key END AS cst_key,
       CASE WHEN n.cst_id IS NULL THEN k.cst_firstname ELSE n.cst_firstname END AS cst_firstname,
       CASE WHEN n.cst_id IS NULL THEN k.cst_lastname ELSE n.cst_lastname END AS cst_lastname,
       CASE WHEN n.cst_id IS NULL THEN k.cst_marital_status ELSE n.cst_marital_status END AS cst_marital_status,
       CASE WHEN n.cst_id IS NULL THEN k.cst_gndr ELSE n.cst_gndr END AS cst_gndr,
       CASE WHEN n.cst_id IS NULL THEN k.cst_create_date ELSE n.cst_create_date END AS cst_create_date
FROM keyed k LEFT JOIN new n USING (cst_id)
UNION ALL
SELECT CAST((SELECT count(*) FROM old) + row_number() OVER (ORDER BY cst_id) AS BIGINT), {_CUSTOMER_COLS} FROM added"""

LOAD_SCD2_CUSTOMERS_SQL = _SNAPSHOTS + f""",
changed AS (
    SELECT o.cst_id FROM old o JOIN new n USING (cst_id)
    WHERE o.cst_firstname IS DISTINCT FROM n.cst_firstname OR o.cst_lastname IS DISTINCT FROM n.cst_lastname
       OR o.cst_marital_status IS DISTINCT FROM n.cst_marital_status OR o.cst_gndr IS DISTINCT FROM n.cst_gndr),
closing AS (SELECT cst_id FROM changed UNION SELECT cst_id FROM old WHERE cst_id NOT IN (SELECT cst_id FROM new))
SELECT {_CUSTOMER_COLS}, DATE '2024-12-31' AS valid_from,
       CASE WHEN cst_id IN (SELECT cst_id FROM closing) THEN DATE '2025-01-30' END AS valid_to,
       cst_id NOT IN (SELECT cst_id FROM closing) AS is_current
FROM old
UNION ALL
SELECT {_CUSTOMER_COLS}, DATE '2025-01-31', CAST(NULL AS DATE), TRUE FROM new
WHERE cst_id IN (SELECT cst_id FROM changed) OR cst_id NOT IN (SELECT cst_id FROM old)"""

HISTORIZE_CUSTOMER_CHANGES_SQL = f"""WITH old AS ({silver.SILVER_CUSTOMERS_SQL}),
log AS (SELECT *, CAST(change_ts AS DATE) AS day FROM crm_cust_changes),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cst_id, day ORDER BY change_seq DESC) AS rn
                          FROM log) WHERE rn = 1),
events AS (
    SELECT {_CUSTOMER_COLS}, DATE '2024-12-31' AS day, FALSE AS gone FROM old
    UNION ALL
    SELECT cst_id, cst_key, trim(cst_firstname), trim(cst_lastname),
           CASE upper(trim(cst_marital_status)) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' ELSE 'n/a' END,
           CASE upper(trim(cst_gndr)) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'n/a' END,
           cst_create_date, day, op = 'D' FROM latest),
state AS (SELECT *, CASE WHEN NOT gone THEN struct_pack(a := cst_firstname, b := cst_lastname,
                                                         c := cst_marital_status, d := cst_gndr) END AS now FROM events),
bounds AS (SELECT * FROM (SELECT *, lag(now) OVER (PARTITION BY cst_id ORDER BY day) AS before FROM state)
           WHERE now IS NULL OR now IS DISTINCT FROM before),
dated AS (SELECT *, CAST(lead(day) OVER (PARTITION BY cst_id ORDER BY day) - INTERVAL 1 DAY AS DATE) AS valid_to FROM bounds)
SELECT {_CUSTOMER_COLS}, day AS valid_from, valid_to, valid_to IS NULL AS is_current FROM dated WHERE NOT gone"""

CAPTURE_CUSTOMER_CHANGES_SQL = _SNAPSHOTS + """
SELECT coalesce(n.cst_id, o.cst_id) AS cst_id,
       CASE WHEN o.cst_id IS NULL THEN 'insert' WHEN n.cst_id IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       n.cst_key, n.cst_firstname, n.cst_lastname, n.cst_marital_status, n.cst_gndr, n.cst_create_date
FROM old o FULL OUTER JOIN new n ON o.cst_id = n.cst_id
WHERE o.cst_id IS NULL OR n.cst_id IS NULL
   OR o.cst_key IS DISTINCT FROM n.cst_key OR o.cst_firstname IS DISTINCT FROM n.cst_firstname
   OR o.cst_lastname IS DISTINCT FROM n.cst_lastname OR o.cst_marital_status IS DISTINCT FROM n.cst_marital_status
   OR o.cst_gndr IS DISTINCT FROM n.cst_gndr OR o.cst_create_date IS DISTINCT FROM n.cst_create_date"""

MERGE_CUSTOMER_CHANGES_SQL = f"""WITH old AS ({silver.SILVER_CUSTOMERS_SQL}),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY change_seq DESC) AS rn
                          FROM crm_cust_changes) WHERE rn = 1)
SELECT {_CUSTOMER_COLS} FROM old WHERE cst_id NOT IN (SELECT cst_id FROM latest)
UNION ALL
SELECT cst_id, cst_key, trim(cst_firstname), trim(cst_lastname),
       CASE upper(trim(cst_marital_status)) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' ELSE 'n/a' END,
       CASE upper(trim(cst_gndr)) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'n/a' END, cst_create_date
FROM latest WHERE op != 'D'"""

EXTRACT_INCREMENTAL_SALES_SQL = f"WITH {silver.SILVER_CTES} SELECT * FROM silver_sales WHERE sls_order_dt > DATE '2024-06-30'"

LOAD_APPEND_SALES_SQL = f"""WITH {silver.SILVER_CTES}
SELECT *, CAST(year(sls_order_dt) AS INTEGER) AS batch_id FROM silver_sales
WHERE year(sls_order_dt) BETWEEN 2019 AND 2024"""

LOAD_SILVER_ROWS_SQL = f"WITH {silver.SILVER_CTES} " + " UNION ALL ".join(
    f"SELECT '{feed}' AS table_name, (SELECT count(*) FROM {table}) AS rows_written, 'ok' AS status"
    for feed, table in (("crm_cust_info", "silver_customers"), ("crm_prd_info", "silver_products"),
                        ("crm_sales_details", "silver_sales"), ("erp_cust_az12", "silver_demographics"),
                        ("erp_loc_a101", "silver_locations"), ("erp_px_cat_g1v2", "silver_categories")))
