"""Declared schemas of the six feeds (bronze layer) and their text limit."""

from pyspark.sql import types as T

#: Every text column of the feeds is declared with this many characters at most.
TEXT_LIMIT = 50

_S, _L, _I, _D, _TS = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.TimestampNTZType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


BRONZE_SCHEMAS: dict[str, T.StructType] = {
    "crm_cust_info": _schema(
        ("cst_id", _L), ("cst_key", _S), ("cst_firstname", _S), ("cst_lastname", _S),
        ("cst_marital_status", _S), ("cst_gndr", _S), ("cst_create_date", _D),
    ),
    "crm_prd_info": _schema(
        ("prd_id", _L), ("prd_key", _S), ("prd_nm", _S), ("prd_cost", _I), ("prd_line", _S),
        ("prd_start_dt", _TS), ("prd_end_dt", _TS),
    ),
    "crm_sales_details": _schema(
        ("sls_ord_num", _S), ("sls_prd_key", _S), ("sls_cust_id", _L), ("sls_order_dt", _I),
        ("sls_ship_dt", _I), ("sls_due_dt", _I), ("sls_sales", _I), ("sls_quantity", _I),
        ("sls_price", _I),
    ),
    "erp_cust_az12": _schema(("cid", _S), ("bdate", _D), ("gen", _S)),
    "erp_loc_a101": _schema(("cid", _S), ("cntry", _S)),
    "erp_px_cat_g1v2": _schema(("id", _S), ("cat", _S), ("subcat", _S), ("maintenance", _S)),
}

#: Feed names in load order.
FEEDS = tuple(BRONZE_SCHEMAS)

#: The CRM customer feeds that share the customer schema.
CUSTOMER_SCHEMA = BRONZE_SCHEMAS["crm_cust_info"]

CHANGE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("change_seq", _L, True),
        T.StructField("op", _S, True),
        T.StructField("change_ts", _TS, True),
        T.StructField("extract_ts", _TS, True),
        *CUSTOMER_SCHEMA.fields,
    ]
)
