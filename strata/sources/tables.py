"""Reading feed tables stored as Parquet, one ``<name>.parquet`` per table under a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.schemas import BRONZE_SCHEMAS, CHANGE_LOG_SCHEMA

_SCHEMAS = dict(BRONZE_SCHEMAS, crm_cust_info_new=BRONZE_SCHEMAS["crm_cust_info"],
                crm_cust_changes=CHANGE_LOG_SCHEMA)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto a declared schema: same column order, declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one feed table from ``folder`` in its declared schema.

    The projection is lazy, so Catalyst still prunes unused columns and pushes
    filters into the Parquet scan.
    """
    return conform(spark.read.parquet(table_path(folder, name)), _SCHEMAS[name])
