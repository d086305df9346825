"""Small column-shaping operators used by every layer."""

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select the ``mapping`` keys, renamed to their values, in mapping order."""
    return df.select([F.col(source).alias(target) for source, target in mapping.items()])


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key columns are all present (the filter reaches the Parquet scan)."""
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else (cond & F.col(k).isNotNull())
    return df.where(cond)


def fill_missing(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULLs of the given columns with their defaults; other values stay."""
    return df.select([F.coalesce(F.col(c), F.lit(defaults[c])).alias(c) if c in defaults else F.col(c)
                      for c in df.columns])


def stamp_load_time(df: DataFrame, as_of: _dt.datetime, column: str = "dwh_create_date") -> DataFrame:
    """Add the load time of the run as a timestamp column on every row.

    A time without a zone is in the session's time zone, whatever the machine's own is.
    """
    return df.withColumn(column, F.lit(as_of.isoformat(sep=" ")).cast("timestamp"))
