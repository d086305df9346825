"""Validity ranges of versioned rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def derive_validity(df: DataFrame, group: str | Column, start: str, end: str,
                    tie_break: Sequence[Column] = ()) -> DataFrame:
    """Date each version of ``group`` up to the day before the next version starts.

    Rows are ordered by ``start`` (then ``tie_break``) within their group; the last
    version gets a NULL ``end``, meaning it is current. Any end date the source
    carried is replaced. A group holds the versions of one thing, so it is small.
    """
    order = [F.col(start).asc_nulls_first(), *tie_break]
    next_start = F.lead(F.col(start)).over(Window.partitionBy(group).orderBy(*order))
    return df.withColumn(end, F.date_sub(next_start.cast("date"), 1))


def current_versions(df: DataFrame, end: str) -> DataFrame:
    """Rows whose validity is open-ended."""
    return df.where(F.col(end).isNull())
