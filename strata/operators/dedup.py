"""Keep one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dedup_latest(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per ``keys`` under ``order`` (newest first, say).

    Expressed as ``row_number() = 1`` so Catalyst plans a ``WindowGroupLimit``
    before the shuffle: each map task keeps only its best row per key, which also
    collapses a key that holds a large share of all rows before it is exchanged.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")
