"""Distributed dense numbering and prefix sums.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one task.
These operators give the same results with the work spread over range partitions:
rows are range-partitioned and sorted, tagged with their partition and position,
and written once to the shared folder (which freezes the sampled range bounds,
so every later read sees the same numbers, even after a lost executor); then
per-partition totals, one small row per partition, provide the offsets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.sources.storage import materialize

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def _partition_offsets(per_partition: DataFrame, weight: str) -> DataFrame:
    # One row per partition: the window runs on a table bounded by the partition count.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    return per_partition.select(
        "_pid", F.coalesce(F.sum(weight).over(before), F.lit(0)).alias("_offset"))


def dense_key(df: DataFrame, order: Sequence[Column], key: str, start: int = 1,
              partitions: int | None = None) -> DataFrame:
    """Add ``key`` numbering all rows ``start, start+1, ...`` in ``order``.

    Equal to ``row_number() over (order by ...)`` without funnelling the table
    through one task. Rows tied under ``order`` get distinct, arbitrary keys.
    """
    # Without an explicit count, adaptive execution may merge small range partitions;
    # it merges only neighbours, so partition order still follows the key order.
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    tagged = materialize(ranged.sortWithinPartitions(*order)
                         .withColumn("_row_id", F.monotonically_increasing_id()), "dense_key")
    pid = F.shiftright(F.col("_row_id"), _POS_BITS)
    pos = F.col("_row_id").bitwiseAND(F.lit((1 << _POS_BITS) - 1))
    counts = tagged.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = _partition_offsets(counts, "_n")
    keyed = tagged.join(F.broadcast(offsets), pid == F.col("_pid"))
    value = (F.col("_offset") + pos + F.lit(start)).cast("long")
    return keyed.select(*df.columns, value.alias(key))


def prefix_sum(df: DataFrame, order: Sequence[str], weight: str, out: str,
               partitions: int | None = None) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over all rows strictly before each row.

    ``order`` must identify rows uniquely (as in a histogram of distinct values),
    so "before" is well defined. With weight 1 this is ``rank() - 1``.
    """
    ordered = [F.col(c) for c in order]
    spread = df.repartitionByRange(partitions, *ordered) if partitions else df.repartitionByRange(*ordered)
    ranged = materialize(spread.withColumn("_pid", F.spark_partition_id()), "prefix_sum")
    local_before = Window.partitionBy("_pid").orderBy(*ordered).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum(weight).over(local_before), F.lit(0)))
    totals = ranged.groupBy("_pid").agg(F.sum(weight).alias("_total"))
    offsets = _partition_offsets(totals, "_total")
    joined = local.join(F.broadcast(offsets), "_pid")
    return joined.select(*df.columns, (F.col("_offset") + F.col("_local")).cast("long").alias(out))
