"""Per-group quantiles and interquartile-range outliers.

Exact quantiles never gather a group's rows: values are first counted per
(group, value) with map-side partial aggregation, and positions are found by
running counts over that histogram, whose size is bounded by the distinct values
of a group rather than its rows. The approximate variant uses Spark's mergeable
quantile sketch, which stays small however large a group grows.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.joins import salted_left_join

#: Sketch accuracy for approximate quantiles: rank error at most n / accuracy.
APPROX_ACCURACY = 10_000


def exact_quantiles(df: DataFrame, group: str, value: str, probs: Mapping[str, float]) -> DataFrame:
    """Per group, the linear-interpolation quantile at position ``p * (n - 1)`` of the
    sorted non-NULL values, for each ``name -> p`` in ``probs``. Rows: group, names."""
    v = F.col(value)
    hist = df.where(v.isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    ordered = Window.partitionBy(group).orderBy(value)
    hist = hist.select(
        group, value, "_c",
        F.coalesce(F.sum("_c").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.sum("_c").over(Window.partitionBy(group)).alias("_n"),
    )

    def value_at(index: Column) -> Column:
        return F.max(F.when((F.col("_before") <= index) & (index < F.col("_before") + F.col("_c")), v))

    aggs, finals = [], [F.col(group)]
    for name, p in probs.items():
        pos = F.lit(p) * (F.col("_n") - 1)
        aggs += [value_at(F.floor(pos)).alias(f"_{name}_lo"), value_at(F.ceil(pos)).alias(f"_{name}_hi"),
                 F.first(pos - F.floor(pos)).alias(f"_{name}_frac")]
        lo, hi, frac = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_frac")
        finals.append((lo + frac * (hi - lo)).cast("double").alias(name))
    return hist.groupBy(group).agg(*aggs).select(*finals)


def approx_quantiles(df: DataFrame, group: str, value: str, probs: Mapping[str, float],
                     accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Per group, approximate quantiles: each result is a value of the group whose
    rank is within ``n / accuracy`` of the exact rank."""
    pct = F.percentile_approx(value, list(probs.values()), accuracy)
    rows = df.where(F.col(value).isNotNull()).groupBy(group).agg(pct.alias("_q"))
    return rows.select(group, *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(probs)])


def iqr_outliers(lines: DataFrame, quartiles: DataFrame, group: str, value: str, k: float = 1.5) -> DataFrame:
    """Lines whose ``value`` lies more than ``k`` interquartile ranges outside the
    quartiles ``q1``/``q3`` of their group (NULL groups matched as one group)."""
    q = quartiles.withColumnRenamed(group, "_g")
    joined = salted_left_join(lines, q, group, "_g", null_safe=True, how="inner")
    iqr = F.col("q3") - F.col("q1")
    v = F.col(value)
    return joined.where((v < F.col("q1") - k * iqr) | (v > F.col("q3") + k * iqr)).drop("_g")
