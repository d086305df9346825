"""Data-quality checks. Each returns the offending rows (or, for profiles, the values found).

Row rules are plain filters, so they fuse with the scan; key and domain checks
are grouped aggregations with map-side partial aggregation.
"""

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import has_outer_spaces


def check_primary_key(df: DataFrame, key: str, count_name: str = "row_count") -> DataFrame:
    """Key values that are NULL or occur more than once, with their row counts."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    return counts.where((F.col(count_name) > 1) | F.col(key).isNull())


def check_unique(df: DataFrame, key: str, count_name: str = "duplicate_count") -> DataFrame:
    """Key values that occur more than once; a single NULL passes."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    return counts.where(F.col(count_name) > 1)


def outer_spaces_rule(cols: Sequence[str]) -> Column:
    """True when any listed column has leading or trailing spaces."""
    rule = None
    for c in cols:
        hit = F.coalesce(has_outer_spaces(c), F.lit(False))
        rule = hit if rule is None else (rule | hit)
    return rule


def check_outer_spaces(df: DataFrame, cols: Sequence[str], output: Sequence[str]) -> DataFrame:
    """Rows where any of ``cols`` has leading or trailing spaces, projected to ``output``."""
    return df.where(outer_spaces_rule(cols)).select(*output)


def profile_domain(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of a coded column, compared exactly."""
    return df.select(col).distinct()


def negative_or_missing_rule(col: str) -> Column:
    return (F.col(col) < 0) | F.col(col).isNull()


def check_non_negative(df: DataFrame, col: str) -> DataFrame:
    """Values that are negative or missing; zero passes."""
    return df.where(negative_or_missing_rule(col)).select(col)


def ends_before_start_rule(start: str, end: str) -> Column:
    return F.coalesce(F.col(end) < F.col(start), F.lit(False))


def check_validity_range(df: DataFrame, start: str, end: str) -> DataFrame:
    """Rows whose validity ends before it starts."""
    return df.where(ends_before_start_rule(start, end))


def bad_int_date_rule(col: str, lo: int, hi: int) -> Column:
    c = F.col(col)
    rule = (c <= 0) | (F.length(c.cast("string")) != 8) | (c > hi) | (c < lo)
    return F.coalesce(rule, F.lit(False))


def check_int_dates(df: DataFrame, col: str, lo: int = 19000101, hi: int = 20500101) -> DataFrame:
    """Integer dates that are not positive, not eight digits, or outside ``lo..hi``.

    The value 0 is reported as NULL; NULL inputs pass.
    """
    return df.where(bad_int_date_rule(col, lo, hi)).select(F.nullif(F.col(col), F.lit(0)).alias(col))


def date_order_rule(first: str, later: Sequence[str]) -> Column:
    rule = None
    for c in later:
        hit = F.coalesce(F.col(first) > F.col(c), F.lit(False))
        rule = hit if rule is None else (rule | hit)
    return rule


def check_date_order(df: DataFrame, first: str, later: Sequence[str]) -> DataFrame:
    """Rows where ``first`` falls after any of ``later``; comparisons with NULL flag nothing."""
    return df.where(date_order_rule(first, later))


def amount_rule(amount: str, quantity: str, price: str) -> Column:
    a, q, p = F.col(amount), F.col(quantity), F.col(price)
    missing = a.isNull() | q.isNull() | p.isNull() | (a <= 0) | (q <= 0) | (p <= 0)
    return missing | F.coalesce(a != q * p, F.lit(False))


def check_amount(df: DataFrame, amount: str, quantity: str, price: str) -> DataFrame:
    """Distinct (amount, quantity, price) triples that are missing, not positive or inconsistent."""
    return df.where(amount_rule(amount, quantity, price)).select(amount, quantity, price).distinct()


def check_date_range(df: DataFrame, col: str, lo: _dt.date, hi: _dt.date) -> DataFrame:
    """Distinct dates before ``lo`` or after ``hi``; NULL never appears."""
    c = F.col(col)
    return df.where((c < F.lit(lo)) | (c > F.lit(hi))).select(col).distinct()


def check_references(fact: DataFrame, references: Mapping[str, tuple[DataFrame, str]],
                     output: Sequence[str]) -> DataFrame:
    """Fact rows whose foreign key is NULL or absent from its dimension.

    ``references`` maps a fact column to ``(dimension, key column)``. Each
    dimension contributes its distinct keys only, so fan-out cannot occur.
    """
    rows = fact
    misses = []
    for i, (fk, (dim, key)) in enumerate(references.items()):
        flag = f"_hit{i}"
        keys = dim.select(F.col(key).alias(f"_key{i}")).distinct().withColumn(flag, F.lit(True))
        rows = rows.join(keys, F.col(fk) == F.col(f"_key{i}"), "left")
        misses.append(F.col(flag).isNull())
    miss = misses[0]
    for m in misses[1:]:
        miss = miss | m
    return rows.where(miss).select(*output)


def count_rules(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count rows matching each rule in one pass: rows ``(check_name, violations)``."""
    counts = df.agg(*[F.count_if(rule).alias(f"_c{i}") for i, rule in enumerate(rules.values())])
    pairs = [F.struct(F.lit(name).alias("check_name"), F.col(f"_c{i}").alias("violations"))
             for i, name in enumerate(rules)]
    return counts.select(F.explode(F.array(*pairs)).alias("r")).select("r.check_name", "r.violations")
