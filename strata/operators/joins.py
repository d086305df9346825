"""Joins between feeds keyed by business keys."""

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from strata.functions.text import match_key


def loose_left_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Left outer equi-join on business keys compared ignoring letter case and
    trailing spaces. Every matching right row yields a row; NULL keys never match."""
    lk, rk = "_lk", "_rk"
    joined = left.withColumn(lk, match_key(left_key)).join(
        right.withColumn(rk, match_key(right_key)), F.col(lk) == F.col(rk), "left")
    return joined.drop(lk, rk)


def hot_keys(df: DataFrame, key: str, min_share: float | None = None, fraction: float = 0.02, seed: int = 17) -> list:
    """Keys holding at least ``min_share`` of ``df``'s rows, estimated from a sample.

    By default a key is hot when it alone would fill twice an average shuffle partition, so there
    are at most half as many hot keys as partitions. NULL keys are not reported.
    """
    if min_share is None:
        min_share = 2.0 / max(2, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    sample = df.select(key).where(F.col(key).isNotNull()).sample(fraction=fraction, seed=seed)
    total = sample.count()
    if total == 0:
        return []
    counts = sample.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_share * total)
    return [r[0] for r in counts.collect()]


def hot_keys_of(df: DataFrame, keys: Mapping[str, Column], fraction: float = 0.02, seed: int = 17) -> dict[str, list]:
    """The hot keys (see :func:`hot_keys`) of several joins of ``df``, from one pass over a sample."""
    partitions = max(2, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    seen = Observation(f"sampled_rows_{uuid.uuid4().hex[:6]}")
    sample = df.select(*[key.alias(name) for name, key in keys.items()]).sample(fraction=fraction, seed=seed) \
        .observe(seen, F.count(F.lit(1)).alias("n"))
    found = sample.groupingSets([[F.col(name)] for name in keys], *keys).agg(
        F.grouping_id().alias("_which"), F.count(F.lit(1)).alias("_n"))
    # A key with two average partitions of rows is hot, so no join has more of them than half its partitions.
    top = found.orderBy(F.desc("_n")).limit(partitions * len(keys)).collect()
    least = 2.0 / partitions * seen.get["n"]
    single = {(1 << len(keys)) - 1 - (1 << (len(keys) - 1 - i)): name for i, name in enumerate(keys)}
    hot: dict[str, list] = {name: [] for name in keys}
    for row in top:
        name = single[row["_which"]]
        if row["_n"] >= least and row[name] is not None:
            hot[name].append(row[name])
    return hot


def salted_loose_left_join(big: DataFrame, small: DataFrame, big_key: str, small_key: str,
                           hot: list | None = None) -> DataFrame:
    """:func:`loose_left_join` that spreads hot and NULL keys of ``big`` over many tasks."""
    return salted_left_join(big.withColumn("_lk", match_key(big_key)), small.withColumn("_rk", match_key(small_key)),
                            "_lk", "_rk", hot).drop("_lk", "_rk")


def salted_left_join(big: DataFrame, small: DataFrame, big_key: str, small_key: str,
                     hot: list | None = None, buckets: int | None = None, extra=None,
                     null_safe: bool = False, how: str = "left") -> DataFrame:
    """Left outer equi-join that spreads hot keys of ``big`` over ``buckets`` tasks.

    Rows of ``big`` with a hot key get a salt from a hash of the whole row
    (deterministic, so retried tasks route rows identically); the ``small`` rows
    of hot keys are repeated once per salt. Other keys use salt 0 and join as
    usual. Each ``big`` row still meets every matching ``small`` row exactly once.
    NULL keys match nothing and are spread too, unless ``null_safe`` makes them keys.
    ``extra`` adds a condition to the join; ``null_safe`` makes NULL keys match.
    """
    hot = hot_keys(big, big_key) if hot is None else hot
    keys_match = (F.col(big_key).eqNullSafe(F.col(small_key)) if null_safe
                  else F.col(big_key) == F.col(small_key))
    if extra is not None:
        keys_match = keys_match & extra
    if null_safe and not hot:
        return big.join(small, keys_match, how)
    spark = big.sparkSession
    buckets = buckets or max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    spread_out = F.col(big_key).isin(hot) if null_safe else F.col(big_key).isin(hot) | F.col(big_key).isNull()
    salt = F.when(spread_out, F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(buckets)))
    salted_big = big.withColumn("_salt", salt.otherwise(F.lit(0)).cast("int"))
    spread = F.when(F.col(small_key).isin(hot), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    salted_small = small.withColumn("_small_salt", F.explode(spread))
    cond = keys_match & (F.col("_salt") == F.col("_small_salt"))
    return salted_big.join(salted_small, cond, how).drop("_salt", "_small_salt")
