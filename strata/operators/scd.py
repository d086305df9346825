"""Slowly changing dimension loads and change capture, expressed as joins.

Parquet tables cannot be updated in place, so every load computes the complete
new version of the target from the old version and the source; the caller
writes it as a new version (see :class:`strata.sources.warehouse.Warehouse`).
"""

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.keys import dense_key


def _same(cols: Sequence[str], left: str, right: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def insert_new(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Type 0: keep every target row; add source rows whose key the target lacks."""
    return target.unionByName(source.join(target.select(*keys), list(keys), "left_anti"))


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], surrogate: str,
           last: int | None = None) -> DataFrame:
    """Type 1: source rows replace target rows with the same key; new keys are added.

    Existing rows keep their surrogate key; new keys are numbered after ``last``, the
    largest existing one (looked up in ``target`` if not given), in key order.
    """
    cols = [c for c in source.columns if c not in keys]
    t, s = target.alias("t"), source.alias("s")
    joined = t.join(s.withColumn("_in_source", F.lit(True)), list(keys), "full_outer")
    merged = joined.select(
        F.col(f"t.{surrogate}").alias(surrogate), *keys,
        *[F.when(F.col("_in_source"), F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in cols])
    existing = merged.where(F.col(surrogate).isNotNull())
    start = (last if last is not None else target.agg(F.max(surrogate)).first()[0] or 0) + 1
    new = dense_key(merged.where(F.col(surrogate).isNull()).drop(surrogate),
                    [F.col(k).asc_nulls_first() for k in keys], surrogate, start=start)
    return existing.unionByName(new)


def open_versions(snapshot: DataFrame, load_date: _dt.date) -> DataFrame:
    """Type 2 history of a first load: one open version per row."""
    return snapshot.select("*", F.lit(load_date).alias("valid_from"), F.lit(None).cast("date").alias("valid_to"),
                           F.lit(True).alias("is_current"))


def apply_scd2(history: DataFrame, snapshot: DataFrame, keys: Sequence[str], tracked: Sequence[str],
               load_date: _dt.date) -> DataFrame:
    """Type 2: a change in ``tracked`` columns closes the open version the day before
    ``load_date`` and opens a new one; keys missing from the snapshot are closed."""
    attrs = [c for c in snapshot.columns if c not in keys]
    closed_before = history.where(~F.col("is_current"))
    cur = history.where(F.col("is_current")).alias("h")
    snap = snapshot.withColumn("_in_snapshot", F.lit(True)).alias("n")
    joined = cur.withColumn("_in_history", F.lit(True)).join(snap, list(keys), "full_outer")
    in_h, in_n = F.col("_in_history").isNotNull(), F.col("_in_snapshot").isNotNull()
    unchanged = in_h & in_n & _same(tracked, "h", "n")
    end = F.lit(load_date - _dt.timedelta(days=1))
    keep = joined.where(unchanged).select(*keys, *[F.col(f"h.{c}") for c in attrs], "h.valid_from", "h.valid_to",
                                          "h.is_current")
    close = joined.where(in_h & ~unchanged).select(*keys, *[F.col(f"h.{c}") for c in attrs], "h.valid_from",
                                                    end.alias("valid_to"), F.lit(False).alias("is_current"))
    opened = joined.where(in_n & ~unchanged).select(
        *keys, *[F.col(f"n.{c}") for c in attrs], F.lit(load_date).alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"), F.lit(True).alias("is_current"))
    return closed_before.unionByName(keep).unionByName(close).unionByName(opened)


def extend_history(history: DataFrame, changes: DataFrame, keys: Sequence[str], tracked: Sequence[str]) -> DataFrame:
    """Type 2 history with dated ``changes`` applied: one row per key and ``valid_from`` day, with ``deleted``.

    A deletion closes the open version the day before. Another change opens a new version unless
    one with the same ``tracked`` values is open. Changes already in the history leave it as it is.
    """
    attrs = [c for c in history.columns if c not in (*keys, "valid_from", "valid_to", "is_current")]
    cols = [*keys, "valid_from", *attrs, "deleted"]
    opened = history.withColumn("deleted", F.lit(False)).select(*cols, F.lit(1).alias("_rank"))
    ended = history.where(F.col("valid_to").isNotNull()).withColumn("valid_from", F.date_add("valid_to", 1)) \
        .withColumn("deleted", F.lit(True)).select(*cols, F.lit(0).alias("_rank"))
    events = opened.unionByName(ended).unionByName(changes.select(*cols, F.lit(2).alias("_rank")))
    daily = events.groupBy(*keys, "valid_from").agg(F.max_by(F.struct(*attrs, "deleted"), "_rank").alias("e")) \
        .select(*keys, "valid_from", "e.*")
    by_day = Window.partitionBy(*keys).orderBy("valid_from")
    before = daily.withColumn("_before", F.lag(F.struct("deleted", *tracked)).over(by_day))
    goes_on = ~F.col("deleted") & ~F.coalesce(F.col("_before.deleted"), F.lit(True))
    for c in tracked:
        goes_on = goes_on & F.col(c).eqNullSafe(F.col(f"_before.{c}"))
    bounds = before.where(~goes_on).withColumn("valid_to", F.date_sub(F.lead("valid_from").over(by_day), 1))
    return bounds.where(~F.col("deleted")).withColumn("is_current", F.col("valid_to").isNull()).select(*history.columns)


def capture_changes(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Label keys as ``insert`` (only in new), ``delete`` (only in old) or ``update``
    (any other column differs, NULL equal to NULL). Columns carry the new values."""
    attrs = [c for c in new.columns if c not in keys]
    joined = old.withColumn("_in_old", F.lit(True)).alias("o").join(
        new.withColumn("_in_new", F.lit(True)).alias("n"), list(keys), "full_outer")
    in_o, in_n = F.col("_in_old").isNotNull(), F.col("_in_new").isNotNull()
    kind = (F.when(in_o & ~in_n, F.lit("delete")).when(~in_o & in_n, F.lit("insert"))
            .when(~_same(attrs, "o", "n"), F.lit("update")))
    return joined.select(*keys, kind.alias("change_type"), *[F.col(f"n.{c}") for c in attrs]).where(
        F.col("change_type").isNotNull())


def latest_changes(changes: DataFrame, keys: Sequence[str], seq: str) -> DataFrame:
    """The change with the largest ``seq`` per key (redelivered copies are equal rows).

    A ``max_by`` aggregate, so a key with very many changes is reduced map-side.
    """
    others = [c for c in changes.columns if c not in keys]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(seq)).alias("_c"))
    return latest.select(*keys, *[F.col(f"_c.{c}").alias(c) for c in others])


def merge_changes(target: DataFrame, latest: DataFrame, keys: Sequence[str], images: DataFrame) -> DataFrame:
    """Apply the latest change per key: every changed key leaves the target, and
    ``images`` (the replacement rows of non-delete changes, in the target's
    columns) are added, so deletes remove a key and inserts or updates replace it.
    """
    untouched = target.join(latest.select(*keys), list(keys), "left_anti")
    return untouched.unionByName(images.select(*target.columns))
