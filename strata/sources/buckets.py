"""Updates of stored tables by key, which rewrite only the buckets that change.

A table is dealt to buckets by a hash of its key, and each bucket is a part of it (see
:class:`strata.sources.warehouse.Warehouse`). An update compares the incoming rows with the stored ones,
rewrites the buckets where they differ and leaves the files of all others in use.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators import scd
from strata.sources.storage import materialize
from strata.sources.warehouse import Warehouse

#: Buckets of a table at its first load; choose so many that one bucket suits one task.
BUCKETS = 64
_BUCKET = "bucket"


def bucket_name(keys: Sequence[str], buckets: int) -> Column:
    """The bucket of a row. It names the number of buckets too, so that later updates use the same."""
    return F.concat(F.lit(f"{buckets}-"), F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("string"))


def store_by_key(warehouse: Warehouse, df: DataFrame, layer: str, name: str, keys: Sequence[str],
                 buckets: int = BUCKETS) -> int:
    """Replace a whole table by ``df``, dealt to ``buckets`` by ``keys``. Returns rows written."""
    return warehouse.publish_buckets(df.withColumn(_BUCKET, bucket_name(keys, buckets)), layer, name, _BUCKET)


def merge_rows(warehouse: Warehouse, layer: str, name: str, rows: DataFrame, keys: Sequence[str],
               surrogate: str | None = None, deleted: DataFrame | None = None, ignored: Sequence[str] = ()) -> int:
    """Overwrite or add ``rows`` by key in a stored table, and remove the keys in ``deleted``.

    Returns how many stored rows were added, changed or removed; if none were, no new version is made.
    Rows that differ only in ``ignored`` columns (such as a load time) count as equal. ``surrogate`` names a column
    of the table that numbers its keys: known keys keep their number, new ones get the next. ``rows`` and
    ``deleted`` have each key once at most, and no null keys.
    """
    stored = warehouse.snapshot().tables[f"{layer}.{name}"].parts
    sizes = {part.split("=")[1].split("-")[0] for part in stored if part}
    buckets = int(sizes.pop()) if sizes else BUCKETS
    target = warehouse.read(layer, name)
    attributes = [c for c in rows.columns if c not in (*keys, *ignored)]
    old = target.select(*keys, *attributes, F.lit(True).alias("_stored")).alias("o")
    joined = rows.alias("n").join(old, list(keys), "left")
    same = F.col("_stored").isNotNull()
    for c in attributes:
        same = same & F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}"))
    changed = joined.where(~same).select(*keys, *[F.col(f"n.{c}") for c in rows.columns if c not in keys],
                                         F.lit(False).alias("_gone"))
    if deleted is not None:
        gone = deleted.select(*keys).join(target, list(keys), "left_semi").withColumn("_gone", F.lit(True))
        changed = changed.unionByName(gone, allowMissingColumns=True)
    changed = materialize(changed.withColumn(_BUCKET, bucket_name(keys, buckets)), "changed_rows")
    touched = {r[_BUCKET]: r["count"] for r in changed.groupBy(_BUCKET).count().collect()}  # one row per bucket
    if not touched:
        return 0

    whole = "" in stored  # a table that isn't dealt to buckets yet
    parts = None if whole else [f"{_BUCKET}={b}" for b in touched]
    images = changed.where(~F.col("_gone")).drop("_gone", _BUCKET)
    kept = warehouse.read(layer, name, parts).join(changed.where("_gone").select(*keys), list(keys), "left_anti")
    if surrogate:
        last = target.agg(F.max(surrogate)).first()[0] or 0
        merged = scd.upsert(kept, images, keys, surrogate, last).select(*target.columns)
    else:
        merged = scd.merge_changes(kept, images, keys, images)
    warehouse.publish_buckets(merged.withColumn(_BUCKET, bucket_name(keys, buckets)), layer, name, _BUCKET,
                              None if whole else list(touched))
    return sum(touched.values())


def changed_rows(warehouse: Warehouse, layer: str, name: str, keys: Sequence[str], since: int) -> DataFrame:
    """Inserts, updates and deletes in a stored table since snapshot ``since`` (see :func:`strata.operators.scd.capture_changes`).

    Buckets that still have the files they had then can't have changed, so only the others are read and compared.
    """
    then = warehouse.at(since)
    old, new = (w.snapshot().tables[f"{layer}.{name}"].parts for w in (then, warehouse))
    moved = [part for part in {*old, *new} if old.get(part) != new.get(part)]
    return scd.capture_changes(then.read(layer, name, moved), warehouse.read(layer, name, moved), keys)
