"""Weighted rendezvous sharding of records by a stable key.

Every (key, shard) pair gets a score from a hash of the two and the shard's weight; a record goes
to its best shard. A new shard takes over just the records for which it scores best, so no record
moves between old shards.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.keys import dense_key


def _scored(key: Column, shard: int, weight: float) -> Column:
    # A hash in (0, 1) from the upper 52 bits; -weight / ln(u) is the weighted rendezvous score.
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 12).cast("double") + 0.5) / float(1 << 52)
    return F.struct((-F.lit(float(weight)) / F.log(uniform)).alias("score"), F.lit(-shard).alias("shard"))


def best_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard in ``0 .. len(weights) - 1`` of each key; a null key is a key like any other.

    Shards get records in proportion to their weights, which must be positive. Equal scores go to
    the lower shard number.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("each shard needs a positive weight")
    scores = [_scored(key, shard, weight) for shard, weight in enumerate(weights)]
    best = scores[0] if len(scores) == 1 else F.greatest(*scores)
    return (-best["shard"]).cast("int")


def assign_shards(rows: DataFrame, key: str, weights: Sequence[float], shard: str = "shard",
                  slot: str = "slot") -> DataFrame:
    """Add each row's ``shard`` and its ``slot``: 0, 1, ... within the shard, by key.

    Rows that repeat a key share its shard and get slots of their own. Columns of ``rows`` that are named like the two
    new ones give way to them; name the new ones otherwise to keep both. The numbering runs on
    ranges of (shard, key), so a shard of any size is spread over many tasks.
    """
    placed = rows.select(F.struct(*rows.columns).alias("record"), F.col(key).alias("key"),
                         best_shard(F.col(key), weights).alias("shard"))
    numbered = dense_key(placed, [F.col("shard"), F.col("key")], "row", start=0)
    first = numbered.groupBy("shard").agg(F.min("row").alias("first"))  # one row per shard
    kept = [c for c in rows.columns if c.lower() not in (shard.lower(), slot.lower())]
    return numbered.join(F.broadcast(first), "shard").select(
        *(F.col("record")[c].alias(c) for c in kept), F.col("shard").alias(shard),
        (F.col("row") - F.col("first")).alias(slot))


def document_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Place every document on one of ``shards`` equal shards by its id, with size and checksum.

    ``grown_shard`` is its place if there were one more shard. A null text has size 8 (the
    record's own overhead) and the checksum of an empty text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = assign_shards(docs, "doc_id", [1.0] * shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
                         best_shard(F.col("doc_id"), [1.0] * (shards + 1)).alias("grown_shard"))
