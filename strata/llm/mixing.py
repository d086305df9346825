"""Mixing document sources to target weights.

Temperature mixing raises each source's share of the words to an exponent between 0 (all sources
alike) and 1 (as found). The exponent is found by bisection, so that the mix meets a target entropy or
repeats no source more than a limit allows. Every source then gets a budget of words. It is filled
with whole passes over the source and part of another one. Each pass takes the source's blocks in a
new order and the documents within a block in a new order.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.expressions import words
from strata.sources.storage import materialize

#: Words in a block on average, unless a source would have more than so many blocks. One block per
#: source is cut, by a window over its rows; another window runs over the blocks of a source.
BLOCK_WORDS = 200_000
MOST_BLOCKS = 100_000
_STEPS = 60
_ROW = "_row_of_the_mix"


def tempered(shares: Mapping[str | None, float], exponent: float) -> dict[str | None, float]:
    """``shares ** exponent``, normalised. Sources without a share get none."""
    raised = {source: share ** exponent if share > 0 else 0.0 for source, share in shares.items()}
    total = sum(raised.values())
    return {source: value / total if total else 0.0 for source, value in raised.items()}


def entropy(weights: Mapping[str | None, float]) -> float:
    """Shannon entropy in bits."""
    return -sum(w * math.log2(w) for w in weights.values() if w > 0)


def find_exponent(shares: Mapping[str | None, float], target_entropy: float | None = None,
                  most_repeats: float | None = None, growth: float = 1.0) -> float:
    """The exponent that meets a target, by bisection over 0 to 1.

    With ``target_entropy``, the largest exponent whose mix has at least that entropy (0 if none has).
    With ``most_repeats``, the smallest exponent with which no source is read more often than that
    on average, if the mix has ``growth`` times the words of the corpus (1 if none fits).
    """
    if (target_entropy is None) == (most_repeats is None):
        raise ValueError("give one of target_entropy and most_repeats")

    def too_flat(exponent: float) -> bool:
        """Whether the exponent must rise to meet the target."""
        weights = tempered(shares, exponent)
        if most_repeats is None:
            return entropy(weights) >= target_entropy
        return max((growth * w / shares[s] for s, w in weights.items() if w), default=0) > most_repeats

    if too_flat(1.0):
        return 1.0
    low, high = 0.0, 1.0
    for _ in range(_STEPS):
        middle = (low + high) / 2
        low, high = (middle, high) if too_flat(middle) else (low, middle)
    return low if most_repeats is None else high


def _order(*parts: Column) -> Column:
    return F.xxhash64(*parts, F.lit("mixing"))


def mix_sources(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
                target_entropy: float | None = None, most_repeats: float | None = None,
                total_words: int | None = None, carry: bool = False) -> DataFrame:
    """``key``, ``source``, ``n_words``, ``weight``, ``pass`` and ``place`` of each document in the mix.

    Without ``total_words`` the mix has as many words as the corpus. A source's budget is exact up
    to one document: its last one may reach beyond it. A document read in several passes has a row
    for each. ``place`` runs from 0 to 1; sorted by it, every stretch of the mix has the target
    weights. A null source is a source of its own. With ``carry`` the struct ``document`` holds the row's own columns. Texts without words (null, empty) stay in their
    source's passes but count nothing; a source of such texts alone is left out. Rows that repeat a key are
    separate documents.
    """
    own = [F.struct(*[c for c in docs.columns if c != _ROW]).alias("document")] if carry else []
    rows = docs.select(F.col(key).alias("key"), F.col(source).alias("source"),
                       F.size(words(F.coalesce(F.col(text), F.lit("")))).cast("long").alias("n_words"), *own)
    sized = materialize(rows, "mixing")
    # One row per source; their number does not grow with the documents.
    totals = {r["source"]: r["n"] for r in sized.groupBy("source").agg(F.sum("n_words").alias("n")).collect()}
    corpus = sum(totals.values())
    if not corpus:
        return _named(sized.filter("false").select(
            "key", "source", "n_words", F.lit(0.0).alias("weight"), F.lit(0).alias("pass"), F.lit(0.0).alias("place"),
            *(["document"] if carry else [])), key, source)
    budget = corpus if total_words is None else total_words
    shares = {s: n / corpus for s, n in totals.items()}
    if target_entropy is None and most_repeats is None:
        most_repeats = 4.0
    exponent = find_exponent(shares, target_entropy, most_repeats, budget / corpus)
    weights = tempered(shares, exponent)
    plan = docs.sparkSession.createDataFrame(
        [(s, weights[s], n, round(weights[s] * budget), min(MOST_BLOCKS, max(1, round(n / BLOCK_WORDS))))
         for s, n in totals.items() if n],
        "source string, weight double, held long, budget long, blocks int")

    # Sources are few and documents many, so the plan is broadcast: a source of any size stays spread.
    planned = sized.join(F.broadcast(plan), sized["source"].eqNullSafe(plan["source"])).drop(plan["source"])
    blocked = planned.withColumn("block", F.pmod(_order("key", F.lit(0)), "blocks").cast("int"))
    passes = F.sequence(F.lit(0), F.ceil(F.col("budget") / F.col("held")).cast("int") - 1)
    blocks = blocked.groupBy("source", "block", "weight", "held", "budget").agg(F.sum("n_words").alias("block_words"))
    read = blocks.filter("budget > 0").withColumn("pass", F.explode(passes))
    before = Window.partitionBy("source", "pass").orderBy(_order("block", "pass"), "block") \
        .rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("pass") * F.col("held") + F.coalesce(F.sum("block_words").over(before), F.lit(0))
    started = materialize(read.withColumn("start", start).filter("start < budget").select(
        F.col("source").alias("s"), F.col("block").alias("b"), "pass", "block_words", "start"), "mixing")

    taken = blocked.join(started, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b")))
    whole = taken.filter("start + block_words <= budget").withColumn(
        "at", F.col("start") + F.col("block_words") * _fraction("key", "pass"))
    within = Window.partitionBy("source", "pass", "block").orderBy(_fraction("key", "pass"), "key", "n_words") \
        .rowsBetween(Window.unboundedPreceding, -1)
    cut = taken.filter("start + block_words > budget").withColumn(
        "at", F.col("start") + F.coalesce(F.sum("n_words").over(within), F.lit(0)).cast("double")).filter("at < budget")
    chosen = whole.unionByName(cut).select("key", "source", "n_words", "weight", "pass",
                                           (F.col("at") / F.col("budget")).alias("place"),
                                           *(["document"] if carry else []))
    return _named(chosen, key, source)


def _fraction(*parts: str) -> Column:
    """A fixed pseudo-random number from 0 to 1."""
    return F.shiftrightunsigned(_order(*parts), 11).cast("double") / float(1 << 53)


def _named(mix: DataFrame, key: str, source: str) -> DataFrame:
    return mix.withColumnsRenamed({"key": key, "source": source})


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix with their own columns, once for every pass that reads them.

    Rows count as documents of their own whatever their ids. ``options`` are those of :func:`mix_sources`.
    """
    numbered = docs.withColumn(_ROW, F.monotonically_increasing_id())
    return mix_sources(numbered, _ROW, carry=True, **options).select("document.*")


def document_mix(spark: SparkSession, folder: str, most_repeats: float = 4.0) -> DataFrame:
    """The flattest mix of the document sources that reads none of them more than ``most_repeats`` times."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet"), most_repeats=most_repeats)
