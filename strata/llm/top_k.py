"""Exact top-k search by inner product with a pivot-distance index.

Vectors get one more component that gives all of them the same length; then the largest inner product with
a query is the smallest distance to it. The index keys each vector by its nearest pivot and the
distance to it, and cuts the sorted vectors of a pivot into annuli. By the triangle inequality an annulus
holds no vector nearer to a query than the gap between the annulus and the query's own distance to the
pivot. Each group of queries first searches the annulus around it, which gives every query a score to beat.

Neighbouring annuli then lie on a shelf, and neighbouring query groups form a party. Each shelf travels once to every
party that may find something there, and not once for each query. There a group takes the annuli from the
nearest outwards and stops as soon as no further one can hold a better vector.
"""

from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.sources.storage import materialize

#: Pivots at least; large tables have as many as the square root of their number of annuli.
PIVOTS = 32
#: Vectors in an annulus and queries in a group, at most.
BLOCK = 2048
#: Annuli on a shelf and query groups in a party, at most: two to this power.
SHELF_BITS = 5
_NONE = -1 << 62  # below any score
_PAIR = "query_id long, vec_id long, score long"


def _usable(vectors: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """``id`` and the whole-number components ``floor(scale * x)``, without vectors that take no part."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    held = vectors.filter(F.col(key).isNotNull() & F.col(vector).isNotNull() & F.forall(vector, lambda x: finite(x.cast("double"))))
    return held.select(F.col(key).cast("long").alias("id"), whole.alias("x")).filter(F.size("x") > 0)


def _length2(x: Column) -> Column:
    return F.aggregate(x, F.lit(0).cast("double"), lambda total, c: total + c.cast("double") * c)


def _pack(block: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Packs rows, which come sorted by pivot and distance, into blocks of one pivot."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cell, first = batch["cell"].to_numpy(), 0
            for at in range(1, len(batch) + 1):
                if at == len(batch) or cell[at] != cell[first] or at - first == block:
                    part = batch.iloc[first:at].sort_values("id")
                    yield pd.DataFrame({"cell": [int(cell[first])], "near": [part["distance"].min()],
                                        "far": [part["distance"].max()],
                                        "ids": [part["id"].to_numpy(np.int64).tobytes()],
                                        "vectors": [np.stack(part["x"]).astype("<i8").tobytes()]})
                    first = at

    return run


def _blocks(vectors: DataFrame, pivots: np.ndarray, longest2: float, block: int, queries: bool) -> DataFrame:
    """Vectors in blocks of one pivot and similar distance, with the bounds of these distances.

    ``queries`` get 0 as their additional component, the others what brings them to the common length.
    """
    lift = np.sqrt(np.maximum(longest2 - (pivots ** 2).sum(1), 0))

    def key(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.stack(batch["x"]).astype(float) if len(batch) else np.empty((0, pivots.shape[1]))
            own2 = (x ** 2).sum(1)
            more = np.zeros(len(x)) if queries else np.sqrt(np.maximum(longest2 - own2, 0))
            d2 = own2[:, None] + more[:, None] ** 2 + longest2 - 2 * (x @ pivots.T + more[:, None] * lift)
            cell = d2.argmin(1) if len(x) else np.empty(0, int)
            distance = np.sqrt(np.maximum(d2[np.arange(len(x)), cell], 0))
            yield batch.assign(cell=cell, distance=distance)

    keyed = vectors.mapInPandas(key, "id long, x array<long>, cell int, distance double")
    ordered = keyed.repartitionByRange("cell", "distance", "id").sortWithinPartitions("cell", "distance", "id")
    packed = ordered.mapInPandas(_pack(block), "cell int, near double, far double, ids binary, vectors binary")
    return materialize(packed.withColumn("block", F.monotonically_increasing_id()), "vector_blocks")


def _best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
          k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of each query's ``k`` best among ``vectors``, in any order; ties go to smaller ids.

    A vector with the query's own id scores ``_NONE``.
    """
    size = max(float(np.abs(queries).max()) * float(np.abs(vectors).max()) * queries.shape[1], 1.0)
    exact = np.float64 if size * len(ids) < 2 ** 53 else np.int64
    scores = queries.astype(exact) @ vectors.astype(exact).T
    scores = scores.astype(np.int64)
    scores[query_ids[:, None] == ids[None, :]] = _NONE
    if exact is np.float64:  # score and rank of the id in one number: distinct, so any partition is right
        ranked = np.where(scores == _NONE, _NONE, scores * len(ids) + np.arange(len(ids))[::-1])
        order = np.argpartition(-ranked, min(k, len(ids)) - 1, axis=1)[:, :k]
    else:
        order = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    return np.take_along_axis(scores, order, 1), ids[order]


def _unpack(ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    held = np.frombuffer(ids, np.int64)
    return held, np.frombuffer(vectors, "<i8").reshape(len(held), -1)


def _first_search(groups: DataFrame, annuli: DataFrame, pivots: np.ndarray, longest2: float, k: int) -> DataFrame:
    """Query groups with the score that each query must ``beat`` and their distances to every pivot.

    The score is the ``k``-th best in the annulus around the group, if there are as many there.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for group in batch.itertuples(index=False):
                query_ids, queries = _unpack(group.ids, group.vectors)
                beat = np.full(len(query_ids), _NONE)
                if group.a_ids is not None:
                    scores, _ = _best(query_ids, queries, *_unpack(group.a_ids, group.a_vectors), k)
                    beat = scores.min(1) if scores.shape[1] == k else beat
                own2 = (queries.astype(float) ** 2).sum(1)
                distance = np.sqrt(np.maximum(own2[:, None] + longest2 - 2 * (queries @ pivots.T), 0))
                yield pd.DataFrame({"group": [group.group], "ids": [group.ids], "vectors": [group.vectors],
                                    "beat": [beat.tobytes()], "least": [float(beat.min())], "most2": [own2.max()],
                                    "low": [distance.min(0)], "high": [distance.max(0)]})

    gap = F.greatest(annuli["near"] - groups["far"], groups["near"] - annuli["far"], F.lit(0.0))
    around = groups.select("cell", "near", "far", F.col("block").alias("group")) \
        .join(annuli.select("cell", "near", "far", "block"), "cell") \
        .select("group", "block", gap.alias("gap")) \
        .groupBy("group").agg(F.min_by("block", F.struct("gap", "block")).alias("block"))
    held = annuli.select("block", F.col("ids").alias("a_ids"), F.col("vectors").alias("a_vectors"))
    paired = groups.withColumnRenamed("block", "group").join(around, "group", "left").join(held, "block", "left")
    searched = paired.select("group", "ids", "vectors", "a_ids", "a_vectors").mapInPandas(
        run, "group long, ids binary, vectors binary, beat binary, least double, most2 double, "
             "low array<double>, high array<double>")
    return materialize(searched, "query_groups")


def _highest(most2: Column | float, longest2: float, gap: Column | np.ndarray) -> Column | np.ndarray:
    """What a query of squared length ``most2`` can score at most with a vector at least ``gap`` away."""
    return (most2 + longest2 - gap * gap) / 2 + 1e-9 * (most2 + longest2)


def _meetings(groups: DataFrame, annuli: DataFrame, longest2: float) -> DataFrame:
    """Rows for each shelf and party that may find something there: the annuli, then the query groups.

    ``near`` and ``far`` bound the distances of an annulus or group to the shelf's pivot.
    """
    shelves = annuli.groupBy("cell", "shelf").agg(F.min("near").alias("near"), F.max("far").alias("far"))
    by_pivot = groups.select("group", "least", "most2", F.posexplode(F.arrays_zip("low", "high")).alias("cell", "d"))
    gap = F.greatest(F.col("near") - F.col("d.high"), F.col("d.low") - F.col("far"), F.lit(0.0))
    needed = by_pivot.join(shelves, "cell").filter(_highest(F.col("most2"), longest2, gap) >= F.col("least")) \
        .select("group", "cell", "shelf", F.shiftright("group", SHELF_BITS).alias("party"), "d.low", "d.high")
    place = ["cell", "shelf", "party"]
    readers = needed.join(groups.drop("low", "high"), "group").select(
        *place, F.lit(True).alias("asks"), F.col("low").alias("near"), F.col("high").alias("far"), "ids", "vectors",
        "beat", "most2")
    shelved = needed.select(*place).distinct().join(annuli, ["cell", "shelf"]).select(
        *place, F.lit(False).alias("asks"), "near", "far", "ids", "vectors", F.lit(None).cast("binary").alias("beat"),
        F.lit(None).cast("double").alias("most2"))
    return shelved.union(readers).repartition(*place).sortWithinPartitions(*place, "asks")


def _search(meetings: DataFrame, longest2: float, k: int) -> DataFrame:
    """Each query's best vectors of every shelf that its group looks through."""
    def look_through(group: tuple, shelf: list[tuple]) -> pd.DataFrame:
        query_ids, queries = _unpack(group.ids, group.vectors)
        beat = np.frombuffer(group.beat, np.int64)
        scores, found = np.full((len(beat), k), _NONE), np.zeros((len(beat), k), np.int64)
        gaps = np.array([max(a.near - group.far, group.near - a.far, 0.0) for a in shelf])
        highest = _highest(group.most2, longest2, gaps)
        for n in np.argsort(gaps, kind="stable"):
            open_ = np.flatnonzero(beat <= highest[n])
            if not len(open_):
                break
            more, ids = _best(query_ids[open_], queries[open_], *_unpack(shelf[n].ids, shelf[n].vectors), k)
            more, ids = np.hstack((scores[open_], more)), np.hstack((found[open_], ids))
            order = np.lexsort((ids, -more), axis=1)[:, :k]
            scores[open_], found[open_] = np.take_along_axis(more, order, 1), np.take_along_axis(ids, order, 1)
            beat = np.maximum(beat, scores[:, -1])
        row, column = np.nonzero((scores != _NONE) & (scores >= beat[:, None]))
        return pd.DataFrame({"query_id": query_ids[row], "vec_id": found[row, column], "score": scores[row, column]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, shelf = None, []
        for batch in batches:
            for row in batch.itertuples(index=False):
                if (row.cell, row.shelf, row.party) != place:
                    place, shelf = (row.cell, row.shelf, row.party), []
                if row.asks:
                    yield look_through(row, shelf)
                else:
                    shelf.append(row)

    return meetings.mapInPandas(run, _PAIR)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64, key: str = "vec_id",
          vector: str = "embedding", block: int = BLOCK) -> DataFrame:
    """Each query's ``k`` vectors with the largest inner product: ``query_id, rank, vec_id, score``.

    Components count as ``floor(scale * x)``, so scores are exact whole numbers; they must fit in 62 bits. Ties go to
    the smaller id. A vector is no answer to a query of the same id. Fewer than ``k`` others give
    fewer rows. Vectors that are null, empty, without an id, or hold a null or a component that isn't finite take no part.
    A query that is repeated is asked once; a vector that is repeated may be found as often. All vectors must have
    the same length. ``block`` bounds the vectors in an annulus and the queries in a group, not the result.
    """
    held = materialize(_usable(vectors, key, vector, scale), "vectors")
    asked = _usable(queries, key, vector, scale).distinct()
    shortest, longest, longest2, rows = held.agg(
        F.min(F.size("x")), F.max(F.size("x")), F.max(_length2(F.col("x"))), F.count("*")).first()
    if shortest is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    other = asked.select(F.size("x").alias("n")).filter((F.col("n") != shortest) | F.lit(shortest != longest)).first()
    if shortest != longest or other:
        raise ValueError(f"vectors have different lengths: {sorted({shortest, longest, *(other or ())})}")
    sample = held.orderBy(F.xxhash64("id"), "id").limit(max(PIVOTS, isqrt(rows // block))).collect()
    pivots = np.array([row["x"] for row in sample], float)
    annuli = _blocks(held, pivots, longest2, block, queries=False)
    groups = _blocks(asked, pivots, longest2, block, queries=True)
    groups = _first_search(groups, annuli, pivots, longest2, k)
    annuli = annuli.withColumn("shelf", F.shiftright("block", SHELF_BITS))
    found = _search(_meetings(groups, annuli, longest2), longest2, k)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches among all embeddings for every embedding whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return top_k(vectors, vectors.filter("vec_id % 20 = 0"))
