"""Near-duplicate groups by SimHash fingerprints and BK-trees.

A fingerprint holds, for each of 64 bits, whether most shingle hashes of a text have it set, so
similar texts differ in few bits. Documents whose fingerprints differ in at most ``radius`` bits are
linked, and linked documents form a group.

Equal fingerprints are merged first, so a group of copies of any size is one entry. The others are
dealt to shards by parts of the fingerprint: two that differ in at most ``radius`` bits agree in all
but ``radius`` of its parts, so they meet in a shard. Each shard searches a BK-tree, whose children
are keyed by their distance to the parent; the triangle inequality leaves only the edges within the
radius to follow. Large shards are split. Shards travel by a shuffle, not a broadcast, because their
number grows with the corpus.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.exact_keys import packed, travel_type, unpacked
from strata.sources.storage import materialize

SEED = 42
#: Members of a shard beyond which it is split.
LARGE_SHARD = 20_000
_WORDS_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of ``text`` over its runs of ``shingle`` words, ASCII letters in lower case.

    Fewer words form one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    if len(words) > shingle:
        starts, ends = starts[:1 - shingle], ends[shingle - 1:]
    else:
        starts, ends = starts[:1], ends[-1:]
    hashed, set_bits = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for i in range(0, len(starts), _WORDS_AT_ONCE):
        hashes = np.array([hashed(joined[a:b], SEED) for a, b in
                           zip(starts[i:i + _WORDS_AT_ONCE].tolist(), ends[i:i + _WORDS_AT_ONCE].tolist())], "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    majority = np.packbits(2 * set_bits > len(starts), bitorder="little")
    return int(majority.view("<u8")[0])


def with_fingerprints(docs: DataFrame, key: str, text: str, shingle: int) -> DataFrame:
    """``key`` and ``fingerprint`` (the 64 bits as a signed long) of each row."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"key": batch["key"], "fingerprint": prints.view(np.int64)})

    kind = docs.schema[key].dataType
    return (docs.select(packed(F.col(key), kind).alias("key"), F.col(text).alias("text"))
            .mapInPandas(run, f"key {travel_type(kind)}, fingerprint long")
            .select(unpacked(F.col("key"), kind).alias(key), "fingerprint"))


class BKTree:
    """Integers under Hamming distance; children are keyed by their distance to the parent."""

    def __init__(self) -> None:
        self._root: tuple[int, dict] | None = None

    def add(self, value: int) -> None:
        if self._root is None:
            self._root = (value, {})
            return
        node = self._root
        while distance := (node[0] ^ value).bit_count():
            child = node[1].get(distance)
            if child is None:
                node[1][distance] = (value, {})
                return
            node = child

    def within(self, value: int, radius: int) -> list[int]:
        """Members at most ``radius`` bits from ``value``."""
        found, open_nodes = [], [self._root] if self._root else []
        while open_nodes:
            member, children = open_nodes.pop()
            distance = (member ^ value).bit_count()
            if distance <= radius:
                found.append(member)
            open_nodes += [children[d] for d in range(distance - radius, distance + radius + 1) if d in children]
        return found


def _agreements(bits: int, radius: int) -> list[int]:
    """Cut the set ``bits`` into ``radius + 2`` parts and return every pair of parts.

    Values that differ in at most ``radius`` of these bits are equal in one of the pairs at least.
    """
    places = [i for i in range(64) if bits >> i & 1]
    edges = [len(places) * i // (radius + 2) for i in range(radius + 3)]
    parts = [sum(1 << i for i in places[low:high]) for low, high in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(parts, 2)]


def _signed(bits: int) -> Column:
    return F.lit(np.uint64(bits).view(np.int64).item())


def _shards(fingerprints: DataFrame, radius: int, most: int) -> DataFrame:
    """``members`` of each shard: all fingerprints that agree in two of ``radius + 2`` parts of the 64 bits.

    A shard of more than ``most`` members is dealt again by the bits in which its members may still differ. For a
    radius of 2, all members then agree in 48 bits, so there are at most 2**16 of them, however large the corpus.
    """
    every = (1 << 64) - 1
    pairs = _agreements(every, radius)
    keys = F.array(*[F.struct(F.lit(n).alias("pair"), F.col("fingerprint").bitwiseAND(_signed(mask)).alias("bits"))
                     for n, mask in enumerate(pairs)])
    dealt = fingerprints.select("fingerprint", F.explode(keys).alias("shard"))
    large = materialize(dealt.groupBy("shard").count().where(F.col("count") > most).select("shard"), "large_shards")
    again = F.lit(None).cast("struct<mask: bigint, bits: bigint>").alias("part")
    rest = dealt.select("fingerprint", "shard", again)
    if not large.isEmpty():
        masks = F.array(*[F.array(*map(_signed, _agreements(every & ~mask, radius))) for mask in pairs])
        split = dealt.join(large, "shard", "left_semi").withColumn("mask", F.explode(F.get(masks, F.col("shard.pair"))))
        part = F.struct("mask", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bits")).alias("part")
        rest = dealt.join(large, "shard", "left_anti").select("fingerprint", "shard", again).unionByName(
            split.select("fingerprint", "shard", part))
    return rest.groupBy("shard", "part").agg(F.collect_list("fingerprint").alias("members")).filter(F.size("members") > 1)


def _links(members: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join the members of a shard into the same groups as all its near pairs do."""
    tree, group, links = BKTree(), {}, []

    def root(value: int) -> int:
        while group[value] != value:
            group[value] = value = group[group[value]]
        return value

    for value in members.tolist():
        group[value] = value
        for near in tree.within(value, radius):
            a, b = root(value), root(near)
            if a != b:
                group[a] = b
                links.append((value, near))
        tree.add(value)
    return links


def near_fingerprints(fingerprints: DataFrame, radius: int, most: int = LARGE_SHARD) -> DataFrame:
    """Links ``(a, b)`` that connect distinct ``fingerprint`` values as all pairs within ``radius`` would."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            links = [link for members in batch["members"] for link in _links(members, radius)]
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return _shards(fingerprints, radius, most).select("members").mapInPandas(search, "a long, b long")


def group_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                      radius: int = 2) -> DataFrame:
    """``key``, ``fingerprint`` and ``component_id``, the smallest key of the row's group.

    Texts without words (null, empty, white space) have fingerprint 0 and are linked like any other.
    Repeated rows each come back. Rows with a null key take part, but never name a group unless
    all its keys are null.
    """
    prints = materialize(with_fingerprints(docs, key, text, shingle), "fingerprints")
    merged = materialize(prints.groupBy("fingerprint").agg(F.min(key).alias("first")), "fingerprints")
    groups = connected_components(near_fingerprints(merged, radius)).withColumnRenamed("node", "fingerprint")
    joined = materialize(groups.join(merged, "fingerprint"), "fingerprints")
    named = joined.select("fingerprint", "component").join(
        joined.groupBy("component").agg(F.min("first").alias("least")), "component")
    components = merged.join(named, "fingerprint", "left").select(
        "fingerprint", F.coalesce("least", "first").alias("component_id"))
    return prints.join(components, "fingerprint").select(key, "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, text: str = "text", shingle: int = 3, radius: int = 2) -> DataFrame:
    """One document of each near-copy group, the first in the table's order, with its own columns.

    Rows count as documents of their own whatever their ids: of different texts under one id, each stays, and so
    does a text without id. Of equal rows, one stays.
    """
    rows = materialize(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("document")),
                       "numbered_documents")
    named = group_near_copies(rows.select("row", F.col("document")[text].alias("text")), "row", "text", shingle, radius)
    first = named.filter(F.col("row") == F.col("component_id")).select("row")
    return rows.join(first, "row", "left_semi").select("document.*")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-copy group of every document: 3-word shingles, at most 2 differing bits."""
    grouped = group_near_copies(spark.read.parquet(f"{folder}/documents.parquet"))
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                          "component_id")
