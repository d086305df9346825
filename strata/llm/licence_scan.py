"""Find licence notices in whole texts.

Every run of five words is a shingle, and every run of shingles a window; windows overlap in all but one
shingle. A window's MinHash bands are looked up among those of the notices' own windows. A notice
that is retrieved so is verified word by word: the text must hold at least the given part of its
shingles, and exactly the words that name the licence and its version. Few shingles depend on these, so a
notice of another licence could hold enough of the others.

A notice is cut into windows of four shingles, or two or one if it is shorter than eight or two. If
the text has the notice whole, it has these windows too, and equal windows share every band. If the text has
four fifths of the notice's shingles, then runs of them are whole, and the windows in such a run are
found in the same way; :func:`collision_probability` gives the chance for the others.

SPDX tags (``SPDX-License-Identifier: MIT``) are shorter than a shingle and exact by nature, so they are read as they are.
"""

import json
import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.expressions import let
from strata.llm.licence_texts import NOTICES, RULED_OUT_BY

SHINGLE = 5
#: Shingles in a window, by the least number of shingles that a notice has.
WINDOWS = {1: 1, 2: 2, 8: 4}
#: Bands of one row each: a window's smallest hash in so many orders.
BANDS = 2
#: The notices are sent to all tasks; more windows than this are refused.
MOST_WINDOWS = 200_000


def collision_probability(similarity: float, bands: int = BANDS) -> float:
    """Chance that two windows of this Jaccard similarity share a band."""
    return 1 - (1 - similarity) ** bands


def _spelled(text: Column) -> Column:
    return F.replace(F.lower(text), F.lit("licence"), F.lit("license"))


def _words(text: Column) -> Column:
    # Letters and digits only, so that quotes, brackets and line breaks in a notice don't matter.
    return F.array_remove(F.split(_spelled(text), r"[^\p{L}\p{N}]+"), "")


def _runs(items: Column, kind: str, join: Callable[[Column, Column], Column]) -> Column:
    """``join(items, i)`` for each run of ``SHINGLE`` items that starts at ``i``."""
    def joined(held: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(held) - SHINGLE)
        runs = F.transform(starts, lambda i: join(held, i))
        return F.when(F.size(held) >= SHINGLE, runs).otherwise(F.array().cast(f"array<{kind}>"))

    return let(items, joined)


def _shingle_hashes(words: Column) -> Column:
    return _runs(F.transform(words, lambda w: F.xxhash64(w)), "bigint",
                 lambda hashes, i: F.xxhash64(*[F.get(hashes, i + k) for k in range(SHINGLE)]))


def _shingles(words: Column) -> Column:
    """Distinct shingles as text, for exact comparison."""
    return F.array_distinct(_runs(words, "string", lambda held, i: F.array_join(F.slice(held, i + 1, SHINGLE), " ")))


def _widen(smallest: Column, by: int) -> Column:
    """Minima of windows wider by ``by``: of each one and the one ``by`` shingles on."""
    return let(smallest, lambda m: F.zip_with(
        m, F.slice(m, by + 1, F.greatest(F.size(m) - by, F.lit(0))), lambda a, b: F.least(a, b)))


def _bands(shingles: Column, width: int) -> Column:
    """The MinHash bands of all windows of ``width`` shingles (a power of two).

    The first order is that of the hashes, the second its reverse: a hash is as likely to be the
    smallest in either.
    """
    if width == 1:
        return shingles
    orders = [shingles, F.transform(shingles, lambda h: F.bitwise_not(h))]
    by = 1
    while by < width:
        orders = [_widen(order, by) for order in orders]
        by *= 2
    return F.concat(*orders)


def naming_pattern(notice: str) -> str:
    """A regular expression (Java's) for the words in double brackets, about as far apart as in ``notice``.

    Only lower-case text matches. Versions may be written with or without a final ".0". A notice without
    such words gives an empty pattern, which every text matches.
    """
    gap, word, pattern = r"[^\p{L}\p{N}]++", r"[\p{L}\p{N}]++", ""
    parts = re.split(r"\[\[(.*?)\]\]", notice.lower())  # other words and naming ones by turns
    for other, naming in zip(parts[::2], parts[1::2]):
        if pattern:
            between = len(re.findall(r"[^\W_]+", other))
            spare = max(2, between // 4)
            pattern += f"(?:{gap}{word}){{{max(0, between - spare)},{between + spare}}}{gap}"
        exact = [re.escape(w.removesuffix(".0")) + r"(?:\.0)?" if w[0].isdigit() else w
                 for w in re.findall(r"\d+(?:\.\d+)*|[^\W_]+", naming)]
        pattern += r"(?<![\p{L}\p{N}])" + gap.join(exact) + r"(?![\p{L}\p{N}]|\.\p{N})"
    return pattern


def notice_index(spark: SparkSession, notices: Sequence[tuple[str, str]] = NOTICES) -> DataFrame:
    """``licence``, ``notice``, its ``naming`` pattern, its distinct ``shingles`` and the ``bands`` of its windows.

    ``ruled_out_by`` is a pattern that a text of this licence doesn't match, or null.
    """
    held = spark.createDataFrame(
        [(n, licence, text, naming_pattern(text), RULED_OUT_BY.get(licence)) for n, (licence, text) in enumerate(notices)],
        "notice int, licence string, text string, naming string, ruled_out_by string")
    hashed = held.withColumn("words", _words(F.col("text"))).withColumn("hashes", _shingle_hashes(F.col("words")))
    bands = F.array().cast("array<bigint>")
    for least, width in WINDOWS.items():
        bands = F.when(F.size("hashes") >= least, _bands(F.col("hashes"), width)).otherwise(bands)
    return hashed.select("notice", "licence", "naming", "ruled_out_by", _shingles(F.col("words")).alias("shingles"),
                         bands.alias("bands"))


def tagged_licences(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``licence`` for each identifier in an SPDX tag; "or later" and "only" are left out."""
    tags = F.regexp_extract_all(F.col(text), F.lit(r"SPDX-License-Identifier:[ \t]*([\w.+() -]+)"), F.lit(1))
    names = F.flatten(F.transform(tags, lambda t: F.split(t, r"[() ]+| (?:OR|AND|WITH) ")))
    listed = docs.filter(F.contains(F.col(text), F.lit("SPDX-License-Identifier:"))).select(
        F.col(key).alias("key"), F.explode(F.array_distinct(names)).alias("name"))
    licence = F.regexp_replace("name", r"(-only|-or-later|\+|\.)$", "")
    return listed.filter(~F.col("name").isin("", "OR", "AND", "WITH")).select(F.col("key").alias(key), licence.alias("licence"))


def find_licences(docs: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES, key: str = "doc_id",
                  text: str = "text", containment: float = 0.8) -> DataFrame:
    """``key``, ``licence`` and ``containment`` for each licence that a document states.

    ``containment`` is the part of the notice's distinct shingles that the text holds, for the notice that
    it holds best, and 1 for an SPDX tag. Words in double brackets in a notice must be in the text exactly. Texts of
    under five words (null and empty ones too) state nothing but tags, and neither do notices as short. Rows with the
    same key, null included, count as one document.
    """
    index = notice_index(docs.sparkSession, notices)
    owners = index.select("notice", F.explode("bands").alias("band")).groupBy("band").agg(
        F.sort_array(F.collect_set("notice")).alias("notices")).limit(MOST_WINDOWS + 1).collect()
    if len(owners) > MOST_WINDOWS:
        raise ValueError(f"the notices have more than {MOST_WINDOWS} windows")
    bands = F.from_json(F.lit(json.dumps([r["band"] for r in owners])), "array<bigint>")
    notices_of = F.from_json(F.lit(json.dumps([r["notices"] for r in owners])), "array<array<int>>")
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    hashed = rows.withColumn("hashes", _shingle_hashes(_words(F.col("text"))))

    def retrieved(shingles: Column) -> Column:
        hits = F.array_intersect(F.concat(*[_bands(shingles, width) for width in WINDOWS.values()]), bands)
        owners_of = lambda band: F.get(notices_of, F.array_position(bands, band).cast("int") - 1)
        return F.array_distinct(F.flatten(F.transform(hits, owners_of)))

    # From a plain explode, Spark would infer a filter that looks up every window a second time.
    candidates = hashed.select("key", "text", F.explode_outer(let(F.col("hashes"), retrieved)).alias("notice"))
    spelled = _spelled(F.col("text"))
    named = F.regexp_like(spelled, F.col("naming")) & ~F.coalesce(F.regexp_like(spelled, F.col("ruled_out_by")), F.lit(False))
    held = F.size(F.array_intersect("shingles", _shingles(_words(F.col("text"))))) / F.size("shingles")
    verified = candidates.join(F.broadcast(index.drop("bands")), "notice").filter(named) \
        .select("key", "licence", held.alias("containment")).filter(F.col("containment") >= containment)
    tagged = tagged_licences(docs, key, text).select(F.col(key).alias("key"), "licence", F.lit(1.0).alias("containment"))
    return verified.unionByName(tagged).groupBy(F.col("key").alias(key), "licence").agg(
        F.max("containment").alias("containment"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that documents state, for each document that states one."""
    return find_licences(spark.read.parquet(f"{folder}/documents.parquet"))
