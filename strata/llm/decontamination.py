"""Find benchmark items inside documents, so that they can be kept out of training data.

An item is cut into windows of ten words, and a document is hit wherever it holds a window word for word.
The search is a prefix-filtered set join. A window can only occur where all its shingles (runs of five words)
do, so one of them is the necessary prefix, and the rarest one is the cheapest. Shingles are counted
over all documents, windows with a shingle that never occurs are dropped, and the others wait at their rarest
shingle. Where a document has it, its place in the window says where the window would start and end; these
bounds are checked first, then the words themselves.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.expressions import let
from strata.sources.storage import materialize

WINDOW = 10
SHINGLE = 5
#: Windows are sent to all tasks; more than this many take further passes over the documents.
WINDOWS_AT_ONCE = 200_000


def _words(text: Column) -> Column:
    """Runs of digits, ASCII letters (in lower case) and characters beyond ASCII."""
    lower = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _shingles(words: Column, length: int) -> Column:
    """The hash of each run of ``length`` words, by its start."""
    def hashed(held: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(held) - length)
        runs = F.transform(starts, lambda i: F.xxhash64(*[F.get(held, i + k) for k in range(length)]))
        return F.when(F.size(held) >= length, runs).otherwise(F.array().cast("array<bigint>"))

    return let(F.transform(words, lambda word: F.xxhash64(word)), hashed)


def _with_shingles(worded: DataFrame, length: int) -> DataFrame:
    # A column of its own lets Spark compile the steps after it into one loop, which copies no words for each shingle.
    return worded.withColumn("shingles", _shingles(F.col("words"), length))


def item_windows(items: DataFrame, key: str = "item_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """``item`` and ``window`` (its words) for every window of the items; a shorter item is one window."""
    def cut(held: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(held) - window, F.lit(0)) + 1)
        return F.transform(starts, lambda i: F.slice(held, i, window))

    worded = items.select(F.col(key).alias("item"), _words(F.col(text)).alias("words")).filter(F.size("words") > 0)
    return worded.select("item", F.explode(let(F.col("words"), cut)).alias("window")).distinct()


def _rarest_shingles(worded: DataFrame, windows: DataFrame, length: int) -> DataFrame:
    """``shingle, offset, window``: each window at the shingle that fewest places in the documents have."""
    parts = windows.select("window", F.posexplode(_shingles(F.col("window"), length)).alias("offset", "shingle"))
    wanted = parts.select("shingle").distinct()
    places = _with_shingles(worded, length).select(F.explode("shingles").alias("shingle"))
    counts = materialize(places.join(F.broadcast(wanted), "shingle").groupBy("shingle").count(), "shingle_counts")
    ordered = parts.join(counts, "shingle", "left").groupBy("window").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "shingle", "offset")).alias("rarest"))
    return ordered.filter("rarest.count > 0").select("rarest.shingle", "rarest.offset", "window")


def _find(worded: DataFrame, windows: DataFrame, length: int) -> DataFrame:
    """Where the documents hold ``windows``, and for each document at least one row."""
    index = materialize(_rarest_shingles(worded, windows, length), "window_index")
    places = _with_shingles(worded, length).select(
        "row", "key", "words", F.posexplode_outer("shingles").alias("at", "shingle"))
    start = F.col("at") - F.col("offset")
    fits = (start >= 0) & (start + F.size("window") <= F.size("words"))
    same = F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("window")) == F.col("window")
    held = F.coalesce(F.when(fits, same), F.lit(False))
    return places.join(F.broadcast(index), "shingle", "left").withColumn("held", held) \
        .filter(F.col("held") | (F.coalesce("at", F.lit(0)) == 0)) \
        .select("row", "key", F.size("words").cast("long").alias("n_words"), F.when(F.col("held"), start).alias("start"),
                F.when(F.col("held"), F.col("window")).alias("window"))


def find_items(docs: DataFrame, windows: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``row, key, n_words, start, window`` for each place where a document holds one of the ``windows``.

    ``row`` numbers the rows of ``docs``, so rows that repeat a key or have none stay apart. A document has
    at least one row; ``start`` (in words, from 0) and ``window`` are null in a row without a find.
    """
    worded = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"),
                         _words(F.col(text)).alias("words"))
    distinct = materialize(windows.select("window", F.least(F.size("window"), F.lit(SHINGLE)).alias("length"))
                           .distinct(), "windows")
    sizes = {r["length"]: r["count"] for r in distinct.groupBy("length").count().collect()}  # at most SHINGLE rows
    found = None
    for length, count in sorted((sizes or {SHINGLE: 0}).items()):
        passes = -(-count // WINDOWS_AT_ONCE) or 1
        for n in range(passes):
            part = distinct.filter((F.col("length") == length) & (F.pmod(F.xxhash64("window"), F.lit(passes)) == n))
            more = _find(worded, part.select("window"), length)
            found = more if found is None else found.unionByName(more)
    return materialize(found, "window_finds")


def _covered(spans: Column) -> Column:
    """Words inside at least one of the ``spans``, which are sorted by their start."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))
    return F.aggregate(spans, start, lambda seen, span: F.struct(
        (seen["n"] + F.greatest(span["end"] - F.greatest(seen["end"], span["start"]), F.lit(0))).alias("n"),
        F.greatest(seen["end"], span["end"]).alias("end")), lambda seen: seen["n"])


def mark_items(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
               item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """Per document: ``key``, ``n_words``, ``n_hit`` (words inside a window of an item) and the ``items`` it holds.

    ``items`` lists their ids as text, sorted; an item without id counts for ``n_hit`` alone. Null and empty texts
    have no words, and such items are never found. Each repeated row has a result, and so has a row without key.
    """
    windows = materialize(item_windows(items, item_key, item_text, window), "item_windows")
    found = find_items(docs, windows, key, text)
    span = F.when(F.col("start").isNotNull(),
                  F.struct("start", (F.col("start") + F.size("window")).alias("end")))
    hits = found.groupBy("row").agg(F.first("key").alias("key"), F.max("n_words").alias("n_words"),
                                    F.sort_array(F.collect_set(span)).alias("spans"))
    held = found.filter("window is not null").select("row", "window").distinct().join(windows, "window") \
        .groupBy("row").agg(F.sort_array(F.collect_set(F.col("item").cast("string"))).alias("items"))
    return hits.join(held, "row", "left").select(
        F.col("key").alias(key), "n_words", _covered(F.col("spans")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document comes from benchmark items, and a digest of the items it holds."""
    marked = mark_items(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return marked.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                         (F.col("n_hit") > 0).alias("contaminated"))
