"""Document quality rules as a short-circuit cascade.

Each rule is a condition that rejects a document. A small sample tells how long each rule takes
and how many documents it rejects; rules then run in the order of rejections per second, and a
document that one rule rejects is not tested by the later ones. The order changes the cost only,
never the verdict.
"""

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.expressions import let, words
from strata.sources.storage import materialize

#: Words in a window that counts as repeated text.
WINDOW = 8
SYMBOLS = r"[#*$%&|<>]"
#: Rows of the sample that orders the rules.
SAMPLE_ROWS = 500


@dataclass(frozen=True)
class Rule:
    """A named condition over measures; a document that meets it is rejected.

    ``base`` rules state what no corpus should hold; the others are matters of taste.
    """

    name: str
    rejects: Callable[[Mapping[str, Column]], Column]
    base: bool = False


RULES = (
    Rule("too_short", lambda m: m["n_words"] < 20, base=True),
    Rule("repeated_text", lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"], base=True),
    Rule("symbols", lambda m: 10 * m["n_symbols"] > m["n_words"]),
    Rule("duplicate_lines", lambda m: (m["n_dup_lines"] > 3) & (10 * m["n_dup_lines"] > 3 * m["n_lines"])),
    Rule("word_length", lambda m: ~m["word_chars"].between(2 * m["n_words"], 15 * m["n_words"])),
    Rule("shouting", lambda m: 2 * m["n_capitals"] > m["word_chars"]),
    Rule("stuttering", lambda m: 10 * m["n_stutters"] > 3 * m["n_words"]),
)


def _window_hashes(word_list: Column) -> Column:
    # 64-bit hashes: two different windows of one text collide with probability under n^2 / 2^65.
    def windows(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))

    return F.when(F.size(word_list) >= WINDOW, let(F.transform(word_list, lambda w: F.xxhash64(w)), windows)) \
        .otherwise(F.array().cast("array<bigint>"))


def _words_in_repeats(hashes: Column) -> Column:
    """Words covered by the windows whose hash occurs more than once."""
    def repeated_starts(pairs: Column) -> Column:
        def occurs_twice(i: Column) -> Column:
            own = F.get(pairs, i)["h"]
            return (F.coalesce(F.get(pairs, i - 1)["h"] == own, F.lit(False))
                    | F.coalesce(F.get(pairs, i + 1)["h"] == own, F.lit(False)))

        kept = F.filter(F.sequence(F.lit(0), F.size(pairs) - 1), occurs_twice)
        return F.sort_array(F.transform(kept, lambda i: F.get(pairs, i)["i"]))

    by_hash = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("covered"))
    covered = F.aggregate(
        let(by_hash, repeated_starts), start,
        lambda acc, i: F.struct((i + WINDOW).alias("end"),
                                (acc["covered"] + i + WINDOW - F.greatest(acc["end"], i)).alias("covered")),
        lambda acc: acc["covered"])
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(covered)


def measures(text: Column, word_list: Column) -> dict[str, Column]:
    """What the rules look at. ``text`` is not null, and ``word_list`` holds its words."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return {
        "n_words": F.size(word_list).cast("long"),
        "word_chars": F.length(F.array_join(word_list, "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long"),
        # Words that only say the one before them again.
        "n_stutters": let(word_list, lambda held: F.size(F.filter(
            held, lambda w, i: (i > 0) & (w == F.get(held, i - 1))))).cast("long"),
        "n_repeat_words": let(_window_hashes(word_list), _words_in_repeats).cast("long"),
    }


def _judge(text: str, verdict: Callable[[dict[str, Column]], Column]) -> Column:
    """``verdict`` over the measures of column ``text``, whose words are split once."""
    whole = F.coalesce(F.col(text), F.lit(""))
    return let(F.struct(whole.alias("text"), words(whole).alias("words")),
               lambda held: verdict(measures(held["text"], held["words"])))


def order_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text",
                sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """``rules`` by rejected documents per second on a sample of about ``sample_rows`` rows."""
    total = docs.count()
    if not total:
        return list(rules)
    sample = materialize(
        docs.select(text).sample(fraction=min(1.0, sample_rows / total), seed=1), "rule_sample")

    def timed(condition: Callable[[dict[str, Column]], Column]) -> tuple[int, float]:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(_judge(text, condition))).first()[0]
        return rejected, time.perf_counter() - began

    timed(lambda m: m["n_words"] < 0)  # the first run also compiles code
    _, idle = timed(lambda m: m["n_words"] < 0)
    gain = {}
    for rule in rules:
        rejected, seconds = timed(rule.rejects)
        gain[rule.name] = rejected / max(seconds - idle, 0.001)
    return sorted(rules, key=lambda rule: -gain[rule.name])


def passes(ordered: Sequence[Rule], values: Mapping[str, Column]) -> Column:
    """True unless a rule rejects the document; later rules are skipped after a rejection."""
    verdict = F.lit(True)
    for rule in reversed(ordered):
        verdict = F.when(rule.rejects(values), False).otherwise(verdict)
    return verdict


def keep_good(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text") -> DataFrame:
    """The documents that pass every rule, with their own columns.

    A null or empty text has no words and is rejected as too short. Repeated rows are judged
    alike. An empty table stays empty.
    """
    ordered = order_rules(docs, rules, text)
    return docs.filter(_judge(text, lambda found: passes(ordered, found)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document: what the rules saw and whether it is kept."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    ordered = order_rules(docs)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    split = texts.withColumn("words", words(F.col("text")))
    found = measures(F.col("text"), F.col("words"))
    shown = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")
    measured = split.select("*", *[found[name].alias(name) for name in shown])
    values = {**found, **{name: F.col(name) for name in shown}}
    base_failed = ~passes([rule for rule in ordered if rule.base], values)
    judged = measured.withColumn("base_failed", base_failed)
    taste = passes([rule for rule in ordered if not rule.base], values)
    return judged.select("doc_id", *shown, "base_failed", (~F.col("base_failed") & taste).alias("kept"))
