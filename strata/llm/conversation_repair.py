"""Repair the structure of conversations with the cheapest edits.

A sound conversation is an optional system turn and then pairs of a user and an assistant turn. Blank and
repeated turns must go; other turns may be kept, given the role that fits, or deleted, and empty turns
may be inserted. All edits of a conversation form a lattice: a node says how many turns are done and which role
came last, an arc is an edit with a whole-number cost. An auction finds the shortest path. Every node has a
price, never above its distance to the end. A path grows from the start along the cheapest arcs; where the best
arc costs more than the price says, the price rises and the path shrinks. At the end the arcs of all
cheapest repairs are tight (their cost is the difference of their prices), and the repair whose edits come first in
alphabetical order is traced along them.
"""

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.exact_keys import packed, travel_type, unpacked
from strata.sources.storage import materialize

DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
#: What a turn that stops within a sentence costs if it stays.
TRUNCATED = 1
_BATCH_CHARS = 1 << 22
#: Turns between nodes whose distances are settled for good; it bounds how far a path can shrink.
STRETCH = 32

_START, _SYSTEM, _USER, _ASSISTANT = range(4)  # the last role so far
_NEXT = {_START: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}


class _Lattice:
    """Edits of a conversation given as one code per turn: its role's initial, in upper case if truncated, or ``-`` if
    it must go. Node ``4 * i + state`` comes after ``i`` turns."""

    def __init__(self, codes: str):
        self.codes, self.prices, self.settled = codes, [0] * (4 * len(codes) + 4), bytearray(4 * len(codes) + 4)

    def arcs(self, node: int) -> list[tuple[str, int, int]]:
        """(edit, cost, next node), in alphabetical order."""
        at, state = divmod(node, 4)
        follows = _NEXT[state]
        insert = (INSERT, COSTS[INSERT], 4 * at + follows)
        if at == len(self.codes):
            return [insert]
        after, code = 4 * at + 4, self.codes[at]
        arcs = [(DELETE, COSTS[DELETE], after + state), insert]
        if code != "-":
            role, more = code.lower(), TRUNCATED if code.isupper() else 0
            if role == "s" and state == _START:
                arcs.append((KEEP, COSTS[KEEP] + more, after + _SYSTEM))
            elif role == _ROLES[follows][0]:
                arcs.append((KEEP, COSTS[KEEP] + more, after + follows))
            arcs.append((REROLE, COSTS[REROLE] + more, after + follows))
        return arcs

    def _auction(self, origin: int) -> None:
        """Extend and contract a path from ``origin`` until it reaches a settled node; then its price is its distance."""
        path, prices = [origin], self.prices
        while not self.settled[path[-1]]:
            node = path[-1]
            cost, best = min((cost + prices[head], head) for _, cost, head in self.arcs(node))
            if prices[node] < cost:
                prices[node] = cost
                if len(path) > 1:
                    path.pop()
            else:
                path.append(best)

    def solve(self) -> int:
        """Settle prices from the end to the start, a stretch at a time; return the cost of the whole repair."""
        end = 4 * len(self.codes)
        for state in (_START, _ASSISTANT):
            self.settled[end + state] = 1
        bounds = [*range(0, len(self.codes), STRETCH), len(self.codes)][::-1]
        for after, first in zip([None, *bounds], bounds):
            if after is not None:  # no distance in this stretch is below the least one behind it
                least = min(self.prices[4 * after:4 * after + 4])
                self.prices[4 * first:4 * after] = [least] * (4 * (after - first))
            for node in range(4 * first, 4 * first + 4) if first else [_START]:
                self._auction(node)
                self.settled[node] = 1
        return self.prices[_START]

    def trace(self) -> str:
        """The edits of the cheapest repair that comes first in alphabetical order."""
        edits, node, end, dead = [], _START, 4 * len(self.codes), set()
        path = []
        while node not in (end + _START, end + _ASSISTANT):
            for edit, cost, head in self.arcs(node):
                if head not in dead and self.prices[node] == cost + self.prices[head]:
                    path.append(node)
                    edits.append(edit)
                    node = head
                    break
            else:  # a tight arc may lead to a node whose price is still below its distance
                dead.add(node)
                node = path.pop()
                edits.pop()
        return "".join(edits)


@lru_cache(maxsize=50_000)
def _cheapest_short(codes: str) -> tuple[int, str]:
    lattice = _Lattice(codes)
    return lattice.solve(), lattice.trace()


def cheapest_edits(codes: str) -> tuple[int, str]:
    """The cost of the cheapest repair and its edits; short conversations have few shapes, so theirs are remembered."""
    return _cheapest_short(codes) if len(codes) <= STRETCH else _cheapest_short.__wrapped__(codes)


_BLANK = r"\A[\x20\x09-\x0D]*\z"
_ENDED = r"[.!?][\x20\x09-\x0D]*\z"


def _in_order() -> list[Column]:
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("digest")]


def _turns(conversations: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    said = F.coalesce(F.col(text), F.lit(""))
    return conversations.select(
        F.col(key).alias("conversation"), F.col(turn).cast("long").alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"), said.alias("text"), F.md5(said.cast("binary")).alias("digest"))


def _diagnose(turns: DataFrame) -> DataFrame:
    """``conversation``, ``fault``, ``code``, ``illegal`` and ``missing`` (turn numbers left out before it) of each turn."""
    marked = turns.select("conversation", "turn", "role", "digest", F.col("text").rlike(_BLANK).alias("blank"),
                          F.col("text").rlike(_ENDED).alias("ended"))
    alike = Window.partitionBy("conversation", "role", "digest").orderBy(F.col("turn").asc_nulls_first())
    by_turn = Window.partitionBy("conversation").orderBy(*_in_order())
    initial = F.substring("role", 1, 1)
    seen = marked.withColumn("repeated", F.row_number().over(alike) > 1)
    placed = seen.withColumn("place", F.row_number().over(by_turn)) \
        .withColumn("pair", F.concat(F.lag(initial).over(by_turn), initial)) \
        .withColumn("missing", F.greatest(F.col("turn") - F.lag("turn").over(by_turn) - 1, F.lit(0)))
    fault = F.when(F.col("blank"), "blank").when(F.col("repeated"), "duplicate").when(~F.col("ended"), "truncated")
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "-") \
        .when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    return placed.withColumn("fault", F.coalesce(fault, F.lit(""))).select(
        "conversation", "place", "fault", code.alias("code"),
        F.coalesce(~F.col("pair").isin("su", "ua", "au"), F.lit(False)).alias("illegal"),
        F.coalesce("missing", F.lit(0)).alias("missing"))


_PLAN = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def plan_repairs(conversations: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """Faults and cheapest repair of each conversation.

    Returns ``key``; ``gaps`` (turn numbers missing between its first and last), turns that are ``blank``,
    ``duplicate`` or ``truncated`` (each counts for its first fault), ``illegal`` neighbours, the ``cost`` of the
    repair, and its edits in order as ``audit``. Turns without a number come first; turns of equal number are ordered by
    role and a digest of their text. Null roles and texts are empty. A null key is a conversation like any
    other. The texts stay in the JVM: a task holds one character a turn of the conversation at hand.
    """
    turns = _turns(conversations, key, turn, role, text)
    kind = conversations.schema[key].dataType

    def plan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def closed() -> list:
            cost, audit = cheapest_edits("".join(codes))
            return [name, *counts, cost, audit]

        name, codes, counts, started = None, [], [], False
        for batch in batches:
            done = []
            for own, place, fault, code, illegal, missing in batch.itertuples(index=False):
                if place == 1:
                    done += [closed()] if started else []
                    name, codes, counts, started = own, [], [0] * 5, True
                codes.append(code)
                counts[0] += missing
                if fault:
                    counts[_PLAN.index(fault)] += 1
                counts[4] += illegal
            yield pd.DataFrame(done, columns=["key", *_PLAN, "audit"])
        yield pd.DataFrame([closed()] if started else [], columns=["key", *_PLAN, "audit"])

    # The windows leave each conversation in one task and in order.
    coded = _diagnose(turns).withColumn("conversation", packed(F.col("conversation"), kind))
    planned = coded.mapInPandas(plan, f"key {travel_type(kind)}, " + "".join(f"{c} long, " for c in _PLAN) + "audit string")
    return planned.withColumn("key", unpacked(F.col("key"), kind)).withColumnRenamed("key", key)


def _edited(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str, str]]:
    """(edit, role, text) of each turn that the edits in ``audit`` leave of ``turns``."""
    last = ""
    for edit in audit:
        role, text = ("", "") if edit == INSERT else next(turns)
        if edit in (INSERT, REROLE):
            role = "assistant" if last == "u" else "user"
        if edit != DELETE:
            last = role[:1]
            yield edit, role, text


def repair_conversations(conversations: DataFrame, plans: DataFrame, key: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """``key, edit, role, text`` of each turn after the repairs in ``plans``, which :func:`plan_repairs` made.

    Conversations come back whole and in order, each within one partition. Turns pass through a task one batch at a
    time, so a conversation of any length fits.
    """
    kind = conversations.schema[key].dataType
    turns = _turns(conversations, key, turn, role, text)
    edits = plans.select(F.col(key).alias("conversation"), F.lit(None).cast("long").alias("turn"),
                         F.lit("").alias("role"), F.lit("").alias("text"), F.lit("").alias("digest"), "audit")
    dealt = edits.unionByName(turns, allowMissingColumns=True).repartition("conversation") \
        .sortWithinPartitions("conversation", F.col("audit").isNull(), *_in_order()) \
        .select(packed(F.col("conversation"), kind).alias("key"), "audit", "role", "text")

    def edit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                yield from batch.itertuples(index=False, name=None)

        def all_edited() -> Iterator[tuple]:
            left = rows()
            for name, audit, _, _ in left:  # edits come before the turns that they are for
                own = ((role, text) for _, _, role, text in left)
                yield from ((name, *one) for one in _edited(audit, own))

        held, size = [], 0
        for one in all_edited():
            held.append(one)
            size += len(one[3]) + 100
            if size > _BATCH_CHARS:
                yield pd.DataFrame(held, columns=["key", "edit", "role", "text"])
                held, size = [], 0
        yield pd.DataFrame(held, columns=["key", "edit", "role", "text"])

    edited = dealt.mapInPandas(edit, f"key {travel_type(kind)}, edit string, role string, text string")
    return edited.withColumn("key", unpacked(F.col("key"), kind)).withColumnRenamed("key", key)


def digest_repaired(repaired: DataFrame, key: str = "conv_id") -> DataFrame:
    """``key`` and ``repaired_sha256``, the digest of a conversation's ``role:text`` lines, for those with turns left.

    ``repaired`` must come straight from :func:`repair_conversations`, whose order it relies on.
    """
    kind = repaired.schema[key].dataType

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, state = None, None
        for batch in batches:
            done = []
            for own, role, text in batch.itertuples(index=False):
                line = f"{role}:{text}".encode("utf-8", "surrogatepass")
                if state is None or own != name:
                    done += [(name, state.hexdigest())] if state else []
                    name, state = own, sha256(line)
                else:
                    state.update(b"\n" + line)
            yield pd.DataFrame(done, columns=["key", "repaired_sha256"])
        yield pd.DataFrame([(name, state.hexdigest())] if state else [], columns=["key", "repaired_sha256"])

    lines = repaired.select(packed(F.col(key), kind).alias("key"), "role", "text")
    digests = lines.mapInPandas(digest, f"key {travel_type(kind)}, repaired_sha256 string")
    return digests.withColumn("key", unpacked(F.col("key"), kind)).withColumnRenamed("key", key)


def repair_report(conversations: DataFrame, known: DataFrame, key: str = "conv_id") -> DataFrame:
    """The plan and the digest of every repaired conversation, also of those in ``known`` that have no turns left."""
    plans = materialize(plan_repairs(conversations, key), "repair_plans")
    digests = digest_repaired(repair_conversations(conversations, plans, key), key).withColumnRenamed(key, "_repaired")
    names = known.select(F.col(key).alias("_known")).distinct()
    joined = names.join(plans, F.col("_known").eqNullSafe(F.col(key)), "left") \
        .join(digests, F.col("_known").eqNullSafe(F.col("_repaired")), "left")
    return joined.select(F.col("_known").alias(key), *[F.coalesce(c, F.lit(0)).alias(c) for c in _PLAN],
                         F.coalesce("audit", F.lit("")).alias("audit"),
                         F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
