"""Conversation repairs against a plain search through all cheap edits."""

import random
import re
from functools import lru_cache
from hashlib import sha256

from strata.llm import conversation_repair as repair


def _brute(codes):
    """(cost, edits) by trying every edit; two inserted turns in a row at most, as more never help."""
    @lru_cache(None)
    def best(at, last, inserted):
        found = [(0, "")] if at == len(codes) and last in ("", "a") else []
        follows = "a" if last == "u" else "u"
        steps = [("I", 2, at, follows, inserted + 1)] if inserted < 2 else []
        if at < len(codes):
            steps.append(("D", 3, at + 1, last, 0))
            role, more = codes[at].lower(), codes[at].isupper()
            if role != "-":
                steps.append(("R", 2 + more, at + 1, follows, 0))
                if role == follows or (role == "s" and not last):
                    steps.append(("K", 0 + more, at + 1, role, 0))
        for edit, cost, *rest in steps:
            more, edits = best(*rest)
            found.append((cost + more, edit + edits))
        return min(found, default=(10 ** 9, ""))

    return best(0, "", 0)


def test_cheapest_edits():
    rnd = random.Random(11)
    shapes = ["", "s", "u", "-", "ua", "S", "oO"] + ["".join(rnd.choices("uuuaaasUA-o", k=rnd.randint(1, 12))) for _ in range(2000)]
    shapes += ["".join(rnd.choices("uuuaaasUA-o", k=n)) for n in (31, 32, 33, 64, 65, 150)]
    for codes in shapes:
        assert repair.cheapest_edits(codes) == _brute(codes), codes


# Made-up chat turns with every fault, nulls, ties and ids that floating-point numbers can't hold.
BIG = 2 ** 60 + 1
TURNS = [
    (BIG, 0, "system", "Be brief."), (BIG, 1, "user", "Hello?"), (BIG, 2, "assistant", "Yes."),
    (BIG + 1, 0, "user", "One."), (BIG + 1, 1, "user", "Two."), (BIG + 1, 5, "assistant", "cut off"),
    (2, 0, "user", "Again."), (2, 0, "user", "Again."), (2, 1, "assistant", " \n"), (2, None, "user", None),
    (3, 4, None, "Who am I?"), (3, 7, "tool", "done. "), (None, 1, "user", "No id."), (None, 2, "assistant", "None!"),
    *((4, i, "assistant" if i % 2 else "user", f"Turn {i}.") for i in range(100)),
    (5, 0, "user", "  "),
]


def _expected(rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    codes, counts, seen = "", {"blank": 0, "duplicate": 0, "truncated": 0}, set()
    for _, role, text in rows:
        kept = text.strip(" \t\n\v\f\r")
        fault = "blank" if not kept else "duplicate" if (role, text) in seen else "truncated" if kept[-1] not in ".!?" else ""
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        code = role[:1] if role[:1] in ("s", "u", "a") else "o"
        codes += "-" if fault in ("blank", "duplicate") else code.upper() if fault else code
    numbers = [r[0] for r in rows if r[0] is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    roles = [r[1][:1] for r in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    cost, audit = _brute(codes)
    out, left = [], iter(rows)
    for edit in audit:
        _, role, text = (0, "", "") if edit == "I" else next(left)
        if edit in "IR":
            role = "assistant" if out and out[-1].startswith("u") else "user"
        if edit != "D":
            out.append(f"{role}:{text}")
    assert re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in out))
    return (gaps, *counts.values(), illegal, cost, audit, sha256("\n".join(out).encode()).hexdigest())


def test_report_of_repaired_conversations(spark):
    table = spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id long, turn long, role string, text string, audit string")
    known = table.select("conv_id").union(spark.createDataFrame([(77,)], "conv_id long"))
    got = {r.conv_id: tuple(r)[1:] for r in repair.repair_report(table.repartition(3), known).collect()}
    want = {i: _expected([(t, role or "", text or "") for c, t, role, text in TURNS if c == i]) for i in {t[0] for t in TURNS}}
    assert got == {**want, 77: (0,) * 6 + ("", sha256(b"").hexdigest())}


def test_repaired_turns_are_in_order(spark):
    table = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    rows = repair.repair_conversations(table, repair.plan_repairs(table)).filter("conv_id = 4").collect()
    assert [r.text for r in rows] == [f"Turn {i}." for i in range(100)]
    assert repair.repair_report(table.limit(0), table.limit(0)).count() == 0
