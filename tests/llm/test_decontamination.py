"""Benchmark items found in documents, against a plain search for every window."""

import re
from hashlib import sha256

from strata.llm import decontamination

# Made up for the tests: items of many and few words, and documents with whole, cut and repeated passages.
LONG = " ".join(f"word{i}" for i in range(25))
ITEMS = [(1, LONG), (2, "Ein kurzes, ÄRGER-liches Stück"), (3, None), (4, " ... "), (5, "solo"), (6, LONG.upper()),
         (None, "nobody knows this one here"), (1, "the same id again with words enough to fill a window")]
DOCS = [(1, None), (2, ""), (3, "nothing of the kind"), (4, f"before {LONG.replace(' ', ', ')} after"),
        (5, " ".join(LONG.split()[3:13])), (6, " ".join(LONG.split()[3:12])), (7, "x " * 50 + "a Solo, kurzes"),
        (8, "ein KURZES ÄRGER liches Stück. " * 3), (9, "ein kurzes ärger liches Stück"), (4, "solo"), (4, "solo"),
        (None, LONG + " " + LONG), (10, "nobody knows this one here")]


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                      re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(text):
    words, hit, held = _words(text), set(), set()
    for item, item_text in ITEMS:
        own = _words(item_text)
        for i in range(max(len(own) - 10, 0) + 1 if own else 0):
            window = own[i:i + 10]
            for at in range(len(words) - len(window) + 1):
                if words[at:at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    held |= {str(item)} - {"None"}
    return len(words), len(hit), sorted(held)


def _tables(spark):
    return (spark.createDataFrame([(*d, "x", 0) for d in DOCS], "doc_id long, text string, words string, row int"),
            spark.createDataFrame(ITEMS, "item_id long, text string"))


def test_every_window_is_found(spark, monkeypatch):
    docs, items = _tables(spark)
    want = sorted(((i, *_expected(text)) for i, text in DOCS), key=str)
    got = lambda: sorted((tuple(r) for r in decontamination.mark_items(docs, items).collect()), key=str)
    assert got() == want
    monkeypatch.setattr(decontamination, "WINDOWS_AT_ONCE", 5)  # several passes
    assert got() == want


def test_without_items_or_documents_nothing_is_hit(spark):
    docs, items = _tables(spark)
    clean = decontamination.mark_items(docs, items.limit(0)).collect()
    assert len(clean) == len(DOCS) and not any(r.n_hit or r["items"] for r in clean)
    assert decontamination.mark_items(docs.limit(0), items).count() == 0


def test_digest_of_contaminated_documents(spark, tmp_path):
    docs, items = _tables(spark)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = {r.doc_id: r for r in decontamination.contaminated_documents(spark, str(tmp_path)).collect()}
    assert rows[5].items_sha256 == sha256(b"1,6").hexdigest() and rows[5].contaminated and rows[5].n_items == 2
    assert rows[1].items_sha256 == sha256(b"").hexdigest() and not rows[1].contaminated
