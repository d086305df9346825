"""Corpus operators against plain Python versions on small tables with irregular rows."""

import io
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm import (bpe_automaton, chat, licence_scan, mixing, pieces, quality_rules, sharding, simhash,
                        token_counts, token_files, top_k)
from strata.llm.components import connected_components
from strata.llm.licence_texts import NOTICES

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Made up for the tests: odd texts, copies, near copies and control strings.
BASE = " ".join(f"word{i % 37}x{i}" for i in range(120))
TEXTS = [None, "", "  \n ", "one two", BASE, BASE, BASE + " end", "say it again " * 60, "a# b# c$ " * 30,
         "Line one here.\nLine one here.\n\nLine two", "two  spaces and <|endoftext|> inside", "ÄÖ ß é́ 漢字 text " * 9,
         "x" * 70_000, "This work is licensed under the GNU General\nPublic License, version 3."]
TD = os.environ.get("TOKENIZER_DIR", "")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ("a", "b", None)[i % 3], i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, words int").repartition(3)


@pytest.fixture(scope="module")
def folder(docs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    docs.write.parquet(f"{path}/documents.parquet")
    return path


def _measures(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), \
        len(lines) - len(set(lines)), len(covered)


def test_quality_measures(spark, folder):
    got = {r.doc_id: r for r in quality_rules.document_quality(spark, folder).collect()}
    for i, text in enumerate(TEXTS):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _measures(text), text
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
    assert got[4].kept and not got[7].kept and not got[8].kept


def test_rule_order_does_not_change_the_verdict(docs):
    kept = {r.doc_id for r in quality_rules.keep_good(docs).collect()}
    reverse = quality_rules.passes(quality_rules.RULES[::-1], quality_rules.measures(F.col("t"), F.col("w")))
    split = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("t")).withColumn(
        "w", quality_rules.words(F.col("t")))
    assert kept == {r.doc_id for r in split.withColumn("ok", reverse).filter("ok").collect()} >= {4, 5, 6}
    assert quality_rules.keep_good(docs.limit(0)).count() == 0


def test_shards_move_only_to_the_new_one(spark, folder):
    rows = sharding.document_shards(spark, folder, shards=4).collect()
    assert all(r.grown_shard in (r.shard, 4) and r.text_crc32 == zlib.crc32((TEXTS[r.doc_id] or "").encode())
               for r in rows)
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    keys = spark.range(20_000).select(sharding.best_shard(F.col("id"), [1.0, 3.0]).alias("s"))
    assert 0.72 < keys.filter("s = 1").count() / 20_000 < 0.78


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_automaton_agrees_with_the_library(name):
    spec = open(os.path.join(TD, name), encoding="utf-8").read()
    ours, library = bpe_automaton.AutomatonTokenizer(spec), Tokenizer.from_str(spec)
    rnd = random.Random(7)
    words = ["".join(rnd.choices("aaeiinrstthlo'sß1!", k=rnd.randint(1, 16))) for _ in range(3000)]
    for text in [*words, *(t or "" for t in TEXTS), *("a" * n for n in range(1, 40))]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert ours.encode(text) == ids, text[:50]
        assert ours.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_encoded_tables_agree_with_the_library(docs, tmp_path):
    for name, run in (("byte_bpe_50k.json", token_counts.count_tokens), ("word_bpe_49k.json", bpe_automaton.encode_and_decode)):
        library = Tokenizer.from_file(os.path.join(TD, name))
        for r in run(docs, os.path.join(TD, name)).collect():
            ids = library.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids
            assert (r.n_tokens if "n_tokens" in r else np.frombuffer(r.ids, "<u4").tolist()) == \
                (len(ids) if "n_tokens" in r else ids)


def test_token_files_round_trip(docs, tmp_path):
    path, name = os.path.join(TD, "byte_bpe_50k.json"), str(tmp_path)
    index = token_files.write_token_files(docs, path, name, end_id=2)
    library, start = Tokenizer.from_file(path), 0
    for r in sorted(token_files.read_token_files(index, name).collect()):
        ids = library.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids + [2]
        assert (np.frombuffer(r.ids, "<u4").tolist(), r.start) == (ids, start)
        start += len(ids)
    assert token_files.write_token_files(docs.limit(0), path, name, end_id=2).count() == 0


def test_frames_are_read_alone_and_checked():
    out, data = io.BytesIO(), bytes(range(256)) * 50
    writer = token_files.FrameWriter(out, 1000)
    writer.write(data[:5000])
    writer.write(data[5000:])
    writer.close()
    packed = bytearray(out.getvalue())
    assert token_files.FrameReader(io.BytesIO(packed), len(packed)).read(990, 2500) == data[990:3490]
    packed[-9 - 12 * 13 + 8] ^= 1  # made up: a wrong checksum of the first frame
    reader = token_files.FrameReader(io.BytesIO(packed), len(packed))
    assert reader.read(1000, 10) == data[1000:1010]
    with pytest.raises(ValueError, match="frame 0"):
        reader.read(0, 10)


def test_pieces_with_loose_spaces():
    spec = open(os.path.join(TD, "byte_bpe_50k.json"), encoding="utf-8").read()
    encoder, library = pieces.TextEncoder(spec, list), Tokenizer.from_str(spec)
    for text in (" a b", "a  b", "a \n b c", "a b ", "\n", "it's a  <|endoftext|> b", "a\n\nb c d"):
        assert sum(encoder.values(text), []) == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_near_copies_form_groups(docs):
    rows = {r.doc_id: r for r in simhash.group_near_copies(docs).collect()}
    prints = {i: r.fingerprint & (1 << 64) - 1 for i, r in rows.items()}
    group = {i: i for i in prints}
    for _ in prints:  # spread the smallest id along links
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {i: r.component_id for i, r in rows.items()} == group
    assert group[5] == 4 and group[2] == 0
    assert sorted(r.doc_id for r in simhash.keep_one_of_each(docs).collect()) == sorted(set(group.values()))


def test_tree_finds_all_within_the_radius():
    rnd, tree = random.Random(3), simhash.BKTree()
    values = list({rnd.getrandbits(10) for _ in range(300)})
    for value in values:
        tree.add(value)
    for value in range(0, 1024, 13):
        assert sorted(tree.within(value, 2)) == sorted(v for v in values if (v ^ value).bit_count() <= 2)


def test_crowded_shards_are_split_without_losing_a_link(spark):
    rnd = random.Random(8)
    # Made-up fingerprints that all agree in half of their bits, and a few others.
    values = {rnd.getrandbits(63) & 0xFFFF_0000_FFFF for _ in range(10)} | {
        0x0123_4567 << 32 | rnd.getrandbits(32) & 0xF00F_0F0F for _ in range(600)}
    values = sorted(values)
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")

    def groups(links):
        group = {v: v for v in values}

        def root(v):
            while group[v] != v:
                v = group[v]
            return v

        for a, b in links:
            group[max(root(a), root(b))] = min(root(a), root(b))
        return [root(v) for v in values]

    want = groups([(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 2])
    for most in (50, 10 ** 6):
        assert groups(tuple(r) for r in simhash.near_fingerprints(table, 2, most).collect()) == want
    assert simhash._shards(table, 2, 50).agg(F.max(F.size("members"))).first()[0] < 600
    assert 10 < len(set(want)) < len(values)


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 60).selectExpr("id as a", "id + 1 as b").union(spark.createDataFrame([(99, 99)], "a long, b long"))
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 1 for i in range(1, 61)}, 99: 99}


def test_top_k_is_exact(spark):
    rnd = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rnd.normal(size=8) * (1 + i % 3)]) for i in range(400)]
    rows += [(400 + i, rows[0][1]) for i in range(30)]  # ties
    odd = [(900, None), (901, [1.0, None] + [0.0] * 6), (902, [float("nan")] * 8), (903, [float("inf")] * 8), (904, []),
           (None, rows[0][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = sorted(tuple(r) for r in top_k.top_k(table, table.filter("vec_id % 20 = 0"), k=5).collect())
    x = np.floor(64 * np.array([r[1] for r in rows])).astype(int)
    want = []
    for q in range(0, len(rows), 20):
        best = sorted((-int(s), i) for i, s in enumerate(x @ x[q]) if i != q)[:5]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert got == want
    assert top_k.top_k(table.filter("vec_id >= 900"), table).count() == 0


def test_top_k_is_exact_around_a_crowded_pivot(spark):
    rnd = np.random.default_rng(9)
    x = rnd.normal(size=(1500, 6)) * 3
    x[:900] = x[0] + rnd.normal(size=(900, 6)) * 0.05  # most vectors lie close together, many of them equal
    x[300:500] = x[0]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    whole = np.floor(64 * x).astype(int)
    want = []
    for q in range(0, len(x), 3):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(len(x)), -scores)) if i != q][:4]
        want += [(q, n + 1, i, scores[i]) for n, i in enumerate(best)]
    for block in (5, 2048):  # many shelves and parties, or one annulus for each pivot
        assert sorted(map(tuple, top_k.top_k(table, table.filter("vec_id % 3 = 0"), k=4, block=block).collect())) == want


def test_mix_meets_its_weights(spark):
    rows = [(i, "w " * 10, "big" if i % 10 else "small") for i in range(2000)] + [(5000, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.mix_sources(docs, most_repeats=3.0).groupBy("source").agg(
        F.sum("n_words").alias("n"), F.max("weight").alias("w"), F.max("pass").alias("p")).collect()
    by = {r.source: r for r in mix}
    assert set(by) == {"big", "small"} and abs(by["small"].w - 0.3) < 1e-6 and by["small"].p == 2
    assert abs(by["small"].n - 6000) <= 10 and abs(by["big"].n - 14000) <= 10
    flat = mixing.find_exponent({"a": 0.9, "b": 0.1}, target_entropy=0.8)
    assert abs(mixing.entropy(mixing.tempered({"a": 0.9, "b": 0.1}, flat)) - 0.8) < 1e-9
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_licences_are_found_across_line_breaks(docs):
    assert [tuple(r) for r in licence_scan.find_licences(docs).collect()] == [(13, "GPL-3.0", 1.0)]


def test_similar_notices_are_told_apart(spark):
    header = ("This program is free software{} you can redistribute it and/or modify it under the terms of the GNU {} "
              "as published by the Free Software Foundation{} either version {} of the License, or (at your option) "
              "any later version.")
    short = "This work is licensed under the GNU {}, version {}."
    mpl = "This Source Code Form is subject to the terms of the Mozilla Public License, v. {}."
    isc = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
           "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.")
    gpl, lesser, affero = (f"{kind}General Public License" for kind in ("", "Lesser ", "Affero "))
    texts = [
        (short.format(gpl, 2), ["GPL-2.0"]), (short.format(gpl, "3.0"), ["GPL-3.0"]),
        (short.format(affero, 3), ["AGPL-3.0"]), (short.format(lesser, "2.1"), ["LGPL-2.1"]),
        (header.format(";", gpl, ";", 2), ["GPL-2.0"]), (header.format(":", gpl, ",", 3), ["GPL-3.0"]),
        (header.format(":", affero, ",", 3), ["AGPL-3.0"]), (header.format(":", lesser, ",", 3), ["LGPL-3.0"]),
        (header.format(";", lesser, ";", "2.1"), ["LGPL-2.1"]),
        (header.format(";", gpl, ";", 2) + " It does not fall under the GNU General Public License, version 3.", ["GPL-2.0"]),
        (mpl.format("1.1"), []), (mpl.format("2.0"), ["MPL-2.0"]), (isc, ["ISC"]),
        *((re.sub(r"\[\[|\]\]", "", notice), [licence]) for licence, notice in NOTICES),
    ]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(texts)], "doc_id long, text string")
    found = {i: [] for i in range(len(texts))}
    for r in licence_scan.find_licences(docs).collect():
        found[r.doc_id].append(r.licence)
    assert [(text, found[i]) for i, (text, _) in enumerate(texts)] == texts


def test_reworded_notices_are_found(spark):
    # Made-up notices in other words than the scan's own; the last ones state no licence.
    texts = {
        "// SPDX-License-Identifier: MIT": "MIT", "# SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0",
        "/* SPDX-License-Identifier: (BSD-3-Clause) */ int x;": "BSD-3-Clause",
        "Licensed under the Apache License 2.0.": "Apache-2.0", "Licensed under the MIT licence.": "MIT",
        "This project is released under the BSD 3-Clause License.": "BSD-3-Clause",
        "All code here is made available under the MIT License, see LICENSE for details.": "MIT",
        "You may use it: it's distributed under the terms of the GNU General Public License v3.": "GPL-3.0",
        "The crate is dual work, but published under the Mozilla Public License 2.0 since May.": "MPL-2.0",
        "Photos are licensed under a Creative Commons Attribution 4.0 International License.": "CC-BY-4.0",
        "(c) 2020 A. Person. Released under the ISC license": "ISC",
        "This text is available under CC BY-SA 4.0 unless stated otherwise": "CC-BY-SA-4.0",
        "The library is covered by the GNU Lesser General Public License, version 2.1": "LGPL-2.1",
        "Source code licensed under the\n * Apache License,\n * Version 2.0": "Apache-2.0",
        "is free software licensed under the GNU GPL v2, without any warranty": "GPL-2.0",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: 1. keep this notice": "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: 3. Neither the name of the University nor the names of its contributors may be used "
        "to endorse or promote products derived from this software without specific prior written permission.": "BSD-3-Clause",
        "Permission is granted, free of charge, to all who obtain it, under the MIT terms": "MIT",
        "We offer this program subject to the conditions in the GNU Affero General Public License version 3": "AGPL-3.0",
        "It may be shared under the terms of the GNU Affero General Public License, version 3.": "AGPL-3.0",
        "Everything in this folder is released under the Unlicense into the public domain": "Unlicense",
        "The data set is provided under the CC0 1.0 Universal dedication": "CC0-1.0",
        "You need a driving licence, and a hunting license is sold under the counter": None,
        "The MIT campus was released under the new plan; no license applies to the terms of the deal": None, None: None,
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {i: [] for i in range(len(texts))}
    for r in licence_scan.find_licences(docs).collect():
        found[r.doc_id].append(r.licence)
    stated = [(found[i], licence) for i, licence in enumerate(texts.values())]
    assert all(not got for got, licence in stated if licence is None)
    assert all(set(got) <= {licence} for got, licence in stated)
    right = sum(got == [licence] for got, licence in stated if licence)
    assert right >= 0.9 * sum(licence is not None for _, licence in stated), stated


def test_layouts_give_the_same_turns(spark):
    want = [(1, 0, "user", "hi: #1 </turn>"), (1, 1, "assistant", "\\### ok")]
    turns = "array<struct<role string, content string>>"
    tables = [
        spark.createDataFrame([(1, 0, "user", want[0][3], 5), (1, 1, "assistant", want[1][3], 5)],
                              "conv_id int, turn int, role string, text string, extra int"),
        spark.createDataFrame([(1, want[0][3], want[1][3])], "conv_id int, prompt string, response string"),
        spark.createDataFrame([(1, [("user", want[0][3]), ("assistant", want[1][3])]), (2, None)],
                              f"conv_id int, messages {turns}"),
        spark.createDataFrame([(1, [("human", want[0][3]), ("gpt", want[1][3])])],
                              "conv_id int, conversations array<struct<`from` string, value string>>"),
    ]
    for table in tables:
        canonical = chat.canonical_turns(table)
        assert sorted(tuple(r) for r in canonical.collect()) == want
        text = "".join(r.formatted for r in chat.format_turns(canonical).orderBy("position").collect())
        assert chat.parse_turns(text) == [w[2:] for w in want]
    with pytest.raises(ValueError, match="no mapping"):
        chat.canonical_turns(spark.range(1))
