"""What the corpus jobs report for each document, against plain Python versions."""

import math
import os
import re
import struct
import zlib
from hashlib import sha256

import pytest
import xxhash
from tokenizers import Tokenizer

from strata.llm import bpe_automaton, sharding, simhash, token_counts, token_files

TD = os.environ.get("TOKENIZER_DIR", "")
# Made up for the tests: odd texts, and one that is longer than the usual context.
TEXTS = [None, "", " \t ", "One two", "ONE two three FOUR", "ÄÖ Straße é\u00a0x 漢字 a b", "it's <|endoftext|> here",
         "many words " * 400, "same same same same same"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3).write.parquet(
        f"{path}/documents.parquet")
    return path


def _fingerprint(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints(spark, folder):
    got = {r.doc_id: r.fingerprint for r in simhash.document_groups(spark, folder).collect()}
    assert got == {i: f"{_fingerprint(text):016x}" for i, text in enumerate(TEXTS)}


def _best_shard(key, shards):
    def score(shard):
        seed = xxhash.xxh64_intdigest(struct.pack("<q", key), seed=42)
        u = ((xxhash.xxh64_intdigest(struct.pack("<i", shard), seed=seed) >> 12) + 0.5) / 2 ** 52
        return -1 / math.log(u)

    return max(range(shards), key=score)


def test_shards_and_sizes(spark, folder):
    for r in sharding.document_shards(spark, folder, shards=5).collect():
        assert (r.shard, r.grown_shard) == (_best_shard(r.doc_id, 5), _best_shard(r.doc_id, 6))
        assert r.size == len((TEXTS[r.doc_id] or "").encode()) + 8


def test_shards_of_rows_with_clashing_columns(spark):
    rows = spark.createDataFrame([(i, "old", i * 10, i) for i in range(50)], "key long, Shard string, row long, first long")
    placed = sharding.assign_shards(rows, "key", [1.0, 1.0])
    assert placed.columns == ["key", "row", "first", "shard", "slot"]
    assert all((r.row, r["first"], r.shard) == (r.key * 10, r.key, _best_shard(r.key, 2)) for r in placed.collect())
    both = sharding.assign_shards(rows, "key", [1.0, 1.0], shard="part")
    assert both.columns == ["key", "Shard", "row", "first", "part", "slot"] and both.filter("Shard = 'old'").count() == 50


def test_token_digests(spark, folder):
    library, start = Tokenizer.from_file(os.path.join(TD, "byte_bpe_50k.json")), 0
    counts = {r.doc_id: r for r in token_counts.document_tokens(spark, folder).collect()}
    stored = {r.doc_id: r for r in token_files.document_token_files(spark, folder).collect()}
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert tuple(counts[i]) == (i, len((text or "").encode()), len(ids), len(ids) > 512)
        ids.append(2)
        assert tuple(stored[i]) == (i, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)


def test_digests_of_encoded_and_decoded_texts(spark, folder):
    library = Tokenizer.from_file(os.path.join(TD, "word_bpe_49k.json"))
    for r in bpe_automaton.document_ids(spark, folder).collect():
        ids = library.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert tuple(r) == (r.doc_id, len(ids), sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
                            sha256(decoded.encode()).hexdigest())
