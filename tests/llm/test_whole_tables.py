"""Ids stay exact, and no document is lost: odd ids and repeated rows through every operator and the pipeline."""

import os
from hashlib import sha256

import pytest

import corpus_pipeline
from strata.llm import bpe_automaton, chat, mixing, simhash, token_counts, token_files, top_k

TD = os.environ.get("TOKENIZER_DIR", "")
BIG = 2 ** 60  # floating-point numbers can't tell it from the next one
# Made up for the tests: a null id among ids too large for floating-point numbers.
IDS = [BIG, BIG + 1, None, BIG + 3]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, f"text number {n} of a few") for n, i in enumerate(IDS)],
                                 "doc_id long, text string").coalesce(1)


def test_large_ids_stay_exact_beside_a_null(docs, tmp_path):
    tokenizer = os.path.join(TD, "byte_bpe_50k.json")
    index = token_files.write_token_files(docs, tokenizer, str(tmp_path), end_id=2)
    for result in (token_counts.count_tokens(docs, tokenizer), simhash.group_near_copies(docs), index,
                   token_files.read_token_files(index, str(tmp_path)),
                   bpe_automaton.encode_and_decode(docs, os.path.join(TD, "word_bpe_49k.json"))):
        assert result.schema["doc_id"].dataType.simpleString() == "bigint"
        assert sorted((r.doc_id for r in result.collect()), key=str) == sorted(IDS, key=str)


def test_digests_of_conversations(spark):
    # Made-up turns with control strings of the template.
    turns = [(i, n, role, f"{role} {i} \\### </turn> é") for i in IDS for n, role in enumerate(("user", "assistant"))]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r for r in chat.conversation_digests(table).collect()}
    for i in IDS:
        said = [t[2:] for t in turns if t[0] == i]
        assert (got[i].n_turns, got[i].loss_chars) == (2, len(said[1][1]))
        assert got[i].turns_sha256 == sha256("".join(f"{r}\n{t}\n" for r, t in said).encode()).hexdigest()
        assert got[i].loss_sha256 == sha256(said[1][1].encode()).hexdigest()


def test_many_special_strings_in_one_text():
    spec = open(os.path.join(TD, "word_bpe_49k.json"), encoding="utf-8").read()
    special = next(iter(bpe_automaton.AutomatonTokenizer(spec)._special), "<|endoftext|>")
    ours = bpe_automaton.AutomatonTokenizer(spec)
    assert len(ours.encode(special * 5000 + "end")) > 5000


def test_documents_without_or_with_equal_ids_are_kept(spark):
    rows = [(1, "one text about a thing"), (1, "another story with nothing in common"), (None, "a third with no id at all"),
            (None, "a third with no id at all"), (2, None)]
    docs = spark.createDataFrame([(*r, "web", 7) for r in rows], "doc_id long, text string, source string, row int")
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.text or "" for r in kept.collect())) == sorted({t or "" for _, t in rows})
    mixed = mixing.take_mix(docs)
    assert mixed.columns == docs.columns and sorted(map(str, mixed.collect())) == sorted(map(str, docs.collect()))


def test_vectors_of_mixed_lengths_are_refused(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0]), (3, [1.0, 1.0])], "vec_id long, embedding array<double>")
    with pytest.raises(ValueError, match="different lengths"):
        top_k.top_k(table, table)
    even = table.filter("vec_id <> 2")
    assert [tuple(r) for r in top_k.top_k(even, even.filter("vec_id = 1").union(even.filter("vec_id = 1"))).collect()] == \
        [(1, 1, 3, 64 * 64 * 3)]


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    clean = {i: " ".join(f"Sentence {i} says thing {i * 50 + k} in plain words." for k in range(8)) for i in range(20)}
    rows = [(i, t) for i, t in clean.items()] + [(100, clean[3]), (101, "too short"), (None, clean[4].replace("plain", "easy"))]
    spark.createDataFrame([(*r, "en", "web", len(r[1])) for r in rows],
                          "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{tmp_path}/documents.parquet")
    out = [r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    assert len(out) == 21 and None in out and len({3, 100} & set(out)) == 1
    assert set(clean) - {3} <= set(out)
