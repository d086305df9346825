"""Byte-pair encoding and decoding with a deterministic automaton over tokens.

A tokenization is right exactly if every merge has been applied in order. The automaton accepts those
tokenizations and no others; its states say which token was read last. It starts with one state that
loops on every single character. Each merge ``a b -> ab`` then adds a gadget: the new token's arc
starts wherever an arc of ``a`` did, it leads to a copy of the state behind ``b``, and the arc of
``b`` behind ``a`` is cut. Since every word has one right tokenization, walking the word along
arcs finds it.

Tens of thousands of merges make billions of arcs, of which text uses few. So the gadgets are kept
in order, and an arc is compiled when it is first needed and then stays in the transition table.
"""

import json
import re
from collections.abc import Iterator, Mapping
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from strata.llm.exact_keys import packed, travel_type, unpacked
from strata.llm.pieces import PieceTable, default_tokenizer, frequent_pieces

_WORD_END = "\ue000"  # stands for the suffix of word ends; byte-level alphabets don't use it
#: Arcs kept compiled; a full table starts anew.
COMPILED_ARCS = 500_000
_SHORT = (3, 2, 1)  # lengths of tokens that are tried at any place


class TokenAutomaton:
    """States and arcs are token ids; the start state has an arc for every token."""

    def __init__(self, vocabulary: Mapping[str, int], merges: list[tuple[str, str]], suffix: str = ""):
        def label(token: str) -> str:
            return token[:-len(suffix)] + _WORD_END if suffix and token.endswith(suffix) else token

        self._end = _WORD_END if suffix else ""
        self._ids = {label(token): i for token, i in vocabulary.items()}
        lengths: dict[str, set[int]] = {}
        for token in self._ids:
            if len(token) > len(_SHORT):
                lengths.setdefault(token[:len(_SHORT) + 1], set(_SHORT)).add(len(token))
        #: First characters -> lengths that tokens with this start may have, longest first.
        self._lengths = {start: tuple(sorted(found, reverse=True)) for start, found in lengths.items()}
        self._gadget: dict[int, tuple[int, int, int]] = {}  # token -> (order, left, right)
        self._merged: dict[tuple[int, int], int] = {}  # (left, right) -> order
        for order, (left, right) in enumerate(merges, 1):
            made = vocabulary[left + right]
            if made in self._gadget:
                raise ValueError(f"two merges make the token {left + right!r}")
            self._gadget[made] = (order, vocabulary[left], vocabulary[right])
            self._merged[vocabulary[left], vocabulary[right]] = order
        self._arcs: dict[tuple[int, int], bool] = {}

    def _compile(self, state: int, token: int) -> bool:
        """Follow the gadgets that made this arc back to single characters, or to where it was cut."""
        before = len(self._merged) + 1  # only merges before this one have been applied
        while True:
            if self._merged.get((state, token), before) < before:
                return False
            state_order, _, state_right = self._gadget.get(state, (0, 0, 0))
            order, left, right = self._gadget.get(token, (0, 0, 0))
            if not state_order and not order:
                return True
            if state_order > order:  # the state is a copy of the one behind its right half
                before, state = state_order, state_right
            elif order > state_order:  # the arc starts where its left half did
                if state == left == right:
                    return False  # in a run of one token, pairs form from the left
                before, token = order, left
            else:
                before, state, token = order, state_right, left

    def has_arc(self, state: int, token: int) -> bool:
        """Whether ``token`` may follow ``state``, the token before it."""
        known = self._arcs.get((state, token))
        if known is None:
            if len(self._arcs) >= COMPILED_ARCS:
                self._arcs.clear()
            known = self._arcs[state, token] = self._compile(state, token)
        return known

    def encode(self, word: str) -> list[int]:
        """The token ids of one pre-split word."""
        if not word:
            return []
        word += self._end
        ids, starts, dead = [], [], set()
        at, size = 0, len(word)
        last = size  # where the next token may end at most
        while at < size:
            for length in self._lengths.get(word[at:at + len(_SHORT) + 1], _SHORT):
                end = at + length
                if end > last:
                    continue
                token = self._ids.get(word[at:end])
                if token is not None and end not in dead and (not ids or self.has_arc(ids[-1], token)):
                    ids.append(token)
                    starts.append(at)
                    at, last = end, size
                    break
            else:
                if not ids:
                    raise ValueError(f"the vocabulary can't spell {word!r}")
                dead.add(at)  # a prefix has one right tokenization, so this end leads nowhere
                ids.pop()
                last, at = at - 1, starts.pop()
        return ids


class AutomatonTokenizer:
    """A tokenizer file with its merges run by a :class:`TokenAutomaton`.

    The file's own rules prepare and split the text. Its special tokens are recognised inside texts.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        if model["type"] != "BPE" or model.get("unk_token") or model.get("continuing_subword_prefix") \
                or model.get("byte_fallback") or model.get("ignore_merges") or model.get("dropout"):
            raise ValueError("only plain byte-pair encoding is supported")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self._automaton = TokenAutomaton(model["vocab"], merges, model.get("end_of_word_suffix") or "")
        library = Tokenizer.from_str(tokenizer_json)
        self._normalizer, self._splitter = library.normalizer, library.pre_tokenizer
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in spec.get("added_tokens", [])):
            raise ValueError("only special tokens that match exactly are supported")
        self._special = special
        longest_first = sorted(special, key=len, reverse=True)
        self._special_string = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if special else None
        labels = {i: token for token, i in (*model["vocab"].items(), *special.items())}
        self._labels = [labels.get(i, "") for i in range(max(labels, default=-1) + 1)]
        decoder = spec.get("decoder")
        if decoder and decoder["type"] != "ByteLevel":
            raise ValueError(f"unknown decoder {decoder['type']}")
        self._join = ByteLevel().decode if decoder else " ".join

    def encode(self, text: str) -> list[int]:
        """Token ids of any text."""
        if self._special_string is None or not self._special_string.search(text):
            return self._encode_plain(text)
        ids = []
        for part in self._special_string.split(text):  # plain and special strings by turns
            ids += [self._special[part]] if part in self._special else self._encode_plain(part)
        return ids

    def _encode_plain(self, text: str) -> list[int]:
        if self._normalizer:
            text = self._normalizer.normalize_str(text)
        words = self._splitter.pre_tokenize_str(text) if self._splitter else [(text, None)]
        return [token for word, _ in words for token in self._automaton.encode(word)]

    def decode(self, ids: list[int]) -> str:
        """The labels of the arcs that ``ids`` walk, joined by the tokenizer's own rule."""
        return self._join(list(map(self._labels.__getitem__, ids)))


@lru_cache(maxsize=1)
def _load(tokenizer_json: str) -> AutomatonTokenizer:
    """The tokenizer of a file; a worker keeps it, with its compiled arcs, for its next task."""
    return AutomatonTokenizer(tokenizer_json)


def _drops_white_space(tokenizer_json: str) -> bool:
    """Whether white space only separates words, so that texts may be cut at any of it."""
    def keeps_words(step: dict) -> bool:
        return (step["type"] == "Split" and step["behavior"] == "Removed" and step["invert"]
                and " " not in step["pattern"].get("Regex", " "))

    splitter = json.loads(tokenizer_json).get("pre_tokenizer") or {"type": None}
    steps = splitter.get("pretokenizers", [splitter])
    return bool(steps) and keeps_words(steps[0])


def encode_and_decode(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``key``, ``ids`` (little-endian unsigned 32-bit integers) and the ``decoded`` text.

    Null and empty texts have no ids and decode to an empty text. Repeated rows each come back, and so do rows without a key.
    ``tokenizer_file`` is read here, not on the executors.
    """
    spec = Path(tokenizer_file).read_text(encoding="utf-8")
    by_piece = _drops_white_space(spec)
    coder = _load(spec)
    pack = lambda ids: np.array(ids, "<u4").tobytes()
    frequent = {p: pack(coder.encode(p)) for p in frequent_pieces(docs, text)} if by_piece else {}
    shared = docs.sparkSession.sparkContext.broadcast((spec, frequent))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = _load(shared.value[0])
        pieces = PieceTable(lambda piece: pack(coder.encode(piece)), shared.value[1])
        for batch in batches:
            for at in range(0, len(batch), 256):  # decoded texts are longer than their sources
                part = batch.iloc[at:at + 256]
                ids = [b"".join(pieces.values_of(t.replace("\n", " ").split(" "))) if by_piece
                       else pack(coder.encode(t)) for t in part["text"]]
                decoded = [coder.decode(np.frombuffer(i, "<u4").tolist()) for i in ids]
                yield pd.DataFrame({"key": part["key"], "ids": ids, "decoded": decoded})

    kind = docs.schema[key].dataType
    return (docs.select(packed(F.col(key), kind).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
            .mapInPandas(run, f"key {travel_type(kind)}, ids binary, decoded string")
            .select(unpacked(F.col("key"), kind).alias(key), "ids", "decoded"))


def document_ids(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Digests of the token ids of every document and of the text decoded from them."""
    coded = encode_and_decode(spark.read.parquet(f"{folder}/documents.parquet"),
                              tokenizer_file or default_tokenizer("word_bpe_49k.json"))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
