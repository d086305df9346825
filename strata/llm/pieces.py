"""Tokenizing whole texts piece by piece through bounded caches of Python workers.

A byte-level tokenizer never joins text across a single space between two other characters: the
space starts the next token. So a text can be cut there and each piece tokenized alone. Most pieces
of a corpus are few frequent words, which makes a table lookup per piece much cheaper than
tokenizing the text.
"""

import json
import os
import re
from collections.abc import Callable, Mapping
from functools import lru_cache
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: Pieces that a task keeps, besides those of the text at hand; a full table starts anew.
CACHED_PIECES = 500_000
#: Longer pieces are encoded each time, so that a table's size in bytes is bounded too.
LONGEST_CACHED = 64
#: Western letters, common punctuation and single line breaks, and the words that byte-level tokenizers see in them.
_PLAIN = re.compile(r" ?(?:[A-Za-zÀ-ÖØ-öø-ÿ.,;:!?]++|\n(?!\n))++")
_PLAIN_WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+| ?[.,;:!?]+|\n")
_TIGHT_SPACE = re.compile(r"(?<=\S) (?=\S)")


def default_tokenizer(name: str) -> str:
    """The path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class _LooseSpace(Exception):
    """A piece is empty or has white space at an edge, so the cut beside it isn't safe."""


class PieceTable(dict):
    """Values of pieces: frequent ones always, others from ``encode`` as they come up."""

    def __init__(self, encode: Callable[[str], Any], frequent: Mapping[str, Any], limit: int = CACHED_PIECES):
        super().__init__(frequent)
        self._encode, self._frequent, self._limit = encode, frequent, limit

    def __missing__(self, piece: str) -> Any:
        value = self._encode(piece)
        if len(piece) <= LONGEST_CACHED:
            self[piece] = value
        return value

    def values_of(self, pieces: list[str]) -> list[Any]:
        if len(self) > self._limit:
            self.clear()
            self.update(self._frequent)
        return list(map(self.__getitem__, pieces))


def splits_at_spaces(tokenizer_json: str) -> bool:
    """Whether texts may be cut before single spaces without changing their tokens."""
    spec = json.loads(tokenizer_json)
    splitter = spec.get("pre_tokenizer") or {}
    return (spec.get("normalizer") is None and splitter.get("type") == "ByteLevel"
            and splitter.get("use_regex", True) and not splitter.get("add_prefix_space", True)
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"]
                        for t in spec.get("added_tokens", [])))


@lru_cache(maxsize=1)
def _load(tokenizer_json: str) -> tuple[Tokenizer, bool]:
    """The tokenizer and whether it allows cuts at spaces; a worker keeps them for its next task."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, splits_at_spaces(tokenizer_json)


class TextEncoder:
    """Turns a text into values of its pieces whose sum or concatenation is the text's own value."""

    def __init__(self, tokenizer_json: str, value: Callable[[list[int]], Any],
                 frequent: Mapping[str, Any] | None = None):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self._tokenizer, self._cut = _load(tokenizer_json)
        self._model, self._value = self._tokenizer.model, value
        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._spelling = {ord(c): spell(c)[0][0] for c in map(chr, range(256)) if c == " " or _PLAIN.fullmatch(c)}
        self._after_space = PieceTable(self._encode_after_space, frequent or {})

    def _encode(self, texts: list[str]) -> list[Any]:
        return [self._value(e.ids) for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_piece(self, piece: str) -> Any:
        if not _PLAIN.fullmatch(piece):
            return self._encode([piece])[0]
        # The tokenizer would split a plain piece just so; its model alone takes half the time.
        tokenize, spelling = self._model.tokenize, self._spelling
        return self._value([t.id for word in _PLAIN_WORD.findall(piece) for t in tokenize(word.translate(spelling))])

    def _encode_after_space(self, piece: str) -> Any:
        if not piece or piece[0].isspace() or piece[-1].isspace():
            raise _LooseSpace
        return self._encode_piece(" " + piece)

    def after_space(self, pieces: list[str]) -> dict[str, Any]:
        """The value of each piece where a single space comes before it."""
        return dict(zip(pieces, self._after_space.values_of(pieces)))

    def values(self, text: str) -> list[Any]:
        """Values of the pieces of ``text`` in order; none for an empty text."""
        if not text:
            return []
        if not self._cut:
            return self._encode([text])
        first, *rest = text.split(" ")
        if first and not first[-1].isspace():
            try:
                return [self._encode_piece(first), *self._after_space.values_of(rest)]
            except _LooseSpace:
                pass
        first, *rest = _TIGHT_SPACE.split(text)
        return self._encode([first, *(" " + piece for piece in rest)])


def frequent_pieces(docs: DataFrame, text: str, pieces: int = 50_000, sample_rows: int = 5_000) -> list[str]:
    """The most frequent space-delimited pieces of a sample of about ``sample_rows`` documents.

    They only warm the workers' tables; any list gives the same tokens.
    """
    total = docs.count()
    if not total:
        return []
    sample = docs.select(text).sample(fraction=min(1.0, sample_rows / total), seed=1)
    counted = sample.select(F.explode(F.split(text, " ")).alias("piece")).groupBy("piece").count()
    tight = counted.filter((F.length("piece") <= LONGEST_CACHED) & F.col("piece").rlike(r"^\S+$"))
    top = tight.orderBy(F.desc("count"), "piece").limit(pieces)
    return [row["piece"] for row in top.collect()]
