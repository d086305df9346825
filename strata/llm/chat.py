"""Chat formatting: conversations of any known layout as training text with a loss mask.

A table's or record's layout is known by a fingerprint, a hash of its nested field paths. The
fingerprint selects a declarative mapping to canonical turns ``(conversation, position, role, text)``.
Each turn becomes one segment of its conversation's text:

    ### role: text</turn>

Control strings inside roles and texts are escaped, so the turns can be read back from the text.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from hashlib import blake2b, sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.exact_keys import packed, travel_type, unpacked


def fingerprint(paths: Sequence[str]) -> str:
    """The hash of a set of field paths, such as ``messages[].role``."""
    return blake2b("\n".join(sorted(paths)).encode(), digest_size=8).hexdigest()


@dataclass(frozen=True)
class Layout:
    """How to read turns from rows that have the fields ``paths``.

    ``turns`` lists (role, field) for fields that are turns by themselves. ``listed`` names an
    array of turns and its role and text fields. ``row`` names position, role and text where each row is a turn.
    """

    paths: tuple[str, ...]
    turns: tuple[tuple[str, str], ...] = ()
    listed: tuple[str, str, str] | None = None
    row: tuple[str, str, str] | None = None
    roles: dict[str, str] = field(default_factory=dict)


_ALIASES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
_LAYOUTS = (
    Layout(("turn", "role", "text"), row=("turn", "role", "text")),
    Layout(("messages[].role", "messages[].content"), listed=("messages", "role", "content")),
    Layout(("conversations[].from", "conversations[].value"), listed=("conversations", "from", "value"),
           roles=_ALIASES),
    Layout(("prompt", "response"), turns=(("user", "prompt"), ("assistant", "response"))),
    Layout(("prompt", "completion"), turns=(("user", "prompt"), ("assistant", "completion"))),
    Layout(("system", "prompt", "response"),
           turns=(("system", "system"), ("user", "prompt"), ("assistant", "response"))),
    Layout(("question", "answer"), turns=(("user", "question"), ("assistant", "answer"))),
    Layout(("instruction", "output"), turns=(("user", "instruction"), ("assistant", "output"))),
    Layout(("instruction", "input", "output"),
           turns=(("user", "instruction"), ("user", "input"), ("assistant", "output"))),
)
LAYOUTS = {fingerprint(layout.paths): layout for layout in _LAYOUTS}
_KNOWN_PATHS = {path for layout in _LAYOUTS for path in layout.paths}


def field_paths(schema: T.StructType, prefix: str = "") -> Iterator[str]:
    """Paths of all leaf fields; ``[]`` stands for the items of an array."""
    for item in schema.fields:
        path, kind = prefix + item.name, item.dataType
        while isinstance(kind, T.ArrayType):
            path, kind = path + "[]", kind.elementType
        if isinstance(kind, T.StructType):
            yield from field_paths(kind, path + ".")
        else:
            yield path


def canonical_turns(rows: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """``conversation, position, role, text`` of every turn in a table of any known layout.

    Columns that no layout knows are ignored. Null roles and texts become empty. A null array of
    turns has none; a null field that is a turn by itself is an empty turn.
    """
    present = _KNOWN_PATHS.intersection(field_paths(rows.schema))
    layout = LAYOUTS.get(fingerprint(sorted(present)))
    if layout is None:
        raise ValueError(f"no mapping for the fields {sorted(present)}")
    own = F.col(conversation).alias("conversation")
    if layout.row:
        position, role, text = (F.col(name) for name in layout.row)
        turns = rows.select(own, position.cast("long").alias("position"), role.alias("role"), text.alias("text"))
    else:
        if layout.listed:
            items, role, text = layout.listed
            listed = F.transform(items, lambda t: F.struct(t[role].alias("role"), t[text].alias("text")))
        else:
            listed = F.array(*[F.struct(F.lit(role).alias("role"), F.col(name).cast("string").alias("text"))
                               for role, name in layout.turns])
        turns = rows.select(own, F.posexplode(listed).alias("position", "turn")).select(
            "conversation", F.col("position").cast("long").alias("position"), "turn.role", "turn.text")
    role = F.coalesce("role", F.lit(""))
    for alias, name in layout.roles.items():
        role = F.when(F.col("role") == alias, name).otherwise(role)
    return turns.select("conversation", "position", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def _escape(text: Column) -> Column:
    # Afterwards no "#" follows another and no "/" follows "<", so a text can't hold "###" or "</turn>".
    return F.regexp_replace(text, r"([\\#:]|(?<=<)/)", r"\\$1")


def format_turns(turns: DataFrame, learn: Sequence[str] = ("assistant",)) -> DataFrame:
    """Canonical turns as segments: ``conversation, position, formatted, loss_from, loss_chars``.

    A conversation's text is its segments joined by position. The loss mask covers ``loss_chars``
    characters (code points) of a segment from ``loss_from``: the texts of the roles in ``learn``.
    """
    head = F.concat(F.lit("### "), _escape(F.col("role")), F.lit(": "))
    text = _escape(F.col("text"))
    learned = F.col("role").isin(*learn)
    return turns.select("conversation", "position", F.concat(head, text, F.lit("</turn>\n")).alias("formatted"),
                        F.length(head).alias("loss_from"),
                        F.when(learned, F.length(text)).otherwise(0).alias("loss_chars"))


_SEGMENT = re.compile(r"### ((?:[^:\\]|\\.)*): (.*?)</turn>\n", re.DOTALL)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def unescape(text: str) -> str:
    """Undo the escapes of formatted text."""
    return _ESCAPED.sub(r"\1", text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs of formatted turns."""
    return [(unescape(role), unescape(text)) for role, text in _SEGMENT.findall(formatted)]


def digest_conversations(segments: DataFrame) -> DataFrame:
    """Read formatted conversations back and digest their turns and what the loss mask covers.

    Returns ``conversation, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``.
    Segments with equal positions follow each other by their content. They pass through a task in
    order, so a conversation of any length takes no more memory than a batch.
    """
    kind = segments.schema["conversation"].dataType
    ordered = segments.repartition("conversation").sortWithinPartitions("conversation", "position", "formatted") \
        .withColumn("conversation", packed(F.col("conversation"), kind))
    columns = ["conversation", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_one = None  # conversation, turns, their digest, loss characters, their digest, characters
        for batch in batches:
            done = []
            for name, formatted, start, length in zip(
                    batch["conversation"].astype(object).where(batch["conversation"].notna(), None),
                    batch["formatted"], batch["loss_from"], batch["loss_chars"]):
                if open_one is None or open_one[0] != name:
                    done += [open_one] if open_one else []
                    open_one = [name, 0, sha256(), 0, sha256(), 0]
                for role, text in parse_turns(formatted):
                    open_one[1] += 1
                    open_one[2].update(f"{role}\n{text}\n".encode())
                learned = unescape(formatted[start:start + length])
                open_one[3] += len(learned)
                open_one[4].update(learned.encode())
                open_one[5] += len(formatted)
            yield _digests(done, columns)
        yield _digests([open_one] if open_one else [], columns)

    digests = ordered.mapInPandas(read, f"conversation {travel_type(kind)}, n_turns long, turns_sha256 string, "
                                        "loss_chars long, loss_sha256 string, formatted_chars long")
    return digests.withColumn("conversation", unpacked(F.col("conversation"), kind))


def _digests(done: list[list], columns: list[str]) -> pd.DataFrame:
    return pd.DataFrame([[x.hexdigest() if hasattr(x, "hexdigest") else x for x in one] for one in done],
                        columns=columns)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format a table of conversations, read the text back and return a digest of each conversation."""
    digests = digest_conversations(format_turns(canonical_turns(conversations)))
    return digests.withColumnRenamed("conversation", "conv_id")
