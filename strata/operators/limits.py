"""Declared text limits on typed writes: refuse or quarantine over-length values, never truncate."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _text_columns(df: DataFrame, cols: Sequence[str] | None) -> list[str]:
    if cols is not None:
        return list(cols)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def refuse_over_length(df: DataFrame, limit: int, cols: Sequence[str] | None = None) -> DataFrame:
    """``df`` with a guard that fails the action writing it if any text value exceeds ``limit``.

    The check is part of the same projection as the write, so it costs no
    extra pass; the error names the column, the length and the limit.
    """
    guarded = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in _text_columns(df, cols):
            too_long = F.char_length(c) > limit
            message = F.concat(F.lit(f"value of {f.name} longer than {limit} characters: "),
                               F.char_length(c).cast("string"))
            c = F.when(too_long, F.raise_error(message).cast("string")).otherwise(c)
        guarded.append(c.alias(f.name))
    return df.select(*guarded)


def over_length(df: DataFrame, limit: int, cols: Sequence[str] | None = None) -> Column:
    """Whether any text value of a row has more than ``limit`` characters."""
    hit = F.lit(False)
    for c in _text_columns(df, cols):
        hit = hit | F.coalesce(F.char_length(c) > limit, F.lit(False))
    return hit


def quarantine_over_length(df: DataFrame, limit: int, cols: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows within the limit and rows with an over-length text value."""
    bad = over_length(df, limit, cols)
    return df.where(~bad), df.where(bad)
