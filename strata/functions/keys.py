"""Derivation of business keys from the raw keys of the feeds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import _col


def category_id(raw_product_key) -> Column:
    """Characters 1-5 of a raw product key with every ``-`` changed to ``_`` (``AB-CD-X`` gives ``AB_CD``)."""
    return F.replace(F.substring(_col(raw_product_key), 1, 5), F.lit("-"), F.lit("_"))


def product_number(raw_product_key) -> Column:
    """A raw product key from character 7 on; empty when the key is shorter."""
    return F.substring(_col(raw_product_key), 7, 1 << 30)


def strip_prefix(c, prefix: str) -> Column:
    """Remove one leading ``prefix``, matched in any letter case; other values stay."""
    c = _col(c)
    return F.when(F.upper(c).startswith(prefix.upper()), F.substr(c, F.lit(len(prefix) + 1))).otherwise(c)


def strip_separator(c, separator: str = "-") -> Column:
    """Remove every occurrence of ``separator``."""
    return F.replace(_col(c), F.lit(separator), F.lit(""))


def prefer_source(primary, fallback, unknown: str) -> Column:
    """``primary`` unless it is ``unknown``, then ``fallback``, then ``unknown``."""
    return F.coalesce(F.nullif(_col(primary), F.lit(unknown)), _col(fallback), F.lit(unknown))
