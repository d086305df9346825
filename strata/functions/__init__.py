"""Column-level rules: pure ``Column -> Column`` functions, all JVM-side built-ins."""

from strata.functions.codes import (
    COUNTRY_NAMES,
    GENDER_CODES,
    GENDER_WORDS,
    MARITAL_STATUS_CODES,
    NOT_AVAILABLE,
    PRODUCT_LINE_CODES,
    decode,
    normalize_country,
)
from strata.functions.dates import month_index, month_start, null_after, parse_yyyymmdd
from strata.functions.amounts import repair_amount, repair_price
from strata.functions.keys import category_id, prefer_source, product_number, strip_prefix, strip_separator
from strata.functions.text import has_outer_spaces, match_key, strip_spaces

__all__ = [
    "COUNTRY_NAMES",
    "GENDER_CODES",
    "GENDER_WORDS",
    "MARITAL_STATUS_CODES",
    "NOT_AVAILABLE",
    "PRODUCT_LINE_CODES",
    "decode",
    "normalize_country",
    "month_index",
    "month_start",
    "null_after",
    "parse_yyyymmdd",
    "category_id",
    "prefer_source",
    "product_number",
    "strip_prefix",
    "strip_separator",
    "repair_amount",
    "repair_price",
    "has_outer_spaces",
    "match_key",
    "strip_spaces",
]
