"""Decoding of coded attributes into business labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import _col

#: Label used for any code that is unknown, blank or missing.
NOT_AVAILABLE = "n/a"

# Code tables of the source systems: normalised code -> business label.
MARITAL_STATUS_CODES = {"M": "Married", "S": "Single"}
GENDER_CODES = {"M": "Male", "F": "Female"}
PRODUCT_LINE_CODES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
GENDER_WORDS = {"M": "Male", "MALE": "Male", "F": "Female", "FEMALE": "Female"}
COUNTRY_NAMES = {"DE": "Germany", "US": "United States", "USA": "United States"}


def decode(c, codes: dict, default: str = NOT_AVAILABLE) -> Column:
    """Map a code, trimmed of spaces and upper-cased, through ``codes``.

    Anything not in the table, NULL and blank included, becomes ``default``.
    Built as one CASE expression so it stays inside whole-stage codegen.
    """
    norm = F.upper(F.trim(_col(c)))
    expr = None
    for code, label in codes.items():
        cond = norm == F.lit(code)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def normalize_country(c) -> Column:
    """Country code to name; blank or NULL becomes ``n/a``; other values pass through untrimmed."""
    c = _col(c)
    norm = F.upper(F.trim(c))
    expr = F.when(c.isNull() | (norm == F.lit("")), F.lit(NOT_AVAILABLE))
    for code, name in COUNTRY_NAMES.items():
        expr = expr.when(norm == F.lit(code), F.lit(name))
    return expr.otherwise(c)
