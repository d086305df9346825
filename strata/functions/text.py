"""Text rules shared by cleansing, joins and checks."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c) -> Column:
    """Remove leading and trailing U+0020 spaces; tabs and other white space stay.

    Spark's ``trim`` removes exactly the space character, which is the rule the
    feeds are cleansed with.
    """
    return F.trim(_col(c))


def match_key(c) -> Column:
    """Comparison form of a business key: trailing spaces dropped, letters upper-cased.

    The source system compares keys ignoring letter case and trailing padding, so
    joins between feeds are equi-joins on this form. Stored values stay as they are.
    """
    return F.upper(F.rtrim(_col(c)))


def has_outer_spaces(c) -> Column:
    """True when a value differs from itself with outer spaces removed (NULL for NULL)."""
    c = _col(c)
    return c != F.trim(c)
