"""Column helpers shared by the operators that run on built-in functions only."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A run of ASCII white space, in Java's regular expressions.
WHITESPACE = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Inside a lambda an outer expression is evaluated for every element; binding it to a lambda
    variable first keeps functions over long arrays linear.
    """
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of ``text``: its runs of characters other than ASCII white space."""
    return F.array_remove(F.split(text, WHITESPACE), "")
