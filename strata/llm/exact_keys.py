"""Keys that pass through pandas unchanged.

If one key in a batch is null, pandas turns whole numbers into floating-point ones, which rounds those above
2**53. So whole-number keys travel as text.
"""

from pyspark.sql import Column
from pyspark.sql import types as T


def travel_type(kind: T.DataType) -> str:
    """The type by which a key of type ``kind`` travels."""
    return "string" if isinstance(kind, T.IntegralType) else kind.simpleString()


def packed(key: Column, kind: T.DataType) -> Column:
    """``key`` as it travels."""
    return key.cast(travel_type(kind))


def unpacked(key: Column, kind: T.DataType) -> Column:
    """A packed key in its own type again."""
    return key.cast(kind)
