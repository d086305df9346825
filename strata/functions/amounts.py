"""Repair of sales amounts and unit prices from each other.

Both repairs read the *raw* amount, quantity and price, so they must be computed
side by side in one projection, never one feeding the other.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def repair_amount(amount: str, quantity: str, price: str) -> Column:
    """Line amount: ``quantity * |price|`` when the amount is missing, not positive, or
    known to differ from that product; otherwise the amount as delivered.

    A positive amount with an unknown price stays, because the comparison is unknown. A
    product too large for the amount's type is stored as NULL.
    """
    a, q, p = F.col(amount), F.col(quantity), F.col(price)
    expected = q.cast("long") * F.abs(p.cast("long"))
    return F.when(a.isNull() | (a <= 0) | (a != expected), expected.try_cast("int")).otherwise(a)


def repair_price(amount: str, quantity: str, price: str) -> Column:
    """Unit price: when missing or not positive, the raw amount divided by quantity,
    truncated toward zero (NULL when quantity is 0 or NULL); otherwise unchanged."""
    p = F.col(price)
    derived = F.expr(f"`{amount}` div nullif(`{quantity}`, 0)").cast("int")
    return F.when(p.isNull() | (p <= 0), derived).otherwise(p)
