"""Exact money arithmetic on decimal columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_revenue(quantity: str = "Quantity", price: str = "UnitPrice") -> Column:
    """Quantity x unit price, exact: int x decimal(8,2) gives decimal(19,2).

    NULL when either factor is NULL.  Cancellations and negative prices give
    negative revenue; nothing is filtered.
    """
    return F.col(quantity).cast("decimal(10,0)") * F.col(price)


def round_half_up(col: Column, scale: int) -> Column:
    """Decimal rounding, half away from zero (Spark's ``round``)."""
    return F.round(col, scale)


def round_money(total: Column) -> Column:
    """A revenue total rounded half away from zero to 2 places.

    ``round`` widens the decimal by one digit; the total already has scale
    2, so the result keeps the sum's type, decimal(29,2).
    """
    return F.round(total, 2).cast("decimal(29,2)")
