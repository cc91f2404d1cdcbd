"""Calendar names and list positions for ordering report rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English day names, Monday first: the order weekday reports are shown in.
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# Full English month names, January first.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]


def weekday_name(ts: Column | str) -> Column:
    """Full English weekday name ('Monday'); NULL for a NULL time.

    Spark's ``dayname`` gives the short form, so the pattern is spelled out.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(c, "EEEE")


def month_name(ts: Column | str) -> Column:
    """Full English month name ('January'); NULL for a NULL time."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(c, "MMMM")


def list_position(col: Column | str, values: Sequence[str]) -> Column:
    """1-based position of the value in ``values``; 0 when absent or NULL.

    Sorting on it puts unlisted and NULL values first, then the listed ones
    in list order.
    """
    c = F.col(col) if isinstance(col, str) else col
    arr = F.array(*[F.lit(v) for v in values])
    return F.coalesce(F.array_position(arr, c), F.lit(0)).cast("int")
