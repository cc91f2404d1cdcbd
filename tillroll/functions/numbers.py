"""Numeric helpers: NaN handling, table-wide scalars and short labels for coefficients."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def scalars(one_row: DataFrame) -> dict[str, Column]:
    """Each column of a one-row aggregate as a scalar subquery.

    Spark merges subqueries over the same aggregate into one, computes it
    once and inlines the values, so using them costs no join and keeps the
    consuming projection in generated code.
    """
    return {c: one_row.select(c).scalar() for c in one_row.columns}


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes NULL so that averages, casts and counts treat it as missing."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def significant_label(col: Column | str, digits: int = 2) -> Column:
    """The value written with ``digits`` significant digits in general format.

    Matches the usual ``'{:.2g}'`` rendering used to annotate heat maps:
    ``0.71``, ``-0.053``, ``1``, ``1.2e-05``.  Trailing zeros and a trailing
    point are removed.  NULL stays NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    raw = F.format_string(f"%.{digits}g", c)
    # Split off an exponent, trim zeros from the mantissa, re-attach.
    mantissa = F.regexp_extract(raw, r"^([^e]*)", 1)
    exponent = F.regexp_extract(raw, r"(e.*)$", 1)
    trimmed = F.when(
        mantissa.contains("."),
        F.regexp_replace(F.regexp_replace(mantissa, r"0+$", ""), r"\.$", ""),
    ).otherwise(mantissa)
    return F.when(c.isNull(), F.lit(None)).otherwise(F.concat(trimmed, exponent))
