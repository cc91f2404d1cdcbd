"""Customer-id tests.

Invoice tables store the customer number as text, and an unidentified line
carries an id such as ``''``, ``'0'`` or ``'0.0'``.  The original analysis
compared the text with the number 0, which reads the longest numeric prefix
of the text (after leading white space) and treats text without one as 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Longest numeric prefix after leading white space: optional sign, digits with
# an optional fraction or a fraction alone, then an optional exponent.
NUMERIC_PREFIX = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"


def numeric_prefix(col: Column | str) -> Column:
    """The numeric prefix of ``col`` as text; ``''`` when there is none."""
    return F.regexp_extract(F.col(col) if isinstance(col, str) else col, NUMERIC_PREFIX, 1)


def reads_as_zero(col: Column | str) -> Column:
    """True when the id reads as the number 0; never true for NULL.

    ``''``, ``'0'``, ``'0.0'`` and ``'abc'`` read as zero; ``'12abc'`` and
    ``' 13456'`` do not.
    """
    c = F.col(col) if isinstance(col, str) else col
    first = F.substring(c, 1, 1)
    # A missing prefix reads as 0, so an empty extraction counts as zero.
    value = F.coalesce(numeric_prefix(c).try_cast("double"), F.lit(0.0))
    return (
        F.when(c.isNull(), F.lit(False))
        # Common cases without a regular expression: a leading digit 1-9
        # starts a non-zero prefix unless an exponent could underflow it
        # ('1e-400'); '' and '0' read as zero.
        .when(
            first.between("1", "9") & ~c.contains("e") & ~c.contains("E"),
            F.lit(False),
        )
        .when((c == F.lit("")) | (c == F.lit("0")), F.lit(True))
        .otherwise(value == F.lit(0.0))
    )
