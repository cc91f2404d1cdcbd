"""Profiling: missing values, schema, duplicates, spelling variants.

Every per-column measure is computed in one aggregation over all columns
(one pass over the data), then turned into rows with ``stack``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.ids import reads_as_zero
from tillroll.operators.cleaning import DUPLICATE_KEY, repeated_keys


def _is_null(c: str) -> Column:
    return F.col(c).isNull()


def _is_null_or_empty(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) == F.lit(""))


def _reads_zero(c: str) -> Column:
    return reads_as_zero(c)


# How a value counts as missing in each invoice column: NULL for numbers,
# dates and the invoice number; NULL or exactly empty for text; an id that
# reads as the number 0 for the customer.
INVOICE_MISSING_RULES = {
    "InvoiceNo": _is_null,
    "StockCode": _is_null_or_empty,
    "Description": _is_null_or_empty,
    "Quantity": _is_null,
    "InvoiceDate": _is_null,
    "UnitPrice": _is_null,
    "CustomerID": _reads_zero,
    "Country": _is_null_or_empty,
}


def missing_counts(df: DataFrame, rules: Mapping = INVOICE_MISSING_RULES) -> DataFrame:
    """One row: ``Total_value`` rows and ``<col>_missing`` per rule."""
    aggs = [F.count(F.lit(1)).alias("Total_value")]
    aggs += [F.count_if(rule(c)).alias(f"{c}_missing") for c, rule in rules.items()]
    return df.agg(*aggs)


def is_missing(df: DataFrame, c: str) -> Column:
    """NULL, or NaN for floating-point columns."""
    dtype = df.schema[c].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.col(c).isNull() | F.isnan(F.col(c))
    return F.col(c).isNull()


def _sql_str(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def missing_percent(df: DataFrame) -> DataFrame:
    """Share of missing (NULL or NaN) values per column as a whole percent,
    rounded half to even.  Empty strings are present values."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.count_if(is_missing(df, c)).alias(f"_m{i}") for i, c in enumerate(df.columns)]
    counts = df.agg(*aggs)
    long = _stack_with_total(counts, df.columns)
    pct = F.bround(F.try_divide(F.col("_missing") * F.lit(100.0), F.col("_n")), 0).cast("bigint")
    return long.select("column_name", pct.alias("pct_missing"))


def _stack_with_total(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot the one-row counts: one row per column, keeping the total."""
    args = ", ".join(f"{_sql_str(c)}, `_m{i}`" for i, c in enumerate(columns))
    return counts.selectExpr("_n", f"stack({len(columns)}, {args}) as (column_name, _missing)")


def schema_profile(df: DataFrame, nan_is_missing: bool = False, with_nullable: bool = True) -> DataFrame:
    """One row per column: 1-based position, name, Spark type name, whether
    the schema allows NULL, and how many values are present.

    With ``nan_is_missing`` a NaN counts as absent in floating-point columns.
    """
    fields = df.schema.fields
    if nan_is_missing:
        present = [F.count_if(~is_missing(df, f.name)) for f in fields]
    else:
        present = [F.count(F.col(f.name)) for f in fields]
    counts = df.agg(*[p.alias(f"_c{i}") for i, p in enumerate(present)])
    rows = ", ".join(
        f"{i + 1}, {_sql_str(f.name)}, {_sql_str(f.dataType.simpleString())}, "
        f"{'true' if f.nullable else 'false'}, `_c{i}`"
        for i, f in enumerate(fields)
    )
    out = counts.selectExpr(
        f"stack({len(fields)}, {rows}) as (position, column_name, data_type, nullable, non_null)"
    ).withColumn("position", F.col("position").cast("int")).withColumn("non_null", F.col("non_null").cast("bigint"))
    if not with_nullable:
        out = out.drop("nullable")
    return out


def duplicate_key_count(df: DataFrame, keys: Sequence[str] = DUPLICATE_KEY) -> DataFrame:
    """One row: how many key values occur in more than one row (NULL parts
    group together)."""
    return repeated_keys(df, keys, null_equal=True).agg(F.count(F.lit(1)).alias("Total_duplicates"))


def surplus_rows(df: DataFrame, keys: Sequence[str] = ("name",), name: str = "surplus_rows") -> DataFrame:
    """Rows beyond the first of each key: rows minus distinct keys, NULL
    counted as one key (a plain distinct count would skip it)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).agg(
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias(name)
    )


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of ``col`` compared exactly, in ascending order."""
    return df.select(col).distinct().orderBy(F.col(col).asc_nulls_first())


def name_variants(df: DataFrame, col: str = "Country", by: Sequence[str] = ()) -> DataFrame:
    """Exact values whose trimmed, lower-cased form is shared by another value.

    Returns each such value with its ``form``, the number of exact
    ``variants`` sharing the form and its own line count.  Only case and
    outer white space are folded; different words are never matched.  With
    ``by`` the values are compared within each group of those columns (rows
    with a NULL group column are left out), e.g. descriptions per product
    code.  Both steps are grouped aggregates, so a hot value or group is
    reduced before its shuffle.
    """
    present = F.col(col).isNotNull()
    for b in by:
        present = present & F.col(b).isNotNull()
    per_value = (
        df.where(present)
        .groupBy(*by, col)
        .agg(F.count(F.lit(1)).alias("lines"))
        .withColumn("form", F.lower(F.regexp_replace(F.col(col), r"(?U)^\s+|\s+$", "")))
    )
    forms = per_value.groupBy(*by, "form").agg(F.count(F.lit(1)).alias("variants")).where(F.col("variants") >= 2)
    return per_value.join(forms, [*by, "form"], "inner").select(*by, col, "form", "variants", "lines")


def late_arrivals(
    df: DataFrame, event: str = "InvoiceDate", arrival: str = "received_at", allowed_hours: float = 24.0
) -> DataFrame:
    """Per arrival day: lines, lines arriving more than ``allowed_hours``
    after their event time, and the longest delay in hours.

    Sizes the late data that running reports must absorb.  A line without
    an event time is never late and has no delay; lines without an arrival
    time form the NULL day.  Columns: arrival_day, lines, late_lines,
    max_delay_hours.
    """
    delay_us = F.timestamp_diff("MICROSECOND", F.col(event), F.col(arrival))
    limit_us = F.lit(int(round(allowed_hours * 3600 * 1_000_000)))
    return df.groupBy(F.to_date(F.col(arrival)).alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(delay_us > limit_us).alias("late_lines"),
        (F.max(delay_us).cast("double") / F.lit(3_600_000_000.0)).alias("max_delay_hours"),
    )
