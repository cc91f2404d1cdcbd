"""Preparing film-style tables: NaN handling, mean imputation, truncation and
sorted category codes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.numbers import nan_to_null, scalars
from tillroll.operators.ordering import with_position


def float_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.NumericType) and f.name not in exclude
    ]


def nans_to_nulls(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Read NaN as missing in the given (default: all floating-point) columns."""
    targets = set(float_columns(df) if cols is None else cols)
    return df.select(*[nan_to_null(c).alias(c) if c in targets else F.col(c) for c in df.columns])


def impute_mean(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill NULL and NaN in each column with the mean of its present values.

    The means come from one aggregation, used as scalar subqueries.  The
    filled column is double, so a fractional mean is never cut short by an
    integer column type.  A column without any value stays NULL.
    """
    means = scalars(df.agg(*[F.avg(nan_to_null(F.col(c).cast("double"))).alias(f"_mean_{i}") for i, c in enumerate(cols)]))
    idx = {c: i for i, c in enumerate(cols)}
    return df.select(
        *[
            F.coalesce(nan_to_null(F.col(c).cast("double")), means[f"_mean_{idx[c]}"]).alias(c) if c in idx else F.col(c)
            for c in df.columns
        ]
    )


def truncate_to_long(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Whole numbers toward zero (2.7 -> 2, -2.7 -> -2) as bigint."""
    targets = set(cols)
    return df.select(*[F.col(c).cast("bigint").alias(c) if c in targets else F.col(c) for c in df.columns])


def category_dictionary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column, value, code) for every distinct non-NULL value of each column.

    ``code`` is the 0-based position of the value among the column's sorted
    distinct values; strings sort by Unicode code point (Spark compares the
    UTF-8 bytes, which orders the same way).  All columns are numbered in one
    distributed pass: the distinct (column, value) pairs are positioned
    globally and each column's first position is subtracted.
    """
    pairs = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in cols])).alias("p")
    ).select("p.column", "p.value")
    distinct = pairs.where(F.col("value").isNotNull()).distinct()
    positioned = with_position(distinct, [F.col("column").asc(), F.col("value").asc()], "_pos")
    starts = positioned.groupBy("column").agg(F.min("_pos").alias("_start"))
    return positioned.join(F.broadcast(starts), "column").select(
        "column", "value", (F.col("_pos") - F.col("_start")).alias("code")
    )


def encode_categories(df: DataFrame, cols: Sequence[str] | None = None, dictionary: DataFrame | None = None) -> DataFrame:
    """Replace each text column by its bigint category code; NULL becomes -1.

    The -1 code enters later statistics as a value.  Codes follow alphabetical
    order, so correlations computed on them carry little meaning beyond
    "sorted order moves with the other column".  Each column joins its slice
    of the dictionary; adaptive execution broadcasts the small slices and
    shuffles only the large ones (such as nearly unique titles).
    """
    targets = text_columns(df) if cols is None else list(cols)
    dictionary = category_dictionary(df, targets) if dictionary is None else dictionary
    out = df
    for c in targets:
        d = dictionary.where(F.col("column") == F.lit(c)).select(F.col("value").alias(c), F.col("code").alias(f"_code_{c}"))
        out = out.join(d, c, "left")
    return out.select(
        *[
            F.coalesce(F.col(f"_code_{c}"), F.lit(-1)).cast("bigint").alias(c) if c in targets else F.col(c)
            for c in df.columns
        ]
    )
