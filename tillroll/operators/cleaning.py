"""Cleaning operators for invoice lines.

Each operator is a ``DataFrame -> DataFrame`` function that never mutates its
input and never collects rows.  Whole-table statistics (mean, standard
deviation) are computed with one aggregation whose single result row is
broadcast back, instead of an unpartitioned window that would pull every row
into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.ids import reads_as_zero
from tillroll.functions.numbers import scalars
from tillroll.operators.ordering import with_position

# The key under which two invoice lines count as copies of each other.  It
# leaves out quantity and price, so lines that differ only there share a key.
DUPLICATE_KEY = ("InvoiceNo", "CustomerID", "Country", "StockCode", "Description", "InvoiceDate")


def drop_unidentified(df: DataFrame, id_col: str = "CustomerID") -> DataFrame:
    """Remove rows whose id reads as the number 0; NULL ids are kept."""
    return df.where(~reads_as_zero(id_col))


def _all_present(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def repeated_keys(df: DataFrame, keys: Sequence[str] = DUPLICATE_KEY, null_equal: bool = True) -> DataFrame:
    """Key values occurring in two or more rows, with their row count ``copies``.

    With ``null_equal`` NULL parts group together (GROUP BY semantics);
    otherwise keys with a NULL part are left out.  The partial aggregate
    before the shuffle absorbs a hot key.
    """
    src = df if null_equal else df.where(_all_present(keys))
    return src.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def _key_hash(keys: Sequence[str]) -> list[Column]:
    """128 bits, as two numbers, that stand for a key: in a table of ten billion
    lines, the chance that any two keys agree is below 10^-18.  A key with a
    NULL part does not agree with one that has none."""
    return [F.xxhash64(F.lit(seed), _all_present(keys), *keys) for seed in (1, 2)]


def purge_duplicates(
    df: DataFrame,
    keys: Sequence[str] = DUPLICATE_KEY,
    keep: str = "none",
    order_by: Sequence[Column] | None = None,
) -> DataFrame:
    """Remove repeated keys.

    ``keep='none'`` removes every row of a key that occurs twice or more, the
    first included, as a delete by key does; a key with a NULL part never
    matches and its rows are kept.  ``keep='first'`` keeps the first row of
    each key under ``order_by`` (ordinary deduplication).

    To remove whole keys, rows are counted by a hash of the key, so the count
    moves 16 bytes a row, not the texts.  The rows themselves move once and
    are looked up in a hash table of the repeated keys, without being sorted.
    """
    if keep == "none":
        names = ["_key1", "_key2"]
        hashed = df.where(_all_present(keys)).select(*[h.alias(n) for h, n in zip(_key_hash(keys), names)])
        reps = repeated_keys(hashed, names).select(*names)
        same = [h == F.col(n) for h, n in zip(_key_hash(keys), names)]
        return df.join(reps.hint("shuffle_hash"), same, "left_anti")
    if keep == "first":
        numbered = number_duplicates(df, keys, order_by)
        return numbered.where(F.col("rn") == 1).drop("rn")
    raise ValueError(f"keep must be 'none' or 'first', not {keep!r}")


def default_line_order() -> list[Column]:
    """Order of rows inside a duplicate key: quantity, price, arrival."""
    return [
        F.col("Quantity").asc_nulls_first(),
        F.col("UnitPrice").asc_nulls_first(),
        F.col("received_at").asc_nulls_first(),
    ]


def number_duplicates(
    df: DataFrame,
    keys: Sequence[str] = DUPLICATE_KEY,
    order_by: Sequence[Column] | None = None,
    name: str = "rn",
) -> DataFrame:
    """Add ``rn``, the 1-based position of each row within its key.

    NULL key parts compare equal.  Rows still tied under ``order_by`` are
    interchangeable for the caller.

    A window partitioned by the key would hand every row of a key to one
    task, and one key may hold a large share of the table.  Instead rows get
    global positions under (key, order) from a range shuffle, which cuts a
    large key across many partitions; the first position of each key comes
    from a partial aggregate and is joined back with null-safe equality
    (adaptive execution splits the large side of a hot key), and ``rn`` is
    the distance from it.
    """
    order = list(order_by) if order_by is not None else default_line_order()
    key_order = [F.col(k).asc_nulls_first() for k in keys]
    positioned = with_position(df, key_order + order, name="_pos")
    firsts = positioned.groupBy(*keys).agg(F.min("_pos").alias("_first"))
    p = positioned.alias("p")
    f = firsts.alias("f")
    cond = [F.col(f"p.{k}").eqNullSafe(F.col(f"f.{k}")) for k in keys]
    rn = (F.col("p._pos") - F.col("f._first") + F.lit(1)).cast("int").alias(name)
    return p.join(f, cond, "inner").select(*[F.col(f"p.{c}") for c in df.columns], rn)


def duplicate_rows(df: DataFrame, keys: Sequence[str] = DUPLICATE_KEY, name: str = "copies") -> DataFrame:
    """Every row whose key occurs two or more times, with the group size.

    NULL key parts compare equal.  Implemented as an aggregate of the keys
    joined back with null-safe equality, so a hot key is reduced before the
    shuffle and the join can be split by adaptive execution.
    """
    reps = repeated_keys(df, keys, null_equal=True)
    r = reps.alias("r")
    l = df.alias("l")
    cond = [F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}")) for k in keys]
    return l.join(r, cond, "inner").select("l.*", F.col(f"r.copies").alias(name))


def column_stats(df: DataFrame, col: str) -> DataFrame:
    """One row: mean and population standard deviation of the non-NULL values."""
    x = F.col(col).cast("double")
    return df.agg(F.avg(x).alias("_mean"), F.stddev_pop(x).alias("_sd"))


def zscore_expr(col: str, mean: Column, sd: Column) -> Column:
    """(x - mean) / sd; NULL when x is NULL or sd is 0 or undefined."""
    return F.when(sd > 0, (F.col(col).cast("double") - mean) / sd)


def with_zscore(df: DataFrame, col: str, name: str = "z_score") -> DataFrame:
    """Add the distance of ``col`` from the table mean in population sds."""
    stats = scalars(column_stats(df, col))
    return df.withColumn(name, zscore_expr(col, stats["_mean"], stats["_sd"]))


def with_zscores(df: DataFrame, cols: dict[str, str]) -> DataFrame:
    """Several z-scores, each against its own column's statistics, in one pass.

    ``cols`` maps the value column to the name of its score.
    """
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"_m{i}"), F.stddev_pop(x).alias(f"_s{i}")]
    stats = scalars(df.agg(*aggs))
    return df.withColumns({name: zscore_expr(c, stats[f"_m{i}"], stats[f"_s{i}"]) for i, (c, name) in enumerate(cols.items())})


def find_outliers(df: DataFrame, col: str, threshold: float = 3.0, name: str = "z_score") -> DataFrame:
    """Rows whose score lies strictly beyond +/- threshold, with the score."""
    return with_zscore(df, col, name).where(F.abs(F.col(name)) > threshold)


def remove_outliers(df: DataFrame, col: str, threshold: float = 3.0) -> DataFrame:
    """Rows whose score is within +/- threshold, or NULL (missing value, sd 0).

    The score depends only on the value, so every row sharing an outlying
    value goes.
    """
    z = "_z"
    return (
        with_zscore(df, col, z)
        .where(F.col(z).isNull() | (F.abs(F.col(z)) <= threshold))
        .drop(z)
    )


def filter_period(df: DataFrame, col: str = "InvoiceDate", start: str = "2010-12-01", end: str = "2011-12-09") -> DataFrame:
    """Inclusive range on a timestamp; dates mean midnight at the start of the day.

    A line at ``end`` 00:00:00 stays, one later that day goes; NULL dates go.
    """
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    return df.where(F.col(col).between(lo, hi))
