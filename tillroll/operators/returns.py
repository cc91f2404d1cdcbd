"""Cancelled lines and the purchases they undo."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.sales import is_cancellation

_KEY = ["CustomerID", "StockCode", "InvoiceDate"]


def cancellation_origins(lines: DataFrame) -> DataFrame:
    """Every cancelled line with the latest purchase of the same product by the
    same customer at or before it: ``purchase_no``, ``purchased_at`` and
    ``days_kept``, NULL where there is none.

    A purchase has a positive quantity.  Of several at one time, the smallest
    invoice number counts.  All lines of a customer, product and time are first
    reduced to one row, so the ordered search holds at most one row a minute
    for a pair of customer and product, however many lines a large customer or
    a popular product has; the cancelled lines are joined back afterwards.
    """
    cancelled = is_cancellation("InvoiceNo")
    bought = ~cancelled & (F.col("Quantity") > 0)
    moments = (
        lines.where(cancelled | bought)
        .dropna(subset=_KEY)
        .groupBy(*_KEY)
        .agg(F.min(F.when(bought, F.col("InvoiceNo"))).alias("no"), F.bool_or(cancelled).alias("asked"))
    )
    purchase = F.when(F.col("no").isNotNull(), F.struct(F.col("no"), F.col("InvoiceDate").alias("at")))
    by_time = Window.partitionBy("CustomerID", "StockCode").orderBy("InvoiceDate")
    found = moments.select(*_KEY, "asked", F.last(purchase, ignorenulls=True).over(by_time).alias("origin")).where("asked")
    return (
        lines.where(cancelled)
        .join(found, _KEY, "left")
        .select(
            *lines.columns,
            F.col("origin.no").alias("purchase_no"),
            F.col("origin.at").alias("purchased_at"),
            F.extract(F.lit("DAY"), F.col("InvoiceDate") - F.col("origin.at")).cast("int").alias("days_kept"),
        )
    )
