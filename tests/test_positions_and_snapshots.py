"""Global positions hold at sizes where range shuffles sample, and derived
tables follow files that are replaced in place."""

import pytest
from pyspark.sql import functions as F

from tillroll.operators.approx import approx_count_distinct
from tillroll.operators.cleaning import number_duplicates
from tillroll.operators.ordering import with_position
from tillroll.plans import invoice_jobs
from tillroll.sources.csv_lines import parse_invoice_lines
from tillroll.sources.incremental import FeedTable
from tillroll.sources.tables import read_by_month, save_by_month


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_positions_are_one_to_n(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        n = 1_000_000
        rows = spark.range(0, n, 1, 16).select(F.xxhash64("id").alias("v"), F.col("id").alias("other"))
        got = with_position(rows, [F.col("v")]).agg(F.min("position"), F.max("position"), F.count_distinct("position")).first()
        assert tuple(got) == (1, n, n)
        keyed = rows.select((F.col("other") % 1000).alias("k"), "v", "other")
        numbered = number_duplicates(keyed, ["k"], [F.col("v")])
        assert numbered.groupBy("k").agg(F.min("rn").alias("a"), F.max("rn").alias("b"), F.count_distinct("rn").alias("c")).where(
            "a = 1 AND b = 1000 AND c = 1000"
        ).count() == 1000
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_clean_lines_follow_a_replaced_file(spark, data_root, tmp_path):
    lines = spark.read.parquet(f"{data_root}/sf0.001/invoice_lines.parquet").toPandas()
    path = tmp_path / "invoice_lines.parquet"
    lines.to_parquet(path, coerce_timestamps="us", index=False)
    before = invoice_jobs.clean_invoices(spark, str(tmp_path)).count()
    lines.head(100).to_parquet(path, coerce_timestamps="us", index=False)
    assert 0 < invoice_jobs.clean_invoices(spark, str(tmp_path)).count() <= 100 < before


def test_an_empty_text_counts_as_a_value(spark):
    rows = spark.createDataFrame([("",), ("a",), ("b",), (None,)], "code string")
    assert approx_count_distinct(rows, "code", "n").first().n == 3


def test_an_unreadable_ledger_stops_the_load(spark, tmp_path):
    table = FeedTable(spark, str(tmp_path), parse_invoice_lines)
    assert table.ledger().count() == 0
    (tmp_path / "ledger").mkdir()
    (tmp_path / "ledger" / "part-0.parquet").write_bytes(b"not a Parquet file")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        table.ledger()


def test_rows_without_a_time_are_spread_over_tasks(spark, tmp_path):
    dated = F.when(F.col("id") % 10 == 0, F.expr("timestamp_ntz'2011-03-05 10:00:00'"))
    rows = spark.range(20_000).withColumn("InvoiceDate", dated)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        back = save_by_month(rows, str(tmp_path / "saved"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert back.dtypes == rows.dtypes and back.exceptAll(rows).isEmpty() and back.count() == 20_000
    stored = read_by_month(spark, str(tmp_path / "saved"))
    assert stored.where("year IS NULL").select(F.input_file_name()).distinct().count() > 3
    march = stored.where("year = 2011 AND month = 3")
    assert march.count() == 2_000 and march.where("id % 10 <> 0").isEmpty()
