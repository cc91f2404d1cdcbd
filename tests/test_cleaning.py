import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tillroll.functions.ids import reads_as_zero
from tillroll.operators import cleaning as C
from tillroll.operators import profiling as P

LINE_SCHEMA = (
    "InvoiceNo string, StockCode string, Description string, Quantity int, InvoiceDate timestamp_ntz, "
    "UnitPrice decimal(8,2), CustomerID string, Country string, received_at timestamp_ntz"
)
T0 = dt.datetime(2011, 1, 3, 10, 0)


def line(inv="1", code="A", desc="X", qty=1, ts=T0, price="1.00", cust="17850", country="UK", recv=T0):
    return (inv, code, desc, qty, ts, None if price is None else Decimal(price), cust, country, recv)


def test_reads_as_zero_follows_numeric_prefix(spark):
    ids = ["", "0", "0.0", "abc", "12abc", "17850.0", None, " 13456", "  0", "-0", "0e5", ".0", "1e-3", "1e-400", "7", "9x"]
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    got = dict(df.select("id", reads_as_zero("id").alias("z")).collect())
    assert got == {
        "": True, "0": True, "0.0": True, "abc": True, "12abc": False, "17850.0": False, None: False,
        " 13456": False, "  0": True, "-0": True, "0e5": True, ".0": True, "1e-3": False,
        "1e-400": True, "7": False, "9x": False,
    }


def test_drop_unidentified_keeps_null_ids(spark):
    rows = [line(cust=c) for c in ["", "0", "0.0", "abc", "12abc", "17850.0", None]]
    df = spark.createDataFrame(rows, LINE_SCHEMA)
    kept = sorted((r.CustomerID or "<null>") for r in C.drop_unidentified(df).collect())
    assert kept == ["12abc", "17850.0", "<null>"]


def test_purge_removes_every_copy_but_keeps_null_keys(spark):
    rows = [
        line(inv="a", qty=1), line(inv="a", qty=5),          # key a twice, quantities differ
        line(inv="b"),                                        # key b once
        line(inv="c", desc=None), line(inv="c", desc=None),   # key c twice with a NULL part
    ]
    df = spark.createDataFrame(rows, LINE_SCHEMA)
    assert P.duplicate_key_count(df).collect()[0][0] == 2
    left = sorted(r.InvoiceNo for r in C.purge_duplicates(df).collect())
    assert left == ["b", "c", "c"]
    assert C.purge_duplicates(df).columns == df.columns


def test_keep_first_keeps_one_row_per_key(spark):
    rows = [line(inv="a", qty=5), line(inv="a", qty=1), line(inv="b")]
    df = spark.createDataFrame(rows, LINE_SCHEMA)
    out = {(r.InvoiceNo, r.Quantity) for r in C.purge_duplicates(df, keep="first").collect()}
    assert out == {("a", 1), ("b", 1)}


def test_number_duplicates_orders_by_quantity_then_price(spark):
    rows = [line(qty=3), line(qty=None), line(qty=1, price="2.00"), line(qty=1, price="1.00")]
    df = spark.createDataFrame(rows, LINE_SCHEMA)
    got = sorted((r.rn, r.Quantity, str(r.UnitPrice)) for r in C.number_duplicates(df).collect())
    assert got == [(1, None, "1.00"), (2, 1, "1.00"), (3, 1, "2.00"), (4, 3, "1.00")]


def test_number_duplicates_splits_a_hot_key_and_matches_brute_force(spark):
    # One key holds most rows (with NULL key parts and NULL order values); the
    # rest are small groups.  Compare with numbering the sorted rows in Python.
    rows = []
    for i in range(400):
        qty = None if i % 37 == 0 else (i * 7) % 23
        rows.append(line(inv="hot", cust=None, desc=None, qty=qty, price=f"{i % 5}.00", recv=T0 + dt.timedelta(seconds=i)))
    for i in range(60):
        rows.append(line(inv=f"small{i % 20}", qty=i % 3, recv=T0 + dt.timedelta(seconds=i)))
    rows += [line(inv="hot", cust=None, desc=None, qty=1, price="1.00")] * 3
    df = spark.createDataFrame(rows, LINE_SCHEMA).repartition(5)
    got = C.number_duplicates(df).collect()
    assert len(got) == len(rows)

    def sort_key(r):
        nf = lambda v: (v is not None, v)  # NULLs first
        return (nf(r.Quantity), nf(r.UnitPrice), nf(r.received_at))

    groups = {}
    for r in got:
        groups.setdefault(tuple(r[k] for k in C.DUPLICATE_KEY), []).append(r)
    assert len(groups) == 21
    for members in groups.values():
        ranked = sorted(members, key=lambda r: r.rn)
        assert [r.rn for r in ranked] == list(range(1, len(members) + 1))
        assert [sort_key(r) for r in ranked] == sorted(sort_key(r) for r in members)


def test_duplicate_rows_groups_nulls_together(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), (None,), (None,)], "name string")
    got = sorted(((r.name or "-"), r.copies) for r in C.duplicate_rows(df, ("name",)).collect())
    assert got == [("-", 2), ("-", 2), ("a", 3), ("a", 3), ("a", 3)]
    assert P.surplus_rows(df, ("name",)).collect()[0][0] == 3


def test_outliers_use_population_sd(spark):
    # Nine 0s, one 2, one 10: z(10) = 3.099 with the population sd (2.955 with the sample sd).
    df = spark.createDataFrame([(0,)] * 9 + [(2,), (10,)], "Quantity int")
    out = C.find_outliers(df, "Quantity").collect()
    assert [r.Quantity for r in out] == [10]
    assert abs(out[0].z_score - 3.0988) < 1e-3
    assert sorted(r.Quantity for r in C.remove_outliers(df, "Quantity").collect()) == [0] * 9 + [2]


def test_exactly_three_sd_constant_and_null_are_kept(spark):
    df = spark.createDataFrame([(0,)] * 9 + [(10,)] + [(None,)], "Quantity int")
    assert C.remove_outliers(df, "Quantity").count() == 11
    const = spark.createDataFrame([(5,)] * 4, "Quantity int")
    assert C.remove_outliers(const, "Quantity").count() == 4
    assert C.with_zscore(const, "Quantity").where(F.col("z_score").isNotNull()).count() == 0


def test_filter_period_end_is_midnight(spark):
    rows = [line(ts=dt.datetime(2011, 12, 9, 0, 0)), line(ts=dt.datetime(2011, 12, 9, 8, 0)), line(ts=None),
            line(ts=dt.datetime(2010, 12, 1, 0, 0)), line(ts=dt.datetime(2010, 11, 30, 23, 59))]
    df = spark.createDataFrame(rows, LINE_SCHEMA)
    got = sorted(r.InvoiceDate for r in C.filter_period(df).collect())
    assert got == [dt.datetime(2010, 12, 1, 0, 0), dt.datetime(2011, 12, 9, 0, 0)]


def test_cleaning_plan_has_no_unpartitioned_window(spark):
    df = spark.createDataFrame([line(qty=q) for q in range(20)], LINE_SCHEMA)
    from tillroll.plans.cleaning import price_checked_lines, quantity_checked_lines

    plan = price_checked_lines(quantity_checked_lines(C.purge_duplicates(C.drop_unidentified(df))))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in text
    # the column statistics arrive as a scalar subquery, not a join or a window
    assert "Subquery" in text
    assert "NestedLoopJoin" not in text


def test_name_variants_within_a_product_code(spark):
    rows = [line(code="A", desc="Red Mug"), line(code="A", desc=" red mug "), line(code="A", desc="red mug"),
            line(code="B", desc="RED MUG"), line(code=None, desc="Red mug"), line(code="A", desc=None),
            line(code="B", desc="Blue Mug")]
    df = spark.createDataFrame(rows, LINE_SCHEMA)
    got = sorted(tuple(r) for r in P.name_variants(df, "Description", by=("StockCode",)).collect())
    assert got == [("A", " red mug ", "red mug", 3, 1), ("A", "Red Mug", "red mug", 3, 1), ("A", "red mug", "red mug", 3, 1)]


def test_late_arrivals_per_arrival_day(spark):
    day = dt.datetime(2011, 3, 1)
    rows = [
        line(ts=day, recv=day + dt.timedelta(hours=24)),  # exactly the allowance: on time
        line(ts=day, recv=day + dt.timedelta(hours=24, microseconds=1)),
        line(ts=day - dt.timedelta(days=3), recv=day + dt.timedelta(hours=23)),
        line(ts=None, recv=day + dt.timedelta(hours=1)),
        line(ts=day, recv=None),
    ]
    df = spark.createDataFrame(rows, LINE_SCHEMA)
    got = {r.arrival_day: (r.lines, r.late_lines, r.max_delay_hours) for r in P.late_arrivals(df).collect()}
    assert got[dt.date(2011, 3, 1)] == (2, 1, 95.0)
    assert got[dt.date(2011, 3, 2)] == (2, 1, 24 + 1 / 3_600_000_000)
    assert got[None] == (1, 0, None)


def test_number_duplicates_spreads_one_key_over_tasks(spark):
    df = spark.createDataFrame([line(qty=q) for q in range(20)], LINE_SCHEMA)
    numbered = C.number_duplicates(df)
    # each task that held rows of the only key has written a file of its own
    assert len(numbered.inputFiles()) > 1
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    # no window hands a whole duplicate key to one task
    assert "row_number()" not in plan


def test_purge_moves_rows_once_and_sorts_none(spark):
    df = spark.createDataFrame([line(inv=str(i // 2 if i < 6 else i)) for i in range(10)], LINE_SCHEMA)
    purged = C.purge_duplicates(df)
    assert sorted(r.InvoiceNo for r in purged.collect()) == ["6", "7", "8", "9"]
    plan = purged._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
    # keys are counted by hash, not by their texts
    assert "HashAggregate(keys=[_key1" in plan and "HashAggregate(keys=[InvoiceNo" not in plan


def test_cleaning_tables_are_stored_compactly(spark, tmp_path):
    from tillroll.plans.cleaning import run_cleaning

    done = run_cleaning(spark.createDataFrame([line(inv=str(i)) for i in range(9)], LINE_SCHEMA), str(tmp_path / "out"))
    files = done.deduplicated.inputFiles() + done.clean.inputFiles()
    assert done.clean.count() == 9 and all(f.endswith(".zstd.parquet") for f in files)
