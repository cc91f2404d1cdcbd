import datetime as dt
from decimal import Decimal

from tillroll.operators import customers as U
from tillroll.operators import sales as S
from tests.test_cleaning import LINE_SCHEMA, line


def test_cancellation_rate_mixes_lines_and_invoices(spark):
    rows = [line(inv="C1")] * 3 + [line(inv="c2"), line(inv="3")]
    df = spark.createDataFrame(rows, LINE_SCHEMA)
    r = S.cancellation_rate(df).collect()[0]
    assert (r.Total_cancellation, r.Cancellation_percentage) == (4, 133.3333)
    r = S.cancellation_rate(df, basis="invoices").collect()[0]
    assert (r.Total_cancellation, r.Cancellation_percentage) == (2, 66.6667)


def test_cancellation_rate_without_invoices_is_null(spark):
    df = spark.createDataFrame([line(inv=None)], LINE_SCHEMA)
    r = S.cancellation_rate(df).collect()[0]
    assert r.Total_cancellation == 0 and r.Cancellation_percentage is None


def test_weekday_and_month_names_pool_years_in_calendar_order(spark):
    rows = [line(ts=dt.datetime(2011, 1, 3, 9)), line(ts=dt.datetime(2012, 1, 2, 9)), line(ts=None),
            line(ts=dt.datetime(2011, 12, 6, 9))]
    df = spark.createDataFrame(rows, LINE_SCHEMA)
    days = [(r.DayOfWeek, str(r.TotalSales)) for r in S.sales_by_weekday(df).collect()]
    assert days == [(None, "1.00"), ("Monday", "2.00"), ("Tuesday", "1.00")]
    months = [r.month for r in S.sales_by_month(df).collect()]
    assert months == [None, "January", "December"]


def test_labels_that_count_lines(spark):
    # One customer, one invoice, lines worth 10 and 20.
    rows = [line(qty=10, price="1.00"), line(qty=20, price="1.00")]
    df = spark.createDataFrame(rows, LINE_SCHEMA)
    assert U.lines_by_country(df).collect()[0].Num_Customers == 2
    prof = U.country_profile(df).collect()[0]
    assert prof.AvgOrderValue == Decimal("15.000000") and prof.TotalOrders == 1 and prof.TotalCustomers == 1


def test_revenue_is_exact_and_null_safe(spark):
    rows = [line(qty=3, price="0.10"), line(qty=None), line(price=None), line(qty=-2, price="1.25")]
    df = spark.createDataFrame(rows, LINE_SCHEMA)
    got = sorted(str(r.revenue) for r in S.with_revenue(df).collect())
    assert got == ["-2.50", "0.30", "None", "None"]
    assert S.with_revenue(df).schema["revenue"].dataType.simpleString() == "decimal(19,2)"
    total = S.sales_by_country(df).collect()[0].TotalSales
    assert total == Decimal("-2.20")


def test_top_customer_ties_go_to_lower_id_and_minimum_is_strict(spark):
    rows = [line(cust="200", qty=1500), line(cust="100", qty=1500), line(cust="300", country="FR", qty=1000)]
    df = spark.createDataFrame(rows, LINE_SCHEMA)
    got = [(r.Country, r.CustomerID, str(r.TotalSpending)) for r in U.top_customer_by_country(df).collect()]
    assert got == [("UK", "100", "1500.00")]


def test_segment_boundaries(spark):
    rows = []
    # Spend 1000.00 spread over n invoices for customers c2..c11; c0 spends 1000.01 on one invoice.
    for n in (2, 3, 5, 6, 10, 11):
        for i in range(n):
            price = "1000.00" if i == 0 else "0.00"
            rows.append(line(inv=f"{n}-{i}", cust=f"c{n}", price=price))
    rows.append(line(inv="x", cust="c0", price="1000.01"))
    rows.append(line(inv=None, cust="cnull"))
    df = spark.createDataFrame(rows, LINE_SCHEMA)
    got = {r.CustomerID: r.segment for r in U.segment_customers(df).collect()}
    assert got == {
        "c2": "Occasional Buyers", "c3": "Regular Buyers", "c5": "Regular Buyers", "c6": "Loyal Buyers",
        "c10": "Loyal Buyers", "c11": "Frequent Shoppers", "c0": "High Spenders", "cnull": "Other",
    }
    summary = {r.segment: r.customers for r in U.segment_summary(U.segment_customers(df)).collect()}
    assert sum(summary.values()) == 8


def test_top_products_rank_and_ties(spark):
    rows = [line(code="A", qty=5), line(code="B", qty=5), line(code="C", qty=9), line(code=None, qty=5)]
    df = spark.createDataFrame(rows, LINE_SCHEMA)
    got = [(r.rank, r.StockCode) for r in S.top_products(df, 3).collect()]
    assert got == [(1, "C"), (2, "A"), (3, "B")]


def test_top_products_plan_is_a_bounded_top_n(spark):
    df = spark.createDataFrame([line(code=str(i)) for i in range(50)], LINE_SCHEMA)
    plan = S.top_products(df, 10)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_customer_recency_counts_days_to_the_last_invoice_in_the_data(spark):
    last = dt.datetime(2011, 6, 30, 23, 59)
    rows = [
        line(cust="1", ts=dt.datetime(2011, 6, 1, 8)),
        line(cust="1", ts=dt.datetime(2011, 6, 28, 0, 1)),
        line(cust="2", ts=last),
        line(cust=None, ts=dt.datetime(2011, 6, 29, 12)),
        line(cust="3", ts=None),  # no time: outside any period
        line(cust="4", ts=dt.datetime(2012, 1, 1)),  # after the period
    ]
    df = spark.createDataFrame(rows, LINE_SCHEMA)
    got = {r.CustomerID: (r.last_invoice_at, r.recency_days) for r in U.customer_recency(df).collect()}
    assert got == {
        "1": (dt.datetime(2011, 6, 28, 0, 1), 2),
        "2": (last, 0),
        None: (dt.datetime(2011, 6, 29, 12), 1),
    }
