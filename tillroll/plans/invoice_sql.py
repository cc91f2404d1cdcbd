"""Reference SQL (DuckDB dialect) stating what the invoice jobs return.

Each constant is a complete query over the stored tables, registered as
views under their table names.  Tests run them in DuckDB and compare with
the Spark jobs.  Rounding that Spark does on exact decimals is written with
integer arithmetic here so that halves round the same way.
"""

from __future__ import annotations

# The numeric prefix an id is read by (after leading white space).
_PREFIX = r"regexp_extract(CustomerID, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1)"

READS_AS_ZERO = f"coalesce({_PREFIX} = '' OR TRY_CAST({_PREFIX} AS DOUBLE) = 0, false)"

_KEY = "InvoiceNo, CustomerID, Country, StockCode, Description, InvoiceDate"

CLEANING_STAGES_SQL = f"""
WITH identified AS (
  SELECT * FROM invoice_lines WHERE NOT {READS_AS_ZERO}
),
repeated AS (
  SELECT {_KEY} FROM identified
  WHERE InvoiceNo IS NOT NULL AND CustomerID IS NOT NULL AND Country IS NOT NULL
    AND StockCode IS NOT NULL AND Description IS NOT NULL AND InvoiceDate IS NOT NULL
  GROUP BY ALL HAVING count(*) > 1
),
deduplicated AS (
  SELECT i.* FROM identified i ANTI JOIN repeated r USING ({_KEY})
),
qstats AS (SELECT avg(CAST(Quantity AS DOUBLE)) AS m, stddev_pop(CAST(Quantity AS DOUBLE)) AS s FROM deduplicated),
quantity_checked AS (
  SELECT d.* FROM deduplicated d, qstats
  WHERE coalesce(abs((CAST(d.Quantity AS DOUBLE) - m) / nullif(s, 0)) <= 3, true)
),
pstats AS (SELECT avg(CAST(UnitPrice AS DOUBLE)) AS m, stddev_pop(CAST(UnitPrice AS DOUBLE)) AS s FROM quantity_checked),
clean AS (
  SELECT q.* FROM quantity_checked q, pstats
  WHERE coalesce(abs((CAST(q.UnitPrice AS DOUBLE) - m) / nullif(s, 0)) <= 3, true)
),
period AS (
  SELECT * FROM clean
  WHERE InvoiceDate BETWEEN TIMESTAMP '2010-12-01 00:00:00' AND TIMESTAMP '2011-12-09 00:00:00'
),
period_totals AS (
  SELECT CustomerID, count(DISTINCT InvoiceNo) AS total_purchases, sum(Quantity * UnitPrice) AS total_spent
  FROM period GROUP BY CustomerID
),
segments AS (
  SELECT CustomerID,
    CASE WHEN total_spent > 1000 THEN 'High Spenders'
         WHEN total_purchases > 10 THEN 'Frequent Shoppers'
         WHEN total_purchases BETWEEN 1 AND 2 THEN 'Occasional Buyers'
         WHEN total_purchases BETWEEN 3 AND 5 THEN 'Regular Buyers'
         WHEN total_purchases BETWEEN 6 AND 10 THEN 'Loyal Buyers'
         ELSE 'Other' END AS segment
  FROM period_totals
)
"""

_LINE_COLS = "InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country, received_at"


def _avg6(total_cents: str, count: str) -> str:
    """Mean rounded half away from zero to 6 places, from integer cents."""
    x = f"(CAST({total_cents} AS HUGEINT) * 10000)"
    c = f"CAST({count} AS HUGEINT)"
    return (
        f"CASE WHEN {count} = 0 THEN NULL ELSE CAST(CAST(sign({x}) * ((abs({x}) * 2 + {c}) // (2 * {c})) AS DECIMAL(38,0)) "
        f"/ 1000000 AS DECIMAL(23,6)) END"
    )


def _cents(expr: str = "Quantity * UnitPrice") -> str:
    return f"sum(CAST(({expr}) * 100 AS HUGEINT))"


def _pct4(cancelled: str, invoices: str) -> str:
    """cancelled x 100 / invoices, rounded half up to 4 places, as double."""
    x = f"(CAST({cancelled} AS HUGEINT) * 1000000)"
    c = f"CAST({invoices} AS HUGEINT)"
    return f"CASE WHEN {invoices} = 0 THEN NULL ELSE CAST((({x}) * 2 + {c}) // (2 * {c}) AS DOUBLE) / 10000 END"


INVOICE_ROW_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS row_count FROM invoice_lines"

INVOICE_MISSING_COUNTS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS Total_value,
  CAST(count_if(InvoiceNo IS NULL) AS BIGINT) AS InvoiceNo_missing,
  CAST(count_if(StockCode IS NULL OR StockCode = '') AS BIGINT) AS StockCode_missing,
  CAST(count_if(Description IS NULL OR Description = '') AS BIGINT) AS Description_missing,
  CAST(count_if(Quantity IS NULL) AS BIGINT) AS Quantity_missing,
  CAST(count_if(InvoiceDate IS NULL) AS BIGINT) AS InvoiceDate_missing,
  CAST(count_if(UnitPrice IS NULL) AS BIGINT) AS UnitPrice_missing,
  CAST(count_if({READS_AS_ZERO}) AS BIGINT) AS CustomerID_missing,
  CAST(count_if(Country IS NULL OR Country = '') AS BIGINT) AS Country_missing
FROM invoice_lines
"""

DROP_UNIDENTIFIED_LINES_SQL = CLEANING_STAGES_SQL + f"SELECT {_LINE_COLS} FROM identified"

DUPLICATE_KEY_COUNT_SQL = CLEANING_STAGES_SQL + f"""
SELECT CAST(count(*) AS BIGINT) AS Total_duplicates FROM (
  SELECT {_KEY} FROM identified GROUP BY ALL HAVING count(*) > 1)
"""

NUMBER_DUPLICATE_LINES_SQL = CLEANING_STAGES_SQL + f"""
SELECT {_LINE_COLS}, CAST(row_number() OVER (PARTITION BY {_KEY}
  ORDER BY Quantity ASC NULLS FIRST, UnitPrice ASC NULLS FIRST, received_at ASC NULLS FIRST) AS INTEGER) AS rn
FROM identified
"""

DUPLICATE_INVOICE_LINES_SQL = CLEANING_STAGES_SQL + f"""
SELECT {_LINE_COLS}, CAST(copies AS BIGINT) AS copies FROM (
  SELECT *, count(*) OVER (PARTITION BY {_KEY}) AS copies FROM identified) WHERE copies > 1
"""

PURGE_DUPLICATE_LINES_SQL = CLEANING_STAGES_SQL + f"SELECT {_LINE_COLS} FROM deduplicated"

QUANTITY_ZSCORES_SQL = CLEANING_STAGES_SQL + f"""
SELECT {_LINE_COLS}, CASE WHEN s > 0 THEN (CAST(Quantity AS DOUBLE) - m) / s END AS z_score
FROM deduplicated, (SELECT avg(CAST(Quantity AS DOUBLE)) AS m, stddev_pop(CAST(Quantity AS DOUBLE)) AS s FROM deduplicated)
"""

QUANTITY_OUTLIERS_SQL = f"SELECT * FROM ({QUANTITY_ZSCORES_SQL}) WHERE abs(z_score) > 3"

PRICE_OUTLIERS_SQL = CLEANING_STAGES_SQL + f"""
SELECT * FROM (
  SELECT {_LINE_COLS}, CASE WHEN s > 0 THEN (CAST(UnitPrice AS DOUBLE) - m) / s END AS z_score
  FROM deduplicated, (SELECT avg(CAST(UnitPrice AS DOUBLE)) AS m, stddev_pop(CAST(UnitPrice AS DOUBLE)) AS s FROM deduplicated)
) WHERE abs(z_score) > 3
"""

OUTLIER_LINES_REPORT_SQL = CLEANING_STAGES_SQL + f"""
SELECT * FROM (
  SELECT {_LINE_COLS},
    CASE WHEN sq > 0 THEN (CAST(Quantity AS DOUBLE) - mq) / sq END AS z_quantity,
    CASE WHEN sp > 0 THEN (CAST(UnitPrice AS DOUBLE) - mp) / sp END AS z_price
  FROM deduplicated, (SELECT avg(CAST(Quantity AS DOUBLE)) AS mq, stddev_pop(CAST(Quantity AS DOUBLE)) AS sq,
                             avg(CAST(UnitPrice AS DOUBLE)) AS mp, stddev_pop(CAST(UnitPrice AS DOUBLE)) AS sp FROM deduplicated)
) WHERE abs(z_quantity) > 3 OR abs(z_price) > 3
"""

REMOVE_QUANTITY_OUTLIERS_SQL = CLEANING_STAGES_SQL + f"SELECT {_LINE_COLS} FROM quantity_checked"

CLEAN_INVOICES_SQL = CLEANING_STAGES_SQL + f"SELECT {_LINE_COLS} FROM clean"

CLEAN_STAGE_COUNTS_SQL = CLEANING_STAGES_SQL + """
SELECT 'loaded' AS stage, CAST(count(*) AS BIGINT) AS rows FROM invoice_lines
UNION ALL SELECT 'identified', CAST(count(*) AS BIGINT) FROM identified
UNION ALL SELECT 'deduplicated', CAST(count(*) AS BIGINT) FROM deduplicated
UNION ALL SELECT 'quantity_checked', CAST(count(*) AS BIGINT) FROM quantity_checked
UNION ALL SELECT 'price_checked', CAST(count(*) AS BIGINT) FROM clean
"""

DISTINCT_COUNTRIES_SQL = CLEANING_STAGES_SQL + "SELECT DISTINCT Country FROM clean"

WITH_LINE_REVENUE_SQL = f"""
SELECT {_LINE_COLS}, CAST(Quantity * UnitPrice AS DECIMAL(19,2)) AS revenue FROM invoice_lines
"""

FILTER_PERIOD_SQL = f"""
SELECT {_LINE_COLS} FROM invoice_lines
WHERE InvoiceDate BETWEEN TIMESTAMP '2010-12-01 00:00:00' AND TIMESTAMP '2011-12-09 00:00:00'
"""

CUSTOMER_COUNT_SQL = CLEANING_STAGES_SQL + "SELECT CAST(count(DISTINCT CustomerID) AS BIGINT) AS NumCustomers FROM clean"

INVOICE_COUNT_SQL = CLEANING_STAGES_SQL + "SELECT CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS NumTransactions FROM clean"

ITEMS_SOLD_SQL = CLEANING_STAGES_SQL + "SELECT CAST(sum(Quantity) AS BIGINT) AS NumItemsSold FROM clean"

SALES_BY_COUNTRY_SQL = CLEANING_STAGES_SQL + """
SELECT Country, CAST(sum(Quantity * UnitPrice) AS DECIMAL(29,2)) AS TotalSales FROM clean GROUP BY Country
"""

SALES_BY_HOUR_SQL = CLEANING_STAGES_SQL + """
SELECT CAST(hour(InvoiceDate) AS INTEGER) AS HourOfDay, CAST(sum(Quantity * UnitPrice) AS DECIMAL(29,2)) AS TotalSales
FROM clean GROUP BY 1
"""

SALES_BY_WEEKDAY_SQL = CLEANING_STAGES_SQL + """
SELECT dayname(InvoiceDate) AS DayOfWeek, CAST(sum(Quantity * UnitPrice) AS DECIMAL(29,2)) AS TotalSales
FROM clean GROUP BY 1
"""

SALES_BY_MONTH_SQL = CLEANING_STAGES_SQL + """
SELECT monthname(InvoiceDate) AS month, CAST(sum(Quantity * UnitPrice) AS DECIMAL(29,2)) AS TotalSales
FROM clean GROUP BY 1
"""

WEEKDAY_HOUR_SALES_SQL = CLEANING_STAGES_SQL + """
SELECT dayname(InvoiceDate) AS DayOfWeek, CAST(hour(InvoiceDate) AS INTEGER) AS HourOfDay,
  CAST(sum(Quantity * UnitPrice) AS DECIMAL(29,2)) AS TotalSales
FROM clean GROUP BY 1, 2
"""

COUNTRY_MONTHLY_SALES_SQL = CLEANING_STAGES_SQL + """
SELECT Country, CAST(year(InvoiceDate) AS INTEGER) AS year, CAST(month(InvoiceDate) AS INTEGER) AS month,
  CAST(sum(Quantity * UnitPrice) AS DECIMAL(29,2)) AS TotalSales, CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS invoices
FROM clean GROUP BY 1, 2, 3
"""

CANCELLATION_RATE_SQL = CLEANING_STAGES_SQL + f"""
SELECT CAST(c AS BIGINT) AS Total_cancellation, {_pct4('c', 'i')} AS Cancellation_percentage
FROM (SELECT count_if(InvoiceNo ILIKE 'C%') AS c, count(DISTINCT InvoiceNo) AS i FROM clean)
"""

COUNTRY_CANCELLATION_RATES_SQL = CLEANING_STAGES_SQL + f"""
SELECT Country, CAST(lines AS BIGINT) AS lines, CAST(c AS BIGINT) AS cancelled_lines, CAST(i AS BIGINT) AS invoices,
  CAST(ci AS BIGINT) AS cancelled_invoices, {_pct4('c', 'i')} AS Cancellation_percentage
FROM (SELECT Country, count(*) AS lines, count_if(InvoiceNo ILIKE 'C%') AS c, count(DISTINCT InvoiceNo) AS i,
        count(DISTINCT CASE WHEN InvoiceNo ILIKE 'C%' THEN InvoiceNo END) AS ci
      FROM clean GROUP BY Country)
"""

_PRODUCT_TOTALS = """
SELECT StockCode, Description, CAST(sum(Quantity) AS BIGINT) AS Total_Quantity,
  CAST(round(sum(Quantity * UnitPrice), 2) AS DECIMAL(29,2)) AS Total_Sales
FROM clean GROUP BY StockCode, Description
"""

_PRODUCT_ORDER = (
    "Total_Quantity DESC NULLS LAST, Total_Sales DESC NULLS LAST, StockCode ASC NULLS LAST, Description ASC NULLS LAST"
)

TOP_PRODUCTS_SQL = CLEANING_STAGES_SQL + f"""
SELECT CAST(row_number() OVER (ORDER BY {_PRODUCT_ORDER}) AS INTEGER) AS rank, *
FROM ({_PRODUCT_TOTALS}) ORDER BY {_PRODUCT_ORDER} LIMIT 10
"""

TOP_PRODUCTS_BY_COUNTRY_SQL = CLEANING_STAGES_SQL + f"""
SELECT Country, rank, StockCode, Description, Total_Quantity, Total_Sales FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY Country ORDER BY {_PRODUCT_ORDER}) AS INTEGER) AS rank
  FROM (SELECT Country, StockCode, Description, CAST(sum(Quantity) AS BIGINT) AS Total_Quantity,
          CAST(round(sum(Quantity * UnitPrice), 2) AS DECIMAL(29,2)) AS Total_Sales
        FROM clean GROUP BY Country, StockCode, Description)
) WHERE rank <= 3
"""

LINES_BY_COUNTRY_SQL = CLEANING_STAGES_SQL + "SELECT Country, CAST(count(*) AS BIGINT) AS Num_Customers FROM clean GROUP BY Country"

SPEND_BY_COUNTRY_SQL = CLEANING_STAGES_SQL + """
SELECT Country, CAST(round(sum(Quantity * UnitPrice), 2) AS DECIMAL(29,2)) AS TotalSpending FROM clean GROUP BY Country
"""

COUNTRY_PROFILE_SQL = CLEANING_STAGES_SQL + f"""
SELECT Country, CAST(count(DISTINCT CustomerID) AS BIGINT) AS TotalCustomers,
  CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS TotalOrders,
  {_avg6(_cents(), 'count(Quantity * UnitPrice)')} AS AvgOrderValue,
  CAST(sum(Quantity * UnitPrice) AS DECIMAL(29,2)) AS TotalSpending
FROM clean GROUP BY Country
"""

CUSTOMER_LINES_SQL = CLEANING_STAGES_SQL + "SELECT CustomerID, CAST(count(*) AS BIGINT) AS total_purchases FROM clean GROUP BY CustomerID"

CUSTOMER_SPEND_SQL = CLEANING_STAGES_SQL + """
SELECT CustomerID, CAST(sum(Quantity * UnitPrice) AS DECIMAL(29,2)) AS total_spent FROM clean GROUP BY CustomerID
"""

CUSTOMER_AVG_PURCHASE_SQL = CLEANING_STAGES_SQL + f"""
SELECT CustomerID, {_avg6(_cents(), 'count(Quantity * UnitPrice)')} AS avg_purchase_value FROM clean GROUP BY CustomerID
"""

CUSTOMER_FREQUENCY_SQL = CLEANING_STAGES_SQL + """
SELECT CustomerID, CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS num_purchases FROM period GROUP BY CustomerID
"""

TOP_CUSTOMER_BY_COUNTRY_SQL = CLEANING_STAGES_SQL + """
SELECT Country, CustomerID, TotalSpending FROM (
  SELECT Country, CustomerID, TotalSpending,
    row_number() OVER (PARTITION BY Country ORDER BY TotalSpending DESC, CustomerID ASC NULLS LAST) AS rn
  FROM (SELECT Country, CustomerID, CAST(round(sum(Quantity * UnitPrice), 2) AS DECIMAL(29,2)) AS TotalSpending
        FROM clean GROUP BY Country, CustomerID)
  WHERE TotalSpending > 1000
) WHERE rn = 1
"""

CUSTOMER_SEGMENTS_SQL = CLEANING_STAGES_SQL + "SELECT CustomerID, segment FROM segments"

CUSTOMER_SEGMENT_SUMMARY_SQL = CLEANING_STAGES_SQL + """
SELECT segment, CAST(count(*) AS BIGINT) AS customers FROM segments GROUP BY segment
"""

CUSTOMER_BEHAVIOUR_PROFILE_SQL = CLEANING_STAGES_SQL + f"""
SELECT a.CustomerID, a.lines, a.total_spent, a.avg_purchase_value,
  CAST(coalesce(p.total_purchases, 0) AS BIGINT) AS num_purchases, s.segment
FROM (SELECT CustomerID, CAST(count(*) AS BIGINT) AS lines,
        CAST(sum(Quantity * UnitPrice) AS DECIMAL(29,2)) AS total_spent,
        {_avg6(_cents(), 'count(Quantity * UnitPrice)')} AS avg_purchase_value
      FROM clean GROUP BY CustomerID) a
LEFT JOIN period_totals p ON a.CustomerID IS NOT DISTINCT FROM p.CustomerID
LEFT JOIN segments s ON a.CustomerID IS NOT DISTINCT FROM s.CustomerID
"""

SEGMENT_MIX_BY_COUNTRY_SQL = CLEANING_STAGES_SQL + """
SELECT pc.Country, s.segment, CAST(count(*) AS BIGINT) AS customers
FROM (SELECT DISTINCT Country, CustomerID FROM period) pc
JOIN segments s ON pc.CustomerID IS NOT DISTINCT FROM s.CustomerID
GROUP BY pc.Country, s.segment
"""

COUNTRY_NAME_VARIANTS_SQL = CLEANING_STAGES_SQL + r"""
SELECT v.Country, v.form, CAST(f.variants AS BIGINT) AS variants, CAST(v.lines AS BIGINT) AS lines
FROM (SELECT Country, lower(regexp_replace(Country, '^\s+|\s+$', '', 'g')) AS form, count(*) AS lines
      FROM clean WHERE Country IS NOT NULL GROUP BY Country) v
JOIN (SELECT form, count(*) AS variants FROM (
        SELECT DISTINCT Country, lower(regexp_replace(Country, '^\s+|\s+$', '', 'g')) AS form
        FROM clean WHERE Country IS NOT NULL) GROUP BY form HAVING count(*) >= 2) f USING (form)
"""

PRODUCT_NAME_VARIANTS_SQL = CLEANING_STAGES_SQL + r"""
SELECT v.StockCode, v.Description, v.form, CAST(f.variants AS BIGINT) AS variants, CAST(v.lines AS BIGINT) AS lines
FROM (SELECT StockCode, Description, lower(regexp_replace(Description, '^\s+|\s+$', '', 'g')) AS form, count(*) AS lines
      FROM clean WHERE StockCode IS NOT NULL AND Description IS NOT NULL GROUP BY StockCode, Description) v
JOIN (SELECT StockCode, form, count(*) AS variants FROM (
        SELECT DISTINCT StockCode, Description, lower(regexp_replace(Description, '^\s+|\s+$', '', 'g')) AS form
        FROM clean WHERE StockCode IS NOT NULL AND Description IS NOT NULL)
      GROUP BY StockCode, form HAVING count(*) >= 2) f USING (StockCode, form)
"""

LATE_LINE_REPORT_SQL = """
SELECT CAST(received_at AS DATE) AS arrival_day,
  CAST(count(*) AS BIGINT) AS lines,
  CAST(count(*) FILTER (WHERE date_diff('microsecond', InvoiceDate, received_at) > 86400000000) AS BIGINT) AS late_lines,
  CAST(max(date_diff('microsecond', InvoiceDate, received_at)) AS DOUBLE) / 3600000000.0 AS max_delay_hours
FROM invoice_lines GROUP BY 1
"""

CUSTOMER_RECENCY_SQL = CLEANING_STAGES_SQL + """
SELECT CustomerID, max(InvoiceDate) AS last_invoice_at,
  CAST(date_diff('day', CAST(max(InvoiceDate) AS DATE), (SELECT CAST(max(InvoiceDate) AS DATE) FROM period)) AS INTEGER) AS recency_days
FROM period GROUP BY CustomerID
"""

CUSTOMER_RETENTION_SQL = CLEANING_STAGES_SQL + """
, cohorts AS (
  SELECT CustomerID, InvoiceDate, min(InvoiceDate) OVER (PARTITION BY CustomerID) AS first_at
  FROM clean WHERE CustomerID IS NOT NULL AND InvoiceDate IS NOT NULL
), sizes AS (
  SELECT date_trunc('month', first_at) AS cohort, count(DISTINCT CustomerID) AS n FROM cohorts GROUP BY 1
)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(date_diff('month', cohort, InvoiceDate) AS INTEGER) AS months_later,
  n AS cohort_size, count(DISTINCT CustomerID) AS active_customers, count(DISTINCT CustomerID) / n AS retention
FROM cohorts JOIN sizes ON date_trunc('month', first_at) = cohort GROUP BY 1, 2, 3
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""{CLEANING_STAGES_SQL}
, items AS (
  SELECT DISTINCT InvoiceNo, StockCode FROM clean WHERE InvoiceNo NOT ILIKE 'C%' AND StockCode <> ''
), alone AS (SELECT StockCode, count(*) AS n FROM items GROUP BY 1
), baskets AS (SELECT count(DISTINCT InvoiceNo) AS n FROM items
), pairs AS (
  SELECT a.StockCode AS product_a, b.StockCode AS product_b, count(*) AS invoices
  FROM items a JOIN items b ON a.InvoiceNo = b.InvoiceNo AND a.StockCode < b.StockCode GROUP BY 1, 2
)
SELECT product_a, product_b, invoices, invoices / a.n AS share_of_a, invoices / b.n AS share_of_b,
  CAST(invoices AS DOUBLE) * baskets.n / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN alone a ON a.StockCode = product_a JOIN alone b ON b.StockCode = product_b, baskets
WHERE invoices * 100 >= baskets.n
"""

CANCELLATION_ORIGINS_SQL = f"""{CLEANING_STAGES_SQL}
, cancelled AS (
  SELECT row_number() OVER () AS line, * FROM clean WHERE InvoiceNo ILIKE 'C%'
), purchases AS (
  SELECT InvoiceNo AS purchase_no, InvoiceDate AS purchased_at, CustomerID, StockCode
  FROM clean WHERE InvoiceNo NOT ILIKE 'C%' AND Quantity > 0
), found AS (
  SELECT c.*, purchase_no, purchased_at,
    row_number() OVER (PARTITION BY line ORDER BY purchased_at DESC NULLS LAST, purchase_no) AS place
  FROM cancelled c LEFT JOIN purchases p
    ON c.CustomerID = p.CustomerID AND c.StockCode = p.StockCode AND purchased_at <= InvoiceDate
)
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country, purchase_no, purchased_at,
  CAST(floor(epoch(InvoiceDate - purchased_at) / 86400) AS INTEGER) AS days_kept
FROM found WHERE place = 1
"""

INVOICE_QUERIES = {
    "invoice_row_count": INVOICE_ROW_COUNT_SQL,
    "invoice_missing_counts": INVOICE_MISSING_COUNTS_SQL,
    "drop_unidentified_lines": DROP_UNIDENTIFIED_LINES_SQL,
    "duplicate_key_count": DUPLICATE_KEY_COUNT_SQL,
    "number_duplicate_lines": NUMBER_DUPLICATE_LINES_SQL,
    "duplicate_invoice_lines": DUPLICATE_INVOICE_LINES_SQL,
    "purge_duplicate_lines": PURGE_DUPLICATE_LINES_SQL,
    "quantity_zscores": QUANTITY_ZSCORES_SQL,
    "quantity_outliers": QUANTITY_OUTLIERS_SQL,
    "price_outliers": PRICE_OUTLIERS_SQL,
    "outlier_lines_report": OUTLIER_LINES_REPORT_SQL,
    "remove_quantity_outliers": REMOVE_QUANTITY_OUTLIERS_SQL,
    "remove_price_outliers": CLEAN_INVOICES_SQL,
    "clean_invoices": CLEAN_INVOICES_SQL,
    "clean_stage_counts": CLEAN_STAGE_COUNTS_SQL,
    "distinct_countries": DISTINCT_COUNTRIES_SQL,
    "with_line_revenue": WITH_LINE_REVENUE_SQL,
    "filter_period": FILTER_PERIOD_SQL,
    "save_invoice_table": f"SELECT {_LINE_COLS} FROM invoice_lines",
    "customer_count": CUSTOMER_COUNT_SQL,
    "invoice_count": INVOICE_COUNT_SQL,
    "items_sold": ITEMS_SOLD_SQL,
    "sales_by_country": SALES_BY_COUNTRY_SQL,
    "sales_by_hour": SALES_BY_HOUR_SQL,
    "sales_by_weekday": SALES_BY_WEEKDAY_SQL,
    "sales_by_month": SALES_BY_MONTH_SQL,
    "weekday_hour_sales": WEEKDAY_HOUR_SALES_SQL,
    "country_monthly_sales": COUNTRY_MONTHLY_SALES_SQL,
    "cancellation_rate": CANCELLATION_RATE_SQL,
    "country_cancellation_rates": COUNTRY_CANCELLATION_RATES_SQL,
    "top_products": TOP_PRODUCTS_SQL,
    "top_products_by_country": TOP_PRODUCTS_BY_COUNTRY_SQL,
    "lines_by_country": LINES_BY_COUNTRY_SQL,
    "spend_by_country": SPEND_BY_COUNTRY_SQL,
    "country_profile": COUNTRY_PROFILE_SQL,
    "customer_lines": CUSTOMER_LINES_SQL,
    "customer_spend": CUSTOMER_SPEND_SQL,
    "customer_avg_purchase": CUSTOMER_AVG_PURCHASE_SQL,
    "customer_frequency": CUSTOMER_FREQUENCY_SQL,
    "top_customer_by_country": TOP_CUSTOMER_BY_COUNTRY_SQL,
    "customer_segments": CUSTOMER_SEGMENTS_SQL,
    "customer_segment_summary": CUSTOMER_SEGMENT_SUMMARY_SQL,
    "customer_behaviour_profile": CUSTOMER_BEHAVIOUR_PROFILE_SQL,
    "segment_mix_by_country": SEGMENT_MIX_BY_COUNTRY_SQL,
    "country_name_variants": COUNTRY_NAME_VARIANTS_SQL,
    "product_name_variants": PRODUCT_NAME_VARIANTS_SQL,
    "late_line_report": LATE_LINE_REPORT_SQL,
    "customer_recency": CUSTOMER_RECENCY_SQL,
    "customer_retention": CUSTOMER_RETENTION_SQL,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER_SQL,
    "cancellation_origins": CANCELLATION_ORIGINS_SQL,
}
