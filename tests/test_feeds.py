import csv
import datetime as dt
import io
from decimal import Decimal

from pyspark.sql import functions as F

from tillroll.sources.csv_lines import parse_invoice_lines, parse_movie_lines, reject_counts
from tillroll.sources.incremental import FeedTable

HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"

# Invented feed lines, some deliberately broken, made up for these tests.
GOOD = [
    '536365,85123A,"WHITE ""HANGING"" HEART, T-LIGHT",6,2010-12-01 08:26:00,2.55,17850,United Kingdom',
    "C536379,D,Discount,-1,2010-12-01 09:41:00,27.50,14527,United Kingdom",
    r"536366,22633,\N,6,2010-12-01 08:28:00,1.85,,France",
    r"536367,,CAFÉ MUG,\N,\N,\N,\N,\N",
    '536368,22960,"JAM, ",3,2010-12-01 08:34:00,4.25,13047,  Eire ',
]
BAD = [
    "",
    "536369,22913,RED BOX,24x,2010-12-01 08:35:00,1.25,13047,United Kingdom",
    "536370,22914,RED BOX,2,31/13/2011 25:61,1.25,13047,United Kingdom",
    "536371,22915,RED BOX,2,2011-02-30 10:00:00,1.25,13047,United Kingdom",
    "536372,22916,RED BOX,2,2011-02-03 10:00:00,1.255,13047,United Kingdom",
    "536373,22917,RED BOX,2,2011-02-03 10:00:00,1234567.00,13047,United Kingdom",
    "536374,22918,RED BOX,2,2011-02-03 10:00:00,1.25,13047",
    "536375,22919,RED BOX,2,2011-02-03 10:00:00,1.25,13047,United Kingdom,EXTRA",
    "536376,22920,RED BOX,,2011-02-03 10:00:00,1.25,13047,United Kingdom",
    "536377,22921,RED BOX,99999999999,2011-02-03 10:00:00,1.25,13047,United Kingdom",
    "536379,22923,RED BOX,2,2011-02-03 10:00:60,1.25,13047,United Kingdom",
    "536380,22924,RED BOX,2,2011-02-03 10:00:00,1.00000000001,13047,United Kingdom",
    '536378,22922,"UNCLOSED BOX,2,2011-02-03 10:00:00,1.25,13047,United Kingdom',
]


def feed(spark, files):
    rows = []
    lid = 0
    for name, lines in files.items():
        for no, text in enumerate([HEADER, *lines], start=1):
            lid += 1
            rows.append((lid, name, no, text))
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no bigint, line string")


def test_invoice_lines_parse_or_go_to_quarantine(spark):
    lines = feed(spark, {"f1.csv": GOOD + BAD})
    parsed = parse_invoice_lines(lines)
    ok = {r.line_no: r for r in parsed.where("_ok").collect()}
    assert sorted(ok) == [2, 3, 4, 5, 6]
    first = ok[2]
    assert first.Description == 'WHITE "HANGING" HEART, T-LIGHT'
    assert first.InvoiceDate == dt.datetime(2010, 12, 1, 8, 26) and first.UnitPrice == Decimal("2.55")
    assert ok[3].Quantity == -1
    assert ok[4].Description is None and ok[4].CustomerID == ""
    assert ok[5].StockCode == "" and ok[5].Quantity is None and ok[5].Country is None
    assert ok[6].Description == "JAM, " and ok[6].Country == "  Eire "
    bad = {r.line_no for r in parsed.where("NOT _ok").collect()}
    assert bad == set(range(2, 2 + len(GOOD) + len(BAD))) - set(ok)
    counts = reject_counts(lines, parsed).collect()[0]
    assert (counts.data_lines, counts.loaded, counts.rejected) == (len(GOOD) + len(BAD), len(ok), len(bad))


def test_split_agrees_with_python_csv(spark):
    texts = ['a,"b,c",d', '"x ""y"", z",,"",q', 'plain', ',,', '"",""']
    lines = feed(spark, {"f.csv": texts})
    from tillroll.sources.csv_lines import raw_fields, unquote

    got = (
        lines.where("line_no > 1")
        .select("line_no", F.transform(raw_fields(F.col("line")), lambda f: unquote(f)).alias("f"))
        .orderBy("line_no")
        .collect()
    )
    for text, row in zip(texts, got):
        assert row.f == next(csv.reader(io.StringIO(text)))


def test_movie_lines_treat_missing_tokens_as_null(spark):
    header = "name,rating,genre,year,released,score,votes,director,writer,star,country,budget,gross,company,runtime"
    rows = [
        (1, "m.csv", 1, header),
        (2, "m.csv", 2, 'Film A,R,Drama,1980,"June 13, 1980 (United States)",8.4,927000.0,D,W,S,United States,19000000.0,46998772.0,Co,146.0'),
        (3, "m.csv", 3, "Film B,NA,nan,N/A,NULL,,1.0,D,W,S,UK,,,Co,"),
        (4, "m.csv", 4, "Film C,R,Drama,19x0,x,5,1,D,W,S,UK,1,2,Co,90"),
        (5, "m.csv", 5, "Film D,R,Drama,1990,x,5,1,D,W,S,UK,1,2"),
    ]
    lines = spark.createDataFrame(rows, "line_id bigint, file_name string, line_no bigint, line string")
    parsed = {r.line_no: r for r in parse_movie_lines(lines).collect()}
    assert parsed[2]._ok and parsed[2].released == "June 13, 1980 (United States)" and parsed[2].year == 1980
    b = parsed[3]
    assert b._ok and b.rating is None and b.genre is None and b.year is None and b.released is None
    assert b.score is None and b.budget is None and b.runtime is None and b.votes == 1.0
    assert not parsed[4]._ok and not parsed[5]._ok


def test_incremental_load_is_exactly_once(spark, tmp_path):
    files = {f"d{i}/f{i}.csv": [GOOD[0].replace("536365", f"9{i}{j}") for j in range(3)] + [BAD[1]] for i in range(4)}
    lines = feed(spark, files)
    table = FeedTable(spark, str(tmp_path / "feed"))
    assert table.table().count() == 0
    table.load(lines.where(F.col("file_name").isin("d0/f0.csv", "d1/f1.csv")))
    assert table.table().count() == 6
    table.load(lines.where(F.col("file_name") == "d1/f1.csv"))  # offered again
    assert table.table().count() == 6
    table.write_batch(lines.where(F.col("file_name") == "d2/f2.csv"))  # stop before the commit
    assert table.table().count() == 6
    table.load(lines)  # restart: everything offered
    assert table.table().count() == 12
    assert table.quarantine().count() == 4
    assert table.table().groupBy("file_name", "line_no").count().where("count > 1").count() == 0
    expected = parse_invoice_lines(lines).where("_ok").drop("line", "_ok")
    assert table.table().exceptAll(expected).count() == 0 and expected.exceptAll(table.table()).count() == 0
