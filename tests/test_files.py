"""Jobs that start from CSV files.  The lines are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from tillroll.operators.customers import customer_period_totals, segment_changes, segment_customers
from tillroll.plans import file_jobs, movie_jobs
from tillroll.plans.snapshots import snapshot_id
from tillroll.sources.csv_files import named_lines
from tillroll.sources.csv_lines import INVOICE_COLUMNS, MOVIE_COLUMNS, parse_invoice_lines

HEADER = ",".join(INVOICE_COLUMNS)


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(scope="module")
def lines():
    rng = random.Random(1)
    made = [
        f'{1000 + i // 3},P{i % 9},"A ""big"" box, red",{rng.randint(1, 9)},2011-0{1 + i % 9}-11 10:00:00,{rng.randint(1, 900)}.50,{i % 14},France'
        for i in range(120)
    ]
    return made + ["broken,line", "", f"7,P,x,many,2011-01-01 10:00:00,1.00,5,France", HEADER]


def test_invoice_files_in_any_split(spark, lines, tmp_path):
    found = []
    for name, parts, end in (("one", 1, "\r\n"), ("many", 7, "\n")):
        (tmp_path / name / "day").mkdir(parents=True)
        for i in range(parts):
            text = end.join([HEADER, *lines[i::parts]]) + end
            (tmp_path / name / "day" / f"{i}.csv").write_bytes(text.encode())
        named = named_lines(spark, str(tmp_path / name), INVOICE_COLUMNS)
        parsed = parse_invoice_lines(named)
        assert parsed.where("_ok").count() == 120 and parsed.where("Country LIKE '%\\r%'").isEmpty()
        assert {r.line for r in parsed.where("NOT _ok").collect()} == {"broken,line", "", lines[122]}
        assert parsed.where("file_name NOT LIKE '%.csv'").isEmpty()
        found.append(file_jobs.segments_from_files(spark, str(tmp_path / name)))
    assert same(*found) and found[0].count() == 13  # customer 0 is unidentified
    rows = parsed.where("_ok").where("CustomerID <> '0'").select(*INVOICE_COLUMNS)
    assert same(found[0].drop("segment"), customer_period_totals(rows))


def test_columns_are_known_by_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("\ufeffx,b,a\n1,2,3\n1,2\n")
    (tmp_path / "b.csv").write_text('"a", b\n3,2\n')
    (tmp_path / "c.csv").write_text("a,c\n3,2\n")
    got = {(r.file_name[-5:], r.line, r.width, tuple(r.places or ())) for r in named_lines(spark, str(tmp_path), ("a", "b")).collect()}
    assert got == {
        ("a.csv", "1,2,3", 3, (3, 2)), ("a.csv", "1,2", 3, (3, 2)), ("b.csv", "3,2", 2, (1, 2)),
        ("c.csv", "a,c", None, ()), ("c.csv", "3,2", None, ()),
    }


def test_film_files_with_columns_in_any_order(spark, data_root, tmp_path):
    films = movie_jobs.movie_titles(spark, f"{data_root}/sf0.001").select(*MOVIE_COLUMNS).toPandas()
    orders = {"plain": [list(MOVIE_COLUMNS)], "mixed": [random.Random(i).sample(MOVIE_COLUMNS, 15) for i in range(4)]}
    found = []
    for name, columns in orders.items():
        (tmp_path / name).mkdir()
        for i, order in enumerate(columns):
            films.iloc[i :: len(columns)][order].to_csv(tmp_path / name / f"{i}.csv", index=False)
        found.append({(r.feature_a, r.feature_b): (r.r and round(r.r, 9), r.strong) for r in file_jobs.correlations_from_files(spark, str(tmp_path / name)).collect()})
    assert found[0] == found[1] and len(found[0]) == 225
    assert found[0]["budget", "budget"][1] is False
    numbers = films[["budget", "gross"]].fillna(films[["budget", "gross"]].mean()) // 1
    assert found[0]["budget", "gross"][0] == pytest.approx(numbers.corr().iloc[0, 1], abs=1e-8)


def test_segment_changes(spark):
    old = spark.createDataFrame([("1", "A"), ("2", "A"), (None, "A"), ("4", "B")], "CustomerID string, segment string")
    new = spark.createDataFrame([("1", "A"), ("2", "B"), (None, "B"), ("5", "B")], "CustomerID string, segment string")
    got = {tuple(r) for r in segment_changes(old, new).collect()}
    assert got == {("2", "A", "B"), (None, "A", "B"), ("4", "B", None), ("5", None, "B")}


def test_refreshed_segments(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.001"
    old = spark.read.parquet(f"{source}/invoice_lines.parquet")
    feed = spark.read.parquet(f"{source}/invoice_feed.parquet")
    old.write.parquet(str(tmp_path / "invoice_lines.parquet"))
    feed.withColumn("line", F.lit("broken")).write.parquet(str(tmp_path / "invoice_feed.parquet"))
    before = snapshot_id(spark, str(tmp_path / "invoice_lines.parquet"))
    assert file_jobs.refresh_segments(spark, str(tmp_path)).isEmpty()
    assert before == snapshot_id(spark, str(tmp_path / "invoice_lines.parquet"))
    changed = file_jobs.refresh_segments(spark, source)
    assert not changed.isEmpty() and changed.where("old_segment <=> new_segment").isEmpty()
