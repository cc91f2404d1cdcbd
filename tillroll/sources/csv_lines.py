"""Parsing raw CSV text lines into typed rows, with a quarantine.

Input is a table of text lines (``file_name``, ``line_no``, ``line``), one
row per line of the original files, so files of any size are split across
tasks like any other table.  Parsing is a per-row projection of built-in
expressions: no shuffle, no Python.

Field rules: split on commas outside double quotes; a field enclosed in
double quotes loses them and its doubled quotes become one.  A line with an
odd number of quotes (an unterminated field) fails.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A comma splits fields when an even number of quotes follows it on the line.
_SPLIT = r',(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)'

INVOICE_COLUMNS = ("InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country")
MOVIE_COLUMNS = (
    "name", "rating", "genre", "year", "released", "score", "votes", "director",
    "writer", "star", "country", "budget", "gross", "company", "runtime",
)

# Tokens a film file uses for a missing value (besides the empty field).
MOVIE_MISSING_TOKENS = ("NA", "nan", "N/A", "NULL")

_INT = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)$"
_NUMBER = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"
_DATETIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"


def raw_fields(line: Column) -> Column:
    """The line's fields as written (quotes still on), as an array."""
    return F.split(line, _SPLIT, -1)


def balanced_quotes(line: Column) -> Column:
    """True when the line's double quotes pair up."""
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    return (quotes % 2) == 0


def unquote(field: Column) -> Column:
    """Remove enclosing quotes and undouble inner ones; others kept as written."""
    enclosed = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - F.lit(2))
    return F.when(enclosed, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def _field(i: int) -> Column:
    """The i-th raw field, NULL when the line has fewer fields."""
    return F.try_element_at(F.col("_raw"), F.lit(i + 1))


def _data_lines(lines: DataFrame) -> DataFrame:
    """Data lines with their fields in the parser's column order.

    A table of numbered lines has headers on line 1 and columns in order.
    Lines from files with headers of their own carry ``places`` and ``width``;
    one with another number of fields than its header has no fields."""
    raw = raw_fields(F.col("line"))
    if "places" not in lines.columns:
        return lines.where(F.col("line_no") > 1).select("file_name", "line_no", "line", raw.alias("_raw"))
    fields = lines.select("file_name", "line_no", "line", "width", "places", raw.alias("_all"))
    named = F.transform("places", lambda place: F.try_element_at("_all", place))
    return fields.select("file_name", "line_no", "line", F.when(F.size("_all") == F.col("width"), named).alias("_raw"))


def parse_invoice_lines(lines: DataFrame) -> DataFrame:
    """Typed invoice columns plus ``_ok`` for every data line (line_no > 1).

    A field that is exactly ``\\N`` is NULL; an empty field is ``''`` in text
    columns and a failure in number and date columns.  A line parses when
    it has exactly 8 fields, the quantity is an integer within int range,
    the date a valid 'YYYY-MM-DD HH:MM:SS' and the price fits decimal(8,2)
    without rounding.  Text is kept exactly as written.
    """
    data = _data_lines(lines)
    raw = {c: _field(i) for i, c in enumerate(INVOICE_COLUMNS)}
    is_null = {c: raw[c] == F.lit("\\N") for c in INVOICE_COLUMNS}
    value = {c: unquote(raw[c]) for c in INVOICE_COLUMNS}

    qty_text, date_text, price_text = value["Quantity"], value["InvoiceDate"], value["UnitPrice"]
    quantity = F.when(qty_text.rlike(_INT), qty_text.try_cast("int"))
    # Positions of year, month, day, hour, minute, second in 'YYYY-MM-DD HH:MM:SS'.
    spans = [(1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2)]
    parts = [F.substring(date_text, start, length).try_cast("int") for start, length in spans]
    invoice_date = F.when(
        date_text.rlike(_DATETIME) & (parts[5] < 60),
        F.try_make_timestamp_ntz(parts[0], parts[1], parts[2], parts[3], parts[4], parts[5].cast("decimal(8,6)")),
    )
    needs_rounding = price_text.rlike(r"\.\d\d0*[1-9]")
    unit_price = F.when(
        price_text.rlike(_DECIMAL) & ~needs_rounding,
        price_text.try_cast("decimal(8,2)"),
    )

    typed = {}
    ok = (F.size("_raw") == len(INVOICE_COLUMNS)) & balanced_quotes(F.col("line"))
    for c in INVOICE_COLUMNS:
        if c == "Quantity":
            parsed = quantity
        elif c == "InvoiceDate":
            parsed = invoice_date
        elif c == "UnitPrice":
            parsed = unit_price
        else:
            parsed = value[c]
        typed[c] = F.when(is_null[c], F.lit(None)).otherwise(parsed)
        if c in ("Quantity", "InvoiceDate", "UnitPrice"):
            ok = ok & (is_null[c] | parsed.isNotNull())
    ok = F.coalesce(ok, F.lit(False))
    return data.select(
        *[typed[c].alias(c) for c in INVOICE_COLUMNS],
        "file_name", "line_no", "line", ok.alias("_ok"),
    ).select(
        F.col("InvoiceNo").cast("string"), F.col("StockCode").cast("string"), F.col("Description").cast("string"),
        F.col("Quantity").cast("int"), F.col("InvoiceDate").cast("timestamp_ntz"), F.col("UnitPrice").cast("decimal(8,2)"),
        F.col("CustomerID").cast("string"), F.col("Country").cast("string"),
        "file_name", "line_no", "line", "_ok",
    )


def parse_movie_lines(lines: DataFrame, missing_tokens: Sequence[str] = MOVIE_MISSING_TOKENS) -> DataFrame:
    """Typed film columns plus ``_ok`` for every data line (line_no > 1).

    A field that is empty or one of the missing tokens is NULL.  ``year`` is
    a whole number (bigint); score, votes, budget, gross and runtime are
    doubles read from decimal text; a number field that does not read as a
    number fails the line, as does a field count other than 15.
    """
    data = _data_lines(lines)
    missing = F.array(*[F.lit(t) for t in ("", *missing_tokens)])
    ok = (F.size("_raw") == len(MOVIE_COLUMNS)) & balanced_quotes(F.col("line"))
    out = []
    for i, c in enumerate(MOVIE_COLUMNS):
        v = unquote(_field(i))
        absent = F.array_contains(missing, v)
        if c == "year":
            num = F.when(v.rlike(_NUMBER), v.try_cast("double"))
            whole = F.when(num == F.floor(num), num.try_cast("bigint"))
            ok = ok & (absent | whole.isNotNull())
            out.append(F.when(absent, F.lit(None)).otherwise(whole).cast("bigint").alias(c))
        elif c in ("score", "votes", "budget", "gross", "runtime"):
            num = F.when(v.rlike(_NUMBER), v.try_cast("double"))
            ok = ok & (absent | num.isNotNull())
            out.append(F.when(absent, F.lit(None)).otherwise(num).cast("double").alias(c))
        else:
            out.append(F.when(absent, F.lit(None)).otherwise(v).cast("string").alias(c))
    ok = F.coalesce(ok, F.lit(False))
    return data.select(*out, "file_name", "line_no", "line", ok.alias("_ok"))


def loaded_rows(parsed: DataFrame) -> DataFrame:
    """Lines that parsed, without the raw text."""
    return parsed.where(F.col("_ok")).drop("line", "_ok")


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Lines that failed, as (file_name, line_no, line)."""
    return parsed.where(~F.col("_ok")).select("file_name", "line_no", "line")


def reject_counts(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per file: data lines, loaded lines and rejected lines.

    Files holding only a header still get a row (with zeros).
    """
    per_file = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.col("_ok")).alias("loaded"),
    )
    files = lines.select("file_name").distinct()
    return (
        files.join(per_file, "file_name", "left")
        .fillna(0, subset=["data_lines", "loaded"])
        .select("file_name", "data_lines", "loaded", (F.col("data_lines") - F.col("loaded")).alias("rejected"))
    )
