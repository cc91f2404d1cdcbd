"""Opening folders of CSV files, each with its own header.

Files are read as text lines, so a large one is split over tasks.  A file's
header is its first line that names all wanted columns; it tells where each
column stands, and lines equal to it are skipped (files that were joined end to
end repeat it).  Columns nobody asked for are ignored.  Without such a header a
file has no known columns, and all its lines end in the quarantine.

Line ends may be LF, CR LF or CR.  A mark of byte order before the header is
dropped.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.csv_lines import raw_fields, unquote


def named_lines(spark: SparkSession, folder: str, columns: Sequence[str]) -> DataFrame:
    """The data lines of all files under ``folder`` for the parsers of
    ``csv_lines``: (file_name, line_no, line, width, places).

    ``places`` holds the position of each of ``columns`` in the file and
    ``width`` the number of its fields.  ``line_no`` is NULL: lines of a split
    file have no number."""
    text = spark.read.option("recursiveFileLookup", "true").text(folder)
    lines = text.select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))

    names_all = reduce(lambda a, b: a & b, [F.col("value").contains(c) for c in columns])
    # Few lines pass the filter, so little is left to compare and to move.
    candidates = text.where("_metadata.file_block_start = 0").where(names_all).select(
        F.col("_metadata.file_path").alias("file_name"), "value", F.monotonically_increasing_id().alias("at")
    )
    first = candidates.groupBy("file_name").agg(F.min_by("value", "at").alias("header"))
    fields = F.transform(raw_fields(F.regexp_replace("header", "^\ufeff", "")), lambda x: F.trim(unquote(x)))
    headers = first.select("file_name", "header", fields.alias("fields")).select(
        "file_name",
        "header",
        F.size("fields").alias("width"),
        F.array(*[F.nullif(F.array_position("fields", F.lit(c)), F.lit(0)).cast("int") for c in columns]).alias("places"),
    )
    return (
        lines.join(headers, "file_name", "left")
        .where(~F.col("line").eqNullSafe(F.col("header")))
        .select("file_name", F.lit(None).cast("long").alias("line_no"), "line", "width", "places")
    )
