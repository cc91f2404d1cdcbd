"""Secrets in texts: known forms, and strings too irregular to be words.

Everything is Spark SQL.  Known forms are matched by pattern.  For unknown
ones, long runs of a character class (hexadecimal digits; small letters and
digits; base64 characters) are candidates: a window slides over each, and the
counts of its characters are updated by the one that enters and the one that
leaves.  A window is suspect where its Shannon entropy reaches the class's
threshold and letters and digits alternate more than in names and paths; the
run from the first to the last such window is reported.  Matches of a known form
and of the allow list are cut out first; what is left of a run on either side
is rated alone.

Positions are code points, the end exclusive.  A null text counts as empty.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Kind, pattern, and the fewest characters of the given group.
FORMS = (
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
WINDOW = 20
SMALL, CAPITAL, DIGIT, SIGN = range(4)
# Character class, and the bits per character and the breaks from which a window
# is suspect.  Of 6,000 identifiers, paths and other strings of 20 characters or
# more in Python's own library these report 1%, half of them keys and encoded
# data, and of random strings of 24 characters 91 to 97%, by alphabet.
CLASSES = (("[0-9A-Fa-f]", 3.0, 5), ("[a-z0-9]", 3.5, 5), ("[A-Za-z0-9+/_-]", 3.75, 6))
# Regular strings that are not secrets: placeholders with the word joined to
# them, runs of one character, alphabets and counting digits, and the secret key
# that manuals print.
ALLOWED = (
    "wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY",
    "(?i)(example|sample|placeholder|dummy|your[_-]?(key|token))([_-]?[a-z0-9]+)?",
    r"(.)\1{7,}",
    "(?i)abcdefgh(ijklmnopqrstuvwxyz)?|01234567(89)?|qwertyui(opasdfghjklzxcvbnm)?",
)


def _spans(text: Column, pattern: str) -> Column:
    """start, end and value of all matches, left to right."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("spans"))

    def step(done: Column, pair: Column) -> Column:
        begin = done["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["value"])
        span = F.struct(begin.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(done["spans"], span).alias("spans"))

    pairs = F.zip_with(found, F.slice(between, F.lit(1), F.size(found)), lambda v, g: F.struct(v.alias("value"), g.alias("gap")))
    return F.when(F.regexp_like(text, F.lit(pattern)), F.aggregate(pairs, start, step, lambda x: x["spans"])).otherwise(
        start["spans"]
    )


def _known(text: Column, rank: int) -> Column:
    kind, pattern, group, least = FORMS[rank]
    value = (lambda s: F.regexp_extract(s["value"], pattern, group)) if group else (lambda s: s["value"])
    return F.transform(F.filter(_spans(text, pattern), lambda s: F.length(value(s)) >= least), _named(kind, rank))


def _named(kind: str, rank: int):
    return lambda s: F.struct(
        s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind")
    )


def _irregular(value: Column, threshold: float, breaks: int, window: int = WINDOW) -> Column:
    """start and end, within ``value``, of its suspect windows; end 0 if there
    is none.  ``value`` holds ASCII characters only."""
    # times * log2(times), by times
    weight = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 2)])
    kinds = F.array(*[F.lit(_kind(chr(code))) for code in range(128)])
    breaking = F.array(*[F.lit(int(a != b and a != SIGN and (a, b) != (CAPITAL, SMALL))) for a in range(4) for b in range(4)])
    most = math.log2(window)
    # One character for each code holds how often the window has it, from "0" up.
    first = F.struct(
        F.lit("0" * 128).alias("times"), F.lit(0.0).alias("sum"), F.lit(0).alias("breaks"), F.lit(0).alias("start"), F.lit(0).alias("end")
    )

    def slide(codes: Column) -> Column:
        def broken(i: Column) -> Column:
            """1 if the character at ``i`` does not go on as a word would."""
            return F.get(breaking, 4 * F.get(kinds, F.get(codes, i - 1)) + F.get(kinds, F.get(codes, i)))

        def step(x: Column, i: Column) -> Column:
            enters, leaves = F.get(codes, i - 1), F.get(codes, i - window - 1)
            count = lambda code: F.ascii(F.substring(x["times"], code + 1, F.lit(1))) - ord("0")
            put = lambda times, code, n: F.overlay(times, F.char(n + ord("0")), code + 1, F.lit(1))
            grown = x["sum"] + F.get(weight, count(enters) + 1) - F.get(weight, count(enters))
            shrunk = F.get(weight, count(leaves) - 1) - F.get(weight, count(leaves))
            added = put(x["times"], enters, count(enters) + 1)
            full = i > window
            same = full & (enters == leaves)
            return F.struct(
                F.when(same, x["times"]).when(full, put(added, leaves, count(leaves) - 1)).otherwise(added).alias("times"),
                F.when(same, x["sum"]).when(full, grown + shrunk).otherwise(grown).alias("sum"),
                (x["breaks"] + F.when(i > 1, broken(i - 1)).otherwise(0) - F.when(full, broken(i - window)).otherwise(0)).alias("breaks"),
                x["start"].alias("start"),
                x["end"].alias("end"),
            )

        def marked(x: Column, i: Column) -> Column:
            high = (i >= window) & (x["breaks"] >= breaks) & (F.lit(most) - x["sum"] / window >= threshold)
            return F.struct(
                x["times"].alias("times"),
                x["sum"].alias("sum"),
                x["breaks"].alias("breaks"),
                F.when(high & (x["end"] == 0), i - window).otherwise(x["start"]).alias("start"),
                F.when(high, i).otherwise(x["end"]).alias("end"),
            )

        steps = F.sequence(F.lit(1), F.size(codes))
        ends = lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"))
        return F.aggregate(steps, first, lambda x, i: _once(step(x, i), lambda y: marked(y, i)), ends)

    return _once(F.transform(F.split(value, ""), F.ascii), slide)


def _kind(character: str) -> int:
    return SMALL if character.islower() else CAPITAL if character.isupper() else DIGIT if character.isdigit() else SIGN


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _without(value: Column, pattern: str) -> Column:
    """``value`` with spaces in place of all matches."""

    def blanked(v: Column) -> Column:
        blanks = F.transform(F.regexp_extract_all(v, F.lit(pattern), F.lit(0)), lambda m: F.repeat(F.lit(" "), F.length(m)))
        parts = F.zip_with(F.split(v, pattern, -1), blanks, lambda gap, blank: F.concat(gap, F.coalesce(blank, F.lit(""))))
        return F.when(F.regexp_like(v, F.lit(pattern)), F.array_join(parts, "")).otherwise(v)

    return _once(value, blanked)


def _without_spans(text: Column, spans: Column) -> Column:
    """``text`` with spaces in place of ``spans``, which are in order of start."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        end = F.greatest(done["at"], span["end"])
        blank = F.repeat(F.lit(" "), end - F.greatest(done["at"], span["start"]))
        return F.struct(end.alias("at"), F.array_append(done["parts"], F.concat(gap, blank)).alias("parts"))

    rest = lambda x: F.concat(F.array_join(x["parts"], ""), F.substring(text, x["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, rest)).otherwise(text)


def _unknown(text: Column, known: Column, allowed: Sequence[str]) -> Column:
    """Spans of high entropy beside those in ``known`` and the allowed strings."""

    def irregular(plain: Column, characters: str, threshold: float, breaks: int) -> Column:
        pattern = f"{characters}{{{WINDOW},}}"

        def parts(run: Column) -> Column:
            left = _once(reduce(_without, allowed, run["value"]), lambda v: _spans(v, pattern))
            return F.transform(left, lambda s: F.struct((run["start"] + s["start"]).alias("at"), s["value"].alias("value")))

        rated = F.transform(
            F.flatten(F.transform(_spans(plain, pattern), parts)),
            lambda s: F.struct(s["at"].alias("at"), _irregular(s["value"], threshold, breaks).alias("part")),
        )
        return F.transform(
            F.filter(rated, lambda r: r["part"]["end"] > 0),
            lambda r: F.struct((r["at"] + r["part"]["start"]).alias("start"), (r["at"] + r["part"]["end"]).alias("end")),
        )

    found = _once(_without_spans(text, known), lambda plain: F.concat(*[irregular(plain, *c) for c in CLASSES]))
    return F.transform(F.array_distinct(found), _named("entropy", len(FORMS)))


def with_secrets(docs: DataFrame, allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """``docs`` with two array columns of (start, rank, end, kind) structs:
    ``known_secrets`` and ``irregular_strings``, each in order of start."""
    text = F.coalesce(F.col("text"), F.lit(""))
    known = F.array_sort(F.concat(*[_known(text, rank) for rank in range(len(FORMS))]))
    marked = docs.withColumn("known_secrets", known)
    return marked.withColumn("irregular_strings", F.array_sort(_unknown(text, F.col("known_secrets"), allowed)))


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def _written(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, positions and a digest of the secrets in every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    known = F.col("known_secrets")
    counts = [_count(known, kind).alias(f"n_{kind}") for kind, *_ in FORMS]
    return with_secrets(docs).select(
        "doc_id",
        *counts,
        F.sha2(_written(known), 256).alias("base_sha256"),
        _written(F.array_sort(F.concat(known, F.col("irregular_strings")))).alias("spans"),
    )
