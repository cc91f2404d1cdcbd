"""How often to use each document so that domains reach their target weights.

Everything is DataFrame code.  A naive Bayes classifier over hashed words,
counted from a labelled table, gives each document a share in every domain
rather than one label.  The expected tokens of a domain are then the sum, over
all documents, of rate x tokens x share, and projected gradient descent finds
rates no lower than ``least_rate`` (never negative) whose totals come closest
to the targets, in least squares relative to each domain's size.

Targets scale with the domain that is most over-represented, so with the
default ``least_rate`` of 1 documents are repeated and none is dropped.
Documents without words have no part in the totals and keep the least rate, as
all documents do when none is labelled.  Rows that share a doc_id, null
included, are treated as one document.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import new_work_path
from tillroll.sources.tables import materialize

BUCKETS = 1 << 14
SHARPNESS = 20.0  # a text counts as so many independent words
EVEN = 0.7  # default targets follow the domains' sizes to this power
STEPS = 40
CLOSE = 1e-4
SPACE = r"\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
# Thai, Lao, Burmese, Khmer, kana and Han: written without spaces between words.
UNSPACED = r"\x{e00}-\x{eff}\x{1000}-\x{109f}\x{1780}-\x{17ff}\x{3001}-\x{30ff}\x{3400}-\x{9fff}\x{f900}-\x{faff}\x{20000}-\x{3ffff}"
IN_WORD = f"[^{SPACE}{UNSPACED}]"
# Most words are ASCII alone, which is quicker to test than all other ranges.
TOKEN = f"[!-~]++(?!{IN_WORD})|[{UNSPACED}]|{IN_WORD}++"


def _words(docs: DataFrame, *columns: str) -> DataFrame:
    """A row with its hash bucket for each word between white space, and for
    each character of scripts that do not part words."""
    words = docs.select(*columns, F.explode(F.regexp_extract_all("text", F.lit(TOKEN), F.lit(0))).alias("word"))
    return words.select(*columns, F.pmod(F.xxhash64("word"), F.lit(BUCKETS)).cast("int").alias("bucket"))


def fit_domains(words: DataFrame) -> tuple[DataFrame, list[str]]:
    """Log-probabilities p0, p1, ... of each bucket by domain, and the domains.

    ``words`` has columns domain and bucket; null domains are left out.
    """
    counts = words.where("domain IS NOT NULL").groupBy("domain", "bucket").count()
    counts = materialize(counts, new_work_path(words.sparkSession, "domain_words"))
    totals = {r["domain"]: r["n"] for r in counts.groupBy("domain").agg(F.sum("count").alias("n")).collect()}
    domains = sorted(totals)
    seen = [F.coalesce(F.sum(F.when(F.col("domain") == d, F.col("count"))), F.lit(0)) for d in domains]
    every = words.sparkSession.range(BUCKETS).withColumnRenamed("id", "bucket").join(counts, "bucket", "left")
    logs = [F.log((n + 1.0) / F.lit(float(totals[d] + BUCKETS))).alias(f"p{i}") for i, (d, n) in enumerate(zip(domains, seen))]
    return every.groupBy("bucket").agg(*logs) if domains else every.select("bucket").distinct(), domains


def memberships(words: DataFrame, model: DataFrame, domains: list[str]) -> DataFrame:
    """(doc_id, n_tokens, s0, s1, ...): each document's share in every domain,
    from the ``words`` (doc_id, bucket) of all documents."""
    names = [f"p{i}" for i in range(len(domains))]
    # The model has one row per bucket.
    scored = words.select("doc_id", "bucket").join(F.broadcast(model), "bucket").groupBy("doc_id")
    means = scored.agg(F.count("*").alias("n_tokens"), *[F.avg(p).alias(p) for p in names])
    best = F.greatest(*names) if len(names) > 1 else F.col(names[0])
    odds = means.select("doc_id", "n_tokens", *[F.exp(SHARPNESS * (F.col(p) - best)).alias(p) for p in names])
    whole = sum((F.col(p) for p in names), F.lit(0.0))
    return odds.select("doc_id", "n_tokens", *[(F.col(p) / whole).alias(f"s{i}") for i, p in enumerate(names)])


def fit_rates(shares: DataFrame, domains: list[str], targets: Mapping[str, float] | None = None, least_rate: float = 1.0) -> Column:
    """The rate of each row of ``shares``, as an expression over its columns.

    ``targets`` are weights by domain (default: sizes to the power ``EVEN``);
    domains without one aim at 0.
    """
    names = [f"s{i}" for i in range(len(domains))]

    def totals(rate: Column) -> list[float]:
        row = shares.agg(*[F.sum(F.col("n_tokens") * F.col(s) * rate) for s in names]).first()
        return [float(x or 0) for x in row]

    sizes = totals(F.lit(1.0))
    weights = [x**EVEN for x in sizes] if targets is None else [max(0.0, float(targets.get(d, 0))) for d in domains]
    scale = max((n / w for n, w in zip(sizes, weights) if w > 0), default=0.0)
    aims = [scale * w for w in weights]
    rate = F.lit(max(1.0, least_rate))
    for _ in range(STEPS):
        gaps = [(now - aim) / size if size else 0.0 for now, aim, size in zip(totals(rate), aims, sizes)]
        if max(map(abs, gaps)) < CLOSE:
            break
        step = sum((F.col(s) * gap for s, gap in zip(names, gaps)), F.lit(0.0))
        rate = F.greatest(F.lit(max(0.0, least_rate)), rate - step)
    else:
        reached = ", ".join(f"{d} {now:.0f} of {aim:.0f}" for d, now, aim in zip(domains, totals(rate), aims))
        warnings.warn(f"After {STEPS} steps the tokens by domain are not yet as wanted: {reached}", stacklevel=2)
    return rate


def rates(docs: DataFrame, labelled: DataFrame | str, targets: Mapping[str, float] | None = None, least_rate: float = 1.0) -> DataFrame:
    """(doc_id, n_tokens, shares, rate) for every doc_id that has words;
    ``shares`` maps the domains to the document's share in them.

    ``labelled`` is a table with columns text and domain, or the column of
    ``docs`` that names the domains of those known.  The column is cheaper, as
    texts are then cut into words only once.
    """
    if isinstance(labelled, str):
        known = docs.select("doc_id", "text", F.col(labelled).alias("domain"))
        words = learned = materialize(_words(known, "doc_id", "domain"), new_work_path(docs.sparkSession, "words"))
    else:
        words, learned = _words(docs, "doc_id"), _words(labelled, "domain")
    model, domains = fit_domains(learned)
    if not domains:
        none = F.create_map().cast("map<string,double>")
        return words.groupBy("doc_id").agg(F.count("*").alias("n_tokens")).withColumns({"shares": none, "rate": F.lit(max(1.0, least_rate))})
    shares = materialize(memberships(words, model, domains), new_work_path(docs.sparkSession, "memberships"))
    rate = fit_rates(shares, domains, targets, least_rate)
    named = F.map_from_arrays(F.array(*map(F.lit, domains)), F.array(*[f"s{i}" for i in range(len(domains))]))
    return shares.select("doc_id", "n_tokens", named.alias("shares"), rate.alias("rate"))


def copies(rate: Column, doc_id: Column) -> Column:
    """``rate`` as a whole number: its fraction decides, with a hash of the
    id, on one more copy."""
    chance = F.pmod(F.xxhash64(doc_id, F.lit("copies")), F.lit(1 << 20)) / F.lit(float(1 << 20))
    return (F.floor(rate) + (chance < rate - F.floor(rate)).cast("int")).cast("int")


def mixed(docs: DataFrame, labelled: DataFrame | str, targets: Mapping[str, float] | None = None, least_rate: float = 1.0) -> DataFrame:
    """``docs`` with every row repeated as often as its rate asks for."""
    found = rates(docs, labelled, targets, least_rate).select(F.col("doc_id").alias("id"), "rate")
    joined = docs.join(found, docs["doc_id"].eqNullSafe(found["id"]), "left")
    times = copies(F.coalesce(found["rate"], F.lit(least_rate)), docs["doc_id"])
    row = F.struct(*[docs[c] for c in docs.columns])
    return joined.select(F.explode(F.array_repeat(row, times)).alias("row")).select("row.*")


def mixing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rates that even out the languages of all documents; the documents whose
    language is known are the labelled table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = rates(docs, "lang")
    number = F.coalesce("rate", F.lit(1.0))
    joined = docs.select("doc_id").join(found.withColumnRenamed("doc_id", "_id"), F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    return joined.select(
        "doc_id", F.coalesce("n_tokens", F.lit(0)).alias("n_tokens"), "shares", number.alias("rate"), copies(number, F.col("doc_id")).alias("copies")
    )
