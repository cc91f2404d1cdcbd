"""Quality rules: is a text more like trusted documents than like the corpus?

Every text is cut into tokens (runs of letters and digits, runs of marks);
its single tokens and neighbouring pairs are hashed into a fixed number of
buckets.  One pass over all documents counts the buckets of the whole corpus
and of its trusted part, which gives two multinomials.  A document's score is
the mean, over its own n-grams, of the log-likelihood ratio of trusted to
corpus: dividing by the length makes a short text comparable with a long one.
A document is kept when it passes the base rules (enough words, little
repetition) and its score reaches a fixed threshold; nothing is drawn at
random.

A null or empty text has no words: its score is null and it is not kept.
Without any trusted document all scores are 0.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.words import covered, hash_windows, hash_words, mix, words_of

BUCKETS = 1 << 14
THRESHOLD = -0.3
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5

_TOKEN = re.compile(rb"[0-9A-Za-z_\x80-\xff]+|[^\s0-9A-Za-z_\x80-\xff]+")
_SPACES = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"

REPORT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, score double"
)


def ngram_buckets(text: str | None, buckets: int = BUCKETS) -> np.ndarray:
    """The buckets of all tokens and token pairs of ``text``."""
    if not text:
        return np.empty(0, dtype=np.int64)
    one = hash_words(_TOKEN.findall(text.encode("utf-8", "surrogatepass")))
    return (np.concatenate([mix(one), hash_windows(one, 2)]) % np.uint64(buckets)).astype(np.int64)


def fit_log_ratio(docs: DataFrame, trusted: Column, buckets: int = BUCKETS) -> np.ndarray:
    """Log-likelihood ratio of each bucket, trusted part against all of ``docs``.

    ``docs`` needs a column ``text``; ``trusted`` says which rows belong to
    the target.  Each task counts its own rows, so the shuffle and the
    driver see at most one row per bucket and task, and ``buckets`` rows.
    """

    def tally(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((2, buckets), dtype=np.int64)
        for frame in frames:
            for text, good in zip(frame["text"], frame["good"]):
                found = ngram_buckets(text, buckets)
                np.add.at(counts[0], found, 1)
                if good:
                    np.add.at(counts[1], found, 1)
        used = np.flatnonzero(counts[0])
        yield pd.DataFrame({"bucket": used, "corpus": counts[0][used], "target": counts[1][used]})

    rows = (
        docs.select("text", F.coalesce(trusted, F.lit(False)).alias("good"))
        .mapInPandas(tally, "bucket long, corpus long, target long")
        .groupBy("bucket")
        .agg(F.sum("corpus").alias("corpus"), F.sum("target").alias("target"))
        .toPandas()
    )
    corpus, target = np.zeros(buckets), np.zeros(buckets)
    corpus[rows["bucket"]], target[rows["bucket"]] = rows["corpus"], rows["target"]
    if not target.any():
        return target
    # One n-gram more on both sides: buckets that are rarely seen say little.
    expected = corpus * (target.sum() / corpus.sum())
    return np.log((target + 1) / (expected + 1))


def base_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their code points, symbols, repeated lines, repeated words."""
    words = words_of(text)
    if not words:
        return 0, 0, sum(map((text or "").count, _SYMBOLS)), 0, 0
    lines = [x for x in text.split("\n") if x.strip(_SPACES)]
    windows = hash_windows(hash_words(words), WINDOW)
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[which] > 1) if len(windows) else np.empty(0, dtype=np.int64)
    return (
        len(words),
        len(text) - sum(map(text.count, _SPACES)),
        sum(map(text.count, _SYMBOLS)),
        len(lines) - len(set(lines)),
        int(covered(starts, WINDOW, len(words)).sum()) if len(starts) else 0,
    )


def quality_of(text: Column, log_ratio: np.ndarray, threshold: float = THRESHOLD) -> Column:
    """A struct of the columns in ``REPORT`` for each text."""

    def judge(text: str | None) -> tuple:
        counts = base_counts(text)
        found = ngram_buckets(text, len(log_ratio))
        score = float(log_ratio[found].mean()) if len(found) else None
        failed = counts[0] < MIN_WORDS or 100 * counts[4] > MAX_REPEAT_PERCENT * counts[0]
        return *counts, failed, not failed and score is not None and score >= threshold, score

    names = [x.split()[0] for x in REPORT.split(", ")]

    @F.pandas_udf(REPORT)
    def report(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([judge(x) for x in texts], columns=names)

    return report(text)


def with_quality(docs: DataFrame, trusted_ids: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` (doc_id, text, any others) with a struct column ``quality``.

    ``trusted_ids`` holds the doc_id of the trusted documents; repeated and
    null ids in it change nothing.
    """
    good = trusted_ids.select(F.col("doc_id").alias("_trusted")).where("_trusted IS NOT NULL").distinct()
    # Labels grow with the documents, so they are joined alike at every size.
    marked = docs.select("doc_id", "text").join(good.hint("merge"), F.col("doc_id") == F.col("_trusted"), "left")
    log_ratio = fit_log_ratio(marked, F.col("_trusted").isNotNull())
    return docs.withColumn("quality", quality_of(F.col("text"), log_ratio, threshold))


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Ids of documents that people marked as good and not toxic."""
    return labels.where("quality = 1 AND coalesce(toxic, 0) = 0").select("doc_id")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The counts, score and verdict of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    trusted = trusted_documents(spark.read.parquet(f"{folder}/labels.parquet"))
    return with_quality(docs, trusted).select("doc_id", "quality.*")
