"""Passages that already appeared in an earlier document, found by seeds.

A passage is a repeat when at least ``LENGTH`` (13) neighbouring words of it
also stand, in the same order, in a document with a smaller id.

1. Seeds.  In every 13-word window the five-word group with the smallest hash
   is its anchor.  Equal windows have equal anchors, and about one word in
   five starts one, so looking for anchors that several documents have finds
   every repeat at a fifth of the cost.
2. Anchors of more than one document set bits in a table of bounded size.
3. Extension.  From an anchor that is marked there, the text is extended to
   both sides, one word at a time, to all windows anchored at it.  A window's
   hash is compared with the smallest id that has the same window, so a
   passage shared by thousands of documents costs one comparison each, not
   one for each pair.  Neighbouring matches join into the maximal repeat.

The bit table only spares work: where it is too small for a corpus, more
windows are compared and the result is the same.  A null text has no words.
Rows without a doc_id take no part in comparisons and stay whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.words import covered, hash_windows, hash_words, words_of
from tillroll.session import new_work_path
from tillroll.sources.tables import materialize

LENGTH = 13
SEED = 5
BITS_PER_ANCHOR = 32
MOST_BITS = 1 << 29
_PAGE = 8 * 4096  # bits in one value of bitmap_construct_agg


def anchors_of(hashes: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all seed groups, and for each window which of them anchors it."""
    groups = hash_windows(hashes, SEED)
    span = length - SEED + 1
    if len(groups) < span:
        return groups, np.empty(0, dtype=np.int64)
    views = np.lib.stride_tricks.sliding_window_view(groups, span)
    return groups, views.argmin(axis=1) + np.arange(len(views))


def _emit(docs: DataFrame, name: str, pick: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """(doc_id, ``name``) for the distinct hashes that ``pick`` finds in a text."""

    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part in range(0, len(frame), 500):
                some = frame.iloc[part : part + 500]
                found = [np.unique(pick(hash_words(words_of(x)))) for x in some["text"]]
                ids = np.repeat(some["doc_id"].to_numpy(), [len(x) for x in found])
                yield pd.DataFrame({"doc_id": ids, name: np.concatenate(found).view(np.int64)})

    known = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    return known.mapInPandas(rows, f"doc_id long, {name} long")


def _bit_table(shared: DataFrame) -> np.ndarray:
    """A packed table with the bit of every anchor in ``shared`` set; its
    size follows their number up to ``MOST_BITS``."""
    bits = 1 << max(20, int(BITS_PER_ANCHOR * shared.count()).bit_length())
    bits = min(bits, MOST_BITS)
    place = F.col("anchor").bitwiseAND(bits - 1) + 1
    pages = (
        shared.select(F.bitmap_bucket_number(place).alias("page"), F.bitmap_bit_position(place).alias("bit"))
        .repartition("page")
        .groupBy("page")
        .agg(F.bitmap_construct_agg("bit").alias("bits"))
    )
    table = np.zeros((bits // _PAGE, _PAGE // 8), dtype=np.uint8)
    for page, values in pages.toLocalIterator():
        table[page - 1] = np.frombuffer(values, dtype=np.uint8)
    return table.reshape(-1)


def repeated_windows(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, windows): hashes of the windows that a smaller id also has."""
    spark = docs.sparkSession

    def seeds(hashes: np.ndarray) -> np.ndarray:
        groups, at = anchors_of(hashes, length)
        return groups[np.unique(at)]

    ends = [F.min("doc_id").alias("first"), F.max("doc_id").alias("last")]
    shared = _emit(docs, "anchor", seeds).groupBy("anchor").agg(*ends).where("first < last").select("anchor")
    table = _bit_table(materialize(shared, new_work_path(spark, "anchors")))
    mask = np.uint64(8 * len(table) - 1)

    def extended(hashes: np.ndarray) -> np.ndarray:
        groups, at = anchors_of(hashes, length)
        place = groups & mask
        marked = (table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1
        return hash_windows(hashes, length)[marked[at] == 1]

    windows = _emit(docs, "window", extended)
    known = windows.groupBy("window").agg(*ends).where("first < last").select("window", "first")
    later = windows.join(known, "window").where("first < doc_id")
    return later.groupBy("doc_id").agg(F.collect_list("window").alias("windows"))


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with a struct column ``repeats``: n_words, n_removed, the kept
    words joined by single spaces, and the removed runs of words as
    [start, end) pairs."""

    def cut(text: str | None, windows: np.ndarray | None) -> tuple:
        words = words_of(text)
        if windows is None or len(words) < length:
            return len(words), 0, b" ".join(words).decode("utf-8", "surrogatepass"), []
        hit = np.isin(hash_windows(hash_words(words), length).view(np.int64), windows)
        gone = covered(np.flatnonzero(hit), length, len(words))
        edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2)
        kept = b" ".join([w for w, g in zip(words, gone.tolist()) if not g])
        return len(words), int(gone.sum()), kept.decode("utf-8", "surrogatepass"), edges.tolist()

    kind = "n_words long, n_removed long, kept_text string, removed array<array<long>>"

    @F.pandas_udf(kind)
    def apply(texts: pd.Series, windows: pd.Series) -> pd.DataFrame:
        names = [x.split()[0] for x in kind.split(", ")]
        return pd.DataFrame([cut(x, w) for x, w in zip(texts, windows)], columns=names)

    found = repeated_windows(docs, length)
    joined = docs.join(found, docs["doc_id"] == found["doc_id"], "left")
    others = [docs[c] for c in docs.columns if c != "repeats"]
    return joined.select(*others, apply(docs["text"], found["windows"]).alias("repeats"))


def repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier ones, and a digest of the rest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return without_repeats(docs).select(
        "doc_id", "repeats.n_words", "repeats.n_removed", F.sha2("repeats.kept_text", 256).alias("kept_sha256")
    )
