"""Vectors as short codes: one byte for each of four parts.

Every part of a vector is replaced by the nearest entry of that part's
codebook.  The nearest entry is found by walking lists: each entry has a list
of all others by distance from it.  A search stands at the best entry so far
and reads that entry's list; when it meets a better one, it goes on in that
one's list.  Entries further than twice the present distance cannot be better,
so the search ends there.  Many vectors stand at the same entry and are
compared with a stretch of its list at once.

Codebooks are fitted in rounds.  A task adds up the vectors of each entry, and
only these sums leave it.

Components x become floor(1024 * x), so all distances and sums are whole
numbers and no result depends on how rows are dealt.  Components beyond 1024 in
size count as 1024.  Left out are vectors that are null or empty, hold null or
non-finite components, cannot be cut into equal parts, or differ in length from
the one with the smallest id.  Ties go to the lower entry.  Where there are
fewer vectors than entries, the codebooks have as many entries as vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import new_work_path
from tillroll.sources.tables import materialize

SCALE = 1024
STRETCH = 64  # entries of a list read at once
TOGETHER = 16384  # vectors searched at once


class Codebook:
    """Entries of one part with the list of neighbours of each."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries.astype(float)
        self.squares = (self.entries**2).sum(axis=1)
        gaps = self.distances(self.entries, self.squares, np.arange(len(entries)))
        self.neighbours = np.argsort(gaps, axis=1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.neighbours, axis=1)

    def distances(self, vectors: np.ndarray, squares: np.ndarray, some: np.ndarray) -> np.ndarray:
        """Squared distances of ``vectors`` from ``some`` entries."""
        return squares[:, None] - 2 * (vectors @ self.entries[some].T) + self.squares[some]

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each vector and its squared distance."""
        vectors = vectors.astype(float)
        squares, size = (vectors**2).sum(axis=1), len(self.entries)
        at = np.zeros(len(vectors), dtype=np.int64)
        best = self.distances(vectors, squares, at[:1])[:, 0] if len(vectors) else squares
        seen = np.zeros((len(vectors), size), dtype=bool)
        seen[:, 0] = True
        searching = np.arange(len(vectors))
        while len(searching):
            searching = searching[np.argsort(at[searching], kind="stable")]
            moved = [searching[:0]]
            for rows in np.split(searching, np.flatnonzero(np.diff(at[searching])) + 1):
                entry = at[rows[0]]
                for start in range(0, size, STRETCH):
                    rows = rows[self.gaps[entry, start] <= 4 * best[rows]]
                    if not len(rows):
                        break
                    some = self.neighbours[entry, start : start + STRETCH]
                    fresh = ~seen[np.ix_(rows, some)]
                    if not fresh.any():
                        continue
                    seen[np.ix_(rows, some)] = True
                    far = np.where(fresh, self.distances(vectors[rows], squares[rows], some), np.inf)
                    least = far.min(axis=1)
                    lowest = np.where(far == least[:, None], some, size).min(axis=1)
                    better = (least < best[rows]) | ((least == best[rows]) & (lowest < at[rows]))
                    up, rows = rows[better], rows[~better]
                    best[up], at[up] = least[better], lowest[better]
                    moved.append(up)
            searching = np.concatenate(moved)
        return at, best.astype(np.int64)


def _whole(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_list()).astype(float)
    return np.floor(np.clip(rows, -SCALE, SCALE) * SCALE)


def _batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for start in range(0, len(frame), TOGETHER):
            yield frame.iloc[start : start + TOGETHER]


def usable(vectors: DataFrame, parts: int) -> DataFrame:
    """Rows of ``vectors`` (vec_id, embedding) that can be coded together."""
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    length = F.size("embedding")
    rows = vectors.where((length > 0) & (length % parts == 0)).where(whole)
    first = rows.orderBy(F.asc_nulls_last("vec_id"), "embedding").select(length.alias("n")).first()
    return rows.where(length == (first.n if first else 0))


def fit_codebooks(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> np.ndarray:
    """Codebooks as whole numbers [part, entry, component], from ``usable``
    vectors; they start as the parts of the vectors with the smallest ids."""
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).select("embedding").toPandas()
    if first.empty:
        return np.empty((parts, 0, 0), dtype=np.int64)
    start = _whole(first["embedding"]).astype(np.int64)
    books = np.stack(np.split(start, parts, axis=1))
    width = books.shape[2]
    sums = [f"s{i}" for i in range(width)]
    schema = "part int, entry int, n long, " + ", ".join(f"{s} long" for s in sums)

    for _ in range(rounds):

        def add_up(frames: Iterator[pd.DataFrame], books: np.ndarray = books) -> Iterator[pd.DataFrame]:
            coders = [Codebook(book) for book in books]
            totals = np.zeros((parts, books.shape[1], 1 + width), dtype=np.int64)
            for frame in _batches(frames):
                for coder, total, part in zip(coders, totals, np.split(_whole(frame["embedding"]), parts, axis=1)):
                    at, _ = coder.nearest(part)
                    order = np.argsort(at, kind="stable")
                    starts = np.flatnonzero(np.diff(at[order], prepend=-1))
                    counted = np.column_stack([np.ones(len(part)), part]).astype(np.int64)
                    total[at[order][starts]] += np.add.reduceat(counted[order], starts)
            part, entry = np.nonzero(totals[:, :, 0])
            keys = pd.DataFrame({"part": part, "entry": entry})
            yield pd.concat([keys, pd.DataFrame(totals[part, entry], columns=["n", *sums])], axis=1)

        added = vectors.select("embedding").mapInPandas(add_up, schema)
        rows = added.groupBy("part", "entry").agg(*[F.sum(c).alias(c) for c in ("n", *sums)]).toPandas()
        books = books.copy()
        books[rows["part"], rows["entry"]] = rows[sums].to_numpy() // rows[["n"]].to_numpy()
    return books


def coded(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vectors`` with ``embedding`` replaced by ``code``, a byte for each
    part, and ``error``, the squared distance from what the code stands for."""

    @F.pandas_udf("code binary, error long")
    def code(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coders = [Codebook(book) for book in books]
        for batch in batches:
            codes, errors = [], []
            for start in range(0, len(batch), TOGETHER):
                whole = _whole(batch.iloc[start : start + TOGETHER])
                found = [coder.nearest(part) for coder, part in zip(coders, np.split(whole, len(books), axis=1))]
                codes += [row.tobytes() for row in np.column_stack([at for at, _ in found]).astype(np.uint8)]
                errors.append(sum(error for _, error in found))
            yield pd.DataFrame({"code": codes, "error": np.concatenate(errors) if errors else []})

    others = [c for c in vectors.columns if c not in ("embedding", "code", "error")]
    return vectors.select(*others, code("embedding").alias("coded")).select(*others, "coded.*")


def code_report(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every vector, the error of all vectors with the same
    label, and a checksum of the codebooks."""
    vectors = usable(spark.read.parquet(f"{folder}/embeddings.parquet"), 4).select("vec_id", "embedding", "label")
    books = fit_codebooks(vectors)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    codes = materialize(coded(vectors, books), new_work_path(spark, "vector_codes"))
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
