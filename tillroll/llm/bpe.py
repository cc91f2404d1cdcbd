"""Byte-level BPE by replaying the merges over all distinct words at once.

The distinct new pieces of many texts are laid out side by side.  An index from
token pair to positions lists where each merge applies; merges are taken in
order of rank, and after each only the pairs next to a merged position are
looked up and filed anew.  A piece meets its merges in the same order as if it
were encoded alone, so the ids are those of any other byte-level BPE encoder.

A null text counts as empty and has no ids.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.by_word import keys_of, spelled

# How texts are split before they are encoded; part of the vocabulary's format.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = np.iinfo(np.int32).max
STRETCH = 6_000_000  # characters of text whose new words are merged together
KNOWN_WORDS = 250_000  # words remembered by a worker


def _distinct(places: np.ndarray) -> np.ndarray:
    places = np.sort(places)
    return places[np.diff(places, prepend=-1) > 0]


def _ranks(vocabulary: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}


@lru_cache(maxsize=1)
def spelling_for(vocabulary: bytes) -> list[bytes]:
    """The bytes of every token; decoding needs nothing else."""
    ranks = _ranks(vocabulary)
    spelling = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        spelling[rank] = token
    return spelling


class Merges:
    """A vocabulary given as lines of a base64 token and its rank, which is
    also its id."""

    def __init__(self, vocabulary: bytes, split: str = SPLIT):
        ranks = _ranks(vocabulary)
        self.ranks, self.split = ranks, regex.compile(split)
        self.known: dict[str, bytes] = {}
        self.size = max(ranks.values()) + 1
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        pairs = sorted(
            (ranks[token[:at]] * self.size + ranks[token[at:]], rank)
            for token, rank in ranks.items()
            for at in range(1, len(token))
            if token[:at] in ranks and token[at:] in ranks
        )
        self.pairs = np.array([p for p, _ in pairs] + [np.iinfo(np.int64).max], dtype=np.int64)
        self.merged = np.array([r for _, r in pairs] + [NONE], dtype=np.int32)
        # Tokens whose own merges all come later: wherever such a token arises,
        # it can be merged everywhere at once.
        self.calm = np.ones(self.size, dtype=bool)
        for token in np.divmod(self.pairs[:-1], self.size):
            self.calm[token[self.merged[:-1] < token]] = False

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair merges to, ``NONE`` where it does not."""
        wanted = left * self.size + right
        at = np.searchsorted(self.pairs, wanted)
        return np.where(self.pairs[at] == wanted, self.merged[at], NONE)

    def replay(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each (non-empty) piece, as 32-bit numbers."""
        if not pieces:
            return []
        token = self.of_byte[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        sizes = np.array([len(p) for p in pieces])
        ends, n = np.cumsum(sizes), len(token)
        piece = np.repeat(np.arange(len(pieces)), sizes)
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        after[ends - 1], before[ends - sizes] = n, n  # n: no neighbour
        token, after, before = np.append(token, -1), np.append(after, n), np.append(before, n)
        rank = np.full(n + 1, NONE, dtype=np.int32)
        alive = np.ones(n + 1, dtype=bool)
        index: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []

        def file(at: np.ndarray) -> None:
            """Note under which pair each position now stands."""
            following = after[at]
            found = np.where(following < n, self.rank_of(token[at], token[following]), NONE)
            rank[at] = found
            at, found = at[found < NONE], found[found < NONE]
            order = np.argsort(found, kind="stable")
            at, found = at[order], found[order]
            cuts = np.flatnonzero(np.diff(found)) + 1
            edges = [0, *cuts.tolist(), len(found)]
            for r, start, end in zip(found[edges[:-1]].tolist() if len(found) else (), edges, edges[1:]):
                if r not in index:
                    index[r] = []
                    heapq.heappush(queue, r)
                index[r].append(at[start:end])

        file(np.arange(n))
        while queue:
            r = heapq.heappop(queue)
            listed = index.pop(r)
            at = np.concatenate(listed)
            at = _distinct(at[rank[at] == r])
            if self.calm[r]:
                overlaps = at[1:] == after[at[:-1]]
                if overlaps.any():  # of such places, every other one, from the left
                    number = np.arange(len(at))
                    starts = np.where(np.append(False, overlaps), 0, number)
                    at = at[(number - np.maximum.accumulate(starts)) % 2 == 0]
            else:
                first = np.ones(len(at), dtype=bool)
                first[1:] = piece[at[1:]] != piece[at[:-1]]
                if not first.all():  # only the leftmost of a piece is next; the others wait
                    index[r] = [at[~first]]
                    heapq.heappush(queue, r)
                    at = at[first]
            if not len(at):
                continue
            gone = after[at]
            token[at], rank[gone], alive[gone] = r, NONE, False
            after[at] = after[gone]
            before[after[at]] = at
            touched = _distinct(np.concatenate([at, before[at]]))
            file(touched[touched < n])
        left = np.flatnonzero(alive[:n])
        ids = token[left].astype(np.int32).tobytes()
        edges = (4 * np.searchsorted(left, ends)).tolist()
        return [ids[start:end] for start, end in zip([0, *edges], edges)]

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text as 32-bit numbers.  Merges are replayed for all
        words that are new in a stretch of texts; known ones are looked up."""
        stretch, size = [], 0
        for text in texts:
            stretch.append(text)
            size += len(text)
            if size > STRETCH:
                yield from self._encode_stretch(stretch)
                stretch, size = [], 0
        yield from self._encode_stretch(stretch)

    def _encode_stretch(self, texts: list[str]) -> Iterator[np.ndarray]:
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        fresh: set[str] = set()
        for text in texts:
            fresh.update(keys_of(text))
        fresh.difference_update(self.known)
        parts = {key: [p.encode() for p in self.split.findall(spelled(key))] for key in fresh}
        pieces = list(set().union(*parts.values()))
        ids = dict(zip(pieces, self.replay(pieces)))
        self.known.update((key, b"".join([ids[p] for p in found])) for key, found in parts.items())
        for text in texts:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, keys_of(text))), dtype=np.int32)


@lru_cache(maxsize=1)
def merges_for(vocabulary: bytes) -> Merges:
    """One table per worker process."""
    return Merges(vocabulary)


def encode_batches(batches: Iterator[pa.Array], merges: Merges) -> Iterator[pa.Array]:
    """Arrays of ids for the texts of one task.  Its words are forgotten at the
    end, as the process may do other work next."""
    for texts in batches:
        rows = list(merges.encode([x or "" for x in texts.to_pylist()]))
        ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
        yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*rows, np.empty(0, np.int32)])))
    merges.known.clear()


def token_ids(text: Column, vocabulary: bytes) -> Column:
    """The ids of each text as an array."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from encode_batches(batches, merges_for(vocabulary))

    # Without this mark, Spark encodes anew for every use of the ids.
    return encode.asNondeterministic()(text)


def decoded(ids: Column, vocabulary: bytes) -> Column:
    """The bytes that arrays of ids stand for; empty for null."""

    @F.arrow_udf("binary")
    def decode(rows: pa.Array) -> pa.Array:
        spelling = spelling_for(vocabulary)
        found = (x.values.to_numpy().tolist() if x.is_valid else [] for x in rows)
        return pa.array([b"".join(map(spelling.__getitem__, ids)) for ids in found], pa.binary())

    return decode(ids)


def read_vocabulary(folder: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> bytes:
    """A vocabulary file from ``folder`` (default: ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def bpe_report(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    vocabulary = read_vocabulary(tokenizers)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = docs.select("doc_id", token_ids(F.col("text"), vocabulary).alias("ids"))
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2(decoded(F.col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )
