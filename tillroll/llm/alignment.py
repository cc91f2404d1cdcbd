"""How two tokenizers cut the same texts, and which of their ids go together.

A text is encoded whole by both, with a space before it.  Places where tokens
of both end and both next tokens begin with a space split it into windows, most
of them one word long.  A window is known by its ids, and each distinct one is
aligned once.  Two tokens are linked when they share bytes.

Texts are worked through in blocks of bounded size.  A block leaves one row for
each distinct pair of linked ids, with its count, and one that tells which
windows hold which pair; the counts of the whole corpus are joined to the pairs
and handed back to the block, so no table of all pairs is held anywhere.

A text that is null or empty, or that the tokens of either tokenizer do not
spell out byte for byte, has no tokens.  Rows that repeat an id are kept apart.
"""

from __future__ import annotations

import hashlib
import json
import os
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillroll.llm.bpe import SPLIT
from tillroll.llm.by_word import keys_of, spelled
from tillroll.session import new_work_path
from tillroll.sources.tables import materialize

BLOCK = 1 << 23  # characters of text after which a block ends
KNOWN = 400_000  # distinct words remembered by a worker

_COUNTS = "doc_id long, n_a long, n_b long, n_groups long"
_STORED = f"block long, {_COUNTS}, groups_sha256 string, windows binary, sizes binary, pair int, a int, b int, n long"
_RESULT = f"{_COUNTS}, n_links long, n_best long, count_sum long, groups_sha256 string"


def byte_level_spelling(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of every token of a byte-level tokenizer."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes written as their own character
    hidden = [b for b in range(256) if b not in shown]
    value = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    entries = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    return [bytes(value[c] for c in entry) for entry in entries]


def _by_rank(tokenizer: Tokenizer) -> Encoding | None:
    """The same encoding by ranks, which is faster; none if the tokenizer's ids
    are not in the order of its merges."""
    model = json.loads(tokenizer.to_str())["model"]
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged) or min(merged, default=256) < 256:
        return None
    spelling = byte_level_spelling(tokenizer)
    known = sorted(model["vocab"].values())
    ranks = {spelling[i]: i for i in known}
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    ranks = {x: i for x, i in ranks.items() if x.decode("utf-8", "replace") not in special}
    return Encoding("by rank", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def piece_spelling(pieces: SentencePieceProcessor) -> list[bytes]:
    """The bytes of every piece."""
    names = map(pieces.id_to_piece, range(len(pieces)))
    return [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]


class Side:
    """What is known of one tokenizer's tokens, by id."""

    def __init__(self, spelling: list[bytes]):
        self.spelling = spelling
        self.lengths = np.array([len(x) for x in spelling], dtype=np.int64)
        self.spaced = np.array([x.startswith(b" ") for x in spelling])


class Words(dict):
    """Words by number; ``fresh`` lists those that were met for the first time."""

    def __init__(self) -> None:
        super().__init__()
        self.fresh: list[str] = []

    def __missing__(self, word: str) -> int:
        self.fresh.append(word)
        self[word] = number = len(self)
        return number


class Pair:
    """Two tokenizers: a byte-level BPE and one of pieces."""

    def __init__(self, vocabulary: str, model: bytes):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        if not isinstance(self.tokenizer.pre_tokenizer, ByteLevel) or self.tokenizer.normalizer is not None:
            raise ValueError("a byte-level BPE tokenizer without a normalizer is needed")
        self.tokenizer.encode_special_tokens = True
        self.ranked = _by_rank(self.tokenizer)
        self.pieces = SentencePieceProcessor(model_proto=model)
        self.a, self.b = Side(byte_level_spelling(self.tokenizer)), Side(piece_spelling(self.pieces))
        self.lone_space = self.pieces.piece_to_id("▁")
        # Ids as text, each with what follows it: within a group, or at its end.
        self.names = [f"{i}{mark}" for side, end in ((self.a, "|"), (self.b, ";")) for i in range(len(side.spelling)) for mark in (",", end)]
        self.forget()

    def forget(self) -> None:
        self.words = Words()
        self.ids_a: list[bytes | None] = []
        self.ids_b: list[bytes | None] = []

    def encode(self, text: str) -> tuple[bytes, bytes] | None:
        """Ids of ``text`` after a space, by both, as 32-bit numbers; each
        distinct word is encoded once."""
        if len(self.words) > KNOWN:
            self.forget()
        numbers = array("I", map(self.words.__getitem__, keys_of(" " + text)))
        for start in range(0, len(self.words.fresh), 1000):
            self._learn(self.words.fresh[start : start + 1000])
        self.words.fresh.clear()
        try:
            return b"".join(map(self.ids_a.__getitem__, numbers)), b"".join(map(self.ids_b.__getitem__, numbers))
        except TypeError:  # a word that is not spelled out
            return None

    def _learn(self, words: list[str]) -> None:
        wholes = [spelled(w) for w in words]
        # Words begin where the tokenizer cuts, so it can read them in one go.
        text = "".join(wholes)
        a = self.ranked.encode_ordinary(text) if self.ranked else self.tokenizer.encode(text, add_special_tokens=False).ids
        a = np.array(a, dtype=np.uint32)
        encoded = self.pieces.encode([w[1:] for w in wholes], num_threads=1)
        of_b = [ids or [self.lone_space] * len(whole) for ids, whole in zip(encoded, wholes)]
        b = np.fromiter(chain.from_iterable(of_b), dtype=np.uint32)
        ends_a = np.searchsorted(np.cumsum(self.a.lengths[a]), np.cumsum([len(w.encode()) for w in wholes]), side="right")
        for ids, known, ends in ((a, self.ids_a, ends_a), (b, self.ids_b, np.cumsum([len(x) for x in of_b]))):
            held, cuts = ids.tobytes(), [0, *(4 * ends).tolist()]
            known.extend(map(held.__getitem__, map(slice, cuts, cuts[1:])))
        if b"".join([self.b.spelling[i] for i in b.tolist()]) != text.encode():
            first = len(self.ids_b) - len(words)
            for number, (whole, ids) in enumerate(zip(wholes, of_b), first):
                if b"".join([self.b.spelling[i] for i in ids]) != whole.encode():
                    self.ids_a[number] = self.ids_b[number] = None

    def windows(self, a: bytes, b: bytes) -> Iterator[tuple[bytes, bytes]]:
        """The ids of both sides between shared ends before spaced tokens."""
        ids = [np.frombuffer(x, dtype=np.uint32) for x in (a, b)]
        ends = [np.cumsum(side.lengths[x]) for side, x in zip((self.a, self.b), ids)]
        marks = [np.flatnonzero(side.spaced[x[1:]]) for side, x in zip((self.a, self.b), ids)]
        _, in_a, in_b = np.intersect1d(ends[0][marks[0]], ends[1][marks[1]], assume_unique=True, return_indices=True)
        cuts = [[0, *(4 * (mark[at] + 1)).tolist(), len(x)] for mark, at, x in zip(marks, (in_a, in_b), (a, b))]
        of_a, of_b = (map(x.__getitem__, map(slice, cut, cut[1:])) for x, cut in zip((a, b), cuts))
        return zip(of_a, of_b)

    def align(self, windows: list[tuple[bytes, bytes]]) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """Linked id pairs (a << 32 | b) of all ``windows``, the number of the
        window that holds each, and the groups of every window as text."""
        a, b = (np.frombuffer(b"".join(x), dtype=np.uint32).astype(np.int64) for x in zip(*windows))
        ends_a, ends_b = np.cumsum(self.a.lengths[a]), np.cumsum(self.b.lengths[b])
        # Between two neighbouring ends lies a stretch that one token of each
        # side covers, and no two stretches have the same two tokens.
        ends = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")  # merges two sorted runs
        ends = ends[np.diff(ends, prepend=0) > 0]
        in_a, in_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
        shared = (ends_a[in_a] == ends) & (ends_b[in_b] == ends)
        last_a, last_b = np.zeros(len(a), dtype=bool), np.zeros(len(b), dtype=bool)
        last_a[in_a[shared]] = last_b[in_b[shared]] = True

        # A group's tokens of a come first, then its tokens of b.
        before_b = np.concatenate([[0], in_b[shared] + 1])[np.cumsum(last_a) - last_a]
        before_a = (in_a[shared] + 1)[np.cumsum(last_b) - last_b]
        names = np.empty(len(a) + len(b), dtype=np.int64)
        names[np.arange(len(a)) + before_b] = 2 * a + last_a
        names[np.arange(len(b)) + before_a] = 2 * (len(self.a.spelling) + b) + last_b
        texts = [self.names[i] for i in names.tolist()]
        sizes = np.array([(len(x), len(y)) for x, y in windows]) // 4
        cuts = np.cumsum(sizes.sum(axis=1)).tolist()
        groups = ["".join(texts[i:j]) for i, j in zip([0, *cuts], cuts)]
        window = np.searchsorted(ends_a[np.cumsum(sizes[:, 0]) - 1], ends).astype(np.uint32)
        return a[in_a] << 32 | b[in_b], window, groups


@lru_cache(maxsize=1)
def pair_for(vocabulary: str, model: bytes) -> Pair:
    """One pair per worker process."""
    return Pair(vocabulary, model)


class Block:
    """Rows for some texts and for the id pairs in them."""

    def __init__(self, pair: Pair, number: int):
        self.pair, self.number, self.size = pair, number, 0
        self.windows: dict[tuple[bytes, bytes], int] = defaultdict(count().__next__)
        self.texts: list[tuple[int | None, int, int, array]] = []

    def add(self, doc_id: int | None, text: str | None) -> None:
        ids = (self.pair.encode(text) if text else None) or (b"", b"")
        places = array("I", map(self.windows.__getitem__, self.pair.windows(*ids)) if ids[0] else [])
        self.texts.append((doc_id, len(ids[0]) // 4, len(ids[1]) // 4, places))
        self.size += len(text or "")

    def tables(self) -> Iterator[pd.DataFrame]:
        """The rows of the texts, then those of the id pairs."""
        groups: list[str] = []
        if self.windows:
            pairs, window, groups = self.pair.align(list(self.windows))
            times = np.bincount(np.frombuffer(b"".join(x[-1] for x in self.texts), dtype=np.uint32), minlength=len(groups))
            order = np.argsort(pairs, kind="stable")
            pairs, window = pairs[order], window[order]
            starts = np.flatnonzero(np.diff(pairs, prepend=-1))
            rows = {"pair": range(len(starts)), "a": pairs[starts] >> 32, "b": pairs[starts] & 0xFFFFFFFF}
            yield self._table({**rows, "n": np.add.reduceat(times[window], starts)})
            sizes = np.diff(starts, append=len(window)).astype(np.uint32)
            yield self._table({"windows": [window.tobytes()], "sizes": [sizes.tobytes()]})
        texts = []
        for doc_id, n_a, n_b, places in self.texts:
            joined = "".join(map(groups.__getitem__, places))[:-1]
            digest = hashlib.sha256(joined.encode()).hexdigest() if joined else ""
            texts.append((doc_id, n_a, n_b, joined.count("|"), digest, places.tobytes()))
        yield self._table(pd.DataFrame(texts, columns=["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "windows"]))

    def _table(self, columns: dict | pd.DataFrame) -> pd.DataFrame:
        names = [c.split()[0] for c in _STORED.split(", ")]
        return pd.DataFrame(columns).assign(block=self.number, **dict.fromkeys([n for n in names[1:] if n not in columns]))[names]


def _rated(rows: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
    """Counts of a block's texts from the corpus counts of its id pairs."""
    sheet = rows[rows["sizes"].notna()]
    held, sizes = (np.frombuffer(b"".join(sheet[c]), dtype=np.uint32) for c in ("windows", "sizes"))
    n_windows = int(held.max()) + 1 if len(held) else 0
    added = {"n_links": np.bincount(held, minlength=n_windows)}
    pairs = pairs.sort_values("pair")
    for name, column in (("n_best", "best"), ("count_sum", "total")):
        added[name] = np.zeros(n_windows, dtype=np.int64)
        np.add.at(added[name], held, np.repeat(pairs[column].to_numpy(dtype=np.int64), sizes))
    docs = rows[rows["sizes"].isna()]
    used = [np.frombuffer(x, dtype=np.uint32) for x in docs["windows"]]
    docs = docs.assign(**{name: [int(of_window[x].sum()) for x in used] for name, of_window in added.items()})
    return docs[["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]]


def aligned_tokens(docs: DataFrame, vocabulary: str, model: bytes) -> DataFrame:
    """For every text of ``docs`` (doc_id, text): its tokens by both
    tokenizers, groups between shared ends, links, links whose id pair is the
    most frequent one of its second id in the corpus (ties included), the
    corpus counts of all links added up, and a checksum of the groups."""

    def align(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pair = pair_for(vocabulary, model)
        number = TaskContext.get().partitionId() << 32
        block = Block(pair, number)
        for frame in frames:
            for doc_id, text in zip(frame["doc_id"].astype(object), frame["text"]):
                block.add(None if pd.isna(doc_id) else int(doc_id), text)
                if block.size >= BLOCK:
                    yield from block.tables()
                    number += 1
                    block = Block(pair, number)
        yield from block.tables()

    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(align, _STORED)
    path = new_work_path(docs.sparkSession, "aligned_tokens")
    texts = materialize(rows, path).where("a IS NULL").drop("pair", "a", "b", "n")
    pairs = docs.sparkSession.read.parquet(path).where("a IS NOT NULL").select("block", "pair", "a", "b", "n")
    counts = pairs.groupBy("a", "b").agg(F.sum("n").alias("total"))
    highest = counts.groupBy("b").agg(F.max("total").alias("highest"))
    rated = counts.join(highest, "b").select("a", "b", "total", (F.col("total") == F.col("highest")).alias("best"))
    back = pairs.join(rated, ["a", "b"]).select("block", "pair", "total", "best")
    return texts.groupBy("block").cogroup(back.groupBy("block")).applyInPandas(_rated, _RESULT)


def alignment_report(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens, links and groups of all documents under a byte-level and a
    piece tokenizer; ``tokenizers`` is their folder (default:
    ``TOKENIZER_DIR``)."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(tokenizers, "byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    with open(os.path.join(tokenizers, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return aligned_tokens(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary, model)
