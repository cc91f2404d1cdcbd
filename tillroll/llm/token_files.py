"""Token ids of a corpus in compact files, in order of doc_id.

Texts are encoded once and their ids stored.  The counts of all ids in the
corpus give one Huffman code, and the ids are written with it as blocks.  A
file set is a folder with two Parquet tables:

* ``code``: the code length of every id.
* ``blocks``: a row per document with its bits, its number of ids, the number
  of ids before it in its shard, and checkpoints: the bits at which every
  128th id starts.

Shards follow one another in order of doc_id (null first), and so do the
blocks in a shard; each block can be decoded alone, from any checkpoint.
Every document ends with the id ``END``.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillroll.llm.by_word import keys_of, spelled
from tillroll.llm.huffman import STRIDE, Code, code_lengths
from tillroll.session import new_work_path
from tillroll.sources.tables import write_table

END = 0
KNOWN_WORDS = 200_000
TEXTS_TOGETHER = 500
BLOCK = "shard int, doc_id long, bits binary, checkpoints array<long>, n_tokens long, before long"

# The letters, numbers and spaces before U+0100, and how a byte-level tokenizer
# cuts texts of such characters and writes them.
_L, _N, _S = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼½¾", "\t-\r \x85\xa0"
_PARTS = re.compile(f" ?[{_L}]+|'(?:[sdmt]|ll|ve|re)| ?[{_N}]+| ?[^{_S}{_L}{_N}]+|[{_S}]+(?![^{_S}])|[{_S}]+")
_WRITTEN = {c: "".join(x for x, _ in ByteLevel(False, use_regex=False).pre_tokenize_str(chr(c))) for c in range(256)}


class Parts(dict):
    """The ids of the parts of texts in Latin letters, as bytes.  There are
    fewer of them than words, which may have punctuation at their ends."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenize = tokenizer.model.tokenize
        self.earlier: dict[str, bytes] = {}

    def forget(self) -> None:
        self.earlier = dict(self)
        self.clear()

    def __missing__(self, part: str) -> bytes:
        ids = self.earlier.get(part)
        if ids is None:
            ids = array("I", [t.id for t in self.tokenize(part.translate(_WRITTEN))]).tobytes()
        self[part] = ids
        return ids


class Words(dict):
    """The ids of words, as bytes, found with a byte-level BPE tokenizer when
    first asked for.

    Most distinct words of a corpus occur once.  ``forget`` therefore drops the
    words not used since it was last called, and frequent ones stay known.
    """

    def __init__(self, vocabulary: str):
        super().__init__()
        tokenizer = Tokenizer.from_str(vocabulary)
        if not isinstance(tokenizer.pre_tokenizer, ByteLevel) or tokenizer.normalizer is not None:
            raise ValueError("a byte-level BPE tokenizer without a normalizer is needed")
        self.cut, self.model = tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.model
        self.tokenizer, self.parts = tokenizer, Parts(tokenizer)
        self.special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        self.earlier: dict[str, bytes] = {}

    def forget(self) -> None:
        self.earlier = dict(self)
        self.clear()

    def __missing__(self, key: str) -> bytes:
        if key in self.earlier:
            ids = self[key] = self.earlier[key]
            return ids
        pieces = ["Ġ" + key] if key.isascii() and key.isalpha() else [p for p, _ in self.cut(spelled(key))]
        ids = self[key] = array("I", [t.id for p in pieces for t in self.model.tokenize(p)]).tobytes()
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        if not text:
            return np.empty(0, dtype=np.uint32)
        return np.frombuffer(b"".join(map(self.__getitem__, keys_of(text))), dtype=np.uint32)

    def encode_any(self, text: str | None) -> np.ndarray:
        """The ids of ``text``, found in the quickest way there is for it."""
        for known in (self, self.parts):
            if len(known) > KNOWN_WORDS:
                known.forget()
        if text and any(token in text for token in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
        try:
            (text or "").encode("latin-1")
        except UnicodeEncodeError:
            return self.encode(text)
        return np.frombuffer(b"".join(map(self.parts.__getitem__, _PARTS.findall(text or ""))), dtype=np.uint32)


@lru_cache(maxsize=1)
def words_for(vocabulary: str) -> Words:
    """One table per worker process."""
    return Words(vocabulary)


def encoded(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, ids): little-endian 16- or 32-bit ids, whichever fit, with
    ``END`` last.  A null text counts as empty."""
    dtype = _dtype(Tokenizer.from_str(vocabulary).get_vocab_size())

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        words = words_for(vocabulary)
        out = []
        for part in range(0, len(texts), TEXTS_TOGETHER):
            for text in texts.slice(part, TEXTS_TOGETHER).to_pylist():
                out.append(np.append(words.encode_any(text), END).astype(dtype).tobytes())
        return pa.array(out, pa.binary())

    return docs.select(F.col("doc_id").cast("long"), encode("text").alias("ids"))


def _dtype(size: int) -> str:
    return "<u2" if size <= 1 << 16 else "<u4"


def _tally(frames: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    # This runs in the worker processes that encoded the texts, and the ids are
    # sorted next: the known words would stay in memory all the while.
    words_for.cache_clear()
    counts = np.zeros(size, dtype=np.int64)
    for frame in frames:
        for part in range(0, len(frame), 500):
            joined = b"".join(frame["ids"].iloc[part : part + 500])
            counts += np.bincount(np.frombuffer(joined, dtype=_dtype(size)), minlength=size)
    used = np.flatnonzero(counts)
    yield pd.DataFrame({"id": used, "n": counts[used]})


def count_ids(ids: DataFrame, size: int) -> np.ndarray:
    """How often each id occurs in the corpus; one row per id and task moves."""
    rows = ids.select("ids").mapInPandas(lambda frames: _tally(frames, size), "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(size, dtype=np.int64)
    counts[rows["id"].to_numpy(dtype=np.int64)] = rows["n"]
    return counts


def _blocks(ordered: DataFrame, key: bytes) -> DataFrame:
    """The blocks of sorted documents (doc_id, ids); ``key`` has the code's
    lengths.  One function packs and counts: two would take a worker process
    each, and these stay, with their memory."""
    dtype = _dtype(len(key))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            arrays = [np.frombuffer(x.as_buffer(), dtype=dtype) for x in batch["ids"]]
            n_tokens = np.array([len(x) for x in arrays], dtype=np.int64)
            ends = total + np.cumsum(n_tokens)
            total = int(ends[-1]) if len(ends) else total
            bits, checkpoints = zip(*map(code_for(key).encode, arrays)) if arrays else ((), ())
            columns = [pa.array(bits, pa.binary()), pa.array(checkpoints, pa.list_(pa.int64())), pa.array(n_tokens), pa.array(ends - n_tokens)]
            yield pa.RecordBatch.from_arrays([batch["shard"], batch["doc_id"], *columns], ["shard", "doc_id", "bits", "checkpoints", "n_tokens", "before"])

    return ordered.select(F.spark_partition_id().alias("shard"), "doc_id", "ids").mapInArrow(pack, BLOCK)


def write_token_files(docs: DataFrame, path: str, vocabulary: str) -> None:
    """Encode ``docs`` (doc_id, text) and write the file set to ``path``."""
    spark = docs.sparkSession
    size = Tokenizer.from_str(vocabulary).get_vocab_size()
    stored = new_work_path(spark, "token_ids")
    encoded(docs, vocabulary).write.option("compression", "zstd").parquet(stored)
    ids = spark.read.parquet(stored)
    lengths = code_lengths(count_ids(ids, size))
    code_table = pd.DataFrame({"id": range(size), "bits": lengths.astype(np.int64)})
    write_table(spark.createDataFrame(code_table, "id long, bits long").coalesce(1), f"{path}/code")
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = ids.repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id", "ids")
    _blocks(ordered, lengths.tobytes()).write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of a file set: ``start`` counts the ids
    of all documents before, ``ids`` are little-endian 32-bit numbers."""
    rows = spark.read.parquet(f"{path}/code").orderBy("id").toPandas()
    key = rows["bits"].to_numpy(dtype=np.uint8).tobytes()

    @F.pandas_udf("binary")
    def unpack(bits: pd.Series, checkpoints: pd.Series, n_tokens: pd.Series) -> pd.Series:
        out: list[bytes] = []
        for part in range(0, len(bits), TEXTS_TOGETHER):
            some = slice(part, part + TEXTS_TOGETHER)
            out += _decode(code_for(key), list(bits[some]), list(checkpoints[some]), n_tokens[some].to_numpy())
        return pd.Series(out, dtype=object)

    blocks = spark.read.parquet(f"{path}/blocks")
    # One row per shard, so its size is bounded by the number of partitions.
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    earlier = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = shards.select("shard", F.coalesce(earlier, F.lit(0)).alias("earlier"))
    return blocks.join(F.broadcast(shards), "shard").select(
        "doc_id",
        (F.col("earlier") + F.col("before")).alias("start"),
        "n_tokens",
        unpack("bits", "checkpoints", "n_tokens").alias("ids"),
    )


def _decode(code: Code, bits: list[bytes], checkpoints: list[np.ndarray], n_tokens: np.ndarray) -> list[bytes]:
    """The ids of several blocks, read side by side."""
    sizes = np.array([len(x) for x in bits])
    stretches = np.array([len(x) for x in checkpoints])
    at = np.concatenate(checkpoints) + np.repeat(8 * (np.cumsum(sizes) - sizes), stretches)
    counts = np.full(len(at), STRIDE)
    counts[np.cumsum(stretches) - 1] = n_tokens - STRIDE * (stretches - 1)
    ids = code.decode(b"".join(bits), at, counts).astype("<u4")
    return [x.tobytes() for x in np.split(ids, np.cumsum(n_tokens)[:-1])]


@lru_cache(maxsize=1)
def code_for(lengths: bytes) -> Code:
    # Packing and unpacking run in the worker processes that encoded the texts,
    # where the known words would stay in memory.
    words_for.cache_clear()
    return Code(np.frombuffer(lengths, dtype=np.uint8))


def token_file_report(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write the token files of all documents and check them by reading them
    back: place, length and checksum of each document's ids.  ``tokenizers``
    is the folder with the vocabulary (default: ``TOKENIZER_DIR``)."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    path = new_work_path(spark, "token_files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path, vocabulary)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
