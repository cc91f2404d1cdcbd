"""Equal texts, vector codes and token alignment against plain versions.

All texts are made up."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillroll.llm import alignment, codebooks, content_sort


@pytest.mark.parametrize("keep, best", [("smallest", min), ("largest", max)])
def test_equal_texts(spark, keep, best):
    long = "the same beginning of every text, " * 5
    texts = ["often"] * 400 + [long + str(i % 7) for i in range(60)] + [None, "", " ", "Often", "often ", "é", "é"] * 2
    rows = [(i * 7 % 1009, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, hash string, run int").repartition(5)
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    want = {
        (i, best(ids), len(ids), i == best(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids
    }
    got = [tuple(r) for r in content_sort.exact_duplicates(docs, keep=keep).collect()]
    assert len(got) == len(rows) and set(got) == want


def test_equal_texts_without_ids_and_repeated_rows(spark):
    rows = [(None, "a"), (None, "a"), (1, "b"), (1, "b"), (None, "b"), (2, "B")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = content_sort.exact_duplicates(docs).groupBy("keep_id", "group_size").agg({"kept": "count"}).count()
    assert got == 3
    assert content_sort.exact_duplicates(docs).where("kept").count() == 3
    assert content_sort.exact_duplicates(docs, F.lower("text")).where("kept").count() == 2
    assert content_sort.exact_duplicates(docs.limit(0)).count() == 0


def plain_codes(vectors, parts, entries, rounds):
    books = [part[:entries].copy() for part in np.split(vectors, parts, axis=1)]
    for last in [False] * rounds + [True]:
        codes, errors = [], 0
        for book, part in zip(books, np.split(vectors, parts, axis=1)):
            far = ((part[:, None] - book[None]) ** 2).sum(axis=2)
            at = far.argmin(axis=1)
            codes.append(at)
            errors += far.min(axis=1)
            for entry in set(at) if not last else ():
                chosen = part[at == entry]
                book[entry] = chosen.sum(axis=0) // len(chosen)
    return np.array(books), np.column_stack(codes), errors


def test_vector_codes(spark):
    rng = np.random.default_rng(5)
    vectors = np.repeat(rng.normal(size=(200, 8)).round(1), 2, axis=0).astype(np.float32)
    odd = [None, [], [None] * 8, [float("nan")] * 8, [float("inf")] * 8, [1.0] * 7, [1.0] * 12]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(1000 + i, v, "x") for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, code string").repartition(3)
    usable = codebooks.usable(table, 4)
    whole = np.floor(1024 * vectors.astype(float)).astype(np.int64)
    for entries in (100, 256):
        books, codes, errors = plain_codes(whole, 4, entries, 3)
        found = codebooks.fit_codebooks(usable, 4, entries, 3)
        assert (found == books).all()
        got = {r.vec_id: (bytes(r.code), r.error) for r in codebooks.coded(usable, found).collect()}
        assert got == {i: (bytes(c.tolist()), e) for i, (c, e) in enumerate(zip(codes, errors))}
    none = codebooks.usable(table.limit(0), 4)
    assert codebooks.coded(none, codebooks.fit_codebooks(none)).count() == 0


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        return a.read(), b.read()


def plain_alignment(texts, vocabulary, model):
    tokenizer, pieces = Tokenizer.from_str(vocabulary), SentencePieceProcessor(model_proto=model)
    tokenizer.encode_special_tokens = True
    spell_a, spell_b = alignment.byte_level_spelling(tokenizer), alignment.piece_spelling(pieces)
    found, counts = [], Counter()
    for text in texts:
        whole = b" " + (text or "").encode()
        a = tokenizer.encode(whole.decode(), add_special_tokens=False).ids
        b = pieces.encode(text or "")
        if not text or b"".join(spell_a[i] for i in a) != whole or b"".join(spell_b[i] for i in b) != whole:
            found.append(None)
            continue
        owner_a = [i for i, t in enumerate(a) for _ in spell_a[t]]
        owner_b = [i for i, t in enumerate(b) for _ in spell_b[t]]
        links = [(a[i], b[k]) for i, k in sorted(set(zip(owner_a, owner_b)))]
        counts.update(links)
        groups, start = [], 0
        for end in range(1, len(whole) + 1):
            if end == len(whole) or (owner_a[end] != owner_a[end - 1] and owner_b[end] != owner_b[end - 1]):
                of = [dict.fromkeys(owner[start:end]) for owner in (owner_a, owner_b)]
                groups.append("|".join(",".join(str(ids[i]) for i in own) for ids, own in zip((a, b), of)))
                start = end
        found.append((len(a), len(b), groups, links))
    highest = {b: max(n for (_, x), n in counts.items() if x == b) for b in {b for _, b in counts}}
    return [
        (0, 0, 0, 0, 0, 0, "")
        if f is None
        else (
            f[0], f[1], len(f[2]), len(f[3]), sum(counts[x] == highest[x[1]] for x in f[3]), sum(counts[x] for x in f[3]),
            hashlib.sha256(";".join(f[2]).encode()).hexdigest(),
        )
        for f in found
    ]


def test_alignment(spark, tokenizers):
    rng = random.Random(4)
    bits = ["the", "Tokens", " ", "  ", "\n", "\t", "don't", "été", "日本", "🙂", "123", "</s>", "<0x41>", "x" * 50, ",", "<|endoftext|>", " ", "\r\n", "\0"]
    texts = ["".join(rng.choices(bits, k=rng.randint(1, 30))) for _ in range(150)]
    texts += [" ".join(rng.choices(bits, k=40)) for _ in range(40)]
    texts += [None, "", " ", "   ", "a▁b", "same text", "same text", "word " * 3000, "y" * 3000, "▁"]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, a int, block string")
    got = alignment.aligned_tokens(docs.repartition(3), *tokenizers).orderBy("doc_id").collect()
    want = plain_alignment(texts, *tokenizers)
    assert [tuple(r)[1:] for r in got] == want
    assert alignment.aligned_tokens(docs.limit(0), *tokenizers).count() == 0
