"""Replacing private data by surrogates of the same kind and form.

E-mail addresses, phone numbers, card numbers, network addresses and names of
people are found by pattern.  A secret key and the entity decide its
surrogate: the same entity gets the same one everywhere, so texts still show
that two mentions mean one person.  Digits stay digits, letters stay letters
of their script, separators stay; a card number keeps a valid check digit; a
given name becomes another of the same gender and script, and a family name
keeps a gendered ending.

A person is found by a listed given name or a title before a family name.  The
parts of a name found so are then replaced wherever the document repeats them
alone.  Names written in capitals only, or with a given name not listed and no
title, are not found.

Different entities must not meet in one surrogate, and no surrogate may be
another real entity.  All entities of the corpus are therefore compared once;
those that clash try the next surrogate until none does.  Only these few are
looked up when texts are rewritten.

A null text stays null.
"""

from __future__ import annotations

import functools
import hashlib
import hmac
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.given_names import ALSO_WORDS, GIVEN, NOT_FAMILY
from tillroll.session import new_work_path
from tillroll.sources.tables import materialize

TITLES = frozenset("Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra Г-н Г-жа Κύριος Κυρία".split())
# Endings of family names that show a gender.
ENDINGS = ("ская", "ский", "ова", "ева", "ина", "ов", "ев", "ин", "ίδης", "ίδου")
SYLLABLES = {
    "latin": "ba den fer gor hal kel lin mar nor per ros sel tan vel wil zor".split(),
    "cyrillic": "бор вел гар дом кал лес мор нев пол рад сол тар ур фед хар яс".split(),
    "greek": "αλ βαρ γερ δελ καρ λιν μαν νικ παλ ραφ σαρ τασ φιλ χαρ ψαλ ωρ".split(),
}
_GROUP = {name: group for group, names in GIVEN.items() for name in names}

_ANY = re.compile(r"[0-9@]|[^\W\d_a-z]\w+(?:\.? |-)[^\W\d_]")
_ENTITY = re.compile(
    r"(?<![\w.%+-])(?P<email>[\w.%+-]{1,64}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})"
    r"|(?<![\w.])(?P<ip>(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d))(?![\w]|\.\d)"
    r"|(?<![\w.+-])(?P<card>[1-9]\d{3}(?:[ -]?\d{4}){2}[ -]?\d{1,7})(?![\w-])"
    r"|(?<![\w.+-])(?P<phone>\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}"
    r"|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?![\w-])"
    r"|(?<!\w)(?P<first>Г-(?:н|жа)|[^\W\d_a-z]\w+)(?=(?:\.? |-)[^\W\d_])"
)
# The next part of a name, after initials and words such as "van".
_NEXT = re.compile(r"(\.?) (?:[^\W\d_]\. ?)*(?:(?:van|von|der|den|de|del|della|di|da|dos|du|la|le|ter|zu|bin|al) )*(?:[OD]['’])?([^\W\d_a-z]\w+)")
_JOINED = re.compile(r"(-)([^\W\d_a-z]\w+)")
_WORD = re.compile(r"(?<!\w)[^\W\d_a-z]\w+")


def mentions(text: str | None) -> Iterator[tuple[int, int, str, str]]:
    """(start, end, kind, entity) of private data, left to right.  A person is
    a family name; given names are mentions of their own."""
    if not text or not _ANY.search(text):
        return
    found = list(_patterns(text))
    given = {entity for _, _, kind, entity in found if kind == "given"} - ALSO_WORDS
    families = {_stem(text[start:end]) for start, end, kind, _ in found if kind == "family"}
    families = {(stem, ending != "") for stem, ending in families if stem + ending not in NOT_FAMILY}
    at = 0
    for start, end, kind, entity in [*found, (len(text), len(text), "", "")]:
        for word in _WORD.finditer(text, at, start) if given or families else ():
            if word[0] in given:
                yield *word.span(), "given", word[0]
            elif word[0][0].isupper():
                stem, ending = _stem(word[0])
                if (stem, ending != "") in families:
                    yield *word.span(), "family", stem
        if kind:
            yield start, end, kind, entity
        at = end


def _patterns(text: str) -> Iterator[tuple[int, int, str, str]]:
    """What is private by its form or by what stands before it."""
    at = 0
    while found := _ENTITY.search(text, at):
        kind, at = found.lastgroup, found.end()
        if kind != "first":
            yield found.start(), found.end(), kind, found[kind].lower() if kind == "email" else re.sub("[ .()-]", "", found[kind]) if kind in ("card", "phone") else found[kind]
        elif found["first"] in _GROUP or found["first"] in TITLES:
            for start, end, kind in _name(text, *found.span()):
                yield start, end, kind, text[start:end] if kind == "given" else _stem(text[start:end])[0]
                at = end


def _name(text: str, start: int, end: int) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the parts of the name that begins with the title
    or given name at ``start``; none if no family name follows."""
    parts = [(start, end)]
    while (word := text[slice(*parts[-1])]) in _GROUP or word in TITLES:
        after = _JOINED.match(text, parts[-1][1])
        if not after or after[2] not in _GROUP:
            after = _NEXT.match(text, parts[-1][1])
        if not after or not after[2][0].isupper() or word not in TITLES and (after[1] == "." or after[2] in NOT_FAMILY):
            break
        parts.append(after.span(2))
    if len(parts) == 1 or text[slice(*parts[-1])] in TITLES:
        return []
    named = [(*part, "given") for part in parts[:-1] if text[slice(*part)] not in TITLES] + [(*parts[-1], "family")]
    while (after := _JOINED.match(text, named[-1][1])) and after[2][0].isupper():
        named.append((*after.span(2), "family"))
    return named


def _stem(name: str) -> tuple[str, str]:
    ending = next((e for e in ENDINGS if name.endswith(e) and len(name) > len(e) + 1), "")
    return name[: len(name) - len(ending)], ending


def _stream(key: bytes, *parts: object) -> Iterator[int]:
    """Endless keyed numbers from 0 to 65535."""
    seed, block = "\x1f".join(map(str, parts)).encode("utf-8", "surrogatepass"), 0
    while True:
        yield from np.frombuffer(hmac.digest(key, seed + block.to_bytes(4, "big"), hashlib.sha256), dtype=">u2").tolist()
        block += 1


def surrogate(key: bytes, kind: str, entity: str, attempt: int = 0) -> str:
    """What stands for ``entity`` in its plain form; later attempts differ,
    and from the fourth on they may be longer."""
    numbers = _stream(key, kind, entity, attempt)
    if kind == "given":
        return _exchanged(key, _GROUP[entity])[entity]
    if kind == "family":
        script = "cyrillic" if "а" <= entity[-1].lower() <= "я" else "greek" if "α" <= entity[-1].lower() <= "ω" else "latin"
        return "".join(SYLLABLES[script][next(numbers) % 16] for _ in range(3 + attempt // 4)).capitalize()
    if kind == "ip":
        return ".".join(str(1 + next(numbers) % 223 if part == 0 else next(numbers) % 256) for part in range(4))
    if kind == "email":
        local, _, domain = entity.partition("@")
        host = domain.split(".")[:-2]
        fresh = "".join(_like(c, next(numbers)) for c in local) + "".join(chr(97 + next(numbers) % 26) for _ in range(attempt // 4))
        last = domain.rsplit(".", 1)[1]
        ending = last if last in ("com", "net", "org") else "com"  # reserved for examples in these three
        return fresh + "@" + ".".join(["".join(_like(c, next(numbers)) for c in h) for h in host] + ["example", ending])
    kept = 1 if kind == "card" else len(_country(entity))
    digits = entity[:kept] + "".join(str(1 + next(numbers) % 9 if i == 0 else next(numbers) % 10) for i in range(len(entity) - kept))
    return digits[:-1] + _check_digit(digits[:-1]) if kind == "card" and _check_digit(entity[:-1]) == entity[-1] else digits


@functools.lru_cache(maxsize=64)
def _exchanged(key: bytes, group: tuple[str, str]) -> dict[str, str]:
    """Another given name for each of a group, no two alike."""
    order = sorted(GIVEN[group], key=lambda name: hmac.digest(key, name.encode(), hashlib.sha256))
    return dict(zip(order, order[1:] + order[:1]))


def _country(phone: str) -> str:
    """The leading + and country code, which stay."""
    return phone[: max(2, len(phone) - 10)] if phone.startswith("+") else ""


def _like(old: str, number: int) -> str:
    if old.isdigit():
        return str(number % 10)
    return chr(97 + number % 26) if old.isalpha() else old


def _check_digit(digits: str) -> str:
    total = sum(d if i % 2 else d // 5 + 2 * d % 10 for i, d in enumerate(map(int, reversed(digits))))
    return str(-total % 10)


def _fitted(plain: str, old: str, kind: str) -> str:
    """``plain`` with the separators, or the ending, of the text it replaces."""
    if kind == "family":
        return plain + _stem(old)[1]
    if kind not in ("card", "phone"):
        return plain
    digits = iter(plain.removeprefix("+"))
    return "".join(next(digits) if c.isdigit() else c for c in old)


def replace(text: str | None, key: bytes, attempts: dict[str, int]) -> tuple[str | None, int]:
    """``text`` with surrogates and their number; ``attempts`` has the entities
    (as kind:entity) whose first surrogate is not theirs."""
    parts, at, n = [], 0, 0
    for start, end, kind, entity in mentions(text):
        plain = surrogate(key, kind, entity, attempts.get(f"{kind}:{entity}", 0))
        parts += [text[at:start], _fitted(plain, text[start:end], kind)]
        at, n = end, n + 1
    return ("".join([*parts, text[at:]]) if n else text), n


def clashes(found: DataFrame, key: bytes) -> DataFrame:
    """(entity, attempt) for the entities of ``found`` (column entity, as
    kind:entity) whose first surrogate is taken or real."""

    @F.pandas_udf("string")
    def name(entities: pd.Series, attempts: pd.Series) -> pd.Series:
        return pd.Series([f"{k}:{surrogate(key, k, e, n)}" for (k, _, e), n in zip(entities.str.partition(":").to_numpy(), attempts)])

    spark = found.sparkSession
    real = found.select("entity").where("entity NOT LIKE 'given:%'").distinct().withColumn("attempt", F.lit(0))
    named = materialize(real.withColumn("name", name("entity", "attempt")), new_work_path(spark, "entities"))
    real = named.select(F.col("entity").alias("name"))
    while True:
        # The earliest attempt keeps a name, so what is settled stays so.
        first = named.groupBy("name").agg(F.min(F.struct("attempt", "entity")).alias("first"), F.count("*").alias("n"))
        taken = first.where("n > 1").select("name", F.col("first.entity").alias("entity"))
        shared = named.join(taken.select("name"), "name", "left_semi").join(taken, ["name", "entity"], "left_anti")
        again = shared.union(named.join(real, "name", "left_semi").select(*shared.columns)).select("entity").distinct()
        again = materialize(again, new_work_path(spark, "clashes"))
        if again.isEmpty():
            return named.where("attempt > 0").select("entity", "attempt")
        moved = named.join(again, "entity", "left_semi").select("entity", (F.col("attempt") + 1).alias("attempt"))
        kept = named.join(again, "entity", "left_anti").select("entity", "attempt", "name")
        named = materialize(kept.union(moved.withColumn("name", name("entity", "attempt"))), new_work_path(spark, "entities"))


def with_surrogates(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with private data in ``text`` replaced, and their number in
    ``n_replaced``.  Keep ``key`` secret: with it, guesses can be tested."""

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = {(t, f"{k}:{e}") for t, x in zip(frame["text_key"], frame["text"]) for _, _, k, e in mentions(x)}
            yield pd.DataFrame(sorted(rows), columns=["text_key", "entity"]).astype({"text_key": "int64", "entity": "str"})

    found = docs.where("text IS NOT NULL").select(F.xxhash64("text").alias("text_key"), "text").mapInPandas(find, "text_key long, entity string")
    found = materialize(found, new_work_path(docs.sparkSession, "mentions"))
    moved = found.distinct().join(clashes(found, key), "entity").groupBy("text_key")
    moved = moved.agg(F.map_from_entries(F.collect_list(F.struct("entity", "attempt"))).alias("attempts"))
    moved = materialize(moved.withColumnRenamed("text_key", "key"), new_work_path(docs.sparkSession, "attempts"))

    @F.pandas_udf("text string, n long")
    def rewrite(texts: pd.Series, attempts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([replace(x, key, dict(a or {})) for x, a in zip(texts, attempts)], columns=["text", "n"])

    joined = docs.join(moved, F.xxhash64(docs["text"]) == moved["key"], "left")
    row = F.struct(*[docs[c] for c in docs.columns])
    renewed = joined.select(row.alias("row"), rewrite(docs["text"], moved["attempts"]).alias("new"))
    columns = [F.col("new.text" if c == "text" else f"row.{c}") for c in docs.columns if c != "n_replaced"]
    return renewed.select(*columns, F.col("new.n").alias("n_replaced"))


def surrogate_report(spark: SparkSession, folder: str, key: bytes = b"replace this key") -> DataFrame:
    """Every document's text with surrogates, and how many it has."""
    return with_surrogates(spark.read.parquet(f"{folder}/documents.parquet"), key).select("doc_id", "text", "n_replaced")
