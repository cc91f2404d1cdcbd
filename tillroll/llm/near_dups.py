"""Near-duplicate documents by HyperMinHash sketches.

A document is the set of its five-word shingles.  Documents are linked when
their sets' similarity (common over all shingles) reaches a threshold, and
what links connect is one component, of which one document stays.

1. Each text becomes a sketch: shingle hashes fall into 256 buckets, and of
   each bucket's smallest hash only the number of leading zeros and ten more
   bits are kept.  Empty buckets borrow from others, in an order that is the
   same for all texts, so short texts compare as well as long ones.
2. Equal sets form a class with one representative; only these go on.
3. Registers are grouped in bands, and texts that share a band are candidates.
   Bands are as long as the threshold allows: at 0.85, 32 bands of 8 registers
   miss 4 pairs in 100,000; at 0.8, 42 bands of 6 miss 3 in a million.
4. Texts are grouped around the text that meets most others, and a group's
   usual shingles are those that most of its texts have, whether or not one
   text has them all.  Every text is first compared with the centre of its
   group, the text closest to the usual shingles, and with the text that meets
   most others in each of its band buckets.  That joins most of a large group
   in as many comparisons as it has members.  Of the others, two of one group
   can only be linked with each other if they differ from the usual shingles
   in the same places, so they are looked up by these differences; a bucket's
   texts of different groups are all compared.  No candidate is left out, and
   edited copies are not paired with each other.
5. Registers give an estimate of the similarity, corrected for registers
   that agree by chance; pairs that it rules out by five standard errors are
   dropped.  The full shingle sets decide on the others.

Texts without words are linked with nothing, and so are rows without a
doc_id, which form components of their own with a null id and stay.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType
from xxhash import xxh3_128_digest

from tillroll.llm.graph import components
from tillroll.llm.words import hash_windows, hash_words, mix, words_of
from tillroll.session import new_work_path
from tillroll.sources.tables import materialize

SHINGLE = 5
REGISTERS = 256
MISSED = 1e-4  # most pairs at the threshold that may share no band
MANTISSA_BITS = 10
CHANCE = 2.0**-MANTISSA_BITS / 3  # that registers of different hashes agree
# Where an empty register looks for a filled one, in an order of its own.
LENDERS = np.argsort(mix(np.arange(1, REGISTERS**2 + 1, dtype=np.uint64)).reshape(REGISTERS, REGISTERS), axis=1)


def shingle_set(text: str | None) -> np.ndarray:
    """The sorted hashes of a text's distinct shingles; A-Z count as a-z."""
    words = [w.lower() for w in words_of(text)]
    return np.unique(hash_windows(hash_words(words), min(SHINGLE, max(1, len(words)))))


def registers_of(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``REGISTERS`` 16-bit registers for each set."""
    step = np.uint64(64 - REGISTERS.bit_length() + 1)
    floors = np.arange(REGISTERS, dtype=np.uint64) << step
    out = np.zeros((len(sets), REGISTERS), dtype=np.uint16)
    filled = np.zeros(out.shape, dtype=bool)
    for row, hashes in enumerate(sets):
        if not len(hashes):
            continue
        first = np.searchsorted(hashes, floors)
        smallest = hashes[np.minimum(first, len(hashes) - 1)]
        filled[row] = (first < len(hashes)) & (smallest >> step == floors >> step)
        rest = smallest << np.uint64(64 - int(step))
        zeros = np.minimum(64 - np.frexp(rest.astype(np.float64))[1], 62).astype(np.uint64)
        mantissa = (rest << (zeros + np.uint64(1))) >> np.uint64(64 - MANTISSA_BITS)
        out[row] = (zeros << np.uint64(MANTISSA_BITS)) | mantissa
    return _borrow(out, filled)


def _borrow(registers: np.ndarray, filled: np.ndarray) -> np.ndarray:
    row, at = np.nonzero(~filled & filled.any(axis=1)[:, None])
    for lenders in LENDERS.T:
        if not len(row):
            break
        other = lenders[at]
        found = filled[row, other]
        registers[row[found], at[found]] = registers[row[found], other[found]]
        row, at = row[~found], at[~found]
    return registers


def _sketches(docs: DataFrame) -> DataFrame:
    @F.pandas_udf("n_shingles long, set_key binary, registers binary")
    def sketch(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for part in range(0, len(texts), 1000):
            sets = [shingle_set(x) for x in texts.iloc[part : part + 1000]]
            keys = [xxh3_128_digest(x.tobytes()) if len(x) else None for x in sets]
            rows += zip(map(len, sets), keys, [x.tobytes() for x in registers_of(sets)])
        return pd.DataFrame(rows, columns=["n_shingles", "set_key", "registers"])

    return docs.select(F.col("doc_id").cast("long"), sketch("text").alias("s")).select("doc_id", "s.*")


def band_rows(percent: int) -> int:
    """The most registers a band can have, with pairs at ``percent``
    hundredths of similarity missed no more often than ``MISSED``."""
    fits = [n for n in range(1, REGISTERS + 1) if (1 - (percent / 100) ** n) ** (REGISTERS // n) <= MISSED]
    return max(fits, default=1)


def _band_keys(rows: int) -> Column:
    """A 64-bit key for each band of ``rows`` registers of a sketch."""

    @F.pandas_udf(ArrayType(LongType()))
    def key(registers: pd.Series) -> pd.Series:
        if not len(registers):
            return pd.Series([], dtype=object)
        bands = REGISTERS // rows
        every = np.frombuffer(b"".join(registers), dtype=np.uint16).reshape(len(registers), REGISTERS)
        parts = every[:, : bands * rows].reshape(len(registers), bands, rows).astype(np.uint64)
        keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2])
        for k in range(rows):
            keys = mix(keys ^ parts[:, :, k])
        return pd.Series(list(keys.view(np.int64)))

    return key("registers")


def _may_reach(threshold: float) -> Column:
    """Whether two sketches leave it possible that their sets are linked."""

    @F.pandas_udf("boolean")
    def judge(a: pd.Series, b: pd.Series, size_a: pd.Series, size_b: pd.Series) -> pd.Series:
        if not len(a):
            return pd.Series([], dtype=bool)
        same = np.frombuffer(b"".join(a), np.uint16) == np.frombuffer(b"".join(b), np.uint16)
        share = (same.reshape(len(a), REGISTERS).mean(axis=1) - CHANCE) / (1 - CHANCE)
        small, large = np.minimum(size_a, size_b).to_numpy(), np.maximum(size_a, size_b).to_numpy()
        drawn = REGISTERS * -np.expm1(-small / REGISTERS)  # buckets that hold hashes of their own
        error = np.sqrt(threshold * (1 - threshold) / drawn)
        return pd.Series((share >= threshold - 5 * error) & (small >= threshold * large - 1))

    return judge("regs_a", "regs_b", "size_a", "size_b")


def _linked(percent: int) -> Column:
    @F.pandas_udf("boolean")
    def judge(a: pd.Series, b: pd.Series) -> pd.Series:
        def one(x: bytes, y: bytes) -> bool:
            p, q = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = len(p) + len(q) - len(np.union1d(p, q))
            return 100 * both >= percent * (len(p) + len(q) - both)

        return pd.Series([one(x, y) for x, y in zip(a, b)], dtype=bool)

    return judge("set_a", "set_b")


def _confirm(pairs: DataFrame, sketches: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that are linked: by sketch first, then by full set.

    The pairs are stored in between.  Both tests in one task would each take a
    worker process, and these stay, with their memory, for the work that follows.
    """
    for end in "ab":
        side = sketches.select(
            F.col("doc_id").alias(end), F.col("registers").alias(f"regs_{end}"), F.col("n_shingles").alias(f"size_{end}")
        )
        pairs = pairs.join(side, end)
    pairs = pairs.where(_may_reach(percent / 100)).select("a", "b")
    pairs = materialize(pairs, new_work_path(pairs.sparkSession, "pairs"))
    for end in "ab":
        pairs = pairs.join(sets.select(F.col("doc_id").alias(end), F.col("hashes").alias(f"set_{end}")), end)
    return pairs.where(_linked(percent)).select("a", "b")


@F.pandas_udf(BinaryType())
def _set_bytes(texts: pd.Series) -> pd.Series:
    return pd.Series([shingle_set(x).tobytes() for x in texts])


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    Documents are linked at ``percent`` hundredths of similarity or more;
    ``component_id`` is the smallest id that links reach, and the document
    with that id is the one kept.  Rows that repeat an id with the same text
    are all marked alike.
    """
    spark = docs.sparkSession

    def save(df: DataFrame, name: str) -> DataFrame:
        return materialize(df, new_work_path(spark, name))

    every = save(_sketches(docs), "sketches")
    classes = every.where("set_key IS NOT NULL").groupBy("set_key").agg(F.min("doc_id").alias("first"))
    first = classes.select(F.col("first").alias("doc_id"), F.col("set_key").alias("_key"))
    one_each = every.join(first, "doc_id").where("set_key = _key").select("doc_id", "n_shingles", "registers")
    one_each = save(one_each, "representatives")

    keyed = one_each.select("doc_id", F.explode(_band_keys(band_rows(percent))).alias("bucket"))
    shared = keyed.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = save(keyed.join(shared, "bucket"), "buckets")
    weights = members.groupBy("doc_id").agg(F.sum("size").alias("weight"))
    centres = members.join(weights, "doc_id").groupBy("bucket").agg(F.max(F.struct("weight", "doc_id")).alias("centre"))
    members = save(members.join(centres, "bucket").select("bucket", "doc_id", "centre"), "buckets")
    nearest = save(members.groupBy("doc_id").agg(F.max("centre").alias("centre")).select("doc_id", F.col("centre.doc_id").alias("centre")), "centres")
    # The centre of a text's centre: edited copies that meet only other copies get the same one.
    above = nearest.select(F.col("doc_id").alias("_id"), F.col("centre").alias("_above"))
    nearest = save(nearest.join(above, F.col("centre") == F.col("_id")).select("doc_id", F.col("_above").alias("centre")), "centres")
    sets = save(docs.join(nearest.select("doc_id"), "doc_id").select("doc_id", _set_bytes("text").alias("hashes")), "shingles")
    usual = save(_usual_shingles(nearest, sets), "usual")
    groups = save(_closest(nearest, sets, usual, percent), "usual")
    nearest = save(nearest.join(groups.select("group", "centre"), F.col("group") == nearest["centre"]).select("doc_id", groups["centre"]), "centres")

    star = members.select("doc_id", F.col("centre.doc_id").alias("centre")).union(nearest).where("doc_id <> centre")
    star = star.select(F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b")).distinct()
    links = save(_confirm(star, one_each, sets, percent), "links")
    known = save(_with_components(nearest, components(links)), "groups")
    rest = _alike_apart_from_usual(known, sets, groups, percent).union(_of_different_centres(members, known))
    rest = rest.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    more = save(_confirm(rest.join(star, ["a", "b"], "left_anti"), one_each, sets, percent), "links")
    found = components(links.union(more))

    named = classes.join(found, F.col("first") == F.col("node"), "left").select(
        F.col("set_key").alias("_key"), F.coalesce("component", "first").alias("_component")
    )
    out = every.join(named, F.col("set_key") == F.col("_key"), "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("_component", "doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )


def _with_components(nearest: DataFrame, found: DataFrame) -> DataFrame:
    """(doc_id, centre, component, outside): whether links have not yet joined
    a text with its centre."""
    own = found.select(F.col("node").alias("doc_id"), "component")
    main = found.select(F.col("node").alias("centre"), F.col("component").alias("main"))
    joined = nearest.join(own, "doc_id", "left").join(main, "centre", "left")
    component = F.coalesce("component", "doc_id")
    return joined.select("doc_id", "centre", component.alias("component"), (component != F.coalesce("main", "centre")).alias("outside"))


@F.pandas_udf(ArrayType(LongType()))
def _apart(a: pd.Series, b: pd.Series) -> pd.Series:
    """The shingles that only one of two sets has."""
    both = [np.setxor1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), True) for x, y in zip(a, b)]
    return pd.Series([x.view(np.int64) for x in both], dtype=object)


@F.pandas_udf(BinaryType())
def _turned(hashes: pd.Series, shingles: pd.Series) -> pd.Series:
    """Each set without those of the ``shingles`` it has, and with the others."""
    changes = [np.array([] if x is None else x, dtype=np.int64).view(np.uint64) for x in shingles]
    return pd.Series([np.setxor1d(np.frombuffer(x, np.uint64), y).tobytes() for x, y in zip(hashes, changes)], dtype=object)


def _usual_shingles(nearest: DataFrame, sets: DataFrame) -> DataFrame:
    """(group, usual): the shingles that most texts with the same centre have.

    Only differences from the centre are counted: where more than half of the
    texts differ from it, the centre is the unusual one.
    """
    grouped = nearest.select("doc_id", F.col("centre").alias("group"))
    main = sets.select(F.col("doc_id").alias("group"), F.col("hashes").alias("main")).dropDuplicates(["group"])
    texts = grouped.join(sets, "doc_id").join(main, "group")
    counts = texts.select("group", F.explode(_apart("hashes", "main")).alias("shingle")).groupBy("group", "shingle").count()
    sizes = grouped.groupBy("group").agg(F.count("*").alias("size"))
    changes = counts.join(sizes, "group").where("2 * count > size").groupBy("group").agg(F.collect_list("shingle").alias("changes"))
    return main.join(sizes, "group").join(changes, "group", "left").select("group", _turned("main", "changes").alias("usual"))


def _distance(percent: int) -> Column:
    """100 for each usual shingle that a text lacks, ``percent`` for each that it adds."""

    @F.pandas_udf("long")
    def distance(texts: pd.Series, usual: pd.Series) -> pd.Series:
        pairs = [(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)) for x, y in zip(texts, usual)]
        both = [len(x) + len(y) - len(np.union1d(x, y)) for x, y in pairs]
        return pd.Series([100 * (len(y) - n) + percent * (len(x) - n) for (x, y), n in zip(pairs, both)], dtype="int64")

    return distance("hashes", "usual")


def _closest(nearest: DataFrame, sets: DataFrame, usual: DataFrame, percent: int) -> DataFrame:
    """(group, centre, least, usual): each group's text at the ``least``
    distance from the usual shingles."""
    texts = nearest.select("doc_id", F.col("centre").alias("group")).join(sets, "doc_id").join(usual, "group")
    rated = texts.select("group", F.struct(_distance(percent).alias("least"), "doc_id").alias("text"))
    best = rated.groupBy("group").agg(F.min("text").alias("text"))
    return best.join(usual, "group").select("group", F.col("text.doc_id").alias("centre"), "text.least", "usual")


@F.pandas_udf(ArrayType(LongType()))
def _differences(texts: pd.Series, usual: pd.Series) -> pd.Series:
    """The shingles that a text adds to the usual ones, then those it lacks,
    each in order: added ones are rarer, so they are looked up first."""
    rows = []
    for x, y in zip(texts, usual):
        own, main = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
        rows.append(np.concatenate([np.setdiff1d(own, main, True), np.setdiff1d(main, own, True)]).view(np.int64))
    return pd.Series(rows, dtype=object)


def _alike_apart_from_usual(known: DataFrame, sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different components in the same group that may be linked.

    Counting common and all shingles shows that two texts are linked if, and
    only if, (100 + percent) times the number of differences from the usual
    shingles that they share is at least the sum of their distances less
    (100 - percent) times the number of usual shingles.  The first difference
    they share has all others behind it in both texts, so it only counts where
    enough of them follow (``reach``).  A text outside the centre's component
    shares at least one with any it is linked with, as no distance is below
    that of the centre.
    """
    spark = known.sparkSession
    open_groups = known.groupBy("centre").agg(F.count_if("outside").alias("n"), F.count("*").alias("size")).where("n > 0 AND size > 1")
    compared = known.join(open_groups.select("centre"), "centre", "left_semi").where("doc_id <> centre").join(sets, "doc_id")
    compared = compared.join(groups.select("centre", "usual", "least"), "centre")
    allowed = (100 - percent) * F.length("usual") / 8
    found = compared.select(
        "doc_id", "centre", "component", "outside", "least", allowed.cast("long").alias("allowed"),
        _distance(percent).alias("distance"), _differences("hashes", "usual").alias("shingles"),
    )
    rows = found.select("*", F.posexplode("shingles").alias("at", "shingle"))
    rows = rows.withColumn("reach", (100 + percent) * (F.size("shingles") - F.col("at")) - F.col("distance"))
    rows = rows.select(
        "doc_id", "component", "reach", (F.col("distance") - F.col("allowed")).alias("beyond"),
        (F.col("outside") & (F.col("reach") >= F.col("least") - F.col("allowed"))).alias("outside"),
        (F.col("reach") > -F.col("least")).alias("first"), F.xxhash64("centre", "shingle").alias("key"),
    ).where("outside OR first")
    rows = _with_main(materialize(rows, new_work_path(spark, "differences")), "key", "component")
    rows = materialize(rows, new_work_path(spark, "differences"))
    a, b = rows.where("outside").alias("a"), rows.where("first").alias("b")
    enough = F.expr("a.key = b.key AND a.component <> b.component AND a.reach >= b.beyond AND b.reach >= a.beyond")
    pairs = a.where("minor").join(b, enough).union(a.where("NOT minor").join(b.where("minor"), enough))
    return pairs.toDF(*[f"{c}_{end}" for end in "ab" for c in rows.columns]).select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b"))


def _of_different_centres(members: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs (a, b) of different components and centres that share a bucket."""
    rows = members.select("bucket", "doc_id").join(known.select("doc_id", "centre", "component"), "doc_id")
    rows = materialize(_with_main(rows, "bucket", "centre"), new_work_path(known.sparkSession, "buckets"))
    minor = rows.where("minor").select("bucket", F.col("doc_id").alias("a"), F.col("centre").alias("centre_a"), F.col("component").alias("of_a"))
    pairs = minor.join(rows, "bucket").where("centre <> centre_a AND component <> of_a AND (NOT minor OR doc_id < a)")
    return pairs.select("a", F.col("doc_id").alias("b"))


def _with_main(rows: DataFrame, key: str, group: str) -> DataFrame:
    """The rows of each ``key`` with more than one ``group``, and whether they
    are ``minor``: outside its most frequent group, which need not be paired
    with itself."""
    counts = rows.groupBy(key, group).count().groupBy(key)
    main = counts.agg(F.max(F.struct("count", group)).alias("main"), F.count("*").alias("groups")).where("groups > 1")
    joined = rows.join(main.select(key, F.col(f"main.{group}").alias("main")), key)
    return joined.withColumn("minor", F.col(group) != F.col("main")).drop("main")


def without_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, and all rows
    without a doc_id."""
    stay = near_duplicates(docs, percent).where("kept AND doc_id IS NOT NULL").select("doc_id").distinct()
    one_each = docs.join(stay, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return one_each.unionByName(docs.where("doc_id IS NULL"))


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Component and verdict of every document."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
