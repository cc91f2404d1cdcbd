"""The language of a text, by a small convolutional network over its bytes.

Filters of two, three and four bytes slide over windows of fixed length; each
filter's highest answer in a window goes into a softmax over the languages.
The network is trained with numpy on a bounded sample of labelled documents:
``PER_LANGUAGE`` of each language, ``PER_DOCUMENT`` windows of each.  A text
is cut into windows from end to end, and the mean of their probabilities
decides.

Texts that are null or hold no letter are ``und`` with score 0, and so is
everything when no document is labelled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LENGTH = 256
WIDTHS = (2, 3, 4)
FILTERS = 12  # of each width
PER_LANGUAGE = 1000  # up to 1,000, Spark picks them in every task before it shuffles
PER_DOCUMENT = 3
UNKNOWN = "und"


def has_letter(text: str) -> bool:
    """Whether any character is a letter; fractions and Roman numerals are not."""
    return any(map(str.isalpha, text))


def windows_of(text: str) -> np.ndarray:
    """The bytes of the lower-cased text as rows of ``LENGTH``, filled with 0."""
    data = np.frombuffer(text.lower().encode("utf-8", "surrogatepass"), dtype=np.uint8)
    return np.pad(data, (0, -len(data) % LENGTH)).reshape(-1, LENGTH)


class ByteNetwork:
    """One table for each place in a filter holds the weights of all bytes
    there, so a filter's answer is a sum of lookups."""

    def __init__(self, languages: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.uses = [np.repeat([o < w for w in WIDTHS], FILTERS) for o in range(max(WIDTHS))]
        self.tables = [rng.normal(0, 0.1, (256, int(u.sum()))).astype(np.float32) for u in self.uses]
        self.out = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), dtype=np.float32)

    def answers(self, rows: np.ndarray) -> np.ndarray:
        """Every filter at every place: window x place x filter.  Wider
        filters come last, so each table adds to the last columns."""
        total = self.tables[0][rows]
        for offset, table in enumerate(self.tables[1:], 1):
            total[:, :-offset, -table.shape[1] :] += table[rows[:, offset:]]
        return total[:, : LENGTH - max(WIDTHS) + 1]

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        parts = [self.answers(rows[i : i + 64]).max(axis=1) for i in range(0, len(rows), 64)]
        return _softmax(np.maximum(np.concatenate(parts), 0) @ self.out + self.bias)

    def train(self, rows: np.ndarray, labels: np.ndarray, epochs: int = 8, batch: int = 64, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        weight = 1 / np.bincount(labels, minlength=len(self.languages)).clip(1)
        weight = (weight / weight[labels].mean()).astype(np.float32)
        params = [*self.tables, self.out, self.bias]
        mean, square = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
        step = 0
        for _ in range(epochs):
            for some in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // batch)):
                step += 1
                for p, g, m, s in zip(params, self._gradients(rows[some], labels[some], weight), mean, square):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)

    def _gradients(self, rows: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
        answers = self.answers(rows)
        best = answers.argmax(axis=1)
        pooled = np.take_along_axis(answers, best[:, None], axis=1)[:, 0]
        hidden = np.maximum(pooled, 0)
        error = _softmax(hidden @ self.out + self.bias)
        error[np.arange(len(rows)), labels] -= 1
        error *= weight[labels][:, None] / len(rows)
        back = (error @ self.out.T) * (pooled > 0)
        grads = []
        for offset, (table, used) in enumerate(zip(self.tables, self.uses)):
            grad = np.zeros_like(table)
            seen = np.take_along_axis(rows, best[:, used] + offset, axis=1)
            np.add.at(grad, (seen, np.arange(table.shape[1])), back[:, used])
            grads.append(grad)
        return [*grads, hidden.T @ error, error.sum(axis=0)]


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit_languages(labelled: DataFrame) -> ByteNetwork:
    """Train on a sample of ``labelled`` (doc_id, text, lang)."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    known = labelled.where("lang IS NOT NULL AND text IS NOT NULL AND doc_id IS NOT NULL")
    picked = known.select("doc_id", "lang").withColumn("n", F.row_number().over(order)).where(F.col("n") <= PER_LANGUAGE)

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, lang, text in frame.itertuples(index=False):
                found = windows_of(text) if has_letter(text) else np.empty((0, LENGTH))
                for at in np.unique(np.linspace(0, len(found) - 1, PER_DOCUMENT).astype(int)) if len(found) else ():
                    rows.append((doc_id, lang, int(at), found[at].tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "lang", "at", "bytes"])

    # At most PER_LANGUAGE ids for each language.
    chosen = F.broadcast(picked.select("doc_id").distinct())
    sample = known.join(chosen, "doc_id").select("doc_id", "lang", "text")
    windows = sample.mapInPandas(cut, "doc_id long, lang string, at long, bytes binary").toPandas()
    windows = windows.sort_values(["doc_id", "at", "lang"])
    languages = sorted(windows["lang"].unique())
    network = ByteNetwork(languages)
    if languages:
        rows = np.frombuffer(b"".join(windows["bytes"]), dtype=np.uint8).reshape(-1, LENGTH)
        network.train(rows, np.searchsorted(languages, windows["lang"]))
    return network


def language_of(text: Column, network: ByteNetwork) -> Column:
    """A struct of the language of each text and its probability."""

    def one(text: str | None) -> tuple[str, float]:
        if not text or not network.languages or not has_letter(text):
            return UNKNOWN, 0.0
        share = network.probabilities(windows_of(text)).mean(axis=0)
        return network.languages[int(share.argmax())], min(1.0, float(share.max()))

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([one(x) for x in texts], columns=["lang_pred", "score"])

    return predict(text)


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document.  A quarter of them, picked by
    a checksum of the id, is never trained on and serves to measure accuracy."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    network = fit_languages(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), network).alias("p")).select(
        "doc_id", "held_out", "p.*"
    )
