"""From raw documents to token ids, in five stages.

Each stage reads all that the one before it kept: texts of low quality go, one
of each group of near duplicates stays, private data gets surrogates,
documents are repeated until the languages are mixed as wanted, and what is
left is encoded.  ``run`` writes every stage's result as Parquet in the shared
folder and starts the next from there, so a lost executor costs one stage at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.bpe import read_vocabulary, token_ids
from tillroll.llm.mixing import mixed
from tillroll.llm.near_dups import without_near_duplicates
from tillroll.llm.quality import trusted_documents, with_quality
from tillroll.llm.surrogates import with_surrogates
from tillroll.session import new_work_path
from tillroll.sources.tables import materialize

KEY = b"replace this key"
ALIKE = 80  # hundredths of similarity from which documents are near duplicates


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules; ``labels`` names trusted ones."""
    trusted = trusted_documents(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return with_quality(docs, trusted).where("quality.kept").drop("quality")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs, ALIKE).select(*docs.columns)


def replace_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents with surrogates for private data."""
    return with_surrogates(docs, KEY).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of rarer languages repeated; none is dropped."""
    return mixed(docs, "lang")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, lang, source and the token ids of each text."""
    return docs.select("doc_id", "lang", "source", token_ids(F.col("text"), read_vocabulary()).alias("ids"))


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each),
    ("private_data", replace_private_data),
    ("mixing", mix_languages),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), new_work_path(spark, f"corpus_{name}"))
    return docs
