"""From raw documents to packed training batches.

Each stage is a function of (spark, docs, sf_dir) that works on all documents its
predecessor kept.  ``run`` writes every stage's result below the shared folder
and reads it back, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workledger.llm import language, lines, mixing, packing, simhash
from workledger.llm.columns import set_aside
from workledger.session import new_work_path
from workledger.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: they are null or have no letters."""
    profiles = language.learn_profiles(docs)
    return docs.where(language.language_mixture(profiles, F.col("text"))["language"] != language.UNDETERMINED)


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines out of a document that an earlier one holds; ``n_chars`` follows the text."""
    plain, named = set_aside(docs, "doc_id", "text", "n_chars")
    shorter = lines.drop_recurring_lines(plain).drop("dropped_lines")
    if "n_chars" in docs.columns:
        shorter = shorter.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return named(shorter)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay all documents out in training batches."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("recurring lines", drop_recurring_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
