"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before kept and is stored before
the next one starts, so that a lost executor or a stop costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import languages, leaks, near_duplicates, packing, personal_data
from reelhouse.llm.common import table
from reelhouse.session import stored

#: Least share of a text's letter n-grams that its language must contain.
READABLE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones are written in."""
    found = languages.identify(languages.learn_languages(docs), F.col("text"))
    return docs.where((found["lang_pred"] != "und") & (found["score"] >= READABLE))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item of five words or more; shorter ones turn up by chance."""
    found = leaks.find_leaks(docs, table(spark, folder, "benchmark"), least=5)
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data in their texts masked."""
    clean = docs.withColumn("text", personal_data.masked(personal_data.learn_field(docs), F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents with their places in training sequences."""
    return packing.pack_tokens(docs)


STAGES = [
    ("known_language", known_language),
    ("one_of_each", one_of_each),
    ("without_benchmark", without_benchmark),
    ("without_personal_data", without_personal_data),
    ("packed", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, from the documents table to packed sequences."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
