"""From raw documents to token files: the training-data pipeline.

Every stage takes (spark, docs, folder) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents. All but the
last keep the columns of ``documents`` (doc_id, text, lang, source, n_chars).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtrail.llm import decontaminate, language, mixing, near_duplicates, queries
from viewtrail.llm.common import read_table, saved

#: Below this a text shares hardly any letter sequence with its nearest language; prose scores 0.4 and more.
LEAST_SCORE = 0.1


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the languages that ``lang`` names; where it is null, it is filled in."""
    found = language.language_of(docs["text"], language.learn_profiles(docs)).alias("found")
    told = docs.select(F.struct(*docs.columns).alias("row"), found)
    return (
        told.filter((F.col("found.lang_pred") != language.UNDETERMINED) & (F.col("found.score") >= LEAST_SCORE))
        .select(F.col("row").withField("lang", F.coalesce("row.lang", "found.lang_pred")).alias("row"))
        .select("row.*")
    )


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.one_of_each(docs)


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no item of the table ``benchmark``."""
    return decontaminate.without_leaks(docs, read_table(spark, folder, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that sources weigh 5, 2 and 1 in turn."""
    return mixing.mixed(docs, mixing.repeating_weights(docs, [5, 2, 1]))


def token_output(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix as token files, and where each document lies in them."""
    return queries.stored_tokens(docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_leaks),
    ("mix", mixed_sources),
    ("tokens", token_output),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(spark, stage(spark, docs, folder), f"stage-{name.replace(' ', '-')}")
    return docs
