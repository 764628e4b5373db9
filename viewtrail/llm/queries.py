"""The corpus operators applied to the tables of a folder.

Each function takes (spark, folder) and reads its table whole.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtrail.llm import conversations, decontaminate, extraction, language, merkle, mixing, near_duplicates, ranking, repeats, secret_scan, token_files, warc
from viewtrail.llm.common import fresh_output_path, read_table


def stored_tokens(docs: DataFrame) -> DataFrame:
    """Write ``docs`` as packed token files, read them back, and digest each document's ids."""
    path = fresh_output_path(docs.sparkSession, "tokens")
    token_files.write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_files.read_token_files(docs.sparkSession, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token files: where each one's ids start, how many they are and their checksum."""
    return stored_tokens(read_table(spark, folder, "documents"))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near duplicates and its number of links."""
    return near_duplicates.link_documents(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain, with the place and the similarity."""
    return decontaminate.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def held_out(docs: DataFrame) -> Column:
    """A quarter of the documents, by their id, that no language profile is learned from."""
    return F.coalesce(F.pmod(F.crc32(docs["doc_id"].cast("string")), F.lit(4)) == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, predicted by profiles learned from three quarters of them."""
    docs = read_table(spark, folder, "documents")
    profiles = language.learn_profiles(docs.filter(~held_out(docs)))
    found = docs.select("doc_id", held_out(docs).alias("held_out"), language.language_of(docs["text"], profiles).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 5, 2 and 1 in turn."""
    docs = read_table(spark, folder, "documents")
    found = mixing.mix(docs, mixing.repeating_weights(docs, [5, 2, 1]))
    return found.select("doc_id", "size", "source_size", "target", "taken", "rate", "copies")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, counted and listed, scanned with a new ledger."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = secret_scan.scan_versions(docs, fresh_output_path(spark, "secret-ledger"))
    base = F.filter("findings", lambda f: f["kind"].isin("assign", "access", "hex"))
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(secret_scan.spans(base), 256).alias("base_sha256"),
        secret_scan.spans(F.col("findings")).alias("spans"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, with how they react to an edit and to another document."""
    return merkle.compare_with_next(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extraction.extract_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives and list the captures read back from them, in order of URL and time."""
    path = fresh_output_path(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), path)
    captures = warc.index_archives(spark, path)
    first = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return captures.select(*first, *[c for c in captures.columns if c not in first])


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Conversations that no longer one contains, as training text."""
    return conversations.render(conversations.maximal_conversations(read_table(spark, folder, "conversations")))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that answer each benchmark item best."""
    return ranking.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages that occur more than once are removed."""
    found = repeats.remove_repeats(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
