"""Jobs over the stored access-document collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtrail.operators import stored as st
from viewtrail.operators.records import to_documents
from viewtrail.plans.lines import usable
from viewtrail.sinks.documents import publish_run
from viewtrail.sources.tables import access_docs, fresh_output_path


def access_docs_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.validate(access_docs(spark, tables_dir))


def access_docs_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.dedup(access_docs(spark, tables_dir))


def access_docs_trim(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Repair the collection, then read it back: each viewer's ``n`` newest distinct documents."""
    docs = access_docs(spark, tables_dir)
    run = replace_with_trimmed(spark, docs, fresh_output_path(spark, "trimmed_docs"), n)
    return spark.read.schema(st.trim(docs, n).schema).json(run)


def access_docs_lookup(
    spark: SparkSession, tables_dir: str, viewer: int | None = None, page: str | None = None
) -> DataFrame:
    """One viewer's stored documents in index order.

    Without a viewer it looks up the viewer holding the most documents;
    the choice is a Spark aggregate that returns one row.
    """
    docs = access_docs(spark, tables_dir)
    if viewer is None:
        top = (
            docs.groupBy("viewer")
            .agg(F.count(F.lit(1)).alias("_n"))
            .orderBy(F.col("_n").desc(), "viewer")
            .limit(1)
            .collect()
        )
        viewer = top[0]["viewer"] if top else 0
    return st.lookup(docs, viewer, page)


def merged_documents(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    stored = access_docs(spark, tables_dir).select(*st.DOC_FIELDS)
    fresh = to_documents(usable(spark, tables_dir))
    return st.merge(stored, fresh, n)


def last_access_merge(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Merge the log's accesses into the collection, then read it back: each viewer's ``n`` newest."""
    stored, fresh = access_docs(spark, tables_dir), to_documents(usable(spark, tables_dir))
    run = replace_with_merged(spark, stored, fresh, fresh_output_path(spark, "merged_docs"), n)
    return spark.read.schema(st.merge(stored.select(*st.DOC_FIELDS), fresh, n).schema).json(run)


def viewer_docs_changes(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Documents a merge adds to or removes from the deduplicated collection."""
    before = st.dedup(access_docs(spark, tables_dir)).select(*st.DOC_FIELDS)
    after = merged_documents(spark, tables_dir, n).select(*st.DOC_FIELDS)
    return st.changes(before, after)


def replace_with_trimmed(spark: SparkSession, docs: DataFrame, target: str, n: int = 3) -> str:
    """Publish the repaired collection: each viewer's ``n`` newest distinct documents.

    The kept documents, with their doc_id and rank, become a new published run under ``target``; readers
    of the collection (:func:`viewtrail.sinks.documents.read_committed_documents`)
    see only them from then on, and the documents left out are gone from the
    collection without deleting any file the job did not write.
    """
    kept = st.trim(st.dedup(docs).drop("copies"), n)
    return publish_run(spark, kept, target)


def replace_with_merged(
    spark: SparkSession, stored_docs: DataFrame, fresh_docs: DataFrame, target: str, n: int = 3
) -> str:
    """Publish the merge of new documents into a collection as its new content."""
    merged = st.merge(stored_docs.select(*st.DOC_FIELDS), fresh_docs, n)
    return publish_run(spark, merged, target)
