"""Maintenance of a stored per-viewer document collection.

Documents are rows (doc_id, viewer, date, page, query). Reruns of the
last-N job appended duplicate copies and some writers stored a NULL query;
these operators check, deduplicate, trim, merge and look up documents.
Documents compare on (viewer, date, page, query); where stated, a NULL
query compares equal to ''.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtrail.functions import clock
from viewtrail.operators.history import GROUP_LIMIT_MAX
from viewtrail.operators.ordering import number_within

DOC_FIELDS = ["viewer", "date", "page", "query"]

# Problems reported by :func:`validate`, in the order they are checked.
NULL_QUERY = "null_query"
BAD_DATE = "bad_date"
BAD_VIEWER = "bad_viewer"
EMPTY_PAGE = "empty_page"


def validate(docs: DataFrame) -> DataFrame:
    """One row (doc_id, problem) per document that breaks the collection's schema."""
    problem = (
        F.when(F.col("query").isNull(), F.lit(NULL_QUERY))
        .when(~clock.is_calendar_time(F.col("date")), F.lit(BAD_DATE))
        .when(F.coalesce(F.col("viewer") <= 0, F.lit(True)), F.lit(BAD_VIEWER))
        .when(F.col("page") == "", F.lit(EMPTY_PAGE))
    )
    checked = docs.select("doc_id", problem.alias("problem"))
    return checked.filter(F.col("problem").isNotNull())


def dedup(docs: DataFrame) -> DataFrame:
    """One document per group of copies: the smallest doc_id and the group size.

    Grouping treats two NULL queries as equal and NULL as different from ''.
    """
    return docs.groupBy(*DOC_FIELDS).agg(
        F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies")
    ).select("doc_id", *DOC_FIELDS, "copies")


def _with_time_key(docs: DataFrame) -> DataFrame:
    return docs.withColumn("_ts_seconds", clock.access_seconds_of(F.col("date")))


def trim(docs: DataFrame, n: int = 3) -> DataFrame:
    """Each viewer's ``n`` newest distinct documents, ranked; the rest are to be deleted.

    Input: deduplicated documents. Order: rolled-over time of date
    descending, then page, query (NULL first), date and doc_id ascending.
    """
    keyed = _with_time_key(docs)
    order = [F.col("_ts_seconds").desc(), "page", F.col("query").asc_nulls_first(), "date", "doc_id"]
    cols = ["doc_id", *DOC_FIELDS]
    if n == 0 or n < -1:
        return keyed.select(*cols, F.lit(0).alias("rank")).limit(0)
    if n == -1 or n > GROUP_LIMIT_MAX:
        ranked = number_within(keyed.select(*cols, "_ts_seconds"), ["viewer"], order, name="rank")
        ranked = ranked.select(*cols, F.col("rank").cast("int").alias("rank"))
        return ranked if n == -1 else ranked.filter(F.col("rank") <= n)
    window = Window.partitionBy("viewer").orderBy(*[F.col(c) if isinstance(c, str) else c for c in order])
    ranked = keyed.select(*cols, F.row_number().over(window).alias("rank"))
    return ranked.filter(F.col("rank") <= n)


def lookup(docs: DataFrame, viewer: int, page: str | None = None) -> DataFrame:
    """One viewer's documents (optionally one page) in index order, numbered ``pos``.

    Index order: page ascending, date descending as text, then doc_id.
    """
    hits = docs.select("doc_id", "viewer", "page", "date", "query").filter(F.col("viewer") == F.lit(viewer))
    if page is not None:
        hits = hits.filter(F.col("page") == F.lit(page))
    numbered = number_within(
        hits, ["viewer"], ["page", F.col("date").desc(), "doc_id"], name="pos"
    )
    return numbered.select(
        F.col("pos").cast("int").alias("pos"), "doc_id", "viewer", "page", "date", "query"
    )


def merge(stored: DataFrame, fresh: DataFrame, n: int = 3) -> DataFrame:
    """Merge new documents into a stored collection, keeping each viewer's ``n`` newest.

    ``stored`` and ``fresh`` hold viewer, date, page, query. The pool keeps
    one copy per (viewer, date, page, query) with NULL compared as '', and
    prefers the stored copy, so a kept stored document keeps its query as
    stored and merging the same logs twice changes nothing. Viewers absent
    from ``fresh`` keep their documents. Per viewer: rolled time descending,
    then page, query, date ascending; ``rank`` 1..n.

    Copies share a dense rank, so for a bounded ``n`` Spark drops all rows
    past the ``n``-th distinct document before the shuffle.
    """
    pool = stored.select(*DOC_FIELDS, F.lit(0).alias("_src")).unionByName(
        fresh.select(*DOC_FIELDS, F.lit(1).alias("_src"))
    )
    order = [F.col("_ts_seconds").desc(), "page", "_qkey", "date"]
    pool = _with_time_key(pool.withColumn("_qkey", F.coalesce(F.col("query"), F.lit(""))))
    if 0 < n <= GROUP_LIMIT_MAX:
        newest = F.dense_rank().over(Window.partitionBy("viewer").orderBy(*order))
        pool = pool.withColumn("_newest", newest).filter(F.col("_newest") <= n)
    keyed = (
        pool.groupBy("viewer", "date", "page", "_qkey", "_ts_seconds")
        .agg(F.min(F.struct("_src", "query")).alias("_pick"))
        .select("viewer", "date", "page", "_qkey", "_ts_seconds", F.col("_pick.query").alias("query"))
    )
    if n == 0 or n < -1:
        return keyed.select(*DOC_FIELDS, F.lit(0).alias("rank")).limit(0)
    if n == -1 or n > GROUP_LIMIT_MAX:
        ranked = number_within(keyed.select(*DOC_FIELDS, "_qkey", "_ts_seconds"), ["viewer"], order, name="rank")
        ranked = ranked.select(*DOC_FIELDS, F.col("rank").cast("int").alias("rank"))
        return ranked if n == -1 else ranked.filter(F.col("rank") <= n)
    window = Window.partitionBy("viewer").orderBy(*order)
    ranked = keyed.select(*DOC_FIELDS, F.row_number().over(window).alias("rank"))
    return ranked.filter(F.col("rank") <= n)


def changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Documents in exactly one of two collections: 'added' (only after) or 'removed'.

    Documents compare on viewer, date, page and query, NULL query as ''. One
    full outer join on that key reads each collection once.
    """
    key = ["viewer", "date", "page", "_qkey"]

    def keyed(df: DataFrame, tag: str) -> DataFrame:
        return df.select(
            "viewer", "date", "page", F.coalesce(F.col("query"), F.lit("")).alias("_qkey"),
            F.col("query").alias(f"_q_{tag}"), F.lit(True).alias(f"_in_{tag}"),
        )

    both = keyed(before, "b").join(keyed(after, "a"), key, "full_outer")
    only_after = F.col("_in_b").isNull()
    only_before = F.col("_in_a").isNull()
    return both.filter(only_after | only_before).select(
        F.when(only_after, F.lit("added")).otherwise(F.lit("removed")).alias("change"),
        "viewer",
        "date",
        "page",
        F.when(only_after, F.col("_q_a")).otherwise(F.col("_q_b")).alias("query"),
    )
