"""Per-viewer access histories: newest-first numbering, last N, first and last seen.

Input of every operator here is a DataFrame of identified accesses as made
by :func:`viewtrail.operators.records.usable_records` (columns ``viewer``,
``date``, ``page``, ``query``, ``ts`` and ``ts_seconds`` at least).

Newest first means: ``ts`` descending, then ``page``, ``query`` and ``date``
ascending in binary string order. Rows still tied are identical documents.

Two strategies, chosen by what a task would have to hold:

* a bounded top-N (``n`` up to 1000) is ``row_number`` over a window with a
  ``rank <= n`` filter; Catalyst then inserts a partial ``WindowGroupLimit``
  before the shuffle, so no more than ``n`` rows per viewer and map task
  move, however skewed the viewers are;
* a whole history (``n = -1`` with ranks, or a large ``n``) is numbered by
  :func:`viewtrail.operators.ordering.number_within`, which splits a
  huge viewer across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtrail.functions import clock
from viewtrail.operators.layout import cluster_by_viewer
from viewtrail.operators.ordering import number_within
from viewtrail.operators.records import DOCUMENT_FIELDS

# Largest n that is served by a window with a group limit; Spark's own
# threshold for inserting WindowGroupLimit (windowGroupLimitThreshold).
GROUP_LIMIT_MAX = 1000

NEWEST_FIRST_KEY = "_newest_first"


def timed(df: DataFrame) -> DataFrame:
    """``df`` with ``ts`` and ``ts_seconds`` derived from ``date`` where they are missing.

    Lets the history operators take records straight from the parsing
    operators (which add ``ts`` only) or stored documents (which have none).
    """
    if "ts" not in df.columns:
        df = df.withColumn("ts", clock.access_time_of(F.col("date")))
    if "ts_seconds" not in df.columns:
        df = df.withColumn("ts_seconds", clock.access_seconds_of(F.col("date")))
    return df


def _newest_first(df: DataFrame, keep: list[str]) -> DataFrame:
    """Only ``keep`` and the newest-first key: the numbering materialises what it gets."""
    return timed(df).select(*keep, (-F.col("ts_seconds")).alias(NEWEST_FIRST_KEY))


def _keeps_nothing(n: int) -> bool:
    return n == 0 or n < -1


def viewer_history(records: DataFrame) -> DataFrame:
    """Every access with ``rank`` 1, 2, 3 ... newest first within its viewer."""
    ranked = number_within(
        _newest_first(records, list(DOCUMENT_FIELDS)),
        ["viewer"],
        [NEWEST_FIRST_KEY, "page", "query", "date"],
        name="rank",
    )
    return ranked.select(*DOCUMENT_FIELDS, F.col("rank").cast("int").alias("rank"))


def last_accesses_ranked(records: DataFrame, n: int = 3) -> DataFrame:
    """Each viewer's ``n`` newest accesses with their ``rank``.

    ``n > 0`` keeps ranks up to ``n``; ``n = -1`` keeps all; ``n = 0`` or
    ``n < -1`` keeps none. Repeated accesses each take a slot.
    """
    if _keeps_nothing(n):
        return viewer_history(records.limit(0))
    if n == -1 or n > GROUP_LIMIT_MAX:
        ranked = viewer_history(records)
        return ranked if n == -1 else ranked.filter(F.col("rank") <= n)
    order = Window.partitionBy("viewer").orderBy(
        F.col("ts_seconds").desc(), "page", "query", "date"
    )
    ranked = timed(records).select(*DOCUMENT_FIELDS, F.row_number().over(order).alias("rank"))
    return ranked.filter(F.col("rank") <= n)


def last_accesses(records: DataFrame, n: int = 3) -> DataFrame:
    """Each viewer's ``n`` newest accesses as documents (viewer, date, page, query)."""
    if n == -1:
        return records.select(*DOCUMENT_FIELDS)
    return last_accesses_ranked(records, n).select(*DOCUMENT_FIELDS)


def accesses_by_viewer(records: DataFrame) -> DataFrame:
    """Every access as a document, laid out so each viewer's documents lie together.

    Documents are in order of viewer over all written files; a large viewer
    spans neighbouring ones
    (see :func:`viewtrail.operators.layout.cluster_by_viewer`).
    """
    return cluster_by_viewer(records.select(*DOCUMENT_FIELDS), DOCUMENT_FIELDS)


def last_access_per_viewer_page(records: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` newest accesses of each viewer to each page, with ``rank``.

    Pages compare exactly. Within a (viewer, page) the order is ``ts``
    descending, then ``query`` and ``date`` ascending.
    """
    cols = ["viewer", "page", "date", "query"]
    if _keeps_nothing(n):
        return records.select(*cols, F.lit(0).alias("rank")).limit(0)
    if n == -1 or n > GROUP_LIMIT_MAX:
        ranked = number_within(
            _newest_first(records, cols),
            ["viewer", "page"],
            [NEWEST_FIRST_KEY, "query", "date"],
            name="rank",
        ).select(*cols, F.col("rank").cast("int").alias("rank"))
        return ranked if n == -1 else ranked.filter(F.col("rank") <= n)
    order = Window.partitionBy("viewer", "page").orderBy(
        F.col("ts_seconds").desc(), "query", "date"
    )
    ranked = timed(records).select(*cols, F.row_number().over(order).alias("rank"))
    return ranked.filter(F.col("rank") <= n)


def viewer_last_seen(records: DataFrame) -> DataFrame:
    """Each viewer's newest access (rank 1 of :func:`viewer_history`) and access count.

    A plain aggregate: the minimum of (-ts, page, query, date) picks the
    newest access with its tie-break, and partial aggregation before the
    shuffle keeps a hot viewer to one row per map task.
    """
    best = F.min(F.struct(-F.col("ts_seconds"), "page", "query", "date", "ts"))
    agg = timed(records).groupBy("viewer").agg(best.alias("_b"), F.count(F.lit(1)).alias("accesses"))
    return agg.select(
        "viewer",
        F.col("_b.ts").alias("ts"),
        F.col("_b.date").alias("date"),
        F.col("_b.page").alias("page"),
        F.col("_b.query").alias("query"),
        "accesses",
    )


def viewer_first_seen(records: DataFrame) -> DataFrame:
    """Each viewer's earliest access: smallest ts, then page, query, date ascending."""
    best = F.min(F.struct("ts_seconds", "page", "query", "date", "ts"))
    agg = timed(records).groupBy("viewer").agg(best.alias("_b"))
    return agg.select(
        "viewer",
        F.col("_b.ts").alias("ts"),
        F.col("_b.date").alias("date"),
        F.col("_b.page").alias("page"),
        F.col("_b.query").alias("query"),
    )


def lookup_viewer_page(docs: DataFrame, viewer: int, page: str) -> DataFrame:
    """One viewer's documents for one page, numbered ``pos`` newest first.

    ``docs`` holds viewer, date, page, query and ``ts_seconds``. Order:
    rolled time descending, then query and date ascending. The filter is
    pushed to the scan; the numbering splits a large match across tasks.
    """
    hits = docs.filter((F.col("viewer") == F.lit(viewer)) & (F.col("page") == F.lit(page)))
    numbered = number_within(
        _newest_first(hits, ["viewer", "page", "date", "query"]),
        ["viewer", "page"],
        [NEWEST_FIRST_KEY, "query", "date"],
        name="pos",
    )
    return numbered.select(
        "viewer", "page", "date", "query", F.col("pos").cast("int").alias("pos")
    )
