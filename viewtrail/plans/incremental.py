"""Incremental last-N: merge batches of newly landed log lines into a kept result.

State lives in a folder of published runs (see :mod:`viewtrail.sinks.changes`). Each
run holds

* ``documents``: the last-N documents, with rank, of the viewers that changed, and
* ``processed``: the (source_file, byte_offset) positions of the lines
  that were consumed.

A run becomes visible only when its commit marker is written, so the
documents and the record of processed lines change together: a batch
stopped part way leaves no trace, and rerunning it neither loses nor
double-counts a line. Top-N is decomposable (the top N of A and B is the
top N of top-N(A) and B), so each batch only merges with what is kept of its own viewers.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewtrail.functions import clock
from viewtrail.operators import history as hist
from viewtrail.operators.records import parse_records
from viewtrail.sinks import changes

POSITION = ["source_file", "byte_offset"]
RANKED_SCHEMA = T.StructType(
    [
        T.StructField("viewer", T.IntegerType()),
        T.StructField("date", T.StringType()),
        T.StructField("page", T.StringType()),
        T.StructField("query", T.StringType()),
        T.StructField("rank", T.IntegerType()),
    ]
)
POSITION_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("byte_offset", T.LongType())]
)


DOCUMENTS = changes.Table("documents", RANKED_SCHEMA, ["viewer"])
PROCESSED = changes.Table("processed", POSITION_SCHEMA, ["source_file"], replaces=False)


def current_documents(spark: SparkSession, state_dir: str) -> DataFrame:
    """The kept documents (viewer, date, page, query, rank)."""
    return changes.read_table(spark, state_dir, DOCUMENTS)


def processed_positions(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every line position consumed by a published run."""
    return changes.read_table(spark, state_dir, PROCESSED)


def process_batch(spark: SparkSession, batch: DataFrame, state_dir: str, n: int = 3) -> str:
    """Merge one batch of delivered lines (source_file, byte_offset, value) into the state.

    Lines whose position was consumed before, or repeats within the batch,
    are skipped. Lines are parsed first, so only the columns of a document are
    shuffled and kept, and not the line. The batch is read once: these columns stay on the
    executors' disks until it is known which lines are new. Returns the folder of the published run.
    """
    lines = parse_records(batch, "value", keep=POSITION)
    access = F.when(F.col("status") == "ok", F.struct("ts_seconds", *hist.DOCUMENT_FIELDS))
    once = lines.groupBy(*POSITION).agg(F.min(access).alias("_access")).persist(StorageLevel.DISK_ONLY)
    try:
        processed = changes.read_table(spark, state_dir, PROCESSED, touching=once, whole_folders=True)
        fresh = once.join(processed, POSITION, "left_anti").checkpoint()
    finally:
        once.unpersist()
    new_docs = fresh.filter(F.col("_access").isNotNull()).select("_access.*").select(*hist.DOCUMENT_FIELDS)
    kept = changes.read_table(spark, state_dir, DOCUMENTS, touching=new_docs).select("viewer", "date", "page", "query")
    pool = kept.unionByName(new_docs).select(
        "viewer",
        "date",
        "page",
        "query",
        clock.access_seconds_of(F.col("date")).alias("ts_seconds"),
    )
    ranked = hist.last_accesses_ranked(pool, n)
    number = changes.last_batch(spark, state_dir) + 1
    return changes.publish(spark, state_dir, number, [(DOCUMENTS, ranked), (PROCESSED, fresh.select(*POSITION))])
