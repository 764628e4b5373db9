"""Structured Streaming jobs over log lines as they land.

The source is a folder of Parquet files of delivered lines (source_file,
byte_offset, value, landed_at), read as a stream; each new file is picked
up once and the query's progress is kept in its checkpoint folder.

Two kinds of sinks keep results exactly once across stops and restarts:

* append-only results (every access, first deliveries, watermarked hourly
  counts) go to Spark's file sink, whose commit log records which files
  belong to which micro-batch;
* results that change (per-viewer last N, last seen, counts) are kept as
  changes (see :mod:`viewtrail.sinks.changes`): one published run per
  micro-batch, with the keys that it touched. A micro-batch that Spark
  replays after a stop finds its run already published and is skipped, and
  a run stopped before publishing is never seen, so every line counts once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewtrail.functions import clock
from viewtrail.operators import history as hist
from viewtrail.operators.records import parse_records
from viewtrail.sinks import changes
from viewtrail.sinks.documents import DOCUMENT_SCHEMA, read_documents

LINE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("byte_offset", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)
POSITION = ["source_file", "byte_offset"]
ADAPTIVE = "spark.sql.adaptive.enabled"


def line_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Delivered lines read as a stream from the Parquet files landing in ``source_dir``."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _records(lines: DataFrame) -> DataFrame:
    return parse_records(lines, "value", keep=["source_file", "byte_offset", "landed_at"])


def _start(writer, checkpoint: str, trigger: dict):
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


# Results kept as changes, one published run per micro-batch.

#: What tells the rows of each kept table apart.
KEYS = {"documents": ["viewer"], "viewers": ["viewer"], "counts": ["status"], "hourly": ["host", "hour"]}


def latest_table(spark: SparkSession, target: str, name: str, schema: T.StructType) -> DataFrame:
    """The current rows of table ``name`` under ``target`` (empty if nothing was published)."""
    return changes.read_table(spark, target, changes.Table(name, schema, KEYS[name]))


def _exactly_once(spark: SparkSession, target: str, name: str, schema: T.StructType, prepare=lambda batch: batch, changed=None):
    """foreachBatch function that publishes the rows ``changed(prepare(batch))`` once per batch id.

    ``changed`` may go through the prepared rows several times, so they are stored and made once.
    Without it they are written in one pass and not stored.

    Spark turns adaptive execution off in the session of a stream that keeps state, and then ignores
    the hint that gathers the rows of a folder before they are written. Every task would write a small
    file to every folder, so a run is published with the caller's setting.
    """

    def apply(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > changes.last_batch(spark, target):
            conf = batch_df.sparkSession.conf
            adaptive = conf.get(ADAPTIVE)
            conf.set(ADAPTIVE, spark.conf.get(ADAPTIVE))
            rows = prepare(batch_df)
            try:
                merged = changed(rows.persist()) if changed else rows
                changes.publish(spark, target, batch_id, [(changes.Table(name, schema, KEYS[name]), merged)])
            finally:
                if changed:
                    rows.unpersist()
                conf.set(ADAPTIVE, adaptive)

    return apply


RANKED_SCHEMA = T.StructType(DOCUMENT_SCHEMA.fields + [T.StructField("rank", T.IntegerType())])


def last_access_stream(
    spark: SparkSession, source_dir: str, target: str, checkpoint: str, n: int = 3,
    files_per_batch: int | None = None, trigger: dict | None = None,
):
    """Keep each identified viewer's ``n`` newest accesses current as lines stream in.

    Each micro-batch merges its usable lines with the kept documents of the same viewers and
    keeps the top ``n`` per viewer (top-N is decomposable), so lines older
    than ones already seen still land in the right place. Lines are dealt out before they are
    parsed and sorted, as a landed file is often read by a single task, whatever its size.
    """

    table = changes.Table("documents", RANKED_SCHEMA, KEYS["documents"])

    def accesses(batch_df: DataFrame) -> DataFrame:
        dealt = batch_df.select("value", F.xxhash64(*POSITION).alias("_deal")).hint("rebalance", F.col("_deal"))
        return parse_records(dealt.select("value")).filter(F.col("status") == "ok").select(*hist.DOCUMENT_FIELDS)

    def changed(fresh: DataFrame) -> DataFrame:
        kept = changes.read_table(spark, target, table, touching=fresh)
        pool = kept.select(*hist.DOCUMENT_FIELDS).unionByName(fresh)
        return hist.last_accesses_ranked(pool.withColumn("ts_seconds", clock.access_seconds_of(F.col("date"))), n)

    writer = line_stream(spark, source_dir, files_per_batch).writeStream.foreachBatch(
        _exactly_once(spark, target, "documents", RANKED_SCHEMA, accesses, changed)
    )
    return _start(writer, checkpoint, trigger or {"availableNow": True})


LAST_SEEN_SCHEMA = T.StructType(
    [
        T.StructField("viewer", T.IntegerType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("date", T.StringType()),
        T.StructField("page", T.StringType()),
        T.StructField("query", T.StringType()),
        T.StructField("accesses", T.LongType()),
    ]
)


def viewer_last_seen_stream(
    spark: SparkSession, source_dir: str, target: str, checkpoint: str,
    files_per_batch: int | None = None, trigger: dict | None = None,
):
    """Upsert each viewer's newest access and access count as lines stream in.

    A streaming aggregate keeps per-viewer state (newest access and count)
    in the state store; in update mode each micro-batch emits only the
    viewers it changed, and those rows replace the viewers' rows in the
    published table.
    """
    recs = _records(line_stream(spark, source_dir, files_per_batch)).filter(F.col("status") == "ok")
    best = F.min(F.struct((-F.col("ts_seconds")).alias("k"), "page", "query", "date", "ts"))
    state = recs.groupBy("viewer").agg(best.alias("_b"), F.count(F.lit(1)).alias("accesses"))
    changed = state.select(
        "viewer",
        F.col("_b.ts").alias("ts"),
        F.col("_b.date").alias("date"),
        F.col("_b.page").alias("page"),
        F.col("_b.query").alias("query"),
        "accesses",
    )

    writer = changed.writeStream.outputMode("update").foreachBatch(_exactly_once(spark, target, "viewers", LAST_SEEN_SCHEMA))
    return _start(writer, checkpoint, trigger or {"availableNow": True})


def every_access_stream(
    spark: SparkSession, source_dir: str, sink_dir: str, checkpoint: str,
    files_per_batch: int | None = None, trigger: dict | None = None,
):
    """Append every identified access as a JSON document to ``sink_dir``, exactly once."""
    recs = _records(line_stream(spark, source_dir, files_per_batch)).filter(F.col("status") == "ok")
    docs = recs.select(*hist.DOCUMENT_FIELDS)
    writer = docs.writeStream.format("json").outputMode("append").option("path", sink_dir)
    return _start(writer, checkpoint, trigger or {"availableNow": True})


def read_document_sink(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Documents committed to a streaming file sink (its commit log decides the files)."""
    return read_documents(spark, sink_dir)


COUNT_SCHEMA = T.StructType(
    [T.StructField("status", T.StringType()), T.StructField("lines", T.LongType())]
)
HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("host", T.StringType()),
        T.StructField("hour", T.TimestampNTZType()),
        T.StructField("lines", T.LongType()),
        T.StructField("ok_lines", T.LongType()),
    ]
)


def line_status_counts_stream(
    spark: SparkSession, source_dir: str, target: str, checkpoint: str,
    files_per_batch: int | None = None, trigger: dict | None = None,
):
    """Running line counts per status; changed counts are upserted each micro-batch."""
    recs = _records(line_stream(spark, source_dir, files_per_batch))
    counts = recs.groupBy("status").agg(F.count(F.lit(1)).alias("lines"))
    writer = counts.writeStream.outputMode("update").foreachBatch(_exactly_once(spark, target, "counts", COUNT_SCHEMA))
    return _start(writer, checkpoint, trigger or {"availableNow": True})


def hourly_accesses_stream(
    spark: SparkSession, source_dir: str, target: str, checkpoint: str,
    files_per_batch: int | None = None, trigger: dict | None = None,
):
    """Lines and 'ok' lines per host and hour of access time; late lines still count.

    No watermark: an hour's counts stay updatable for as long as lines for
    it may arrive. State is one row per (host, hour) that occurs.
    """
    recs = _records(line_stream(spark, source_dir, files_per_batch)).filter(
        F.col("status") != "malformed"
    )
    counts = recs.groupBy("host", F.date_trunc("hour", F.col("ts")).cast("timestamp_ntz").alias("hour")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("status") == "ok", F.lit(1))).alias("ok_lines"),
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(_exactly_once(spark, target, "hourly", HOURLY_SCHEMA))
    return _start(writer, checkpoint, trigger or {"availableNow": True})


_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def hourly_accesses_watermarked_stream(
    spark: SparkSession, source_dir: str, sink_dir: str, checkpoint: str, delay: str = "2 hours",
    files_per_batch: int | None = None, trigger: dict | None = None,
):
    """Hourly counts per host that drop lines later than ``delay`` behind the newest access.

    The watermark trails the newest access time seen by ``delay``; a line
    whose hour is already behind it is dropped, and an hour's row is written
    once, to an append-only file sink, when the watermark passes its end.
    State therefore stays bounded by the hours inside the delay. As in Spark's
    stateful operators, a line counts as late against the watermark of the
    previous micro-batch, so dropping trails the watermark by one batch.
    Event time
    is the rolled access time read as a UTC instant: a constant shift of
    the zone-free time, so lateness is measured exactly.
    """
    recs = _records(line_stream(spark, source_dir, files_per_batch)).filter(
        F.col("status") != "malformed"
    )
    timed = recs.withColumn("_event", F.timestamp_seconds(F.col("ts_seconds")))
    counts = (
        timed.withWatermark("_event", delay)
        .groupBy("host", F.window("_event", "1 hour").alias("_w"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(F.col("status") == "ok", F.lit(1))).alias("ok_lines"),
        )
    )
    hour = F.expr(f"timestampadd(SECOND, unix_seconds(_w.start), {_EPOCH_NTZ})")
    out = counts.select("host", hour.alias("hour"), "lines", "ok_lines")
    writer = out.writeStream.format("parquet").outputMode("append").option("path", sink_dir)
    return _start(writer, checkpoint, trigger or {"availableNow": True})


FIRST_DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("byte_offset", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)


#: Positions of a micro-batch are dealt into so many groups to find the earliest copies.
GROUPS = 512


def _earliest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The copy that landed first of each line position in a group; other copies are not held for long."""
    kept, held, rows = None, [], 0

    def reduced() -> pa.Table:
        found = pa.Table.from_batches(held) if kept is None else pa.concat_tables([kept, pa.Table.from_batches(held)])
        found = found.sort_by([("landed_at", "ascending"), ("value", "ascending")])
        first = found.select(POSITION).append_column("row", pa.array(range(len(found)), pa.int64())).group_by(POSITION).aggregate([("row", "min")])
        return found.take(first["row_min"])

    for batch in batches:
        held.append(batch.select(FIRST_DELIVERY_SCHEMA.names))
        rows += batch.num_rows
        if rows > 50_000 + (0 if kept is None else len(kept)):
            kept, held, rows = reduced(), [], 0
    if held:
        kept = reduced()
    if kept is not None:
        yield from kept.to_batches()


def dedup_lines_stream(
    spark: SparkSession, source_dir: str, sink_dir: str, checkpoint: str,
    files_per_batch: int | None = None, trigger: dict | None = None,
):
    """Pass only the first delivery of each line position (source_file, byte_offset).

    Within one micro-batch the copy that landed first wins; the groups in which it is looked
    for are processed as Arrow tables. Spark's own streaming de-duplication then remembers
    every position seen, so a later copy is dropped whatever its delay. First deliveries
    are appended to a file sink in ``sink_dir`` (exactly once, by the sink's commit log).
    """
    lines = line_stream(spark, source_dir, files_per_batch)
    group = F.pmod(F.xxhash64(*POSITION), F.lit(GROUPS)).alias("_group")
    earliest = lines.groupBy(group).applyInArrow(_earliest, FIRST_DELIVERY_SCHEMA)
    writer = earliest.dropDuplicates(POSITION).writeStream.format("parquet").outputMode("append").option("path", sink_dir)
    return _start(writer, checkpoint, trigger or {"availableNow": True})
