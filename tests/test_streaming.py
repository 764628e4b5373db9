"""Streaming jobs on made-up landing files equal their batch counterparts."""

from __future__ import annotations

import datetime as dt
import glob

from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql import functions as F

from viewtrail.operators import history as hist
from viewtrail.operators import records as rec
from viewtrail.streaming import jobs

LINE = 'w00{h} 2012-08-01 {t} - "GET /p{i}?opensocial_viewer_id={v}" 200 5 "-" "UA"'


def _batch(spark, rows):
    return spark.createDataFrame(rows, jobs.LINE_SCHEMA)


def _land(spark, folder, batches):
    for i, rows in enumerate(batches):
        _batch(spark, rows).coalesce(1).write.parquet(f"{folder}/in/b{i:02d}")


def _made_up_batches():
    # Made-up deliveries: the second batch holds older accesses, a repeat and a bad line.
    landed = dt.datetime(2012, 8, 2)
    first = [
        ("f1", i, LINE.format(h=1, t=f"10:00:{i:02d}", i=i, v=1 + i % 3), landed) for i in range(9)
    ]
    second = [
        ("f2", i, LINE.format(h=2, t=f"09:00:{i:02d}", i=10 + i, v=1 + i % 3), landed) for i in range(6)
    ] + [first[0], ("f2", 99, "broken line", landed)]
    return [first, second]


def test_stream_last_access_equals_batch_and_survives_restart(spark, scratch):
    batches = _made_up_batches()
    for i, rows in enumerate(batches):
        _batch(spark, rows).coalesce(1).write.parquet(f"{scratch}/in/b{i:02d}")
    target, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    jobs.last_access_stream(spark, f"{scratch}/in/*", target, ckpt, 3, files_per_batch=1).awaitTermination()
    jobs.last_access_stream(spark, f"{scratch}/in/*", target, ckpt, 3, files_per_batch=1).awaitTermination()
    got = jobs.latest_table(spark, target, "documents", jobs.RANKED_SCHEMA)
    lines = _batch(spark, [r for b in batches for r in b])
    want = hist.last_accesses_ranked(rec.usable_records(lines), 3)
    assert sorted(got.collect()) == sorted(want.collect())


def test_stream_last_access_spreads_a_large_file_over_tasks(spark, scratch, monkeypatch):
    landed = dt.datetime(2012, 8, 2)
    # Made-up deliveries in a single file, which one task reads.
    _land(spark, scratch, [[("f", i, LINE.format(h=1, t="10:00:00", i=i, v=7), landed) for i in range(4000)]])
    largest, ranked = [], hist.last_accesses_ranked

    def watched(rows, n):
        sizes = rows.groupBy(F.spark_partition_id()).count()
        largest.append(sizes.agg(F.max("count")).first()[0])
        return ranked(rows, n)

    monkeypatch.setattr(hist, "last_accesses_ranked", watched)
    jobs.last_access_stream(spark, f"{scratch}/in/*", f"{scratch}/out", f"{scratch}/ckpt", 3).awaitTermination()
    assert largest and max(largest) < 2000
    assert jobs.latest_table(spark, f"{scratch}/out", "documents", jobs.RANKED_SCHEMA).count() == 3


def test_watermark_drops_only_late_hours(spark, scratch):
    landed = dt.datetime(2012, 8, 2)
    on_time = [("f", i, LINE.format(h=1, t=f"1{i}:00:00", i=i, v=5), landed) for i in range(5)]
    filler = [("k", 0, LINE.format(h=1, t="15:00:00", i=7, v=5), landed)]
    late = [("g", 0, LINE.format(h=1, t="10:30:00", i=9, v=5), landed)]
    fresh = [("h", 0, LINE.format(h=1, t="20:00:00", i=8, v=5), landed)]
    _land(spark, scratch, [on_time, filler, late, fresh])
    sink, ckpt = f"{scratch}/sink", f"{scratch}/ckpt"
    jobs.hourly_accesses_watermarked_stream(
        spark, f"{scratch}/in/*", sink, ckpt, delay="2 hours", files_per_batch=1
    ).awaitTermination()
    got = {r.hour.hour: r.lines for r in spark.read.schema(jobs.HOURLY_SCHEMA).parquet(sink).collect()}
    # Late lines are judged by the previous micro-batch's watermark: 12:00
    # after the first batch, so the 10:30 line arriving two batches later is
    # dropped. Hours ending by the last watermark (18:00) are written.
    assert got == {10: 1, 11: 1, 12: 1, 13: 1, 14: 1, 15: 1}


def test_dedup_stream_keeps_first_delivery(spark, scratch):
    early, later = dt.datetime(2012, 8, 2), dt.datetime(2012, 8, 5)
    first = [("f", 0, "a", early), ("f", 1, "b", early)]
    second = [("f", 0, "a", later), ("f", 2, "c", later), ("f", 2, "c", early)]
    _land(spark, scratch, [first, second])
    sink, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    jobs.dedup_lines_stream(spark, f"{scratch}/in/*", sink, ckpt, files_per_batch=1).awaitTermination()
    jobs.dedup_lines_stream(spark, f"{scratch}/in/*", sink, ckpt, files_per_batch=1).awaitTermination()
    got = sorted(
        (r.byte_offset, r.landed_at) for r in spark.read.schema(jobs.FIRST_DELIVERY_SCHEMA).parquet(sink).collect()
    )
    assert got == [(0, early), (1, early), (2, early)]


def test_dedup_stream_takes_many_positions_at_a_time(spark, scratch):
    # Made-up deliveries: every position twice in a batch, and again in the next one.
    copies = spark.range(120_000).selectExpr("'f' as source_file", "id % 60000 as byte_offset", "string(id) as value", "timestamp_ntz'2012-08-02' - make_dt_interval(0, 0, 0, id) as landed_at")
    for batch in range(2):
        copies.coalesce(1).write.parquet(f"{scratch}/in/b{batch}")
    query = jobs.dedup_lines_stream(spark, f"{scratch}/in/*", f"{scratch}/out", f"{scratch}/ckpt", files_per_batch=1)
    query.awaitTermination()
    # Spark's own operator keeps the positions; one that calls Python for each has another name.
    assert [state["operatorName"] for state in query.lastProgress["stateOperators"]] == ["dedupe"]
    got = spark.read.schema(jobs.FIRST_DELIVERY_SCHEMA).parquet(f"{scratch}/out")
    assert got.count() == 60_000 and got.filter("bigint(value) != byte_offset + 60000").count() == 0


def test_every_access_sink_is_exactly_once(spark, scratch):
    batches = _made_up_batches()
    _land(spark, scratch, batches)
    sink, ckpt = f"{scratch}/sink", f"{scratch}/ckpt"
    jobs.every_access_stream(spark, f"{scratch}/in/*", sink, ckpt, files_per_batch=1).awaitTermination()
    jobs.every_access_stream(spark, f"{scratch}/in/*", sink, ckpt, files_per_batch=1).awaitTermination()
    got = jobs.read_document_sink(spark, sink)
    lines = _batch(spark, [r for b in batches for r in b])
    want = rec.to_documents(rec.usable_records(lines))
    assert sorted(got.collect()) == sorted(want.collect())
    assert got.filter(F.col("viewer").isNull()).count() == 0


def test_upserted_stream_tables_equal_batch_results(spark, scratch):
    batches = _made_up_batches()
    _land(spark, scratch, batches)
    source = f"{scratch}/in/*"
    lines = _batch(spark, [r for b in batches for r in b])

    seen, seen_ckpt = f"{scratch}/seen", f"{scratch}/seen_ckpt"
    for _ in range(2):
        jobs.viewer_last_seen_stream(spark, source, seen, seen_ckpt, files_per_batch=1).awaitTermination()
    got = jobs.latest_table(spark, seen, "viewers", jobs.LAST_SEEN_SCHEMA)
    want = hist.viewer_last_seen(rec.usable_records(lines))
    assert sorted(got.collect()) == sorted(want.select(*jobs.LAST_SEEN_SCHEMA.names).collect())

    counts, counts_ckpt = f"{scratch}/counts", f"{scratch}/counts_ckpt"
    jobs.line_status_counts_stream(spark, source, counts, counts_ckpt, files_per_batch=1).awaitTermination()
    got = {r.status: r.lines for r in jobs.latest_table(spark, counts, "counts", jobs.COUNT_SCHEMA).collect()}
    want = {r.status: r["count"] for r in rec.classify_lines(lines).groupBy("status").count().collect()}
    assert got == want


def test_stateful_streams_write_one_file_to_a_folder(spark, scratch):
    landed = dt.datetime(2012, 8, 2)
    # Made-up deliveries of so many viewers that every task has rows of most folders.
    _land(spark, scratch, [[("f", i, LINE.format(h=1, t="10:00:00", i=i, v=1 + i), landed) for i in range(b, 900, 2)] for b in range(2)])
    target = f"{scratch}/seen"
    jobs.viewer_last_seen_stream(spark, f"{scratch}/in/*", target, f"{scratch}/ckpt", files_per_batch=1).awaitTermination()
    folders = [glob.glob(f"{folder}/*.parquet") for folder in glob.glob(f"{target}/run-*/viewers/_bucket=*")]
    assert len(folders) == 64 and {len(files) for files in folders} == {1}
    assert jobs.latest_table(spark, target, "viewers", jobs.LAST_SEEN_SCHEMA).count() == 900


def test_hourly_stream_stores_no_rows_it_writes_once(spark, scratch, monkeypatch):
    _land(spark, scratch, _made_up_batches())
    stored, persist = [], DataFrame.persist
    monkeypatch.setattr(DataFrame, "persist", lambda df, *a, **k: stored.append(df.columns) or persist(df, *a, **k))
    target = f"{scratch}/hourly"
    jobs.hourly_accesses_stream(spark, f"{scratch}/in/*", target, f"{scratch}/ckpt", files_per_batch=1).awaitTermination()
    assert jobs.latest_table(spark, target, "hourly", jobs.HOURLY_SCHEMA).agg(F.sum("lines")).first()[0] == 16
    assert stored == []


def test_hourly_stream_counts_late_lines_too(spark, scratch):
    batches = _made_up_batches()
    _land(spark, scratch, batches)
    target, ckpt = f"{scratch}/hourly", f"{scratch}/hourly_ckpt"
    jobs.hourly_accesses_stream(spark, f"{scratch}/in/*", target, ckpt, files_per_batch=1).awaitTermination()
    got = {(r.host, r.hour): (r.lines, r.ok_lines) for r in jobs.latest_table(spark, target, "hourly", jobs.HOURLY_SCHEMA).collect()}
    lines = _batch(spark, [r for b in batches for r in b])
    recs = rec.parse_records(lines).filter("status <> 'malformed'").collect()
    want = {}
    for r in recs:
        key = (r.host, r.ts.replace(minute=0, second=0, microsecond=0))
        lines_n, ok_n = want.get(key, (0, 0))
        want[key] = (lines_n + 1, ok_n + (r.status == "ok"))
    assert got == want
