"""Reading log files and writing documents, lookup tables and tab-separated text."""

from __future__ import annotations

import bz2
import glob
import gzip
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from viewtrail.operators import records as rec
from viewtrail.plans import incremental, jobs
from viewtrail.sinks import documents as sinks
from viewtrail.sources import textlogs
from viewtrail.sources.tables import read_table

DOCS = [
    (1, "2012-08-01 10:00:00", "/a", ""),
    (1, "2012-08-01 10:00:04", "/b", ""),
    (1, "2012-08-01 10:00:02", "/c", "x=1"),
    (2, "2012-08-01 10:00:00", "/a", ""),
    (3, "2012-08-01 10:00:00", "/dup", ""),
    (3, "2012-08-01 10:00:00", "/dup", ""),
]


def _write(path: str, data: bytes, gz: bool = False) -> None:
    if gz:
        with gzip.open(path, "wb") as fh:
            fh.write(data)
    else:
        with open(path, "wb") as fh:
            fh.write(data)


def test_read_logs_line_endings_gzip_and_hidden_files(spark, scratch):
    # Made-up files: mixed terminators, no final newline, a BOM, bad bytes.
    _write(f"{scratch}/a.log", b"\xef\xbb\xbfone\r\ntwo\rthree\nbad \xff\xfe bytes\nlast")
    _write(f"{scratch}/b.log.gz", b"g1\ng2\n", gz=True)
    _write(f"{scratch}/_x", b"hidden\n")
    _write(f"{scratch}/.x", b"hidden\n")
    got = sorted(r.value for r in textlogs.read_logs(spark, scratch).collect())
    assert got == sorted(["one", "two", "three", "bad �� bytes", "last", "g1", "g2"])
    both = f"{scratch}/a.log,{scratch}/b.log.gz"
    assert textlogs.read_logs(spark, both).count() == 7
    assert textlogs.read_logs(spark, f"{scratch}/{{a.log,b.log.gz}}").count() == 7
    assert textlogs.read_logs(spark, [f"{scratch}/*.gz"]).count() == 2


def test_read_logs_reads_folders_of_folders(spark, scratch):
    # Made-up lines: dated folders, hosts below them, hidden files and folders at each level.
    for path in ("01/h1/a.log", "01/h2/b.log.gz", "02/h1/c.log", "02/d.log"):
        os.makedirs(os.path.dirname(f"{scratch}/logs/{path}"), exist_ok=True)
        _write(f"{scratch}/logs/{path}", f"{path} 1\n{path} 2".encode(), gz=path.endswith("gz"))
    for path in ("_x", "01/.y", "01/_hidden/z.log", "02/h1/_z"):
        os.makedirs(os.path.dirname(f"{scratch}/logs/{path}"), exist_ok=True)
        _write(f"{scratch}/logs/{path}", b"hidden")
    files = lambda paths: sorted({r.value.split()[0] for r in textlogs.read_logs(spark, paths).collect()})
    assert files(f"{scratch}/logs") == files(f"{scratch}/logs/*") == ["01/h1/a.log", "01/h2/b.log.gz", "02/d.log", "02/h1/c.log"]
    assert files(f"{scratch}/logs/01/*") == ["01/h1/a.log", "01/h2/b.log.gz"]
    assert files(f"{scratch}/logs/*/h1") == ["01/h1/a.log", "02/h1/c.log"]
    assert textlogs.read_logs(spark, f"{scratch}/logs").count() == 8
    with pytest.raises(AnalysisException):
        textlogs.read_logs(spark, f"{scratch}/logs/nomatch*").collect()


def test_read_logs_lists_a_tree_without_jobs_and_reads_small_files_together(spark, scratch):
    # Made-up lines: more folders and files than Spark lists without a job; a large and a packed file, and many empty ones.
    for i in range(40):
        os.makedirs(f"{scratch}/logs/d{i}")
        _write(f"{scratch}/logs/d{i}/a.log", f"line {i}\r\n\n".encode())
    for i in range(2000):
        _write(f"{scratch}/logs/f{i}.log", b"")
    _write(f"{scratch}/logs/large [1] {{a}}*+%20.log", b"\xef\xbb\xbf" + b"0123456 89\r" * 500_000)
    with bz2.open(f"{scratch}/logs/d1/b.log.bz2", "wb") as file:
        file.write(b"packed\n")
    sc = spark.sparkContext
    for path in (f"{scratch}/logs", f"{scratch}/logs/*"):
        sc.setJobGroup(path, "reading")
        lines = textlogs.read_log_files(spark, path)
        assert len(sc.statusTracker().getJobIdsForGroup(path)) <= 1
        sc.setJobGroup("", "")
        assert lines.rdd.getNumPartitions() <= 4 * spark.sparkContext.defaultParallelism + 10
        found = {(os.path.basename(r.source_file), r.value): r["count"] for r in lines.groupBy("source_file", "value").count().collect()}
        assert found.pop(("large [1] {a}*+%20.log", "0123456 89")) == 500_000
        assert found.pop(("b.log.bz2", "packed")) == 1
        assert found == {("a.log", f"line {i}"): 1 for i in range(40)} | {("a.log", ""): 1}
    os.makedirs(f"{scratch}/empty/_x")
    for nothing in (f"{scratch}/empty/*", f"{scratch}/logs/f1.log/*", f"{scratch}/none/*"):
        with pytest.raises(AnalysisException):
            textlogs.read_logs(spark, nothing)


def test_read_logs_missing_path_is_an_error(spark, scratch):
    with pytest.raises(Exception):
        textlogs.read_logs(spark, f"{scratch}/missing.log").collect()


def test_split_paths():
    assert textlogs.split_paths("a,b") == ["a", "b"]
    assert textlogs.split_paths("{a,b}") == ["{a,b}"]
    assert textlogs.split_paths(["x,y", "z"]) == ["x", "y", "z"]


def test_write_documents_append_and_overwrite(spark, scratch):
    df = spark.createDataFrame(DOCS, "viewer int, date string, page string, query string")
    target = f"{scratch}/docs"
    sinks.write_documents(df, target)
    back = sinks.read_documents(spark, target)
    assert back.schema == sinks.DOCUMENT_SCHEMA
    assert sorted(back.collect()) == sorted(df.collect())
    sinks.write_documents(df, target)
    assert sinks.read_documents(spark, target).count() == 2 * len(DOCS)
    sinks.write_documents(df, target, mode="overwrite")
    assert sinks.read_documents(spark, target).count() == len(DOCS)


def test_collection_target_split():
    assert sinks.split_collection("db.coll.x") == ("db", "coll.x")
    with pytest.raises(ValueError):
        sinks.split_collection("nodot")


def test_lookup_table_layout(spark, scratch):
    df = spark.createDataFrame(DOCS, "viewer int, date string, page string, query string")
    path = f"{scratch}/lookup"
    sinks.write_lookup_table(df, path)
    back = spark.read.parquet(path)
    assert sorted(back.collect()) == sorted(df.collect())
    assert back.filter("viewer = 1 AND page = '/b'").count() == 1
    seen = {}
    for part in sorted(glob.glob(f"{path}/part-*.parquet")):
        rows = [tuple(r) for r in spark.read.parquet(part).collect()]
        keys = [(v, p) for v, d, p, q in rows]
        assert keys == sorted(keys)
        for v, d, p, q in rows:
            assert seen.setdefault(v, part) == part
        for (v1, d1, p1, _), (v2, d2, p2, _) in zip(rows, rows[1:]):
            if (v1, p1) == (v2, p2):
                assert d1 >= d2


def test_tsv_lines_are_unquoted(spark):
    line = 'w001 2012-08-01 10:00:00 192.0.2.1 "GET /top?opensocial_viewer_id=42" 200 512 "-" "UA/1.0 (test)" 15'
    recs = rec.parse_records(spark.createDataFrame([(line,)], "value string"))
    got = sinks.tsv_lines(recs).first().value
    assert got == "\t".join(
        ["42", "w001", "2012-08-01 10:00:00", "GET", "/top?opensocial_viewer_id=42", "/top",
         "opensocial_viewer_id=42", "UA/1.0 (test)", " 15"]
    )


def test_tsv_archive_field_counts(spark):
    # Made-up export lines: nine fields, ten fields, a trailing CR, an empty line.
    nine = "\t".join(["007", "w001", "2012-08-01 10:00:00", "GET", "/a?x", "/a", "x", "UA", " 1"])
    rows = [(nine, 0), (nine + "\r", 1), (nine + "\tmore", 2), ("", 3), ("99999999999\t" + nine.split("\t", 1)[1], 4)]
    df = spark.createDataFrame([("f", off, v) for v, off in rows], "source_file string, byte_offset long, value string")
    got = {r.byte_offset: r for r in textlogs.read_tsv_archive(df).collect()}
    assert sorted(got) == [0, 1, 4]
    assert got[0].viewer == 7 and got[1].other == " 1" and got[4].viewer is None
    assert sorted(r.byte_offset for r in textlogs.tsv_rejects(df).collect()) == [2, 3]


def test_published_runs_hide_stopped_runs(spark, scratch):
    df = spark.createDataFrame(DOCS, "viewer int, date string, page string, query string")
    target = f"{scratch}/published"
    df.limit(2).write.json(f"{target}/{sinks.RUN_PREFIX}stopped")
    assert sinks.read_committed_documents(spark, target).count() == 0
    sinks.publish_run(spark, df, target)
    assert sinks.read_committed_documents(spark, target).count() == len(DOCS)
    sinks.publish_run(spark, df, target)
    assert sinks.read_committed_documents(spark, target).count() == len(DOCS)


def test_incremental_batches_count_each_position_once(spark, scratch):
    # Made-up deliveries: a re-shipped line and a line landing in two batches.
    line = 'w001 2012-08-01 10:00:0{} - "GET /p{}?opensocial_viewer_id={}" 200 5 "-" "UA"'
    rows = [("f", i, line.format(i, i, 1 + i % 2)) for i in range(8)]
    batch1 = spark.createDataFrame(rows[:5] + rows[:1], "source_file string, byte_offset long, value string")
    batch2 = spark.createDataFrame(rows[3:], "source_file string, byte_offset long, value string")
    state = f"{scratch}/state"
    incremental.process_batch(spark, batch1, state, 2)
    incremental.process_batch(spark, batch2, state, 2)
    incremental.process_batch(spark, batch2, state, 2)
    got = sorted((r.viewer, r.page, r.rank) for r in incremental.current_documents(spark, state).collect())
    assert got == sorted([(1, "/p6", 1), (1, "/p4", 2), (2, "/p7", 1), (2, "/p5", 2)])
    assert incremental.processed_positions(spark, state).distinct().count() == 8


def test_incremental_batches_are_read_once(spark, scratch):
    # Made-up deliveries: repeats, a line without text, one that does not parse, and no line at all.
    line = 'w001 2012-08-01 10:00:0{} - "GET /p{}?opensocial_viewer_id=1" 200 5 "-" "UA"'
    first = [("f", i, line.format(i, i)) for i in range(4)]
    second = [*first[2:], ("f", 4, line.format(4, 4)), ("f", 4, line.format(4, 4)), ("g", 0, None), ("g", 1, "broken line")]
    for rows, positions in ((first, 4), (second, 7), ([], 7)):
        read = spark.sparkContext.accumulator(0)
        delivered = spark.sparkContext.parallelize(rows, 2).map(lambda row, read=read: (read.add(1), row)[1])
        batch = spark.createDataFrame(delivered, "source_file string, byte_offset long, value string")
        incremental.process_batch(spark, batch, f"{scratch}/state", 2)
        assert read.value == len(rows)
        assert incremental.processed_positions(spark, f"{scratch}/state").count() == positions
    assert [r.page for r in incremental.current_documents(spark, f"{scratch}/state").orderBy("rank").collect()] == ["/p4", "/p3"]


def test_incremental_batches_keep_no_raw_lines(spark, scratch, monkeypatch):
    # Made-up lines whose user agent is most of their text, and one that does not parse.
    line = 'w001 2012-08-01 10:00:0{} - "GET /p{}?opensocial_viewer_id=1" 200 5 "-" "' + "UA" * 20_000 + '"'
    rows = [("f", i, line.format(i, i)) for i in range(8)] + [("f", 8, "broken line")]
    batch = spark.createDataFrame(rows, "source_file string, byte_offset long, value string")
    kept = []
    checkpoint = type(batch).checkpoint
    monkeypatch.setattr(type(batch), "checkpoint", lambda df, *a, **k: kept.append(checkpoint(df, *a, **k)) or kept[-1])
    incremental.process_batch(spark, batch, f"{scratch}/state", 2)
    assert kept and all(len(str(row)) < 1000 for df in kept for row in df.collect())
    assert [r.page for r in incremental.current_documents(spark, f"{scratch}/state").orderBy("rank").collect()] == ["/p7", "/p6"]
    assert incremental.processed_positions(spark, f"{scratch}/state").count() == 9


def test_checked_document_reader(spark, scratch):
    # Made-up JSON lines: good documents, a missing query, text and wide viewers, junk.
    lines = [
        '{"viewer": 5, "date": "2012-08-01 10:00:00", "page": "/a", "query": "q"}',
        '{"viewer": 6, "date": "2012-08-01 10:00:00", "page": "/b"}',
        '{"viewer": "7", "date": "2012-08-01 10:00:00", "page": "/c", "query": ""}',
        '{"viewer": 4294967301, "date": "2012-08-01 10:00:00", "page": "/d", "query": ""}',
        "not a document",
        '[{"viewer": 8, "date": "2012-08-01 10:00:00"}, {"viewer": 9}]',
        '{"viewer": 9, "date": "2012-08-01 10:00:00"} and more',
        "",
    ]
    os.makedirs(f"{scratch}/json")
    with open(f"{scratch}/json/part-0.json", "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    good, rejected = sinks.read_documents_checked(spark, f"{scratch}/json")
    assert sorted(good.collect()) == [(5, "2012-08-01 10:00:00", "/a", "q"), (6, "2012-08-01 10:00:00", "/b", None)]
    assert dict(good.dtypes)["viewer"] == "int"
    assert sorted(r.value for r in rejected.collect()) == sorted(lines[2:])
    assert good.filter(F.col("query").isNull()).count() == 1


def _write_log_files(folder: str) -> None:
    # Made-up log files: three viewers, an anonymous line, a broken line, one gzip file.
    os.makedirs(folder, exist_ok=True)
    line = 'w001 2012-08-0{d} 10:00:0{s} - "GET /p{i}?opensocial_viewer_id={v}" 200 5 "-" "UA"'
    plain = [line.format(d=1 + i % 3, s=i % 10, i=i, v=1 + i % 3) for i in range(12)]
    plain += ['w001 2012-08-01 10:00:00 - "GET /static.png" 200 5 "-" "UA"', "broken"]
    _write(f"{folder}/a.log", "\n".join(plain).encode())
    _write(f"{folder}/b.log.gz", (line.format(d=9, s=0, i=99, v=1) + "\n").encode(), gz=True)


def test_last_access_job_from_files(spark, scratch):
    from viewtrail.plans.jobs import run_last_access_job

    _write_log_files(f"{scratch}/logs")
    target = f"{scratch}/docs"
    run_last_access_job(spark, f"{scratch}/logs", target, n=2)
    docs = sinks.read_documents(spark, target).collect()
    by_viewer = {}
    for d in docs:
        by_viewer.setdefault(d.viewer, []).append(d.page)
    assert sorted(by_viewer) == [1, 2, 3]
    assert all(len(p) == 2 for p in by_viewer.values())
    assert "/p99" in by_viewer[1]
    run_last_access_job(spark, f"{scratch}/logs", target, n=2)
    assert sinks.read_documents(spark, target).count() == 12
    published = f"{scratch}/published"
    run_last_access_job(spark, [f"{scratch}/logs/a.log", f"{scratch}/logs/b.log.gz"], published, n=2, mode="publish")
    run_last_access_job(spark, f"{scratch}/logs", published, n=2, mode="publish")
    assert sinks.read_committed_documents(spark, published).count() == 6


def test_database_options_reach_the_writer_and_publishing_there_is_refused(spark, scratch, monkeypatch):
    from viewtrail import __main__ as command
    from viewtrail.plans import jobs

    _write_log_files(f"{scratch}/logs/2012/08")
    seen = []
    monkeypatch.setattr(sinks, "write_documents", lambda df, *how, **options: seen.append((how, options, df.count())))
    jobs.run_last_access_job(spark, f"{scratch}/logs", "games.last", fmt="mongodb", **{"connection.uri": "mongodb://db.example"})
    command.main(["last-access", f"{scratch}/logs", "games.last", "--format", "mongodb", "--option", "connection.uri=mongodb://db.example"])
    assert seen[:1] * 2 and seen[0][0][:2] == ("games.last", "mongodb")
    assert seen[0][1] == {"connection.uri": "mongodb://db.example"}
    with pytest.raises(ValueError):
        jobs.run_last_access_job(spark, f"{scratch}/logs", "games.last", fmt="mongodb", mode="publish")


def test_every_access_job_keeps_each_viewer_together(spark, scratch):
    from viewtrail.plans.jobs import run_every_access_job

    _write_log_files(f"{scratch}/logs")
    target = f"{scratch}/every"
    run_every_access_job(spark, f"{scratch}/logs", target)
    rows = []
    for part in sorted(glob.glob(f"{target}/part-*")):
        rows += [row.viewer for row in spark.read.schema(sinks.DOCUMENT_SCHEMA).json(part).collect()]
    assert rows == sorted(rows) and set(rows) == {1, 2, 3} and len(rows) == 13


def test_collection_target_needs_no_path(spark):
    df = spark.createDataFrame(DOCS, "viewer int, date string, page string, query string")
    writer, path = sinks.document_writer(df, "games.last_access", "mongodb")
    assert path is None and writer is not None
    _, folder = sinks.document_writer(df, "/out/docs", "json")
    assert folder == "/out/docs"


def test_collection_replaced_by_trim_and_merge(spark, scratch):
    from viewtrail.plans import stored

    # Made-up stored documents: a rerun copy and a viewer with four documents.
    docs = spark.createDataFrame(
        [(f"d{i}", 1, f"2012-08-0{i} 10:00:00", "/p", None if i == 1 else "q") for i in range(1, 5)]
        + [("d9", 1, "2012-08-04 10:00:00", "/p", "q"), ("d8", 2, "2012-08-01 10:00:00", "/a", "")],
        "doc_id string, viewer int, date string, page string, query string",
    )
    target = f"{scratch}/collection"
    stored.replace_with_trimmed(spark, docs, target, 2)
    kept = sorted((r.viewer, r.date) for r in sinks.read_committed_documents(spark, target).collect())
    assert kept == [(1, "2012-08-03 10:00:00"), (1, "2012-08-04 10:00:00"), (2, "2012-08-01 10:00:00")]
    fresh = spark.createDataFrame([(2, "2012-08-09 10:00:00", "/b", "")], "viewer int, date string, page string, query string")
    stored.replace_with_merged(spark, sinks.read_committed_documents(spark, target), fresh, target, 1)
    kept = sorted((r.viewer, r.date) for r in sinks.read_committed_documents(spark, target).collect())
    assert kept == [(1, "2012-08-04 10:00:00"), (2, "2012-08-09 10:00:00")]


def test_command_line_runs_the_flagship_job(spark, scratch):
    from viewtrail.__main__ import main

    _write_log_files(f"{scratch}/logs")
    assert main(["last-access", f"{scratch}/logs", f"{scratch}/cli", "1"]) == 0
    assert sinks.read_documents(spark, f"{scratch}/cli").count() == 3


def test_a_lookup_table_keeps_each_viewer_in_one_file(spark, small_tables, scratch):
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        jobs.run_lookup_table_job(spark, read_table(spark, small_tables, "applog_lines"), f"{scratch}/t", n=50)
    finally:
        spark.conf.set(coalesce, before)
    placed = spark.read.parquet(f"{scratch}/t").withColumn("file", F.input_file_name())
    assert placed.select("file").distinct().count() > 4
    assert placed.groupBy("viewer").agg(F.countDistinct("file").alias("files")).filter("files > 1").count() == 0
