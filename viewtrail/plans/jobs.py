"""End-to-end jobs: log lines or files in, documents, tables or text files out.

Each job has a library form that takes its input DataFrame (or paths) and
its output location, and a ``(spark, tables_dir)`` form that runs it on the
tables of a folder, writes to a fresh folder under the session's
checkpoint directory and returns what was written, read back.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtrail.functions import clock
from viewtrail.operators import history as hist
from viewtrail.operators.records import parse_records
from viewtrail.sinks import documents as sinks
from viewtrail.sources import textlogs
from viewtrail.sources.tables import access_tsv, applog_lines, fresh_output_path

#: Up to so many accesses per viewer are few enough for one file.
MOST_KEPT = 1000

_HISTORY_COLS = ["viewer", "date", "page", "query", "ts", "ts_seconds"]


def _usable(lines: DataFrame) -> DataFrame:
    recs = parse_records(lines.select("value"))
    return recs.filter(F.col("status") == "ok").select(*_HISTORY_COLS)


def lines_from(spark: SparkSession, source: DataFrame | str | Iterable[str]) -> DataFrame:
    """Log lines as a ``value`` column, from a DataFrame or from log file paths."""
    if isinstance(source, DataFrame):
        return source.select("value")
    return textlogs.read_logs(spark, source)


def last_access_documents(lines: DataFrame, n: int = 3) -> DataFrame:
    """Each identified viewer's ``n`` newest accesses, laid out for lookups."""
    return sinks.lookup_layout(hist.last_accesses(_usable(lines), n), whole_histories=not 0 <= n <= MOST_KEPT)


def run_last_access_job(
    spark: SparkSession,
    source: DataFrame | str | Iterable[str],
    target: str,
    n: int = 3,
    fmt: str = "json",
    mode: str = "append",
    **options,
) -> str | None:
    """Log files in, each identified viewer's last ``n`` accesses out as documents.

    Unusable lines never fail the job and never reach the output. Documents
    are written range-partitioned by viewer and sorted by viewer, page and
    date descending, the order a lookup index on the target would use.
    ``mode`` "append" (default) adds documents to ``target`` as every run
    does; "overwrite" replaces it; "publish" writes the run to its own
    folder under ``target`` and then publishes it with a commit marker, so
    a stopped run is never visible and a rerun leaves exactly one run's
    documents (see :func:`viewtrail.sinks.documents.publish_run`). Returns
    the published run folder in "publish" mode. Further ``options`` go to the
    writer, such as the connection of a database; "publish" needs a folder,
    so it cannot be combined with a database.
    """
    if mode == "publish" and fmt == sinks.MONGODB:
        raise ValueError("mode 'publish' writes folders of files; use 'append' or 'overwrite' for a database")
    docs = last_access_documents(lines_from(spark, source), n)
    if mode == "publish":
        return sinks.publish_run(spark, docs, target, fmt, **options)
    sinks.write_documents(docs, target, fmt, mode, **options)
    return None


def run_every_access_job(
    spark: SparkSession, source: DataFrame | str | Iterable[str], target: str, fmt: str = "json", mode: str = "append", **options
) -> None:
    """Every identified access as a document, each viewer's documents together; ``options`` go to the writer."""
    docs = hist.accesses_by_viewer(_usable(lines_from(spark, source)))
    sinks.write_documents(docs, target, fmt, mode, **options)


def tsv_records(lines: DataFrame) -> DataFrame:
    """Parsed records with a non-empty page, viewers of any value included."""
    recs = parse_records(lines.select("value"))
    return recs.filter((F.col("status") != "malformed") & (F.col("page") != ""))


def run_tsv_export_job(spark: SparkSession, source: DataFrame | str | Iterable[str], out_dir: str) -> None:
    """Parse log files and write every parsed record as a tab-separated text line."""
    sinks.write_tsv(tsv_records(lines_from(spark, source)), out_dir)


def run_line_quarantine_job(lines: DataFrame, out_dir: str) -> None:
    """Classify every line once and write it under ``status=...`` folders.

    ``status=ok`` holds the usable lines; every other status folder is the
    quarantine, each line with its reason and origin (source_file,
    byte_offset). One pass, one write; readers prune to the part they need.
    """
    classes = parse_records(lines, "value", keep=["source_file", "byte_offset"])
    classes.select("source_file", "byte_offset", "value", "status").write.mode(
        "errorifexists"
    ).partitionBy("status").parquet(out_dir)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir).filter(F.col("status") != "ok").select(
        "source_file", "byte_offset", "value", "status"
    )


def run_lookup_table_job(spark: SparkSession, source, out_dir: str, n: int = 3) -> None:
    """Write each viewer's last ``n`` documents as a lookup-ordered Parquet table."""
    docs = hist.last_accesses(_usable(lines_from(spark, source)), n)
    sinks.write_lookup_table(docs, out_dir, whole_histories=not 0 <= n <= MOST_KEPT)


# Jobs on the tables of a folder, returning what they wrote.


def last_access_job(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    target = fresh_output_path(spark, "last_access_job")
    run_last_access_job(spark, applog_lines(spark, tables_dir), target, n)
    return sinks.read_documents(spark, target)


def every_access_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = fresh_output_path(spark, "every_access_job")
    run_every_access_job(spark, applog_lines(spark, tables_dir), target)
    return sinks.read_documents(spark, target)


def tsv_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_output_path(spark, "tsv_export_job")
    run_tsv_export_job(spark, applog_lines(spark, tables_dir), out)
    return spark.read.format("text").option("lineSep", "\n").load(out)


def line_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_output_path(spark, "line_quarantine_job")
    run_line_quarantine_job(applog_lines(spark, tables_dir), out)
    return read_quarantine(spark, out)


def lookup_table_job(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    out = fresh_output_path(spark, "lookup_table_job")
    run_lookup_table_job(spark, applog_lines(spark, tables_dir), out, n)
    return spark.read.schema(sinks.DOCUMENT_SCHEMA).parquet(out)


def write_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last-3 documents written once as JSON Lines to an empty target, read back."""
    target = fresh_output_path(spark, "write_documents")
    docs = hist.last_accesses(_usable(applog_lines(spark, tables_dir)), 3)
    sinks.write_documents(docs, target)
    return sinks.read_documents(spark, target)


def write_lookup_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last-3 documents stored in lookup layout, read back."""
    out = fresh_output_path(spark, "write_lookup_table")
    docs = hist.last_accesses(_usable(applog_lines(spark, tables_dir)), 3)
    sinks.write_lookup_table(docs, out)
    return spark.read.schema(sinks.DOCUMENT_SCHEMA).parquet(out)


def write_tsv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed records exported as tab-separated text, read back as lines."""
    out = fresh_output_path(spark, "write_tsv")
    sinks.write_tsv(tsv_records(applog_lines(spark, tables_dir)), out)
    return spark.read.format("text").option("lineSep", "\n").load(out)


def read_tsv_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived export lines with nine fields, as typed records with their origin.

    Other lines are set aside in a table of their own, with file and offset.
    """
    lines = access_tsv(spark, tables_dir)
    textlogs.tsv_rejects(lines).write.parquet(fresh_output_path(spark, "tsv_rejects"))
    recs = textlogs.read_tsv_archive(lines)
    return recs.select(*textlogs.TSV_FIELDS, "viewer", "source_file", "byte_offset")


def tsv_archive_last_access(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Each viewer's last ``n`` accesses computed from the archived exports."""
    recs = textlogs.read_tsv_archive(access_tsv(spark, tables_dir))
    ok = recs.filter(F.col("viewer").isNotNull() & (F.col("viewer") != 0) & (F.col("page") != ""))
    timed = ok.select(
        "viewer",
        "date",
        "page",
        "query",
        clock.access_time_of(F.col("date")).alias("ts"),
        clock.access_seconds_of(F.col("date")).alias("ts_seconds"),
    )
    return hist.last_accesses_ranked(timed, n)

