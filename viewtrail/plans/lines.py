"""Line-level jobs over the delivered log lines: parsing, status and quality reports.

Each function takes a SparkSession and the folder holding the tables and
returns a lazy DataFrame. Scans read only the columns a job needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtrail.functions import clock, logline
from viewtrail.operators import records as rec
from viewtrail.sources.tables import applog_lines

LINE_FIELDS = ["host", "date", "method", "path", "ua", "other"]


def parsed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of log lines that parse, split into the six line parts."""
    return rec.parse_logs(applog_lines(spark, tables_dir).select("value"))


def lines_with_viewer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed lines with the viewer id text and its 32-bit value."""
    return rec.with_viewer(parsed_lines(spark, tables_dir))


def lines_with_page_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed lines with the path split into page and query."""
    return rec.with_page_query(parsed_lines(spark, tables_dir))


def lines_with_access_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed lines with their rolled-over, zone-free access time."""
    return rec.with_access_time(parsed_lines(spark, tables_dir))


def all_records(spark: SparkSession, tables_dir: str, keep=()) -> DataFrame:
    """Every delivered line with its parsed fields and status."""
    lines = applog_lines(spark, tables_dir)
    return rec.parse_records(lines, "value", keep)


def usable(spark: SparkSession, tables_dir: str, keep=()) -> DataFrame:
    """Identified accesses: the lines whose status is 'ok', with every field."""
    return all_records(spark, tables_dir, keep).filter(F.col("status") == "ok")


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identified accesses as documents: viewer, date, page, query."""
    return rec.to_documents(usable(spark, tables_dir))


def line_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with its status; the counts of all statuses add up to the lines."""
    return rec.classify_lines(applog_lines(spark, tables_dir).select("value"))


def identified_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine record fields plus viewer for lines of identified viewers."""
    recs = rec.identified_only(all_records(spark, tables_dir))
    return recs.select(*rec.RECORD_FIELDS, "viewer")


def line_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per status."""
    classes = line_classes(spark, tables_dir)
    return classes.groupBy("status").agg(F.count(F.lit(1)).alias("lines"))


def line_status_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per (source file, status) and their share of the file's lines."""
    recs = all_records(spark, tables_dir, keep=["source_file"])
    counts = recs.groupBy("source_file", "status").agg(F.count(F.lit(1)).alias("lines"))
    per_file = Window.partitionBy("source_file")
    return counts.select(
        "source_file",
        "status",
        "lines",
        (F.col("lines") / F.sum("lines").over(per_file)).alias("share"),
    )


def duplicate_lines_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line positions (file, offset) delivered more than once."""
    lines = applog_lines(spark, tables_dir).select("source_file", "byte_offset", "landed_at")
    groups = lines.groupBy("source_file", "byte_offset").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("landed_at").alias("deliveries"),
        F.min("landed_at").alias("first_landed_at"),
    )
    return groups.filter(F.col("copies") > 1)


def late_lines_report(spark: SparkSession, tables_dir: str, lag_hours: int = 2) -> DataFrame:
    """Deliveries that landed more than ``lag_hours`` after the access they record."""
    lines = applog_lines(spark, tables_dir).select(
        "source_file", "byte_offset", "landed_at", "value"
    )
    parsed = rec.parse_logs(lines, keep=["source_file", "byte_offset", "landed_at"])
    timed = parsed.select(
        "source_file",
        "byte_offset",
        "landed_at",
        clock.access_time_of(F.col("date")).alias("ts"),
    )
    late = timed.filter(F.col("landed_at") > F.col("ts") + F.make_dt_interval(hours=F.lit(lag_hours)))
    seconds = F.expr("timestampdiff(SECOND, ts, landed_at)")
    return late.select(
        "source_file", "byte_offset", "landed_at", "ts", seconds.cast("bigint").alias("lateness_seconds")
    ).dropDuplicates(["source_file", "byte_offset", "landed_at"])


def rolled_dates_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged dates that are not real calendar times, their rolled time and line count."""
    parsed = parsed_lines(spark, tables_dir).select("date")
    rolled = parsed.filter(~clock.is_calendar_time(F.col("date")))
    counts = rolled.groupBy("date").agg(F.count(F.lit(1)).alias("lines"))
    return counts.select("date", clock.access_time_of(F.col("date")).alias("ts"), "lines")


def viewer_id_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Viewers whose id was written in more than one form (e.g. with leading zeros)."""
    ok = usable(spark, tables_dir).select("viewer", "viewer_id")
    per_form = ok.groupBy("viewer", "viewer_id").agg(F.count(F.lit(1)).alias("_n"))
    per_viewer = per_form.groupBy("viewer").agg(
        F.sort_array(F.collect_list("viewer_id")).alias("variants"),
        F.sum("_n").alias("lines"),
    )
    return per_viewer.filter(F.size("variants") > 1)


def hourly_accesses_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed lines and 'ok' lines per host and hour of access time."""
    recs = all_records(spark, tables_dir).filter(F.col("status") != "malformed")
    return (
        recs.groupBy("host", F.date_trunc("hour", F.col("ts")).cast("timestamp_ntz").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(F.col("status") == "ok", F.lit(1))).alias("ok_lines"),
        )
    )


def page_response_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and page: requests, client and server errors, bytes sent and unreadable responses.

    Every delivered line counts once, as first delivered. Only its date, page
    and response are shuffled.
    """
    position = ["source_file", "byte_offset"]
    lines = rec.with_responses(applog_lines(spark, tables_dir), keep=[*position, "landed_at"])
    fields = F.struct("date", "page", "response")
    once = lines.groupBy(*position).agg(F.min_by(fields, "landed_at").alias("_line")).select("_line.*")
    status = F.regexp_extract("response", logline.RESPONSE_PATTERN, 1)
    size = F.regexp_extract("response", logline.RESPONSE_PATTERN, 2)
    return (
        once.filter(F.col("page") != "")
        .groupBy(F.to_date(clock.access_time_of(F.col("date"))).alias("day"), "page")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(status.startswith("4")).alias("client_errors"),
            F.count_if(status.startswith("5")).alias("server_errors"),
            F.coalesce(F.sum(size.try_cast("bigint")), F.lit(0).cast("bigint")).alias("bytes"),
            F.count_if(status == "").alias("unreadable"),
        )
    )


#: Where the path of an hourly log file names its day, host and hour.
HOURLY_FILE = r"/([0-9]{4})/([0-9]{2})/([0-9]{2})/([^/]+)/access_([01][0-9]|2[0-3])\.[^/]+\z"


def missing_log_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of hours between a host's first and last log file for which it delivered none."""
    files = applog_lines(spark, tables_dir).select("source_file").distinct()
    y, mo, d, host, h = (F.regexp_extract("source_file", HOURLY_FILE, i) for i in range(1, 6))
    start = F.concat(F.concat_ws("-", y, mo, d), F.lit(" "), h, F.lit(":00:00")).try_cast("timestamp_ntz")
    delivered = files.select(host.alias("host"), start.alias("hour")).filter(F.col("hour").isNotNull()).distinct()
    previous = F.lag("hour").over(Window.partitionBy("host").orderBy("hour"))
    gaps = delivered.withColumn("_previous", previous).withColumn("hours", F.expr("timestampdiff(HOUR, _previous, hour)") - 1)
    one_hour = F.make_dt_interval(hours=F.lit(1))
    return gaps.filter(F.col("hours") > 0).select(
        "host", (F.col("_previous") + one_hour).alias("first_hour"), (F.col("hour") - one_hour).alias("last_hour"), "hours"
    )
