"""Turning raw log lines into access records.

Each operator is a ``DataFrame -> DataFrame`` function meant for
``DataFrame.transform``. They use only built-in expressions, so Catalyst
fuses them into the scan's stage: no shuffle, no Python.

:func:`parse_records` is the fused form the jobs use: one pass yields every
field and the line's status. The single-purpose operators
(:func:`parse_logs`, :func:`with_viewer`, :func:`with_page_query`,
:func:`with_access_time`) compose to the same columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtrail.functions import clock, logline

RECORD_FIELDS = (
    "viewer_id",
    "host",
    "date",
    "method",
    "path",
    "page",
    "query",
    "ua",
    "other",
)
DOCUMENT_FIELDS = ("viewer", "date", "page", "query")


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def _split_line(df: DataFrame, col: str, keep: Sequence[str], response: bool = False) -> DataFrame:
    """Keep columns plus ``_parts``, the six parts of the line (seven with ``response``) or NULL.

    The split line comes out of a one-element ``explode``. Catalyst cannot
    push a filter through a generator or inline the generated column twice,
    so the line pattern is evaluated exactly once per row however the parsed
    fields are used above it. The checked parts come out of another one for the
    same reason: a filter on a field would check the whole line again at each use.
    """
    line = F.col(col)
    split = df.select(
        *_cols(keep),
        line.alias("_line_in"),
        F.explode(F.array(logline.line_pieces(line, response))).alias("_pieces"),
    )
    parsed = logline.pieces_parse(F.col("_line_in"), F.col("_pieces"))
    parts = F.when(parsed, F.slice(F.col("_pieces"), 1, 7 if response else 6))
    return split.select(*_cols(keep), F.explode(F.array(parts)).alias("_parts"))


def parse_logs(df: DataFrame, col: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """Split lines into host, date, method, path, ua and other; drop lines that do not fit."""
    parts = _split_line(df, col, keep).filter(F.col("_parts").isNotNull())
    return parts.select(
        *_cols(keep),
        *[F.col("_parts")[i].alias(name) for i, name in enumerate(logline.LINE_FIELDS)],
    )


def with_responses(df: DataFrame, col: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """Every line's ``date``, ``page`` and ``response`` (status and size as logged); NULL if it does not parse."""
    parts = F.col("_parts")
    return _split_line(df, col, keep, response=True).select(
        *_cols(keep), parts[1].alias("date"), logline.page_of(parts[3]).alias("page"), parts[6].alias("response")
    )


def with_viewer(df: DataFrame, col: str = "path") -> DataFrame:
    """Add ``viewer_id`` (text as written, '0' if absent) and ``viewer`` (INT, NULL past 2^31-1)."""
    digits = logline.viewer_digits(F.col(col))
    out = df.withColumn("viewer_id", logline.viewer_id_of(digits))
    return out.withColumn("viewer", logline.viewer_of(F.col("viewer_id")))


def with_page_query(df: DataFrame, col: str = "path") -> DataFrame:
    """Add ``page`` and ``query``: the path split at its first run of '?'."""
    path = F.col(col)
    return df.withColumns({"page": logline.page_of(path), "query": logline.query_of(path)})


def with_access_time(df: DataFrame, col: str = "date") -> DataFrame:
    """Add ``ts``, the logged time with impossible fields rolled over (TIMESTAMP_NTZ)."""
    return df.withColumn("ts", clock.access_time_of(F.col(col)))


def parse_records(df: DataFrame, col: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """Every input row with all parsed fields and its ``status``, in one pass.

    Output columns: the ``keep`` columns, the raw line as ``value``, the six
    line parts, ``viewer_id``, ``viewer``, ``page``, ``query``, ``ts``,
    ``ts_seconds`` (the same instant as seconds, for sort keys) and
    ``status``. Rows that do not parse keep their line and get status
    'malformed' with NULL fields, so nothing is lost and nothing fails.
    """
    keep = [k for k in keep if k != col]
    parts = _split_line(df.withColumn("_line", F.col(col)), "_line", [*keep, "_line"])
    fields = [F.col("_parts")[i].alias(name) for i, name in enumerate(logline.LINE_FIELDS)]
    # A second one-element generator keeps the viewer pattern to one evaluation.
    with_digits = parts.select(
        *_cols(keep),
        F.col("_line"),
        F.col("_parts").isNotNull().alias("_parsed"),
        *fields,
        F.explode(F.array(logline.viewer_digits(F.col("_parts")[3]))).alias("_digits"),
    )
    viewer_id = logline.viewer_id_of(F.col("_digits"))
    page = F.when(F.col("_parsed"), logline.page_of(F.col("path")))
    out = with_digits.select(
        *_cols(keep),
        F.col("_line").alias("value"),
        *_cols(logline.LINE_FIELDS),
        F.when(F.col("_parsed"), viewer_id).alias("viewer_id"),
        logline.viewer_of(viewer_id).alias("viewer"),
        page.alias("page"),
        F.when(F.col("_parsed"), logline.query_of(F.col("path"))).alias("query"),
        clock.access_time_of(F.col("date")).alias("ts"),
        clock.access_seconds_of(F.col("date")).alias("ts_seconds"),
        F.coalesce(
            logline.line_status(
                F.col("_parsed"), page, F.col("_digits"), logline.viewer_of(viewer_id)
            ),
            F.lit(logline.STATUS_MALFORMED),
        ).alias("status"),
    )
    return out


def classify_lines(df: DataFrame, col: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """Every line with ``status``: 'ok' or the first reason it is dropped. Never fails."""
    return parse_records(df, col, keep).select(*_cols(keep), "value", "status")


def identified_only(df: DataFrame) -> DataFrame:
    """Keep records of identified viewers: viewer not NULL, not 0, and a non-empty page."""
    return df.filter(F.col("viewer").isNotNull() & (F.col("viewer") != 0) & (F.col("page") != ""))


def usable_records(df: DataFrame, col: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """The 'ok' rows of :func:`parse_records`: identified accesses with every field."""
    return parse_records(df, col, keep).filter(F.col("status") == logline.STATUS_OK)


def to_documents(df: DataFrame) -> DataFrame:
    """Project accesses to the four stored document fields: viewer, date, page, query."""
    return df.select(*_cols(DOCUMENT_FIELDS))
