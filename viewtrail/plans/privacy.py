"""Jobs that protect the people in the logs: sharing logs under pseudonyms, and erasing accounts.

Both find account ids wherever a text names them (:mod:`viewtrail.functions.accounts`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtrail.functions import accounts
from viewtrail.operators.records import parse_logs
from viewtrail.sinks import documents as sinks
from viewtrail.sources.tables import fresh_output_path

ORIGIN = ["source_file", "byte_offset", "landed_at"]

#: The stores of an erasure: which texts of a row name accounts, and how an erased row is listed.
TEXTS = {"logs": ["value"], "archive": ["value"], "collection": ["page", "query"]}
ERASED = {"source_file": "string", "byte_offset": "bigint", "doc_id": "string"}


def pseudonymous_logs(lines: DataFrame, secret: str) -> DataFrame:
    """Log lines that parse, with every account id replaced by its pseudonym.

    Takes and returns source_file, byte_offset, landed_at and value. An account has one
    pseudonym, as viewer and as owner and in every run with the same secret, so
    lines keep their status and viewers their number of accesses. Lines that don't parse
    are left out, since nothing tells what they hold. Names, addresses and
    anything else in a line stay.
    """
    kept = parse_logs(lines.withColumn("_line", F.col("value")), "value", keep=[*ORIGIN, "_line"])
    return kept.select(*ORIGIN, accounts.with_pseudonyms(F.col("_line"), secret).alias("value"))


def run_pseudonymous_logs_job(lines: DataFrame, out_dir: str, secret: str) -> None:
    """Write log lines under pseudonyms as Parquet, to a folder that must not exist."""
    pseudonymous_logs(lines, secret).write.mode("errorifexists").parquet(out_dir)


def _named(store: str) -> Column:
    """The accounts that a row of a store names."""
    named = [accounts.accounts_in(F.col(text)) for text in TEXTS[store]]
    if store == "collection":
        named.append(F.array("viewer"))
    return F.array_distinct(F.flatten(F.array(*named)))


def split_store(rows: DataFrame, store: str, erase: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of a store that name none of the accounts ``erase`` (viewer), and those that name one.

    ``rows`` must come from Parquet files: a row is known by its file and its place
    in it, so repeated rows each count, and no text is shuffled to find out which rows are
    meant. Only the places of the erased rows are.
    """
    placed = rows.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    hits = placed.select("_file", "_row", F.explode(_named(store)).alias("viewer"))
    hits = hits.join(erase.select(F.col("viewer").cast("int")).distinct(), "viewer", "left_semi").select("_file", "_row").distinct()
    places = fresh_output_path(rows.sparkSession, f"erase-{store}")
    hits.write.parquet(places)
    hits = rows.sparkSession.read.parquet(places)
    return tuple(placed.join(hits, ["_file", "_row"], how).select(rows.columns) for how in ("left_anti", "left_semi"))


def current_stores(spark: SparkSession, target: str, sources: dict[str, str]) -> dict[str, str]:
    """The folder of each store: as the last published erasure under ``target`` left it, else from ``sources``."""
    run = sinks.committed_run(spark, target)
    return {store: f"{run}/{store}" if run else path for store, path in sources.items()}


def run_viewer_erasure_job(spark: SparkSession, sources: dict[str, str], target: str, erase: DataFrame) -> DataFrame:
    """Erase accounts from raw logs, export archive and stored documents; return what was erased.

    ``sources`` names the Parquet folders of the stores ``logs`` and ``archive``
    (source_file, byte_offset, value, ...) and ``collection`` (doc_id, viewer, page, query, ...).
    A row goes if any of its texts names an account in ``erase`` (viewer), parsed or not, or if it
    is that viewer's document. All three stores and the list of erased rows are written to a
    new run under ``target`` and become visible together: a stopped run changes nothing. The
    next erasure starts from there, so one with the same accounts finds nothing.

    Nothing is deleted. Once readers have moved on, delete the sources and the
    earlier runs (:func:`viewtrail.sinks.documents.committed_runs`), which still hold the accounts.
    """
    parts, erased = {}, []
    for store, path in current_stores(spark, target, sources).items():
        parts[store], gone = split_store(spark.read.parquet(path), store, erase)
        listed = [(F.col(c) if c in gone.columns else F.lit(None)).cast(kind).alias(c) for c, kind in ERASED.items()]
        erased.append(gone.select(F.lit(store).alias("store"), *listed))
    parts["erased"] = reduce(DataFrame.union, erased)
    run = sinks.publish_run_parts(spark, parts, target)
    return spark.read.parquet(f"{run}/erased")
