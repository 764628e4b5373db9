"""Reading the input tables and choosing where jobs keep their outputs.

Tables are Parquet files named ``{name}.parquet`` inside one folder:

* ``applog_lines`` (source_file, byte_offset, value, landed_at): delivered
  log lines, one row per line;
* ``access_docs`` (doc_id, viewer, date, page, query): an existing stored
  collection of per-viewer access documents;
* ``access_tsv`` (source_file, byte_offset, value): raw lines of archived
  tab-separated access-record exports.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

APPLOG_LINES = "applog_lines"
ACCESS_DOCS = "access_docs"
ACCESS_TSV = "access_tsv"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder as a DataFrame (Parquet: pruned and filtered at the scan)."""
    return spark.read.parquet(table_path(folder, name))


def applog_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, APPLOG_LINES)


def access_docs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ACCESS_DOCS)


def access_tsv(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ACCESS_TSV)


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Jobs keep intermediate tables and their default outputs there, never in
    a machine-local temporary folder, so every executor sees them and they
    outlive a lost executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return root.rstrip("/")


def fresh_output_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/viewtrail/{name}-{uuid.uuid4().hex}"
