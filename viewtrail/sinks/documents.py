"""Writing access documents, lookup tables and tab-separated exports.

Every writer is a distributed ``DataFrameWriter`` call: each task writes its
own files, nothing passes through the driver.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewtrail.operators.layout import cluster_by_viewer, one_file_per_viewer

DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("viewer", T.IntegerType()),
        T.StructField("date", T.StringType()),
        T.StructField("page", T.StringType()),
        T.StructField("query", T.StringType()),
    ]
)

TSV_COLUMNS = (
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

MONGODB = "mongodb"


def split_collection(target: str) -> tuple[str, str]:
    """Split a ``db.collection`` name at its first dot."""
    database, sep, collection = target.partition(".")
    if not sep or not database or not collection:
        raise ValueError(f"expected 'database.collection', got {target!r}")
    return database, collection


def document_writer(df: DataFrame, target: str, fmt: str = "json", mode: str = "append", **options):
    """A configured ``DataFrameWriter`` and the path to save to (None for a collection)."""
    writer = df.write.mode(mode).options(**options)
    if fmt == MONGODB:
        database, collection = split_collection(target)
        writer = writer.format(MONGODB).option("database", database).option("collection", collection)
        return writer, None
    return writer.format(fmt), target


def write_documents(
    df: DataFrame, target: str, format: str = "json", mode: str = "append", **options
) -> None:
    """Write one document per row (viewer, date, page, query) to ``target``.

    ``format`` is a Spark file format ("json" gives JSON Lines, "parquet", ...)
    with ``target`` a folder, or "mongodb" with ``target`` a
    ``database.collection`` name for the MongoDB Spark connector (which must
    be on the classpath). Documents carry no key: a second run in "append"
    mode adds a second copy of each, "overwrite" replaces the target.
    """
    docs = df.select(
        F.col("viewer").cast("int"), "date", "page", "query"
    )
    writer, path = document_writer(docs, target, format, mode, **options)
    if path is None:
        writer.save()
    else:
        writer.save(path)


def read_documents(spark: SparkSession, target: str, format: str = "json", **options) -> DataFrame:
    """Read documents back with the declared schema (viewer INT), no inference."""
    if format == MONGODB:
        database, collection = split_collection(target)
        reader = spark.read.format(MONGODB).options(**options).option("database", database)
        return reader.option("collection", collection).schema(DOCUMENT_SCHEMA).load()
    return spark.read.format(format).options(**options).schema(DOCUMENT_SCHEMA).load(target)


CORRUPT = "_corrupt_record"


def read_documents_checked(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """JSON-lines documents read with the declared schema, and the lines set aside.

    Returns (documents, rejected). A line is a document when it is one JSON
    object, with nothing after it, whose viewer fits a 32-bit integer; a
    missing query reads as NULL. All other lines (arrays, plain text, viewer
    as text or out of range) go to ``rejected`` as they are, in ``value``.
    No type is inferred, so viewer is never widened.
    """
    schema = T.StructType(DOCUMENT_SCHEMA.fields + [T.StructField(CORRUPT, T.StringType())])
    lines = spark.read.text(folder).withColumn(
        "_doc", F.from_json("value", schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})
    )
    # As the only element of an array, an object can have nothing else beside it.
    alone = F.from_json(F.concat(F.lit("["), "value", F.lit("]")), "array<struct<viewer: string>>")
    one_object = F.ltrim("value").startswith("{") & (F.size(alone) == 1)
    fits = F.coalesce(one_object & F.col(f"_doc.{CORRUPT}").isNull() & F.col("_doc.viewer").isNotNull(), F.lit(False))
    good = lines.filter(fits).select("_doc.viewer", "_doc.date", "_doc.page", "_doc.query")
    return good, lines.filter(~fits).select("value")


def lookup_layout(df: DataFrame, whole_histories: bool = False) -> DataFrame:
    """Documents partitioned by viewer and sorted by viewer, page, date descending.

    Parquet min/max statistics on viewer and page let a lookup skip every
    other file and row group. A viewer lies in one file, unless the table holds
    ``whole_histories``, which may be too long for one: then it may span neighbouring
    files (:func:`viewtrail.operators.layout.cluster_by_viewer`).
    """
    layout = cluster_by_viewer if whole_histories else one_file_per_viewer
    return layout(df, ["page", F.col("date").desc()])


def write_lookup_table(df: DataFrame, path: str, mode: str = "overwrite", whole_histories: bool = False) -> None:
    """Store documents as Parquet laid out for lookups by viewer, then page, newest first."""
    lookup_layout(df.select("viewer", "date", "page", "query"), whole_histories).write.mode(mode).parquet(path)


def tsv_lines(records: DataFrame) -> DataFrame:
    """Records as tab-joined lines: no quoting, escaping or trimming; column ``value``."""
    return records.select(F.concat_ws("\t", *[F.col(c) for c in TSV_COLUMNS]).alias("value"))


def write_tsv(records: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Export records as unquoted tab-separated text files, one line per record."""
    tsv_lines(records).write.mode(mode).text(path)


def filesystem_path(spark: SparkSession, path: str):
    """The Hadoop ``Path`` for ``path`` and the file system that serves it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


COMMIT_PREFIX = "_commit-"
RUN_PREFIX = "run-"


def publish_run(spark: SparkSession, df: DataFrame, target: str, fmt: str = "json", **options) -> str:
    """Write ``df`` as a new run under ``target`` and publish it; return the run folder.

    The rows go to a fresh ``run-{id}`` folder; only after that write has
    committed does a ``_commit-{id}`` marker appear. Readers follow the
    newest marker (:func:`committed_run`), so a run stopped part way is
    never visible, and rerunning the job with the same arguments publishes
    exactly one complete run. Nothing already in ``target`` is touched.
    """
    run_id = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    run_path = f"{target.rstrip('/')}/{RUN_PREFIX}{run_id}"
    df.write.format(fmt).options(**options).mode("errorifexists").save(run_path)
    marker, fs = filesystem_path(spark, f"{target.rstrip('/')}/{COMMIT_PREFIX}{run_id}")
    fs.create(marker, False).close()
    return run_path


def publish_run_parts(spark: SparkSession, parts: dict[str, DataFrame], target: str) -> str:
    """Write several tables (Parquet) into one new run folder, then publish the run.

    The tables of a run become visible together, when its marker appears.
    """
    run_id = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    run_path = f"{target.rstrip('/')}/{RUN_PREFIX}{run_id}"
    for name, df in parts.items():
        df.write.mode("errorifexists").parquet(f"{run_path}/{name}")
    marker, fs = filesystem_path(spark, f"{target.rstrip('/')}/{COMMIT_PREFIX}{run_id}")
    fs.create(marker, False).close()
    return run_path


def committed_runs(spark: SparkSession, target: str) -> list[str]:
    """Folders of all published runs under ``target``, oldest first."""
    root, fs = filesystem_path(spark, target)
    if not fs.exists(root):
        return []
    names = sorted(st.getPath().getName() for st in fs.listStatus(root))
    ids = [n[len(COMMIT_PREFIX):] for n in names if n.startswith(COMMIT_PREFIX)]
    return [f"{target.rstrip('/')}/{RUN_PREFIX}{i}" for i in ids]


def committed_run(spark: SparkSession, target: str) -> str | None:
    """The folder of the newest published run under ``target``, or None."""
    root, fs = filesystem_path(spark, target)
    if not fs.exists(root):
        return None
    names = [st.getPath().getName() for st in fs.listStatus(root)]
    commits = sorted(n for n in names if n.startswith(COMMIT_PREFIX))
    if not commits:
        return None
    return f"{target.rstrip('/')}/{RUN_PREFIX}{commits[-1][len(COMMIT_PREFIX):]}"


def read_committed_documents(spark: SparkSession, target: str, fmt: str = "json") -> DataFrame:
    """The documents of the newest published run under ``target`` (empty if none)."""
    run = committed_run(spark, target)
    if run is None:
        return spark.createDataFrame([], DOCUMENT_SCHEMA)
    return read_documents(spark, run, fmt)
