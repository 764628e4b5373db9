"""Reading access-log text files and archived tab-separated exports."""

from __future__ import annotations

import gzip
import io
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TSV_FIELDS = (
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


def split_paths(paths: str | Iterable[str]) -> list[str]:
    """A path list from a list, or from a string of comma-separated paths and globs.

    Commas inside ``{...}`` belong to a glob alternation and do not split:
    ``"a.log,b.log.gz"`` gives two paths, ``"{a.log,b.log.gz}"`` one glob.
    """
    if not isinstance(paths, str):
        return [p for item in paths for p in split_paths(item)]
    out, depth, current = [], 0, []
    for ch in paths:
        if ch == "{":
            depth += 1
        elif ch == "}":
            depth = max(depth - 1, 0)
        if ch == "," and depth == 0:
            out.append("".join(current))
            current = []
        else:
            current.append(ch)
    out.append("".join(current))
    return [p for p in (s.strip() for s in out) if p]


def path_part(spark: SparkSession, path: str) -> str:
    """The absolute path of a file, folder or glob, without scheme and host."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    named = jvm.org.apache.hadoop.fs.Path(path)
    return named.getFileSystem(conf).makeQualified(named).toUri().getPath()


#: Files below this size are read whole: opening one by itself would take longer than reading it.
WHOLE_FILE_BYTES = 4 * 1024 * 1024
#: So much of the small files is read by a task, or less if that would leave cores idle.
TASK_BYTES = 128 * 1024 * 1024
#: Names of files that only Spark's text reader unpacks.
PACKED = r"\.(bz2|deflate|lz4|snappy|zst|zstd)$"
FOLDERS_WITHOUT_JOB = "spark.sql.sources.parallelPartitionDiscovery.threshold"


def _folder_for_all(spark: SparkSession, path: str) -> str:
    """The folder itself for ``folder/*``, which names the same files one by one; other paths as they are."""
    folder = path.removesuffix("/*")
    if folder in ("", path) or re.search(r"[*?\[{\\]", folder):
        return path
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    named = jvm.org.apache.hadoop.fs.Path(folder)
    store = named.getFileSystem(conf)
    if store.exists(named) and store.getFileStatus(named).isDirectory():
        entries = store.listStatusIterator(named)
        while entries.hasNext():
            if not entries.next().getPath().getName().startswith(("_", ".")):
                return folder
    return path


@contextmanager
def _listing_at_once(spark: SparkSession, paths: list[str]) -> Iterator[None]:
    """Let Spark list the tree below a single folder in one go, not by a job for each of its
    folders that sends back every file's status. What a wildcard names is still listed by jobs."""
    before = spark.conf.get(FOLDERS_WITHOUT_JOB)
    if len(paths) == 1 and not re.search(r"[*?\[{]", paths[0]):
        spark.conf.set(FOLDERS_WITHOUT_JOB, str(2**31 - 1))
    try:
        yield
    finally:
        spark.conf.set(FOLDERS_WITHOUT_JOB, before)


def _lines_of_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of whole files (source_file, content), without terminators and byte-order marks, as bytes."""
    files, lines, size = [], [], 0

    def held() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"source_file": pa.array(files, pa.string()), "line": pa.array(lines, pa.binary())})

    for batch in batches:
        for file, content in zip(batch.column(0), batch.column(1)):
            name, data = file.as_py(), io.BytesIO(content.as_py())
            # Latin-1 keeps every byte as it is.
            text = io.TextIOWrapper(gzip.open(data) if name.endswith(".gz") else data, encoding="latin-1")
            for number, line in enumerate(text):
                value = line.removesuffix("\n").encode("latin-1")
                lines.append(value if number else value.removeprefix(b"\xef\xbb\xbf"))
                files.append(name)
                size += len(value) + len(name)
                if size > 8_000_000:
                    yield held()
                    files, lines, size = [], [], 0
    if lines:
        yield held()


def read_log_files(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """One row per line of every log file under ``paths``: ``source_file`` (its absolute path) and ``value``.

    Paths may be files, folders or globs of either; folders are read with all
    folders below them. Plain and gzip files are read alike (by extension).
    Files whose names start with '_' or '.' are skipped, and so are folders with such
    names and all they hold, unless a path leads into one by its full name. Lines end
    at LF, CR or CRLF, and the terminator is removed, as is a byte-order mark that starts a
    file. Text is decoded as UTF-8 with invalid bytes replaced by U+FFFD. A path that does
    not exist, or a glob that matches nothing, raises an error. Small files are read whole,
    many in a task; each larger one is split across tasks where its codec allows.
    """
    by_depth = defaultdict(list)
    for path in split_paths(paths):
        path = _folder_for_all(spark, path)
        # Names that the path spells out, before its first wildcard, may be hidden.
        spelled_out = takewhile(lambda name: not re.search(r"[*?\[{]", name), path_part(spark, path).rstrip("/").split("/"))
        # Spark skips most hidden names below a path; a wildcard must not give it any.
        shown = re.sub(r"(?<=/)\*", "[^_.]*", re.sub(r"(?<=/)\?", "[^_.]", path))
        by_depth[len(list(spelled_out))].append(shown)

    def read(depth: int, shown: list[str]) -> DataFrame:
        file = F.regexp_replace("_metadata.file_path", "^[^:/]+:(//[^/]*)?", "")
        # Spark reads names such as _day=1, which could be table partitions.
        maybe_hidden = F.contains(file, F.lit("/_")) | F.contains(file, F.lit("/."))
        names = F.split(file, "/")
        below = F.slice(names, F.least(F.lit(depth), F.size(names) - 1) + 1, F.size(names))
        hidden = maybe_hidden & F.exists(below, lambda name: name.startswith("_") | name.startswith("."))
        source = F.url_decode(F.replace(file, F.lit("+"), F.lit("%2B"))).alias("source_file")
        with _listing_at_once(spark, shown):
            files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(shown).filter(~hidden)
        whole = (F.col("_metadata.file_size") < WHOLE_FILE_BYTES) & ~F.col("_metadata.file_name").rlike(PACKED)
        # Spark gives a task at most some 30 files, however small; starting one takes longer than reading them.
        size = int(str(files._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        tasks = max(4 * spark.sparkContext.defaultParallelism, size // TASK_BYTES)
        lines = files.filter(whole).select(source, "content").coalesce(tasks).mapInArrow(_lines_of_files, "source_file string, line binary")
        lines = lines.select("source_file", F.make_valid_utf8(F.col("line").cast("string")).alias("value"))
        # Named one by one, so that a file that grows meanwhile is not read in both ways.
        others = [re.sub(r"([*?\[\]{}\\])", r"\\\1", row.path) for row in files.filter(~whole).select("path").collect()]
        if not others:
            return lines
        text = spark.read.text(others)
        return lines.union(text.select(source, F.make_valid_utf8("value").alias("value")))

    return reduce(DataFrame.union, [read(depth, shown) for depth, shown in by_depth.items()])


def read_logs(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """One row per line of every log file under ``paths``, as column ``value`` (see :func:`read_log_files`)."""
    return read_log_files(spark, paths).select("value")


def parse_tsv_archive(df: DataFrame, col: str = "value") -> DataFrame:
    """Archived export lines split into typed records, with a ``fields`` count.

    One trailing CR is removed. A line is a record when it has exactly nine
    tab-separated fields; its texts stay unchanged and ``viewer`` is the
    ``viewer_id`` as INT when it is all ASCII digits and at most 2147483647,
    else NULL. Other lines keep NULL fields; ``fields`` says how many they had.
    """
    line = F.regexp_replace(F.col(col), r"\r\z", "")
    parts = F.split(line, "\t", -1)
    records = df.withColumn("_parts", parts)
    fields = [F.col("_parts")[i].alias(name) for i, name in enumerate(TSV_FIELDS)]
    nine = F.size("_parts") == 9
    viewer_id = F.col("_parts")[0]
    viewer = F.when(viewer_id.rlike(r"\A[0-9]+\z"), viewer_id.try_cast("int"))
    others = [c for c in df.columns if c != col]
    return records.select(
        *others,
        *[F.when(nine, f).alias(name) for f, name in zip(fields, TSV_FIELDS)],
        F.when(nine, viewer).alias("viewer"),
        F.size("_parts").alias("fields"),
    )


def read_tsv_archive(df: DataFrame, col: str = "value") -> DataFrame:
    """Records of nine-field lines only; lines with another field count are left out."""
    parsed = parse_tsv_archive(df, col)
    return parsed.filter(F.col("fields") == 9).drop("fields")


def tsv_rejects(df: DataFrame, col: str = "value") -> DataFrame:
    """The lines that are not nine-field records, kept with their origin columns."""
    others = [c for c in df.columns if c != col]
    counted = df.withColumn("fields", F.size(F.split(F.regexp_replace(col, r"\r\z", ""), "\t", -1)))
    return counted.filter(F.col("fields") != 9).select(*others, col, "fields")
