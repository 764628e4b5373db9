"""Web archives (WARC) with an index of captures merged from sorted runs.

Pages are written as gzip-compressed WARC records; a payload that another
record already holds is written as a revisit of it, which keeps the headers
of the page, and with them the payload's size and digest. To index archives, every
file is read in one task, and its captures, sorted by URL key and time, form
a run. Runs are merged like this: the key space is cut into ranges, and one
task per range merges that range of all runs with a loser tree. More runs
than a task should hold open are first merged in groups into longer runs.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtrail.llm.common import fresh_output_path

#: Payloads shorter than this are always stored whole.
SHORTEST_REVISIT = 1000
#: Runs that one merging task reads at a time.
FAN_IN = 64
GROUP_ROWS = 2_000
END = (chr(0x10FFFF),)  # after every key

CAPTURE = pa.schema([
    ("url_key", pa.string()), ("timestamp", pa.string()), ("page_id", pa.int64()), ("url", pa.string()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
    ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()),
])
CAPTURE_SQL = (
    "url_key string, timestamp string, page_id bigint, url string, payload_bytes bigint, payload_digest string, "
    "record_type string, refers_to bigint, file string, offset bigint, length bigint"
)


def url_key(url: str) -> str:
    """A sort key that keeps a site's captures together: reversed host, then path and query in lower case."""
    rest = re.sub(r"^[a-z][a-z0-9+.-]*://", "", url.lower()).split("#")[0]
    host, slash, path = rest.partition("/")
    host = re.sub(r"^www\d*\.", "", host.rpartition("@")[2].partition(":")[0])
    return ",".join(reversed(host.split("."))) + ")" + (slash + path or "/")


def _record(kind: str, page_id: int | None, url: str, date: str, digest: str, refers_to: int | None, block: bytes) -> bytes:
    head = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url, safe=''.join(map(chr, range(33, 127))))}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, *, captured_at: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record for each of ``pages`` (page_id, url, html) to ``path``/pages-*.warc.gz.

    The payload is the html in UTF-8, null as empty. Of equal payloads of at
    least ``SHORTEST_REVISIT`` bytes, that with the largest page_id is stored
    and the others, without a payload of their own, refer to it. An optional
    column ``captured_at`` (text, ISO 8601) dates a capture; where it is
    missing or null, the argument does. Rows that repeat the largest page_id
    are all stored. Null urls are written as empty ones.
    """
    spark = pages.sparkSession
    system, root = fs.FileSystem.from_uri(path)
    system.create_dir(root, recursive=True)
    date = F.coalesce("captured_at", F.lit(captured_at)) if "captured_at" in pages.columns else F.lit(captured_at)
    payload = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"), F.coalesce("url", F.lit("")).alias("url"), date.alias("date"), F.coalesce("html", F.lit("")).alias("html")
    ).withColumn("digest", F.sha1("html"))
    kept = (
        payload.filter(F.octet_length("html") >= SHORTEST_REVISIT)
        .groupBy("digest").agg(F.max("page_id").alias("keeper"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    )
    repeats = F.coalesce(F.col("page_id") != F.col("keeper"), F.lit(False))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, out = f"pages-{uuid.uuid4().hex}", None
        count = 0
        for batch in batches:
            for page_id, url, date, digest, size, refers_to, html in zip(*(batch.column(i) for i in range(7))):
                if out is None:
                    out = system.open_output_stream(f"{root}/.{name}")
                block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % size.as_py()
                if refers_to.as_py() is None:
                    block += html.as_py().encode("utf-8", "surrogatepass")
                kind = "response" if refers_to.as_py() is None else "revisit"
                record = _record(kind, page_id.as_py(), url.as_py(), date.as_py(), digest.as_py(), refers_to.as_py(), block)
                out.write(gzip.compress(record, 3, mtime=0))
                count += 1
        if out:
            out.close()
            system.move(f"{root}/.{name}", f"{root}/{name}.warc.gz")
            yield pa.RecordBatch.from_pydict({"file": [f"{name}.warc.gz"], "records": [count]})

    (
        payload.join(kept, "digest", "left")
        .select("page_id", "url", "date", "digest", F.octet_length("html"), F.when(repeats, F.col("keeper")), F.when(~repeats, F.col("html")))
        .mapInArrow(write, "file string, records bigint")
        .write.parquet(f"{path}/manifest")  # names the files of successful attempts only
    )


def read_records(data: pa.NativeFile) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """(offset, length, headers, block) of each record of a .warc.gz file, one record in memory at a time."""
    offset, buffer, ended = 0, b"", False
    while True:
        inflate, parts, length = zlib.decompressobj(31), [], 0
        while not inflate.eof:
            if not buffer:
                buffer = data.read(1 << 20)
                if not buffer:
                    if parts:
                        raise ValueError(f"record at {offset} is cut off")
                    return
            parts.append(inflate.decompress(buffer))
            length += len(buffer) - len(inflate.unused_data)
            buffer = inflate.unused_data
        head, _, block = b"".join(parts).partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield offset, length, headers, block[: int(headers["Content-Length"])]
        offset += length


def _page(record_id: str | None) -> int | None:
    digits = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def _payload(headers: dict[str, str], block: bytes) -> tuple[int | None, str]:
    """Size and hex digest of a record's payload: of the stored bytes, or for a revisit as its headers state them."""
    head, _, body = block.partition(b"\r\n\r\n")
    if headers["WARC-Type"] != "revisit":
        return len(body), hashlib.sha1(body).hexdigest()
    size = re.search(rb"^content-length: *(\d+)", head, re.I | re.M)
    return size and int(size[1]), base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()


def _place(row: dict) -> tuple:
    """Where a capture stands in the index."""
    return row["url_key"], row["timestamp"], -1 if row["page_id"] is None else row["page_id"]


class LoserTree:
    """Merges sorted iterators of (key, value): each step replays one leaf's path to the top."""

    def __init__(self, runs: list[Iterator[tuple]]):
        self.runs = runs
        self.heads = [next(run, (END, None)) for run in runs]
        self.losers = [-1] * len(runs)
        for leaf in range(len(runs)):
            self._replay(leaf)

    def _replay(self, winner: int) -> None:
        node = (winner + len(self.runs)) // 2
        while node:
            other = self.losers[node]
            if other < 0:  # while the tree fills up, the first to come waits here
                self.losers[node] = winner
                return
            if (self.heads[other][0], other) < (self.heads[winner][0], winner):
                self.losers[node], winner = winner, other
            node //= 2
        self.losers[0] = winner

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and self.heads[self.losers[0]][0] != END:
            winner = self.losers[0]
            yield self.heads[winner]
            self.heads[winner] = next(self.runs[winner], (END, None))
            self._replay(winner)


def _write_run(system: fs.FileSystem, path: str, rows: Iterator[dict]) -> int:
    """Write sorted captures as Parquet in small row groups; return their number."""
    count, held = 0, []
    with pq.ParquetWriter(f"{path}.part", CAPTURE, filesystem=system) as out:
        for row in rows:
            held.append(row)
            count += 1
            if len(held) == GROUP_ROWS:
                out.write_table(pa.Table.from_pylist(held, CAPTURE))
                held = []
        out.write_table(pa.Table.from_pylist(held, CAPTURE))
    system.move(f"{path}.part", path)
    return count


def _read_run(system: fs.FileSystem, path: str, low: tuple | None, high: tuple | None) -> Iterator[tuple[tuple, dict]]:
    """(place, capture) of a run from ``low`` up to ``high``, opening only row groups that reach into the range."""
    with pq.ParquetFile(system.open_input_file(path)) as file:
        for group in range(file.num_row_groups):
            keys = file.metadata.row_group(group).column(0).statistics
            if not keys or not keys.has_min_max or ((not low or keys.max >= low[0]) and (not high or keys.min <= high[0])):
                for row in file.read_row_group(group).to_pylist():
                    place = _place(row)
                    if (not low or place >= low) and (not high or place < high):
                        yield place, row


def index_archives(spark: SparkSession, path: str, *, ranges: int | None = None) -> DataFrame:
    """All captures in the archives of ``path``, in order of URL key, time and page.

    Everything is read from the records themselves: payload sizes and digests
    (lower-case hex SHA-1) are those of the stored bytes; a revisit stores
    none, and its headers state both. ``file``, ``offset`` and ``length``
    locate each record. Partitions follow each other in order.
    """
    work = fresh_output_path(spark, "capture-runs")
    system, root = fs.FileSystem.from_uri(work)
    system.create_dir(root, recursive=True)
    archives = spark.read.parquet(f"{path}/manifest")
    files = archives.count()
    ranges = ranges or max(1, min(files, spark.sparkContext.defaultParallelism * 4))
    samples = max(1, 20 * ranges // max(files, 1))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, folder = fs.FileSystem.from_uri(path)
        for name in (n for batch in batches for n in batch.column(0).to_pylist()):
            rows = []
            with source.open_input_stream(f"{folder}/{name}", compression=None) as data:
                for offset, length, headers, block in read_records(data):
                    url, (size, digest) = headers["WARC-Target-URI"], _payload(headers, block)
                    rows.append({
                        "url_key": url_key(url), "timestamp": headers["WARC-Date"], "page_id": _page(headers["WARC-Record-ID"]), "url": url,
                        "payload_bytes": size, "payload_digest": digest,
                        "record_type": headers["WARC-Type"], "refers_to": _page(headers.get("WARC-Refers-To")),
                        "file": name, "offset": offset, "length": length,
                    })
            rows.sort(key=_place)
            run = f"{root}/{uuid.uuid4().hex}.parquet"
            _write_run(system, run, iter(rows))
            keys, times, ids = zip(*(_place(rows[i * len(rows) // samples]) for i in range(samples)))
            yield pa.RecordBatch.from_pydict({"run": [run] * samples, "url_key": keys, "timestamp": times, "page_id": pa.array(ids, pa.int64())})

    spark_runs = archives.select("file").repartition(max(files, 1), "file")
    scanned = spark_runs.mapInArrow(scan, "run string, url_key string, timestamp string, page_id bigint")
    scanned.write.parquet(f"{work}/scanned")
    found = spark.read.parquet(f"{work}/scanned").collect()  # a few sampled places for each archive
    runs = [[r] for r in sorted({r.run for r in found})]  # a run is one file, or one for each range
    places = sorted(tuple(r)[1:] for r in found)
    cuts = sorted({places[i * len(places) // ranges] for i in range(1, ranges)}) if places else []
    bounds = list(zip([None, *cuts], [*cuts, None]))

    def merged(parts: list[str], which: int) -> Iterator[dict]:
        return (row for _, row in LoserTree([_read_run(system, part, *bounds[which]) for part in parts]))

    def jobs(groups: list[list[list[str]]]) -> DataFrame:
        rows = [(g * len(bounds) + k, k, [run[k % len(run)] for run in group]) for g, group in enumerate(groups) for k in range(len(bounds))]
        frame = spark.createDataFrame(rows, "job int, which int, parts array<string>")
        return frame.repartitionByRange(max(1, len(rows)), "job")

    def merge_to_run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for job, which, parts in ((j, w, p) for b in batches for j, w, p in zip(*(b.column(i).to_pylist() for i in range(3)))):
            run = f"{root}/{uuid.uuid4().hex}.parquet"
            _write_run(system, run, merged(parts, which))
            yield pa.RecordBatch.from_pydict({"job": pa.array([job], pa.int32()), "run": [run]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for which, parts in ((w, p) for b in batches for w, p in zip(b.column(1).to_pylist(), b.column(2).to_pylist())):
            held = []
            for row in merged(parts, which):
                held.append(row)
                if len(held) == GROUP_ROWS:
                    yield pa.RecordBatch.from_pylist(held, CAPTURE)
                    held = []
            yield pa.RecordBatch.from_pylist(held, CAPTURE)

    while len(runs) > FAN_IN:
        groups = [runs[i : i + FAN_IN] for i in range(0, len(runs), FAN_IN)]
        done = {r.job: r.run for r in jobs(groups).mapInArrow(merge_to_run, "job int, run string").collect()}
        runs = [[done[g * len(bounds) + k] for k in range(len(bounds))] for g in range(len(groups))]
    return jobs([runs] if runs else []).mapInArrow(merge, CAPTURE_SQL)
