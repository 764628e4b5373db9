"""Tables kept as changes, so that a small batch writes only the keys it touches.

Every batch publishes a run with the new rows of the keys that changed. A reader takes
each key's rows from the newest run that has the key. So that readers don't have
to look through every run there ever was, a run also takes in the newest runs before it
while they cover no more batches than it does: of a thousand batches about ten runs are
read, and a row is rewritten about ten times, not a thousand.

A run is visible once its marker is written (see :mod:`viewtrail.sinks.documents`); its name
says which batches it covers. Runs that were taken in are no longer read and stay until
someone deletes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewtrail.sinks.documents import COMMIT_PREFIX, RUN_PREFIX, committed_runs, filesystem_path

#: Runs are cut into so many folders by key; a batch reads those that hold its keys.
BUCKETS = 32
_BUCKET, _RUN = "_bucket", "_run"


class Table(NamedTuple):
    """A table kept as changes. With ``replaces``, new rows take the place of a key's earlier ones; else they join them."""

    name: str
    schema: T.StructType
    key: Sequence[str]
    replaces: bool = True


class Run(NamedTuple):
    first: int
    last: int
    path: str


def bucket_of(key: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(BUCKETS)).cast("int")


def live_runs(spark: SparkSession, target: str) -> list[Run]:
    """The runs that readers need, newest first."""
    live: list[Run] = []
    for path in reversed(committed_runs(spark, target)):
        last, first, _ = path.rsplit("/", 1)[-1].removeprefix(RUN_PREFIX).split("-")
        if not live or int(last) < live[-1].first:
            live.append(Run(int(first), int(last), path))
    return live


def last_batch(spark: SparkSession, target: str) -> int:
    """The newest published batch under ``target``, or -1."""
    runs = live_runs(spark, target)
    return runs[0].last if runs else -1


def _newest(parts: list[DataFrame], table: Table, keys: DataFrame | None = None) -> DataFrame:
    """All rows of ``parts`` (with ``_run``), or the newest of each key; with ``keys`` (distinct), only of those.

    It is an inner join, as Spark repeats a semi join for every part, and a task then holds the keys as often.
    """
    rows = reduce(DataFrame.unionByName, parts)
    if keys is not None:
        rows = rows.join(keys, list(table.key))
    if table.replaces and len(parts) > 1:
        newest = F.max(_RUN).over(Window.partitionBy(*table.key))
        rows = rows.withColumn("_newest", newest).filter(F.col(_RUN) == F.col("_newest"))
    return rows.select(*table.schema.names)


def _rows(spark: SparkSession, run: Run, table: Table, buckets: Sequence[int] | None = None) -> DataFrame:
    schema = T.StructType([*table.schema.fields, T.StructField(_BUCKET, T.IntegerType())])
    rows = spark.read.schema(schema).parquet(f"{run.path}/{table.name}")
    if buckets is not None:
        rows = rows.filter(F.col(_BUCKET).isin(*buckets))
    return rows.drop(_BUCKET).withColumn(_RUN, F.lit(run.last))


def read_table(spark: SparkSession, target: str, table: Table, touching: DataFrame | None = None, whole_folders: bool = False) -> DataFrame:
    """The current rows of ``table``; with ``touching``, only those whose key occurs there.

    Then only the folders that can hold these keys are read: their numbers, at most
    ``BUCKETS``, are all that passes through the driver. With ``whole_folders``, the other rows
    of these folders come along, for a caller whose own join leaves them out.
    """
    runs = live_runs(spark, target)
    if not runs:
        return spark.createDataFrame([], table.schema)
    if touching is None:
        return _newest([_rows(spark, run, table) for run in runs], table)
    keys = touching.select(*table.key).distinct()
    buckets = [row[0] for row in keys.select(bucket_of(table.key)).distinct().collect()]
    return _newest([_rows(spark, run, table, buckets) for run in runs], table, None if whole_folders else keys)


def publish(spark: SparkSession, target: str, batch: int, changes: list[tuple[Table, DataFrame]]) -> str:
    """Publish the changed rows of one or more tables as batch number ``batch``; return the run's folder."""
    taken_in: list[Run] = []
    for run in live_runs(spark, target):
        if run.last - run.first + 1 > batch - (taken_in[-1].first if taken_in else batch) + 1:
            break
        taken_in.append(run)
    name = f"{batch:020d}-{taken_in[-1].first if taken_in else batch:020d}-{uuid.uuid4().hex}"
    path = f"{target.rstrip('/')}/{RUN_PREFIX}{name}"
    for table, rows in changes:
        parts = [rows.select(*table.schema.names).withColumn(_RUN, F.lit(batch)), *(_rows(spark, run, table) for run in taken_in)]
        dealt = _newest(parts, table).withColumn(_BUCKET, bucket_of(table.key)).hint("rebalance", F.col(_BUCKET))
        dealt.write.mode("errorifexists").partitionBy(_BUCKET).parquet(f"{path}/{table.name}")
    marker, store = filesystem_path(spark, f"{target.rstrip('/')}/{COMMIT_PREFIX}{name}")
    store.create(marker, False).close()
    return path
