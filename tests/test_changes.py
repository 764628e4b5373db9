"""Tables kept as changes: every key's newest rows, and no more work than the batch needs."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewtrail.sinks import changes

SCHEMA = T.StructType([T.StructField("key", T.IntegerType()), T.StructField("value", T.StringType())])


def test_reads_what_a_dictionary_would_hold(spark, scratch):
    pick = random.Random(4)
    newest, ledger = changes.Table("newest", SCHEMA, ["key"]), changes.Table("ledger", SCHEMA, ["key"], replaces=False)
    held, logged = {}, []
    for batch in range(9):
        rows = {pick.randrange(12): [f"{batch}-{k}" for k in range(pick.randrange(1, 4))] for _ in range(4)}
        held.update(rows)
        flat = [(key, value) for key, values in rows.items() for value in values]
        logged += flat
        df = spark.createDataFrame(flat, SCHEMA)
        changes.publish(spark, f"{scratch}/t", batch, [(newest, df), (ledger, df)])
        assert changes.last_batch(spark, f"{scratch}/t") == batch
        assert len(changes.live_runs(spark, f"{scratch}/t")) == bin(batch + 1).count("1")
    want = sorted((key, value) for key, values in held.items() for value in values)
    assert sorted(map(tuple, changes.read_table(spark, f"{scratch}/t", newest).collect())) == want
    assert sorted(map(tuple, changes.read_table(spark, f"{scratch}/t", ledger).collect())) == sorted(logged)
    asked = spark.createDataFrame([(3, "x"), (3, "y"), (99, "z")], SCHEMA)
    assert sorted(map(tuple, changes.read_table(spark, f"{scratch}/t", newest, touching=asked).collect())) == [w for w in want if w[0] == 3]


def test_a_small_batch_writes_and_reads_only_what_it_touches(spark, scratch):
    table = changes.Table("t", SCHEMA, ["key"])
    many = spark.range(5000).select(F.col("id").cast("int").alias("key"), F.lit("old").alias("value"))
    one = spark.createDataFrame([(7, "new")], SCHEMA)
    changes.publish(spark, f"{scratch}/t", 0, [(table, many)])
    changes.publish(spark, f"{scratch}/t", 1, [(table, many)])  # takes in the first
    run = changes.publish(spark, f"{scratch}/t", 2, [(table, one)])
    assert spark.read.parquet(f"{run}/t").count() == 1
    touched = changes.read_table(spark, f"{scratch}/t", table, touching=one)
    scans = [line for line in touched._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan parquet" in line and "_bucket" in line]
    assert scans and all("PartitionFilters: [isnotnull(_bucket" in line for line in scans)
    assert touched.collect() == [(7, "new")]
    assert len(os.listdir(f"{run}/t")) <= 3


def test_the_keys_of_a_batch_are_joined_once_for_all_runs(spark, scratch):
    table = changes.Table("t", SCHEMA, ["key"])
    for batch in range(3):
        changes.publish(spark, f"{scratch}/t", batch, [(table, spark.createDataFrame([(batch, "a"), (9, f"{batch}")], SCHEMA))])
    assert len(changes.live_runs(spark, f"{scratch}/t")) == 2
    asked = spark.createDataFrame([(9, "x"), (9, "y"), (None, "z")], SCHEMA)
    touched = changes.read_table(spark, f"{scratch}/t", table, touching=asked)
    assert touched._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
    assert touched.collect() == [(9, "2")]
