"""Pseudonyms in logs and the erasure of accounts. All lines and accounts are made up for the tests."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from viewtrail.functions import accounts
from viewtrail.operators.records import classify_lines, parse_logs
from viewtrail.plans import privacy
from viewtrail.sinks import documents as sinks
from viewtrail.sources.tables import access_docs, applog_lines, read_table

ID = re.compile(r"(opensocial_(?:viewer|owner)_id(?:=|%3D|%3d))([0-9]+)")
LARGEST = 2**31 - 1


def test_pseudonyms_are_a_keyed_permutation(spark):
    ids = spark.range(1, 100_001).union(spark.range(LARGEST - 1000, LARGEST + 1))
    row = ids.select(accounts.pseudonym_of(F.col("id"), "one").alias("p"), accounts.pseudonym_of(F.col("id"), "two").alias("q"), "id")
    found = row.agg(F.countDistinct("p"), F.min("p"), F.max("p"), F.sum((F.col("p") == F.col("q")).cast("int")), F.sum((F.col("p") == F.col("id")).cast("int"))).first()
    assert found[0] == 101_001 and found[1] >= 1 and found[2] <= LARGEST and found[3] < 5 and found[4] < 5
    with pytest.raises(ValueError):
        accounts.pseudonym_of(F.col("id"), "")


def test_a_small_permutation_reaches_every_id_but_zero(spark, monkeypatch):
    monkeypatch.setattr(accounts, "HIGH", 0x7)  # 3 and 15 bits, to go through them all
    found = spark.range(1, 2**18).select(accounts.pseudonym_of(F.col("id"), "k").alias("p")).agg(F.countDistinct("p"), F.min("p"), F.max("p")).first()
    assert tuple(found) == (2**18 - 1, 1, 2**18 - 1)


def test_only_ids_change(spark):
    text = (
        "a opensocial_viewer_id=007&x_opensocial_owner_id%3D7&opensocial_viewer_id%3d2147483648 opensocial_owner_id=0 "
        "Opensocial_viewer_id=7 opensocial_viewer_id= 7 opensocial_viewer_id=opensocial_viewer_id=2147483647é id=7"
    )
    row = spark.createDataFrame([(text,), (None,), ("",)], "t string")
    new, null, empty = [r[0] for r in row.select(accounts.with_pseudonyms(F.col("t"), "k")).collect()]
    seven, largest = (r.p for r in spark.createDataFrame([(7,), (LARGEST,)], "i int").select(accounts.pseudonym_of(F.col("i"), "k").alias("p")).collect())
    want = text.replace("id=007", f"id={seven}").replace("id%3D7", f"id%3D{seven}").replace(str(LARGEST), str(largest))
    assert (new, null, empty) == (want, None, "")


def test_an_account_named_often_costs_one_pseudonym(spark, monkeypatch):
    # Each call gives another text, so equal ones come from one call.
    monkeypatch.setattr(accounts, "pseudonym_of", lambda account, secret: F.reflect(F.lit("java.util.UUID"), F.lit("randomUUID")))
    text = "opensocial_owner_id=7&opensocial_viewer_id=7&opensocial_viewer_id=8"
    found = spark.createDataFrame([(text,)], "t string").select(accounts.with_pseudonyms(F.col("t"), "k")).first()[0]
    first, again, other = (part.split("=")[1] for part in found.split("&"))
    assert first == again != other


def test_shared_logs_keep_their_statistics(spark, odd_tables):
    lines = applog_lines(spark, odd_tables)
    shared = privacy.pseudonymous_logs(lines, "a secret").persist()
    before = parse_logs(lines.withColumn("line", F.col("value")), keep=["source_file", "byte_offset", "landed_at", "line"])
    place = lambda r: (r.source_file, r.byte_offset, str(r.landed_at))
    old, new = Counter(), Counter()
    pseudonyms: dict[int, set] = {}
    for r in before.collect():
        old[place(r), ID.sub(r"\1", r.line)] += 1
    for r in shared.collect():
        new[place(r), ID.sub(r"\1", r.value)] += 1
    assert old == new
    texts = {(place(r)): r.line for r in before.collect()}
    for r in shared.collect():
        for (_, was), (_, now) in zip(ID.findall(texts[place(r)]), ID.findall(r.value)):
            pseudonyms.setdefault(int(was), set()).add(int(now))
    assert all(len(p) == 1 for p in pseudonyms.values()) and len({p for s in pseudonyms.values() for p in s}) == len(pseudonyms)
    per_status = lambda df: {r.status: r["count"] for r in classify_lines(df).groupBy("status").count().collect()}
    old_status = per_status(lines)
    del old_status["malformed"]
    assert per_status(shared) == old_status


@pytest.fixture()
def stores(odd_tables) -> dict[str, str]:
    names = {"logs": "applog_lines", "archive": "access_tsv", "collection": "access_docs"}
    return {store: f"{odd_tables}/{name}.parquet" for store, name in names.items()}


def named(*texts: str | None) -> set[int]:
    return {int(digits) for text in texts for _, digits in ID.findall(text or "")}


def test_erasure_of_all_stores(spark, odd_tables, stores, scratch):
    listed = access_docs(spark, odd_tables).filter("viewer > 0 and viewer % 3 = 0").select("viewer")
    gone = {r.viewer for r in listed.collect()}
    erased = Counter(map(tuple, privacy.run_viewer_erasure_job(spark, stores, f"{scratch}/target", listed).collect()))
    want: Counter = Counter()
    left = {}
    for store, table in (("logs", "applog_lines"), ("archive", "access_tsv"), ("collection", "access_docs")):
        rows = read_table(spark, odd_tables, table).collect()
        hit = lambda r: bool(gone & (named(r.page, r.query) | {r.viewer} if store == "collection" else named(r.value)))
        want.update((store, None, None, r.doc_id) if store == "collection" else (store, r.source_file, r.byte_offset, None) for r in rows if hit(r))
        left[store] = Counter(r for r in rows if not hit(r))
    assert erased == want and {store for store, *_ in want} == {"logs", "archive", "collection"}
    now = privacy.current_stores(spark, f"{scratch}/target", stores)
    for store, rows in left.items():
        assert Counter(spark.read.parquet(now[store]).collect()) == rows
    assert privacy.run_viewer_erasure_job(spark, stores, f"{scratch}/target", listed).count() == 0


def test_a_stopped_erasure_changes_nothing(spark, stores, scratch, monkeypatch):
    target, everyone = f"{scratch}/target", spark.createDataFrame([(2046000017,)], "viewer int")
    real = privacy.split_store

    def stops(rows, store, erase):
        kept, gone = real(rows, store, erase)
        return (kept.withColumn("page", F.raise_error(F.lit("stopped")).cast("string")) if store == "collection" else kept), gone

    monkeypatch.setattr(privacy, "split_store", stops)
    with pytest.raises(PySparkException):
        privacy.run_viewer_erasure_job(spark, stores, target, everyone)
    assert privacy.current_stores(spark, target, stores) == stores and sinks.committed_run(spark, target) is None
    monkeypatch.setattr(privacy, "split_store", real)
    assert privacy.run_viewer_erasure_job(spark, stores, target, everyone).count() > 0
