"""Newest-first numbering, last N, and the skew-safe numbering it rests on."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from viewtrail.functions import clock
from viewtrail.operators import history as hist
from viewtrail.operators.ordering import number_within

# viewer, date, page, expected rank; query is '' throughout.
RANKS = [
    (1, "2012-08-01 10:00:00", "/a", 5),
    (1, "2012-08-01 10:00:04", "/b", 1),
    (1, "2012-08-01 10:00:02", "/c", 3),
    (1, "2012-08-01 10:00:03", "/d", 2),
    (1, "2012-08-01 10:00:01", "/e", 4),
    (2, "2012-08-01 10:00:00", "/a", 1),
    (3, "2012-08-01 10:00:00", "/dup", 1),
    (3, "2012-08-01 10:00:00", "/dup", 2),
    (4, "2012-08-01 10:00:00", "/y", 2),
    (4, "2012-08-01 10:00:00", "/x", 1),
    (5, "2012-08-01 00:00:00", "/old", 2),
    (5, "2012-08-31 00:00:00", "/new", 1),
    (6, "2012-03-01 12:00:00", "/plain", 2),
    (6, "2012-02-31 00:00:00", "/rolled", 1),
]


@pytest.fixture()
def accesses(spark):
    df = spark.createDataFrame([(v, d, p, "") for v, d, p, _ in RANKS], "viewer int, date string, page string, query string")
    return df.select(
        "*",
        clock.access_time_of(F.col("date")).alias("ts"),
        clock.access_seconds_of(F.col("date")).alias("ts_seconds"),
    )


def test_viewer_history_ranks(accesses):
    got = sorted((r.viewer, r.date, r.page, r.rank) for r in hist.viewer_history(accesses).collect())
    assert got == sorted((v, d, p, k) for v, d, p, k in RANKS)


@pytest.mark.parametrize("n,rows", [(1, 6), (3, 12), (-1, 14), (0, 0), (-2, 0), (2000, 14)])
def test_last_accesses_row_counts(accesses, n, rows):
    out = hist.last_accesses(accesses, n)
    assert out.columns == ["viewer", "date", "page", "query"]
    got = out.collect()
    assert len(got) == rows
    want = sorted((v, d, p) for v, d, p, k in RANKS if n == -1 or k <= n)
    assert sorted((r.viewer, r.date, r.page) for r in got) == want


def test_last_accesses_ranked_matches_history(accesses):
    ranked = hist.last_accesses_ranked(accesses, 3)
    full = hist.viewer_history(accesses).filter("rank <= 3")
    assert sorted(ranked.collect()) == sorted(full.collect())


def test_bounded_n_plans_a_partial_group_limit(accesses):
    plan = hist.last_accesses(accesses, 3)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_last_seen_and_first_seen(accesses):
    last = {r.viewer: (r.page, r.accesses) for r in hist.viewer_last_seen(accesses).collect()}
    first = {r.viewer: r.page for r in hist.viewer_first_seen(accesses).collect()}
    assert last[1] == ("/b", 5) and last[4] == ("/x", 2) and last[6] == ("/rolled", 2)
    assert first[1] == "/a" and first[5] == "/old" and first[6] == "/plain"


def test_per_viewer_page_limit(accesses):
    out = hist.last_access_per_viewer_page(accesses, 1).collect()
    assert len(out) == 13
    assert all(r.rank == 1 for r in out)


@pytest.mark.parametrize("partitions", [1, 3, 8, 29])
def test_number_within_equals_row_number_under_skew(spark, partitions):
    # Made-up rows: one hot group holds a third of them, keys have ties.
    rnd = random.Random(partitions)
    rows = []
    for i in range(3000):
        group = 7 if i % 3 == 0 else rnd.randint(1, 60)
        rows.append((group, rnd.randint(0, 50), rnd.choice("abcde"), i % 2))
    df = spark.createDataFrame(rows, "g int, t int, s string, x int")
    got = number_within(df, ["g"], [F.col("t").desc(), "s"], name="n", prev_cols=["s"], partitions=partitions)
    w = Window.partitionBy("g").orderBy(F.col("t").desc(), "s")
    want = df.select("g", "t", "s", F.row_number().over(w).alias("n"), F.lag("s").over(w).alias("prev_s"))
    have = got.select("g", "t", "s", F.col("n").cast("int").alias("n"), "prev_s")
    assert have.exceptAll(want).count() == 0
    assert want.exceptAll(have).count() == 0
    hot_tasks = got.filter("g = 7").select(F.spark_partition_id()).distinct().count()
    if partitions >= 8:
        assert hot_tasks > 1


def test_lookup_numbering(accesses):
    out = hist.lookup_viewer_page(accesses, 3, "/dup").collect()
    assert sorted(r.pos for r in out) == [1, 2]
    assert hist.lookup_viewer_page(accesses, 99, "/dup").count() == 0


def test_operators_compose_from_raw_lines(spark):
    from viewtrail.operators import records as rec

    # Made-up lines of two viewers, one anonymous and one malformed.
    lines = [
        'w001 2012-08-01 10:00:0{} - "GET /p{}?opensocial_viewer_id={}" 200 5 "-" "UA"'.format(i, i, 1 + i % 2)
        for i in range(6)
    ] + ['w001 2012-08-01 10:00:00 - "GET /static.png" 200 5 "-" "UA"', "broken"]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    chained = rec.identified_only(
        rec.with_access_time(rec.with_page_query(rec.with_viewer(rec.parse_logs(df))))
    )
    got = sorted((r.viewer, r.page) for r in hist.last_accesses(chained, 2).collect())
    assert got == [(1, "/p2"), (1, "/p4"), (2, "/p3"), (2, "/p5")]


@pytest.mark.parametrize("n", [1, 2, 5])
def test_rows_per_viewer_is_min_of_n_and_count(accesses, n):
    counts = {r.viewer: r["count"] for r in accesses.groupBy("viewer").count().collect()}
    kept = {r.viewer: r["count"] for r in hist.last_accesses(accesses, n).groupBy("viewer").count().collect()}
    assert kept == {v: min(n, c) for v, c in counts.items()}


def test_whole_history_with_a_viewer_holding_a_third_of_lines(spark, data_dir):
    import os

    from viewtrail.operators import records as rec
    from viewtrail.operators.ordering import number_within

    lines = spark.read.parquet(os.path.join(data_dir, "sf0.01", "applog_lines.parquet"))
    # Derived input: every third line is rewritten to the monitoring viewer's id.
    hot = F.regexp_replace("value", "opensocial_viewer_id=[0-9]+", "opensocial_viewer_id=2046000017")
    skewed = lines.withColumn(
        "value", F.when(F.xxhash64("source_file", "byte_offset") % 3 == 0, hot).otherwise(F.col("value"))
    )
    accesses = rec.usable_records(skewed).select("viewer", "date", "page", "query", "ts", "ts_seconds")
    ranked = hist.viewer_history(accesses)
    stats = ranked.groupBy("viewer").agg(
        F.count(F.lit(1)).alias("n"), F.min("rank").alias("lo"), F.max("rank").alias("hi"),
        F.count_distinct("rank").alias("distinct_ranks"),
    )
    assert stats.filter("lo <> 1 OR hi <> n OR distinct_ranks <> n").count() == 0
    hot_rows = stats.filter("viewer = 2046000017").first().n
    assert hot_rows > accesses.count() / 4
    spread_over = (
        number_within(accesses.withColumn("k", -F.col("ts_seconds")), ["viewer"], ["k", "page"], partitions=8)
        .filter("viewer = 2046000017")
        .select(F.spark_partition_id())
        .distinct()
        .count()
    )
    assert spread_over > 1
