"""Estimates and models checked against brute-force answers computed in the test."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from viewtrail.operators import activity as act
from viewtrail.operators import navigation as nav
from viewtrail.operators import visits
from viewtrail.plans import activity as plans


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def accesses(spark, tables):
    return plans.accesses(spark, tables).cache()


def test_approx_distinct_viewers_within_five_percent(accesses):
    est = {r.day: r.viewers_est for r in act.approx_daily_active_viewers(accesses).collect()}
    exact = {r.day: r.viewers for r in act.daily_active_viewers(accesses).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    est_p = {r.page: r.viewers_est for r in act.approx_distinct_viewers_per_page(accesses).collect()}
    exact_p = {r.page: r.viewers for r in act.page_access_counts(accesses).collect()}
    assert all(abs(est_p[p] - exact_p[p]) <= 0.05 * exact_p[p] for p in exact_p)


def test_heavy_hitter_pages(accesses):
    pages = [r.page for r in accesses.select("page").collect()]
    n = len(pages)
    counts = Counter(pages)
    got = {r.page: r.accesses_est for r in act.approx_top_pages(accesses, 0.01, 0.001).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[p] >= (0.01 - 0.001) * n for p in got)
    assert all(abs(got[p] - counts[p]) <= 0.001 * n for p in got)


def test_heavy_hitters_with_tiny_summaries(spark):
    # Made-up skewed pages: with 20 counters per task the summary must evict.
    rows = [("/hot",)] * 300 + [("/warm",)] * 60 + [(f"/cold{i}",) for i in range(400)]
    df = spark.createDataFrame(rows, "page string").repartition(4)
    got = {r.page: r.accesses_est for r in act.approx_top_pages(df, 0.07, 0.05).collect()}
    assert got == {"/hot": 300, "/warm": 60}


def test_activity_quantiles_rank_error(accesses):
    per_viewer = sorted(r.accesses for r in act.viewer_access_counts(accesses).collect())
    v = len(per_viewer)
    for row in act.approx_viewer_activity_quantiles(accesses).collect():
        lo = sum(1 for c in per_viewer if c < row.accesses)
        hi = sum(1 for c in per_viewer if c <= row.accesses)
        target = row.q * v
        assert lo - 0.01 * v <= target <= hi + 0.01 * v


def test_page_rank_matches_dense_power_iteration(spark, accesses):
    edges = act.page_transitions(accesses).cache()
    got = {r.page: r.score for r in nav.page_transition_rank(edges).collect()}
    rows = edges.collect()
    pages = sorted({r.from_page for r in rows} | {r.to_page for r in rows})
    index = {p: i for i, p in enumerate(pages)}
    size = len(pages)
    weights = np.zeros((size, size))
    for r in rows:
        weights[index[r.from_page], index[r.to_page]] += r.transitions
    out = weights.sum(axis=1)
    score = np.full(size, 1.0 / size)
    for _ in range(1000):
        flow = np.zeros(size)
        has_out = out > 0
        flow += (score[has_out, None] * weights[has_out] / out[has_out, None]).sum(axis=0)
        dangling = score[~has_out].sum()
        score = 0.15 / size + 0.85 * (flow + dangling / size)
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for page, i in index.items():
        assert abs(got[page] - score[i]) <= 1e-4 * score[i]


def test_page_rank_of_a_hub_in_parts_shuffles_scores_only(spark, monkeypatch):
    edges = spark.createDataFrame([("hub", f"p{i}", 1 + i % 3) for i in range(40)] + [("p1", "hub", 2)], "from_page string, to_page string, transitions bigint")
    whole = {r.page: r.score for r in nav.page_transition_rank(edges).collect()}
    monkeypatch.setattr(nav, "EDGES_A_PART", 7)
    cut = {r.page: r.score for r in nav.page_transition_rank(edges).collect()}
    assert cut.keys() == whole.keys() and all(abs(cut[p] - whole[p]) < 1e-5 * whole[p] for p in whole)

    weights = edges.withColumnRenamed("transitions", "w")
    links = nav.stored_links(weights, weights.groupBy("from_page").agg(F.sum("w").alias("total"), F.lit(3).alias("parts")))
    assert links.filter("from_page = 'hub'").select("part").distinct().count() == 3
    scores = weights.select(F.col("from_page").alias("page"), F.lit(3).alias("parts"), F.lit(0.1).alias("score")).distinct()
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with more scores than may be broadcast
    try:
        plan = nav.incoming(links, scores)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    join = plan[plan.index("SortMergeJoin") :].splitlines()
    left = [line for line in join[1:] if "+- " in line or ":- " in line]
    stored = next(k for k, line in enumerate(left) if "ExistingRDD" in line)
    assert not any("Exchange" in line or "Sort" in line for line in left[:stored]), plan


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_next_page_model_beats_the_most_frequent_page(spark, data_dir, size):
    steps = act.transitions(plans.accesses(spark, os.path.join(data_dir, size))).cache()
    held = {r.viewer: (r.step, r.from_page, r.to_page) for r in steps.groupBy("viewer").agg(
        F.max(F.struct("step", "from_page", "to_page")).alias("m")).select("viewer", "m.*").collect()}
    training = Counter(r.to_page for r in steps.collect() if held[r.viewer][0] != r.step)
    baseline = min(training.items(), key=lambda kv: (-kv[1], kv[0]))[0]
    predicted = {r.viewer: r.predicted_page for r in nav.next_page_model(steps).collect()}
    assert predicted.keys() == held.keys()
    model_hits = sum(predicted[v] == held[v][2] for v in held)
    base_hits = sum(baseline == held[v][2] for v in held)
    assert model_hits >= base_hits


def test_sessions_split_on_gaps(spark):
    # Made-up accesses of one viewer: gaps of 10, 31 and exactly 30 minutes.
    base = 1_343_815_200
    times = [base, base + 600, base + 600 + 1860, base + 600 + 1860 + 1800]
    df = spark.createDataFrame([(1, "/p", t) for t in times], "viewer int, page string, ts_seconds long")
    df = df.withColumn("ts", F.timestamp_seconds("ts_seconds").cast("timestamp_ntz"))
    got = sorted((r.session, r.accesses) for r in act.viewer_sessions(df).collect())
    assert got == [(1, 2), (2, 2)]


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_return_model_beats_one_probability_for_all(spark, data_dir, size):
    rows = plans.viewer_return_model(spark, os.path.join(data_dir, size)).collect()
    came = np.array([r.returned for r in rows], float)
    guess = np.array([r.return_probability for r in rows])
    assert ((guess >= 0) & (guess <= 1)).all()
    assert len(rows) < 1000 or ((guess - came) ** 2).mean() < ((came.mean() - came) ** 2).mean()


def test_return_model_learns_from_the_time_before_the_cut_only(spark):
    # Made-up accesses: viewer v comes every v days, up to day 60.
    rows = [(v, d * 86_400) for v in range(1, 20) for d in range(0, 60, v)]
    df = spark.createDataFrame(rows, "viewer int, ts_seconds long")
    cut = 40 * 86_400
    whole = {r.viewer: r.return_probability for r in visits.return_probabilities(df, cut).collect()}
    past = visits.return_probabilities(df.filter(F.col("ts_seconds") < cut), cut).collect()
    assert whole == pytest.approx({r.viewer: r.return_probability for r in past}, abs=1e-9)
    assert not any(r.returned for r in past)


def test_sessions_read_the_log_once(spark, small_tables):
    sessions = plans.viewer_sessions(spark, small_tables)
    plan = sessions._jdf.queryExecution().executedPlan().toString()
    assert "FileScan" not in plan and plan.count("Scan ExistingRDD") == 2  # both from the checkpoint
