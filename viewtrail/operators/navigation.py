"""Models of how viewers navigate between pages.

Both work on the transitions of :func:`viewtrail.operators.activity.transitions`
and stay distributed: the page graph and the counts are DataFrames, and every
step is a join or an aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


#: Edges of one page that lie together; a page with more of them is cut into parts.
EDGES_A_PART = 100_000


def stored_links(weights: DataFrame, out: DataFrame) -> DataFrame:
    """Edges (from_page, part, to_page, p) kept where their page's score will be sent, sorted for the join.

    ``weights`` holds (from_page, to_page, w), ``out`` each page's total weight (total) and number of parts.
    """
    conf = weights.sparkSession.conf
    part = F.pmod(F.xxhash64("to_page"), F.col("parts")).cast("int")
    links = (
        weights.join(out, "from_page")
        .select("from_page", part.alias("part"), "to_page", (F.col("w") / F.col("total")).alias("p"))
        .checkpoint()
    )
    adaptive = conf.get("spark.sql.adaptive.enabled")
    conf.set("spark.sql.adaptive.enabled", "false")  # an adaptive plan does not pass on how its rows lie
    try:
        partitions = int(conf.get("spark.sql.shuffle.partitions"))
        return links.repartition(partitions, "from_page", "part").sortWithinPartitions("from_page", "part").checkpoint()
    finally:
        conf.set("spark.sql.adaptive.enabled", adaptive)


def incoming(links: DataFrame, scores: DataFrame) -> DataFrame:
    """What each page receives (to_page, inflow) from ``scores`` (page, parts, score); ``links`` stay where they are."""
    sent = scores.filter("parts > 0").select(
        F.col("page").alias("from_page"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "score"
    )
    return links.join(sent, ["from_page", "part"]).groupBy("to_page").agg(F.sum(F.col("score") * F.col("p")).alias("inflow"))


def page_transition_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-7,
    max_iterations: int = 400,
    check_every: int = 5,
) -> DataFrame:
    """PageRank of pages in the weighted graph ``edges`` (from_page, to_page, transitions).

    score(b) = (1-d)/P + d * (sum_a score(a) * w(a,b) / W(a) + sum over
    pages a without outgoing edges of score(a) / P); scores sum to 1.
    Power iteration on DataFrames: each step sends the scores to the
    normalised edges, which were partitioned by page once, and aggregates by
    target page, so only scores are shuffled. Scores are checkpointed
    after every step, so each step's plan stays small, and every
    ``check_every`` steps the largest relative change is read; iteration
    stops once it is below ``tolerance``. The error left after a step whose
    relative change is t is about t * d / (1 - d), so the default 1e-7 keeps
    every score within about 1e-6 of its fixed point. Scores that have not
    settled after ``max_iterations`` steps raise an error.
    """
    spark = edges.sparkSession
    weights = edges.groupBy("from_page", "to_page").agg(F.sum("transitions").alias("w"))
    weights = weights.checkpoint()
    out = weights.groupBy("from_page").agg(
        F.sum("w").alias("total"), F.ceil(F.count(F.lit(1)) / EDGES_A_PART).cast("int").alias("parts")
    )
    links = stored_links(weights, out)
    nodes = (
        weights.select(F.col("from_page").alias("page"))
        .union(weights.select(F.col("to_page").alias("page")))
        .distinct()
        .join(out.withColumnRenamed("from_page", "page"), "page", "left")
        .select("page", F.coalesce("parts", F.lit(0)).alias("parts"))
        .checkpoint()
    )
    count = nodes.count()
    if count == 0:
        return spark.createDataFrame([], "page string, score double")
    base = (1.0 - damping) / count
    scores = nodes.select("page", "parts", F.lit(1.0 / count).alias("score")).checkpoint()

    for step in range(1, max_iterations + 1):
        dangling_mass = (
            scores.filter("parts = 0").select(F.coalesce(F.sum("score"), F.lit(0.0))).scalar()
        )
        received = F.coalesce(F.col("inflow"), F.lit(0.0)) + dangling_mass / count
        updated = (
            scores.withColumnRenamed("score", "before")
            .join(incoming(links, scores).withColumnRenamed("to_page", "page"), "page", "left")
            .select("page", "parts", "before", (F.lit(base) + F.lit(damping) * received).alias("score"))
            .checkpoint()
        )
        scores = updated.select("page", "parts", "score")
        if step % check_every == 0:
            change = updated.select(
                F.max(F.abs(F.col("score") - F.col("before")) / F.col("score"))
            ).first()[0]
            if change is not None and change < tolerance:
                return scores.select("page", "score")
    raise RuntimeError(f"page scores still change by more than {tolerance} after {max_iterations} steps")


#: How many transitions the overall popularity of pages counts for; the last stands for "nothing else counts".
PRIORS = (0.0, 3.0, 10.0, 30.0, 100.0, 300.0, 1e9)


def next_page_model(steps: DataFrame) -> DataFrame:
    """Predict each viewer's next page from the page they are on.

    ``steps`` holds every transition (viewer, from_page, to_page, step). Each
    viewer's last transition is held out; the model learns from all others.
    It predicts the to_page with the highest n(from, to) + prior * share(to),
    where share is the page's part of all transitions, so pages seen rarely
    lean on what is popular everywhere. The prior is the one of ``PRIORS``
    that predicts the last training transition of most viewers right when
    each is left out in turn, the larger one on a tie. So every viewer counts
    once, and a monitoring account cannot decide for all. A prior that is
    right for no more viewers than chance explains (one standard error above
    always predicting the most frequent page) is not trusted: then the most
    frequent page is predicted. Leaving out one transition lowers only its
    own page's score, by 1 + prior / total, so the two best pages after each
    page are enough to know. One row per viewer with a held-out transition:
    viewer, from_page, predicted_page.
    """
    newest = Window.partitionBy("viewer").orderBy(F.col("step").desc())
    last_two = steps.withColumn("back", F.row_number().over(newest)).filter("back <= 2").checkpoint()
    held_out = last_two.filter("back = 1").select("viewer", "from_page", "to_page")
    asked = last_two.filter("back = 2").groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("viewers"))
    pairs = steps.select("from_page", "to_page", F.lit(1).alias("n")).union(held_out.select("from_page", "to_page", F.lit(-1)))
    training = pairs.groupBy("from_page", "to_page").agg(F.sum("n").alias("n")).filter("n > 0").checkpoint()
    overall = training.groupBy("to_page").agg(F.sum("n").alias("m"))
    top = overall.orderBy(F.col("m").desc(), "to_page").limit(2).collect()
    if not top:
        return held_out.select("viewer", "from_page", F.lit(None).cast("string").alias("predicted_page"))
    total = training.agg(F.sum("n")).first()[0]

    popular = F.explode(F.array(*[F.lit(r["to_page"]) for r in top]))
    seen = training.union(training.select("from_page").distinct().select("from_page", popular, F.lit(0)))
    scored = (
        seen.groupBy("from_page", "to_page").agg(F.sum("n").alias("n"))
        .join(overall, "to_page")
        .withColumn("prior", F.explode(F.array(*map(F.lit, PRIORS))))
        .withColumn("score", F.col("n") + F.col("prior") * F.col("m") / total)
    )
    order = Window.partitionBy("prior", "from_page").orderBy(F.col("score").desc(), "to_page")
    best_two = scored.withColumn("place", F.row_number().over(order)).filter("place <= 2")
    ranked = best_two.groupBy("prior", "from_page").agg(
        F.min_by(F.struct("to_page", "score"), "place").alias("best"),
        F.max(F.when(F.col("place") == 2, F.col("score"))).alias("second"),
    ).checkpoint()
    stays = F.col("best.score") - 1 - F.col("prior") / total > F.coalesce("second", F.lit(-1.0))
    right = {
        r["prior"]: r["right"] or 0
        for r in ranked.withColumn("to_page", F.col("best.to_page")).join(asked, ["from_page", "to_page"], "left")
        .groupBy("prior").agg(F.sum(F.when(stays, F.col("viewers"))).alias("right")).collect()
    }
    prior, popular_only = max(right, key=lambda p: (right[p], p)), max(right)
    if right[prior] <= right[popular_only] + right[popular_only] ** 0.5:
        prior = popular_only
    chosen = ranked.filter(F.col("prior") == prior).select("from_page", F.col("best.to_page").alias("_next"))
    return held_out.join(chosen, "from_page", "left").select(
        "viewer", "from_page", F.coalesce("_next", F.lit(top[0]["to_page"])).alias("predicted_page")
    )
