"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, how often the mix takes it, such that each
source's words add up to its target while the rates stay as close to 1 as
possible (in relative entropy, none above the cap). The solution tilts rates
exponentially, ``min(cap, exp(lambda * size))`` with one multiplier for each
source, found by Newton's method on the convex dual. Equal sizes in a source
have equal rates, so all iterations work on counts of sizes, not documents.
Rates are then rounded to whole copies without drifting from the target.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtrail.llm.common import row_key, saved

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
CAP = 3
#: Documents of one source and size are spread over so many groups before they are ordered.
SPREAD = 1024
#: Newton's method stops when every source is this near its target, relatively.
NEAR = 1e-4


def repeating_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """(source, weight): the weights dealt in turn to the sources by name, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return docs.select("source").distinct().select("source", F.get(F.array(*map(F.lit, weights)), place % len(weights)).cast("double").alias("weight"))


def _key(source: Column) -> Column:
    """The source as text that is never null."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def source_targets(totals: DataFrame, cap: float = CAP) -> DataFrame:
    """Adds ``target`` to (key, source_size, weight), one row per source.

    The sum of all sizes is shared by weight. Targets stop at ``cap`` times
    the source's size, and what is over is shared anew among the others. In
    ascending order of cap over weight, a source is capped exactly if the
    share it would get, with all before it capped, is no less than its cap.
    """
    limit, everything = cap * F.col("source_size"), Window.partitionBy()
    before = Window.orderBy((limit / F.col("weight")).asc_nulls_last(), "key").rowsBetween(Window.unboundedPreceding, -1)
    share = (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    capped = totals.filter("weight > 0").withColumn("capped", share * F.col("weight") >= limit)
    over = F.when(F.col("capped"), limit).otherwise(0.0)
    free = F.when(F.col("capped"), 0.0).otherwise(F.col("weight"))
    level = (F.sum("source_size").over(everything) - F.sum(over).over(everything)) / F.nullif(F.sum(free).over(everything), F.lit(0.0))
    return capped.withColumn("target", F.when(F.col("capped"), limit).otherwise(F.col("weight") * level)).drop("capped")


def _rate(size: Column, cap: float) -> Column:
    tilted = F.exp(F.least(F.col("tilt") * size / F.col("mean"), F.lit(math.log(cap))))
    return F.when(F.col("target") >= cap * F.col("source_size"), F.lit(float(cap))).when(F.col("target") <= 0, 0.0).otherwise(tilted)


def _balanced(sizes: DataFrame, targets: DataFrame, cap: float) -> DataFrame:
    """``targets`` with ``tilt``, each source's multiplier, for (key, size, n) in ``sizes``."""
    spark = sizes.sparkSession
    # At ``high`` even one-word documents reach the cap; at ``low`` none is above target / source_size.
    state = targets.withColumns({
        "tilt": F.lit(0.0),
        "high": math.log(cap) * F.col("mean"),
        "low": F.least(F.lit(0.0), F.ln(F.nullif("target", F.lit(0.0)) / F.col("source_size")) * F.col("mean")),
    })
    for _ in range(100):
        rate = _rate(F.col("size"), cap)
        words = F.col("n") * F.col("size") * rate
        slope = F.when(rate < cap, words * F.col("size") / F.col("mean")).otherwise(0.0)
        taken = sizes.join(state, "key").groupBy("key").agg(F.sum(words).alias("words"), F.sum(slope).alias("slope"))
        solved = (F.abs(F.col("words") - F.col("target")) <= NEAR * F.col("target")) | (F.col("target") >= cap * F.col("source_size"))
        step = F.col("tilt") - F.ln(F.col("words") / F.col("target")) * F.col("words") / F.nullif("slope", F.lit(0.0))
        state = saved(
            spark,
            state.join(taken, "key")
            .withColumn("solved", F.coalesce(solved, F.lit(True)))
            .withColumns({"high": F.when(F.col("words") > F.col("target"), F.col("tilt")).otherwise(F.col("high")), "low": F.when(F.col("words") < F.col("target"), F.col("tilt")).otherwise(F.col("low"))})
            .withColumn("step", step)
            .withColumn(
                "tilt",
                F.when(F.col("solved"), F.col("tilt"))
                .when(F.col("step").between(F.col("low"), F.col("high")), F.col("step"))
                .otherwise((F.col("low") + F.col("high")) / 2),
            )
            .select("key", "source_size", "mean", "target", "tilt", "high", "low", "solved"),
            "tilts",
        )
        if state.filter("NOT solved").isEmpty():
            return state
        state = state.drop("solved")
    raise RuntimeError("the mix's rates did not converge")


def _settled(by_size: DataFrame, cap: int) -> DataFrame:
    """Moves each source's rounded words nearer its target by a copy more or less of one document.

    That document is of the size nearest to what is missing or over; the
    next pass does the same for the small difference that remains.
    """
    source = Window.partitionBy("key")
    for _ in range(3):
        given = F.col("size") * (F.col("n") * F.col("whole") + F.col("more"))
        by_size = by_size.withColumn("missing", F.col("target") - F.sum(given).over(source))
        can = F.when(F.col("missing") > 0, (F.col("more") < F.col("n")) & (F.col("whole") < cap)).otherwise(F.col("more") > 0)
        gap = F.abs(F.col("size") - F.abs("missing"))
        best = F.min(F.when(can & (gap < F.abs("missing")), F.struct(gap.alias("gap"), "size"))).over(source)
        change = F.when(F.col("best.size") == F.col("size"), F.signum("missing")).otherwise(0).cast("bigint")
        by_size = by_size.withColumn("best", best).withColumn("more", F.col("more") + F.coalesce(change, F.lit(0))).drop("best", "missing")
    return by_size


def mix(docs: DataFrame, weights: DataFrame, *, cap: int = CAP) -> DataFrame:
    """How often the mix takes each of ``docs`` (doc_id, text, source).

    ``weights`` (source, weight) says how the sources share the words of all
    documents; a source without a positive weight is left out of the mix. Gives
    doc_id, size (words), source_size, target (its source's), rate, copies
    and taken (copies times size); ``copies`` is never above ``cap``. Null
    and empty texts have size 0 and null sources are one source. Which of
    equal documents get one copy more is decided by a hash of the id, so
    reruns agree. Repeated rows are documents of their own.
    """
    spark = docs.sparkSession
    sized = saved(
        spark,
        docs.select(
            "doc_id",
            _key(docs["source"]).alias("key"),
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
            F.xxhash64(docs["doc_id"]).alias("hash"),
        ).withColumn("part", F.pmod("hash", F.lit(SPREAD))),
        "sizes",
    )
    parts = saved(spark, sized.groupBy("key", "size", "part").agg(F.count(F.lit(1)).alias("n")), "size-counts")
    sizes = parts.groupBy("key", "size").agg(F.sum("n").alias("n"))
    totals = sizes.groupBy("key").agg(
        F.sum(F.col("size") * F.col("n")).alias("source_size"), F.greatest(F.sum(F.col("size") * F.col("n")) / F.sum("n"), F.lit(1.0)).alias("mean")
    )
    given = weights.select(_key(weights["source"]).alias("key"), "weight")
    targets = saved(spark, source_targets(totals.join(given, "key"), cap), "targets")
    solved = _balanced(sizes, targets, cap)

    # Copies by size: whole ones for all, and one more for as many documents as the fractions, summed from the smallest size on, reach.
    up_to = Window.partitionBy("key").orderBy("size").rowsBetween(Window.unboundedPreceding, 0)
    owed = F.floor(F.sum(F.col("n") * (F.col("rate") - F.col("whole"))).over(up_to) + 0.5)
    by_size = _settled(
        sizes.join(solved, "key")
        .withColumn("rate", _rate(F.col("size"), cap))
        .withColumn("whole", F.floor("rate"))
        .withColumn("owed", owed)
        .withColumn("more", F.col("owed") - F.coalesce(F.lag("owed").over(Window.partitionBy("key").orderBy("size")), F.lit(0)))
        .select("key", "size", "n", "source_size", "target", "rate", "whole", "more"),
        cap,
    ).withColumnRenamed("n", "all")
    through = Window.partitionBy("key", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
    by_part = (
        parts.join(by_size, ["key", "size"])
        .withColumn("through", F.sum("n").over(through))
        .withColumn("more", F.expr("more * through div all - more * (through - n) div all"))
        .select("key", "size", "part", "source_size", "target", "rate", "whole", "more")
    )
    place = F.row_number().over(Window.partitionBy("key", "size", "part").orderBy("hash", "doc_id"))
    copies = F.coalesce(F.col("whole") + F.when(F.col("place") <= F.col("more"), 1).otherwise(0), F.lit(0)).cast("bigint")
    return (
        sized.withColumn("place", place)
        .join(by_part, ["key", "size", "part"], "left")
        .join(totals.select("key", F.col("source_size").alias("own_size")), "key")
        .select(
            "doc_id",
            "size",
            F.col("own_size").alias("source_size"),
            F.coalesce("target", F.lit(0.0)).alias("target"),
            F.coalesce("rate", F.lit(0.0)).alias("rate"),
            copies.alias("copies"),
            (copies * F.col("size")).alias("taken"),
        )
    )


def mixed(docs: DataFrame, weights: DataFrame, **how) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them.

    Rows that repeat a doc_id are taken equally often, and so are rows
    without one that have the same text and source.
    """
    key = row_key(docs, "text", "source")
    copies = mix(docs.select(key.alias("doc_id"), "text", "source"), weights, **how)
    copies = copies.groupBy(F.col("doc_id").alias("key")).agg(F.max("copies").cast("int").alias("copies")).filter("copies > 0")
    taken = docs.select(F.struct(*docs.columns).alias("row"), key.alias("key")).join(copies, "key")
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")
