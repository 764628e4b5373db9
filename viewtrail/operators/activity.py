"""Activity analytics over identified accesses.

Input is a DataFrame of identified accesses with at least ``viewer``,
``page``, ``query``, ``date``, ``method``, ``ts`` and ``ts_seconds``.
Aggregates use partial (map-side) aggregation, so a hot viewer or page
never gathers its rows in one task; orderings over whole histories use
:func:`viewtrail.operators.ordering.number_within`.
"""

from __future__ import annotations

import math

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewtrail.operators.ordering import number_within



def viewer_access_counts(acc: DataFrame) -> DataFrame:
    """Per viewer: accesses, distinct pages, first and last access time."""
    return acc.groupBy("viewer").agg(
        F.count(F.lit(1)).alias("accesses"),
        F.count_distinct("page").alias("pages"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def page_access_counts(acc: DataFrame) -> DataFrame:
    """Per exact page text: accesses and distinct viewers."""
    return acc.groupBy("page").agg(
        F.count(F.lit(1)).alias("accesses"), F.count_distinct("viewer").alias("viewers")
    )


def _top(counts: DataFrame, key: str, k: int) -> DataFrame:
    """The first ``k`` rows by accesses descending, then ``key`` ascending, with ``pos``.

    ``orderBy().limit()`` plans as a top-k (TakeOrderedAndProject): each task
    keeps only its ``k`` best rows, so numbering the result is cheap.
    """
    best = counts.orderBy(F.col("accesses").desc(), F.col(key).asc()).limit(k)
    order = Window.orderBy(F.col("accesses").desc(), F.col(key).asc())
    return best.withColumn("pos", F.row_number().over(order))


def top_pages(acc: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pages with the most accesses: pos, page, accesses."""
    counts = acc.groupBy("page").agg(F.count(F.lit(1)).alias("accesses"))
    return _top(counts, "page", k).select("pos", "page", "accesses")


def top_viewers(acc: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most active viewers with their share of all accesses."""
    counts = acc.groupBy("viewer").agg(F.count(F.lit(1)).alias("accesses"))
    total = counts.select(F.sum("accesses")).scalar()
    top = _top(counts, "viewer", k)
    return top.select("pos", "viewer", "accesses", (F.col("accesses") / total).alias("share"))


def daily_active_viewers(acc: DataFrame) -> DataFrame:
    """Per calendar day of access time: distinct viewers and accesses."""
    return acc.groupBy(F.to_date("ts").alias("day")).agg(
        F.count_distinct("viewer").alias("viewers"), F.count(F.lit(1)).alias("accesses")
    )


def _active_days(acc: DataFrame) -> DataFrame:
    """One row per (viewer, day of access time) with at least one access."""
    return acc.select("viewer", F.to_date("ts").alias("day")).distinct()


def _with_first_day(active: DataFrame) -> DataFrame:
    """Active days with each viewer's first day, from a window over its active days."""
    return active.withColumn("first_day", F.min("day").over(Window.partitionBy("viewer")))


def daily_new_viewers(acc: DataFrame) -> DataFrame:
    """Per day: viewers seen for the first time that day, and all active viewers.

    One pass: the per-(viewer, day) aggregate (a viewer adds at most one row
    per active day, whatever its number of accesses), a window for each
    viewer's first day, and a count per day.
    """
    days = _with_first_day(_active_days(acc))
    return days.groupBy("day").agg(
        F.count(F.when(F.col("day") == F.col("first_day"), F.lit(1))).alias("new_viewers"),
        F.count(F.lit(1)).alias("active_viewers"),
    )


def cohort_retention(acc: DataFrame) -> DataFrame:
    """Viewers grouped by the day they were first seen, active again N days later.

    One row per (cohort_day, days_since) that occurs: viewers = cohort members
    active on cohort_day + days_since, cohort_size = members of the cohort,
    share = viewers / cohort_size. One pass over the accesses; the windows
    run over per-(viewer, day) and per-(cohort, day) aggregates.
    """
    days = _with_first_day(_active_days(acc))
    counts = days.groupBy(
        F.col("first_day").alias("cohort_day"),
        F.datediff("day", "first_day").alias("days_since"),
    ).agg(F.count(F.lit(1)).alias("viewers"))
    size = F.max(F.when(F.col("days_since") == 0, F.col("viewers"))).over(Window.partitionBy("cohort_day"))
    return counts.select(
        "cohort_day",
        "days_since",
        "viewers",
        size.alias("cohort_size"),
        (F.col("viewers") / size).alias("share"),
    )


def method_mix_by_page(acc: DataFrame) -> DataFrame:
    """Per (page, method): accesses and share of the page's accesses."""
    counts = acc.groupBy("page", "method").agg(F.count(F.lit(1)).alias("accesses"))
    per_page = Window.partitionBy("page")
    return counts.select(
        "page", "method", "accesses", (F.col("accesses") / F.sum("accesses").over(per_page)).alias("share")
    )


def viewer_daily_accesses(acc: DataFrame) -> DataFrame:
    """Per (viewer, day): accesses and distinct pages."""
    return acc.groupBy("viewer", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("accesses"), F.count_distinct("page").alias("pages")
    )


def transitions(acc: DataFrame) -> DataFrame:
    """Consecutive pairs in each viewer's time-ordered history.

    Rows: viewer, from_page, to_page and ``step`` (position of the second
    row in the viewer's history, oldest first). Order: ts, then page,
    query, date ascending. Repeats and self-transitions are kept.
    """
    seq = number_within(
        acc.select("viewer", "page", "query", "date", "ts_seconds"),
        ["viewer"],
        ["ts_seconds", "page", "query", "date"],
        name="step",
        prev_cols=["page"],
    )
    pairs = seq.filter(F.col("prev_page").isNotNull())
    return pairs.select(
        "viewer", F.col("prev_page").alias("from_page"), F.col("page").alias("to_page"), "step"
    )


def page_transitions(acc: DataFrame) -> DataFrame:
    """Per (from_page, to_page): transitions and distinct viewers making them."""
    return transitions(acc).groupBy("from_page", "to_page").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("viewer").alias("viewers")
    )


def viewer_sessions(acc: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions: runs of a viewer's accesses with no pause longer than the gap.

    Time is cut into gap-long buckets. Two accesses in one bucket are less
    than a gap apart, so a session can only start at a bucket's earliest
    access, and it does when the viewer's previous non-empty bucket ended
    more than a gap earlier. The accesses are aggregated once per (viewer,
    bucket, page) and those rows once more per (viewer, bucket); sessions are
    numbered on the latter, of which a viewer has at most (time span / gap)
    however many accesses and pages it has, and joined back to the pages. The first
    aggregate is checkpointed, as both need it: the accesses are read once.
    """
    gap = gap_minutes * 60
    rows = acc.select("viewer", "page", "ts", "ts_seconds").withColumn(
        "_bucket", F.floor(F.col("ts_seconds") / gap)
    )
    per_page = rows.groupBy("viewer", "_bucket", "page").agg(
        F.min("ts_seconds").alias("_lo"),
        F.max("ts_seconds").alias("_hi"),
        F.min("ts").alias("_start"),
        F.max("ts").alias("_end"),
        F.count(F.lit(1)).alias("_n"),
    ).checkpoint()
    buckets = per_page.groupBy("viewer", "_bucket").agg(F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"))
    in_time = Window.partitionBy("viewer").orderBy("_bucket")
    pause = F.col("_lo") - F.lag("_hi").over(in_time)
    opened = buckets.withColumn("_opens", F.when(pause <= gap, 0).otherwise(1))
    numbered = opened.select("viewer", "_bucket", F.sum("_opens").over(in_time).cast("int").alias("session"))
    return per_page.join(numbered, ["viewer", "_bucket"]).groupBy("viewer", "session").agg(
        F.min("_start").alias("start_ts"),
        F.max("_end").alias("end_ts"),
        F.sum("_n").alias("accesses"),
        F.count_distinct("page").alias("pages"),
    )


# Relative standard deviation of the HyperLogLog++ estimates: 1 %, so a 5 %
# bound is five standard deviations away.
DISTINCT_RSD = 0.01


def approx_daily_active_viewers(acc: DataFrame) -> DataFrame:
    """Per day: estimated distinct viewers (HyperLogLog++) and exact accesses."""
    return acc.groupBy(F.to_date("ts").alias("day")).agg(
        F.approx_count_distinct("viewer", DISTINCT_RSD).alias("viewers_est"),
        F.count(F.lit(1)).alias("accesses"),
    )


def approx_distinct_viewers_per_page(acc: DataFrame) -> DataFrame:
    """Per page: estimated distinct viewers (HyperLogLog++) and exact accesses."""
    return acc.groupBy("page").agg(
        F.approx_count_distinct("viewer", DISTINCT_RSD).alias("viewers_est"),
        F.count(F.lit(1)).alias("accesses"),
    )


def _misra_gries(col: str, counters: int):
    """Per-partition frequent items: a Misra-Gries summary of ``counters`` counters.

    Batches are counted with Arrow and merged into the summary; when it holds
    more than ``counters`` items, the (counters+1)-th largest count is
    subtracted from all and non-positive ones are dropped. Estimates then
    undercount by at most n/(counters+1) for a partition of n rows. Emits the
    items with their estimates as ``rows``, and one row with a NULL item
    whose ``rows`` is the partition's row count.
    """

    def scan(batches):
        summary: dict = {}
        n = 0
        for batch in batches:
            values = batch.column(batch.schema.get_field_index(col))
            n += len(values)
            counts = pc.value_counts(values)
            for item, cnt in zip(counts.field("values").to_pylist(), counts.field("counts").to_pylist()):
                summary[item] = summary.get(item, 0) + cnt
            if len(summary) > counters:
                cut = sorted(summary.values(), reverse=True)[counters]
                summary = {k: v - cut for k, v in summary.items() if v > cut}
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([*summary, None], type=pa.string()),
                pa.array([*summary.values(), n], type=pa.int64()),
            ],
            names=["item", "rows"],
        )

    return scan


def approx_top_pages(acc: DataFrame, phi: float = 0.01, eps: float = 0.001) -> DataFrame:
    """Heavy-hitter pages: those with at least ``phi`` of all accesses.

    Each task keeps a Misra-Gries summary of ceil(1/eps) counters over its
    pages, so task memory is bounded whatever the number of distinct pages.
    Summed over all tasks, the estimates fall short by less than ``eps`` of
    all rows, so a page with ``phi`` of them keeps at least ``phi - eps``.
    At most 1/(phi - eps) pages do, however many tasks there are; they are
    broadcast and counted exactly in a second pass. The reported counts are
    exact, and exactly the pages reaching ``phi * N`` are reported.
    """
    counters = math.ceil(1.0 / eps)
    schema = T.StructType(
        [T.StructField("item", T.StringType()), T.StructField("rows", T.LongType())]
    )
    pages = acc.select("page")
    # Keeping the small summaries means that the accesses are read twice in all: summaries, counts.
    summaries = pages.mapInArrow(_misra_gries("page", counters), schema).checkpoint()
    total = summaries.filter(F.col("item").isNull()).select(F.sum("rows")).first()[0] or 0
    estimates = summaries.filter(F.col("item").isNotNull()).groupBy(F.col("item").alias("page")).agg(F.sum("rows").alias("_n"))
    wanted = estimates.filter(F.col("_n") >= (phi - eps) * total).select("page")
    exact = (
        pages.join(F.broadcast(wanted), "page", "left_semi")
        .groupBy("page")
        .agg(F.count(F.lit(1)).alias("accesses_est"))
    )
    return exact.filter(F.col("accesses_est") >= F.lit(phi) * total)


ACTIVITY_QUANTILES = (0.5, 0.9, 0.99, 0.999)
# Rank accuracy of percentile_approx: error at most 1/10000 of the count.
QUANTILE_ACCURACY = 10000


def approx_viewer_activity_quantiles(acc: DataFrame) -> DataFrame:
    """Quantiles of accesses per viewer, from a mergeable quantile summary."""
    per_viewer = acc.groupBy("viewer").agg(F.count(F.lit(1)).alias("accesses"))
    qs = F.array(*[F.lit(q) for q in ACTIVITY_QUANTILES])
    approx = per_viewer.agg(
        F.percentile_approx("accesses", qs, QUANTILE_ACCURACY).alias("_v")
    )
    pairs = F.arrays_zip(qs.alias("q"), F.col("_v").alias("accesses"))
    return approx.select(F.inline(pairs)).select(
        F.col("q").cast("double"), F.col("accesses").cast("bigint")
    )
