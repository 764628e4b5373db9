"""Who visits whom, how far viewers get through a series of pages, and who comes back.

Input of each operator is a DataFrame of identified accesses with ``viewer``
and ``ts_seconds``, and ``page`` or ``path`` where it says so.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtrail.functions import logline
from viewtrail.operators.history import GROUP_LIMIT_MAX
from viewtrail.operators.ordering import number_within

DAY = 86_400


def last_visitors(acc: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` newest different visitors to each owner's pages: owner, rank, viewer, ts.

    The owner is named in the path; visits to one's own pages do not count. A
    visitor's ``ts`` is that of the latest visit. ``n = -1`` keeps all visitors,
    ``n = 0`` and lower values none. Each (owner, viewer) is reduced to one row first.
    """
    visits = acc.select("viewer", "ts", logline.owner_of(F.col("path")).alias("owner"))
    others = visits.filter((F.col("owner") != 0) & (F.col("owner") != F.col("viewer")))
    visitors = others.groupBy("owner", "viewer").agg(F.max("ts").alias("ts"))
    order = [F.col("ts").desc(), "viewer"]
    if n == 0 or n < -1:
        return visitors.select("owner", F.lit(0).alias("rank"), "viewer", "ts").limit(0)
    if n == -1 or n > GROUP_LIMIT_MAX:
        ranked = number_within(visitors, ["owner"], order, name="rank")
    else:
        ranked = visitors.withColumn("rank", F.row_number().over(Window.partitionBy("owner").orderBy(*order)))
    kept = ranked if n == -1 else ranked.filter(F.col("rank") <= n)
    return kept.select("owner", F.col("rank").cast("int").alias("rank"), "viewer", "ts")


def page_funnel(acc: DataFrame, pages: Sequence[str], window_seconds: int = DAY) -> DataFrame:
    """Per day and step, the viewers that open the first ``step`` of ``pages`` in turn.

    A viewer reaches a step on a day with accesses to all pages up to it, in
    order of time, the first of them on that day and the last no more than the
    window later. Rows: day, step, page, viewers, for each day with an access
    to the first page.

    Every access is counted towards the days on which a run that it ends can
    have started. Within such a (viewer, day) each access to a page takes over the
    latest start among earlier accesses to the page before it. Equal seconds
    are merged first, so a group has at most one row a page and second.
    """
    day = F.floor(F.col("ts_seconds") / DAY)
    earliest = F.floor((F.col("ts_seconds") - window_seconds) / DAY)
    first_page = F.col("page") == pages[0]
    steps = acc.filter(F.col("page").isin(*pages)).select("viewer", "page", "ts_seconds").distinct()
    runs = steps.withColumn("_day", F.explode(F.sequence(F.when(first_page, day).otherwise(earliest), day)))
    before = Window.partitionBy("viewer", "_day").orderBy("ts_seconds").rangeBetween(Window.unboundedPreceding, 0)
    runs = runs.withColumn("_start1", F.when(first_page, F.col("ts_seconds")))
    for k, page in enumerate(pages[1:], 2):
        start = F.max(f"_start{k - 1}").over(before)
        in_time = (F.col("page") == page) & (F.col("ts_seconds") - start <= window_seconds)
        runs = runs.withColumn(f"_start{k}", F.when(in_time, start))
    numbers = range(1, len(pages) + 1)
    reached = runs.groupBy("viewer", "_day").agg(*[F.max(f"_start{k}").alias(f"_start{k}") for k in numbers])
    counts = reached.groupBy("_day").agg(*[F.count(f"_start{k}").alias(f"_viewers{k}") for k in numbers])
    rows = F.array(*[
        F.struct(F.lit(k).alias("step"), F.lit(page).alias("page"), F.col(f"_viewers{k}").alias("viewers"))
        for k, page in enumerate(pages, 1)
    ])
    return counts.filter(F.col("_viewers1") > 0).select(
        F.date_from_unix_date(F.col("_day").cast("int")).alias("day"), F.inline(rows)
    )


#: Days of activity that describe a viewer, and the weight, in viewers, of the overall rate in that of a group.
RECENT_DAYS, PRIOR_VIEWERS = 28, 20.0


def return_probabilities(acc: DataFrame, cut_seconds: int, horizon_days: int = 14) -> DataFrame:
    """How likely each viewer seen before the cut is to come back within the horizon after it.

    Viewers are grouped by the days since their last access and the number of their
    accesses in the last four weeks, both in powers of two. A group's probability is the
    share of its viewers that came back when the same is asked one horizon
    earlier, drawn towards the overall share where the group is small. So only
    accesses before the cut shape it; without any earlier viewers it is 0.5.
    Rows: viewer, return_probability, returned (whether it did come back).
    """
    horizon = horizon_days * DAY
    ts = F.col("ts_seconds")

    def seen(cut: int, name: str) -> list:
        recent = (ts < cut) & (ts >= cut - RECENT_DAYS * DAY)
        return [
            F.max(F.when(ts < cut, ts)).alias(f"{name}_last"),
            F.count(F.when(recent, 1)).alias(f"{name}_n"),
            F.coalesce(F.bool_or((ts >= cut) & (ts < cut + horizon)), F.lit(False)).alias(f"{name}_returned"),
        ]

    def group(cut: int, name: str) -> list:
        days = (cut - F.col(f"{name}_last")) / DAY
        return [
            F.floor(F.log2(1 + days)).alias("_pause"),
            F.floor(F.log2(1 + F.col(f"{name}_n"))).alias("_activity"),
        ]

    earlier = cut_seconds - horizon
    viewers = acc.groupBy("viewer").agg(*seen(earlier, "then"), *seen(cut_seconds, "now")).checkpoint()
    known = viewers.filter(F.col("then_last").isNotNull()).select(
        *group(earlier, "then"), F.col("then_returned").cast("int").alias("_came")
    )
    overall = known.agg(F.avg("_came")).first()[0]
    overall = 0.5 if overall is None else overall
    # One row for each pair of powers of two: some hundreds, however many viewers there are.
    rates = known.groupBy("_pause", "_activity").agg(
        ((F.sum("_came") + PRIOR_VIEWERS * overall) / (F.count("_came") + PRIOR_VIEWERS)).alias("_rate")
    )
    now = viewers.filter(F.col("now_last").isNotNull()).select("viewer", *group(cut_seconds, "now"), "now_returned")
    return now.join(F.broadcast(rates), ["_pause", "_activity"], "left").select(
        "viewer",
        F.coalesce("_rate", F.lit(overall)).alias("return_probability"),
        F.col("now_returned").alias("returned"),
    )
