"""Activity analytics jobs over the identified accesses of the delivered log lines."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from viewtrail.operators import activity as act
from viewtrail.operators import navigation as nav
from viewtrail.operators import visits
from viewtrail.plans.lines import usable

_ACCESS_COLS = ["viewer", "date", "page", "query", "method", "ts", "ts_seconds"]


def accesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usable(spark, tables_dir).select(*_ACCESS_COLS)


def viewer_access_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.viewer_access_counts(accesses(spark, tables_dir))


def page_access_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.page_access_counts(accesses(spark, tables_dir))


def top_pages(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return act.top_pages(accesses(spark, tables_dir), k)


def top_viewers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return act.top_viewers(accesses(spark, tables_dir), k)


def daily_active_viewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.daily_active_viewers(accesses(spark, tables_dir))


def daily_new_viewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Viewers first seen each day, next to that day's active viewers."""
    return act.daily_new_viewers(accesses(spark, tables_dir))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each first-day cohort active again N days later."""
    return act.cohort_retention(accesses(spark, tables_dir))


def method_mix_by_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.method_mix_by_page(accesses(spark, tables_dir))


def viewer_daily_accesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.viewer_daily_accesses(accesses(spark, tables_dir))


def page_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.page_transitions(accesses(spark, tables_dir))


def viewer_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    return act.viewer_sessions(accesses(spark, tables_dir), gap_minutes)


def approx_daily_active_viewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.approx_daily_active_viewers(accesses(spark, tables_dir))


def approx_distinct_viewers_per_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.approx_distinct_viewers_per_page(accesses(spark, tables_dir))


def approx_top_pages(
    spark: SparkSession, tables_dir: str, phi: float = 0.01, eps: float = 0.001
) -> DataFrame:
    return act.approx_top_pages(accesses(spark, tables_dir), phi, eps)


def approx_viewer_activity_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.approx_viewer_activity_quantiles(accesses(spark, tables_dir))


def page_transition_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of pages over the viewers' page-to-page transitions."""
    return nav.page_transition_rank(page_transitions(spark, tables_dir))


def next_page_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted next page per viewer, trained without each viewer's last transition."""
    return nav.next_page_model(act.transitions(accesses(spark, tables_dir)))


def last_visitors(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` newest different visitors to each owner's pages."""
    return visits.last_visitors(usable(spark, tables_dir).select("viewer", "path", "ts"), n)


#: From the start page through the draw to its result.
FUNNEL_PAGES = ("/top", "/gacha/draw", "/gacha/result")


def page_funnel(
    spark: SparkSession, tables_dir: str, pages: Sequence[str] = FUNNEL_PAGES, window_hours: int = 24
) -> DataFrame:
    """How many viewers get through ``pages`` each day, and where the others stop."""
    return visits.page_funnel(accesses(spark, tables_dir), pages, window_hours * 3600)


def viewer_return_model(
    spark: SparkSession, tables_dir: str, cut: datetime = datetime(2012, 9, 17), horizon_days: int = 14
) -> DataFrame:
    """How likely each viewer seen before ``cut`` is to come back in the days after it."""
    cut_seconds = int(cut.replace(tzinfo=timezone.utc).timestamp())
    return visits.return_probabilities(accesses(spark, tables_dir), cut_seconds, horizon_days)
