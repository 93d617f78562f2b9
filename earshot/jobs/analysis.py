"""Daily text analysis job: analyze posts, export the results, and generate reports and alerts.

All outputs are partitioned by run date, so a retry overwrites only its own partitions.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.enrichment import reports, triage
from earshot.enrichment.brands import Brands
from earshot.enrichment.calls import (
    DEFAULT_CONCURRENT_CALLS,
    ModelClientFactory,
    executive_reports,
)
from earshot.enrichment.insights import batch_analyze, flatten_insights, nest_insights
from earshot.enrichment.replies import filter_replies_for_posts
from earshot.enrichment.rules import keyword_sentiment
from earshot.jobs.model_calls import collect_replies
from earshot.plans.execution import run_in_parallel
from earshot.plans.scratch import materialize
from earshot.sources.exports import read_insights
from earshot.sources.warehouse import Warehouse


def run_daily_analysis(
    warehouse: Warehouse,
    posts: DataFrame,
    run_dates: Collection[date] | None = None,
    *,
    brands: Brands = None,
    model: ModelClientFactory | None = None,
    replies: DataFrame | None = None,
    max_attempts: int = 1,
    max_concurrent_calls: int = DEFAULT_CONCURRENT_CALLS,
) -> DataFrame:
    """Analyze the posts for ``run_dates`` (all dates by default) and return the run reports.

    Given a ``model`` or its stored ``replies``, generate full insights, action items and alerts.
    Otherwise, fall back to keyword-based sentiment labels. A post whose model calls have failed
    is retried only while it has fewer than ``max_attempts`` attempts.
    """
    if model is not None and replies is not None:
        raise ValueError("Give a model or its stored replies, not both.")
    if run_dates is not None:
        posts = posts.filter(F.col("run_date").isin(list(run_dates)))
    if model is not None:
        collect_replies(
            warehouse.model_replies,
            posts,
            model,
            brands=brands,
            max_attempts=max_attempts,
            max_concurrent_calls=max_concurrent_calls,
        )
        replies = warehouse.model_replies.read()
    if replies is None:
        dates = _analyze_by_keywords(warehouse, posts, set(run_dates or ()))
    else:
        replies = (
            replies if run_dates is None else filter_replies_for_posts(posts, replies)
        )
        dates = load_insights(warehouse, posts, replies, brands, run_dates or ())
        _publish_insights(warehouse, dates, model)
    return warehouse.run_reports.read(dates)


def load_insights(
    warehouse: Warehouse,
    posts: DataFrame,
    replies: DataFrame,
    brands: Brands = None,
    run_dates: Collection[date] = (),
) -> set[date]:
    """Write one insight per post. Overwrite and return the posts' run dates plus ``run_dates``."""
    written_dates = warehouse.insights.replace(
        batch_analyze(posts, replies, brands), run_dates
    )
    return written_dates | set(run_dates)


def export_insights(
    warehouse: Warehouse, insights: DataFrame, run_dates: Collection[date] = ()
) -> set[date]:
    """Export insights as nested JSON partitioned by run date, and return the non-empty dates."""
    return warehouse.insight_exports.replace(nest_insights(insights), run_dates)


def export_action_items(warehouse: Warehouse, run_dates: Collection[date]) -> None:
    """Extract action items from the exported insights for ``run_dates`` and export them."""
    documents = read_insights(
        warehouse.spark, warehouse.insight_exports.path, run_dates
    )
    items = triage.action_items(flatten_insights(documents))
    warehouse.action_item_exports.replace(items, run_dates)


def export_digests(
    warehouse: Warehouse, insights: DataFrame, run_dates: Collection[date] = ()
) -> DataFrame:
    """Export each run's summary metrics as text and return the metrics."""
    digest = materialize(reports.summary_digest(insights))
    warehouse.digests.replace(
        digest.withColumn("value", reports.format_digest()), run_dates
    )
    return digest


def export_executive_reports(
    warehouse: Warehouse,
    digest: DataFrame,
    model: ModelClientFactory | None,
    run_dates: Collection[date] = (),
) -> None:
    """Write an executive report for each run in ``digest``."""
    warehouse.executive_reports.replace(executive_reports(digest, model), run_dates)


def _publish_insights(
    warehouse: Warehouse, dates: set[date], model: ModelClientFactory | None
) -> None:
    insights = warehouse.insights.read(dates)

    def export_and_alert() -> None:
        export_insights(warehouse, insights, dates)
        export_action_items(warehouse, dates)
        alerts = triage.priority_alerts(warehouse.action_item_exports.read(dates))
        warehouse.priority_outbox.replace(alerts, dates)

    def export_summaries() -> None:
        digest = export_digests(warehouse, insights, dates)
        export_executive_reports(warehouse, digest, model, dates)

    run_in_parallel(warehouse.spark, [export_and_alert, export_summaries])
    warehouse.keyword_exports.clear(dates)
    report = reports.run_report(
        reports.insight_metrics(insights), reports.MODEL_ANALYSIS
    )
    warehouse.run_reports.replace(report, dates)


def _analyze_by_keywords(
    warehouse: Warehouse, posts: DataFrame, run_dates: set[date]
) -> set[date]:
    results = keyword_sentiment(posts)
    dates = warehouse.keyword_exports.replace(results, run_dates) | run_dates
    # Clear the outputs of earlier model runs for these dates; they would contradict the new report.
    for stale_output in (
        warehouse.insights,
        warehouse.insight_exports,
        warehouse.action_item_exports,
        warehouse.priority_outbox,
        warehouse.digests,
        warehouse.executive_reports,
    ):
        stale_output.clear(dates)
    report = reports.run_report(
        reports.keyword_metrics(results), reports.KEYWORD_ANALYSIS
    )
    null_triage_columns = dict.fromkeys(
        ["high_priority", "requires_response"], F.lit(None)
    )
    warehouse.run_reports.replace(report.withColumns(null_triage_columns), dates)
    return dates
