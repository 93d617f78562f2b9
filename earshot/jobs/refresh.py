"""End-to-end warehouse refresh, from raw posts to the published SQL reporting views."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial
from threading import RLock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.jobs import marts, monitoring, posts
from earshot.jobs.retention import first_retained_date
from earshot.jobs.runs import RunLog
from earshot.operators import views
from earshot.plans.execution import run_in_parallel
from earshot.sources.table import Partition, Table
from earshot.sources.warehouse import Warehouse

STAGING, MARTS = LAYERS = ("staging", "marts")
# Temp view names are session-wide. Hold this lock while they must refer to a single warehouse.
TEMP_VIEW_LOCK = RLock()


@dataclass(frozen=True)
class LoadStep:
    """A refresh step and the run log names of the tables it writes."""

    names: tuple[str, ...]
    write: Callable[[], object]


def refreshed_tables(warehouse: Warehouse) -> dict[str, Table]:
    """Return the tables written by a refresh, keyed by their run log name."""
    return {
        "stage_posts": warehouse.staged_posts,
        "staging_rejects": warehouse.staging_rejects,
        "score_raw_posts": warehouse.scored_posts,
        "daily_brand_sentiment": warehouse.daily_sentiment,
        "hourly_sentiment_trends": warehouse.hourly_sentiment,
        "viral_content": warehouse.viral_content,
        "sentiment_anomalies": warehouse.anomalies,
        "location_sentiment": warehouse.location_sentiment,
        "data_quality_metrics": warehouse.quality_metrics,
        "brand_rankings": warehouse.rankings,
    }


def refresh_warehouse(
    warehouse: Warehouse,
    as_of: date,
    raw: DataFrame | None = None,
    *,
    since: date | None = None,
    layers: Collection[str] = LAYERS,
    resume: bool = True,
) -> None:
    """Load staging and all marts for ``as_of``, publish the views and check that date's quality.

    ``raw`` defaults to the warehouse's raw table. Every load is logged, and unless ``resume`` is
    false, loads that are already up to date for ``as_of`` are skipped. If a streaming job maintains
    staging, refresh only the ``marts`` layer. ``since`` limits the reload to posts ingested on or
    after that date, which is sufficient for a nightly run. A reloaded date with no remaining posts
    is cleared from every table, unless its posts were removed by a retention purge.
    """
    source = warehouse.raw_posts.read() if raw is None else raw
    if since is not None:
        source = source.filter(
            F.col("ingestion_date").isNull() | (F.col("ingestion_date") >= since)
        )

    def get_partitions_since(start_date: date, *tables: Table) -> set[Partition]:
        partitions = set().union(*(table.known_partitions() for table in tables))
        return {day for day in partitions if day is None or day >= start_date}

    loader = _Loader(warehouse, RunLog(warehouse, as_of), resume)
    if STAGING in layers:
        start_date = max(since or date.min, first_retained_date(warehouse))
        staging_tables = (
            warehouse.staged_posts,
            warehouse.staging_rejects,
            warehouse.scored_posts,
        )
        loader.load_staging(
            source,
            get_partitions_since(start_date, *staging_tables),
            aligned=raw is None,
        )
    if MARTS in layers:
        loader.load_marts(
            get_partitions_since(since or date.min, warehouse.staged_posts), as_of
        )


def restate_warehouse(warehouse: Warehouse, changes: DataFrame, as_of: date) -> None:
    """Apply CDC records to the raw table and propagate them to all refreshed tables.

    Only the affected ingestion dates are reloaded. They are recorded as pending before the raw
    table is modified and cleared on completion, so an interrupted run is safe to retry.
    """
    raw = warehouse.raw_posts
    pending = warehouse.restated_dates
    raw.recover()
    pending.append(posts.get_affected_dates(raw.read(), changes))
    dates = {day for (day,) in pending.read().collect()}
    if not dates:
        return
    posts.apply_post_changes(raw, changes)
    loader = _Loader(warehouse, RunLog(warehouse), resume=False)
    loader.load_staging(raw.read(dates), dates, aligned=True)
    loader.load_marts(dates - {None}, as_of)
    pending.clear(pending.known_partitions())


class _Loader:
    """Runs and logs the load steps for a set of ingestion dates in dependency order."""

    def __init__(self, warehouse: Warehouse, log: RunLog, resume: bool) -> None:
        self._warehouse, self._log = warehouse, log
        self._finished = log.finished() if resume else {}
        self._inputs_ready = datetime.min

    def load_staging(
        self, raw: DataFrame, dates: Collection[Partition], aligned: bool
    ) -> None:
        args = self._warehouse, raw, dates, aligned
        self._run(
            LoadStep(
                ("stage_posts", "staging_rejects"), partial(posts.load_staging, *args)
            ),
            LoadStep(("score_raw_posts",), partial(posts.load_scored_posts, *args)),
        )

    def load_marts(self, dates: Collection[date], as_of: date) -> None:
        warehouse = self._warehouse
        staged = warehouse.staged_posts.read()

        def build_step(
            name: str, load: Callable[..., object], *args: object
        ) -> LoadStep:
            return LoadStep((name,), partial(load, warehouse, *args))

        self._run(
            build_step(
                "daily_brand_sentiment", marts.load_daily_sentiment, staged, dates
            ),
            build_step(
                "location_sentiment", marts.load_location_sentiment, staged, dates
            ),
            build_step(
                "data_quality_metrics", monitoring.load_quality_metrics, staged, dates
            ),
            build_step(
                "hourly_sentiment_trends", marts.load_hourly_sentiment, staged, dates
            ),
            build_step("viral_content", marts.load_viral_content, staged, as_of),
            build_step("sentiment_anomalies", marts.load_anomalies, staged, as_of),
        )
        daily = warehouse.daily_sentiment.read()
        self._run(build_step("brand_rankings", marts.load_brand_rankings, daily, dates))
        publish_views(warehouse, as_of)
        monitoring.raise_quality_alerts(warehouse, as_of)

    def _run(self, *steps: LoadStep) -> None:
        """Run the steps that have not succeeded since their upstream tables were last written."""
        end_times = {
            step: self._finished.get(step.names[0], datetime.min) for step in steps
        }
        pending = [step for step in steps if end_times[step] <= self._inputs_ready]
        self._inputs_ready = datetime.max if pending else max(end_times.values())
        tasks = [
            partial(self._log.run, step.names, partial(self._counted, step))
            for step in pending
        ]
        run_in_parallel(self._warehouse.spark, tasks)

    def _counted(self, step: LoadStep) -> Mapping[str, int]:
        tables = refreshed_tables(self._warehouse)
        rows_before = {name: tables[name].rows_written for name in step.names}
        step.write()
        return {
            name: tables[name].rows_written - rows_before[name] for name in step.names
        }


def publish_views(warehouse: Warehouse, as_of: date) -> list[str]:
    """Register the reporting views as temp views and return their names.

    Each view captures its tables' current file listings, so republish after a load.
    """
    daily = warehouse.daily_sentiment.read()
    views_by_name = {
        "vw_brand_sentiment_summary": views.brand_sentiment_summary(
            daily, warehouse.brands.read(), as_of
        ),
        "vw_top_viral_content": views.top_viral_content(
            warehouse.viral_content.read(), as_of
        ),
        "vw_sentiment_dashboard": views.sentiment_dashboard(
            daily, warehouse.rankings.read(), as_of
        ),
        "vw_brand_sentiment_trends": views.brand_sentiment_trends(daily, as_of),
        "vw_engagement_sentiment_correlation": views.engagement_quadrants(daily, as_of),
        "vw_platform_analysis": views.platform_analysis(
            warehouse.staged_posts.read(), as_of
        ),
    }
    with TEMP_VIEW_LOCK:
        for name, view in views_by_name.items():
            view.createOrReplaceTempView(name)
    return list(views_by_name)
