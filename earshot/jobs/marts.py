"""Load jobs for the analytics marts.

Each load overwrites the dates present in its input. If ``dates`` is given, only those ingestion
dates are loaded, and any of them that no longer have posts are cleared.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.logic import is_among
from earshot.operators import marts
from earshot.operators.anomalies import sentiment_anomalies
from earshot.operators.audience import viral_content
from earshot.operators.geography import location_sentiment
from earshot.operators.sketches import daily_author_sketches
from earshot.plans.scratch import materialize_with
from earshot.sources.table import Table
from earshot.sources.warehouse import Warehouse

Dates = Collection[date] | None


def load_daily_sentiment(
    warehouse: Warehouse, staged: DataFrame, dates: Dates = None
) -> set[date]:
    """Load the daily brand mart and return the overwritten dates.

    Trends are recomputed over the whole mart, so a later date is rewritten if its trend changes.
    """
    metrics = marts.daily_brand_metrics(_filter_by_processing_date(staged, dates))
    return _load_time_series_mart(
        warehouse.daily_sentiment, metrics, dates, marts.sentiment_trend
    )


def load_daily_brand_metrics(warehouse: Warehouse, staged: DataFrame, day: date) -> str:
    """Load or reload one date of the daily brand mart and return a status message.

    Only that date's posts are read; the trend is computed from earlier rows in the mart. Later
    dates are not updated, so use ``refresh_daily_metrics`` after a backfill.
    """
    mart = warehouse.daily_sentiment
    mart.recover()
    previous_scores = (
        mart.read()
        .filter(F.col("date_key") < day)
        .groupBy("brand_name")
        .agg(F.max_by("avg_sentiment_score", "date_key").alias("previous"))
    )
    trend = marts.trend_label(F.col("avg_sentiment_score"), F.col("previous"))
    metrics = marts.daily_brand_metrics(staged.filter(F.col("processing_date") == day))
    result = metrics.join(previous_scores, "brand_name", "left").withColumn(
        "sentiment_trend", trend
    )
    mart.replace(result, [day])
    return f"Daily brand metrics loaded successfully for {day}"


def refresh_daily_metrics(warehouse: Warehouse) -> set[date]:
    """Refresh the daily mart with posts appended to staging and return the overwritten dates.

    A date is stale if its staging row count differs from the mart's mention count. Row counts come
    from Parquet metadata, without reading any posts. Only stale dates are reaggregated; dates no
    longer in staging are left unchanged.
    """
    mart = warehouse.daily_sentiment
    staged = warehouse.staged_posts.read()
    mart.recover()
    mart_counts = (
        mart.read().groupBy("date_key").agg(F.sum("total_mentions").alias("count"))
    )
    staging_counts = staged.groupBy(F.col("processing_date").alias("date_key")).count()
    stale_dates = [
        row.date_key for row in staging_counts.exceptAll(mart_counts).collect()
    ]
    return load_daily_sentiment(warehouse, staged, stale_dates)


def load_hourly_sentiment(
    warehouse: Warehouse, staged: DataFrame, dates: Dates = None
) -> None:
    """Load the hourly mart. ``staged`` must span all dates, as late-arriving posts alter past hours.

    Each row stores its posts' earliest and latest ingestion dates. This range identifies the event
    dates affected by ``dates`` and the other ingestion dates needed to recompute them.
    """
    mart = warehouse.hourly_sentiment
    arrival = F.col("processing_date")
    arrival_bounds = F.min(arrival).alias("first_arrival"), F.max(arrival).alias(
        "last_arrival"
    )
    mart.recover()
    if dates is None or mart.is_new():
        mart.replace(
            marts.hourly_sentiment_trends(staged, *arrival_bounds),
            mart.known_partitions(),
        )
        return

    event_date = F.col("post_timestamp").cast("date")
    reload_dates = F.lit(sorted(dates)).cast("array<date>")
    is_affected = F.exists(
        reload_dates, lambda d: d.between(F.col("first_arrival"), F.col("last_arrival"))
    )
    affected_ranges = (
        mart.read()
        .select(
            "date_key", "first_arrival", "last_arrival", is_affected.alias("affected")
        )
        .union(
            _filter_by_processing_date(staged, dates).select(
                event_date, arrival, arrival, F.lit(True)
            )
        )
        .groupBy("date_key")
        .agg(
            F.min("first_arrival"),
            F.max("last_arrival"),
            F.max("affected").alias("affected"),
        )
        .filter("affected")
        .collect()
    )
    if affected_ranges:
        affected_dates, starts, ends, _ = zip(*affected_ranges)
        posts = staged.filter(
            arrival.between(min(starts), max(ends)) & event_date.isin(*affected_dates)
        )
        mart.rewrite(
            marts.hourly_sentiment_trends(posts, *arrival_bounds), affected_dates
        )


def load_location_sentiment(
    warehouse: Warehouse, staged: DataFrame, dates: Dates = None
) -> None:
    """Load the location mart."""
    metrics = location_sentiment(_filter_by_processing_date(staged, dates))
    warehouse.location_sentiment.replace(metrics, dates or ())


def load_brand_rankings(
    warehouse: Warehouse, daily: DataFrame, dates: Dates = None
) -> None:
    """Rank the brands in the daily mart, also rewriting later dates whose rank deltas change."""
    ranks = marts.daily_ranks(daily.filter(is_among(F.col("date_key"), dates)))
    _load_time_series_mart(warehouse.rankings, ranks, dates, marts.with_rank_change)


def load_viral_content(warehouse: Warehouse, staged: DataFrame, as_of: date) -> None:
    """Overwrite the viral content mart with the ranking for the week ending on ``as_of``."""
    warehouse.viral_content.replace_all(viral_content(staged, as_of))


def load_anomalies(warehouse: Warehouse, staged: DataFrame, as_of: date) -> None:
    """Write the anomalies detected on ``as_of``, leaving other partitions unchanged."""
    warehouse.anomalies.replace(sentiment_anomalies(staged, as_of), [as_of])


def load_author_sketches(warehouse: Warehouse, staged: DataFrame) -> None:
    """Write author sketches for the dates in ``staged``. They are retained after posts expire."""
    warehouse.author_sketches.replace(daily_author_sketches(staged))


def _filter_by_processing_date(staged: DataFrame, dates: Dates) -> DataFrame:
    return staged.filter(is_among(F.col("processing_date"), dates))


def _load_time_series_mart(
    mart: Table,
    updates: DataFrame,
    dates: Dates,
    add_lag_columns: Callable[[DataFrame], DataFrame],
) -> set[date]:
    """Load a mart, using ``add_lag_columns`` to derive columns from each brand's earlier rows."""
    mart.recover()
    if mart.is_new():
        return mart.replace(add_lag_columns(updates))
    date_col = F.col(mart.partition_by)
    existing = mart.read().drop("created_at")
    derived = F.struct(
        *(name for name in existing.columns if name not in updates.columns)
    )
    updates, stats = materialize_with(updates, dates=F.collect_set(date_col))
    reload_dates = {*stats["dates"], *(dates or ())}
    retained = existing.filter(~is_among(date_col, reload_dates)).withColumn(
        "as_stored", derived
    )
    recomputed = add_lag_columns(
        retained.unionByName(updates, allowMissingColumns=True)
    )
    stale_dates = (
        recomputed.filter(derived != F.col("as_stored")).select(date_col).distinct()
    )
    affected_dates = reload_dates | {day for (day,) in stale_dates.collect()}
    if affected_dates:
        mart.rewrite(
            recomputed.filter(is_among(date_col, affected_dates)), affected_dates
        )
    return affected_dates
