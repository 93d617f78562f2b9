"""Spark SQL access to the warehouse tables and reporting views."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from earshot.jobs.refresh import TEMP_VIEW_LOCK, publish_views, refreshed_tables
from earshot.plans.execution import run_in_parallel
from earshot.sources.warehouse import Warehouse


def publish_tables(warehouse: Warehouse) -> list[str]:
    """Register the staging, master, mart and monitoring tables as temp views; return their names.

    Each view captures its table's current file listing, so republish after a load.
    """
    tables = {
        **refreshed_tables(warehouse),
        "staging_brands": warehouse.brands,
        "staging_platforms": warehouse.platforms,
        "rejected_brands": warehouse.brand_rejects,
        "dead_letters": warehouse.dead_letters,
        "daily_author_sketches": warehouse.author_sketches,
        "execution_log": warehouse.execution_log,
        "current_executions": warehouse.executions,
        "quality_alerts": warehouse.quality_outbox,
        "failure_alerts": warehouse.failure_outbox,
    }
    dfs = dict(
        zip(tables, run_in_parallel(warehouse.spark, [t.read for t in tables.values()]))
    )
    # Alias these two tables by their directory names.
    dfs["staging_social_posts"] = dfs["stage_posts"]
    dfs["raw_sentiment_processed"] = dfs["score_raw_posts"]
    for name, df in dfs.items():
        df.createOrReplaceTempView(name)
    return list(dfs)


def run_sql(warehouse: Warehouse, as_of: date, statement: str) -> DataFrame:
    """Execute ``statement`` against the current tables and the reporting views for ``as_of``."""
    with TEMP_VIEW_LOCK:
        publish_tables(warehouse)
        publish_views(warehouse, as_of)
        return warehouse.spark.sql(statement)
