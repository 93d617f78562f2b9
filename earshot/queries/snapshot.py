"""Shared query helpers for snapshot dates, common inputs and temporary warehouses."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from earshot.jobs.refresh import refresh_warehouse
from earshot.operators.staging import stage_posts
from earshot.plans.execution import repartition_small_scan
from earshot.plans.scratch import scratch_path
from earshot.sources.readers import Inputs
from earshot.sources.warehouse import Warehouse

# Default as-of date for snapshot queries.
TODAY = date(2024, 6, 30)


def end_of_day(day: date) -> datetime:
    """Return 23:59:59 on ``day``, the assumed run time of that day's loads."""
    return datetime.combine(day, time(23, 59, 59))


def next_day_at_hour(day: date, hour: int = 0) -> datetime:
    """Return the start of ``hour`` on the day after ``day``."""
    return datetime.combine(day + timedelta(days=1), time(hour))


def create_temp_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse scoped to the lifetime of the Spark application."""
    return Warehouse(spark, scratch_path(spark, "warehouse"))


def create_loaded_warehouse(spark: SparkSession, folder: str, as_of: date) -> Warehouse:
    """Create a warehouse from the snapshot's raw posts and brands, refreshed for ``as_of``."""
    warehouse = create_temp_warehouse(spark)
    warehouse.raw_posts.append_scan(raw_posts(spark, folder))
    warehouse.brands.append(brand_master(spark, folder))
    refresh_warehouse(warehouse, as_of, resume=False)
    return warehouse


def raw_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the snapshot's raw posts."""
    return Inputs(spark, folder).read("raw_social_posts")


def staged_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the snapshot's raw posts and stage them on the fly."""
    return stage_posts(raw_posts(spark, folder))


def stage_combined_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Union the raw posts with the keyword search results and stage them on the fly."""
    search_results_df = Inputs(spark, folder).read("searched_posts")
    return stage_posts(raw_posts(spark, folder).unionByName(search_results_df))


def brand_master(spark: SparkSession, folder: str) -> DataFrame:
    """Read the snapshot's brand master."""
    return Inputs(spark, folder).read("brand_master")


def model_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored model replies, repartitioned as needed so parsing uses all cores."""
    return repartition_small_scan(Inputs(spark, folder).read("model_replies"))


def read_posts_and_replies(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Read the posts submitted for text analysis and the stored model replies."""
    return Inputs(spark, folder).read("analysis_posts"), model_replies(spark, folder)
