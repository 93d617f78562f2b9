"""Load jobs for the brand and platform master tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.operators.masters import (
    brand_dimension,
    flag_brand_rejects,
    merge_platform_list,
    platform_dimension,
)
from earshot.plans.scratch import materialize, materialize_with
from earshot.sources.table import Table
from earshot.sources.warehouse import Warehouse


def load_brand_master(
    warehouse: Warehouse, feed: DataFrame, now: datetime
) -> DataFrame:
    """Merge the brand feed into the master table. Return all rows with their merge action."""
    rejected = flag_brand_rejects(feed).filter(F.col("reject_reason").isNotNull())
    warehouse.brand_rejects.insert_missing(rejected, ["feed_id"])
    warehouse.brands.recover()
    return _store_merged(
        warehouse.brands, brand_dimension(warehouse.brands.read(), feed, now)
    )


def load_platform_master(
    warehouse: Warehouse, raw: DataFrame, now: datetime
) -> DataFrame:
    """Append new platforms in ``raw`` to the master table. Return all rows, flagging new ones."""
    warehouse.platforms.recover()
    platforms = materialize(platform_dimension(warehouse.platforms.read(), raw, now))
    warehouse.platforms.append(platforms.filter("is_new"))
    return platforms


def load_platform_types(
    warehouse: Warehouse, platform_list: DataFrame, now: datetime
) -> DataFrame:
    """Merge a platform list into the master table. Return all rows with their merge action."""
    master = warehouse.platforms
    master.recover()
    return _store_merged(master, merge_platform_list(master.read(), platform_list, now))


def _store_merged(master: Table, merged: DataFrame) -> DataFrame:
    change_count = F.count_if(F.col("merge_action") != "unchanged")
    merged, counts = materialize_with(merged, changes=change_count)
    if counts["changes"]:
        master.rewrite(merged)
    return merged
