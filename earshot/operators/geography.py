"""Sentiment by the author's self-reported location."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot import schemas
from earshot.functions.logic import first_label
from earshot.functions.sentiment import LABELS, label_counts
from earshot.functions.text import place_columns
from earshot.operators.marts import brand_day_keys

UNKNOWN_LOCATION = "?"


def parse_location(staged: DataFrame) -> DataFrame:
    """Add ``country``, ``region`` and ``city`` from the free-text location."""
    return staged.withColumns(place_columns(F.col("location_clean")))


def location_sentiment(staged: DataFrame) -> DataFrame:
    """Aggregate posts by brand, day and location, with the most frequent sentiment category.

    Ties between categories are broken alphabetically.
    """
    # Escape pipes and backslashes in the brand so each (brand, location) pair has a unique key.
    key = F.concat_ws(
        "|", F.regexp_replace("brand_name", r"[|\\]", r"\\$0"), "location"
    )
    dominant = first_label(
        {label: F.col(label) == F.greatest(*LABELS) for label in sorted(LABELS)}
    )
    return (
        staged.filter(F.col("location_clean").isNotNull())
        .groupBy(*brand_day_keys(), F.col("location_clean").alias("location"))
        .agg(
            F.count("*").alias("mentions_count"),
            F.avg("sentiment_score").alias("avg_sentiment"),
            F.sum("total_engagement").alias("total_engagement"),
            *label_counts(F.col("sentiment_category")),
        )
        .withColumns(place_columns(F.col("location")))
        .withColumns({"location_key": key, "sentiment_category_dominant": dominant})
        .select(*schemas.LOCATION_SENTIMENT.names)
    )


def geo_sentiment_rollup(staged: DataFrame) -> DataFrame:
    """Roll up each brand's metrics to city, region, country and world level, for drill-down maps.

    Unknown locations are ``?``, and columns below the row's level are empty. Posts are
    pre-aggregated by location, so each is parsed and rolled up once per brand rather than per post.
    """
    geo_columns = {
        name: F.coalesce(F.upper(column), F.lit(UNKNOWN_LOCATION))
        for name, column in place_columns(F.col("location_clean")).items()
    }
    level = first_label(
        {name: F.grouping(name) == 0 for name in reversed(geo_columns)}, "world"
    )
    return (
        staged.groupBy(F.col("brand_mentioned").alias("brand_name"), "location_clean")
        .agg(
            F.count("*").alias("posts"),
            F.count("sentiment_score").alias("scored"),
            F.sum("sentiment_score").alias("score"),
            F.sum("total_engagement").alias("engagement"),
        )
        .withColumns(geo_columns)
        .groupingSets(
            [
                ["brand_name", *list(geo_columns)[:depth]]
                for depth in range(len(geo_columns) + 1)
            ],
            "brand_name",
            *geo_columns,
        )
        .agg(
            level.alias("geo_level"),
            F.sum("posts").alias("mentions_count"),
            F.try_divide(F.sum("score"), F.sum("scored")).alias("avg_sentiment"),
            F.sum("engagement").alias("total_engagement"),
        )
        .fillna("", list(geo_columns))
        .select(
            "brand_name",
            "geo_level",
            *geo_columns,
            "mentions_count",
            "avg_sentiment",
            "total_engagement",
        )
    )
