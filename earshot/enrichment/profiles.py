"""Per-brand aggregates of model insights: emotions, topics, purchase intent and comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.logic import round_for_comparison, is_true
from earshot.functions.sentiment import is_usable_score
from earshot.functions.text import brand_key, distinct_keys, term_key
from earshot.plans.graphs import page_rank
from earshot.plans.joins import lookup_join
from earshot.plans.ranking import top_per_group
from earshot.plans.scratch import materialize

INTENT_COLUMNS = {
    "high_intent": "high",
    "medium_intent": "medium",
    "low_intent": "low",
    "no_intent": "none",
}


def brand_emotions(insights: DataFrame) -> DataFrame:
    """Compute each emotion's share of a brand's posts and its rank within the brand."""
    counts = materialize(
        _explode_brand_terms(insights, "emotions")
        .groupBy("brand_name", "term")
        .agg(F.count("*").alias("posts"))
    )
    # Rank over each brand's distinct post counts, which are far fewer than its emotions.
    brand_window = Window.partitionBy("brand_name")
    rank_offset = F.sum("emotions").over(brand_window.orderBy(F.desc("posts"))) - F.col(
        "emotions"
    )
    ranks = (
        counts.groupBy("brand_name", "posts")
        .agg(F.count("term").alias("emotions"))
        .withColumns(
            {
                "brand_posts": F.max("posts").over(brand_window),
                "emotion_rank": rank_offset + 1,
            }
        )
    )
    emotions = counts.filter(F.col("term").isNotNull())
    return lookup_join(emotions, ranks, ["brand_name", "posts"]).select(
        "brand_name",
        F.col("term").alias("emotion"),
        "posts",
        "brand_posts",
        (F.col("posts") / F.col("brand_posts")).alias("share"),
        "emotion_rank",
    )


def brand_topic_drivers(insights: DataFrame) -> DataFrame:
    """Compare a brand's mean sentiment on each topic with the mean of its remaining posts."""
    sums = materialize(
        _explode_brand_terms(
            insights.filter(is_usable_score(F.col("sentiment_score"))), "topics"
        )
        .groupBy("brand_name", "term")
        .agg(
            F.count("*").alias("posts"),
            F.count_if(F.col("user_intent") == "complaint").alias("complaints"),
            # Sum as decimals so that subtracting a topic from the brand total loses no precision.
            F.sum(F.col("sentiment_score").cast("decimal(25,17)")).alias("score"),
        )
    )
    brand_totals = sums.filter(F.col("term").isNull()).select(
        "brand_name",
        F.col("posts").alias("all_posts"),
        F.col("score").alias("all_score"),
    )
    score, posts = F.col("score"), F.col("posts")
    other_avg = F.try_divide(
        (F.col("all_score") - score).cast("double"), F.col("all_posts") - posts
    )
    return lookup_join(
        sums.filter(F.col("term").isNotNull()), brand_totals, ["brand_name"]
    ).select(
        "brand_name",
        F.col("term").alias("topic"),
        posts,
        "complaints",
        round_for_comparison(score.cast("double") / posts).alias("avg_sentiment"),
        round_for_comparison(other_avg).alias("other_avg_sentiment"),
    )


def brand_purchase_intent(mentions: DataFrame) -> DataFrame:
    """Aggregate purchase intent and net stance by run and brand, counting a post once per brand."""
    normalized = mentions.withColumn("brand_name", brand_key(F.col("brand_name")))
    non_empty = normalized.filter(F.col("brand_name") != "")
    first_mentions = top_per_group(
        non_empty, ["post_seq", "brand_name"], [F.asc("mention_number")], 1, "rank"
    )
    intent = F.col("purchase_intent")
    stance = F.col("sentiment_towards_brand")
    net_positive = F.count_if(stance == "positive") - F.count_if(stance == "negative")
    return first_mentions.groupBy("run_date", "brand_name").agg(
        F.count("*").alias("mentions"),
        *(
            F.count_if(intent == level).alias(name)
            for name, level in INTENT_COLUMNS.items()
        ),
        F.count_if(~is_true(intent.isin(*INTENT_COLUMNS.values()))).alias(
            "other_intent"
        ),
        (net_positive / F.count("*")).alias("net_stance"),
    )


def head_to_head(mentions: DataFrame) -> DataFrame:
    """Count comparison wins for each (``winner``, ``loser``) pair of brands.

    A positive mention is a win over each brand it is compared with; a negative mention is a loss.
    """
    brand, competitor, stance = map(
        F.col, ("brand", "rival", "sentiment_towards_brand")
    )
    is_positive = stance == "positive"
    return (
        mentions.filter(stance.isin("positive", "negative"))
        .withColumn("brand", brand_key(F.col("brand_name")))
        .withColumn(
            "rival", F.explode(distinct_keys(F.col("comparison_with"), brand_key))
        )
        .filter((brand != "") & (brand != competitor))
        .groupBy(
            F.when(is_positive, brand).otherwise(competitor).alias("winner"),
            F.when(is_positive, competitor).otherwise(brand).alias("loser"),
        )
        .agg(F.count("*").alias("wins"))
    )


def brand_comparison_rank(mentions: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute wins, losses and strength for each compared brand.

    Strength is PageRank over loser-to-winner edges, so wins over strong competitors weigh more.
    """
    results = materialize(head_to_head(mentions))
    wins = results.select(
        F.col("winner").alias("node"), "wins", F.lit(0).alias("losses")
    )
    losses = results.select("loser", F.lit(0), "wins")
    totals = wins.union(losses).groupBy("node").sum("wins", "losses")
    edges = results.select("loser", "winner", "wins").toDF("source", "target", "weight")
    ranked = totals.join(page_rank(edges, damping), "node")
    return ranked.toDF("brand_name", "wins", "losses", "strength")


def _explode_brand_terms(insights: DataFrame, terms_col: str) -> DataFrame:
    """Explode insights by brand and ``term``, adding a null term to count each brand's posts."""
    with_total = F.array_append(
        distinct_keys(F.col(terms_col), term_key), F.lit(None).cast("string")
    )
    brands = distinct_keys(F.col("brands.brand_name"), brand_key)
    per_brand = insights.withColumn("brand_name", F.explode(brands))
    return per_brand.withColumn("term", F.explode(with_total))
