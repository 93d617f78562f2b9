"""Unsupervised topic discovery from term co-occurrence, without an LLM.

Posts are too short and formulaic for a topic model over the full vocabulary, which finds stock
phrases rather than topics. Word order separates the two: the words of a phrase have a fixed order,
whereas topically related terms co-occur in either order. Terms that co-occur in both orders far
more often than expected by chance are therefore linked in a graph, and each connected component is
a topic. This requires no grammar rules and works in any script.

Topics are learned from deduplicated texts, counting each word once per text, so neither mass
duplicates nor a single long post can create a topic.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.logic import is_true
from earshot.functions.sentiment import is_usable_score
from earshot.functions.text import brand_key, empty_string_array
from earshot.learning.terms import is_content, tokenize_to_string, with_terms
from earshot.plans.graphs import connected_components
from earshot.plans.joins import lookup_join
from earshot.plans.lookups import map_array_items
from earshot.plans.ranking import max_row_per_key, top_per_group
from earshot.plans.scratch import materialize, materialize_and_measure

NUM_TOP_TERMS = 10


@dataclass(frozen=True)
class TopicSettings:
    """Thresholds for selecting candidate terms and the co-occurrence edges between them."""

    min_texts: int = 3
    # Adjacent words merge into one term if the bigram occurs in this share of each word's texts.
    min_phrase_share: float = 0.4
    # Terms whose absolute mean score exceeds this are excluded as sentiment words, e.g. "disaster".
    max_tone: float = 0.28
    # A term is excluded as a brand or product name if max_tag_share of its texts have it in the
    # brand tag, or if one brand's share of its texts reaches both max_brand_share and twice the
    # largest brand's share of all texts.
    max_tag_share: float = 0.25
    max_brand_share: float = 0.6
    # Co-occurrence window: the maximum distance between two terms in a text's candidate term list.
    span: int = 8
    # An edge requires a minimum co-occurrence count, share in the less frequent order, lift within
    # the language, and G statistic (p = 0.001). Its terms must be mutual k-nearest neighbours.
    # A term with no such edge joins the topic of its nearest neighbour.
    min_meetings: int = 5
    min_order_share: float = 0.2
    min_lift: float = 2.0
    min_evidence: float = 10.83
    neighbours: int = 3


DEFAULT_SETTINGS = TopicSettings()


def discover_topics(
    raw: DataFrame, settings: TopicSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each topic with its top terms, post count and mean sentiment score.

    A topic is named after its most frequent term. Unassigned posts are grouped under a null topic.
    """
    texts, topic_terms = _assign_text_topics(_get_latest_texts(raw), settings)
    topic_stats = (
        texts.withColumn("topic", F.explode_outer("topics"))
        .groupBy("topic")
        .agg(
            F.sum("posts").alias("posts"),
            F.try_divide(F.sum("score"), F.sum("scored")).alias("avg_sentiment"),
        )
    )
    frequency_order = [F.desc("uses"), F.asc("term")]
    top_terms = (
        top_per_group(topic_terms, ["topic"], frequency_order, NUM_TOP_TERMS, "rank")
        .groupBy("topic")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "term")))["term"].alias(
                "terms"
            )
        )
    )
    return topic_stats.join(top_terms, "topic", "left").select(
        "topic",
        F.coalesce("terms", empty_string_array()).alias("terms"),
        "posts",
        "avg_sentiment",
    )


def assign_post_topics(
    raw: DataFrame, settings: TopicSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the ``id`` and ``topics`` (possibly empty) of each post with non-null text."""
    posts = materialize(_get_latest_texts(raw))
    texts, _ = _assign_text_topics(posts, settings)
    # A text posted once already has its post's id. Only duplicated texts need a join.
    duplicate_digest = F.when(F.col("posts") > 1, F.col("digest")).alias("digest")
    texts = materialize(texts.select("id", "topics", duplicate_digest))
    duplicate_texts = texts.dropna(subset="digest").drop("id")
    duplicate_posts = lookup_join(
        posts.select("id", _digest()), duplicate_texts, ["digest"]
    )
    return (
        texts.filter(F.col("digest").isNull())
        .unionByName(duplicate_posts)
        .drop("digest")
    )


def _digest() -> Column:
    return F.unhex(F.md5("text")).alias("digest")


def _get_latest_texts(raw: DataFrame) -> DataFrame:
    score = F.col("original_sentiment_score")
    versions = raw.dropna(subset="text").withColumn(
        "score", F.when(is_usable_score(score), score)
    )
    columns = ["processing_timestamp", "text", "score", "brand_mentioned", "language"]
    return max_row_per_key(versions, ["id"], columns)


def _assign_text_topics(
    posts: DataFrame, settings: TopicSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct texts with post counts, scores and ``topics``, and each topic's terms.

    A text's ``id`` is the minimum id among its posts.
    """
    texts = materialize(
        posts.groupBy("text")
        .agg(
            F.min("id").alias("id"),
            F.count("*").alias("posts"),
            F.count("score").alias("scored"),
            F.sum("score").alias("score"),
            F.min(brand_key(F.col("brand_mentioned"))).alias("brand"),
            F.coalesce(F.min(F.lower(F.left("language", F.lit(2)))), F.lit("")).alias(
                "language"
            ),
            tokenize_to_string("text").alias("tokens"),
            _digest(),
        )
        .drop("text")
    )
    terms_df = materialize(
        with_terms(texts, "digest", settings.min_texts, settings.min_phrase_share)
    )
    candidates = _select_candidate_terms(terms_df, settings).withColumn(
        "subject", F.col("term")
    )
    filtered_df = materialize(
        map_array_items(terms_df.drop("brand"), "digest", "terms", candidates)
    )
    topic_terms = materialize(_cluster_terms(filtered_df, settings))
    labelled_df = map_array_items(
        filtered_df, "digest", "terms", topic_terms.select("term", "topic")
    )
    topics = F.sort_array(F.array_distinct("terms"))
    return labelled_df.withColumn("topics", topics).drop("terms"), topic_terms


def _select_candidate_terms(texts: DataFrame, settings: TopicSettings) -> DataFrame:
    """Select terms, excluding rare terms, stop words, sentiment words and brand/product names."""
    doc_freq = F.col("uses")
    max_brand_freq = F.col("most_of_one_brand")
    brand_counts = texts.groupBy("brand").count()
    top_brand_share = brand_counts.agg(F.max("count") / F.sum("count")).first()[0] or 0
    aggregations = {
        "uses": F.count("*"),
        "scored": F.count("tone"),
        "score": F.sum("tone"),
    }
    tag_count = F.when(F.lower("brand").contains(F.col("term")), doc_freq).otherwise(0)
    return (
        texts.withColumns(
            {"tone": F.try_divide("score", "scored"), "term": F.explode("terms")}
        )
        .groupBy("term", "brand")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .groupBy("term")
        .agg(
            *(F.sum(name).alias(name) for name in aggregations),
            F.sum(tag_count).alias("in_tag"),
            F.max(doc_freq).alias("most_of_one_brand"),
        )
        .filter(is_content("term") & (doc_freq >= settings.min_texts))
        .filter(~is_true(F.abs(F.try_divide("score", "scored")) > settings.max_tone))
        .filter(F.col("in_tag") < doc_freq * settings.max_tag_share)
        .filter(
            max_brand_freq
            < doc_freq * max(settings.max_brand_share, 2 * top_brand_share)
        )
        .select("term")
    )


def _build_cooccurrence_edges(texts: DataFrame, settings: TopicSettings) -> DataFrame:
    """Return term pairs (``a``, ``b``) that co-occur in both orders more often than by chance."""
    a, b, observed, expected = map(F.col, ("a", "b", "meetings", "expected"))
    context_terms = F.slice("terms", F.col("place") + 2, settings.span)
    cooccurrences = materialize(
        texts.select("language", "terms", F.posexplode("terms").alias("place", "a"))
        .select("language", a, F.explode(context_terms).alias("b"))
        .select(
            "language", F.least(a, b).alias("a"), F.greatest(a, b).alias("b"), a < b
        )
        .toDF("language", "a", "b", "in_order")
        .groupBy("language", a, b)
        .agg(F.count("*").alias("meetings"), F.count_if("in_order").alias("in_order"))
    ).withColumn("term", F.explode(F.array(a, b)))
    degrees = materialize_and_measure(
        cooccurrences.groupBy("language", "term").agg(F.sum(observed).alias("degree"))
    )
    degree_totals = degrees.rows.groupBy("language").agg(F.sum("degree").alias("ends"))
    is_bidirectional = (
        F.least("in_order", observed - F.col("in_order"))
        >= observed * settings.min_order_share
    )
    frequent_pairs = cooccurrences.filter(
        is_bidirectional & (observed >= settings.min_meetings)
    )
    g_statistic = 2 * (observed * F.log(observed / expected) - (observed - expected))
    significant_pairs = (
        lookup_join(
            lookup_join(frequent_pairs, degrees, ["language", "term"]),
            degree_totals,
            ["language"],
        )
        .groupBy("language", a, b, observed)
        .agg((F.product("degree") / F.first("ends")).alias("expected"))
        .filter(
            (observed >= expected * settings.min_lift)
            & (g_statistic >= settings.min_evidence)
        )
        .groupBy(a, b)
        .agg(F.max(g_statistic).alias("evidence"))
        .withColumn("term", F.explode(F.array(a, b)))
    )
    sort_order = [F.desc("evidence"), a, b]
    top_edges = materialize(
        top_per_group(
            significant_pairs, ["term"], sort_order, settings.neighbours, "rank"
        )
    )
    mutual_edges = (
        top_edges.groupBy(a, b).count().filter(F.col("count") == 2).select(a, b)
    )
    linked_terms = mutual_edges.select(F.explode(F.array(a, b)).alias("term"))
    # Attach each remaining term by a single edge, which can never merge two topics.
    return mutual_edges.union(
        top_edges.filter("rank = 1").join(linked_terms, "term", "anti").select(a, b)
    )


def _cluster_terms(texts: DataFrame, settings: TopicSettings) -> DataFrame:
    """Return the ``topic`` and document frequency (``uses``) of each clustered ``term``."""
    components = connected_components(
        _build_cooccurrence_edges(texts, settings)
    ).withColumnRenamed("node", "term")
    members = (
        texts.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("uses"))
        .join(components, "term")
    )
    topic_name = F.min_by("term", F.struct(-F.col("uses"), "term")).alias("topic")
    return members.join(members.groupBy("component").agg(topic_name), "component")
