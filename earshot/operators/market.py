"""Share of voice, co-mentions, competitor groups and fuzzy matching against the brand master."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.enrichment.brands import with_known_brands
from earshot.functions.clock import week_start
from earshot.functions.text import brand_key
from earshot.operators.masters import brands_by_key
from earshot.plans.graphs import connected_components
from earshot.plans.joins import lookup_join
from earshot.plans.scratch import materialize, materialize_and_measure

UNKNOWN_INDUSTRY = "Unknown"


def share_of_voice(staged: DataFrame, master: DataFrame) -> DataFrame:
    """Compare each known brand's weekly mentions and net sentiment with those of its industry."""
    category = F.col("sentiment_category")
    weekly = staged.groupBy(
        week_start(F.col("processing_date")).alias("week_start"),
        F.col("brand_mentioned").alias("brand_key"),
    ).agg(
        F.count("*").alias("mentions"),
        (F.count_if(category == "positive") - F.count_if(category == "negative")).alias(
            "net"
        ),
    )
    brands = brands_by_key(master).fillna({"industry": UNKNOWN_INDUSTRY})
    industry_window = Window.partitionBy("week_start", "industry")
    industry_mentions = F.sum("mentions").over(industry_window)
    return weekly.join(brands, "brand_key").select(
        "week_start",
        "brand_id",
        "brand_name",
        "industry",
        "mentions",
        (F.col("mentions") / industry_mentions).alias("share_of_voice"),
        (F.col("net") / F.col("mentions")).alias("net_sentiment"),
        (F.sum("net").over(industry_window) / industry_mentions).alias(
            "industry_net_sentiment"
        ),
    )


def unlisted_brands(
    staged: DataFrame, master: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return staged brands missing from the master, each with its closest fuzzy match, if any.

    Blocking avoids a cross join: each master name is split into ``max_distance + 1`` segments.
    Up to ``max_distance`` edits leave at least one segment intact, so Levenshtein distance is
    computed only for names that share a segment.
    """
    known = brands_by_key(master).select("brand_key", "brand_id")
    name = F.col("brand_name")
    unlisted = materialize(
        staged.groupBy(F.col("brand_mentioned").alias("brand_name"))
        .agg(
            F.count("*").alias("mentions"),
            F.min("processing_date").alias("first_seen"),
            F.max("processing_date").alias("last_seen"),
        )
        .join(known, name == F.col("brand_key"), "left")
        .filter((name != "") & F.col("brand_key").isNull())
        .drop("brand_key", "brand_id")
    )
    master_segments = known.withColumn(
        "piece", _pieces(F.col("brand_key"), max_distance + 1, 0)
    )
    probes = unlisted.select(
        name, _pieces(name, max_distance + 1, max_distance).alias("piece")
    )
    best_matches = (
        lookup_join(probes, master_segments, ["piece"])
        .withColumn("distance", F.levenshtein(name, "brand_key").cast("long"))
        .filter(F.col("distance") <= max_distance)
        .groupBy(name)
        .agg(
            F.min_by("brand_id", F.struct("distance", "brand_id")).alias(
                "suggested_brand_id"
            ),
            F.min("distance").alias("distance"),
        )
    )
    return unlisted.join(best_matches, "brand_name", "left")


def _pieces(name: Column, num_segments: int, max_edits: int) -> Column:
    """Explode ``name`` into the segment hashes it can share with a name within ``max_edits``."""
    offsets = range(-max_edits, max_edits + 1)
    segment_specs = [
        [index, length_delta, shift]
        for index in range(num_segments)
        for length_delta in offsets
        for shift in offsets
    ]

    def hash_segment(spec: Column) -> Column:
        index = spec[0]
        length = F.length(name) + spec[1]
        shift = spec[2]
        start, end = (
            F.floor(length * boundary / num_segments).cast("int")
            for boundary in (index, index + 1)
        )
        return F.xxhash64(
            index, length, F.substring(name, start + shift + 1, end - start)
        )

    return F.explode(F.array_distinct(F.transform(F.lit(segment_specs), hash_segment)))


def brand_co_mentions(raw: DataFrame, master: DataFrame) -> DataFrame:
    """Return co-mentioned pairs of known brands, with post counts and Jaccard similarity."""
    return _overlaps(_brand_sets(raw, master))


def competitor_groups(
    raw: DataFrame,
    master: DataFrame,
    min_shared: int = 2,
    min_jaccard: Fraction = Fraction(1, 50),
) -> DataFrame:
    """Group all mentioned brands by connected component in the graph of frequent co-mentions.

    A group is named after its alphabetically first brand, and ``links`` is a brand's node degree.
    """
    brand_sets = _brand_sets(raw, master)
    shared = F.col("shared_posts")
    union_size = F.col("posts_a") + F.col("posts_b") - shared
    meets_min_jaccard = (
        shared * min_jaccard.denominator >= union_size * min_jaccard.numerator
    )
    frequent_pairs = _overlaps(brand_sets).filter(
        (shared >= min_shared) & meets_min_jaccard
    )
    edges = materialize(frequent_pairs.select("brand_a", "brand_b").toDF("a", "b"))

    components = connected_components(edges).withColumnRenamed("node", "brand_name")
    endpoints = edges.select(F.explode(F.array("a", "b")).alias("brand_name"))
    members = materialize(
        _posts_per_brand(brand_sets)
        .join(components, "brand_name", "left")
        .join(endpoints.groupBy("brand_name").count(), "brand_name", "left")
        .select(
            "brand_name",
            F.coalesce("component", "brand_name").alias("component"),
            F.coalesce("count", F.lit(0)).alias("links"),
        )
    )
    groups = members.groupBy("component").agg(
        F.min("brand_name").alias("group_name"), F.count("*").alias("group_size")
    )
    return members.join(groups, "component").select(
        "brand_name", "group_name", "group_size", "links"
    )


def _brand_sets(raw: DataFrame, master: DataFrame) -> DataFrame:
    """Count posts by the set of known brands they mention across all their versions."""
    return materialize(
        with_known_brands(raw.select("id", "text"), F.col("text"), master)
        # An inner explode would make Catalyst run the matcher again, to filter out empty arrays.
        .select("id", F.explode_outer("known_brands.brand_name").alias("name"))
        .filter(F.col("name").isNotNull())
        .groupBy("id")
        .agg(F.sort_array(F.collect_set(brand_key(F.col("name")))).alias("brands"))
        .groupBy("brands")
        .agg(F.count("*").alias("posts"))
    )


def _posts_per_brand(brand_sets: DataFrame) -> DataFrame:
    members = brand_sets.select(F.explode("brands").alias("brand_name"), "posts")
    return members.groupBy("brand_name").agg(F.sum("posts").alias("posts"))


def _overlaps(brand_sets: DataFrame) -> DataFrame:
    # Pairs are generated per distinct brand set, not per post, and every pair is in the output.
    later_brands = F.slice("brands", F.col("place") + 2, F.size("brands"))
    pairs = (
        brand_sets.select(
            "brands", "posts", F.posexplode("brands").alias("place", "brand_a")
        )
        .select("brand_a", later_brands.alias("partners"), "posts")
        .filter(F.size("partners") > 0)
        # Rebalance across tasks to avoid skew from posts that mention very many brands.
        .hint("rebalance", "partners")
        .withColumn("brand_b", F.explode("partners"))
        .groupBy("brand_a", "brand_b")
        .agg(F.sum("posts").alias("shared_posts"))
    )
    totals = materialize_and_measure(_posts_per_brand(brand_sets))
    for side in ("a", "b"):
        pairs = pairs.withColumn("brand_name", F.col(f"brand_{side}"))
        pairs = lookup_join(pairs, totals, ["brand_name"])
        pairs = pairs.withColumnRenamed("posts", f"posts_{side}")
    shared = F.col("shared_posts")
    jaccard = shared / (F.col("posts_a") + F.col("posts_b") - shared)
    return pairs.select(
        "brand_a", "brand_b", shared, "posts_a", "posts_b", jaccard.alias("jaccard")
    )
