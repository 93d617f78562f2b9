"""Model reply collection. Calls are billed, so every result is persisted for reuse."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.enrichment.audits import pending_model_requests
from earshot.enrichment.brands import Brands, with_known_brands
from earshot.enrichment.calls import (
    DEFAULT_CONCURRENT_CALLS,
    ModelClientFactory,
    call_model,
)
from earshot.enrichment.prompts import build_instructions, build_instructions_column
from earshot.enrichment.replies import INSIGHTS, SENTIMENT, filter_replies_for_posts
from earshot.plans.scratch import materialize, materialize_with, materialize_and_measure
from earshot.sources.table import Table

POSTS_PER_COMMIT = 100_000


def collect_replies(
    replies: Table,
    posts: DataFrame,
    model: ModelClientFactory,
    kind: str = INSIGHTS,
    brands: Brands = None,
    *,
    max_attempts: int = 1,
    max_concurrent_calls: int = DEFAULT_CONCURRENT_CALLS,
    posts_per_commit: int = POSTS_PER_COMMIT,
) -> int:
    """Call ``model`` for pending posts, persist each result, and return the number of posts sent.

    A post is pending if it has text, no valid reply and fewer than ``max_attempts`` recorded
    attempts. Results are committed in batches of about ``posts_per_commit``, so an interruption
    loses at most one batch. If ``brands`` is a master table, of any size, each prompt includes only
    the brand names found in that post's text; a list of ``brands`` is included in full.
    """
    existing = (
        replies.read()
        if replies.is_new()
        else filter_replies_for_posts(posts, replies.read())
    )
    pending = pending_model_requests(posts, existing, kind).filter(
        F.col("attempts") < max_attempts
    )
    materialized = materialize_and_measure(pending.select("post_seq", "text"))
    num_batches = math.ceil(materialized.count / posts_per_commit)
    if not num_batches:
        return 0
    requests = materialized.rows.withColumn(
        "commit", F.pmod(F.xxhash64("post_seq"), F.lit(num_batches))
    )
    if num_batches > 1:
        # Sort by commit before writing so that each batch reads only its own row groups.
        requests = materialize(
            requests.repartition("commit").sortWithinPartitions("commit")
        )

    if not isinstance(brands, DataFrame):
        instructions = build_instructions(kind, brands or ())
    elif kind == SENTIMENT:
        instructions = build_instructions(kind)
    else:
        requests = with_known_brands(requests, F.col("text"), brands)
        instructions = build_instructions_column(kind, F.col("known_brands.brand_name"))
    max_reply_id = replies.read().agg(F.max("reply_id")).first()[0] or 0
    for batch_id in range(num_batches):
        batch = requests.filter(F.col("commit") == batch_id)
        results = call_model(
            batch, "post_seq", model, instructions, max_concurrent_calls
        )
        with_ids = results.withColumn(
            "reply_id", F.monotonically_increasing_id() + max_reply_id + 1
        )
        # Materialize before any shuffle so that executor loss does not repeat completed calls.
        persisted, stats = materialize_with(with_ids, highest=F.max("reply_id"))
        replies.append(persisted.withColumn("kind", F.lit(kind)))
        max_reply_id = stats["highest"] or max_reply_id
    return materialized.count
