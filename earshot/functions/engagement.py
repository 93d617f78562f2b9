"""Engagement metrics computed from a raw post's reaction counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

FEED_REACTIONS = ("retweets", "likes", "replies")
FORUM_REACTIONS = ("upvotes", "comments")


def _sum_reactions(columns: Sequence[str]) -> Column:
    return sum(F.coalesce(column, F.lit(0)) for column in columns)


def total_engagement() -> Column:
    """Sum all reactions to a post except downvotes, treating null counts as zero."""
    return _sum_reactions(FEED_REACTIONS + FORUM_REACTIONS)


def engagement_rate() -> Column:
    """Return feed reactions per follower, or zero if the author has no followers.

    Forum reactions are excluded because they do not come from the author's followers.
    """
    followers = F.col("user_followers")
    return F.when(followers > 0, _sum_reactions(FEED_REACTIONS) / followers).otherwise(
        0.0
    )
