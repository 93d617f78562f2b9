"""Reconstruct conversation threads from quoted text using only Spark SQL functions.

Email and forum replies quote the message they answer with a ``>`` prefix. Quote levels are parsed,
their passages are normalised and hashed, and the hashes are joined to their source messages. This
identifies each message's parent, and the resulting tree is sorted in depth-first reading order.
No step requires an entire conversation to fit in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.llm.columns import null_safe_key, sanitize_text
from earshot.plans.execution import evaluate_once
from earshot.plans.joins import lookup_join
from earshot.plans.ranking import max_row_per_key, number_rows, running_total
from earshot.plans.scratch import materialize, materialize_with, materialize_and_measure

QUOTE_PREFIX = r"^[ \t]{0,3}>[> \t]*+"
# A line such as "On Monday, Sam wrote:" that introduces a quote.
ATTRIBUTION = (
    r"(?m)^(?=.*+(?<=:|: )\n{1,2}[ \t]{0,3}>)"
    r".{0,200}?\b(?:wrote|writes|schrieb|a écrit|escribió).{0,80}\n"
)
BEFORE_FENCE = r"\n(?=```)"
SENTENCE_END = r"[.!?。]\s++|\n[ \t]*+\n"

PASSAGE_KEY = ("thread", "passage")
QUOTE_KEY = ("id", "level", "total")
# The number of candidate parents checked grows by this factor on each search iteration.
SEARCH_GROWTH_FACTOR = 16


def link_quotations(messages: DataFrame, min_share: float = 0.25) -> DataFrame:
    """Link rows of ``conv_id``, ``turn``, ``role`` and ``text`` to the messages that they quote.

    Returns those columns with quotes and attribution lines stripped from ``text``, and adds:

    - ``parent_turn`` and ``quote_level``: the earlier message in the conversation that best matches
      the shallowest traceable quote level, covering at least ``min_share`` of it. Null if none.
    - ``quoted_levels``: the number of quote levels in the message.
    - ``position`` and ``depth``: the zero-based index and depth in a pre-order traversal, with
      siblings ordered by turn. Messages without a parent are at depth 0, also ordered by turn.
    - ``copies``: the number of identical input rows deduplicated into this message.

    Quotes may be partial, rewrapped or differently cased; ``>`` in fenced code is not a quote. Null
    text is treated as empty, and long text is not truncated. Rows with a null ``conv_id`` form one
    conversation. Null turns sort last, and ties are broken by a hash of role and text. If several
    parents match equally well, the latest is chosen. Other columns are ignored, and empty input
    produces empty output.
    """
    parsed = _parse_messages(messages)
    nodes = parsed.select("id", "thread", "order")
    tree = materialize(nodes.join(_find_parents(parsed, min_share), "id", "left"))
    positions = tree.select("id", "parent_turn", "quote_level").join(
        _compute_reading_order(tree), "id"
    )
    quoted_levels = F.size(F.filter("levels", lambda level: level["level"] > 0))
    return parsed.join(positions, "id").select(
        "conv_id",
        "position",
        "turn",
        "role",
        "text",
        "parent_turn",
        "depth",
        "quote_level",
        quoted_levels.alias("quoted_levels"),
        "copies",
    )


def build_transcripts(linked: DataFrame, messages_per_part: int = 256) -> DataFrame:
    """Group ``link_quotations`` output by ``conv_id`` into ``messages`` arrays in reading order.

    Long conversations are split across rows, numbered by ``part``, so no messages are dropped.
    """
    message = F.struct("position", "turn", "parent_turn", "depth", "role", "text")
    part = F.floor(F.col("position") / messages_per_part).alias("part")
    return linked.groupBy("conv_id", part).agg(
        F.count("*").alias("n_messages"),
        F.count("quote_level").alias("n_linked"),
        F.sort_array(F.collect_list(message)).alias("messages"),
    )


def _parse_lines(text: Column) -> Column:
    """Parse each line into its quote ``level`` and ``body``."""

    def parse_block(block: Column, fences_before: Column) -> Column:
        def parse_line(line: Column) -> Column:
            quote_markers = F.regexp_extract(line, QUOTE_PREFIX, 0)
            prefix = F.when(fences_before % 2 == 0, quote_markers).otherwise("")
            level = F.regexp_count(prefix, F.lit(">")).alias("level")
            return F.struct(level, F.substr(line, F.length(prefix) + 1).alias("body"))

        return F.transform(F.split(block, "\n"), parse_line)

    cleaned = F.regexp_replace(F.regexp_replace(text, r"\r\n?", "\n"), ATTRIBUTION, "")
    return F.flatten(
        F.transform(F.split(F.concat(F.lit("\n"), cleaned), BEFORE_FENCE), parse_block)
    )


def _passages_by_level(lines: Column) -> Column:
    """Return passage hashes and lengths for each quote level, including level 0.

    Passages include both full sentences, which match rewrapped quotes, and per-line sentence
    fragments, which match quotes truncated mid-sentence.
    """

    def normalize_level(level: Column) -> Column:
        bodies = F.transform(
            lines, lambda line: F.when(line["level"] == level, line["body"])
        )
        # Lines contain no carriage returns, so it is safe to use one as the sentence delimiter.
        delimited = F.regexp_replace(
            F.lower(F.array_join(bodies, "\n", "")), SENTENCE_END, "\r"
        )
        normalized = F.regexp_replace(delimited, r"[^\p{L}\p{N}\r\n]+", "")
        return F.struct(level.alias("level"), normalized.alias("text"))

    def hash_passage(passage: Column) -> Column:
        return F.struct(
            F.xxhash64(passage).alias("passage"), F.length(passage).alias("length")
        )

    def extract_passages(level: Column) -> Column:
        variants = (
            F.replace(level["text"], F.lit("\n"), F.lit(sep)) for sep in ("", "\r")
        )
        passages = F.array_union(*(F.split(text, "\r") for text in variants))
        hashed = F.transform(F.array_remove(passages, ""), hash_passage)
        return F.struct(level["level"].alias("level"), hashed.alias("passages"))

    return F.transform(
        F.transform(F.array_distinct(lines["level"]), normalize_level), extract_passages
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Parse and deduplicate messages, giving each an ``id``, unquoted ``text`` and ``levels``."""
    lines = F.col("lines")
    unquoted = F.array_join(
        F.filter(lines, lambda line: line["level"] == 0)["body"], "\n"
    )
    cleaned = F.btrim(F.regexp_replace(unquoted, r"\n{3,}", "\n\n"), F.lit("\n"))
    expressions = {
        "content": F.xxhash64("role", "text"),
        "lines": _parse_lines(sanitize_text("text")),
        "text": cleaned,
        "levels": _passages_by_level(lines),
    }
    return materialize(
        evaluate_once(messages.select("conv_id", "turn", "role", "text"), expressions)
        .groupBy("conv_id", "turn", "role", "content", "text", "levels")
        .agg(F.count("*").alias("copies"))
        .withColumns(
            {
                "id": F.monotonically_increasing_id(),
                "thread": null_safe_key("conv_id"),
                "order": F.struct(
                    F.col("turn").isNull().alias("unplaced"), "turn", "content"
                ),
            }
        )
        .drop("content")
    )


def _total_length(passages: Column) -> Column:
    return F.aggregate(passages["length"], F.lit(0), lambda acc, length: acc + length)


def _parent_sort_key(matched_length: Column) -> Column:
    """Build a key that ranks parents by shallowest level, then matched length, then recency."""
    return F.struct(
        (-F.col("level")).alias("nearness"), matched_length.alias("matched"), "author"
    )


def _find_parents(parsed: DataFrame, min_share: float) -> DataFrame:
    """Return ``parent``, ``parent_turn`` and ``quote_level`` for each ``id`` that has a parent."""
    passages = (
        parsed.select("id", "thread", "order", F.inline("levels"))
        .withColumn("total", _total_length(F.col("passages")))
        .select(*QUOTE_KEY, "thread", "order", F.inline("passages"))
    )
    unquoted = passages.filter("level = 0")
    originals = materialize_and_measure(
        unquoted.groupBy(*PASSAGE_KEY).agg(
            F.min(F.struct("order", "id")).alias("author"),
            (F.count("*") > 1).alias("repeated"),
        )
    )
    is_repeated = F.col("repeated")
    matches = materialize(
        lookup_join(passages.filter("level > 0"), originals, PASSAGE_KEY)
        .filter(F.col("author.order") < F.col("order"))
        .groupBy(*QUOTE_KEY, "thread", "order", "author")
        .agg(
            F.sum(F.when(is_repeated, 0).otherwise(F.col("length"))).alias("alone"),
            F.collect_list(F.when(is_repeated, F.struct("passage", "length"))).alias(
                "shared"
            ),
        )
    )
    shared_passages = matches.select(
        *QUOTE_KEY, "thread", "order", F.inline("shared")
    ).unionByName(
        lookup_join(
            unquoted,
            originals.rows.filter(is_repeated).select(*PASSAGE_KEY),
            PASSAGE_KEY,
            "semi",
        )
    )
    unique_matches = matches.filter("alone > 0").select(*QUOTE_KEY, "author", "alone")
    return _find_best_matches(unique_matches, shared_passages, min_share).selectExpr(
        "id",
        "best.author.id AS parent",
        "best.author.order.turn AS parent_turn",
        "-best.nearness AS quote_level",
    )


def _find_best_matches(
    unique_matches: DataFrame, shared_passages: DataFrame, min_share: float
) -> DataFrame:
    """Return the ``best`` parent sort key among earlier messages for each ``id``.

    In ``unique_matches``, ``alone`` is the length of quoted text unique to that ``author``.
    ``shared_passages`` holds all quoted and unquoted occurrences of passages with multiple source
    messages. Sources are checked newest first, and each is scored on all its passages. A source
    without the quote's rarer passages can match only the current passage and more frequent ones,
    so a passage's search is pruned once that upper bound (``ceiling``) cannot beat the best match.
    This avoids joining boilerplate such as footers to every source, without missing any parent.
    """
    order_by = [F.col("order"), F.desc("level")]
    is_source = (F.col("level") == 0).cast("int")
    numbered = materialize(
        running_total(shared_passages, PASSAGE_KEY, order_by, is_source, "nth")
    )
    unquoted = numbered.filter("level = 0").withColumn(
        "author", F.struct("order", "id")
    )
    quoted = numbered.filter("level > 0")
    sources = materialize_and_measure(unquoted.select(*PASSAGE_KEY, "nth", "author"))
    source_passages = materialize_and_measure(
        unquoted.select(F.col("id").alias("writer"), "passage", "length")
    )
    min_length = min_share * F.col("total")

    def score_candidates(candidates: DataFrame) -> DataFrame:
        probes = candidates.join(
            quoted.select(*QUOTE_KEY, "passage"), list(QUOTE_KEY), "left"
        )
        probes = probes.withColumn("writer", F.col("author.id"))
        return (
            lookup_join(probes, source_passages, ["writer", "passage"], "left")
            .groupBy(*QUOTE_KEY, "author", "alone")
            .agg(
                (F.col("alone") + F.coalesce(F.sum("length"), F.lit(0))).alias(
                    "matched"
                )
            )
            .filter(F.col("matched") >= min_length)
            .select("id", _parent_sort_key(F.col("matched")).alias("best"))
        )

    frequency_window = Window.partitionBy(*QUOTE_KEY).orderBy(F.desc("nth"), "passage")
    upper_bound = F.sum("length").over(frequency_window).alias("ceiling")
    pending = quoted.select(
        *QUOTE_KEY, *PASSAGE_KEY, F.col("nth").alias("untried"), upper_bound
    )
    pending = pending.filter(F.col("ceiling") >= min_length)
    best = score_candidates(unique_matches)
    batch_size = 1
    while True:
        remaining = F.greatest(F.col("untried") - batch_size, F.lit(0))
        batch = pending.withColumn(
            "nth", F.explode(F.sequence(remaining + 1, "untried"))
        )
        batch_sources = lookup_join(
            batch.withColumn("untried", remaining), sources, [*PASSAGE_KEY, "nth"]
        )
        new_candidates = (
            batch_sources.select(*QUOTE_KEY, "author")
            .distinct()
            .withColumn("alone", F.lit(0))
        )
        best = materialize(
            max_row_per_key(
                best.union(score_candidates(new_candidates)), ["id"], ["best"]
            )
        )
        pending, metrics = materialize_with(
            batch_sources.filter("untried > 0 AND nth = untried + 1")
            .join(best, "id", "left")
            .filter(
                F.col("best").isNull()
                | (_parent_sort_key(F.col("ceiling")) > F.col("best"))
            )
            .select(*pending.columns),
            searches=F.count("*"),
        )
        if not metrics["searches"]:
            return best
        batch_size *= SEARCH_GROWTH_FACTOR


def _compute_reading_order(tree: DataFrame) -> DataFrame:
    """Compute ``position`` and ``depth`` for each ``id`` by pointer jumping along the Euler tour.

    Each iteration doubles the span covered by a step's partial sums. A conversation drops out once
    the span covers its tour, so long conversations do not add iterations for shorter ones.
    """
    steps, metrics = materialize_with(_build_euler_tour(tree), longest=F.max("tour"))
    span, finished = 1, []
    while span < (metrics["longest"] or 0):
        finished.append(steps.filter(F.col("tour") <= span))
        steps = steps.filter(F.col("tour") > span)
        predecessors = steps.drop("tour").toDF(
            "back", "further", "entered_before", "left_before"
        )
        jumped = steps.join(predecessors, "back").selectExpr(
            "tour", "step", "further", "entered + entered_before", "left + left_before"
        )
        steps = materialize(steps.filter(F.col("back").isNull()).union(jumped))
        span = 2 * span
    steps = reduce(DataFrame.union, finished, steps)
    return steps.filter("step % 2 = 0").selectExpr(
        "step DIV 2 AS id", "entered - 1 AS position", "entered - left - 1 AS depth"
    )


def _build_euler_tour(tree: DataFrame) -> DataFrame:
    """Build an Euler tour in which step ``2 * id`` enters a message and ``2 * id + 1`` exits it.

    ``back`` is the previous step, and ``tour`` is the number of steps in the conversation.
    """
    sibling_key = F.concat_ws(":", "thread", "parent").alias("family")
    tour_lengths = tree.groupBy("thread").agg((2 * F.count("*")).alias("tour"))
    siblings = lookup_join(tree, tour_lengths, ["thread"]).select(
        "id", "parent", "order", "tour", sibling_key
    )
    ranked = materialize(
        number_rows(siblings, ["family"], [F.col("order")], "rank").drop("order")
    )
    prev_siblings = ranked.selectExpr("family", "rank + 1 AS rank", "id AS elder")
    entry_steps = ranked.join(prev_siblings, ["family", "rank"], "left").selectExpr(
        "tour",
        "2 * id step",
        "coalesce(2 * elder + 1, 2 * parent) back",
        "1L entered",
        "0L left",
    )
    last_children = ranked.groupBy(F.col("parent").alias("id")).agg(
        F.max_by("id", "rank").alias("youngest")
    )
    exit_steps = ranked.join(last_children, "id", "left").selectExpr(
        "tour", "2 * id + 1", "coalesce(2 * youngest + 1, 2 * id)", "0L", "1L"
    )
    return entry_steps.union(exit_steps)
