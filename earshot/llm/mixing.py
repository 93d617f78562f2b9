"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is
the cumulative size of its queue up to and including it, divided by the source's target size.
Sorting by finish time interleaves the queues so that every segment of the stream has the target
proportions. The stream is then truncated at the budget. Only ids and sizes are sorted, and range
partitioning spreads a large source over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.llm.columns import null_safe_key, pack_rows, unpack_rows, word_count
from earshot.llm.offsets import with_global_offsets
from earshot.plans.joins import lookup_join
from earshot.plans.ranking import number_rows
from earshot.plans.scratch import materialize, materialize_with, materialize_and_measure

# Adds a ``weight`` column to a DataFrame with one (``source``, ``source_size``) row per source.
Weighting = Callable[[DataFrame], DataFrame]


def fixed_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name. The ``None`` key matches documents with a null source."""
    _validate_weights([*weights.values(), default])
    names = F.lit(list(weights)).cast("array<string>")
    matched_weights = F.zip_with(
        names,
        F.lit([float(weight) for weight in weights.values()]).cast("array<double>"),
        lambda name, weight: F.when(name.eqNullSafe(F.col("source")), weight),
    )
    weight = F.coalesce(F.array_max(matched_weights), F.lit(float(default)))
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to the sources in code point order, nulls last."""
    _validate_weights(weights)

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = number_rows(sources, [], [F.col("source").asc_nulls_last()], "place")
        weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
        weight = F.lit([float(weight) for weight in weights])[weight_index]
        return numbered.withColumn("weight", weight).drop("place")

    return assign_weights


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix of sources.

    ``entries`` has one row per distinct document (``entry``, ``doc_id``, ``source``, ``size``), with
    its input row count in ``rows`` and its source's ``source_size``, ``weight`` and ``target``.
    ``stream`` has one row for each time a document is sampled: ``entry``, ``doc_id``, ``source``,
    ``size``, ``copy``, ``epoch``, ``finish_time``, and ``start``, its offset in the stream.
    """

    entries: DataFrame
    stream: DataFrame

    def report(self) -> DataFrame:
        """Return the source statistics and total sampled size (``taken``) for each input row."""
        sample_counts = self.stream.groupBy("entry", "copy").agg(
            F.count("*").alias("repeats")
        )
        repeats = F.coalesce("repeats", F.lit(0))
        return (
            _explode_entries(self.entries)
            .join(sample_counts, ["entry", "copy"], "left")
            .withColumns({"taken": repeats * F.col("size"), "repeats": repeats})
            .select(
                "doc_id", "size", "source_size", "target", "taken", "repeats", "source"
            )
        )

    def take(self, documents: DataFrame, start: str | None = None) -> DataFrame:
        """Return the sampled ``documents`` with all their columns, repeated according to the plan.

        Row order is not guaranteed. If ``start`` is given, a column of that name is added with each
        row's offset in the stream, for use as a sort key.
        """
        keyed = pack_rows(documents, entry=_entry_key())
        duplicate_keys = materialize_and_measure(
            self.entries.filter(F.col("rows") > 1).select("entry")
        )
        if duplicate_keys.count:
            duplicates = lookup_join(keyed, duplicate_keys, ["entry"], "semi")
            deduplicated = duplicates.groupBy("entry").agg(
                F.min_by("row", F.to_json("row")).alias("row")
            )
            keyed = lookup_join(keyed, duplicate_keys, ["entry"], "anti").unionByName(
                deduplicated
            )
        sampled = lookup_join(keyed, self.stream.select("entry", "start"), ["entry"])
        return unpack_rows(sampled, {start: F.col("start")} if start else None)


def plan_mix(
    documents: DataFrame,
    weighting: Weighting,
    size: Column | None = None,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Build a mix plan from rows with ``doc_id``, ``source`` and ``text``.

    ``size`` is a document's token count and defaults to its word count. ``budget`` defaults to the
    sum of all sizes and is split across sources by weight. Each target is capped at ``max_epochs``
    times its source's size, and the excess is redistributed by weight. Documents are never split,
    and the last one is included if at least half of it fits, so a source deviates from its share
    of the stream by less than one of its documents. The plan is deterministic for a given ``seed``
    and input, regardless of row order or partitioning.

    Null is treated as a regular source or id value. Documents of size 0, such as null or empty
    texts, are never sampled. Duplicate rows are queued separately. Ties in finish time are broken
    by the random order. Other columns are ignored, and empty input produces an empty mix.
    """
    if max_epochs < 1:
        raise ValueError("A mix needs at least one pass over its sources.")
    token_count = F.greatest(
        (word_count("text") if size is None else size).cast("long"), F.lit(0)
    )
    source = F.col("source").cast("string").alias("source")
    entry_sizes, totals = materialize_with(
        documents.select(
            _entry_key().alias("entry"), "doc_id", source, token_count.alias("size")
        )
        .groupBy("entry", "doc_id", "source")
        .agg(F.max("size").alias("size"), F.count("*").alias("rows")),
        size=F.sum(F.col("size") * F.col("rows")),
    )
    budget = (totals["size"] or 0) if budget is None else budget

    source_sizes = entry_sizes.groupBy("source").agg(
        F.sum(F.col("size") * F.col("rows")).alias("source_size")
    )
    sources = _with_targets(materialize(weighting(source_sizes)), budget, max_epochs)
    queue_key = null_safe_key("source")
    queue_targets = materialize_and_measure(
        sources.withColumn("queue", queue_key).drop("source")
    )
    entries = lookup_join(
        entry_sizes.withColumn("queue", queue_key), queue_targets, ["queue"]
    )

    scheduled = _with_finish_times(entries, max_epochs, seed)
    stream = with_global_offsets(
        scheduled, ["finish_time", "draw", "entry", "copy", "epoch"], "size"
    )
    fits_budget = 2 * F.col("start") + F.col("size") <= 2 * budget
    return MixPlan(entries.drop("queue"), stream.filter(fits_budget).drop("draw"))


def _validate_weights(weights: Sequence[float]) -> None:
    if not weights or not all(0 <= weight < float("inf") for weight in weights):
        raise ValueError("Weights must be finite and at least 0.")


def _entry_key() -> Column:
    """Return a 128-bit hash key that identifies a row by its id, source and text."""
    key_fields = F.struct("doc_id", "source", F.xxhash64("text").alias("text"))
    return F.unhex(F.md5(F.to_json(key_fields)))


def _explode_entries(entries: DataFrame) -> DataFrame:
    """Explode each entry into rows indexed by ``copy``, in two steps to keep the arrays small."""
    chunk_size = 1 << 16
    last_index = F.col("rows") - 1
    chunk_starts = entries.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), last_index, F.lit(chunk_size)))
    )
    chunk_indices = F.sequence(
        F.col("copy"), F.least(F.col("copy") + chunk_size - 1, last_index)
    )
    return chunk_starts.withColumn("copy", F.explode(chunk_indices))


def _with_targets(sources: DataFrame, budget: int, max_epochs: int) -> DataFrame:
    """Add ``target`` by splitting the budget by weight, redistributing capped sources' excess."""
    cap = F.col("source_size") * max_epochs
    weight = F.col("weight")
    size_per_weight = 0.0
    while True:
        is_capped = weight * size_per_weight > cap
        capped_size, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight).cast("decimal(38, 18)")),
        ).first()
        next_size_per_weight = (
            (budget - (capped_size or 0)) / float(uncapped_weight)
            if uncapped_weight
            else size_per_weight
        )
        if next_size_per_weight <= size_per_weight:
            return sources.withColumn(
                "target", F.least(weight * size_per_weight, cap.cast("double"))
            )
        size_per_weight = next_size_per_weight


def _with_finish_times(entries: DataFrame, max_epochs: int, seed: int) -> DataFrame:
    passthrough_cols = ["entry", "doc_id", "source", "size", "copy", "epoch", "draw"]
    queued = (
        _explode_entries(entries.filter((F.col("size") > 0) & (F.col("target") > 0)))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        .withColumn("draw", F.xxhash64(F.lit(seed), "entry", "copy", "epoch"))
        .select("queue", "target", *passthrough_cols)
    )
    with_offsets = with_global_offsets(
        queued, ["queue", "epoch", "draw", "entry", "copy"], "size"
    )
    queue_starts = with_offsets.groupBy("queue").agg(F.min("start").alias("head"))
    cumulative_size = F.col("start") - F.col("head") + F.col("size")
    finish_time = (cumulative_size / F.col("target")).alias("finish_time")
    return lookup_join(with_offsets, queue_starts, ["queue"]).select(
        *passthrough_cols, finish_time
    )
