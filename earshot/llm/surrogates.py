"""Pseudonymise personal data with surrogate values using only Spark SQL functions.

Each distinct entity in the corpus maps to one keyed surrogate of the same kind and format. All
mentions of an entity share that surrogate, which preserves coreference. Surrogates never collide
with each other or with real values in the corpus, which keeps entities distinct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.llm.columns import pack_rows, text_key, unpack_rows, sanitize_text
from earshot.llm.entities import (
    normalize_mention,
    classify_mention,
    mention_pattern,
    titled_given_names,
)
from earshot.llm.person_names import GENDERED_TITLES
from earshot.llm.surrogate_values import (
    match_mention_format,
    keyed_seed,
    generate_surrogate,
)
from earshot.plans.execution import built_once, evaluate_once
from earshot.plans.joins import lookup_join
from earshot.plans.scratch import materialize, materialize_with

MAX_ATTEMPTS = 64
REPLACEMENTS_TYPE = "array<struct<kind string, surrogate string>>"


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """Replace PII in ``text`` with surrogates, adding ``n_entities`` and ordered ``replacements``.

    Covers names, email and IP addresses, phone, card, bank account and national id numbers, and
    secrets. A given name keeps its gender if it is in the name lists or has a gendered title
    anywhere in the corpus; conflicting titles resolve to female. Surrogates are deterministic for a
    given ``key`` and corpus, and cannot be reversed without the key. Spark query plans and event
    logs expose values derived from the key, so protect them as you would the key itself.

    Text without mentions, including null and empty text, is returned unchanged. Long text is
    searched in full. Output depends only on the texts, so duplicate rows get identical results.
    Empty input produces empty output. Other columns are kept unless an added one overwrites them.
    """
    mentions = find_mentions(documents)
    entities = mentions.groupBy("kind", "entity").agg(F.min("gender").alias("gender"))
    mapping = assign_surrogates(entities, key)
    formatted = match_mention_format(
        F.col("surrogate"), F.col("mention"), F.col("kind")
    )
    edit = F.struct(
        "position", F.struct("kind", formatted.alias("surrogate")).alias("replacement")
    )
    edits = (
        lookup_join(mentions, mapping, ["kind", "entity"])
        .groupBy("text_key")
        .agg(F.sort_array(F.collect_list(edit))["replacement"].alias("replacements"))
    )
    with_edits = lookup_join(
        pack_rows(documents, text_key=text_key("text")), edits, ["text_key"], "left"
    )

    text = F.col("row.text")
    matches = F.col("replacements")
    replacements = F.coalesce(
        matches.cast(REPLACEMENTS_TYPE), F.array().cast(REPLACEMENTS_TYPE)
    )
    rewritten = _replace_mentions(sanitize_text(text), matches["surrogate"])
    output_columns = {
        "text": F.when(matches.isNull(), text).otherwise(rewritten),
        "n_entities": F.size(replacements).cast("long"),
        "replacements": replacements,
    }
    return unpack_rows(with_edits, output_columns)


def find_mentions(documents: DataFrame) -> DataFrame:
    """Return ``text_key``, ``position``, ``mention``, ``kind`` and ``entity`` for each mention.

    ``gender`` is set for a given name that has a title in the same text.
    """

    def with_gender(mention: Column) -> Column:
        genders = (
            F.when(F.array_contains(gender, mention), gender)
            for gender in GENDERED_TITLES
        )
        return F.struct(mention.alias("mention"), F.coalesce(*genders).alias("gender"))

    text = F.col("text")
    extracted = evaluate_once(
        documents.select("text"),
        {
            "text": sanitize_text(text),
            "mentions": F.regexp_extract_all(text, mention_pattern(text), 0),
        },
    )
    names_by_gender = {
        gender: titled_given_names(text, gender) for gender in GENDERED_TITLES
    }
    return materialize(
        evaluate_once(extracted.filter(F.size("mentions") > 0), names_by_gender)
        .select(
            text_key(text).alias("text_key"),
            F.transform("mentions", with_gender).alias("all"),
        )
        .select("text_key", F.posexplode("all").alias("position", "found"))
        .select("text_key", "position", "found.*")
        .distinct()
        .withColumn("kind", classify_mention(F.col("mention")))
        .withColumn("entity", normalize_mention(F.col("mention"), F.col("kind")))
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign a ``surrogate``, unique within its kind, to distinct ``kind`` and ``entity`` rows.

    Candidates are generated for all entities at once. A candidate collides if it equals a real
    entity, is already assigned, or is also generated for an entity that sorts earlier. Entities
    with collisions are retried. An optional ``gender``, ``female`` or ``male``, marks a given name.
    """
    pending = entities
    if "gender" not in entities.columns:
        pending = entities.withColumn("gender", F.lit(None).cast("string"))
    reserved = entities.select("kind", F.col("entity").alias("surrogate"))
    mapping = None
    for attempt in range(MAX_ATTEMPTS):
        seed = keyed_seed(key, F.concat_ws(":", "attempt", "kind", "entity"))
        candidates = evaluate_once(
            pending,
            {
                "attempt": F.lit(attempt),
                "seed": seed,
                "surrogate": _candidate_surrogate(),
            },
        )
        combined = candidates.select("kind", "surrogate", "entity").unionByName(
            reserved, True
        )
        resolved, metrics = materialize_with(
            combined.groupBy("kind", "surrogate")
            .agg(
                F.when(F.count("entity") == F.count("*"), F.min("entity")).alias(
                    "entity"
                ),
                F.count("entity").alias("draws"),
            )
            .filter(F.col("draws") > 0),
            collisions=F.sum("draws") - F.count("entity"),
        )
        assigned = resolved.filter(F.col("entity").isNotNull()).select(
            "kind", "entity", "surrogate"
        )
        mapping = assigned if mapping is None else mapping.union(assigned)
        if not metrics["collisions"]:
            return mapping
        pending = materialize(pending.join(assigned, ["kind", "entity"], "anti"))
        reserved = reserved.union(assigned.drop("entity"))
    raise RuntimeError(
        "The corpus holds too many entities of one kind to give each a surrogate."
    )


@built_once
def _candidate_surrogate() -> Column:
    return generate_surrogate(
        *map(F.col, ("kind", "entity", "gender", "seed", "attempt"))
    )


def _replace_mentions(text: Column, surrogates: Column) -> Column:
    segments = F.split(text, mention_pattern(text))
    return F.array_join(
        F.zip_with(segments, surrogates, lambda a, b: F.concat_ws("", a, b)), ""
    )
