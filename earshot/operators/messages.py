"""Decoding of queue messages whose payload is a JSON-encoded post."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot import schemas
from earshot.functions import strict_json
from earshot.functions.logic import any_of, first_label, alias_columns
from earshot.plans.execution import built_once, evaluate_once
from earshot.plans.joins import lookup_join

DECODERS = {
    schemas.STRING: strict_json.as_string,
    schemas.STRING_ARRAY: strict_json.as_string_array,
    schemas.LONG: strict_json.as_integer,
    schemas.DOUBLE: strict_json.as_number,
    schemas.BOOLEAN: strict_json.as_boolean,
    schemas.TIMESTAMP_NTZ: strict_json.as_time,
}


def decode_post_messages(messages: DataFrame) -> DataFrame:
    """Add the decoded ``post`` and a rejection ``reason``, which is null for valid payloads.

    A payload is valid if it is a single JSON object with an id, and every post field is
    absent, null or of the JSON type that matches its column. Other keys are ignored.
    """
    return evaluate_once(messages, _decoding_steps()).select(
        *messages.columns, "post", "reason"
    )


def accepted_posts(decoded: DataFrame) -> DataFrame:
    """Return the valid messages as raw posts, with their ``message_id``."""
    return decoded.filter(F.col("reason").isNull()).select(
        "message_id",
        "post.*",
        F.col("enqueued_at").alias("processing_timestamp"),
        F.col("enqueued_at").cast("date").alias("ingestion_date"),
    )


def dead_letters(decoded: DataFrame) -> DataFrame:
    """Return the rejected messages unchanged, each with its rejection reason."""
    rejected = decoded.filter(F.col("reason").isNotNull())
    return rejected.select(*schemas.POST_MESSAGES.names, "reason")


def validate_repairs(repairs: DataFrame) -> DataFrame:
    """Decode repairs as messages and set ``letter_status`` on those that close a dead letter."""
    action = F.col("action")
    status_rules = {
        "discarded": action == "discard",
        "replayed": (action == "replay") & F.col("reason").isNull(),
    }
    decoded = decode_post_messages(
        repairs.withColumnRenamed("repaired_at", "enqueued_at")
    )
    return decoded.withColumn("letter_status", first_label(status_rules)).drop(
        "payload"
    )


def dead_letter_outcomes(repairs: DataFrame) -> DataFrame:
    """Derive each dead letter's status from the first validated repair that closes it.

    The ``repairs`` column counts attempts up to and including that one, or all if none closes it.
    """
    decision = F.struct(
        "repair_id", "letter_status", F.col("enqueued_at").alias("closed_at")
    )
    closing_repairs = repairs.filter(F.col("letter_status").isNotNull())
    decisions = closing_repairs.groupBy("message_id").agg(
        F.min(decision).alias("decision")
    )
    return (
        lookup_join(
            repairs.select("message_id", "repair_id"), decisions, ["message_id"], "left"
        )
        .filter(
            F.col("decision").isNull()
            | (F.col("repair_id") <= F.col("decision.repair_id"))
        )
        .groupBy("message_id", "decision")
        .agg(F.count("*").alias("repairs"))
        .select("message_id", "repairs", "decision.*")
        .fillna({"letter_status": "open"})
    )


@built_once
def _decoding_steps() -> dict[str, Column]:
    payload, members, post = map(F.col, ("payload", "_members", "post"))
    marked = strict_json.mark_strings(payload)
    raw = {name: strict_json.get_member(members, name) for name in schemas.POST.names}
    typed = {
        field.name: DECODERS[field.dataType](raw[field.name]) for field in schemas.POST
    }
    syntax_errors = {
        "empty": payload.isNull()
        | (F.btrim(payload, F.lit(strict_json.WHITESPACE)) == ""),
        "not_json": strict_json.parse(marked).isNull(),
    }
    schema_errors = {
        "missing_id": raw["id"].isNull(),
        "bad_field": any_of(
            post[name].isNull() & raw[name].isNotNull() for name in raw
        ),
    }
    reason = F.when(members.isNull(), first_label(syntax_errors, "not_object"))
    return {
        "_members": strict_json.parse_object(marked, raw),
        "post": F.struct(*alias_columns(typed)),
        # Inlining this 19-field condition into a filter makes constraint inference very expensive.
        "reason": reason.otherwise(first_label(schema_errors)),
    }
