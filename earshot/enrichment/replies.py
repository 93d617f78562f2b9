"""Decoding and validating the stored replies of a language model, without leaving the JVM.

A reply only has to have the shape of its kind to be used. Inside that shape, a missing or
mistyped field reads as null, or as empty for a list, and values are taken as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from earshot import schemas
from earshot.functions import strict_json
from earshot.functions.logic import first_label, alias_columns
from earshot.functions.sentiment import LABELS
from earshot.functions.strict_json import as_boolean, as_number, as_string, get_member
from earshot.functions.text import empty_string_array
from earshot.plans.execution import built_once, evaluate_once
from earshot.plans.joins import lookup_join
from earshot.plans.ranking import top_per_group

SENTIMENT, BRANDS, INSIGHTS = KINDS = ("sentiment", "brands", "insights")
REPLY_SCHEMAS = {
    SENTIMENT: schemas.SENTIMENT,
    BRANDS: ArrayType(schemas.MENTION),
    INSIGHTS: schemas.build_schema(
        schemas.build_schema(sentiment=schemas.SENTIMENT), schemas.FINDINGS
    ),
}
VALID = "valid"

# The values and ranges that the model is asked to keep to.
LEVELS = ("high", "medium", "low")
ALLOWED_VALUES = {
    "sentiment_label": LABELS,
    "sentiment_towards_brand": LABELS,
    "purchase_intent": (*LEVELS, "none"),
    "user_intent": ("complaint", "praise", "inquiry", "comparison", "general"),
    "urgency": LEVELS,
    "response_priority": LEVELS,
}
ALLOWED_RANGES = {"sentiment_score": (-1, 1), "confidence": (0, 1)}

# What may surround the JSON of a reply: white space, and one code fence.
WHITESPACE_CHARS = " \t\r\n\f\v"
CODE_FENCE_PATTERN = r"(?s)\A```(?:json)?(.*)```\z"
# The column of a decoded reply that holds its JSON text, marked for strict reading.
BODY_COLUMN = "_body"
SCALAR_READERS = {
    schemas.STRING: as_string,
    schemas.DOUBLE: as_number,
    schemas.BOOLEAN: as_boolean,
}


def decode_replies(replies: DataFrame, kind: str | None = None) -> DataFrame:
    """Add the ``status`` to all replies, or those of one kind, and prepare ``reply_fields``.

    The status is ``no_reply``, ``not_json``, ``wrong_shape`` or ``valid``.
    """
    if kind is None:
        return evaluate_once(replies, _decoding_steps(KINDS))
    return evaluate_once(
        replies.filter(F.col("kind") == kind), _decoding_steps((kind,))
    )


@built_once
def reply_fields(kind: str) -> dict[str, Column]:
    """The typed columns that a decoded reply of this kind supplies."""
    document = _parsed_body_column(kind)
    if kind == BRANDS:
        return {"brands": _cast_json_value(document, REPLY_SCHEMAS[BRANDS])}
    if kind == SENTIMENT:
        return _extract_fields(document, schemas.SENTIMENT)
    sentiment = _extract_fields(get_member(document, "sentiment"), schemas.SENTIMENT)
    return {**sentiment, **_extract_fields(document, schemas.FINDINGS)}


def parse_model_replies(replies: DataFrame) -> DataFrame:
    """The status of each reply and, if it is valid, its score, label and brand names."""
    core = {
        name: F.coalesce(reply_fields(SENTIMENT)[name], reply_fields(INSIGHTS)[name])
        for name in ("sentiment_score", "sentiment_label")
    }
    entries = F.coalesce(
        _parsed_body_column(BRANDS), get_member(_parsed_body_column(INSIGHTS), "brands")
    )
    core["brand_names"] = _cast_json_value(
        get_member(entries, "brand_name"), schemas.STRING_ARRAY
    )
    if_valid = {
        name: F.when(F.col("status") == VALID, value) for name, value in core.items()
    }
    return decode_replies(replies).select(
        "reply_id", "post_seq", "kind", "status", *alias_columns(if_valid)
    )


def filter_replies_for_posts(posts: DataFrame, replies: DataFrame) -> DataFrame:
    """The replies to ``posts``, so that a run does not parse those of all earlier runs."""
    return lookup_join(replies, posts.select("post_seq"), ["post_seq"], "semi")


def get_valid_answers(replies: DataFrame, kind: str) -> DataFrame:
    """The ``post_seq``, ``reply_id`` and typed fields of every valid reply of one kind."""
    valid = decode_replies(replies, kind).filter(F.col("status") == VALID)
    return valid.select("post_seq", "reply_id", *alias_columns(reply_fields(kind)))


def get_latest_answers(replies: DataFrame, kind: str) -> DataFrame:
    """Each post's last valid answer of one kind. A broken reply never displaces a valid one."""
    answers = get_valid_answers(replies, kind)
    return top_per_group(answers, ["post_seq"], [F.desc("reply_id")], 1, "_rank").drop(
        "_rank"
    )


def _parsed_body_column(kind: str) -> Column:
    """The opened JSON of a decoded reply, or null if the reply is of another kind."""
    return F.col(f"_{kind}")


@built_once
def _decoding_steps(kinds: tuple[str, ...]) -> dict[str, Column]:
    reply = F.col("reply")
    is_bare = reply.startswith("{") & reply.endswith("}")
    unwrapped = F.regexp_replace(
        F.btrim(reply, F.lit(WHITESPACE_CHARS)), CODE_FENCE_PATTERN, "$1"
    )
    outcomes = {
        VALID: F.coalesce(
            *(F.when(F.col("kind") == kind, _matches_schema(kind)) for kind in kinds)
        ),
        "no_reply": reply.isNull(),
        "not_json": strict_json.parse(F.col(BODY_COLUMN)).isNull(),
    }
    return {
        "_text": F.when(is_bare, reply).otherwise(unwrapped),
        BODY_COLUMN: strict_json.mark_strings(F.col("_text")),
        **{
            f"_{kind}": F.when(F.col("kind") == kind, _parse_body(kind))
            for kind in kinds
        },
        "status": first_label(outcomes, "wrong_shape"),
    }


def _parse_body(kind: str) -> Column:
    body = F.col(BODY_COLUMN)
    if kind != BRANDS:
        return strict_json.parse_record(body, REPLY_SCHEMAS[kind])
    # A reply about brands may be a list, or one bare entry.
    entries = strict_json.as_records(strict_json.parse(body), schemas.MENTION)
    entry = strict_json.parse_record(body, schemas.MENTION)
    return F.when(body.rlike(r"\A\s*\["), entries).otherwise(F.array(entry))


def _matches_schema(kind: str) -> Column:
    if kind == BRANDS:
        return F.forall(_parsed_body_column(BRANDS), _is_mention)
    fields = reply_fields(kind)
    return fields["sentiment_score"].isNotNull() & fields["sentiment_label"].isNotNull()


def _is_mention(entry: Column) -> Column:
    return as_string(get_member(entry, "brand_name")).isNotNull()


def _extract_fields(members: Column, schema: StructType) -> dict[str, Column]:
    return {
        field.name: _cast_json_value(get_member(members, field.name), field.dataType)
        for field in schema
    }


def _cast_json_value(value: Column, kind: DataType) -> Column:
    """A scalar of this type or null; or a list, which keeps only its strings or its mentions."""
    if kind in SCALAR_READERS:
        return SCALAR_READERS[kind](value)
    if kind == schemas.STRING_ARRAY:
        return F.coalesce(
            F.array_compact(F.transform(value, as_string)), empty_string_array()
        )

    def mention(entry: Column) -> Column:
        return F.struct(*alias_columns(_extract_fields(entry, schemas.MENTION)))

    return F.coalesce(
        F.transform(F.filter(value, _is_mention), mention), F.array().cast(kind)
    )
