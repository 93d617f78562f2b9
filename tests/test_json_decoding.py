"""Tests that message and model reply decoding matches a pure Python reference implementation.

The payloads and replies are synthetic, and many are intentionally malformed.
"""

import json
import random
import re
from datetime import datetime

import pytest

from earshot import schemas
from earshot.enrichment.audits import reply_schema_violations
from earshot.enrichment.replies import KINDS, parse_model_replies, get_valid_answers
from earshot.operators.messages import (
    accepted_posts,
    dead_letters,
    decode_post_messages,
)
from tests.support import make_df, make_insight, make_message, make_reply, rows

INVALID_JSON = object()
STRINGS = [
    "",
    " ",
    "a",
    "5",
    "true",
    "end",
    '"',
    "\\",
    '\\"',
    '", "',
    "é😀\n\t",
    "[]",
    '{"id": "x"}',
]
SCALARS = [
    None,
    True,
    False,
    0,
    -7,
    2**63 - 1,
    2**63,
    1.0,
    -0.1234567890123,
    1e22,
    *STRINGS,
]
TIMESTAMP_STRINGS = [
    "2024-02-29T23:59:59",
    "2023-02-29T00:00:00",
    "2024-06-01 10:00:00",
    "2024-06-01T24:00:00",
]
EDGE_CASE_PAYLOADS = [
    None,
    "",
    " \t\r\n",
    "null",
    '""',
    "[]",
    "[{}]",
    '{"id": "a"} trailing',
    '{"id": "a"}{"id": "b"}',
    '{"id": "a"},{"id": "b"}',
    '{"id": "a"},{"end":""}]}',
    '{"id": "a"}],"items":[{"id": "b"}',
    '{"brand_name": "a"},{"brand_name": "b"}',
    '1,"end"]',
    '{"id": "a",}',
    "{'id': 'a'}",
    '{id: "a"}',
    '{"ID": "a"}',
    '{" id": "a"}',
    '{"id": "a", "id": "b", "other": {"k": 1, "k": 2}}',
    '{"id": "a", "likes": 01}',
    '{"id": "a", "likes": 1e2}',
    '{"id": "a", "likes": -0}',
    '{"id": "a", "original_sentiment_score": NaN}',
    '{"id": "a", "original_sentiment_score": 1e999}',
    '{"id": "a", "other": "raw\ttab"}',
    '{"id": "a", "other": "bad \\x escape"}',
    '{"id": "a", "timestamp": "2024-06-01T10:00:60"}',
    '{"id": "a", "timestamp": "2024-06-01T10:00:00\\n"}',
    '{"id": "a", "malformed": "x", "end": "y"} ',
    '{"id": "a" /* note */}',
]


def strict_loads(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return INVALID_JSON


def random_json_value(rng):
    scalar = rng.choice(SCALARS)
    return rng.choice(
        [scalar, scalar, [scalar, rng.choice(SCALARS)], {"k": scalar}, [[scalar]], []]
    )


def random_value_of_type(rng, data_type, noise):
    """Generate a value of a Spark type, corrupting each part with probability ``noise``."""
    if rng.random() < noise:
        return random_json_value(rng)
    if data_type.typeName() == "struct":
        fields = rng.sample(data_type.fields, len(data_type))
        return {
            f.name: random_value_of_type(rng, f.dataType, noise)
            for f in fields
            if rng.random() > noise
        }
    if data_type.typeName() == "array":
        return [
            random_value_of_type(rng, data_type.elementType, noise)
            for _ in range(rng.randrange(3))
        ]
    value_by_type = {
        schemas.STRING: rng.choice(STRINGS),
        schemas.LONG: rng.randrange(-5, 1000),
        schemas.DOUBLE: rng.choice([rng.uniform(-1, 1), 1]),
        schemas.BOOLEAN: rng.random() < 0.5,
        schemas.TIMESTAMP_NTZ: rng.choice(
            [TIMESTAMP_STRINGS[0]] * 12 + TIMESTAMP_STRINGS
        ),
    }
    return value_by_type[data_type]


def serialize_with_noise(rng, value):
    """Serialize ``value`` to JSON, occasionally truncating it or adding or dropping a character."""
    text = json.dumps(
        value,
        ensure_ascii=rng.random() < 0.5 and "😀" not in str(value),
        indent=rng.choice([None, 1]),
    )
    pos = rng.randrange(len(text))
    corrupted = [
        text[:pos] + text[pos + 1 :],
        text[:pos] + rng.choice('"\\,]}[{ ') + text[pos:],
        text[:pos],
    ]
    return rng.choice([text] * 9 + corrupted)


def coerce_to_type(value, data_type):
    """Convert ``value`` to the given Spark type, or return None if it does not match the type."""
    if data_type == schemas.TIMESTAMP_NTZ:
        try:
            timestamp = datetime.fromisoformat(value)
        except (TypeError, ValueError):
            return None
        return timestamp if timestamp.strftime("%Y-%m-%dT%H:%M:%S") == value else None
    if data_type == schemas.DOUBLE:
        return float(value) if type(value) in (int, float) else None
    matches_type = {
        schemas.STRING: type(value) is str,
        schemas.BOOLEAN: type(value) is bool,
        schemas.LONG: type(value) is int and -(2**63) <= value < 2**63,
        schemas.STRING_ARRAY: type(value) is list
        and all(v is None or type(v) is str for v in value),
    }
    return value if matches_type[data_type] else None


def decode_message(payload):
    """Return the decoded post, or the rejection reason if the payload is invalid."""
    if not (payload or "").strip(" \t\r\n"):
        return "empty"
    document = strict_loads(payload)
    if type(document) is not dict:
        return "not_json" if document is INVALID_JSON else "not_object"
    if document.get("id") is None:
        return "missing_id"
    post = {
        field.name: coerce_to_type(document.get(field.name), field.dataType)
        for field in schemas.POST
    }
    has_type_mismatch = any(
        post[name] is None and document.get(name) is not None for name in post
    )
    return "bad_field" if has_type_mismatch else post


def coerce_leniently(value, data_type):
    if data_type.typeName() == "struct":
        members = value if type(value) is dict else {}
        return {
            field.name: coerce_leniently(members.get(field.name), field.dataType)
            for field in data_type
        }
    if data_type.typeName() != "array":
        return coerce_to_type(value, data_type)
    items = [
        coerce_leniently(item, data_type.elementType)
        for item in (value if type(value) is list else [])
    ]
    return [
        item
        for item in items
        if (item["brand_name"] if type(item) is dict else item) is not None
    ]


def decode_reply(kind, text):
    """Return the decoded fields, or the error status if the reply is invalid."""
    if text is None:
        return "no_reply"
    document = strict_loads(re.sub(r"(?s)\A```(?:json)?(.*)```\Z", r"\1", text.strip()))
    if document is INVALID_JSON:
        return "not_json"
    if kind == "brands":
        entries = document if type(document) is list else [document]
        brands = coerce_leniently({"brands": entries}, schemas.FINDINGS)["brands"]
        return {"brands": brands} if len(brands) == len(entries) else "wrong_shape"
    if kind == "insights":
        nested = coerce_leniently(
            document, schemas.build_schema(sentiment=schemas.SENTIMENT)
        )
        fields = {**nested["sentiment"], **coerce_leniently(document, schemas.FINDINGS)}
    else:
        fields = coerce_leniently(document, schemas.SENTIMENT)
    is_valid = kind in KINDS and None not in (
        fields["sentiment_score"],
        fields["sentiment_label"],
    )
    return fields if is_valid else "wrong_shape"


def test_accepted_and_rejected_messages_match_python_reference(spark):
    rng = random.Random(1)
    payloads = EDGE_CASE_PAYLOADS + [
        serialize_with_noise(rng, random_value_of_type(rng, schemas.POST, 0.04))
        for _ in range(3000)
    ]
    expected = dict(enumerate(map(decode_message, payloads)))
    messages_df = make_df(
        spark,
        schemas.POST_MESSAGES,
        [make_message(*pair) for pair in enumerate(payloads)],
    )
    decoded_df = decode_post_messages(messages_df)

    rejected = dead_letters(decoded_df).collect()
    actual = {row.message_id: row.reason for row in rejected}
    for row in accepted_posts(decoded_df).collect():
        actual[row.message_id] = {name: row[name] for name in schemas.POST.names}
    assert [payloads[i] for i in expected if actual.get(i) != expected[i]] == []
    assert all(row.payload == payloads[row.message_id] for row in rejected)
    assert (
        len({row.reason for row in rejected}) == 5
        and len(payloads) - len(rejected) > 500
    )


@pytest.fixture(scope="module")
def stored_replies():
    rng = random.Random(2)
    reply_schemas = [
        ("sentiment", schemas.SENTIMENT),
        ("brands", schemas.MENTION),
        ("brands", schemas.FINDINGS["brands"].dataType),
        (
            "insights",
            schemas.build_schema(schemas.FINDINGS, sentiment=schemas.SENTIMENT),
        ),
        ("summary", schemas.SENTIMENT),
    ]
    wrappers = ["{}"] * 5 + [
        " {}\n",
        "```json\n{}\n```\n",
        "```{}```",
        "Sure! {}",
        "```json\n{}",
    ]
    texts = [(kind, text) for kind in KINDS for text in EDGE_CASE_PAYLOADS]
    for kind, schema in reply_schemas * 700:
        texts.append(
            (
                kind,
                rng.choice(wrappers).format(
                    serialize_with_noise(rng, random_value_of_type(rng, schema, 0.08))
                ),
            )
        )
    return [make_reply(i, i, text, kind) for i, (kind, text) in enumerate(texts)]


def test_reply_status_and_core_fields_match_python_reference(spark, stored_replies):
    for row in parse_model_replies(
        make_df(spark, schemas.MODEL_REPLIES, stored_replies)
    ).collect():
        text = stored_replies[row.reply_id]["reply"]
        answer = decode_reply(row.kind, text)
        expected = (answer, None, None, None)
        if type(answer) is dict:
            brand_names = [
                mention["brand_name"] for mention in answer.get("brands", [])
            ]
            expected = (
                "valid",
                answer.get("sentiment_score"),
                answer.get("sentiment_label"),
                brand_names,
            )
        assert tuple(row)[3:] == expected, text


@pytest.mark.parametrize("kind", KINDS)
def test_valid_reply_fields_match_python_reference(spark, stored_replies, kind):
    answers_df = get_valid_answers(
        make_df(spark, schemas.MODEL_REPLIES, stored_replies), kind
    )
    actual = {
        row.pop("reply_id"): row
        for row in answers_df.drop("post_seq").toArrow().to_pylist()
    }
    reference = {
        r["reply_id"]: decode_reply(kind, r["reply"])
        for r in stored_replies
        if r["kind"] == kind
    }
    assert actual == {
        reply_id: answer
        for reply_id, answer in reference.items()
        if type(answer) is dict
    }
    assert len(actual) > 150


def test_schema_violations_report_each_field_and_problem(spark):
    answer = make_insight(
        "Positive", 1.5, brands={}, topics=["a", None], user_intent="praise", urgency=3
    )
    answer["sentiment"].update(
        confidence="0.5", emotions=[], key_phrases="none", reasoning=None
    )
    answer.update(requires_response=False, response_priority="urgent", extra=1)
    replies_df = make_df(
        spark,
        schemas.MODEL_REPLIES,
        [make_reply(1, 1, answer), make_reply(2, 1, {"topics": 5})],
    )
    assert dict(rows(reply_schema_violations(replies_df), "field_name", "problem")) == {
        "sentiment_score": "not_allowed",
        "sentiment_label": "not_allowed",
        "confidence": "wrong_type",
        "key_phrases": "wrong_type",
        "reasoning": "missing",
        "brands": "wrong_type",
        "topics": "wrong_type",
        "urgency": "wrong_type",
        "response_priority": "not_allowed",
    }
