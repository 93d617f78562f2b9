"""Strict, typed JSON parsing built on ``from_json``.

``from_json`` alone is too permissive for validation: it does not distinguish ``5`` from ``"5"``
and ignores content after the first value. Spark's variant type preserves types, but it rejects
duplicate keys and has slow field access. Two preprocessing steps make ``from_json`` strict:

* ``mark_strings`` prefixes every JSON string with a space as a marker. All values are then read as
  text: only strings start with a space, and other values are returned as their JSON literal.
* The text is wrapped in an array and followed by an unmarked sentinel string. Marked text cannot
  contain such a string, so finding it as the second element proves exactly one value preceded it.

The ``as_`` functions take one parsed value and return null on a type mismatch, without coercion.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from earshot.schemas import STRING, STRING_ARRAY, build_schema

WHITESPACE = " \t\r\n"
TIME_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\z"
MARK, QUOTE, BACKSLASH = " ", '"', "\\"
SENTINEL = "end"
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}


def mark_strings(text: Column) -> Column:
    """Prefix every JSON string with the marker. The result is valid if and only if ``text`` is.

    Escaped backslashes and quotes are first rewritten as Unicode escapes, so every remaining quote
    is a string delimiter. A marker after a closing quote is insignificant whitespace.
    """
    escaped = text
    for character in (BACKSLASH, QUOTE):
        unicode_escape = f"{BACKSLASH}u{ord(character):04x}"
        escaped = F.replace(
            escaped, F.lit(BACKSLASH + character), F.lit(unicode_escape)
        )
    normalized = F.when(text.contains(BACKSLASH + QUOTE), escaped).otherwise(text)
    return F.replace(normalized, F.lit(QUOTE), F.lit(QUOTE + MARK))


def parse(marked_json: Column) -> Column:
    """Parse marked text, returning null unless it is exactly one JSON value."""

    def unwrap(items: Column) -> Column:
        return F.when(
            F.get(items, 1) == SENTINEL, F.coalesce(F.get(items, 0), F.lit("null"))
        )

    wrapped = F.concat(F.lit("["), marked_json, F.lit(f',"{SENTINEL}"]'))
    return _bind_once(F.from_json(wrapped, STRING_ARRAY, STRICT_JSON_OPTIONS), unwrap)


def parse_object(marked_json: Column, keys: Iterable[str]) -> Column:
    """Parse a JSON object in a single pass. Equivalent to ``parse`` followed by ``as_object``."""
    return _parse_with_schema(marked_json, _to_marked_schema(_flat_string_schema(keys)))


def parse_record(marked_json: Column, schema: StructType) -> Column:
    """Parse a JSON object, including the nested objects and arrays defined in ``schema``.

    Object and array fields are null on a type mismatch. Typical documents take a single pass;
    only those with such a mismatch fall back to level-by-level parsing.
    """
    marked_schema = _to_marked_schema(schema)
    fallback = _bind_once(
        parse(marked_json), lambda value: _parse_by_level(value, marked_schema)
    )
    return F.coalesce(_parse_with_schema(marked_json, marked_schema), fallback)


def get_member(record: Column, key: str) -> Column:
    """Return the value for a case-sensitive key, or null if it is missing or JSON null."""
    return record[MARK + key]


def as_object(value: Column, keys: Iterable[str]) -> Column:
    """Read an object's ``keys`` for use with ``get_member``. Duplicate keys keep the last value."""
    return F.when(
        value.startswith("{"),
        F.from_json(
            value, _to_marked_schema(_flat_string_schema(keys)), STRICT_JSON_OPTIONS
        ),
    )


def as_records(value: Column, schema: StructType) -> Column:
    """Read a JSON array, parsing each element as ``parse_record`` would."""
    return _parse_by_level(value, ArrayType(_to_marked_schema(schema)))


def as_array(value: Column) -> Column:
    """Read the elements of a JSON array."""
    return F.when(value.startswith("["), F.from_json(value, STRING_ARRAY))


def as_string(value: Column) -> Column:
    """Read a JSON string, stripping the marker."""
    unmarked = F.substr(value.cast("binary"), F.lit(len(MARK) + 1)).cast("string")
    return F.when(value.startswith(MARK), unmarked)


def as_boolean(value: Column) -> Column:
    """Read JSON ``true`` or ``false`` as a boolean."""
    return F.when(value.isin("true", "false"), value == "true")


def as_integer(value: Column) -> Column:
    """Read a 64-bit integer literal. Values such as ``1.0`` and ``1e2`` return null."""
    return F.when(~value.startswith(MARK), value.try_cast("bigint"))


def as_number(value: Column) -> Column:
    """Read any JSON number as a double."""
    # A number that overflows a double is returned as a quoted Infinity, without the marker.
    return F.when(
        ~value.startswith(MARK), F.replace(value, F.lit(QUOTE)).try_cast("double")
    )


def as_time(value: Column) -> Column:
    """Read a valid ``YYYY-MM-DDTHH:MM:SS`` string as a ``timestamp_ntz``."""
    text = as_string(value)
    return F.when(text.rlike(TIME_PATTERN), text.try_cast("timestamp_ntz"))


def as_string_array(value: Column) -> Column:
    """Read a JSON array that contains only strings and nulls."""

    def read_strings(items: Column) -> Column:
        is_valid = F.forall(items, lambda item: item.isNull() | item.startswith(MARK))
        return F.when(is_valid, F.transform(items, as_string))

    return _bind_once(as_array(value), read_strings)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _flat_string_schema(keys: Iterable[str]) -> StructType:
    return build_schema(**dict.fromkeys(keys, STRING))


def _to_marked_schema(data_type: DataType) -> DataType:
    """Build the schema for marked JSON, with marked field names and strings as leaf types."""
    if isinstance(data_type, StructType):
        fields = {
            MARK + field.name: _to_marked_schema(field.dataType) for field in data_type
        }
        return build_schema(**fields, **{SENTINEL: STRING})
    return (
        ArrayType(_to_marked_schema(data_type.elementType))
        if isinstance(data_type, ArrayType)
        else STRING
    )


def _parse_with_schema(marked_json: Column, marked_schema: StructType) -> Column:
    def unwrap(parsed: Column) -> Column:
        is_valid = (
            parsed["malformed"].isNull()
            & F.get(parsed["items"], 1)[SENTINEL].isNotNull()
        )
        return F.when(is_valid, F.get(parsed["items"], 0))

    wrapped = F.concat(
        F.lit('{"items":['), marked_json, F.lit(f',{{"{SENTINEL}":""}}]}}')
    )
    wrapper_schema = build_schema(items=ArrayType(marked_schema), malformed=STRING)
    return _bind_once(F.from_json(wrapped, wrapper_schema, STRICT_JSON_OPTIONS), unwrap)


def _parse_by_level(value: Column, schema: DataType) -> Column:
    if isinstance(schema, ArrayType):
        return F.transform(
            as_array(value), lambda item: _parse_by_level(item, schema.elementType)
        )
    if not isinstance(schema, StructType):
        return value

    def parse_fields(record: Column) -> Column:
        fields = (
            _parse_by_level(record[field.name], field.dataType).alias(field.name)
            for field in schema
        )
        return F.struct(*fields)

    return F.when(
        value.startswith("{"),
        _bind_once(F.from_json(value, _flat_string_schema(schema.names)), parse_fields),
    )
