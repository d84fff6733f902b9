"""Expressions for parsing JSON whose fields may be missing, null or of the wrong type.

Arguments named ``value`` are VARIANT expressions. A type mismatch returns null, whereas a plain
cast would coerce ``true`` to 1 or an object to its JSON string.
"""

from __future__ import annotations

import uuid

from hoopline.functions.numbers import parse_integer

# Spark's parser rejects strings with more characters than this, even in a valid document.
MAX_STRING_LENGTH = 20_000_000

# Randomly generated per process, so that no document can spoof it.
_END_SENTINEL = uuid.uuid4().hex
_NUMBER_TYPES = "'BIGINT', 'DECIMAL', 'DOUBLE'"


def parse_with_sentinel(text: str) -> str:
    """Parse JSON text wrapped in an array whose last element is a sentinel.

    Spark's parser stops after one value and ignores trailing content. Finding the sentinel at
    index 1 (see ``is_complete_json``) confirms that the text was exactly one value.
    """
    return f"""try_parse_json(concat('[', {text}, ',"{_END_SENTINEL}"]'))"""


def is_complete_json(wrapped_json: str) -> str:
    return f"(try_variant_get({wrapped_json}, '$[1]', 'string') <=> '{_END_SENTINEL}')"


def is_object(text: str) -> str:
    """Check whether JSON text is an object. Assumes the text is a single complete value."""
    return rf"({text} RLIKE r'^\s*\{{')"


def content(wrapped_json: str, data_type: str, field: str | None = None) -> str:
    """Extract the wrapped value, or one field, as ``data_type``; null where the schema differs."""
    path = f"$[0].{field}" if field else "$[0]"
    value = f"try_variant_get({wrapped_json}, '{path}', '{data_type}')"
    return f"IF({is_complete_json(wrapped_json)}, {value}, NULL)"


def _type_name(value: str) -> str:
    return (
        f"substring_index(substring_index(schema_of_variant({value}), '<', 1), '(', 1)"
    )


def json_type(value: str) -> str:
    """Return the type: ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``."""
    type_name = _type_name(value)
    return (
        f"CASE WHEN {type_name} IN ({_NUMBER_TYPES}) THEN 'number'"
        f" WHEN {type_name} = 'VOID' THEN 'null' ELSE lower({type_name}) END"
    )


def as_text(value: str) -> str:
    """Return a string unchanged, or cast a number to a string."""
    return f"IF({_type_name(value)} IN ('STRING', {_NUMBER_TYPES}), CAST({value} AS STRING), NULL)"


def as_filled_text(value: str) -> str:
    """Like ``as_text``, but return null for the feed's placeholders, ``""`` and the number 0."""
    type_name = _type_name(value)
    text = f"CAST({value} AS STRING)"
    return (
        f"CASE WHEN {type_name} = 'STRING' THEN nullif({text}, '')"
        f" WHEN {type_name} IN ({_NUMBER_TYPES}) AND try_cast({value} AS DOUBLE) != 0 THEN {text} END"
    )


def as_identifier(value: str) -> str:
    """Return a non-empty string unchanged, or cast an integer of any size to a string."""
    type_name = _type_name(value)
    text = f"CAST({value} AS STRING)"
    exceeds_bigint = rf"{type_name} = 'DECIMAL' AND {text} RLIKE r'^-?\d{{19,}}\z'"
    return f"IF({type_name} IN ('STRING', 'BIGINT') OR {exceeds_bigint}, nullif({text}, ''), NULL)"


def as_integer(value: str) -> str:
    """Convert a JSON integer or an integer string to INT."""
    parsed_int = parse_integer(f"CAST({value} AS STRING)")
    return (
        f"CASE {_type_name(value)} WHEN 'BIGINT' THEN try_cast({value} AS INT)"
        f" WHEN 'STRING' THEN {parsed_int} END"
    )


def as_boolean(value: str) -> str:
    return f"IF({_type_name(value)} = 'BOOLEAN', try_cast({value} AS BOOLEAN), NULL)"


def unwrap_member(value: str, field: str) -> str:
    """Return ``field`` if present, else the value itself, for data sent either nested or flat."""
    return f"coalesce(try_variant_get({value}, '$.{field}'), {value})"
