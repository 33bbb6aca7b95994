"""Strict JSON parsing, canonical JSON serialisation and deterministic identifiers."""

import json
from collections.abc import Mapping
from uuid import UUID, uuid4

from marketmill.functions.sql import Sql, literal
from marketmill.functions.text import full_match

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

# Spark's parser ignores trailing content after the first JSON value, so the input is parsed as the
# first element of a two-element array. The second is a random sentinel that no producer can predict.
# It ends up at index 1 only if the input is exactly one JSON value.
_END_SENTINEL = f"end-{uuid4().hex}"
_LONE_SURROGATE_MARKER = f"\ufffd{uuid4().hex}"

_UNESCAPED = r'[ -~&&[^"\\]]'
_SHORT_ESCAPES = {
    character: json.dumps(character)[1:-1] for character in '"\\\b\f\n\r\t'
}


def is_json(text: Sql) -> Sql:
    """Check whether the text is exactly one standard JSON value. Return false for null."""
    parsed = f"from_json(concat('[', {text}, ',\"{_END_SENTINEL}\"]'), 'array<string>', {_STRICT_JSON_OPTIONS})"
    return f"(get({parsed}, 1) <=> '{_END_SENTINEL}')"


def json_members(text: Sql, value_type: str = "variant") -> Sql:
    """Parse a JSON object into a map, preserving duplicate keys. Return null for other text.

    A variant cannot hold an object with duplicate keys, so with variant values the result is also null
    if a nested object has any.
    """
    parsed = f"from_json(concat('[', {text}, ',{{\"{_END_SENTINEL}\":0}}]'), 'array<map<string,{value_type}>>', {_STRICT_JSON_OPTIONS})"
    has_sentinel = f"map_contains_key(get(pair, 1), '{_END_SENTINEL}')"
    return f"transform(array({parsed}), pair -> IF({has_sentinel}, pair[0], NULL))[0]"


def mark_lone_surrogates(text: Sql) -> Sql:
    """Replace each lone surrogate escape in JSON text with a marker that `json_string` can restore.

    UTF-8 cannot encode a lone surrogate, so the parser would silently replace it with a question mark.
    """
    hex_pair = r"\p{XDigit}{2}"
    surrogate_pair = rf"u[dD][89abAB]{hex_pair}\\u[dD][c-fC-F]{hex_pair}"
    surrogate = f"u[dD][89a-fA-F]{hex_pair}"
    prefix_pattern = rf"(?s)\G((?:[^\\]++|\\{surrogate_pair}|\\(?!{surrogate}).)*+)\\u"
    return f"regexp_replace({text}, {literal(prefix_pattern)}, '$1{_LONE_SURROGATE_MARKER}')"


def replace_surrogate_markers(text: Sql) -> Sql:
    """Replace each lone surrogate marker in a parsed string with U+FFFD."""
    return f"IF(contains({text}, '{_LONE_SURROGATE_MARKER}'), regexp_replace({text}, '{_LONE_SURROGATE_MARKER}....', '\ufffd'), {text})"


def variant_text(variant: Sql) -> Sql:
    """Extract a JSON string from a variant. Return null for numbers and other types, which a cast would coerce."""
    return (
        f"IF(schema_of_variant({variant}) = 'STRING', CAST({variant} AS string), NULL)"
    )


def variant_integer(variant: Sql) -> Sql:
    """Extract a JSON integer literal that fits in an int. Return null for `1.0`, `true`, `"1"` and all other values."""
    return (
        f"IF(schema_of_variant({variant}) = 'BIGINT', try_cast({variant} AS int), NULL)"
    )


def json_string(text: Sql) -> Sql:
    """Serialise text as an ASCII-only JSON string, with lowercase `\\uxxxx` escapes and `/` unescaped."""
    escape_entries = ", ".join(
        f"{literal(character)}, {literal(escape)}"
        for character, escape in _SHORT_ESCAPES.items()
    )
    code_units = "translate(hex(encode(piece, 'UTF-16BE')), 'ABCDEF', 'abcdef')"
    escaped_char = rf"""CASE WHEN {full_match("piece", _UNESCAPED)} THEN piece
                        WHEN startswith(piece, '{_LONE_SURROGATE_MARKER}') THEN concat(r'\u', lower(right(piece, 4)))
                        ELSE coalesce(map({escape_entries})[piece], regexp_replace({code_units}, '....', r'\\u$0')) END"""
    escaped_text = f"array_join(transform(regexp_extract_all({text}, '(?s){_LONE_SURROGATE_MARKER}....|.', 0), piece -> {escaped_char}), '')"
    return f"""concat('"', IF({full_match(text, f"{_UNESCAPED}*+")}, {text}, {escaped_text}), '"')"""


def json_object(members: Mapping[str, Sql], gap: str = "") -> Sql:
    """Build a JSON object with sorted keys from already serialised values. `gap` follows each colon and comma."""
    parts = []
    for key in sorted(members):
        prefix = f",{gap}" if parts else "{"
        parts += [literal(f"{prefix}{json.dumps(key)}:{gap}"), members[key]]
    return f"concat({', '.join(parts)}, '}}')"


def uuid5_digest(namespace: UUID, name: Sql) -> Sql:
    """Compute the SHA-1 digest for a version 5 UUID. Store it in a column, as `uuid5` references it repeatedly."""
    return f"sha1(concat(X'{namespace.hex}', CAST({name} AS binary)))"


def uuid5(digest: Sql) -> Sql:
    """Format the digest's first 128 bits as a lowercase RFC 4122 UUID, with the version and variant bits set."""
    variant = f"substr('89ab89ab89ab89ab', instr('0123456789abcdef', substr({digest}, 17, 1)), 1)"
    return f"""concat(substr({digest}, 1, 8), '-', substr({digest}, 9, 4), '-5', substr({digest}, 14, 3), '-',
                      {variant}, substr({digest}, 18, 3), '-', substr({digest}, 21, 12))"""
