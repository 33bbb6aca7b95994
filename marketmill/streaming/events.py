"""Serialization and validation of order event messages.

An event's ID is derived from its other fields, so publishing the same event twice yields the same ID.
This lets consumers distinguish duplicates from corrections and detect corrupted messages.
"""

import json
import re
from uuid import NAMESPACE_URL

from pyspark.sql import DataFrame

from marketmill.functions.json_text import (
    is_json,
    json_members,
    json_object,
    json_string,
    mark_lone_surrogates,
    uuid5,
    uuid5_digest,
    variant_integer,
    variant_text,
    replace_surrogate_markers,
)
from marketmill.functions.sql import (
    Sql,
    is_one_of,
    literal,
    named,
    with_pushdown_barrier,
    with_named,
)
from marketmill.functions.text import full_match
from marketmill.functions.times import iso_text, parse_iso_time
from marketmill.model import (
    APPROVAL_TS,
    CARRIER_TS,
    DELIVERY_TS,
    PURCHASE_TS,
    REVIEW_ANSWER_TS,
)

SCHEMA_VERSION = 1
TIMESTAMP_BASIS = "source_local"
MAX_TEXT_LENGTH = 128

# Maps each event type to the batch table column that provides its event time.
EVENT_TYPES = {
    "order_created": PURCHASE_TS,
    "order_approved": APPROVAL_TS,
    "order_shipped": CARRIER_TS,
    "order_delivered": DELIVERY_TS,
    "review_submitted": REVIEW_ANSWER_TS,
}

_FREE_TEXT_FIELDS = ("event_id", "order_id", "customer_id", "timestamp")
_STRING_FIELDS = ("event_type", "timestamp_basis", *_FREE_TEXT_FIELDS)
EVENT_FIELDS = ("schema_version", *_STRING_FIELDS)

# The payload layout written by `serialize_events`, with `@` for each string value. Nearly all messages match it.
_CANONICAL_JSON_TEMPLATE = json.dumps(
    {"schema_version": SCHEMA_VERSION, **dict.fromkeys(_STRING_FIELDS, "@")},
    sort_keys=True,
)
_PAYLOAD_TEXT = "try_validate_utf8(string(payload))"


def serialize_events(events: DataFrame) -> DataFrame:
    """Serialize `order_id`, `customer_id`, `event_type` and `occurred_at` into `message_key` and `payload`."""
    hashed = with_named(
        with_named(events, timestamp=iso_text("occurred_at")), digest=_event_id_digest()
    )
    payload = json_object(
        {**_identity_json_fields(), "event_id": _quote(uuid5("digest"))}, gap=" "
    )
    return with_pushdown_barrier(
        hashed.select(
            *named(message_key="binary(order_id)", payload=f"binary({payload})")
        ),
        ["payload"],
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add the `EVENT_FIELDS`, `occurred_at`, and a rejection `reason` that is null for valid messages.

    The reason names the first validation rule that fails. Malformed payloads never raise an error.
    """
    decoded = with_named(
        _parse_payload(messages),
        occurred_at=parse_iso_time("timestamp"),
        digest=_event_id_digest(),
    )
    expected_fields = f"array({', '.join(map(literal, sorted(EVENT_FIELDS)))})"
    rules = {
        "json": f"pieces IS NOT NULL OR members IS NOT NULL OR {is_json(_PAYLOAD_TEXT)}",
        "fields": f"pieces IS NOT NULL OR sort_array(coalesce(map_keys(members), map_keys(loose))) = {expected_fields}",
        "version": f"schema_version = {SCHEMA_VERSION}",
        "type": f"{is_one_of('event_type', EVENT_TYPES)} AND timestamp_basis = '{TIMESTAMP_BASIS}'",
        "value": " AND ".join(map(_has_allowed_length, _FREE_TEXT_FIELDS)),
        "timestamp": "occurred_at IS NOT NULL",
        "id": f"event_id = {uuid5('digest')}",
        "key": "message_key = binary(order_id)",
    }
    when_clauses = " ".join(
        f"WHEN ({rule}) IS NOT TRUE THEN '{reason}'" for reason, rule in rules.items()
    )
    validated = with_named(
        decoded,
        reason=f"CASE {when_clauses} END",
        customer_id=replace_surrogate_markers("customer_id"),
    )
    return with_pushdown_barrier(
        validated.drop("pieces", "members", "loose", "digest"),
        [*EVENT_FIELDS, "occurred_at", "reason"],
    )


def accepted(messages: DataFrame) -> DataFrame:
    """Return valid messages with their parsed event fields, including duplicates."""
    return validate_messages(messages).filter("reason IS NULL")


def _parse_payload(messages: DataFrame) -> DataFrame:
    """Parse the payload into `EVENT_FIELDS` columns. Missing or wrongly typed fields are null.

    Canonical payloads without escape sequences are split on quotes into `pieces`. This is several times
    cheaper than the JSON parser, which parses all other payloads into `members`. An object with a value that
    VARIANT cannot represent is parsed as strings into `loose`, used only to find the first failing rule.
    """
    is_canonical = full_match(
        "string(payload)",
        re.escape(_CANONICAL_JSON_TEMPLATE).replace("@", r"[\w.:-]*+"),
    )
    tokenized = with_named(
        messages, pieces=f"""IF({is_canonical}, split(string(payload), '"'), NULL)"""
    )
    parsed = with_named(
        tokenized,
        members=f"IF(pieces IS NULL, {json_members(mark_lone_surrogates(_PAYLOAD_TEXT))}, NULL)",
    )
    fallback_members = f"IF(pieces IS NULL AND members IS NULL, {json_members(_PAYLOAD_TEXT, 'string')}, NULL)"
    fallback_version = (
        f"from_json({_PAYLOAD_TEXT}, 'schema_version variant').schema_version"
    )
    parsed = with_named(
        with_named(parsed, loose=fallback_members),
        version=f"nvl2(loose, {fallback_version}, members.schema_version)",
    )
    value_indices = {
        name: _CANONICAL_JSON_TEMPLATE.split('"').index(name) + 2
        for name in _STRING_FIELDS
    }
    coalesce_args = {
        name: f"pieces[{index}], {variant_text(f'members.{name}')}"
        for name, index in value_indices.items()
    }
    return with_named(
        parsed,
        schema_version=f"nvl2(pieces, {SCHEMA_VERSION}, {variant_integer('version')})",
        **{
            name: f"coalesce({args}{'' if name in _FREE_TEXT_FIELDS else f', loose.{name}'})"
            for name, args in coalesce_args.items()
        },
    ).drop("version")


def _has_allowed_length(text: Sql) -> Sql:
    return f"length({replace_surrogate_markers(text)}) BETWEEN 1 AND {MAX_TEXT_LENGTH}"


def _event_id_digest() -> Sql:
    return uuid5_digest(NAMESPACE_URL, json_object(_identity_json_fields()))


def _identity_json_fields() -> dict[str, Sql]:
    """Return JSON-encoding expressions for all fields but the event ID. Valid types and timestamps need no escaping."""
    return {
        "schema_version": f"'{SCHEMA_VERSION}'",
        "event_type": _quote("event_type"),
        "order_id": json_string("order_id"),
        "customer_id": json_string("customer_id"),
        "timestamp": _quote("timestamp"),
        "timestamp_basis": _quote(literal(TIMESTAMP_BASIS)),
    }


def _quote(text: Sql) -> Sql:
    return f"""concat('"', {text}, '"')"""
