"""Decoding one page-creation event from JSON text, with exact type checks.

``from_json`` with a plain ``StringType`` field silently turns a JSON number
or object into text, so the top-level fields are read as ``VARIANT`` and each
required leaf is checked against its JSON type with ``schema_of_variant``.
Everything stays inside the JVM; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pagestream.functions import times

# The fields of an event that are read; all others are skipped by the parser.
# Integers and the bot flag are typed, so a value of another JSON type marks
# the record corrupt; text fields are variants, so their JSON type can be
# checked (a plain string field would accept a number as its text).
EVENT_JSON_SCHEMA = (
    "meta STRUCT<domain: VARIANT, dt: VARIANT, uri: VARIANT>, page_id BIGINT, page_title VARIANT, "
    "performer STRUCT<user_text: VARIANT, user_id: BIGINT, user_is_bot: BOOLEAN>, _corrupt STRING"
)
# Only JSON proper: the parser would otherwise accept single quotes and NaN.
JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "_corrupt",
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")

REJECT_NOT_TEXT = "not_text"
REJECT_NOT_JSON = "not_json"
REJECT_BAD_FIELD = "bad_field"


def parse_event(text: Column) -> Column:
    """Struct of the event fields plus the ``_corrupt`` marker."""
    return F.from_json(text, EVENT_JSON_SCHEMA, JSON_OPTIONS)


def json_string(v: Column) -> Column:
    """The value if the variant ``v`` is a JSON string, else null."""
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))


def json_integer(v: Column) -> Column:
    """The value if the variant ``v`` is a JSON integer within 64 bits, else null."""
    return F.when(F.schema_of_variant(v).isin(*_INTEGER_TYPES), F.variant_get(v, "$", "bigint"))


def event_fields(parsed: Column) -> dict[str, Column]:
    """Typed event columns from :func:`parse_event` output.

    A column is null when the field is missing or of the wrong JSON type.
    An absent or null user id (anonymous users) becomes 0.
    """
    meta = parsed["meta"]
    performer = parsed["performer"]
    dt = times.parse_iso_utc(json_string(meta["dt"]))
    return {
        "dt": dt,
        "domain": json_string(meta["domain"]),
        "page_id": parsed["page_id"],
        "page_title": json_string(parsed["page_title"]),
        "uri": json_string(meta["uri"]),
        "user_name": json_string(performer["user_text"]),
        "user_id": F.coalesce(performer["user_id"], F.lit(0).cast("bigint")),
        "is_bot": performer["user_is_bot"],
    }


REQUIRED_FIELDS = ["dt", "domain", "page_id", "page_title", "uri", "user_name", "user_id", "is_bot"]


def is_single_value(text: Column) -> Column:
    """Whether ``text`` is one JSON value with nothing after it.

    The parser stops at the end of the first value.  Wrapped in an array the
    text must therefore count as one element, and as a member of an object it
    must leave that object with one key.
    """
    as_element = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    as_member = F.size(F.json_object_keys(F.concat(F.lit('{"e":'), text, F.lit("}")))) == 1
    return F.coalesce(as_element & as_member, F.lit(False))


def _is_one_object(text: Column) -> Column:
    """Strict check, run only on records the typed parse marked corrupt."""
    doc = F.try_parse_json(text)
    return doc.isNotNull() & F.startswith(F.schema_of_variant(doc), F.lit("OBJECT"))


def reject_reason(is_text: Column, parsed: Column, text: Column, fields: dict[str, Column]) -> Column:
    """``not_text``, ``not_json``, ``bad_field`` or null for an accepted event.

    A record the typed parse marks corrupt is either not one JSON object
    (``not_json``) or an object with a field of the wrong type
    (``bad_field``); a second, strict parse tells them apart.
    """
    all_present = F.lit(True)
    for name in REQUIRED_FIELDS:
        all_present = all_present & fields[name].isNotNull()
    corrupt = parsed["_corrupt"].isNotNull()
    return (
        F.when(~F.coalesce(is_text, F.lit(False)), F.lit(REJECT_NOT_TEXT))
        .when(parsed.isNull() | ~is_single_value(text), F.lit(REJECT_NOT_JSON))
        .when(corrupt & ~_is_one_object(text), F.lit(REJECT_NOT_JSON))
        .when(corrupt | ~all_present, F.lit(REJECT_BAD_FIELD))
    )
