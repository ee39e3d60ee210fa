"""Strict JSON decoding of message payloads with Spark's built-in functions.

``from_json`` alone is too lenient for billing data: it ignores trailing content after the first value, and cannot
distinguish ``"17"`` from ``17`` when values are read as strings. Two preprocessing steps address these problems.

* A space is inserted after every quote that delimits a string. It has no effect after a closing quote. After an opening
  quote it acts as a type tag: a decoded value (a *token*) starts with a space if and only if it was a JSON string.
* The payload is wrapped in an array, followed by an end marker. The marker's key is untagged, so no payload can spoof
  it. If the marker is parsed as the second element, the payload was exactly one value.

Most payloads use the standard producer layout and take a much faster path that extracts their tokens with one regex.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from adtrail.functions.binding import bind
from adtrail.functions.numbers import normalize_float_text
from adtrail.schemas import WIRE_FIELDS

_TAG = " "
_END_MARKER = '{"end":0}'
_STRICT = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# The fast path requires wire fields in order, strings without escapes, and an already normalized revenue.
_FAST_PATH_STRING = r'"([^"\\\x00-\x1f]*+)"'
_FAST_PATH_NUMBERS = {
    "event_timestamp": r"([1-9][0-9]{0,12}+(?:\.[0-9]{1,20}+(?:E9)?)?)",
    "revenue": r"((?:0|[1-9][0-9]{0,5}+)\.(?:0|[0-9]{0,3}[1-9]))",
}
_FAST_PATH_MEMBERS = ", ?".join(
    f'"{name}": ?{_FAST_PATH_NUMBERS.get(name, _FAST_PATH_STRING)}'
    for name in WIRE_FIELDS
)
_FAST_PATH_PAYLOAD = rf"\A\{{{_FAST_PATH_MEMBERS}\}}\z"


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def _tag_strings(payload: Column) -> Column:
    text = payload.cast("string")
    # Rewrite escaped backslashes and quotes as Unicode escapes so that every remaining quote is a string delimiter.
    unicode_escaped = _replace(_replace(text, "\\\\", "\\u005c"), '\\"', "\\u0022")
    return _replace(
        F.when(text.contains("\\"), unicode_escaped).otherwise(text), '"', '"' + _TAG
    )


def _parse_framed(payload: Column, item_type: str) -> Column:
    framed = F.concat(
        F.lit('{"items":['), _tag_strings(payload), F.lit(f",{_END_MARKER}]}}")
    )
    return F.from_json(framed, f"items array<{item_type}>, error string", _STRICT)


def _fast_path_tokens(text: Column) -> Column:
    tags = ("" if name in _FAST_PATH_NUMBERS else _TAG for name in WIRE_FIELDS)
    joined = F.regexp_replace(
        text,
        _FAST_PATH_PAYLOAD,
        '"'.join(f"{tag}${group}" for group, tag in enumerate(tags, 1)),
    )
    return bind(joined, lambda tokens: F.when(tokens != text, F.split(tokens, '"')))


def _normalize_token(token: Column) -> Column:
    """Convert a non-string token to the keyed store's format. String tokens are returned unchanged."""
    return (
        F.when(token.startswith(_TAG), token)
        .when(
            token.startswith("[") | token.startswith("{"),
            _replace(token, '"' + _TAG, '"'),
        )
        .when(token == "true", "True")
        .when(token == "false", "False")
        # The parser quotes numbers that overflow to infinity.
        .otherwise(normalize_float_text(_replace(token, '"', "")))
    )


def _parse_tokens(text: Column) -> Column:
    def extract_tokens(parsed: Column) -> Column:
        value = F.get(parsed["items"], 0)
        marker = F.get(parsed["items"], 1)
        is_object = (
            parsed["error"].isNull() & value.isNotNull() & marker["end"].isNotNull()
        )
        return F.when(
            is_object,
            F.transform(
                F.array(*(value[_TAG + name] for name in WIRE_FIELDS)), _normalize_token
            ),
        )

    fields_ddl = "".join(f"`{_TAG}{name}`: string, " for name in WIRE_FIELDS)
    return bind(_parse_framed(text, f"struct<{fields_ddl}end: string>"), extract_tokens)


def extract_wire_tokens(payload: Column) -> Column:
    """Extract tokens in ``WIRE_FIELDS`` order; null unless the payload is exactly one strict UTF-8 JSON object.

    Missing and null fields yield null tokens. For duplicate keys, the last value is used.
    """
    text = payload.cast("string")
    return F.when(
        F.is_valid_utf8(text), F.coalesce(_fast_path_tokens(text), _parse_tokens(text))
    )


def is_json_value(payload: Column) -> Column:
    """Return whether a payload is exactly one strict JSON value of any type."""

    def is_single_value(parsed: Column) -> Column:
        return parsed["error"].isNull() & F.get(parsed["items"], 1).eqNullSafe(
            _END_MARKER
        )

    return bind(_parse_framed(payload, "string"), is_single_value)


def member_names(payload: Column) -> Column:
    """Return the top-level keys, including duplicates. The payload must be a JSON object."""
    text = payload.cast("string")
    return F.when(text.rlike(_FAST_PATH_PAYLOAD), F.lit(list(WIRE_FIELDS))).otherwise(
        F.json_object_keys(text)
    )


def member_types(payload: Column) -> Column:
    """Return the ``field_name`` and ``json_type`` of each top-level key. The payload must be a JSON object.

    For duplicate keys, only the last occurrence is returned.
    """

    def build_field(name: Column, json_type: Column) -> Column:
        return F.struct(name.alias("field_name"), json_type.alias("json_type"))

    def deduplicate_fields(entries: Column) -> Column:
        deduped = F.filter(
            entries,
            lambda entry, index: F.array_position(entries["key"], entry["key"])
            == index + 1,
        )
        return F.transform(
            deduped,
            lambda entry: build_field(
                as_string(entry["key"]), _json_type(entry["value"])
            ),
        )

    fast_path_fields = (
        build_field(
            F.lit(name), F.lit("number" if name in _FAST_PATH_NUMBERS else "string")
        )
        for name in WIRE_FIELDS
    )
    reversed_entries = F.reverse(
        F.map_entries(F.from_json(_tag_strings(payload), "map<string,string>"))
    )
    is_fast_path = payload.cast("string").rlike(_FAST_PATH_PAYLOAD)
    return F.when(is_fast_path, F.array(*fast_path_fields)).otherwise(
        bind(reversed_entries, deduplicate_fields)
    )


def _json_type(token: Column) -> Column:
    """Return a token's JSON type: ``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object``."""
    return (
        F.when(token.isNull(), "null")
        .when(token.startswith(_TAG), "string")
        .when(token.startswith("["), "array")
        .when(token.startswith("{"), "object")
        .when(token.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def as_string(token: Column) -> Column:
    """Return the content of a JSON string; null for other types."""
    return F.when(token.startswith(_TAG), F.substr(token, F.lit(len(_TAG) + 1)))


def as_number(token: Column) -> Column:
    """Return a JSON number as a double; null for other types."""
    return F.when(~token.startswith(_TAG), token.try_cast("double"))


def as_identifier(token: Column) -> Column:
    """Return a JSON string or integer as a string; null for other values."""
    return as_string(token).when(token.rlike(r"\A-?[0-9]+\z"), token)


def as_text(token: Column) -> Column:
    """Return any non-null value as text: an unchanged string, normalized number, ``True``/``False`` or compact JSON."""
    return as_string(token).otherwise(token)
