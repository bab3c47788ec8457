"""Message codec: topic bytes <-> decision records.

Decoding casts the bytes to text (no validation, so bad UTF-8 never fails a
job) and parses with the fixed five-field schema in permissive mode: a
message that is not a JSON object still gives one row, with five NULLs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierflow.schema import FIELD_NAMES, PAYLOAD, RECORD_SCHEMA


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_value(value: Column | str) -> Column:
    """Message bytes -> text, byte for byte. NULL stays NULL, empty bytes give ''."""
    return _col(value).cast("string")


# Text after a message that shows whether the message was one whole JSON value: it must come back as the second of
# exactly two. No record carries this uid.
END_UID = "\u0003end of message\u0003"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _as_list(text: Column | str, element: str) -> Column:
    end = F.lit(',{"uid":"' + END_UID.replace("\u0003", "\\u0003") + '"}]')
    return F.from_json(F.concat(F.lit("["), _col(text), end), f"array<{element}>", _STRICT)


def parse_record(text: Column | str) -> Column:
    """JSON text -> struct of the five payload strings.

    Keys match case-sensitively and unknown keys are ignored. A JSON string
    gives its unescaped text, a number its literal text, a boolean
    "true"/"false", an object or array its compact JSON text, and JSON null
    or a missing key NULL. Anything that is not exactly one valid JSON object
    yields NULLs: single quotes, NaN and text after the object are errors.
    """
    parsed = _as_list(text, RECORD_SCHEMA.simpleString())
    whole = (F.size(parsed) == 2) & parsed.getItem(1)["uid"].eqNullSafe(END_UID)
    return F.when(whole, parsed.getItem(0))


def parse_renamed(text: Column | str, names: Mapping[str, Sequence[str]] = FIELD_NAMES) -> Column:
    """The same for messages that name their fields in different ways.

    Each field takes the first of its ``names`` that the message has with a
    value other than JSON null.
    """
    parsed = _as_list(text, "map<string,string>")
    whole = (F.size(parsed) == 2) & parsed.getItem(1)["uid"].eqNullSafe(END_UID)
    fields = [F.coalesce(*[parsed.getItem(0)[k] for k in keys]).alias(field) for field, keys in names.items()]
    return F.when(whole, F.struct(*fields))


def _is_json(text: Column | str) -> Column:
    """Whether the text is exactly one valid JSON value."""
    parsed = _as_list(text, "string")
    end = F.get_json_object(F.element_at(parsed, -1), "$.uid")
    return F.coalesce((F.size(parsed) == 2) & (end == END_UID), F.lit(False))


def _opens_object(text: Column | str) -> Column:
    return _col(text).rlike(r"\A[ \t\n\r]*\{")


def is_json_object(text: Column | str) -> Column:
    """Whether the text is exactly one valid JSON object."""
    return _is_json(text) & _opens_object(text)


def all_payload_null(cols: Sequence[str] = PAYLOAD) -> Column:
    """True when every payload column is NULL (an unusable message)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNull()
    return cond


def unparsed_reason(value: Column | str, text: Column | str) -> Column:
    """Why a message gave no usable field.

    "null" for a NULL value, "empty" for zero bytes, "not_json" when the text
    is not valid JSON, "not_object" for valid JSON that is not an object, and
    "no_fields" for an object without any of the five keys (or only nulls).
    Meant for rows whose parsed payload is all NULL.
    """
    raw = _col(value)
    return (
        F.when(raw.isNull(), F.lit("null"))
        .when(F.length(raw) == 0, F.lit("empty"))
        .when(~_is_json(text), F.lit("not_json"))
        .when(~_opens_object(text), F.lit("not_object"))
        .otherwise(F.lit("no_fields"))
    )


def encode_record(cols: Sequence[str] = PAYLOAD) -> Column:
    """Record -> UTF-8 JSON bytes with every payload key present (NULL as JSON null).

    Reading the bytes back with ``parse_record`` returns the stored strings
    exactly: leading zeros, padding, case, control characters and Unicode form.
    """
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"}).cast("binary")
