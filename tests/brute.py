"""Brute-force, pure-Python statements of what the message codec must return."""

from __future__ import annotations

import json

FIELDS = ("uid", "address", "city", "zipcode", "decision")


class _Literal(str):
    """A JSON number kept as its literal text."""


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def _compact(v) -> str:
    """Compact JSON text, numbers written as they appeared."""
    if isinstance(v, _Literal):
        return str(v)
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return json.dumps(v, ensure_ascii=False)
    if isinstance(v, list):
        return "[" + ",".join(_compact(x) for x in v) + "]"
    return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + _compact(x) for k, x in v.items()) + "}"


def _text(v):
    if v is None:
        return None
    if isinstance(v, _Literal):
        return str(v)
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    return _compact(v)


def parse_message(value: bytes | None):
    """The five fields of one message, or None when the bytes are not valid UTF-8 (left open)."""
    if value is None or len(value) == 0:
        return (None,) * 5
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return None
    try:
        obj = json.loads(text, parse_int=_Literal, parse_float=_Literal, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return (None,) * 5
    if not isinstance(obj, dict):
        return (None,) * 5
    return tuple(_text(obj.get(f)) for f in FIELDS)


def unparsed_reason(value: bytes | None):
    if value is None:
        return "null"
    if len(value) == 0:
        return "empty"
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return None
    try:
        obj = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return "not_json"
    if not isinstance(obj, dict):
        return "not_object"
    return "no_fields"
