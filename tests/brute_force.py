"""Plain-Python statements of message rules, for cross-checking the Spark jobs."""

from __future__ import annotations

import json

from contrail.schemas import PAYLOAD_FIELDS
from pyspark.sql import types as T

DECLARED = {n for n, _ in PAYLOAD_FIELDS}
TYPES = dict(PAYLOAD_FIELDS)


class _Dup(Exception):
    pass


def _no_dups(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Dup()
    return dict(pairs)


def _parse_number_kinds(text):
    # Keep integer literals apart from other numbers.
    return json.loads(text, object_pairs_hook=_no_dups,
                      parse_int=lambda s: ("int", int(s)),
                      parse_float=lambda s: ("float", float(s)),
                      parse_constant=lambda s: ("const", s))


def _type_ok(v, dtype) -> bool:
    if v is None:
        return True
    if isinstance(dtype, T.LongType):
        return isinstance(v, tuple) and v[0] == "int" and -2**63 <= v[1] < 2**63
    if isinstance(dtype, T.IntegerType):
        return isinstance(v, tuple) and v[0] == "int" and -2**31 <= v[1] < 2**31
    if isinstance(dtype, T.DoubleType):
        return isinstance(v, tuple) and v[0] in ("int", "float")
    if isinstance(dtype, T.StringType):
        return isinstance(v, str)
    return False


def classify(value: bytes | None) -> tuple[str, str | None]:
    """(kind, reason) of one flight message value."""
    if value is None:
        return "tombstone", None
    try:
        text = bytes(value).decode("utf-8")
        doc = _parse_number_kinds(text)
    except (UnicodeDecodeError, ValueError, _Dup):
        return "dead", "malformed"
    if not isinstance(doc, dict):
        return "dead", "malformed"
    payload = doc.get("payload")
    if not isinstance(payload, dict):
        return "dead", "no_payload"
    if set(payload) != DECLARED:
        return "dead", "drift"
    for name, dtype in TYPES.items():
        if not _type_ok(payload[name], dtype):
            return "dead", "type"
    return "landed", None
