"""Comparing Spark results with expected rows, ignoring row order."""

from __future__ import annotations

import json
import math
from datetime import datetime


def _json_value(text: str):
    decoder = json.JSONDecoder(object_pairs_hook=lambda pairs: tuple(
        (k, round(v, 9) if isinstance(v, float) else v) for k, v in pairs))
    out, i, text = [], 0, text.strip()
    while i < len(text):
        obj, i = decoder.raw_decode(text, i)
        out.append(obj)
        while i < len(text) and text[i] == " ":
            i += 1
    return tuple(out)


def normalize(value):
    """A comparable form: floats rounded, times naive UTC, JSON text parsed."""
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (bytes, bytearray, memoryview)):
        value = bytes(value)
        try:
            return ("json", _json_value(value.decode("utf-8")))
        except ValueError:
            return value
    if isinstance(value, datetime) and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    if isinstance(value, str) and value.startswith("{"):
        try:
            return ("json", _json_value(value))
        except ValueError:
            return value
    return value


def rows_of(records) -> list[tuple]:
    return sorted((tuple(normalize(v) for v in r) for r in records),
                  key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same_rows(actual, expected) -> None:
    a, e = rows_of(actual), rows_of(expected)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    if a != e:
        only_a = [r for r in a if r not in e][:3]
        only_e = [r for r in e if r not in a][:3]
        raise AssertionError(f"rows differ; unexpected {only_a}; missing {only_e}")
