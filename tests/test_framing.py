"""Cutting concatenated JSON text into messages, and quarantining the rest."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aerolog.functions.framing import explode_messages, rejected_text, split_messages
from aerolog.functions.wire import message_to_json, parse_wire
from aerolog.operators.ledger import flight_pack
from aerolog.operators import archive as ops

# Made-up archive texts: (text, messages cut out, rejected text).
CASES = [
    ('{"a":1}{"a":2} {"a":3}', ['{"a":1}', '{"a":2}', '{"a":3}'], None),
    ('{"a":1}\n{"a":2}', ['{"a":1}', '{"a":2}'], None),
    ('{"a":"x}{y"}{"a":"[[z]]"}', ['{"a":"x}{y"}', '{"a":"[[z]]"}'], None),
    ('{"a":"q\\"}"}', ['{"a":"q\\"}"}'], None),
    ('{"a":1}{"a":"tr', ['{"a":1}'], '{"a":"tr'),
    ('', [], None),
    ('ping{"a":1}null{"a":2}[] \n', ['{"a":1}', '{"a":2}'], 'pingnull{"a":2}[]'.replace('{"a":2}', '')),
    ('{"a":{"b":1}}', ['{"b":1}'], '{"a":}'),
    ('{"a":1} {}', ['{"a":1}', '{}'], None),
]


def test_split_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(CASES)], "i int, t string")
    got = {r.i: (r.m, r.r) for r in df.select("i", split_messages(F.col("t")).alias("m"),
                                               rejected_text(F.col("t")).alias("r")).collect()}
    for i, (_, messages, rejected) in enumerate(CASES):
        assert got[i][0] == messages, CASES[i][0]
        assert got[i][1] == rejected, CASES[i][0]


def test_empty_text_keeps_schema(spark):
    df = spark.createDataFrame([("p", "")], "object_path string, content string")
    out = explode_messages(df, "content")
    assert out.columns == ["object_path", "msg_index", "json"]
    assert out.count() == 0


def test_hour_objects_only(spark):
    rows = [("2026/03/01/07/a", '{"IdDrone":1}'), ("processing-failed/2026/03/01/07/b", '{"IdDrone":2}'),
            ("2026/03/01/07/sub/c", '{"IdDrone":3}'), ("2026/03/01/07/a-retry", '{"IdDrone":1}')]
    df = spark.createDataFrame(rows, "object_path string, content string")
    got = sorted((r.object_path, r.hour, r.msg_index) for r in ops.archive_messages(df).collect())
    assert got == [("2026/03/01/07/a", "2026/03/01/07", 0), ("2026/03/01/07/a-retry", "2026/03/01/07", 0)]


def test_rejected_report(spark):
    rows = [("2026/03/01/07/a", '{"a":1}{"a":"tr'), ("2026/03/01/07/b", '{"a":1}  \n'),
            ("2026/03/01/07/c", "ping")]
    df = spark.createDataFrame(rows, "object_path string, content string")
    got = {r.object_path: r.rejected for r in ops.archive_rejected_text(df).collect()}
    assert got == {"2026/03/01/07/a": '{"a":"tr', "2026/03/01/07/c": "ping"}


text_values = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=30)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(text_values, text_values), min_size=1, max_size=6))
def test_serialise_pack_split_parse_round_trip(spark, pairs):
    """Readings serialised to wire JSON, packed into one flight payload, split and parsed
    give back every value exactly and in time order, whatever the strings hold."""
    rows = [(1, 7, 1000 * i, a, b) for i, (a, b) in enumerate(pairs)]
    readings = spark.createDataFrame(rows, "flight_id long, IdDrone long, ViolationTime long, "
                                           "PlateID string, RegistrationState string")
    msgs = message_to_json(readings).withColumnRenamed("ViolationTime", "event_time_ms")
    packed = flight_pack(msgs.select("flight_id", "event_time_ms", "json"))
    text = packed.select(F.col("value").cast("string").alias("t"))
    out = explode_messages(text, "t").select("msg_index", parse_wire(F.col("json")).alias("w"))
    got = [(r.w.PlateID, r.w.RegistrationState, r.w.IdDrone) for r in out.orderBy("msg_index").collect()]
    assert got == [(a, b, "7") for a, b in pairs]


def test_delivery_lag_survives_impossible_folders(spark):
    from datetime import datetime, timezone
    # Made-up objects: one under a folder naming no real date.
    df = spark.createDataFrame(
        [("2026/13/45/99/x", datetime(2026, 3, 1, tzinfo=timezone.utc), "{}"),
         ("2026/03/01/07/y", datetime(2026, 3, 1, 8, 0, 5, tzinfo=timezone.utc), "{}")],
        "object_path string, last_modified timestamp, content string")
    got = {r.hour: r.max_lag_seconds for r in ops.delivery_lag(df).collect()}
    assert got == {"2026/03/01/07": 5, "2026/13/45/99": None}


def _scan(text: str) -> list[str]:
    """Messages by the definition, scanning left to right: from each '{', read plain
    characters and complete double-quoted strings (backslash escapes one character) up
    to the first unquoted '}'; an unquoted '{' or an unfinished string means no message
    starts at that '{', and the scan moves one character on."""
    out, i, n = [], 0, len(text)
    while i < n:
        if text[i] != "{":
            i += 1
            continue
        j, end = i + 1, None
        while j < n:
            c = text[j]
            if c == "{":
                break
            if c == "}":
                end = j
                break
            if c == '"':
                j += 1
                while j < n and text[j] != '"':
                    j += 2 if text[j] == "\\" else 1
                if j >= n:
                    break
            j += 1
        if end is None:
            i += 1
        else:
            out.append(text[i:end + 1])
            i = end + 1
    return out


def _rest(text: str, messages: list[str]) -> str | None:
    rest, at = "", 0
    for m in messages:
        start = text.index(m, at)
        rest, at = rest + text[at:start], start + len(m)
    text = (rest + text[at:]).strip(" \t\n\x0b\f\r")
    return text or None


framing_text = st.text(alphabet='{}"\\a \n:', max_size=24)


@settings(max_examples=8, deadline=None)
@given(st.lists(framing_text, min_size=40, max_size=40))
def test_framing_matches_the_definition(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: (r.m, r.r) for r in df.select("i", split_messages(F.col("t")).alias("m"),
                                               rejected_text(F.col("t")).alias("r")).collect()}
    for i, text in enumerate(texts):
        expected = _scan(text)
        assert got[i][0] == expected, repr(text)
        assert got[i][1] == _rest(text, expected), repr(text)
