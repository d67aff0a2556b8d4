"""Odd values: invalid JSON, text that only looks like a number, and cells with line breaks."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from aerolog.functions.wire import parse_wire, wire_number
from aerolog.plans import archive_jobs, stream_jobs
from aerolog.schema import WIRE_KEYS
from aerolog.sources import archive as files
from aerolog.sources.stream import RECORD_SCHEMA


@pytest.mark.parametrize("text, number", [
    ("12", 12.0), ("-1.5", -1.5), ("2e3", 2000.0), ("NaN", None), ("Infinity", None), ("12D", None), ("", None), (None, None)])
def test_only_decimal_numbers_count(spark, text, number):
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(wire_number(F.col("v"))).first()[0] == number


@pytest.mark.parametrize("text", ["{'IdDrone':7}", '{"IdDrone":7,"Speed":NaN}'])
def test_invalid_json_gives_no_values(spark, text):
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(parse_wire(F.col("v"), ("IdDrone",)).alias("w")).first()["w"]["IdDrone"] is None


def test_received_messages_compare_text_as_text(spark):
    def message(plate, speed):
        return json.dumps({k: "-1" for k in WIRE_KEYS} | {"IdDrone": 1, "PlateID": plate, "Speed": speed})
    # Made-up messages: four plates that a cast to a number would confuse, and one speed written two ways.
    texts = [message(p, 5) for p in ("12D", "12F", "12", "012")] + [message("12", 5.0)]
    rows = [(i, "k", None, bytearray(t.encode())) for i, t in enumerate(texts)]
    assert stream_jobs.received_messages(spark.createDataFrame(rows, RECORD_SCHEMA)).count() == 4


def test_csv_round_trip(spark, scratch):
    values = ["a\nb", 'say "hi"', "x,y", "back\\slash", 'end\\"', "plain"]
    df = spark.createDataFrame([(v, "z") for v in values], "a string, b string")
    files.csv_export(df, f"{scratch}/csv")
    back = files.csv_string_scan(spark, f"{scratch}/csv", ("a", "b"))
    assert sorted(r.a for r in back.collect()) == sorted(values)


def test_archive_without_messages_gives_an_empty_table(spark, scratch):
    empty = spark.createDataFrame([("2026/03/01/00/x", None, "ping")], "object_path string, last_modified timestamp, content string")
    empty.write.parquet(f"{scratch}/in/archive_objects.parquet")
    assert archive_jobs.archive_message_table(spark, f"{scratch}/in").count() == 0


def test_file_names_with_spaces_match_the_listing(spark, tmp_path):
    hour = tmp_path / "2026/03/01/00"
    hour.mkdir(parents=True)
    (hour / "b obj+1").write_text("{}")
    listed = files.archive_file_list(spark, str(tmp_path)).first()["object_path"]
    assert files.archive_hour_scan(spark, str(tmp_path), "2026/03/01/00").first()["object_path"] == listed == "2026/03/01/00/b obj+1"
