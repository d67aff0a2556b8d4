"""Flights read back from the archive: payload borders, faults per hour, late stream records."""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pytest

from aerolog.operators.archive import archive_records, archived_flights, archived_readings, arrived_readings
from aerolog.operators.flights import flight_log, hourly_flight_faults
from aerolog.operators.ledger import missing_flights
from aerolog.sources.stream import RECORD_SCHEMA
from aerolog.streaming import consumers

RULES = "rule_name string, field string, applies_to string, measure string, low double, high double, high_inclusive boolean"


def _message(drone, time, speed=40, code=7):
    """A made-up message with the keys these tests look at."""
    return json.dumps({"IdDrone": drone, "ViolationTime": time, "Speed": speed, "ViolationCode": code})


def _objects(spark):
    good, bad = f"{_message(1, 10)} {_message(1, 20)}", f"{_message(1, 50)} {_message(1, 60, speed=300)}"
    ticket = _message("-1", "0101A")
    rows = [("2026/03/01/05/a", good + bad + "ping" + ticket), ("2026/03/01/05/a-retry", bad),
            ("2026/03/01/06/b", f"{_message(2, 10, speed=None)}  {_message(3, None)}\n{_message(2, 30)} {{cut"),
            ("2026/03/01/07/c", ticket), ("processing-failed/2026/03/01/05/d", good)]
    return spark.createDataFrame(rows, "object_path string, content string"), good, bad, ticket


def test_archive_records(spark):
    objects, good, bad, ticket = _objects(spark)
    found = sorted((r.hour[-2:], r.key, bytes(r.value).decode()) for r in archive_records(objects, to_hour="2026/03/01/05").collect())
    assert found == sorted([("05", "feed-drones", good), ("05", "feed-drones", bad), ("05", "feed-drones", bad), ("05", "feed-tickets", ticket)])
    assert archive_records(objects, "2026/03/01/06", "2026/03/01/06").count() == 3


def test_hourly_flight_faults(spark):
    readings = archived_readings(_objects(spark)[0])
    rules = spark.createDataFrame([("speed", "speed", "later", "value", 20.0, 80.0, False)], RULES)
    assert sorted(map(tuple, hourly_flight_faults(readings, rules).collect())) == [("2026/03/01/05", 2, 1), ("2026/03/01/06", 2, 0)]
    assert sorted(map(tuple, hourly_flight_faults(readings, rules.limit(0)).collect())) == [("2026/03/01/05", 2, 0), ("2026/03/01/06", 2, 0)]


def test_violation_report_counts_late_records_and_no_redelivery(spark, scratch):
    def land(*records):
        rows = [(seq, "k", datetime(2026, 3, day, tzinfo=timezone.utc), bytearray(text.encode())) for seq, day, text in records]
        spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        consumers.start_violation_report(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt", available_now=True, max_files=1).awaitTermination()

    first = (1, 9, f"{_message(1, 10)} {_message(1, 20, code='7')} {_message(1, 30, code='x')}")
    land(first, (2, 9, _message("-1", "0101A")))
    land(first, (3, 2, _message(1, 10, code=None)))
    found = {(r.arrival_date.day, r.violation_code, r.n_tickets, r.n_telemetry) for r in consumers.read_violation_report(spark, f"{scratch}/out").collect()}
    assert found == {(9, 7, 1, 2), (9, None, 0, 1), (2, None, 0, 1)}


def _reading(drone, time, battery, latitude, longitude):
    """A made-up message with a position."""
    return json.dumps({"IdDrone": drone, "ViolationTime": time, "NiveauBatterie": battery, "Latitude": latitude, "Longitude": longitude})


def test_flight_log(spark):
    quarter = 6371.0 * 3.141592653589793 / 2
    flight = " ".join([_reading(1, 1000, 9, 0.0, 0.0), _reading(2, 1000, 5, 1.0, 1.0), _reading(1, 2000, 7, None, 5.0),
                       _reading(1, 3000, 8, 90.0, 0.0), _reading(1, 4000, 6, 180.0, 0.0), _reading(1, None, 1, 0.0, 0.0)])
    late_copy = f"{_reading(1, 1000, 9, 0.0, 0.0)} {_reading(1, 4000, 4, 180.0, 0.0)}"
    rows = [("2026/03/01/05/a", flight + _reading(1, 9000, None, None, None) + "{}" + _message("-1", "0101A")),
            ("2026/03/02/05/b", late_copy), ("2026/03/02/05/c", ""), ("failed/d", _reading(7, 1, 1, 1.0, 1.0))]
    objects = spark.createDataFrame(rows, "object_path string, content string")
    log = {(r.drone_id, r.start_time.timestamp() % 60): r for r in flight_log(archived_flights(objects)).collect()}
    assert {k: (r.end_time.second, r.n_readings, r.battery_used) for k, r in log.items()} == {
        (1, 1): (4, 4, 5), (2, 1): (1, 1, 0), (1, 9): (9, 1, None)}
    assert log[1, 1].distance_km == pytest.approx(2 * quarter)
    assert log[2, 1].distance_km == log[1, 9].distance_km == 0
    assert flight_log(archived_flights(objects.limit(0))).count() == 0
