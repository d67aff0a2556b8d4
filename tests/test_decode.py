"""The typed layer: kinds, nulling by kind, and values that do not convert."""

from __future__ import annotations

import json
from pyspark.sql import functions as F

from aerolog.functions.wire import decode_messages
from aerolog.schema import TYPED_NAMES, WIRE_KEYS


# Messages below are made up for the test.


def _telemetry(**over):
    m = {k: "-1" for k in WIRE_KEYS}
    m.update({"IdDrone": 7, "NiveauBatterie": 96, "DroneAltitude": 5, "Speed": 40, "DiscSpace": -1,
              "RegistrationState": "NY", "Temperature": 38, "ViolationTime": 1772445596163,
              "Identifiable": False, "PlateID": "AB1", "ViolationCode": 46, "SummonsNumber": "55",
              "Latitude": 47.5, "Longitude": -1})
    m.update(over)
    return json.dumps(m, separators=(",", ":"))


def _ticket(**over):
    m = {k: "-1" for k in WIRE_KEYS}
    m.update({"RegistrationState": "NY", "ViolationTime": "0752A", "PlateID": "PL1",
              "ViolationCode": "46", "SummonsNumber": "8000000001", "PlateType": "PAS",
              "IssueDate": "03/04/2026", "VehicleMake": " MAKE1 ", "StreetCode1": "0014"})
    m.update(over)
    return json.dumps(m, separators=(",", ":"))


def _decode(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, json string")
    return {r.i: r for r in decode_messages(df, keep=["i"]).collect()}


def test_columns_in_order(spark):
    df = spark.createDataFrame([(_telemetry(),)], "json string")
    assert decode_messages(df).columns == list(TYPED_NAMES)


def test_telemetry_minus_one_is_data(spark):
    r = _decode(spark, [_telemetry()])[0]
    assert r.kind == "telemetry" and r.drone_id == 7
    assert r.disk_free == -1 and r.longitude == -1.0
    df = spark.createDataFrame([(_telemetry(),)], "json string")
    assert decode_messages(df).select(F.unix_millis("event_time")).first()[0] == 1772445596163
    assert r.identifiable is False and r.plate_type is None and r.violation_time_text is None


def test_string_and_number_codes_agree(spark):
    got = _decode(spark, [_telemetry(ViolationCode=46), _telemetry(ViolationCode="46"),
                          _telemetry(DroneAltitude="12")])
    assert got[0].violation_code == 46 and got[1].violation_code == 46
    assert got[2].altitude == 12


def test_whole_numbers_in_any_notation_are_integers(spark):
    number = lambda text, **over: _telemetry(Speed=0, **over).replace('"Speed":0', f'"Speed":{text}')
    got = _decode(spark, [number("12.0"), number("1e1"), number("12.5"), number("1e40"), _ticket(ViolationCode="46.0")])
    assert [got[i].speed for i in range(4)] == [12, 10, None, None]
    assert got[4].violation_code is None


def test_ticket_nulls_drone_fields(spark):
    r = _decode(spark, [_ticket()])[0]
    assert r.kind == "ticket" and r.drone_id is None and r.battery is None
    assert r.event_time is None and r.identifiable is None and r.latitude is None
    assert r.violation_time_text == "0752A" and r.violation_code == 46
    assert r.vehicle_make == " MAKE1 " and r.street_code1 == "0014"


def test_ticket_id_as_number(spark):
    assert _decode(spark, [_ticket(IdDrone=-1)])[0].kind == "ticket"


def test_bad_values_become_null(spark):
    got = _decode(spark, [_telemetry(Speed="fast", ViolationTime="soon", Identifiable="maybe"),
                          _ticket(ViolationCode="0752A"),
                          '{"IdDrone":"x"}', '{"IdDrone":1.5}', "{not json}", "{}",
                          _telemetry(ViolationTime=10 ** 17)])
    assert got[0].speed is None and got[0].event_time is None and got[0].identifiable is None
    assert got[0].altitude == 5
    assert got[1].violation_code is None
    for i in (2, 3, 4, 5):
        assert got[i].kind is None and all(getattr(got[i], c) is None for c in TYPED_NAMES)
    assert got[6].event_time is None


def test_null_predicate_raises_no_alert(spark):
    from aerolog.operators.archive import alert_filter
    df = spark.createDataFrame([(_telemetry(),), (_ticket(),), (_telemetry(Identifiable=True),)], "json string")
    hits = alert_filter(decode_messages(df), "identifiable = false")
    assert [r.kind for r in hits.collect()] == ["telemetry"]
    assert alert_filter(decode_messages(df), F.col("identifiable") == F.lit(False)).count() == 1
