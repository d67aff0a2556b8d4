"""Per-drone statistics on a hand-checkable feed of five telemetry messages and two tickets."""

from __future__ import annotations

import json

import pytest

from aerolog.functions.wire import decode_messages
from aerolog.operators import stats
from aerolog.schema import WIRE_KEYS


def _msg(drone, altitude, speed, temperature):
    m = {k: "-1" for k in WIRE_KEYS}
    m.update({"IdDrone": drone, "DroneAltitude": altitude, "Speed": speed, "Temperature": temperature})
    return json.dumps(m)


@pytest.fixture()
def feed(spark):
    # Seven made-up messages: two drones, two tickets and one with no usable id.
    texts = [_msg(1, 0, 0, 0), _msg(1, 3, 30, 38), _msg(1, 6, 60, 38), _msg(2, 0, 0, 0), _msg(2, 3, 50, 38),
             json.dumps({k: "-1" for k in WIRE_KEYS}), json.dumps({k: "-1" for k in WIRE_KEYS}),
             '{"IdDrone":"x","DroneAltitude":"high"}']
    return spark.createDataFrame([(t,) for t in texts], "json string")


def test_wire_statistics_keep_tickets(feed):
    got = {r.drone_id: r for r in stats.drone_statistics(feed).collect()}
    assert set(got) == {1, 2, -1, None}
    assert (got[1].n_messages, got[1].avg_altitude, got[1].avg_speed) == (3, 3.0, 30.0)
    assert got[1].avg_temperature == pytest.approx(76 / 3)
    assert (got[2].n_messages, got[2].avg_altitude, got[2].avg_speed, got[2].avg_temperature) == (2, 1.5, 25.0, 19.0)
    assert (got[-1].n_messages, got[-1].avg_altitude, got[-1].avg_speed, got[-1].avg_temperature) == (2, -1.0, -1.0, -1.0)
    assert got[None].n_messages == 1 and got[None].avg_altitude is None


def test_six_results_are_projections(feed):
    results = stats.drone_views(stats.drone_statistics(feed))
    assert list(results) == ["message_count", "avg_altitude", "avg_temperature_speed", "avg_speed",
                             "avg_temperature", "avg_altitude_speed"]
    assert results["avg_temperature_speed"].columns == ["drone_id", "avg_temperature", "avg_speed"]
    assert {r.drone_id: r.n_messages for r in results["message_count"].collect()}[1] == 3
    assert {r.drone_id: r.avg_speed for r in stats.drone_avg_speed(feed).collect()}[2] == 25.0


def test_fleet_report_real_drones_only(feed):
    report = {r.drone_id: r for r in stats.fleet_report(decode_messages(feed)).collect()}
    assert set(report) == {1, 2}
    assert report[2].avg_temperature == 19.0


def test_preview_order_and_size(spark):
    df = spark.createDataFrame([(i, i * 2) for i in (5, 3, 9, 1, 7)], "drone_id long, n long")
    assert [r.drone_id for r in stats.result_preview(df, "drone_id", 3).collect()] == [1, 3, 5]
    assert stats.result_preview(df, "drone_id", 20).count() == 5
