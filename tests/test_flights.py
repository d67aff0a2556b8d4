"""Flight steps and rule checks, compared with a brute-force check in plain Python."""

from __future__ import annotations

import os

from aerolog.operators import flights, ledger
from aerolog.sources.tables import read_table
from conftest import data_dir

COLUMNS = ("drone_id flight_id event_time_ms battery altitude speed disk_free temperature latitude "
           "longitude registration_state plate_id violation_code summons_number identifiable").split()
SCHEMA = ("drone_id long, flight_id long, event_time_ms long, battery int, altitude int, speed int, "
          "disk_free int, temperature int, latitude double, longitude double, registration_state string, "
          "plate_id string, violation_code int, summons_number string, identifiable boolean")


# Readings are made up for the test.
def _reading(drone, flight, t, battery, altitude, speed, disk, temp, lat=57.0, lon=8.0):
    return (drone, flight, t, battery, altitude, speed, disk, temp, lat, lon, "NY", "P1", 5, "S1", True)


STEP = 300028
# Two made-up flights: flight 10 with a repeated row, a late row (listed last), an
# impossible speed and a lost step; flight 11 starting part-charged with a NULL altitude.
READINGS = [
    _reading(1, 10, 0, 100, 0, 0, 5000, 0),
    _reading(1, 10, STEP, 98, 2, 40, 4990, 38),
    _reading(1, 10, STEP, 98, 2, 40, 4990, 38),
    _reading(1, 10, 3 * STEP, 94, 9, 150, 4980, 38, 57.5, 8.9),
    _reading(2, 11, 50, 80, 0, 0, 5000, 0),
    _reading(2, 11, 50 + STEP, 78, None, 30, 4999, 38),
    _reading(1, 10, 2 * STEP, 96, 5, 50, 4985, 38),
]


def _rules(spark):
    return read_table(spark, os.path.join(data_dir(), "sf0.001"), "flight_rules")


def test_step_deltas(spark):
    df = spark.createDataFrame(READINGS, SCHEMA)
    got = {(r.flight_id, r.step): r for r in flights.flight_step_deltas(df).collect()}
    assert sorted(got) == [(10, 0), (10, 1), (10, 2), (10, 3), (11, 0), (11, 1)]
    assert got[(10, 2)].event_time_ms == 2 * STEP and got[(10, 2)].d_battery == -2
    assert got[(10, 3)].d_altitude == 4 and got[(10, 3)].d_time_ms == STEP
    assert got[(10, 0)].d_time_ms is None and got[(11, 1)].d_altitude is None


def _brute_force(readings, rules):
    """Counts per (flight, rule) by sorting each flight in Python."""
    by_flight = {}
    for r in set(readings):
        by_flight.setdefault(r[1], []).append(dict(zip(COLUMNS, r)))
    out = {}
    for flight, rows in by_flight.items():
        rows.sort(key=lambda x: x["event_time_ms"])
        for rule in rules:
            checked = broken = 0
            for step, row in enumerate(rows):
                if (rule.applies_to == "first") != (step == 0):
                    continue
                v = row[rule.field]
                if rule.measure == "change":
                    prev = rows[step - 1][rule.field] if step else None
                    v = None if v is None or prev is None else v - prev
                if v is None:
                    continue
                checked += 1
                if v < rule.low or v > rule.high or (v == rule.high and not rule.high_inclusive):
                    broken += 1
            out[(flight, rule.rule_name)] = (checked, broken)
    return out


def test_rule_check_matches_brute_force(spark):
    rules = _rules(spark)
    df = spark.createDataFrame(READINGS, SCHEMA)
    got = {(r.flight_id, r.rule_name): (r.n_checked, r.n_broken)
           for r in flights.flight_rule_check(df, rules).collect()}
    assert got == _brute_force(READINGS, rules.collect())
    assert got[(10, "speed_band")] == (3, 1) and got[(11, "battery_start")] == (1, 1)


def test_violations_add_up_to_counts(spark):
    rules = _rules(spark)
    df = spark.createDataFrame(READINGS, SCHEMA)
    violations = flights.flight_rule_violations(df, rules).collect()
    per = {}
    for v in violations:
        per[(v.flight_id, v.rule_name)] = per.get((v.flight_id, v.rule_name), 0) + 1
    expected = {k: b for k, (_, b) in _brute_force(READINGS, rules.collect()).items() if b}
    assert per == expected
    speed = [v for v in violations if v.rule_name == "speed_band"]
    assert [(v.event_time_ms, v.step, v.measure) for v in speed] == [(3 * STEP, 3, 150.0)]


def test_ledger_is_distinct_and_sorted(spark):
    df = spark.createDataFrame(READINGS, SCHEMA)
    rows = ledger.ledger_sort(ledger.message_ledger(df)).collect()
    assert len(rows) == 6
    texts = [r.json.encode() for r in rows]
    assert texts == sorted(texts)


def test_overflowing_change_is_null(spark):
    # Made-up readings with values at the ends of the integer range.
    rows = [_reading(3, 12, 0, 2147483647, 0, 0, 5000, 0), _reading(3, 12, STEP, -2147483648, 1, 30, 4999, 38)]
    got = flights.flight_step_deltas(spark.createDataFrame(rows, SCHEMA)).orderBy("step").collect()
    assert got[1].d_battery is None and got[1].d_altitude == 1


def test_any_number_of_rules(spark):
    df = spark.createDataFrame(READINGS, SCHEMA)
    rules = _rules(spark)
    assert flights.flight_rule_check(df, rules.limit(0)).collect() == []
    many = spark.createDataFrame([(f"r{i}", "speed", "later", "value", float(i), 1e9, True) for i in range(1001)], rules.schema)
    got = {(r.flight_id, r.rule_name): r.n_broken for r in flights.flight_rule_check(df, many).collect()}
    assert len(got) == 2002 and got[(10, "r0")] == 0 and got[(10, "r45")] == 1 and got[(10, "r1000")] == 3
