"""Stream consumers: batch equals stream, restarts add and lose nothing, start times hold."""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pytest

from aerolog.schema import WIRE_KEYS
from aerolog.sources.stream import RECORD_SCHEMA
from aerolog.streaming import consumers


def _tele(drone, t, identifiable=True, speed=40):
    m = {k: "-1" for k in WIRE_KEYS}
    m.update({"IdDrone": drone, "DroneAltitude": 3, "Speed": speed, "Temperature": 38,
              "ViolationTime": t, "Identifiable": identifiable, "PlateID": "P1"})
    return json.dumps(m, separators=(",", ":"))


def _ticket():
    m = {k: "-1" for k in WIRE_KEYS}
    m.update({"PlateID": "PL9", "SummonsNumber": "8000000001", "ViolationTime": "0101A"})
    return json.dumps(m, separators=(",", ":"))


def _at(h, m=0, s=0, us=0):
    return datetime(2026, 3, 2, h, m, s, us, tzinfo=timezone.utc)


def _land(spark, folder, rows):
    """Append made-up records (seq, key, arrival, payload) as one landing file."""
    data = [(seq, key, ts, bytearray(payload)) for seq, key, ts, payload in rows]
    spark.createDataFrame(data, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


FIRST = [
    (1, "feed-drones", _at(0, 59, 59, 999000), (_tele(1, 10, False) + " " + _tele(1, 20)).encode()),
    (1, "feed-drones", _at(0, 59, 59, 999000), (_tele(1, 10, False) + " " + _tele(1, 20)).encode()),
    (2, "feed-tickets", _at(1), _ticket().encode()),
    (3, "feed-drones", _at(1, 5), b"ping"),
    (4, "feed-drones", _at(1, 6), _tele(2, 30, False).encode("utf-8") + b"\xe9"),
    (5, "feed-drones", _at(1, 7), (_tele(1, 10, False) + " " + _tele(1, 20)).encode()),
]
SECOND = [(6, "feed-drones", _at(2), _tele(3, 40, False, speed=60).encode())]


@pytest.fixture()
def landing(spark, scratch):
    folder = f"{scratch}/landing"
    _land(spark, folder, FIRST)
    return folder


def test_message_table_exactly_once(spark, scratch, landing):
    table, ckpt = f"{scratch}/table", f"{scratch}/ckpt"
    consumers.start_message_table(spark, landing, table, ckpt, available_now=True).awaitTermination()
    first = consumers.read_message_table(spark, table)
    keys = sorted((r.seq, r.msg_index) for r in first.collect())
    assert keys == [(1, 0), (1, 1), (2, 0), (4, 0), (5, 0), (5, 1)]
    consumers.start_message_table(spark, landing, table, ckpt, available_now=True).awaitTermination()
    assert consumers.read_message_table(spark, table).count() == 6
    _land(spark, landing, SECOND)
    consumers.start_message_table(spark, landing, table, ckpt, available_now=True).awaitTermination()
    assert consumers.read_message_table(spark, table).count() == 7
    batch = consumers.typed_record_messages(consumers.distinct_records(spark.read.parquet(landing)))
    assert sorted(map(tuple, batch.collect())) == sorted(map(tuple, consumers.read_message_table(spark, table).collect()))


def test_hourly_archive_restart_and_boundary(spark, scratch, landing):
    archive, ckpt = f"{scratch}/archive", f"{scratch}/ckpt"
    for _ in range(2):
        consumers.start_hourly_archive(spark, landing, archive, ckpt, available_now=True).awaitTermination()
    rows = consumers.read_hourly_archive(spark, archive).collect()
    assert len(rows) == len(FIRST)
    assert {r.hour for r in rows} == {"2026/03/02/00", "2026/03/02/01"}
    assert sorted(bytes(r.value) for r in rows) == sorted(bytes(p) for *_, p in FIRST)


def test_alert_outbox_since_is_kept(spark, scratch, landing):
    outbox, ckpt = f"{scratch}/outbox", f"{scratch}/ckpt"
    since = _at(1)
    consumers.start_alert_outbox(spark, landing, outbox, ckpt, "identifiable = false", "ops@example.com",
                                 since, available_now=True).awaitTermination()
    got = sorted((r.seq, r.msg_index, r.drone_id) for r in spark.read.parquet(outbox).collect())
    assert got == [(4, 0, 2), (5, 0, 1)]
    _land(spark, landing, SECOND)
    consumers.start_alert_outbox(spark, landing, outbox, ckpt, "identifiable = false", "ops@example.com",
                                 None, available_now=True).awaitTermination()
    rows = spark.read.parquet(outbox).collect()
    assert sorted((r.seq, r.msg_index) for r in rows) == [(4, 0), (5, 0), (6, 0)]
    assert len({r.alert_id for r in rows}) == 3 and all(r.recipient == "ops@example.com" for r in rows)
    with pytest.raises(ValueError):
        consumers.start_alert_outbox(spark, landing, outbox, ckpt, "identifiable = false", "x",
                                     _at(0), available_now=True)


def test_reports_survive_restart(spark, scratch, landing):
    report, ckpt = f"{scratch}/report", f"{scratch}/ckpt"
    counts, ckpt2 = f"{scratch}/counts", f"{scratch}/ckpt2"
    for _ in range(2):
        consumers.start_fleet_report(spark, landing, report, ckpt, available_now=True).awaitTermination()
        consumers.start_drone_flight_count(spark, landing, counts, ckpt2, available_now=True).awaitTermination()
    fleet = {r.drone_id: r for r in consumers.read_fleet_report(spark, report).collect()}
    assert {d: r.n_messages for d, r in fleet.items()} == {1: 4, 2: 1}
    flights = {r.drone_id: (r.n_flights, r.n_messages) for r in consumers.read_drone_flight_count(spark, counts).collect()}
    assert flights == {1: (2, 4), 2: (1, 1)}
    _land(spark, landing, SECOND)
    consumers.start_fleet_report(spark, landing, report, ckpt, available_now=True).awaitTermination()
    fleet = {r.drone_id: r.n_messages for r in consumers.read_fleet_report(spark, report).collect()}
    assert fleet == {1: 4, 2: 1, 3: 1}


def test_invalid_utf8_is_replaced(spark):
    df = spark.createDataFrame([(bytearray(b'{"PlateID":"caf\xe9"}'),)], "value binary")
    assert df.select(consumers.payload_text(df.value)).first()[0] == '{"PlateID":"caf�"}'


def test_quarantine_keeps_text_outside_messages(spark, scratch, landing):
    out, ckpt = f"{scratch}/quarantine", f"{scratch}/ckpt"
    for _ in range(2):
        consumers.start_quarantine(spark, landing, out, ckpt, available_now=True).awaitTermination()
    got = sorted((r.seq, r.rejected) for r in spark.read.parquet(out).collect())
    assert got == [(3, "ping"), (4, "�")]


def test_stream_from_latest(spark):
    df = spark.createDataFrame([(1, _at(0, 59)), (2, _at(1))], "seq long, arrival_time timestamp")
    assert [r.seq for r in consumers.stream_from_latest(df, "2026-03-02T01:00:00").collect()] == [2]


def test_archive_feeds_the_archive_jobs(spark, scratch, landing):
    from aerolog.operators import archive as ops
    archive, ckpt = f"{scratch}/archive", f"{scratch}/ckpt"
    consumers.start_hourly_archive(spark, landing, archive, ckpt, available_now=True).awaitTermination()
    objects = consumers.archive_objects(spark, archive)
    msgs = ops.archive_messages(objects)
    # Every delivery is archived, so the redelivered record 1 counts twice here.
    assert msgs.count() == 8
    assert objects.select("object_path").distinct().count() == objects.count() == len(FIRST)
    one_hour = consumers.archive_objects(spark, archive, hour="2026/03/02/00").collect()
    assert len(one_hour) == 2 and all(r.object_path.startswith("2026/03/02/00/record-1-") for r in one_hour)
    hour_df = consumers.archive_objects(spark, archive, hour="2026/03/02/00")
    plan = hour_df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(yyyy" in plan


def test_live_consumer_picks_up_new_files(spark, scratch, landing):
    table, ckpt = f"{scratch}/live", f"{scratch}/ckpt"
    q = consumers.start_message_table(spark, landing, table, ckpt, interval="1 second")
    try:
        q.processAllAvailable()
        assert consumers.read_message_table(spark, table).count() == 6
        _land(spark, landing, SECOND)
        q.processAllAvailable()
        assert consumers.read_message_table(spark, table).count() == 7
    finally:
        q.stop()
    assert not q.isActive


def test_late_records_are_kept_and_redeliveries_are_not(spark, scratch):
    """A first record may arrive days behind the newest; a copy in a later batch adds nothing."""
    landing = f"{scratch}/late"
    day = lambda d: datetime(2026, 3, d, 12, tzinfo=timezone.utc)
    old = (21, "feed-drones", day(8), _tele(7, 80, False).encode())
    new = [(22, "feed-drones", day(11), _tele(7, 90, False).encode())]

    def run():
        consumers.start_message_table(spark, landing, f"{scratch}/t", f"{scratch}/c1", available_now=True).awaitTermination()
        consumers.start_fleet_report(spark, landing, f"{scratch}/r", f"{scratch}/c2", available_now=True).awaitTermination()
        consumers.start_drone_flight_count(spark, landing, f"{scratch}/f", f"{scratch}/c3", available_now=True).awaitTermination()
        consumers.start_alert_outbox(spark, landing, f"{scratch}/o", f"{scratch}/c4", "identifiable = false", "a@example.com",
                                     day(1), available_now=True).awaitTermination()
        return (consumers.read_message_table(spark, f"{scratch}/t").count(),
                consumers.read_fleet_report(spark, f"{scratch}/r").first()["n_messages"],
                consumers.read_drone_flight_count(spark, f"{scratch}/f").first()["n_flights"],
                spark.read.parquet(f"{scratch}/o").count())

    _land(spark, landing, new)
    assert run() == (1, 1, 1, 1)
    _land(spark, landing, [old])
    assert run() == (2, 2, 2, 2)
    _land(spark, landing, [old, *new])
    assert run() == (2, 2, 2, 2)


def test_a_batch_that_runs_again_replaces_its_rows(spark, scratch):
    batch = spark.createDataFrame([(1, "k", _at(3), bytearray(_tele(1, 5).encode()))], RECORD_SCHEMA)
    for _ in range(2):
        consumers.append_new(batch, 4, f"{scratch}/again", consumers.typed_record_messages, consumers.MESSAGE_KEY)
    assert consumers.read_message_table(spark, f"{scratch}/again").count() == 1
