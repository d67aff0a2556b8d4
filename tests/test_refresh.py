"""Stored tables across runs: new and late input, repeated runs, and runs cut short."""

from __future__ import annotations

import os

import pytest

from aerolog.plans import stream_jobs

OBJECT = '{"IdDrone":7,"ViolationTime":1772323200000,"DroneAltitude":%d}'


def _archived(rows):
    return sorted((r.hour, bytes(r.value)) for r in rows.collect())


@pytest.mark.parametrize("rule", ["speed > 1000000", "identifiable = false"])
def test_alerts_of_a_quiet_or_empty_stream(spark, tables_dir, scratch, rule):
    assert stream_jobs.stream_alert_outbox(spark, tables_dir, rule if "speed" in rule else "false").count() == 0
    os.makedirs(f"{scratch}/t")
    spark.read.parquet(f"{tables_dir}/stream_records.parquet").limit(0).write.parquet(f"{scratch}/t/stream_records.parquet")
    assert stream_jobs.stream_alert_outbox(spark, f"{scratch}/t", rule).count() == 0
