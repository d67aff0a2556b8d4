"""What jobs leave behind: tables written by hour, appended landings, guarded exports,
and stream sinks that a restart leaves unchanged."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException

from aerolog.plans import archive_jobs, stream_jobs
from conftest import data_dir


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_dir(), "sf0.01")


def test_message_table_is_partitioned_by_hour(spark, folder, scratch):
    out = os.path.join(scratch, "typed")
    df = archive_jobs.archive_message_table(spark, folder, out=out)
    hours = {r.hour for r in df.select("hour").distinct().collect()}
    folders = {name for name in os.listdir(out) if name.startswith("hour=")}
    assert len(folders) == len(hours) > 1
    quarantined = spark.read.parquet(out + "_quarantine").collect()
    assert {r.object_path for r in quarantined} == {
        r.object_path for r in archive_jobs.archive_rejected_text(spark, folder).collect()}
    with pytest.raises(AnalysisException):
        archive_jobs.archive_message_table(spark, folder, out=out)


def test_csv_export_guards_its_target(spark, folder, scratch):
    target = os.path.join(scratch, "export")
    rows = archive_jobs.archive_hour_csv_export(spark, folder, target=target).count()
    with pytest.raises(AnalysisException):
        archive_jobs.archive_hour_csv_export(spark, folder, target=target)
    assert archive_jobs.archive_hour_csv_export(spark, folder, target=target, mode="overwrite").count() == rows
    with open(next(os.path.join(target, f) for f in sorted(os.listdir(target)) if f.endswith(".csv")),
              encoding="utf-8") as f:
        assert f.readline().startswith("IdDrone,NiveauBatterie,DroneAltitude,")


def test_stream_jobs_rerun_on_their_checkpoint(spark, folder, scratch):
    for job in (stream_jobs.stream_message_table, stream_jobs.stream_hourly_archive,
                stream_jobs.stream_alert_outbox, stream_jobs.stream_fleet_report):
        out = os.path.join(scratch, job.__name__)
        first = sorted(map(tuple, job(spark, folder, out=out).collect()))
        again = sorted(map(tuple, job(spark, folder, out=out).collect()))
        assert first == again and first, job.__name__


def _json_kind(value):
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int):
        return "bigint"
    if isinstance(value, float):
        return "double"
    if value is None:
        return None
    return "string"


def test_schema_inference_matches_brute_force(spark, folder):
    """Keys and types Spark infers equal a plain-Python inference over the same messages:
    a key whose JSON type differs between messages becomes a string, ints and doubles
    together a double."""
    import json
    messages = [r.json for r in archive_jobs.archive_messages(spark, folder).select("json").collect()]
    kinds: dict[str, set] = {}
    corrupt = 0
    for text in messages:
        try:
            obj = json.loads(text)
        except ValueError:
            corrupt += 1
            continue
        for k, v in obj.items():
            kinds.setdefault(k, set()).add(_json_kind(v))
    expected = {}
    for k, ks in kinds.items():
        ks.discard(None)
        if not ks:
            expected[k] = "string"
        elif len(ks) == 1:
            expected[k] = ks.pop()
        elif ks == {"bigint", "double"}:
            expected[k] = "double"
        else:
            expected[k] = "string"
    inferred = archive_jobs.archive_schema_infer(spark, folder)
    got = {f.name: f.dataType.simpleString() for f in inferred.schema.fields if f.name != "_corrupt_record"}
    assert got == expected
    assert inferred.count() == len(messages)
    fields = {r.column_name: r.data_type for r in archive_jobs.inferred_schema_fields(spark, folder).collect()}
    assert {k: v for k, v in fields.items() if k != "_corrupt_record"} == expected


def test_messages_job_quarantines(spark, folder, scratch):
    q = os.path.join(scratch, "quarantine")
    n = archive_jobs.archive_messages(spark, folder, quarantine=q).count()
    assert n > 0 and spark.read.parquet(q).count() == archive_jobs.archive_rejected_text(spark, folder).count()
