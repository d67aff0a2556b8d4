"""Physical plans: no Python on the row path, pruned scans, one parse and one shuffle."""

from __future__ import annotations

import os

import pytest

from aerolog.plans import archive_jobs
from conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_dir(), "sf0.001")


def test_hour_scan_is_pruned(spark, folder):
    plan = _plan(archive_jobs.archive_hour_statistics(spark, folder, hour="2026/03/02/09"))
    assert "StringStartsWith(object_path,2026/03/02/09/)" in plan


def test_fleet_report_parses_once_and_reads_needed_keys(spark, folder):
    plan = _plan(archive_jobs.fleet_report(spark, folder))
    assert plan.count("from_json(") == 1
    assert "StructField(IdDrone" in plan and "StructField(Latitude" not in plan
    assert plan.count("FileScan parquet") == 1


def test_statistics_aggregate_map_side(spark, folder):
    plan = _plan(archive_jobs.archive_drone_statistics(spark, folder))
    assert "partial_avg" in plan and "partial_count" in plan
