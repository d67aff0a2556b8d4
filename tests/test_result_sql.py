"""Every job with result SQL returns exactly the SQL's rows (DuckDB over the same tables)."""

from __future__ import annotations

import os

import pytest

from aerolog.plans import archive_jobs, flight_jobs
from conftest import data_dir, duck_over
from helpers import normalize


def _folders():
    root = data_dir()
    return [f for f in (os.path.join(root, "sf0.001"), os.path.join(root, "odd")) if os.path.isdir(f)]


@pytest.mark.parametrize("folder", _folders(), ids=os.path.basename)
def test_flight_log_matches_result_sql(spark, folder):
    found = sorted(tuple(map(normalize, r)) for r in flight_jobs.flight_log(spark, folder).collect())
    expected = sorted(tuple(map(normalize, r)) for r in duck_over(folder).sql(flight_jobs.FLIGHT_LOG_SQL).fetchall())
    assert found and [r[:-1] for r in found] == [r[:-1] for r in expected]
    assert [r[-1] for r in found] == pytest.approx([r[-1] for r in expected], abs=1e-6)


def test_result_preview_order(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    ids = [r.drone_id for r in archive_jobs.result_preview(spark, folder, n=5).collect()]
    assert ids == sorted(ids) and len(ids) <= 5
