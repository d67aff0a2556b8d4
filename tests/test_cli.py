"""The command-line runner."""

from __future__ import annotations

import os

from aerolog.__main__ import main
from conftest import data_dir


def test_runner_writes_a_result(spark, scratch):
    out = os.path.join(scratch, "report")
    main(["fleet_report", os.path.join(data_dir(), "sf0.001"), "--out", out])
    assert spark.read.parquet(out).columns == ["drone_id", "n_messages", "avg_altitude", "avg_speed",
                                               "avg_temperature"]


def test_runner_passes_parameters(spark, scratch):
    out = os.path.join(scratch, "preview")
    main(["result_preview", os.path.join(data_dir(), "sf0.01"), "--set", "n=3", "--out", out])
    assert spark.read.parquet(out).count() == 3
