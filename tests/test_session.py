"""The shared folder outputs and checkpoints go to."""

from __future__ import annotations

from aerolog.session import job_folder, shared_root


def test_outputs_go_under_the_checkpoint_folder(spark):
    root = shared_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = job_folder(spark, "job"), job_folder(spark, "job")
    assert a != b and a.startswith(f"{root}/aerolog/job-") and b.startswith(f"{root}/aerolog/job-")
