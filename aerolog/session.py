"""Session settings and the shared folder jobs write their outputs and checkpoints to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC for all hour folders and epoch conversions, AQE so
# shuffle partitions coalesce and skewed partitions split at run time.
SESSION_DEFAULTS: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "aerolog",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Outputs, stream checkpoints and lineage cuts all go under it, so they survive the
    loss of any executor. Only a local-mode session without the setting gets a private
    folder of its own, which is then registered as its checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context = spark.sparkContext
    except Exception:
        context = None
    if not root and context is not None:
        root = context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if context is None or not context.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="aerolog-")
    context.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def job_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run of the job ``name``."""
    return f"{shared_root(spark)}/aerolog/{name}-{uuid.uuid4().hex[:12]}"
