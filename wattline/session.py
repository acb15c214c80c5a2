"""Session construction and shared settings."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock (all stored times are zone-less), AQE for runtime
# re-planning (partition coalescing, skew-join splitting, broadcast conversion) and no web UI.
# The pre-shuffle top-1 of ranking windows is off: vintages of one (plant, time) arrive in
# different files, so a map-side sort of every row before the shuffle removes almost nothing
# and made vintage selection 2.5x slower.
DEFAULT_CONF = {
    "spark.sql.optimizer.windowGroupLimitThreshold": "-1",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "wattline", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Jobs that cut lineage or keep streaming state write below it. It must be set by whoever
    owns the cluster; tests set their own.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return value


def output_dir(spark: SparkSession) -> str:
    """Root for tables and exports written by the jobs: ``spark.wattline.output.dir`` when set,
    else a folder below the shared checkpoint folder, else below the SQL warehouse folder."""
    value = spark.conf.get("spark.wattline.output.dir", None)
    if value:
        return value.rstrip("/")
    chk = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    base = chk or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/wattline-output"


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below :func:`output_dir`."""
    import uuid

    return f"{output_dir(spark)}/{job}/{uuid.uuid4().hex}"
