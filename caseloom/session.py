"""Session settings and shared locations used by the jobs.

Jobs never pick a machine-local folder of their own: snapshots, quarantine
tables and streaming progress live under ``caseloom.outputDir`` when a
deployment sets one, else under the shared folder the cluster names in
``spark.checkpoint.dir``, else under the session's table warehouse.  Only the
caller that owns the session sets these.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid

from pyspark.sql import SparkSession

from caseloom import config

OUTPUT_DIR_CONF_KEY = "caseloom.outputDir"

# Settings a deployment is expected to apply: AQE re-plans joins and splits
# skewed partitions at runtime, and the session zone is pinned so that
# timestamp-to-date conversions do not depend on the machine running them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def cluster_settings(executor_cores_total: int) -> dict[str, str]:
    """Settings sized for a large cluster reading tens of terabytes.

    Scan splits and post-shuffle partitions target about 256 MB, so a task's
    input fits executor memory with room to sort and spill; the initial
    shuffle width is generous and adaptive execution coalesces it down.  Skew
    handling splits a partition once it is five times the median and above
    512 MB.  Dimension tables broadcast under 64 MB; anything larger is
    joined by shuffle, because Spark checks the size before broadcasting.
    """
    return {
        **RECOMMENDED_CONF,
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
        "spark.sql.shuffle.partitions": str(max(2000, 3 * executor_cores_total)),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(512 * 1024 * 1024),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.parquet.filterPushdown": "true",
    }


def build_session(master: str = "local[*]", app_name: str = "caseloom",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, if one is set."""
    # The context's own folder lies below the setting and is new in every session.
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Shared folder for tables the jobs write.

    ``caseloom.outputDir`` when set, else a folder under the cluster's
    ``spark.checkpoint.dir``, else one under the session's table warehouse
    (``spark.sql.warehouse.dir``), which a cluster also places on shared storage.
    """
    explicit = spark.conf.get(OUTPUT_DIR_CONF_KEY, None)
    if explicit:
        return explicit.rstrip("/")
    shared = checkpoint_dir(spark)
    if shared:
        return shared.rstrip("/") + "/caseloom"
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/caseloom"


def job_folder(spark: SparkSession, job_name: str, source_dir: str) -> str:
    """The folder of a job over one source, the same in every run."""
    source = hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{output_root(spark)}/{job_name}/source-{source}"


def run_folder(spark: SparkSession, job_name: str, source_dir: str) -> str:
    """A fresh folder for one run of a job."""
    return f"{job_folder(spark, job_name, source_dir)}/run-{uuid.uuid4().hex[:12]}"


def as_of(spark: SparkSession) -> _dt.datetime:
    """Reporting instant (UTC): ``caseloom.asOf`` from the session, else the current time."""
    text = spark.conf.get(config.AS_OF_CONF_KEY, None)
    if text:
        return _dt.datetime.fromisoformat(text).replace(tzinfo=None)
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
