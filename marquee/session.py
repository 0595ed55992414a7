"""Session settings and shared work folders.

Reports compare money exactly and bucket timestamps into calendar periods, so every
session pins UTC and ANSI mode. Jobs that write results take a fresh folder under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``); nothing is written to a
machine-local temporary folder unless the session runs in local mode and names none.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    # streams remember every id seen, which outgrows an executor's heap
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app: str = "marquee",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Apply the SQL settings to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    Read from the session. Only a local-mode session that names none gets a fresh
    folder of its own, because there every task runs on the same machine.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            sc.setCheckpointDir(folder)
            folder = sc.getCheckpointDir() or folder
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="marquee-"))
        folder = sc.getCheckpointDir()
    return folder


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of a job, under the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/runs/{job}-{uuid.uuid4().hex[:12]}"
