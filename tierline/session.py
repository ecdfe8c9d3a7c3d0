"""Session settings and the shared work folder.

Jobs that must persist intermediate state (Silver tables, history, quarantine,
stream checkpoints) write below the folder that the cluster names in
``spark.checkpoint.dir``. Only a session that runs in one process may have none: it
gets a fresh folder. On a cluster each machine would write to a disk of its own, so a
session without a shared folder is refused.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall clock for zone-less timestamps and
# adaptive execution (coalescing small shuffles, splitting skewed join keys).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(master: str = "local[*]", app: str = "tierline", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None, driver_memory: str = "16g") -> SparkSession:
    """A session with the recommended settings (used by tests and local runs; on a
    cluster the submitter configures the session)."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.driver.memory"] = driver_memory
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def apply_job_conf(spark: SparkSession) -> None:
    """Session-level settings the jobs depend on for correct results."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")


def work_root(spark: SparkSession) -> str:
    """The shared folder for persisted job state (see module docstring)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc_dir = spark.sparkContext.getCheckpointDir()
        root = sc_dir
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tierline-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder of its own for one job run under the shared work folder."""
    path = f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to the shared work folder and read it back, so that
    later steps neither compute it again nor depend on the executors that made it."""
    path = f"{new_work_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
