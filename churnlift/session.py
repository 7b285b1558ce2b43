"""Session settings and the shared work folder of a job."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings a job relies on: UTC session time, AQE for runtime re-planning and skew splits.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "churnlift",
                  shuffle_partitions: int = 8, extra: dict | None = None,
                  driver_memory: str = "8g") -> SparkSession:
    """Creates or returns a session with the recommended settings.

    In local mode the driver JVM is also the only executor, so its heap is
    the one memory setting that matters; it only takes effect at JVM start.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    if master.startswith("local"):
        builder = builder.config("spark.driver.memory", driver_memory)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach.  Only a
    local session without the setting gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        root = tempfile.mkdtemp(prefix="churnlift-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fixed sub-folder of the checkpoint root for the named job's outputs.

    Reruns of the same job reuse it, so they overwrite instead of piling up.
    """
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/churnlift/{name}"


def job_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """The job's work folder for one input folder; reruns overwrite it."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return join_path(work_dir(spark, job), tag)


def join_path(base: str, *parts: str) -> str:
    """Joins path parts with '/', keeping URIs such as hdfs:// or s3a:// intact."""
    out = base.rstrip("/")
    for part in parts:
        out = f"{out}/{part.strip('/')}"
    return out


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def local_exists(path: str) -> bool:
    return os.path.exists(path[len("file:"):] if path.startswith("file:") else path)
