"""Session helpers: a local session for tests and scripts, and shared work folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(app_name: str = "tripmart", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured the way the library expects (UTC wall clock, AQE on, UI off)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables and checkpoints.

    It is the folder named by ``spark.checkpoint.dir``. Only a local-mode session
    without that setting gets a fresh temporary folder, so a cluster job never
    writes to one machine's disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="tripmart-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/tripmart/{job}-{uuid.uuid4().hex[:12]}"
