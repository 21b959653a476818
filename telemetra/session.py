"""Where jobs keep their tables, logs and stream checkpoints.

Everything a job stores lives under the shared folder that the cluster names in
``spark.checkpoint.dir``; each run takes a fresh, uniquely named subfolder, so
concurrent or repeated runs never touch each other's files.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as set on the session.

    A local session without one gets a new temporary folder; on a cluster the
    setting is required, because executors do not see each other's disks.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="telemetra-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor and the driver can reach"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one job run under the shared root."""
    return f"{shared_root(spark)}/telemetra/{label}-{uuid.uuid4().hex[:12]}"


def use_database(spark: SparkSession, database: str) -> None:
    """Create the database if needed and make it current."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    spark.catalog.setCurrentDatabase(database)


def unique_name(prefix: str) -> str:
    """A catalog-safe name that no other run uses."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


class Workspace:
    """One job run's folder, catalog database and run log.

    Tables are stored under ``root``; names are bound in ``database`` with a
    per-run prefix so that runs never rebind each other's names. A job that is to
    replace its tables at every run gets a fixed ``root`` and ``prefix``.
    """

    def __init__(self, spark: SparkSession, label: str, database: str = "telemetra",
                 root: str | None = None, run_log: str | None = None, prefix: str | None = None):
        self.spark = spark
        self.root = root or new_run_dir(spark, label)
        self.database = database
        self.prefix = prefix or unique_name(label)
        self.run_log = run_log or f"{self.root}/run_log"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def name(self, name: str) -> str:
        return f"{self.prefix}_{name}"

    def table(self, name: str):
        from telemetra.sources.versioned import VersionedTable

        return VersionedTable(self.spark, self.path(name))
