"""Spark session helpers.

Jobs never depend on the session time zone: timestamps are read as
``TIMESTAMP_NTZ`` and hour differences are computed from calendar fields.
The helpers here only build a session for local runs and locate the shared
folder that the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app: str = "favscope", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session tuned for running the jobs: adaptive execution on, UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "16g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors of a running session, so that it need not be installed on them."""
    package = os.path.dirname(os.path.abspath(__file__))
    archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(), "favscope"), "zip", os.path.dirname(package), os.path.basename(package))
    spark.sparkContext.addPyFile(archive)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint folder).

    Jobs that commit tables (snapshots, models, stream checkpoints) default to
    sub-folders of it. Raises when the setting is missing, because a
    machine-local folder is not visible to every executor of a cluster.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(f"{CHECKPOINT_CONF} is not set; jobs that commit tables need a shared folder")
    return root


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, the same from every working directory for a path that is absolute."""
    name = spark._jvm.org.apache.hadoop.fs.Path(path)
    return name.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(name).toString()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder of intermediate results that the caller wrote itself and no longer reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the SparkContext at ``spark.checkpoint.dir`` so ``checkpoint()`` can cut lineage."""
    root = checkpoint_root(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root
