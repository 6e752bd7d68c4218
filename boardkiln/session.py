"""Session settings the library relies on, and the shared work folder.

Options are set on the caller's session at run time, so a job works the same on a
notebook session, a submitted application or a test session.
"""
from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Options every job needs.  Korean code pages are only reachable through the legacy
# charset switch, and undecodable bytes must become U+FFFD (so a file can be judged
# undecodable) instead of failing the whole job.
REQUIRED_CONF = {
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.legacy.codingErrorAction": "true",
    "spark.sql.chunkBase64String.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the options the library depends on to an existing session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The folder for checkpoints and job outputs, which every executor must reach.

    ``spark.checkpoint.dir`` names it.  Where that is unset it is ``/tmp/boardkiln`` on the
    default Hadoop file system: a distributed one on a cluster, the local disk otherwise.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        hadoop = sc._jvm.org.apache.hadoop.fs
        root = hadoop.FileSystem.get(sc._jsc.hadoopConfiguration()).makeQualified(
            hadoop.Path("/tmp/boardkiln")).toString()
        if root.startswith("file:") and not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/boardkiln/{job}/{uuid.uuid4().hex}"
