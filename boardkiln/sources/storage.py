"""Folder operations on the cluster file system (HDFS, object stores, local), through
Hadoop's FileSystem API as exposed by the Spark session.

Publishing relies on one rule: a version becomes visible by a single rename of a fully
written folder, so readers never see a half-written one.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boardkiln.session import run_folder


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def commit_folder(spark: SparkSession, staged: str, final: str) -> None:
    """Move a fully written folder into place; fails when ``final`` already exists."""
    fs, src = _fs(spark, staged)
    _, dst = _fs(spark, final)
    if fs.exists(dst):
        raise FileExistsError(final)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"could not move {staged} to {final}")


def replace_file(spark: SparkSession, staged: str, final: str) -> None:
    """Put ``staged`` at ``final`` in one rename, replacing an existing file atomically."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src = jvm.org.apache.hadoop.fs.Path(staged)
    dst = jvm.org.apache.hadoop.fs.Path(final)
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(dst.toUri(), conf)
    overwrite = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    gateway = spark.sparkContext._gateway
    opts = gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    opts[0] = overwrite
    fc.mkdir(dst.getParent(), None, True)
    fc.rename(src, dst, opts)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    The rows are computed once for all later uses and survive lost executors.  Spark also
    knows their size in bytes from then on: it broadcasts a small side of a join by
    itself, and splits the hot keys of a join whose sides are both large.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath()) for s in fs.listStatus(p) if s.isFile() and str(s.getPath().getName()).endswith(suffix))


def list_folders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the sub-folders of ``folder`` (not paths)."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this run created itself."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)
