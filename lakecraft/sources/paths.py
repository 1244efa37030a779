"""Small Hadoop FileSystem helpers (work on any cluster file system)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def filesystem(spark: SparkSession, path: str):
    """(FileSystem, Path) for ``path`` under the session's Hadoop configuration."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = filesystem(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = filesystem(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Atomically move ``src`` to ``dst`` (creating the parent folder)."""
    fs, s = filesystem(spark, src)
    _, d = filesystem(spark, dst)
    fs.mkdirs(d.getParent())
    return bool(fs.rename(s, d))
