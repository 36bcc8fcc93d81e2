"""File-system lookups through Spark's Hadoop configuration.

Works for any file system Spark can write to (local, HDFS, object stores).
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-directories of ``path`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when a file that readers see, so not below a name that begins with ``_`` or ``.``, is under ``path``."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return False
    depth = p.depth()
    files = fs.listFiles(p, True)
    while files.hasNext():
        names = files.next().getPath().toUri().getPath().split("/")[depth + 1 :]
        if not any(name.startswith(("_", ".")) for name in names):
            return True
    return False


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created in the same run (never a caller's path)."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def has_marker(spark: SparkSession, folder: str, marker: str = "_SUCCESS") -> bool:
    """True when ``folder`` holds the commit marker Spark writes after a successful write job."""
    return exists(spark, f"{folder.rstrip('/')}/{marker}")


def put_marker(spark: SparkSession, folder: str, marker: str = "_SUCCESS") -> None:
    """Add an empty marker file to ``folder``."""
    fs, p = _fs_path(spark, f"{folder.rstrip('/')}/{marker}")
    fs.create(p).close()
