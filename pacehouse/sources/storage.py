"""Small file operations on the cluster's file system (HDFS, object stores, local).

Used for run manifests, completion markers and a table's current-version
pointer. They go through Hadoop's FileSystem API so that they work wherever
Spark reads and writes tables.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing it (write to a side file, then rename)."""
    jvm = spark.sparkContext._jvm
    fs, p = _fs_and_path(spark, path)
    side = jvm.org.apache.hadoop.fs.Path(path + ".writing")
    out = fs.create(side, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(p):
        fs.delete(p, False)
    if not fs.rename(side, p):
        raise IOError(f"could not publish {path}")


def read_text(spark: SparkSession, path: str) -> str | None:
    jvm = spark.sparkContext._jvm
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        side = jvm.org.apache.hadoop.fs.Path(path + ".writing")
        if not fs.exists(side):
            return None
        p = side
    stream = fs.open(p)
    try:
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))
