"""Files that tasks write by themselves, on any store that a path or URI names, and tables that are
replaced without a gap."""

from __future__ import annotations

import re

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` and the path within it.

    Plain paths and ``file:`` URIs are shared mounts; ``hdfs:``, ``s3:`` (also ``s3a:``), ``gs:`` and
    ``abfs:`` URIs are reached by pyarrow. Any other scheme raises an error, since a task would
    otherwise write to its own machine.
    """
    if local := re.match(r"file:/*(/.*)", path):
        return fs.LocalFileSystem(), local[1]
    if not re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", path):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def write_version(df: DataFrame, table: str, number: int) -> None:
    """Write ``df`` as version ``number`` of ``table``; readers keep the one before until it is whole."""
    df.write.mode("overwrite").parquet(f"{table}/version={number:012d}")


def read_version(spark: SparkSession, table: str) -> DataFrame:
    """The latest whole version of ``table``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/version=*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    if not found:
        raise FileNotFoundError(f"{table} has no whole version")
    return spark.read.parquet(max(str(f.getPath().getParent()) for f in found))
