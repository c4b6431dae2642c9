"""Files of our own formats in the session's shared folder, opened from tasks."""

from __future__ import annotations

from pyspark.sql import SparkSession

from transitlake.runtime import work_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A new folder that every executor can reach, as a URI or a path."""
    path = work_dir(spark, name)
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    return path


def store_of(path: str):
    """The store that holds a path, and the path within it: local or mounted, HDFS, or an object store."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(path)
