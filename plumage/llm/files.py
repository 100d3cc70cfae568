"""Binary files in the shared folders of a cluster, opened from inside tasks."""

from __future__ import annotations

import re

from pyarrow import fs
from pyspark.sql import SparkSession

from plumage.runtime import fresh_dir


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under the cluster's shared folder, with the scheme of its file system."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(fresh_dir(spark, purpose))
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    system.mkdirs(path)
    return system.makeQualified(path).toString()


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path and the path inside it."""
    if re.match(r"\w[\w+.-]+:", path) and not path.startswith("file:"):
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), re.sub(r"^file:/*", "/", path)
