"""File system helpers that resolve each path through the session's Hadoop configuration."""

import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark import SparkContext
from pyspark.sql import SparkSession


def hadoop_path(sc: SparkContext, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    jvm_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(sc._jsc.hadoopConfiguration()), jvm_path


def list_completed_dirs(spark: SparkSession, pattern: str) -> list[str]:
    """List the names of directories that match a glob pattern and contain a ``_SUCCESS`` marker."""
    filesystem, marker_glob = hadoop_path(spark.sparkContext, f"{pattern}/_SUCCESS")
    return [
        marker.getPath().getParent().getName()
        for marker in filesystem.globStatus(marker_glob) or []
    ]


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """List the names of files and directories that match a glob pattern."""
    filesystem, jvm_path = hadoop_path(spark.sparkContext, pattern)
    return [
        status.getPath().getName() for status in filesystem.globStatus(jvm_path) or []
    ]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    filesystem, jvm_path = hadoop_path(spark.sparkContext, path)
    with closing(filesystem.open(jvm_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small new file by writing to a temporary path and renaming it."""
    filesystem, temp_path = hadoop_path(
        spark.sparkContext, f"{path}.{uuid.uuid4().hex}"
    )
    with closing(filesystem.create(temp_path)) as stream:
        stream.write(bytearray(text.encode()))
    if not filesystem.rename(temp_path, hadoop_path(spark.sparkContext, path)[1]):
        raise OSError(f"Could not create {path}")
