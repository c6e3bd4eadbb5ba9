"""Marker file, directory listing and path utilities for any file system that Spark can write to."""

from __future__ import annotations

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def set_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and any missing parent directories."""
    hadoop_path, file_system = resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path).close()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    hadoop_path, file_system = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files in a directory."""
    hadoop_path, file_system = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def list_markers(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    hadoop_path, file_system = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        path.rpartition("/")[2]
        for path in _extract_paths(spark, file_system.listStatus(hadoop_path))
    )


def list_files(spark: SparkSession, path: str) -> tuple[str, list[str]]:
    """Return a directory's fully qualified path and the relative paths of all its leaf entries, including hidden ones.

    For a single file, return its parent directory and its name.
    """
    hadoop_path, file_system = resolve_hadoop_path(spark, path)
    status = file_system.getFileStatus(hadoop_path)
    if status.isFile():
        return status.getPath().getParent().toString(), [hadoop_path.getName()]
    folder, relative_paths = status.getPath().toString().rstrip("/"), []
    pattern = f"{escape_glob(folder)}/*"
    while matches := _extract_paths(
        spark, file_system.globStatus(resolve_hadoop_path(spark, pattern)[0])
    ):
        relative_paths += [entry[len(folder) + 1 :] for entry in matches]
        pattern += "/*"
    return folder, sorted(
        set(relative_paths) - {entry.rpartition("/")[0] for entry in relative_paths}
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def path_depth(spark: SparkSession, path: str) -> int:
    """Return the number of path components below the file system root."""
    hadoop_path, file_system = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).depth()


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `Path` and `FileSystem` for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )


def _extract_paths(spark: SparkSession, statuses: JavaObject) -> list[str]:
    """Return the paths in a `FileStatus` array, fetched as one string to avoid a JVM round trip per path."""
    java = spark._jvm.java
    apache = spark._jvm.org.apache
    size = len(statuses)
    paths = spark.sparkContext._gateway.new_array(java.lang.Object, size)
    java.lang.System.arraycopy(
        apache.hadoop.fs.FileUtil.stat2Paths(statuses), 0, paths, 0, size
    )
    return (
        apache.commons.lang3.StringUtils.joinWith("\0", paths).split("\0")
        if size
        else []
    )
