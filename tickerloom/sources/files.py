"""File utilities built on the Hadoop FileSystem API, so they work with any location Spark can write to."""

import os

from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    """Append the path segments ``names`` to ``folder``, which may be a URI."""
    return "/".join([folder.rstrip("/"), *names])


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def get_modification_time(spark: SparkSession, path: str) -> int:
    """Return the file's last modification time in epoch milliseconds."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).getModificationTime()


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme of the file system Spark resolves it to."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def resolve_arrow_path(qualified_path: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for use in Python tasks, which cannot access the Hadoop API."""
    scheme, _, remainder = qualified_path.partition(":")
    if scheme == "file":
        return LocalFileSystem(), os.path.normpath(remainder)
    # Hadoop uses the s3a scheme for S3, while Arrow uses s3.
    return FileSystem.from_uri(f"s3:{remainder}" if scheme == "s3a" else qualified_path)


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the entries directly in ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
