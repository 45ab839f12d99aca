"""File and directory utilities for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """Return the JVM ``(FileSystem, Path)`` pair for ``path``."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.isFile(jvm_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so that equivalent paths compare equal."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.makeQualified(jvm_path).toString()


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a directory's entries, or an empty list if it does not exist."""
    file_system, jvm_path = hadoop_path(spark, path)
    if not file_system.exists(jvm_path):
        return []
    return [status.getPath().getName() for status in file_system.listStatus(jvm_path)]


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. Raise ``OSError`` if ``new_path`` already exists or the rename fails."""
    file_system, jvm_path = hadoop_path(spark, path)
    if exists(spark, new_path) or not file_system.rename(
        jvm_path, hadoop_path(spark, new_path)[1]
    ):
        raise OSError(f"could not rename {path} to {new_path}")
