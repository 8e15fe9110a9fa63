"""Path utilities that resolve paths as Spark does, using the cluster's Hadoop file system."""

from pyspark.sql import SparkSession

_MARKER = "_FINISHED"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path. Without a scheme, a task would treat it as a local path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def mark_finished(spark: SparkSession, folder: str) -> None:
    """Write a folder's completion marker. Creating an empty file is atomic on every file system."""
    file_system, marker = _resolve_hadoop_path(spark, f"{folder}/{_MARKER}")
    file_system.create(marker, True).close()


def is_finished(spark: SparkSession, folder: str) -> bool:
    file_system, marker = _resolve_hadoop_path(spark, f"{folder}/{_MARKER}")
    return file_system.exists(marker)


def list_finished_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the subfolders that have a completion marker."""
    file_system, pattern = _resolve_hadoop_path(spark, f"{folder}/*/{_MARKER}")
    markers = file_system.globStatus(pattern) or []
    return sorted(marker.getPath().getParent().getName() for marker in markers)


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def delete_owned_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Use only on folders the caller created in this run."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.delete(hadoop_path, True)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
