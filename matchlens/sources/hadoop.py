"""File system helpers that use Spark's Hadoop client and configuration."""

import re
import uuid
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def escape_glob(location: str) -> str:
    """Escape glob metacharacters in ``location``, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)


def get_qualified_uri(spark: SparkSession, location: str) -> str:
    """Return the absolute, percent-encoded URI of ``location``, resolved against the default file system."""
    filesystem, path = _resolve_path(spark, location)
    return filesystem.makeQualified(path).toUri().toASCIIString().rstrip("/")


def glob(spark: SparkSession, directory: str, pattern: str) -> Iterator[str]:
    """Lazily yield the paths under ``directory`` that match ``pattern``, in descending name order."""
    filesystem, path = _resolve_path(spark, f"{escape_glob(directory)}/{pattern}")
    return (
        status.getPath().toString()
        for status in reversed(filesystem.globStatus(path) or [])
    )


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    filesystem, path = _resolve_path(spark, location)
    return filesystem.exists(path)


def make_folder(spark: SparkSession, directory: str) -> None:
    """Create ``directory`` and any missing parents."""
    filesystem, path = _resolve_path(spark, directory)
    filesystem.mkdirs(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, creating any missing parents."""
    filesystem, path = _resolve_path(spark, target)
    filesystem.mkdirs(path.getParent())
    if not filesystem.rename(_resolve_path(spark, source)[1], path):
        raise OSError(f"could not move {source} to {target}")


def make_empty_file(spark: SparkSession, location: str) -> None:
    """Create an empty file at ``location`` if none exists."""
    filesystem, path = _resolve_path(spark, location)
    filesystem.createNewFile(path)


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory under ``parent``. Only that directory is deleted on application exit."""
    temp_dir = f"{parent}/matchlens-{uuid.uuid4().hex}"
    filesystem, path = _resolve_path(spark, temp_dir)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    return temp_dir
