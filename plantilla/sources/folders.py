"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import re
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_WILDCARD = re.compile(r"[\\*?\[\]{}]")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def glob(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """Return the sorted paths under `base_dir` that match `pattern`, relative to `base_dir`.

    Glob characters in `base_dir` are escaped and matched literally.
    """
    escaped_dir = _WILDCARD.sub(r"\\\g<0>", base_dir)
    file_system, hadoop_path = _resolve_hadoop_path(spark, f"{escaped_dir}/{pattern}")
    depth = pattern.count("/") + 1
    # Concatenate the paths in the JVM, since a Py4J call per path would cost more than the listing.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.globStatus(hadoop_path)
    )
    if not paths:
        return []
    matches = getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
    return sorted("/".join(match.split("/")[-depth:]) for match in matches.split("\n"))


def create_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Create a small file, failing if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, source_path: str, target_path: str) -> None:
    """Move a file or directory, creating parent directories. `target_path` must not exist."""
    file_system, hadoop_source = _resolve_hadoop_path(spark, source_path)
    _, hadoop_target = _resolve_hadoop_path(spark, target_path)
    file_system.mkdirs(hadoop_target.getParent())
    if file_system.exists(hadoop_target) or not file_system.rename(
        hadoop_source, hadoop_target
    ):
        raise OSError(f"could not move {source_path} to {target_path}")


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
