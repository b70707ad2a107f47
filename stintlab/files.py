"""Path helpers that work on every file system Spark can read."""

from __future__ import annotations

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join(base_path: str, *parts: str) -> str:
    """Append path segments to a directory path or URI."""
    return "/".join([str(base_path).rstrip("/"), *parts])


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def read_number(spark: SparkSession, path: str) -> int | None:
    """Read an integer written by :func:`write_number`, or None if missing, empty or truncated."""
    fs, hadoop_path = resolve(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        line = bytes(stream.readAllBytes())
    return int(line) if line.endswith(b"\n") else None


def write_number(spark: SparkSession, path: str, number: int | None) -> None:
    """Write an integer to a file, or write an empty file if ``number`` is None."""
    fs, hadoop_path = resolve(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.writeBytes("" if number is None else f"{number}\n")


def is_same_path(spark: SparkSession, first_path: str, second_path: str) -> bool:
    """Return whether two paths resolve to the same fully qualified path."""
    return resolve(spark, first_path)[1].equals(resolve(spark, second_path)[1])


def list_paths_newest_first(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern, most recently modified first."""
    fs, hadoop_path = resolve(spark, pattern)
    statuses = sorted(
        fs.globStatus(hadoop_path) or (), key=lambda s: -s.getModificationTime()
    )
    return [status.getPath().toString() for status in statuses]


def move_if_absent(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory unless ``target`` already exists."""
    fs, target_path = resolve(spark, target)
    if not fs.exists(target_path):
        fs.mkdirs(target_path.getParent())
        if not fs.rename(resolve(spark, source)[1], target_path):
            raise OSError(f"could not move {source} to {target}")


def validate_output_folder(spark: SparkSession, path: str, *prefixes: str) -> None:
    """Raise ``FileExistsError`` unless ``path`` is new or contains only previous output.

    Output entries are hidden or start with one of ``prefixes``. Rejecting any other entry keeps
    Spark from overwriting unrelated data, for example after a mistyped argument.
    """
    fs, hadoop_path = resolve(spark, path)
    for entry in fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ():
        name = entry.getPath().getName()
        if not name.startswith(("_", ".", *prefixes)):
            raise FileExistsError(
                f"refusing to replace {path}: it holds the foreign entry {name}"
            )


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy the file ``source`` to ``target``, overwriting any existing file."""
    source_fs, source_path = resolve(spark, source)
    target_fs, target_path = resolve(spark, target)
    getattr(spark._jvm, "org.apache.hadoop.io.IOUtils").copyBytes(
        source_fs.open(source_path),
        target_fs.create(target_path),
        spark._jsc.hadoopConfiguration(),
    )
