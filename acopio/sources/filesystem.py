"""File operations using the Hadoop FileSystem API, which supports any path Spark can read."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

_PATH = "org.apache.hadoop.fs.Path"


def _get_java_class(spark: SparkSession, name: str) -> JavaClass:
    """Resolve a class by fully qualified name, in one JVM lookup instead of one per package."""
    return getattr(spark._jvm, name)


def _paths(spark: SparkSession, statuses: JavaObject) -> list[str]:
    """Return the paths of a ``FileStatus`` array, fetched from the JVM in one batch."""
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined = (
        _get_java_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    return joined.split("\0") if joined else []


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = _get_java_class(spark, _PATH)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str, hidden: bool = False) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist.

    Hidden entries are included only if ``hidden`` is true.
    """
    fs, hadoop_path = locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (
        path.rpartition("/")[2] for path in _paths(spark, fs.listStatus(hadoop_path))
    )
    return sorted(name for name in names if hidden or not is_hidden(name))


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip a file or folder with this name."""
    has_hidden_prefix = name.startswith(".") or name.startswith("_") and "=" not in name
    return has_hidden_prefix or name.endswith("._COPYING_")


class ListedFile(NamedTuple):
    """A file, and whether its name or an ancestor folder's name hides it from Spark."""

    path: str
    name: str
    hidden: bool


def list_files(
    spark: SparkSession, patterns: str | Sequence[str]
) -> Iterator[ListedFile]:
    """Recursively list files for the given paths or globs, including those hidden from Spark."""
    for pattern in [patterns] if isinstance(patterns, str) else patterns:
        fs, hadoop_path = locate(spark, pattern)
        matches = fs.globStatus(hadoop_path)
        stack = [(matches, False, True)] if matches else []
        while stack:
            statuses, parent_hidden, may_have_subfolders = stack.pop()
            for index, path in enumerate(_paths(spark, statuses)):
                name = path.rpartition("/")[2]
                hidden = parent_hidden or is_hidden(name)
                if may_have_subfolders and (status := statuses[index]).isDirectory():
                    folder = status.getPath()
                    # Skip the per-entry isDirectory() calls in folders with no subfolders.
                    has_subfolders = (
                        fs.getContentSummary(folder).getDirectoryCount() != 1
                    )
                    stack.append((fs.listStatus(folder), hidden, has_subfolders))
                else:
                    yield ListedFile(path, name, hidden)


def file_size(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = locate(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def folder_sizes(spark: SparkSession, root: str, depth: int) -> dict[str, int]:
    """Return the size in bytes of each folder ``depth`` levels below ``root``, by relative path."""
    folders = [""]
    for _ in range(depth):
        folders = [
            f"{parent}/{name}"
            for parent in folders
            for name in list_names(spark, root + parent)
        ]
    locations = {folder: locate(spark, root + folder) for folder in folders}
    return {
        folder: fs.getContentSummary(hadoop_path).getLength()
        for folder, (fs, hadoop_path) in locations.items()
    }


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder to a path that must not exist yet."""
    fs, source_path = locate(spark, source)
    target_path = _get_java_class(spark, _PATH)(target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def move_without_overwrite(spark: SparkSession, source: str, target: str) -> list[str]:
    """Move a folder's entries into an existing folder, skipping and returning conflicting names.

    ``target`` is listed once to avoid an existence check per entry, so each costs only a rename.
    """
    fs, _ = locate(spark, source)
    path_class = _get_java_class(spark, _PATH)
    names = list_names(spark, source, hidden=True)
    existing = {*list_names(spark, target, hidden=True)}
    for name in names:
        source_path = f"{source}/{name}"
        target_path = f"{target}/{name}"
        if name not in existing and not fs.rename(
            path_class(source_path), path_class(target_path)
        ):
            raise OSError(f"could not move {source_path} to {target_path}")
    return [name for name in names if name in existing]


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small UTF-8 file."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, content: str) -> None:
    """Atomically create a small UTF-8 file, failing if it already exists."""
    temp_path = f"{path.rpartition('/')[0]}/_{uuid.uuid4().hex}"
    fs, hadoop_path = locate(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content.encode())
    finally:
        stream.close()
    move(spark, temp_path, path)
