"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def iter_data_files(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the files at or under a path that are visible to Spark's readers. Directories are listed lazily."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    for status in fs.listStatus(hadoop_path):
        entry_path = status.getPath()
        if not entry_path.getName().startswith(("_", ".")):
            yield from (
                iter_data_files(spark, entry_path.toString())
                if status.isDirectory()
                else [entry_path.toString()]
            )


def paths_to_glob(paths: Sequence[str], always_glob: bool = False) -> str:
    """Build a glob pattern that matches exactly the given paths, which must be on the same file system.

    A single path is only escaped, unless `always_glob` is set: streaming sources accept a file only as a glob.
    """

    def escape_glob(text: str) -> str:
        return re.sub(r"([\\*?\[\]{},])", r"\\\1", text)

    if len(paths) == 1 and not always_glob:
        return escape_glob(paths[0])
    common_dir = posixpath.commonprefix(list(paths)).rpartition("/")[0] + "/"
    alternatives = [escape_glob(path.removeprefix(common_dir)) for path in paths]
    # Hadoop expands alternatives that contain a slash in a separate pass, which consumes one level of escaping.
    if any("/" in alternative for alternative in alternatives):
        alternatives = list(map(escape_glob, alternatives))
    return f"{escape_glob(common_dir)}{{{','.join(alternatives)}}}"


def make_folder(spark: SparkSession, directory: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    fs.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file. An existing file is never overwritten."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    sc = spark.sparkContext
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path
