"""Distributed listing and reading of directories that contain very many files.

Spark's file sources collect the status of every file on the driver, several times per batch. Here the paths
are DataFrame rows processed on the executors, so the driver never holds the listing.
"""

import sys
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, timestamp_millis

from gatewind.functions.times import to_utc_ntz

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Repartition the listing after each directory level down to this depth. Below it, each task lists recursively.
_DISTRIBUTED_LISTING_LEVELS = 2

_FILES_PER_TASK = 256
_BYTES_PER_BATCH = 4 << 20

_ENTRY_SCHEMA = pa.schema(
    {"path": pa.string(), "is_file": pa.bool_(), "modified_ms": pa.int64()}
)


class FileTree(NamedTuple):
    """A directory on an Arrow-supported file system. Paths start at the root of the file system or `bucket`."""

    store: FileSystem
    bucket: str
    folder: str

    @classmethod
    def open(cls, scheme_and_host: str, directory: str) -> "FileTree | None":
        """Open the directory at an absolute path, or return None if Arrow cannot access it."""
        try:
            fs, path = FileSystem.from_uri(
                directory
                if scheme_and_host == "file:"
                else scheme_and_host + quote(directory)
            )
            is_directory = fs.get_file_info(path).type == FileType.Directory
        except (pa.ArrowException, OSError):
            return None
        return (
            cls(fs, path.removesuffix(directory), directory) if is_directory else None
        )

    def files(self, spark: SparkSession) -> DataFrame:
        """Recursively list each file's `path` and `modified_at`, including empty files but not those Spark hides."""
        schema = "path string, is_file boolean, modified_ms long"
        root_entry = {
            "path": lit(self.folder),
            "is_file": lit(False),
            "modified_ms": lit(0).cast("long"),
        }
        entries_df = spark.range(1, numPartitions=1).withColumns(root_entry).drop("id")
        for _ in range(_DISTRIBUTED_LISTING_LEVELS):
            expanded_df = entries_df.mapInArrow(
                partial(self._open_folders, recursive=False), schema
            )
            entries_df = expanded_df.repartition(
                spark.sparkContext.defaultParallelism, "path"
            )
        files_df = entries_df.mapInArrow(
            partial(self._open_folders, recursive=True), schema
        )
        return files_df.select(
            "path", to_utc_ntz(timestamp_millis("modified_ms")).alias("modified_at")
        )

    def with_bytes(self, files_df: DataFrame, file_count: int) -> DataFrame:
        """Read each `path` into `file_bytes`, dropping rows for missing files. `file_count` sizes the repartition."""
        num_tasks = max(
            files_df.sparkSession.sparkContext.defaultParallelism,
            file_count // _FILES_PER_TASK,
        )
        schema = files_df.withColumn("file_bytes", lit(None).cast("binary")).schema
        return files_df.repartition(max(min(num_tasks, file_count), 1)).mapInArrow(
            self._read, schema
        )

    def _open_folders(
        self, batches: Iterator[pa.RecordBatch], recursive: bool
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(batch["is_file"]).cast(_ENTRY_SCHEMA)
            pending_dirs = [
                entry["path"] for entry in batch.to_pylist() if not entry["is_file"]
            ]
            while pending_dirs:
                entries = list(self._entries(pending_dirs.pop()))
                if recursive:
                    pending_dirs += [
                        entry["path"] for entry in entries if not entry["is_file"]
                    ]
                    entries = [entry for entry in entries if entry["is_file"]]
                if entries:
                    yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)

    def _entries(self, directory: str) -> Iterator[dict]:
        for entry in self.store.get_file_info(
            FileSelector(self.bucket + directory, allow_not_found=True)
        ):
            if entry.type in (FileType.File, FileType.Directory) and not _is_hidden(
                entry.base_name
            ):
                path = entry.path.removeprefix(self.bucket)
                modified_ms = (entry.mtime_ns or 0) // 1_000_000
                yield {
                    "path": path,
                    "is_file": entry.is_file,
                    "modified_ms": modified_ms,
                }

    def _read(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, contents, buffered_bytes = [], [], 0
            for row_index, path in enumerate(batch["path"].to_pylist()):
                if (content := self._content(path)) is not None:
                    row_indices.append(row_index)
                    contents.append(content)
                    buffered_bytes += len(content)
                if row_indices and (
                    buffered_bytes >= _BYTES_PER_BATCH or row_index == len(batch) - 1
                ):
                    yield batch.take(row_indices).append_column(
                        "file_bytes", pa.array(contents, pa.binary())
                    )
                    row_indices, contents, buffered_bytes = [], [], 0

    def _content(self, path: str) -> bytes | None:
        try:
            with self.store.open_input_file(self.bucket + path) as stream:
                return stream.read()
        except FileNotFoundError:
            return None


def _is_hidden(name: str) -> bool:
    return (
        name.startswith(".")
        or (name.startswith("_") and "=" not in name)
        or name.endswith("._COPYING_")
    )
