"""Run streaming jobs on directories of incoming Parquet files.

Late rows must never be dropped, so a watermark could never evict anything from a state store. Instead, jobs keep
their state in tables partitioned by day or hour and update only the partitions affected by each batch. Spark
replays a batch after a failure; every table records its last committed batch, which makes the replay idempotent.
"""

import math
from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from gatewind.operators.reshape import union_batches
from gatewind.schemas import INPUT_TABLES, Fields, to_ddl
from gatewind.session import in_parallel
from gatewind.sources import files
from gatewind.sources.inputs import resolve_input_paths, read_input
from gatewind.sources.lakehouse import Lakehouse
from gatewind.sources.scratch import scratch_path

# Cap the batch size so that a failure reprocesses only one batch of a backlog. A larger file gets its own batch.
BYTES_PER_BATCH = 256 << 30

# By default Spark ignores a file that is a week older than the newest one it has seen.
_ANY_FILE_AGE = "36500d"


class StreamInput(NamedTuple):
    """A streaming input table, with its arrival time column and the columns to read (all by default)."""

    table: str
    arrival_time: str
    columns: Sequence[str] = ()

    @property
    def fields(self) -> Fields:
        """The declared schema of the stream."""
        table_schema = INPUT_TABLES[self.table]
        return {name: table_schema[name] for name in self.columns or table_schema}

    def rows_in(self, batch_df: DataFrame) -> DataFrame:
        """Extract this input's rows from a batch using the full table schema, filling unread columns with null."""
        columns = [
            (
                f"{self.table}.{name}"
                if name in self.fields
                else f"CAST(NULL AS {type_}) AS {name}"
            )
            for name, type_ in INPUT_TABLES[self.table].items()
        ]
        return batch_df.filter(f"{self.table} IS NOT NULL").selectExpr(*columns)


class StreamJob(NamedTuple):
    """A streaming job whose `apply(lake, progress, *batches)` writes one batch per input to the lakehouse."""

    name: str
    inputs: Sequence[StreamInput]
    apply: Callable[..., None]


def create_file_stream_reader(
    spark: SparkSession, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataStreamReader:
    """Create a stream reader that recursively reads every file in a directory once, regardless of file age."""
    options = {
        "recursiveFileLookup": True,
        "maxFileAge": _ANY_FILE_AGE,
        "maxBytesPerTrigger": bytes_per_batch,
    }
    return spark.readStream.options(**options)


def get_checkpoint_dir(lake: Lakehouse, name: str) -> str:
    """Return the checkpoint directory of the named stream."""
    return f"{lake.root}/_checkpoints/{name}"


def for_each_batch(
    stream: DataFrame,
    lake: Lakehouse,
    name: str,
    apply: Callable[[DataFrame, int], None],
    every: timedelta | None,
) -> StreamingQuery:
    """Start or resume the named stream. Trigger at interval `every`, or process available data and stop if unset."""
    trigger = (
        {"processingTime": f"{every.total_seconds()} seconds"}
        if every
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(apply).trigger(**trigger)
    return writer.option("checkpointLocation", get_checkpoint_dir(lake, name)).start()


def start(
    job: StreamJob,
    lake: Lakehouse,
    folders: Sequence[str],
    every: timedelta | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> StreamingQuery:
    """Start or resume a job with one source directory per input.

    Multiple inputs run as one query so that they share a checkpoint and every table has a single writer.
    """
    if len(folders) != len(job.inputs):
        raise ValueError(
            f"{job.name} takes one folder each for: {', '.join(source.table for source in job.inputs)}"
        )

    def read_stream(source: StreamInput, folder: str) -> DataFrame:
        df = (
            create_file_stream_reader(lake.spark, bytes_per_batch)
            .schema(to_ddl(source.fields))
            .parquet(folder)
        )
        return df.selectExpr(f"struct(*) AS {source.table}")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs reset with a new checkpoint, so scope them to the query ID.
        query_id = lake.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        job.apply(
            lake,
            {f"{job.name} {query_id}": batch_id},
            *(source.rows_in(batch_df) for source in job.inputs),
        )

    return for_each_batch(
        union_batches(map(read_stream, job.inputs, folders)),
        lake,
        job.name,
        process_batch,
        every,
    )


def replay(job: StreamJob, lake: Lakehouse, data_dir: str) -> None:
    """Backfill a new job by streaming the tables stored in a data directory through it.

    The job first processes one file per table and stops, so that it fails fast before reading the
    full dataset. It then resumes from its checkpoint with the remaining files.
    """
    input_globs = in_parallel(
        lake.spark,
        *(
            partial(_locate_input, lake.spark, data_dir, source)
            for source in job.inputs
        ),
    )
    for patterns in zip(*input_globs):
        start(job, lake, patterns).awaitTermination()


def _locate_input(
    spark: SparkSession, data_dir: str, source: StreamInput
) -> tuple[str, str]:
    """Return globs for a table's first file and for all its files. Any directory layout is streamed in place."""
    paths = [
        files.qualify_path(spark, path)
        for path in resolve_input_paths(spark, data_dir, source.table)
    ]
    first_files = list(
        islice(
            (file for path in paths for file in files.iter_data_files(spark, path)), 2
        )
    )
    if len(first_files) < 2:
        paths = [_split_single_file(spark, data_dir, source)]
        first_files = sorted(files.iter_data_files(spark, *paths))
    return files.paths_to_glob(first_files[:1], always_glob=True), files.paths_to_glob(
        paths, always_glob=True
    )


def _split_single_file(spark: SparkSession, data_dir: str, source: StreamInput) -> str:
    """Copy a single-file table into two files in arrival order, so that the stream can stop between them."""
    df = read_input(spark, data_dir, source.table)
    output_path = scratch_path(spark, source.table)
    sorted_df = df.sortWithinPartitions(source.arrival_time).selectExpr(*source.fields)
    sorted_df.write.option("maxRecordsPerFile", math.ceil(df.count() / 2)).parquet(
        output_path
    )
    return output_path
