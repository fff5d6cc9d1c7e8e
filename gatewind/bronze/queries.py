"""Bronze loads over a directory of input tables. Each runs on a scratch copy and does not modify the inputs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from gatewind.bronze import loads
from gatewind.bronze.feeds import FEEDS, FLIGHTS, WEATHER, Feed
from gatewind.operators.reshape import union_batches, union_with_labels, to_export_types
from gatewind.schemas import ZONED_TIME
from gatewind.session import in_parallel
from gatewind.sources.csv import read_csv, write_csv
from gatewind.sources.inputs import read_input, create_scratch_lakehouse
from gatewind.sources.lakehouse import Lakehouse
from gatewind.sources.scratch import scratch_path


def load_bronze_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending departure files into bronze, and return the appended rows."""
    return _load_landed(spark, data_dir, FLIGHTS)


def load_bronze_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending weather files into bronze, and return the appended rows."""
    return _load_landed(spark, data_dir, WEATHER)


def load_drifting_flight_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged departure files with schema drift into one typed bronze table."""
    return _load_staged(spark, data_dir, FLIGHTS)


def load_drifting_weather_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged weather files with schema drift into one typed bronze table."""
    return _load_staged(spark, data_dir, WEATHER)


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the landed rows that fail validation, and return the invalid column and reason for each."""
    lake = create_scratch_lakehouse(spark, data_dir, "load_rejects")

    def quarantine_rejected_rows(feed: Feed) -> DataFrame:
        pending = loads.get_pending_rows(
            lake, feed, read_input(spark, data_dir, feed.landed_input)
        )
        return lake.save(feed.quarantine, feed.rejected(pending)).selectExpr(
            f"'{feed.name}' AS feed",
            "source_file",
            "landed_at",
            f"{feed.airport_field} AS airport_code",
            "bad_column",
            "raw_value",
            "reason",
        )

    return union_batches(
        in_parallel(spark, *(partial(quarantine_rejected_rows, feed) for feed in FEEDS))
    )


def parse_flight_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the time strings of every landed flight row into UTC timestamps, zoned local times and dates."""
    temporal_types = ("timestamp_ntz", "date", ZONED_TIME)
    time_columns = [
        name for name, type_ in FLIGHTS.fields.items() if type_ in temporal_types
    ]
    parsed = FLIGHTS.parsed(read_input(spark, data_dir, "landed_flights"))
    return to_export_types(parsed.selectExpr("source_file", "number", *time_columns))


def landed_row_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landed rows and distinct source files per feed and row hash."""
    landed = {feed: read_input(spark, data_dir, feed.landed_input) for feed in FEEDS}
    hashed_by_feed = {
        feed.name: feed.hashed(feed.parsed(df)) for feed, df in landed.items()
    }
    hashes = union_with_labels(
        "feed",
        {
            name: df.select("row_hash", "source_file")
            for name, df in hashed_by_feed.items()
        },
    )
    aggs = [
        expr("count(*) AS row_count"),
        expr("count(DISTINCT source_file) AS file_count"),
    ]
    return to_export_types(hashes.groupBy("feed", "row_hash").agg(*aggs))


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the bronze flights table as CSV, and return the rows read back from the files."""
    path = scratch_path(spark, "csv_export")
    return read_csv(
        spark, path, write_csv(read_input(spark, data_dir, "bronze_flights"), path)
    )


def _load_landed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    lake = create_scratch_lakehouse(
        spark, data_dir, f"load_{feed.subject}", [feed.bronze_input]
    )
    return to_export_types(
        loads.load_new_files(lake, feed, read_input(spark, data_dir, feed.landed_input))
    )


def _load_staged(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    lake = Lakehouse.scratch(spark, f"load_drifting_{feed.subject}")
    return to_export_types(
        loads.load_drifting_files(
            lake, feed, read_input(spark, data_dir, "stage_files")
        )
    )
