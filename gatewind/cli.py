"""The `gatewind` command: one subcommand per job that a scheduler or an analyst starts."""

import argparse
import logging
import warnings
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from gatewind.bronze.feeds import FLIGHTS, WEATHER
from gatewind.bronze.loads import create_bronze
from gatewind.functions.times import naive_utc
from gatewind.landing.jobs import RUN_INPUTS
from gatewind.ml import forecasts
from gatewind.ml.examples import is_label_final
from gatewind.models.history import SilverHistory
from gatewind.plans import layers, runs
from gatewind.plans.steps import run_steps
from gatewind.quality.checks import QualityError, StaleFeedWarning
from gatewind.queries import QUERIES
from gatewind.session import start_session
from gatewind.sources.csv import write_csv
from gatewind.sources.inputs import LAKEHOUSE_INPUTS, read_inputs
from gatewind.sources.lakehouse import Lakehouse
from gatewind.streaming import ingest, runner, tables

log = logging.getLogger(__name__)

# Exit statuses besides 0 for success and 1 for a crash.
EXIT_USAGE_ERROR = 2
EXIT_CHECK_FAILED = 3

STREAM_JOBS = {job.name: job for job in (*ingest.JOBS, *tables.JOBS)}


def init(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create a lakehouse with empty bronze tables, and optionally store the airport dimension in it."""
    lake = _open_lakehouse(spark, args)
    if args.hourly:
        lake.split_by_hour()
    create_bronze(lake)
    runs.publish_bronze(lake)
    if args.airports:
        lake.save(LAKEHOUSE_INPUTS["airports"], spark.read.parquet(args.airports))


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take stored responses through landing, bronze, silver and the checks to gold."""
    lake = _open_lakehouse(spark, args)
    boards, reports, airports = read_inputs(spark, args.data, *RUN_INPUTS)
    airports = lake.save(LAKEHOUSE_INPUTS["airports"], airports)
    runs.scheduled_run(
        lake, boards, reports, airports, args.clock, args.run_id, args.retry_delay
    )


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the new Parquet files of two landing folders, dated by the clock, and build silver and gold."""
    lake = _open_lakehouse(spark, args)
    steps = runs.stage_steps(
        lake, {FLIGHTS: args.flights, WEATHER: args.weather}, args.clock
    )
    steps |= runs.build_steps(lake, args.clock, quarantine_keyless=not args.strict)
    run_steps(lake, steps, args.run_id, retry_delay=args.retry_delay)


def update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the landed rows that are due by the clock, build and check silver and gold, and log the outcome."""
    landed = read_inputs(spark, args.data, FLIGHTS.landed_input, WEATHER.landed_input)
    runs.run_scheduled_batch(_open_lakehouse(spark, args), *landed, args.clock)


def build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring silver up to date with bronze, check it, and bring gold up to date if it passes."""
    lake = _open_lakehouse(spark, args)
    steps = runs.build_steps(
        lake, args.clock, quarantine_keyless=not args.strict, rebuild=args.rebuild
    )
    run_steps(lake, steps, args.run_id, retry_delay=args.retry_delay)


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace bronze, silver and gold with a replay of landed rows, each dated by its poll."""
    runs.backfill(
        _open_lakehouse(spark, args),
        *read_inputs(spark, args.data, FLIGHTS.landed_input, WEATHER.landed_input),
    )


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start or resume a streaming job on folders of arriving files."""
    runner.start(
        STREAM_JOBS[args.job], _open_lakehouse(spark, args), args.folders, args.every
    ).awaitTermination()


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train the delay model on all gold rows whose label has closed, and save it."""
    lake = _open_lakehouse(spark, args)
    forecasts.train_delay_model(
        lake, lake.read(layers.TRAINING_ROWS), SilverHistory(spark, lake.root).clock()
    )


def score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Give the gold rows whose label is still open a delay probability from the saved model."""
    lake = _open_lakehouse(spark, args)
    is_open = ~is_label_final(SilverHistory(spark, lake.root).clock())
    _write_output(
        forecasts.score_flights(lake, lake.read(layers.TRAINING_ROWS).filter(is_open)),
        args,
    )


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a data folder or a lakehouse."""
    with warnings.catch_warnings(record=True) as issued:
        warnings.simplefilter("always", StaleFeedWarning)
        rows = QUERIES[args.name](spark, args.data)
    _write_output(rows, args)
    for warning in issued:
        if warning.category is StaleFeedWarning:
            raise QualityError(warning.message)
        log.warning("%s", warning.message)


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a Spark SQL statement on the tables of a lakehouse, such as `gold.training_rows`."""
    lake = _open_lakehouse(spark, args)
    for name in lake.table_names():
        lake.publish(name)
    _write_output(spark.sql(args.statement), args)


def preview(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the columns and first rows of any Parquet dataset, or convert it to CSV."""
    rows = spark.read.parquet(args.path)
    rows.printSchema()
    _write_output(rows, args)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("gatewind").setLevel(logging.INFO)
    try:
        args.command(spark or start_session(f"gatewind {args.command.__name__}"), args)
    except QualityError as failure:
        log.error("%s", failure)
        return EXIT_CHECK_FAILED
    except FileNotFoundError as missing:
        log.error("%s", missing)
        return EXIT_USAGE_ERROR
    return 0


def _open_lakehouse(spark: SparkSession, args: argparse.Namespace) -> Lakehouse:
    return Lakehouse(spark, args.lake, args.prefix)


def _write_output(rows: DataFrame, args: argparse.Namespace) -> None:
    if args.csv:
        write_csv(rows, args.csv)
    elif args.parquet:
        rows.write.parquet(args.parquet)
    else:
        rows.show(args.rows)


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _moment(text: str) -> datetime:
    return naive_utc(None if text == "now" else datetime.fromisoformat(text))


def _lake_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("lake", help="root folder of the lakehouse")
    parser.add_argument(
        "--prefix", default="", help="put before the layer names in the catalog"
    )


def _data_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--data",
        required=True,
        help="folder of input tables, each named <table>.parquet",
    )


def _run_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--clock",
        type=_moment,
        help="'now' or a time to test freshness against; default: last load",
    )
    parser.add_argument(
        "--run-id",
        help="a run started again under its id skips the steps that it has finished",
    )
    parser.add_argument(
        "--retry-delay",
        type=_seconds,
        default="300",
        help="seconds before a failed step is retried",
    )


def _gate_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--strict",
        action="store_true",
        help="let rows without a flight key fail the checks",
    )


def _output_options(parser: argparse.ArgumentParser) -> None:
    output = parser.add_mutually_exclusive_group()
    output.add_argument("--rows", type=int, default=20, help="how many rows to print")
    output.add_argument(
        "--csv", metavar="FOLDER", help="write all rows to a new folder as CSV"
    )
    output.add_argument(
        "--parquet", metavar="FOLDER", help="write all rows to a new folder as Parquet"
    )


def _build_parser() -> argparse.ArgumentParser:
    root = argparse.ArgumentParser(
        prog="gatewind", description="Departure boards and airport weather on Spark."
    )
    commands = root.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, *option_groups: Callable[[argparse.ArgumentParser], None]
    ) -> argparse.ArgumentParser:
        parser = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        parser.set_defaults(command=command)
        for add_options in option_groups:
            add_options(parser)
        return parser

    creator = add(init, _lake_options)
    creator.add_argument(
        "--airports", help="Parquet table of airport_code, lat and lon"
    )
    creator.add_argument(
        "--hourly",
        action="store_true",
        help="keep silver and gold in hourly, not daily, folders",
    )
    add(run, _lake_options, _data_options, _run_options)
    loader = add(load, _lake_options, _run_options, _gate_options)
    loader.add_argument("--flights", required=True, help="folder of departure files")
    loader.add_argument("--weather", required=True, help="folder of weather files")
    updater = add(update, _lake_options, _data_options)
    updater.add_argument(
        "--clock", type=_moment, default="now", help="the time of the run; default: now"
    )
    builder = add(build, _lake_options, _run_options, _gate_options)
    builder.add_argument(
        "--rebuild",
        action="store_true",
        help="derive silver from all of bronze, as after a new rule",
    )
    add(backfill, _lake_options, _data_options)
    streamer = add(stream, _lake_options)
    streamer.add_argument("job", choices=STREAM_JOBS)
    streamer.add_argument(
        "folders", nargs="+", help="one per input of the job, flights before weather"
    )
    streamer.add_argument(
        "--every",
        type=_seconds,
        help="seconds between batches; default: take what is there and end",
    )
    add(train, _lake_options)
    add(score, _lake_options, _output_options)
    names = add(query).add_subparsers(dest="name", required=True, metavar="NAME")
    for name, function in QUERIES.items():
        named = names.add_parser(
            name, help=function.__doc__.splitlines()[0], description=function.__doc__
        )
        _data_options(named)
        _output_options(named)
    add(sql, _lake_options, _output_options).add_argument("statement")
    add(preview, _output_options).add_argument("path")
    return root
