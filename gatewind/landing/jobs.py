"""The three landing tasks: departures, the airports they reference, and weather for those airports.

Decoded responses are materialized before being split into valid and quarantined rows, so each body is read once.
"""

import logging
from collections.abc import Callable, Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from gatewind.functions.times import floor_time
from gatewind.landing import responses as decode
from gatewind.landing.airports import CODE_COLUMNS, airports_in_use
from gatewind.landing.zone import (
    MANIFEST,
    LandedFeed,
    LandingZone,
    collect_distinct_dates,
)
from gatewind.operators.guards import require_columns, require_rows
from gatewind.operators.reshape import union_batches
from gatewind.rules import DEPARTURE_PROVIDER, RUN_INTERVAL
from gatewind.schemas import FLIGHT_FIELDS, WEATHER_FIELDS, untyped
from gatewind.session import in_parallel
from gatewind.sources.scratch import materialize

log = logging.getLogger(__name__)

RUN_REPORT = "landing.runs"

# The input tables of a run, in `poll_and_land` argument order.
RUN_INPUTS = ("departure_responses", "weather_responses", "airports")

_POLL_FIELDS = {"response_id": "bigint", "polled_at": "timestamp_ntz"}
_LOCATION_FIELDS = {"airport_code": "string", "lat": "double", "lon": "double"}

DEPARTURES = LandedFeed(
    "departures",
    DEPARTURE_PROVIDER,
    {
        **untyped(FLIGHT_FIELDS),
        "iscargo": "boolean",
        "window_start_utc": "timestamp_ntz",
        "window_end_utc": "timestamp_ntz",
        **_POLL_FIELDS,
        "position": "int",
    },
    identity=("response_id", "position"),
)
WEATHER = LandedFeed(
    "weather",
    "weatherfeed",
    {
        **{
            name: "double" if dtype.startswith("decimal") else dtype
            for name, dtype in WEATHER_FIELDS.items()
        },
        "obs_ts_utc": "string",
        **_POLL_FIELDS,
    },
    identity=("response_id",),
)
RUN_AIRPORTS = LandedFeed(
    "airports",
    "airport_dimension",
    {"run_start": "timestamp_ntz", **_LOCATION_FIELDS},
    ("run_start", "airport_code"),
)
FILE_AIRPORTS = LandedFeed(
    "airports",
    "airport_dimension",
    {"source_file": "string", **_LOCATION_FIELDS},
    ("source_file", "airport_code"),
)


def land_departures(zone: LandingZone, responses: DataFrame) -> DataFrame:
    """Write departures to the landing zone, partitioned by poll time, and read them back.

    Malformed responses are quarantined. Raises an error if the input contains no departures.
    """
    boards = materialize(decode.decode_boards(responses), "boards")
    departures = decode.extract_departure_rows(boards)

    def write_departures() -> DataFrame:
        require_rows(departures.select("response_id"), "departure")
        return zone.land(
            DEPARTURES,
            departures,
            "polled_at",
            collect_distinct_dates(boards, "polled_at"),
        )

    return _land_with_quarantine(zone, write_departures, departure_responses=boards)


def land_weather(zone: LandingZone, responses: DataFrame) -> DataFrame:
    """Write weather observations to the landing zone, partitioned by poll time, and read them back.

    Responses whose body is not a JSON object are quarantined. Raises an error if the input is empty.
    """
    require_columns(responses, list(_LOCATION_FIELDS), "weather requests")
    require_rows(responses, "weather response")
    reports = materialize(decode.decode_weather(responses), "reports")
    land_fn = partial(
        zone.land,
        WEATHER,
        decode.extract_weather_rows(reports),
        "polled_at",
        collect_distinct_dates(reports, "polled_at"),
    )
    return _land_with_quarantine(zone, land_fn, weather_responses=reports)


def land_airports_in_use(
    zone: LandingZone, landed_flights: DataFrame, airports: DataFrame
) -> DataFrame:
    """Write each departures file's known airports to the ingestion-time partition and read them back."""
    require_columns(landed_flights, CODE_COLUMNS, "landed flights")
    require_rows(landed_flights, "landed flight")
    file_airports = airports_in_use(landed_flights, airports, per=["source_file"])
    time_expr = f"TIMESTAMP_NTZ '{zone.ingested_at}'"
    return zone.land(
        FILE_AIRPORTS,
        file_airports,
        time_expr,
        [zone.ingested_at.date()],
        parent=col("source_file"),
    )


def poll_and_land(
    zone: LandingZone,
    departure_responses: DataFrame,
    weather_responses: DataFrame,
    airports: DataFrame,
) -> DataFrame:
    """Land all three feeds for every run and return the manifest aggregated to one row per run and feed.

    A run covers the responses in one `RUN_INTERVAL` window. Each task processes all runs together and
    reads the previous task's output. Runs without departures or airports are recorded as
    failed in `RUN_REPORT` and do not block other runs.
    """
    boards, reports = in_parallel(
        zone.lake.spark,
        partial(materialize, decode.decode_boards(departure_responses), "boards"),
        partial(materialize, decode.decode_weather(weather_responses), "reports"),
    )
    polls = _with_run_start(
        boards.select("polled_at").union(reports.select("polled_at"))
    )
    land_fn = partial(
        _land_runs,
        zone,
        boards,
        reports,
        airports,
        collect_distinct_dates(polls, "run_start"),
    )
    _land_with_quarantine(
        zone, land_fn, departure_responses=boards, weather_responses=reports
    )
    batches = (
        zone.lake.read(MANIFEST)
        .groupBy("folder_time", "feed", "folder", "parent")
        .agg(expr("sum(row_count) AS row_count"))
        .selectExpr(
            "folder_time AS run_start",
            "feed",
            "folder",
            "row_count",
            "parent AS parent_folder",
        )
    )
    _write_run_report(zone, polls, batches)
    return batches


def _with_run_start(df: DataFrame) -> DataFrame:
    return df.withColumn("run_start", floor_time("polled_at", RUN_INTERVAL))


def _land_runs(
    zone: LandingZone,
    boards: DataFrame,
    reports: DataFrame,
    airports: DataFrame,
    dates: Collection[date],
) -> DataFrame:
    def land_feed(
        feed: LandedFeed, df: DataFrame, parent_feed: LandedFeed | None
    ) -> DataFrame:
        return zone.land(
            feed,
            df,
            "run_start",
            dates,
            parent_feed and zone.folder(parent_feed, "folder_time"),
        )

    departures = _with_run_start(
        land_feed(
            DEPARTURES, _with_run_start(decode.extract_departure_rows(boards)), None
        )
    )
    run_airports = land_feed(
        RUN_AIRPORTS,
        airports_in_use(departures, airports, per=["run_start"]),
        DEPARTURES,
    )
    matched_reports = _with_run_start(reports).join(
        run_airports, ["run_start", "airport_code"], "left_semi"
    )
    return land_feed(
        WEATHER,
        _with_run_start(decode.extract_weather_rows(matched_reports)),
        RUN_AIRPORTS,
    )


def _write_run_report(zone: LandingZone, polls: DataFrame, batches: DataFrame) -> None:
    def aggregate_run_status(df: DataFrame) -> DataFrame:
        flag_aggs = [
            expr(f"max({name}) AS {name}")
            for name in ("has_departures", "has_airports")
        ]
        return df.groupBy("run_start").agg(
            *flag_aggs, expr("NOT max(has_airports) AS failed")
        )

    feed_flags = union_batches([polls, batches]).selectExpr(
        "run_start",
        "feed <=> 'departures' AS has_departures",
        "feed <=> 'airports' AS has_airports",
    )
    zone.lake.table(RUN_REPORT).merge(
        aggregate_run_status(feed_flags), aggregate_run_status
    )
    if failed_count := zone.lake.read(RUN_REPORT).filter("failed").count():
        log.warning(
            "%d runs have landed no departures or no airports; see %s",
            failed_count,
            RUN_REPORT,
        )


def _land_with_quarantine(
    zone: LandingZone, land_fn: Callable[[], DataFrame], **decoded: DataFrame
) -> DataFrame:
    """Run a landing task and, in parallel, write malformed responses to their quarantine tables."""

    def quarantine_malformed() -> None:
        for name, responses in decoded.items():
            zone.lake.table(f"quarantine.{name}").append_missing(
                decode.get_malformed_responses(responses), ["response_id"]
            )

    return in_parallel(zone.lake.spark, land_fn, quarantine_malformed)[0]
