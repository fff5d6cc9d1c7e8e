"""Streaming jobs that update derived tables from incoming bronze rows, handling out-of-order and duplicate data."""

from functools import partial

from pyspark.sql import DataFrame

from gatewind.analytics import delays, statuses, weather
from gatewind.models import silver
from gatewind.plans import layers
from gatewind.schemas import BRONZE_LINEAGE
from gatewind.session import in_parallel
from gatewind.sources.lakehouse import Lakehouse
from gatewind.sources.table import Progress
from gatewind.streaming.runner import StreamInput, StreamJob

# Spark does not prune the columns of a micro-batch, so each job declares only the columns it needs.
_STATE_COLUMNS = (
    "number",
    "status",
    "departure_airport_iata",
    "movement__scheduledtime__utc",
    "movement__revisedtime__utc",
    *BRONZE_LINEAGE,
)
_DETAIL_COLUMNS = (
    "movement__airport__iata",
    "movement__runwaytime__utc",
    "airline__iata",
    "airline__icao",
    "airline__name",
    "iscargo",
    "source",
    "schema_version",
    "window_start_utc",
    "window_end_utc",
)
_FLIGHTS = StreamInput("bronze_flights", "loaded_at", _STATE_COLUMNS + _DETAIL_COLUMNS)
_FLIGHT_STATES = _FLIGHTS._replace(columns=_STATE_COLUMNS)
_WEATHER = StreamInput("bronze_weather", "loaded_at")
_WEATHER_EXTREMES = _WEATHER._replace(
    columns=("airport_code", "obs_ts_utc", "temp_c", "wind_speed", "visibility")
)


def _merge_model(
    model: layers.SilverModel, lake: Lakehouse, progress: Progress, bronze: DataFrame
) -> None:
    lake.table(model.table).merge(model.clean(bronze), model.reduce, progress)
    lake.publish(model.table)


def _update_training_rows(
    lake: Lakehouse, progress: Progress, flights: DataFrame, readings: DataFrame
) -> None:
    batches = {layers.FLIGHT_SNAPSHOTS: flights, layers.WEATHER_OBSERVATIONS: readings}
    in_parallel(
        lake.spark,
        *(
            partial(_merge_model, model, lake, progress, df)
            for model, df in batches.items()
        )
    )
    layers.refresh_gold(lake)


def _to_flight_states(bronze: DataFrame) -> DataFrame:
    return silver.select_flight_states(
        silver.filter_keyed(silver.clean_flights(bronze))
    )


def _update_status_changes(
    lake: Lakehouse, progress: Progress, bronze: DataFrame
) -> None:
    # A late snapshot can add, modify or remove status changes, so recompute the affected days.
    state_table = lake.table("state.status_snapshots")
    state_table.merge(_to_flight_states(bronze), silver.flight_snapshots, progress)
    lake.table("live.status_changes").follow(state_table, statuses.status_changes)


def _update_punctuality(lake: Lakehouse, progress: Progress, bronze: DataFrame) -> None:
    # A newer snapshot retracts an older one's contribution, so recompute hourly counts from the latest states.
    state_table = lake.table("state.punctuality_flights")
    state_table.merge(_to_flight_states(bronze), silver.flight_latest, progress)
    lake.table("live.airport_punctuality").follow(
        state_table, delays.hourly_punctuality
    )


def _update_alerts(lake: Lakehouse, progress: Progress, bronze: DataFrame) -> None:
    reports_df = statuses.build_disruption_reports(_to_flight_states(bronze))
    lake.table("live.disruption_alerts").merge(
        reports_df, statuses.first_reports, progress
    )


def _update_weather_windows(
    lake: Lakehouse, progress: Progress, bronze: DataFrame
) -> None:
    windows_df = weather.assign_readings_to_windows(silver.clean_weather(bronze))
    lake.table("live.weather_windows").merge(
        windows_df, weather.window_extremes, progress
    )


FLIGHT_LATEST = StreamJob(
    "flight_latest", [_FLIGHTS], partial(_merge_model, layers.FLIGHT_LATEST)
)
WEATHER_LATEST = StreamJob(
    "weather_latest", [_WEATHER], partial(_merge_model, layers.WEATHER_LATEST)
)
TRAINING_ROWS = StreamJob("training_rows", [_FLIGHTS, _WEATHER], _update_training_rows)
STATUS_CHANGES = StreamJob("status_changes", [_FLIGHT_STATES], _update_status_changes)
AIRPORT_PUNCTUALITY = StreamJob(
    "airport_punctuality", [_FLIGHT_STATES], _update_punctuality
)
DISRUPTION_ALERTS = StreamJob("disruption_alerts", [_FLIGHT_STATES], _update_alerts)
WEATHER_WINDOWS = StreamJob(
    "weather_windows", [_WEATHER_EXTREMES], _update_weather_windows
)

JOBS = (
    FLIGHT_LATEST,
    WEATHER_LATEST,
    TRAINING_ROWS,
    STATUS_CHANGES,
    AIRPORT_PUNCTUALITY,
    DISRUPTION_ALERTS,
    WEATHER_WINDOWS,
)
