"""Decode stored departure and weather API responses into flat rows.

`decode_boards` and `decode_weather` parse and validate each body in one pass. Both the rows to land and the
responses to quarantine are derived from their output.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, posexplode, when

from gatewind.functions.parsing import parse_bigint, parse_double
from gatewind.functions.text import has_text
from gatewind.functions.times import format_iso_seconds
from gatewind.operators.guards import require_columns
from gatewind.operators.json_objects import is_json, with_json_object
from gatewind.operators.reshape import flatten_structs
from gatewind.rules import DEPARTURE_PROVIDER, DEPARTURE_SCHEMA_VERSION, POLL_WINDOW
from gatewind.schemas import FLIGHT_FIELDS, WEATHER_FIELDS

DEPARTURES_BODY_SCHEMA = """
    departures: array<struct<
        number: string, callSign: string, status: string, codeshareStatus: string, isCargo: boolean,
        aircraft: struct<reg: string, modeS: string, model: string>,
        airline: struct<name: string, iata: string, icao: string>,
        movement: struct<
            airport: struct<icao: string, iata: string, name: string, timeZone: string>,
            scheduledTime: struct<utc: string, local: string>,
            revisedTime: struct<utc: string, local: string>,
            runwayTime: struct<utc: string, local: string>,
            terminal: string, runway: string, quality: array<string>>>>
"""

# Numbers are read as strings because the API sometimes quotes them.
WEATHER_BODY_SCHEMA = """
    main: struct<temp: string, feels_like: string, pressure: string, humidity: string>,
    wind: struct<speed: string, deg: string>,
    visibility: string, weather: array<string>, id: string
"""

_IS_VALID = "(verdict IN ('ok', 'empty'))"

# Maps each measurement column to its JSON path in the weather response body.
_MEASUREMENT_PATHS = {
    "temp_c": "main.temp",
    "feels_like_c": "main.feels_like",
    "pressure": "main.pressure",
    "humidity": "main.humidity",
    "wind_speed": "wind.speed",
    "wind_deg": "wind.deg",
    "visibility": "visibility",
}


def decode_boards(
    responses: DataFrame, schema: str = DEPARTURES_BODY_SCHEMA
) -> DataFrame:
    """Parse departure responses and validate their structure, adding `board`, `verdict` and `element_count`.

    'ok' and 'empty' responses are valid. 'unreadable', 'not_object', 'not_list' and 'bad_element' are malformed, and
    only those retain their `body`. The branches are ordered so that only malformed bodies are parsed more than once.
    """
    boards = with_json_object(responses, "body", schema, "board")
    untyped_departures = "from_json(body, 'departures array<string>').departures"
    boards_with_counts = boards.withColumn(
        "element_count",
        expr(f"""
            CASE WHEN board IS NULL THEN NULL
                 WHEN board.departures IS NOT NULL THEN bigint(size(board.departures))
                 WHEN NOT array_contains(json_object_keys(body), 'departures') THEN 0
                 ELSE array_size({untyped_departures}) END"""),
    )
    verdict = (
        when(
            expr("board IS NULL"),
            when(is_json("body"), "not_object").otherwise("unreadable"),
        )
        .when(expr("element_count = 0"), "empty")
        .when(expr("element_count IS NULL"), "not_list")
        .when(_contains_only_objects(), "ok")
        .otherwise("bad_element")
    )
    return _with_verdict(boards_with_counts, verdict)


def validate_board_structure(responses: DataFrame) -> DataFrame:
    """Return each departure response's `verdict` and `element_count`, parsing with a minimal schema."""
    return decode_boards(
        responses, "departures: array<struct<number: string>>"
    ).selectExpr("* EXCEPT (body, board, element_count)", "element_count")


def get_malformed_responses(decoded_df: DataFrame) -> DataFrame:
    """Return the malformed departure or weather responses with their original columns and `verdict`."""
    return decoded_df.filter(f"NOT {_IS_VALID}").drop(
        "board", "element_count", "report"
    )


def extract_departure_rows(boards: DataFrame) -> DataFrame:
    """Explode valid decoded boards into one row per departure, with the 30 flight fields including poll metadata.

    Rows are keyed by `response_id` and `position`, and retain `polled_at`. In string fields, integers keep
    their digits and other numbers are formatted as the nearest double, so `1.50` becomes `1.5`.
    """
    explode_expr = posexplode(
        when(_contains_only_objects(), expr("board.departures"))
    ).alias("position", "flight")
    exploded_df = boards.select("response_id", "airport", "polled_at", explode_expr)
    poll_columns = {
        "departure_airport_iata": col("airport"),
        "window_start_utc": col("polled_at"),
        "window_end_utc": col("polled_at") + POLL_WINDOW,
        "source": lit(DEPARTURE_PROVIDER),
        "schema_version": lit(DEPARTURE_SCHEMA_VERSION),
        "sched_dep_date": expr("string(date(polled_at))"),
    }
    flat_df = flatten_structs(
        exploded_df.selectExpr("*", "flight.*").drop("flight")
    ).withColumns(poll_columns)
    lowercase_df = flat_df.toDF(*(name.lower() for name in flat_df.columns))
    return lowercase_df.selectExpr(
        *FLIGHT_FIELDS, "response_id", "position", "polled_at"
    )


def get_weather_targets(airports: DataFrame) -> DataFrame:
    """Filter to locations that have both coordinates, dropping blank airport codes but keeping null ones."""
    require_columns(airports, ["airport_code", "lat", "lon"], "weather requests")
    return airports.dropna(subset=["lat", "lon"]).filter(
        coalesce(has_text("airport_code"), lit(True))
    )


def decode_weather(responses: DataFrame) -> DataFrame:
    """Parse weather responses, adding `report` and a `verdict` of 'ok', 'not_object' or 'unreadable'.

    Only responses that are not a JSON object retain their `body`.
    """
    reports = with_json_object(responses, "body", WEATHER_BODY_SCHEMA, "report")
    verdict = (
        when(isnotnull("report"), "ok")
        .when(is_json("body"), "not_object")
        .otherwise("unreadable")
    )
    # Read as a string, an object looks like a double-encoded one, which can only occur in a body with escapes.
    first_condition = r"""IF(contains(body, '\\') AND get_json_object(body, '$.weather[0].main') IS NULL
                             AND get_json_object(body, '$.weather[0].description') IS NULL,
                             NULL, from_json(get(report.weather, 0), 'main string, description string'))"""
    report = col("report").withField("weather", expr(first_condition))
    return _with_verdict(reports.withColumn("report", report), verdict)


def extract_weather_rows(reports: DataFrame) -> DataFrame:
    """Flatten each decoded JSON object response into the 14 weather fields, plus `response_id` and `polled_at`.

    The poll time is used as the observation time. Missing fields become null, and values are not range-checked.
    """
    city_id = expr("report.id")
    weather_columns = {
        "obs_ts_utc": format_iso_seconds("polled_at"),
        **{
            name: parse_double(expr(f"report.{path}"))
            for name, path in _MEASUREMENT_PATHS.items()
        },
        "weather_main": expr("report.weather.main"),
        "weather_desc": expr("report.weather.description"),
        "city_id": when(parse_double(city_id) % 1 == 0, parse_bigint(city_id)),
    }
    flat_df = (
        get_weather_targets(reports)
        .filter("report IS NOT NULL")
        .withColumns(weather_columns)
    )
    return flat_df.selectExpr(*WEATHER_FIELDS, "response_id", "polled_at")


def _with_verdict(decoded_df: DataFrame, verdict: Column) -> DataFrame:
    return decoded_df.withColumn("verdict", verdict).withColumn(
        "body", expr(f"IF({_IS_VALID}, NULL, body)")
    )


def _contains_only_objects() -> Column:
    # A non-object element makes the whole parsed array null, while a JSON null is kept as a null element.
    return expr("forall(board.departures, element -> element IS NOT NULL)")
