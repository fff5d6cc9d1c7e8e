"""Fuzz tests comparing response decoding with Python's JSON parser on randomly corrupted synthetic bodies."""

import json
import random

import pytest

from gatewind.landing import responses
from tests.rows import board, make_departure_entry, make_weather_response
from tests.support import table, values

FUZZ_VALUES = [
    None,
    7,
    1.5,
    True,
    "",
    "text",
    [],
    [1],
    [None],
    ["a", {}],
    [[{}]],
    {},
    {"a": {"b": [{}]}},
]
WEATHER_PAYLOAD = {
    "weather": [{"main": "Rain", "description": "wet"}, {"main": "Fog"}],
    "main": {"temp": 2.5, "pressure": 990},
    "wind": {"speed": 4},
    "id": 7,
}
DEPARTURES_PAYLOAD = {
    "departures": [
        make_departure_entry(
            f"XA {number}", airline={"iata": "XA"}, aircraft={"reg": "N1"}
        )
        for number in range(3)
    ],
    "note": "end",
}


def generate_malformed_bodies(document: dict, count: int = 3000) -> list[str]:
    rng = random.Random(8)

    def fuzz_values(value):
        if rng.random() < 0.06:
            return rng.choice(FUZZ_VALUES)
        if isinstance(value, dict):
            return {
                key: fuzz_values(value[key])
                for key in rng.sample(list(value), len(value))
            }
        return (
            [fuzz_values(item) for item in value] if isinstance(value, list) else value
        )

    def fuzz_syntax(text):
        offset = rng.randrange(len(text) + 1)
        return rng.choice(
            [text] * 9
            + [text[:offset], text[:offset] + rng.choice('{}[],:"') + text[offset:]]
        )

    return [fuzz_syntax(json.dumps(fuzz_values(document))) for _ in range(count)]


def parsed(body: str):
    try:
        return json.loads(body)
    except ValueError as error:
        return error


def verdict(document) -> str:
    if not isinstance(document, dict):
        return "unreadable" if isinstance(document, ValueError) else "not_object"
    departures = document.get("departures", [])
    if not isinstance(departures, list):
        return "not_list"
    if not departures:
        return "empty"
    return (
        "ok"
        if all(isinstance(element, dict) for element in departures)
        else "bad_element"
    )


def get_nested_value(value, *path):
    for key in path:
        container = dict(enumerate(value)) if isinstance(value, list) else value
        value = container.get(key) if isinstance(container, dict) else None
    return value


@pytest.fixture(scope="module")
def boards(spark):
    bodies = generate_malformed_bodies(DEPARTURES_PAYLOAD)
    responses_df = table(
        spark,
        "departure_responses",
        [board(response_id, body) for response_id, body in enumerate(bodies)],
    )
    return responses_df, [parsed(body) for body in bodies]


def test_board_validation_matches_python_reference(boards):
    responses_df, documents = boards
    assert values(
        responses.validate_board_structure(responses_df), "response_id", "verdict"
    ) == list(enumerate(map(verdict, documents)))


def test_departure_decoding_preserves_valid_fields(boards):
    responses_df, documents = boards
    paths = [
        "number",
        "status",
        "airline.iata",
        "aircraft.reg",
        "movement.airport.iata",
        "movement.scheduledTime.utc",
    ]
    columns = [path.replace(".", "__") for path in paths]
    rows = values(
        responses.extract_departure_rows(responses.decode_boards(responses_df)),
        "response_id",
        "position",
        *columns,
    )
    elements = [
        element
        for document in documents
        if verdict(document) == "ok"
        for element in document["departures"]
    ]
    for row, element in zip(rows, elements, strict=True):
        for path, decoded in zip(paths, row[2:]):
            if isinstance(
                raw_value := get_nested_value(element, *path.split(".")), str | None
            ):
                assert decoded == raw_value, element


def test_weather_decoding_preserves_valid_fields(spark):
    bodies = generate_malformed_bodies(WEATHER_PAYLOAD)
    responses_df = table(
        spark,
        "weather_responses",
        [
            make_weather_response(response_id, body)
            for response_id, body in enumerate(bodies)
        ],
    )
    rows = (
        responses.extract_weather_rows(responses.decode_weather(responses_df))
        .orderBy("response_id")
        .collect()
    )
    documents = [
        document for document in map(parsed, bodies) if isinstance(document, dict)
    ]
    for row, document in zip(rows, documents, strict=True):
        for decoded, path in [
            (row.temp_c, ("main", "temp")),
            (row.wind_speed, ("wind", "speed")),
        ]:
            raw_value = get_nested_value(document, *path)
            assert decoded == (
                raw_value if type(raw_value) in (int, float) else None
            ), document
        if isinstance(
            condition := get_nested_value(document, "weather", 0, "main"), str | None
        ):
            assert row.weather_main == condition, document
