"""Tests for decoding and landing stored responses. All bodies, including malformed ones, are synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import udf

from gatewind.landing import airports, jobs, responses
from gatewind.landing.zone import MANIFEST, LandingZone
from tests.rows import (
    AIRPORTS,
    at,
    board,
    make_departure_entry,
    make_landed_flight,
    to_parquet_bytes,
    make_weather_response,
)
from tests.support import (
    assert_same_rows,
    local_path,
    table,
    values,
    get_table_versions,
)


def test_board_validation_returns_first_matching_verdict(spark):
    cases = {
        None: ("unreadable", None),
        "": ("unreadable", None),
        '{"departures": [{}]': ("unreadable", None),
        '{"departures": [{}]} x': ("unreadable", None),
        '{"departures": [{}]}, {}': ("unreadable", None),
        '{"departures":[{"number":"X"}]},{"__end_of_body":true}]} junk': (
            "unreadable",
            None,
        ),
        '{"departures":[{"number":"X"}]},{"__end_of_body":0}]} junk': (
            "unreadable",
            None,
        ),
        "{'departures': []}": ("unreadable", None),
        '[{"departures": [{}]}]': ("not_object", None),
        "null": ("not_object", None),
        '"text"': ("not_object", None),
        "{}": ("empty", 0),
        '{"Departures": [{}], "inner": {"departures": 1}}': ("empty", 0),
        '{"departures": []}': ("empty", 0),
        '{"departures": null}': ("not_list", None),
        '{"departures": "[{}]"}': ("not_list", None),
        '{"departures": ""}': ("not_list", None),
        '{"departures": {"number": "1"}}': ("not_list", None),
        '{"departures": [{}, null]}': ("bad_element", 2),
        '{"departures": [1, {}, {}], "after": {"a": 1}}': ("bad_element", 3),
        '{"departures": [{}, [{}]]}': ("bad_element", 2),
        '{"departures": ["{}", ""]}': ("bad_element", 2),
        ' {"a": 1,\n"departures" : [ {}, {"number": [1], "isCargo": "x"} ] } ': (
            "ok",
            2,
        ),
    }
    responses_df = table(
        spark,
        "departure_responses",
        [board(response_id, body) for response_id, body in enumerate(cases)],
    )
    results = responses.validate_board_structure(responses_df).collect()
    assert {
        list(cases)[row.response_id]: (row.verdict, row.element_count)
        for row in results
    } == cases
    assert (
        responses.extract_departure_rows(responses.decode_boards(responses_df)).count()
        == 2
    )


def test_type_mismatches_do_not_affect_other_fields(spark):
    elements = [
        make_departure_entry(
            " xa 1",
            isCargo="perhaps",
            aircraft="unknown",
            callsign="wrong case",
            callSign="XAA1",
        ),
        make_departure_entry(
            2,
            movement={"quality": "x", "airport": [{"iata": "DEN"}], "terminal": 4},
            airline={"iata": "XA"},
        ),
        make_departure_entry(
            "XA 3", movement={"quality": ["Basic", "Live"], "runwayTime": ""}
        ),
    ]
    departures_df = responses.extract_departure_rows(
        responses.decode_boards(
            table(spark, "departure_responses", [board(1, elements)])
        )
    )
    columns = (
        "number",
        "callsign",
        "movement__airport__iata",
        "movement__terminal",
        "airline__iata",
    )
    assert values(departures_df, *columns, "movement__quality") == [
        (" xa 1", "XAA1", "DEN", None, None, None),
        ("2", None, None, "4", "XA", None),
        ("XA 3", None, None, None, None, ["Basic", "Live"]),
    ]


def test_only_missing_or_invalid_weather_fields_become_null(spark):
    bodies = [
        {
            "main": {"temp": "3.5", "pressure": 1013},
            "weather": [{"main": "Rain"}, {"main": "Fog"}],
        },
        {"main": {"temp": "warm", "pressure": 990.5}, "weather": []},
        {"main": None, "weather": {"main": "Fog"}},
        {"weather": ['{"main": "Rain"}']},
        {"weather": [{"main": 'Light "rain"'}, 7]},
    ]
    responses_df = table(
        spark,
        "weather_responses",
        [
            make_weather_response(response_id, body)
            for response_id, body in enumerate(bodies)
        ],
    )
    weather_df = responses.extract_weather_rows(responses.decode_weather(responses_df))
    assert values(
        weather_df, "response_id", "temp_c", "pressure", "weather_main", "city_id"
    ) == [
        (0, 3.5, 1013, "Rain", 7),
        (1, None, 990.5, None, 7),
        (2, None, None, None, 7),
        (3, None, None, None, 7),
        (4, None, None, 'Light "rain"', 7),
    ]


def test_string_fields_preserve_integer_digits_and_float_values(spark):
    literals = ["4", "123456789012345678901234", "1.50", "1e3"]
    boards = [
        board(response_id, '{"departures": [{"number": ' + text + "}]}")
        for response_id, text in enumerate(literals)
    ]
    departures_df = responses.extract_departure_rows(
        responses.decode_boards(table(spark, "departure_responses", boards))
    )
    assert [number for _, number in values(departures_df, "response_id", "number")] == [
        *literals[:2],
        "1.5",
        "1000.0",
    ]


def test_run_reads_each_body_once(spark, lake):
    read_count = spark.sparkContext.accumulator(0)

    @udf("string")
    def count_reads(body):
        read_count.add(1)
        return body

    response_tables = {
        "departure_responses": [board(1, [make_departure_entry()]), board(2, "{")],
        "weather_responses": [
            make_weather_response(1, {}),
            make_weather_response(2, "[]"),
        ],
    }
    input_dfs = [
        table(spark, name, rows).withColumn("body", count_reads("body"))
        for name, rows in response_tables.items()
    ]
    assert (
        jobs.poll_and_land(
            LandingZone(lake), *input_dfs, table(spark, "airports", AIRPORTS)
        ).count()
        == 3
    )
    assert read_count.value == 4


def test_weather_targets_require_coordinates_but_allow_null_code(spark):
    airport_rows = [
        {"airport_code": code, "lat": 1.0, "lon": 1.0} for code in (None, " ", " bos")
    ] + AIRPORTS[-1:]
    assert values(
        responses.get_weather_targets(table(spark, "airports", airport_rows)),
        "airport_code",
    ) == [None, " bos"]


def test_airport_codes_are_matched_exactly(spark):
    codes = ["BOS", "BOS", "jfk", " PHL", " ", None, "ZZZ"]
    flights = [
        make_landed_flight(departure_airport_iata=code, movement__airport__iata="NAN")
        for code in codes
    ]
    matched_df = airports.airports_in_use(
        table(spark, "landed_flights", flights), table(spark, "airports", AIRPORTS)
    )
    assert_same_rows(matched_df, [("BOS", 42.4, -71.0), ("NAN", None, 177.4)])


@pytest.mark.parametrize(
    ("by_minute", "ending"), [(True, "hr=02/min=30"), (False, "hr=02")]
)
def test_departures_land_as_snappy_files_listed_in_manifest(
    spark, lake, by_minute, ending
):
    zone = LandingZone(
        lake, ingested_at=at("09:00"), by_minute=by_minute, tags={"attempt": 2}
    )
    responses_df = table(
        spark,
        "departure_responses",
        [board(1, [make_departure_entry()] * 2, at("02:30:40")), board(2, "<html>")],
    )
    landed_df = jobs.land_departures(zone, responses_df)

    partition_path = f"bronze/departures/dt=2026-03-08/{ending}"
    assert (
        values(landed_df, "folder", "window_end_utc", "sched_dep_date")
        == [(partition_path, at("05:30:40"), "2026-03-08")] * 2
    )
    (entry,) = lake.read(MANIFEST).collect()
    assert (entry.source, entry.ingested_at, entry.tags) == (
        "boardfeed",
        at("09:00"),
        {"attempt": "2"},
    )
    assert entry.folder_time == at("02:30" if by_minute else "02:00")
    metadata = pq.read_metadata(local_path(zone.root) / entry.file_path)
    assert (metadata.num_rows, metadata.row_group(0).column(0).compression) == (
        entry.row_count,
        "SNAPPY",
    )
    assert values(lake.read("quarantine.departure_responses"), "body", "verdict") == [
        ("<html>", "unreadable")
    ]


def test_temporary_files_from_failed_write_are_not_committed(spark, lake):
    zone = LandingZone(lake)
    orphaned_dir = (
        local_path(zone.root)
        / "bronze/departures/_temporary/0/task_1_0001_m_000000/dt=2026-03-08/hr=06/min=00"
    )
    orphaned_dir.mkdir(parents=True)
    (orphaned_dir / "part-0.parquet").write_bytes(
        to_parquet_bytes({"number": ["XA 1"]})
    )
    assert (
        jobs.land_departures(
            zone,
            table(spark, "departure_responses", [board(1, [make_departure_entry()])]),
        ).count()
        == 1
    )


def test_manifest_records_parent_file_of_landed_airports(spark, lake):
    flights_df = table(
        spark,
        "landed_flights",
        [
            make_landed_flight("a"),
            make_landed_flight("b", movement__airport__iata=None),
        ],
    )
    jobs.land_airports_in_use(
        LandingZone(lake), flights_df, table(spark, "airports", AIRPORTS)
    )
    assert values(lake.read(MANIFEST), "parent", "row_count") == [("a", 2), ("b", 1)]


def test_landing_rejects_empty_inputs_and_missing_columns(spark, lake):
    zone = LandingZone(lake)
    airports_df = table(spark, "airports", AIRPORTS)
    empty_flights_df = table(spark, "landed_flights", [])
    empty_weather_df = table(spark, "weather_responses", [])
    with pytest.raises(ValueError, match="no departure"):
        jobs.land_departures(zone, table(spark, "departure_responses", [board(1, [])]))
    with pytest.raises(ValueError, match="no weather response"):
        jobs.land_weather(zone, empty_weather_df)
    with pytest.raises(ValueError, match=r"\['lat'\]"):
        jobs.land_weather(zone, empty_weather_df.drop("lat"))
    with pytest.raises(ValueError, match="no landed flight"):
        jobs.land_airports_in_use(zone, empty_flights_df, airports_df)
    with pytest.raises(ValueError, match=r"\['movement__airport__iata'\]"):
        jobs.land_airports_in_use(
            zone, empty_flights_df.drop("movement__airport__iata"), airports_df
        )


def test_runs_are_idempotent_and_report_failures(spark, lake):
    boards = [
        board(1, [make_departure_entry()], at("05:59:59")),
        board(2, "{", at("06:00")),
    ]
    weather_responses = [
        make_weather_response(1, {}, at("00:00")),
        make_weather_response(2, {}, at("00:00"), airport_code="JFK"),
    ]
    weather_responses.append(make_weather_response(3, {}, at("07:00")))

    def run_landing() -> list:
        inputs = zip(jobs.RUN_INPUTS, (boards, weather_responses, AIRPORTS))
        batches_df = jobs.poll_and_land(
            LandingZone(lake), *(table(spark, name, rows) for name, rows in inputs)
        )
        return values(
            batches_df,
            "hour(run_start)",
            "feed",
            "row_count",
            "split(parent_folder, '/')[1]",
        )

    first_run = [
        (0, "airports", 2, "departures"),
        (0, "departures", 1, None),
        (0, "weather", 1, "airports"),
    ]
    assert run_landing() == first_run
    assert values(lake.read(jobs.RUN_REPORT), "hour(run_start)", "failed") == [
        (0, False),
        (6, True),
    ]

    versions_before = get_table_versions(lake, MANIFEST, "quarantine")
    assert run_landing() == first_run
    assert get_table_versions(lake, MANIFEST, "quarantine") == versions_before

    boards.append(board(3, [make_departure_entry()], at("06:10")))
    assert run_landing() == first_run + [(6, *batch[1:]) for batch in first_run]
    assert values(lake.read(jobs.RUN_REPORT), "failed") == [False, False]
