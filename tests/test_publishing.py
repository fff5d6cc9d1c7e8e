"""Test that complete models are published to the catalog as plain Parquet tables."""

import pytest

from gatewind.operators.reshape import to_export_types
from gatewind.queries import QUERIES
from tests.rows import flight, make_bronze_reading
from tests.support import assert_same_rows, table, values, write_tables

MODELS = [
    "silver.flight_snapshots",
    "silver.flight_latest",
    "silver.weather_observations",
    "silver.weather_latest",
    "gold.training_rows",
    "gold.departure_facts",
]


@pytest.mark.parametrize("name", MODELS)
def test_model_is_published_with_custom_root_and_prefix(spark, tmp_path, name):
    data_dir = write_tables(
        tmp_path,
        bronze_flights=[flight("XA1"), flight("XA2")],
        bronze_weather=[make_bronze_reading()],
    )
    rows = QUERIES[name.partition(".")[2]](
        spark, data_dir, root=f"{tmp_path}/models", prefix="chosen_"
    ).collect()
    published_df = spark.table(f"chosen_{name}")
    assert rows and spark.catalog.getTable(f"chosen_{name}").tableType == "EXTERNAL"
    assert all(
        f"{tmp_path}/models/{name.replace('.', '/')}/" in path
        for path in published_df.inputFiles()
    )
    assert_same_rows(to_export_types(published_df), rows)


def test_default_table_name_is_stable_and_points_to_latest_build(spark, tmp_path):
    def build(code):
        return QUERIES["weather_latest"](
            spark,
            write_tables(tmp_path / code, bronze_weather=[make_bronze_reading(code)]),
        )

    first_df = build("BOS")
    database_count = spark.sql("SHOW DATABASES").count()
    assert values(spark.table("adhoc_silver.weather_latest"), "airport_iata") == ["BOS"]
    build("JFK")
    assert values(spark.table("adhoc_silver.weather_latest"), "airport_iata") == ["JFK"]
    assert (values(first_df, "airport_iata"), spark.sql("SHOW DATABASES").count()) == (
        ["BOS"],
        database_count,
    )


def test_all_lakehouse_layers_are_published_under_one_prefix(spark, lake, tmp_path):
    for number in ("XA1", "XA2"):
        lake.table("bronze.flights").append(
            table(spark, "bronze_flights", [flight(number)])
        )
    lake.table("bronze.weather").append(
        table(spark, "bronze_weather", [make_bronze_reading()])
    )
    row_counts = QUERIES["layer_tables"](
        spark, lake.root, root=str(tmp_path), prefix="layered_"
    )
    for name, row_count in values(row_counts, "table_name", "row_count"):
        assert (
            row_count
            == spark.table(f"layered_{name}").count()
            == (1 if "weather" in name else 2)
        )
