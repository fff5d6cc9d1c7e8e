"""Compare every query that has reference SQL against DuckDB, using the shared and edge-case datasets."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from gatewind.queries import QUERIES
from tests import odd_tables
from tests.support import assert_same_rows, run_sql, get_shared_data_dir, write_tables


def _find_reference_sql(name: str) -> str | None:
    module = QUERIES[name].__module__.replace(".queries", ".duckdb_sql")
    return importlib.util.find_spec(module) and getattr(
        importlib.import_module(module), name.upper(), None
    )


REFERENCE_SQL = {name: sql for name in QUERIES if (sql := _find_reference_sql(name))}


@pytest.fixture(scope="module")
def results(spark, request, tmp_path_factory):
    """Run the selected cases on Spark and DuckDB. Cases run concurrently because small queries leave most cores idle."""
    data_dirs = {
        "shared": get_shared_data_dir("sf0.01"),
        "odd": write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.build(seed=1)),
    }

    def run_case(name: str, tables: str) -> tuple[list, list]:
        df = QUERIES[name](spark, data_dirs[tables])
        return df.collect(), run_sql(REFERENCE_SQL[name], data_dirs[tables], df.columns)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["tables"]): pool.submit(run_case, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.filterwarnings("ignore:nothing was loaded")
@pytest.mark.parametrize("tables", ["shared", "odd"])
@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(results, name, tables):
    actual, expected = results[name, tables].result()
    assert expected, "the tables give this query nothing to do"
    assert_same_rows(actual, expected)
