"""Tests that each query with a SQL specification returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from aeromart.plans.catalog import named_queries, specification
from tests.awkward import LARGE_DATA_SETTINGS
from tests.compare import assert_matches, rows_of, run_specification

QUERIES = named_queries()

# These queries also return a wall-clock timestamp, which the SQL specification cannot reproduce.
TIMESTAMPED_QUERY_SPECS = {
    "dim_airport": "airport_dimension_rows",
    "dim_airline": "airline_dimension_rows",
    "dim_aircraft": "aircraft_dimension_rows",
    "fact_flight": "flight_fact_rows",
    "publish_physical_flights": "physical_fact_rows",
    "run_audit": "audited_runs",
}
QUERIES_WITH_SPECS = [
    name for name in QUERIES if name in TIMESTAMPED_QUERY_SPECS or specification(name)
]

SETUPS = {"sample": ("sample_dir", {}), "awkward": ("awkward_dir", LARGE_DATA_SETTINGS)}


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected queries concurrently, as one query on small data leaves most cores idle."""

    def run_query(name, data_dir, settings):
        session = spark.newSession()
        for key, value in settings.items():
            session.conf.set(key, value)
        return QUERIES[name](session, data_dir).toArrow(), data_dir

    selected_tests = [
        item for item in request.session.items if item.parent is request.node
    ]
    pool, futures = ThreadPoolExecutor(4), {}
    for case in (item.callspec.params for item in selected_tests):
        dir_fixture, settings = SETUPS[case["setup"]]
        with suppress(pytest.skip.Exception):
            args = (case["name"], request.getfixturevalue(dir_fixture), settings)
            futures[case["name"], case["setup"]] = pool.submit(run_query, *args)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("setup", SETUPS)
@pytest.mark.parametrize("name", QUERIES_WITH_SPECS)
def test_query_matches_sql_specification(request, results, name, setup):
    request.getfixturevalue(SETUPS[setup][0])
    result, data_dir = results[name, setup].result()
    if name == "publish_physical_flights":
        assert pc.count_distinct(result["physical_flight_key"]).as_py() == len(result)
        result = result.drop_columns("physical_flight_key")
    if name == "run_audit":
        ledger = pq.read_table(f"{data_dir}/run_ledger.parquet")
        before = set(rows_of(ledger))
        after = set(rows_of(result))
        assert before < after and all(
            end > start for _, _, start, end, *_ in after - before
        )
        result = result.drop_columns("execution_end")
    elif name in TIMESTAMPED_QUERY_SPECS:
        assert result.column_names[-1] == "updated_at"
        assert pc.count_distinct(result["updated_at"]).as_py() == 1
        result = result.drop_columns("updated_at")
    assert_matches(
        result, run_specification(TIMESTAMPED_QUERY_SPECS.get(name, name), data_dir)
    )
