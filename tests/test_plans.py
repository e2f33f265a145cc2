"""Tests for the physical plan properties that determine whether a job scales."""

import re
from datetime import UTC, datetime

import pytest

from aeromart.marts import fact
from aeromart.marts.store import Marts, mart_listings
from aeromart.plans.catalog import named_queries
from aeromart.quality.checks import run_checks
from aeromart.sources.scratch import materialize
from aeromart.sources.tables import read_table
from tests.compare import rows_of

QUERIES = named_queries()

SHUFFLE_COUNTS = {
    "stg_flights": 0,
    "check_casts": 0,
    "promote_raw_fields": 0,
    "page_counts": 1,
    "source_defect_profile": 1,
    "airport_candidates": 1,
    "flight_dedup": 1,
    "flight_board_as_of": 1,
    "flight_state_history": 1,
    "physical_flights": 2,
    "airline_reliability": 2,
    "airport_traffic": 2,
    "delay_patterns": 2,
    "route_performance": 3,
    "codeshare_partnerships": 4,
    "airport_peak_hour": 4,
    "missed_connections": 5,
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(("name", "shuffles"), SHUFFLE_COUNTS.items())
def test_plan_has_one_scan_one_parse_and_expected_shuffles(
    spark, sample_dir, plan_of, name, shuffles
):
    plan = plan_of(QUERIES[name](spark, sample_dir))
    assert plan.count("FileScan") == plan.count("from_json(") == 1
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_flights_are_partially_deduplicated_before_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(QUERIES["airline_reliability"](spark, sample_dir))
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .* 1, Partial", plan)


def test_flight_board_as_of_pushes_down_timestamp_filter(
    spark, sample_dir, plan_of, set_conf
):
    set_conf("spark.sql.maxMetadataStringLength", "1000")
    plan = plan_of(QUERIES["flight_board_as_of"](spark, sample_dir))
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(ingestion_timestamp", plan)


def test_fact_scan_prunes_partitions_by_flight_date(
    spark, awkward_dir, tmp_path, plan_of
):
    marts = Marts(spark, str(tmp_path))
    marts.rebuild(read_table(spark, awkward_dir, "flights_raw"))
    plan = plan_of(marts.fact.read().filter("flight_date = DATE '2026-12-14'"))
    assert re.search(r"PartitionFilters: \[.*flight_date", plan)


def test_large_fact_is_shuffled_once_and_checked_in_one_pass(
    spark, awkward_dir, tmp_path, plan_of, as_if_large
):
    marts = Marts(spark, str(tmp_path))
    raw = read_table(spark, awkward_dir, "flights_raw")
    marts.rebuild(raw)
    listings = materialize(mart_listings(raw))
    tables = marts.read()
    plan = plan_of(fact.build_fact(listings, tables, datetime.now(UTC)))
    assert (
        plan.count("Window [") == plan.count("Exchange ") == plan.count("FileScan") == 1
    )

    scan_count = sum(plan_of(table).count("FileScan") for table in tables.values())
    plan = plan_of(run_checks(tables))
    assert (plan.count("FileScan"), plan.count("Exchange ")) == (scan_count, 2)

    tables["dim_airline"] = tables["dim_airline"].filter("airline_key < '8'")
    fact_df = fact.build_fact(listings, tables, datetime.now(UTC))
    airline_key_expr = "if(airline_key < '8', airline_key, NULL)"
    expected = tables["fact_flight"].selectExpr("raw_id", airline_key_expr)
    assert rows_of(fact_df, "raw_id", "airline_key") == rows_of(expected)


@pytest.mark.parametrize(
    ("name", "column"),
    [("page_records", "body"), ("quarantine_listings", "raw_payload")],
)
def test_large_inputs_are_parsed_by_one_query(
    spark, awkward_dir, as_if_large, name, column
):
    def get_recent_plans() -> dict[int, str]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        store = spark._jsparkSession.sharedState().statusStore()
        executions = store.executionsList(max(store.executionsCount() - 20, 0), 20)
        runs = (executions.apply(index) for index in range(executions.size()))
        return {run.executionId(): run.physicalPlanDescription() for run in runs}

    last_id = max(get_recent_plans(), default=-1)
    QUERIES[name](spark, awkward_dir).collect()
    plans = [
        plan
        for execution_id, plan in get_recent_plans().items()
        if execution_id > last_id
    ]
    assert (
        sum(bool(re.search(rf'"value":, [\w(]*{column}#', plan)) for plan in plans) == 1
    )
