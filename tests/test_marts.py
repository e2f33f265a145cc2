"""Tests for building the star schema from hand-written listings and updating the stored marts."""

from datetime import date
from hashlib import md5
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit

from aeromart.analytics.queries import aircraft_turnarounds
from aeromart.cli import main
from aeromart.ingest.batches import withdraw
from aeromart.ingest.queries import batch_replace
from aeromart.marts import physical, queries, store
from aeromart.marts.calendar import build_calendar
from aeromart.marts.inputs import read_flights
from aeromart.marts.staged import StagedListings
from aeromart.marts.staging import stage_listings
from aeromart.marts.store import Marts, mart_listings
from aeromart.plans.queries import refresh_end_to_end
from aeromart.plans.refresh import Refresh
from aeromart.sources.scratch import materialize
from aeromart.sources.stored import stored_tables
from aeromart.sources.tables import import_table, read_table
from tests import awkward
from tests.builders import (
    body,
    frame,
    operated_by,
    page_row,
    raw_row,
    record,
    usage_row,
    write_tables,
)
from tests.compare import assert_matches, assert_same_rows, rows_of, run_specification
from tests.failures import failing_writes

NULL_FLIGHT_CODES = {"number": None, "iata": None, "icao": None}
AIRFRAME = {"icao24": "ABC001", "registration": "Q-AAA"}
LISTINGS = [
    raw_row("r01", record()),
    raw_row(
        "r02", record(flight_status="landed", aircraft=AIRFRAME), "2026-06-24 19:00"
    ),
    raw_row("r03", record("B", 900, flight__codeshared=operated_by("A", 100))),
    raw_row("r04", record("A", 104, flight__codeshared=None)),
    raw_row("r05", record("C", 105, airline__name="empty", flight_status=None)),
    raw_row("r06", record("A", 106, arrival__iata="PEK", arrival__timezone="+8")),
    raw_row("r07", record("A", 107, departure__iata=None)),
    raw_row("r08", record(flight=NULL_FLIGHT_CODES)),
    raw_row("r09", record(flight=NULL_FLIGHT_CODES)),
    raw_row("r10", record("A", 110, flight_date="2027-01-01")),
    raw_row("r11", record("A", 111, flight_status="unknown")),
    raw_row("r12", record("A", 112, airline__iata=None, aircraft={"icao24": "ABC001"})),
    raw_row("r13", record("D", 901, flight__codeshared=operated_by("a", 100))),
]

SPECIFICATIONS = {
    "fact_flight": "flight_fact_rows",
    "dim_date": "calendar_days",
    "dim_airport": "airport_dimension_rows",
    "dim_airline": "airline_dimension_rows",
    "dim_aircraft": "aircraft_dimension_rows",
}


def key(text):
    return md5(text.encode()).hexdigest()


def assert_star_schema_matches(marts, data_dir):
    for name, table in marts.read().items():
        assert_matches(
            table.drop("updated_at"), run_specification(SPECIFICATIONS[name], data_dir)
        )


def write_reloaded_tables(base_dir, raw_rows, pages):
    """Write the raw table produced by loading `pages` into `raw_rows`; return its directory."""
    initial_dir = write_tables(
        base_dir / "before", flights_raw=raw_rows, api_pages=pages
    )
    return write_tables(
        base_dir / "after",
        flights_raw=run_specification("reloaded_raw", initial_dir).to_pylist(),
    )


def test_rebuild_creates_star_schema_from_listings(spark, tmp_path):
    marts = Marts(spark, str(tmp_path))
    stale_row = raw_row("gone", record("Z", flight_date="2025-01-01"))
    marts.rebuild(frame(spark, "flights_raw", [stale_row]))
    marts.rebuild(frame(spark, "flights_raw", LISTINGS))
    tables = marts.read()

    facts = {row["raw_id"]: row for row in tables["fact_flight"].collect()}
    assert {row["raw_id"] for row in LISTINGS} ^ set(facts) == {"r01", "r07", "r09"}
    assert facts["r02"][:6] == (
        "fcb20f20ca92832e02a5775a6752660d",
        20260624,
        *map(key, ["NBO", "LHR", "XA", "ABC001"]),
    )
    assert facts["r08"]["flight_key"] == key("2026-06-24||NBO|LHR")
    assert (facts["r12"]["airline_key"], facts["r03"]["aircraft_key"]) == (
        key("XXA"),
        None,
    )

    assert rows_of(
        tables["dim_airline"], "airline_icao", "airline_iata", "airline_name"
    ) == [
        ("XXA", "XA", "Carrier A"),
        ("XXA", None, "Carrier A"),
        ("XXB", "XB", "Carrier B"),
        ("XXC", "XC", None),
        ("XXD", "XD", "Carrier D"),
        ("XXa", "Xa", "Carrier a"),
    ]
    assert rows_of(tables["dim_aircraft"], "aircraft_registration") == [("Q-AAA",)]
    assert (
        dict(rows_of(tables["dim_airport"], "airport_iata", "timezone"))["PEK"] is None
    )
    assert (
        dict(rows_of(spark.table("stg_airports"), "airport_iata", "timezone"))["PEK"]
        == "+8"
    )
    assert spark.table("stg_flights").count() == 13


def test_physical_flights_deduplicate_codeshares_but_not_unidentified_listings(spark):
    flights = physical.physical_flights(
        stage_listings(frame(spark, "flights_raw", LISTINGS))
    )
    unshared_ids = ["r04", "r05", "r06", "r08", "r09", "r10", "r11", "r12"]
    expected = [("r02", 2, True), *((raw_id, 0, False) for raw_id in unshared_ids)]
    assert rows_of(flights, "raw_id", "codeshare_count", "is_shared") == expected


def test_calendar_is_sorted_with_iso_weeks_and_sunday_as_zero(spark):
    days = build_calendar(spark).collect()
    assert len(days) == 1096 and days == sorted(days)
    sunday = date(2024, 1, 7)
    assert days[6] == (
        20240107,
        sunday,
        2024,
        1,
        1,
        "Jan",
        1,
        7,
        0,
        "Sun",
        True,
        "Winter",
    )
    assert (days[364]["year"], days[364]["week_of_year"], days[-1]["week_of_year"]) == (
        2024,
        1,
        53,
    )


def test_merge_matches_rebuild_after_failure_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    raw = read_table(spark, awkward_dir, "flights_raw")
    new_listings = materialize(mart_listings(raw.filter("source_name != 'quiet'")))
    marts = Marts(spark, str(tmp_path))
    marts.rebuild(raw.filter("source_name = 'quiet'"))
    initial_rows = rows_of(marts.fact.read())

    with failing_writes("fact_flight"), pytest.raises(OSError):
        marts.merge(new_listings)
    assert rows_of(marts.fact.read()) == initial_rows

    marts.merge(new_listings)
    assert_star_schema_matches(marts, awkward_dir)
    merged_rows = [rows_of(table) for table in marts.read().values()]
    files = [set(table.inputFiles()) for table in marts.read().values()]
    marts.merge(new_listings)
    assert [rows_of(table) for table in marts.read().values()] == merged_rows
    assert [set(table.inputFiles()) for table in marts.read().values()] == files


def test_fact_reload_matches_full_rebuild(spark, awkward_dir, tmp_path, either_size):
    tables = awkward.tables()
    reloaded_dir = write_reloaded_tables(
        tmp_path, tables["flights_raw"], tables["api_pages"]
    )
    old, new = (
        {
            row[:4]: row[-1]
            for row in rows_of(run_specification("flight_dedup", data_dir))
        }
        for data_dir in (awkward_dir, reloaded_dir)
    )
    change_types = {
        (False, True): "inserted",
        (True, False): "deleted",
        (True, True): "updated",
    }
    expected = [
        (
            *flight,
            change_types[flight in old, flight in new],
            old.get(flight),
            new.get(flight),
        )
        for flight in old | new
        if old.get(flight) != new.get(flight)
    ]
    assert {change[4] for change in expected} == set(change_types.values())

    warehouse = str(tmp_path / "warehouse")
    changes = queries.fact_reload_changes(spark, awkward_dir, warehouse=warehouse)
    assert_same_rows(rows_of(changes), expected)
    stored_fact = Marts(spark, warehouse).read()["fact_flight"].drop("updated_at")
    assert_matches(stored_fact, run_specification("flight_fact_rows", reloaded_dir))


def test_refresh_resumes_after_failure_and_is_idempotent(spark, awkward_dir, tmp_path):
    tables = awkward.tables()
    statuses = dict(
        rows_of(
            run_specification("ingest_run", awkward_dir), "page_id", "execution_status"
        )
    )
    loaded_pages = [
        page for page in tables["api_pages"] if statuses[page["page_id"]] == "SUCCESS"
    ]
    reloaded_dir = write_reloaded_tables(tmp_path, tables["flights_raw"], loaded_pages)

    warehouse = str(tmp_path / "warehouse")
    with failing_writes("fact_flight"), pytest.raises(OSError):
        refresh_end_to_end(spark, awkward_dir, warehouse=warehouse)
    summary = rows_of(refresh_end_to_end(spark, awkward_dir, warehouse=warehouse))

    job = Refresh(spark, warehouse)
    assert_star_schema_matches(job.marts, reloaded_dir)
    assert_matches(
        job.check_report.read(), run_specification("check_suite", reloaded_dir)
    )
    facts = run_specification("fact_listings", reloaded_dir).to_pylist()
    expected = []
    for day in {fact["date_key"] for fact in facts}:
        rows = [fact for fact in facts if fact["date_key"] == day]
        routes = {(row["origin"], row["destination"]) for row in rows}
        codeshares = sum(row["is_codeshare"] for row in rows)
        latest_ts = max(row["ingestion_timestamp"] for row in rows)
        expected.append(
            (
                day,
                len(rows),
                codeshares,
                len(routes),
                latest_ts,
                20240101 <= day <= 20261231,
            )
        )
    assert_same_rows(summary, expected)

    dimensions = job.marts.dimensions.tables.values()
    output_tables = [job.ingestion.raw, job.marts.fact, job.check_report, *dimensions]
    versions = [table.version() for table in output_tables]
    assert (
        rows_of(refresh_end_to_end(spark, awkward_dir, warehouse=warehouse)) == summary
    )
    assert [table.version() for table in output_tables] == versions


def test_incremental_refresh_applies_new_and_replaced_batches(spark, tmp_path):
    ledgers = {"usage_ledger": [usage_row()], "run_ledger": []}
    data_dir = write_tables(tmp_path, flights_raw=LISTINGS, **ledgers)
    job = Refresh(spark, str(tmp_path / "warehouse"))
    job.ingestion.import_state(data_dir)

    def refresh_and_get_ids(*pages):
        job.ingestion.run(frame(spark, "api_pages", list(pages)))
        job.marts.follow(job.ingestion.raw, incremental=True)
        return {raw_id for (raw_id,) in rows_of(job.marts.fact.read(), "raw_id")}

    initial_ids = refresh_and_get_ids()
    unaffected_files = job.marts.fact.read(["2027-01-01"]).inputFiles()
    new_page = page_row(1, body([record("A", 111), record("E", 5)]), "2026-06-24 21:00")
    assert refresh_and_get_ids(new_page) ^ initial_ids == {
        "r11",
        "page-1-0",
        "page-1-1",
    }
    empty_page = page_row(2, body([]), "2026-06-24 19:30")
    assert refresh_and_get_ids(empty_page) ^ initial_ids == {
        "r11",
        "page-1-0",
        "page-1-1",
        "r01",
        "r02",
    }
    assert job.marts.fact.read(["2027-01-01"]).inputFiles() == unaffected_files


def test_update_matches_rebuild_after_mixed_loads_publishes_and_failures(
    spark, tmp_path
):
    rng = Random(3)
    warehouse = str(tmp_path / "warehouse")
    ids = iter(range(60))

    def run_cli(command, *args):
        return main([command, "--warehouse", warehouse, *args], spark)

    def make_random_listing():
        return record(
            rng.choice("AaBb"),
            rng.randrange(2),
            flight_date=rng.choice(
                ["2026-06-24", "2026-06-25", "2026-08-01", "1926-06-24"]
            ),
            departure__airport=f"Name {rng.randrange(30)}",
            arrival__iata=rng.choice(["LHR", "LHR", f"Q{rng.randrange(30)}"]),
            aircraft={
                "icao24": str(rng.randrange(9)),
                "registration": str(rng.random()),
            },
            flight__codeshared=rng.choice([None, operated_by("a", 0)]),
        )

    def load_batch(day_offset, size):
        page_id = next(ids)
        records = [make_random_listing() for _ in range(size)]
        page = page_row(
            page_id, body(records), f"2026-06-{20 + day_offset} 10:{page_id:02}"
        )
        run_cli(
            "load", "--data", write_tables(tmp_path / str(page_id), api_pages=[page])
        )

    def assert_update_equals_rebuild(*args, calendar_days=1096):
        run_cli("update", *args)
        raw_rows = read_table(spark, warehouse, "flights_raw").toArrow().to_pylist()
        data_dir = write_tables(tmp_path / str(next(ids)), flights_raw=raw_rows)
        marts = Marts(spark, warehouse)
        tables = marts.read()
        assert tables.pop("dim_date").count() == calendar_days
        for name, table in tables.items():
            assert_matches(
                table.drop("updated_at"),
                run_specification(SPECIFICATIONS[name], data_dir),
            )
        flights = marts.physical.read().drop(
            "physical_flight_key", *physical.NATURAL_KEYS
        )
        assert_matches(
            flights.drop("updated_at"),
            run_specification("physical_fact_rows", data_dir),
        )

    load_batch(0, 8)
    run_cli("update")
    load_batch(1, 8)
    run_cli("publish")
    load_batch(1, 3)
    assert_update_equals_rebuild()
    for failing_table in ("batch_flight_dates", "fact_flight"):
        load_batch(2, 8)
        load_batch(rng.randrange(2), rng.randrange(1, 6))
        with failing_writes(failing_table), pytest.raises(OSError):
            run_cli("update")
        load_batch(2, 0)
        assert_update_equals_rebuild()
    run_cli(
        "publish", "--data", write_tables(tmp_path / "elsewhere", flights_raw=LISTINGS)
    )
    assert_update_equals_rebuild()
    assert_update_equals_rebuild("--calendar-until", "2027-12-31", calendar_days=1461)
    run_cli("withdraw", "batch_20260620_10")
    assert_update_equals_rebuild(calendar_days=1461)


def test_update_skips_unrelated_partitions_but_applies_carrier_code_case_change(
    spark, tmp_path
):
    rows = [
        raw_row("fallback", record(), "2026-06-22 12:00"),
        raw_row("winner", record(), "2026-06-24 12:00"),
        raw_row("capital", record("B"), "2026-06-24 12:00"),
        raw_row("unrelated", record("b", flight_date="2026-06-01"), "2026-06-01 12:00"),
    ]
    warehouse = str(tmp_path / "warehouse")
    raw = import_table(
        spark, write_tables(tmp_path, flights_raw=rows), warehouse, "flights_raw"
    )
    marts = Marts(spark, warehouse, physical_flights=True)
    marts.follow(raw)
    withdraw(raw, col("batch_id") == "batch_20260624_12")
    for uri in [*raw.read().inputFiles(), *marts.fact.read().inputFiles()]:
        if "2026-06-01" in uri:
            Path(urlparse(uri).path).write_text(
                "Spoiled by this test, so that reading it fails."
            )

    marts.follow(raw, incremental=True)
    assert rows_of(marts.fact.read(["2026-06-24"]), "raw_id") == [("fallback",)]
    flights = rows_of(marts.physical.read(), "raw_id", "operating_airline_key")
    assert flights == [("fallback", key("XA")), ("unrelated", key("Xb"))]


@pytest.mark.parametrize("has_digests", [True, False])
def test_withdrawal_parses_only_listings_of_affected_flights(
    spark, tmp_path, monkeypatch, as_if_large, has_digests
):
    def mart_listings_spy(df):
        parsed_ids.update(raw_id for (raw_id,) in rows_of(df, "raw_id"))
        return mart_listings(df)

    rows = [
        raw_row(f"early {n}", record("A", n), "2026-06-22 12:00") for n in range(20)
    ]
    rows += [raw_row("winner", record("A", 7), "2026-06-24 12:00")]
    warehouse = str(tmp_path / "warehouse")
    parsed_ids = set()
    raw = import_table(
        spark, write_tables(tmp_path, flights_raw=rows), warehouse, "flights_raw"
    )
    marts = Marts(spark, warehouse)
    marts.follow(raw)
    if not has_digests:
        index = stored_tables(spark, warehouse)["batch_flight_dates"]
        null_digests = dict.fromkeys(["flight_digest", "raw_digest"], lit(None))
        index.replace(index.read().withColumns(null_digests).distinct())
    withdraw(raw, col("batch_id") == "batch_20260624_12")

    monkeypatch.setattr(store, "mart_listings", mart_listings_spy)
    marts.follow(raw, incremental=True)
    early_ids = {f"early {n}" for n in range(20)}
    assert rows_of(marts.fact.read(), "raw_id") == [
        (raw_id,) for raw_id in sorted(early_ids)
    ]
    assert parsed_ids == {"winner", *({"early 7"} if has_digests else early_ids)}


def test_reports_read_staged_listings_unless_stale(spark, awkward_dir, tmp_path):
    tables = awkward.tables()
    reloaded_dir = write_reloaded_tables(
        tmp_path, tables["flights_raw"], tables["api_pages"]
    )
    warehouse = str(tmp_path / "warehouse")
    import_table(spark, awkward_dir, warehouse, "flights_raw")
    staged = StagedListings(spark, warehouse)

    def assert_reads_from(table_name, data_dir):
        flights = queries.physical_flights(spark, warehouse)
        assert all(
            f"{warehouse}/{table_name}/" in path for path in flights.inputFiles()
        )
        assert_matches(flights, run_specification("physical_flights", data_dir))

    staged.update()
    assert_reads_from("listings", awkward_dir)
    batch_replace(spark, awkward_dir, warehouse=warehouse)
    assert_reads_from("flights_raw", reloaded_dir)
    staged.update()
    assert_reads_from("listings", reloaded_dir)
    assert_matches(
        staged.table.read().drop("batch_date"),
        run_specification("stg_flights", reloaded_dir),
    )


def test_reports_read_stored_flights_unless_stale(spark, awkward_dir, tmp_path):
    warehouse = str(tmp_path / "warehouse")
    raw = import_table(spark, awkward_dir, warehouse, "flights_raw")
    Marts(spark, warehouse, physical_flights=True).follow(raw)

    def reads_from(table_name, flights):
        return {
            f"{warehouse}/{table_name}/" in path for path in flights.inputFiles()
        } == {True}

    stored = read_flights(spark, warehouse, *physical.MEASURES)
    assert reads_from(physical.MART, stored)
    assert_matches(
        stored,
        run_specification("physical_flights", awkward_dir).select(stored.columns),
    )
    turnarounds = aircraft_turnarounds(spark, warehouse)
    assert_matches(turnarounds, run_specification("aircraft_turnarounds", awkward_dir))

    assert reads_from("flights_raw", read_flights(spark, warehouse, "airline_name"))
    raw.append(raw.read().limit(1).withColumn("raw_id", lit("late")))
    assert reads_from("flights_raw", read_flights(spark, warehouse, *physical.MEASURES))
