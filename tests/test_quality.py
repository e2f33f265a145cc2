"""Tests for data quality checks, the quarantine and payload profiling."""

from datetime import date

from aeromart.marts.staging import LISTING_COLUMNS
from aeromart.marts.store import Marts
from aeromart.quality import checks, profiles, queries
from aeromart.quality.quarantine import Quarantine
from tests.builders import at, frame, raw_row, record
from tests.compare import rows_of


def test_every_check_detects_injected_violations(spark):
    fact_schema = """
        flight_key string, date_key bigint, departure_airport_key string,
        arrival_airport_key string, flight_icao string, flight_iata string, flight_status string
    """
    fact_rows = [
        ("twice", 1, "a", "b", "X1", None, "landed"),
        ("twice", 1, "a", "b", None, "X1", "Landed"),
        (None, None, None, None, None, None, "Landed"),
        (None, 2, "a", "b", None, None, None),
    ]
    key_rows = [("k",), ("k",), ("k",), (None,), (None,), ("fine",)]
    airport_rows = [(key, key) for (key,) in key_rows]
    marts = {
        "fact_flight": frame(spark, fact_schema, fact_rows),
        "dim_date": frame(spark, "date_key bigint", [(1,), (1,), (None,), (None,)]),
        "dim_airport": frame(
            spark, "airport_key string, airport_iata string", airport_rows
        ),
        "dim_airline": frame(spark, "airline_key string", key_rows),
        "dim_aircraft": frame(spark, "aircraft_key string", key_rows),
    }
    report = rows_of(checks.run_checks(marts))
    assert len(report) == 17
    for table, column, name, failures, passed in report:
        has_two_nulls = name == "not_null" and (
            table != "fact_flight" or column == "flight_key"
        )
        assert (failures, passed) == (2 if has_two_nulls else 1, False), (
            table,
            column,
            name,
        )

    violations = {check.label: check.violations for check in checks.MART_CHECKS}
    assert rows_of(violations["fact_flight.*.duplicate_grain"](marts)) == [
        (1, "X1", "a", "b", 2)
    ]
    assert rows_of(
        violations["fact_flight.date_key.relationships"](marts), "date_key"
    ) == [(2,)]


def test_quarantine_splits_valid_and_rejected_rows_idempotently(spark, tmp_path):
    invalid_record = record(
        flight_status="unknown", arrival__scheduled="2026-06-23T23:00:00Z"
    )
    rows = [
        raw_row("backwards", invalid_record),
        raw_row("blank", record(departure__iata="", flight_status=None)),
        raw_row("empty", " {  } "),
    ]
    quarantine = Quarantine(spark, str(tmp_path))
    for _ in range(2):
        quarantine.rebuild(frame(spark, "flights_raw", rows))
    assert quarantine.valid().columns == [*LISTING_COLUMNS, "mended"]
    assert rows_of(quarantine.valid(), "raw_id") == [("blank",)]
    assert rows_of(quarantine.rejects(), "raw_id", "reasons", "raw_payload") == [
        ("backwards", "bad_status,arrival_before_departure", rows[0]["raw_payload"]),
        ("empty", "missing_date,missing_origin,missing_destination", " {  } "),
    ]


def test_repair_releases_fixable_rows_idempotently(spark, tmp_path):
    errors = {
        "flight_date": None,
        "flight_status": " Landed",
        "departure__iata": None,
        "departure__scheduled": "2026-06-24T22:00:00Z",
        "arrival__scheduled": "2026-06-24T06:00:00Z",
    }
    unfixable = record(flight_status="Active", arrival__iata=None, arrival__icao="XNEW")
    rows = [
        raw_row("fine", record()),
        raw_row("slips", record(**errors)),
        raw_row("bad", unfixable),
    ]
    quarantine = Quarantine(spark, str(tmp_path))
    quarantine.rebuild(frame(spark, "flights_raw", rows))
    assert rows_of(quarantine.repair()) == rows_of(quarantine.repair())
    columns = (
        "flight_date",
        "flight_status",
        "departure_airport_iata",
        "arrival_scheduled",
    )
    assert rows_of(quarantine.valid(), *columns, "mended") == [
        (date(2026, 6, 24), "scheduled", "NBO", at("2026-06-24 22:00"), False),
        (date(2026, 6, 25), "landed", "NBO", at("2026-06-25 06:00"), True),
    ]
    expected_rejects = [("missing_destination", rows[2]["raw_payload"])]
    assert rows_of(quarantine.rejects(), "reasons", "raw_payload") == expected_rejects


def test_individual_checks_detect_duplicates_in_warehouse(spark, tmp_path):
    marts = Marts(spark, warehouse := str(tmp_path))
    marts.rebuild(frame(spark, "flights_raw", [raw_row("a", record())]))
    for table in (marts.fact, marts.dimensions.tables["dim_airline"]):
        table.append(table.read())
    assert rows_of(
        queries.check_duplicate_grain(spark, warehouse), "duplicate_count"
    ) == [(2,)]
    duplicates = rows_of(
        queries.check_unique(spark, warehouse), "table_name", "occurrences"
    )
    assert duplicates == [("dim_airline", 2), ("fact_flight", 2)]
    others = (
        queries.check_not_null,
        queries.check_relationships,
        queries.check_accepted_values,
    )
    assert all(check(spark, warehouse).isEmpty() for check in others)


def test_field_profile_recurses_into_nested_objects_but_not_arrays(spark):
    deep = {"a": {"a": {"a": {"a": {"a": {"a": None}}}}}}
    wide = {"a": [{"hidden": 1}], "A": 1, "odd `key`, <x>": {}}
    payloads = [deep, wide, {"A": 1.5, "": True}, [deep]]
    raw_df = frame(
        spark, "flights_raw", [raw_row(str(n), p) for n, p in enumerate(payloads)]
    )
    assert rows_of(
        profiles.profile_payload_fields(raw_df), "field_path", "json_type", "listings"
    ) == [
        ("", "boolean", 1),
        ("A", "number", 2),
        ("a", "array", 1),
        *((".".join("a" * depth), "object", 1) for depth in range(1, 6)),
        ("a.a.a.a.a.a", "null", 1),
        ("odd `key`, <x>", "object", 1),
    ]


def test_field_profile_counts_record_once_when_dotted_key_matches_nested_path(spark):
    payloads = [{"a.b": 1, "a": {"b": 2}}] * 2 + [{"a": {"b": 3}}]
    raw_df = frame(
        spark, "flights_raw", [raw_row(str(n), p) for n, p in enumerate(payloads)]
    )
    assert rows_of(
        profiles.profile_payload_fields(raw_df), "field_path", "listings"
    ) == [("a", 3), ("a.b", 3)]
