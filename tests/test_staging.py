"""Tests for parsing typed values from raw records. The corrupt records are synthetic."""

import json
from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from aeromart.history.queries import promote_raw_fields
from aeromart.marts.queries import stg_flights
from aeromart.marts.staging import LISTING_FIELDS, stage_listings
from aeromart.operators.flatten import Field, unreadable_fields
from tests.builders import (
    ABSENT,
    MALFORMED_JSON_SUFFIXES,
    at,
    frame,
    operated_by,
    raw_row,
    record,
    write_tables,
)
from tests.compare import rows_of


def make_raw_df(spark, payloads):
    return frame(
        spark, "flights_raw", [raw_row(f"{n:03}", p) for n, p in enumerate(payloads)]
    )


def assert_staged_values(spark, path, column, cases):
    raw_df = make_raw_df(spark, [record(**{path: raw}) for raw, _ in cases])
    for columns in (None, [column]):
        values = [
            value
            for _, value in rows_of(stage_listings(raw_df, columns), "raw_id", column)
        ]
        assert list(zip((raw for raw, _ in cases), values)) == cases


def test_dates_must_be_valid_yyyy_mm_dd(spark):
    invalid_values = ["2026-02-30", "2026-6-4", "2026", "2026-06-24T00:00"]
    invalid_values += [" 2026-06-24", "2026-06-24\n"]
    cases = [("2024-02-29", date(2024, 2, 29)), ("1500-01-01", date(1500, 1, 1))]
    cases += [
        (raw, None)
        for raw in [*invalid_values, "0000-01-01", "", 20260624, None, ABSENT]
    ]
    assert_staged_values(spark, "flight_date", "flight_date", cases)


def test_timestamps_apply_offset_and_default_to_utc(spark):
    one_pm_variants = [
        "2026-06-24T16:00:00+03:00",
        "2026-06-24T13:00:00Z",
        "2026-06-24T13:00:00",
        "2026-06-24 13:00:00",
        "2026-06-24T13:00",
        "2026-06-24T18:45+05:45",
        "2026-06-24T08:00:00-0500",
        "2026-06-24T15:00:00+02",
        "20260624T130000Z",
        "2026-06-24T13Z",
        "2026-06-24T13:00:00,000",
    ]
    invalid_values = [
        "soon",
        "",
        "2026",
        "13:00:00",
        "2026-06-24T25:00:00Z",
        "now",
        1782306000,
    ]
    cases = [(raw, at("2026-06-24 13:00")) for raw in one_pm_variants]
    cases += [("2026-06-24T13:00:00.25Z", at("2026-06-24 13:00:00.25"))]
    cases += [
        ("2026-06-24", at("2026-06-24")),
        ("2026-06-24T13:00:00 Europe/Paris", None),
    ]
    cases += [(raw, None) for raw in invalid_values]
    assert_staged_values(spark, "departure__actual", "departure_actual", cases)


def test_delays_are_rounded_half_away_from_zero(spark):
    cases = [
        (12, 12),
        (12.5, 13),
        (-12.5, -13),
        (-0.4, 0),
        ("12.5", 13),
        ("-3", -3),
        ("1e2", 100),
    ]
    cases += [
        (raw, None) for raw in ["n/a", "", "NaN", True, [1], {"m": 1}, 1e30, None]
    ]
    assert_staged_values(spark, "arrival__delay", "arrival_delay_minutes", cases)


def test_text_is_preserved_verbatim(spark):
    cases = [
        (" b7 ", " b7 "),
        ("", ""),
        (7, "7"),
        ("Ż😀", "Ż😀"),
        ("null", "null"),
        (None, None),
    ]
    assert_staged_values(spark, "departure__gate", "departure_gate", cases)


def test_only_exact_placeholder_name_becomes_null(spark):
    cases = [("empty", None), ("Empty", "Empty"), ("empty ", "empty ")]
    assert_staged_values(spark, "airline__name", "airline_name", cases)
    cases = [({"airline_name": "empty"}, "empty")]
    assert_staged_values(spark, "flight__codeshared", "codeshare_airline_name", cases)


def test_codeshare_flag_is_true_when_key_is_present(spark):
    cases = [
        (ABSENT, False),
        (None, True),
        ({}, True),
        ("x", True),
        (operated_by("B", 1), True),
    ]
    assert_staged_values(spark, "flight__codeshared", "is_codeshare", cases)


def test_malformed_json_nulls_all_fields_but_type_mismatch_affects_only_its_field(
    spark,
):
    text = json.dumps(record(flight__codeshared=None))
    malformed = [
        text[:-1],
        text + " x",
        text + text,
        text + "}",
        *(text + suffix for suffix in MALFORMED_JSON_SUFFIXES),
        *(f"5{suffix}" for suffix in MALFORMED_JSON_SUFFIXES),
        text.replace('"aircraft": null', '"aircraft": {"iata": nul}'),
        text.replace('"delay": 12', '"delay": NaN'),
        text.replace('"', "'"),
        "",
    ]
    non_objects = [f"[{text}]", "null", "5"]
    duplicate_key_json = '{"flight_status": "x", ' + text[1:]
    parseable = [text.replace('"aircraft": null', '"aircraft": 5'), duplicate_key_json]
    raw_df = make_raw_df(spark, malformed + non_objects + parseable)

    staged_rows = rows_of(
        stage_listings(raw_df), "raw_id", "flight_status", "is_codeshare"
    )
    null_rows = [(None, False)] * len(malformed + non_objects)
    assert [row[1:] for row in staged_rows] == null_rows + [("scheduled", True)] * 2
    errors_df = unreadable_fields(raw_df, "raw_payload", LISTING_FIELDS)
    expected = [(f"{index:03}", "$", None) for index in range(len(malformed))]
    assert rows_of(errors_df, "raw_id", "field_path", "raw_value") == expected


def test_paths_are_case_sensitive(spark):
    raw_df = make_raw_df(
        spark, [{"Flight_Status": "landed", "departure": {"IATA": "NBO"}}]
    )
    assert rows_of(
        stage_listings(raw_df), "flight_status", "departure_airport_iata"
    ) == [(None, None)]


@pytest.mark.parametrize(
    ("payload", "path"),
    [
        (record(flight_date=""), "flight_date"),
        (record(arrival__estimated="soon"), "arrival.estimated"),
        (record(departure__delay="n/a"), "departure.delay"),
        ("{", r"\$"),
    ],
)
def test_strict_staging_fails_even_if_column_is_unused(spark, payload, path):
    with pytest.raises(SparkRuntimeException, match=f"Unreadable {path} in"):
        stage_listings(make_raw_df(spark, [record(), payload]), strict=True).count()


def test_strict_staging_accepts_missing_values_and_registers_view(spark, tmp_path):
    rows = [
        raw_row("a", record(departure__delay="12.5")),
        raw_row("b", {}),
        raw_row("c", "null"),
    ]
    stg_flights(spark, write_tables(tmp_path, flights_raw=rows), strict=True)
    view_df = spark.sql("SELECT raw_id, departure_delay_minutes FROM stg_flights")
    assert rows_of(view_df) == [("a", 13), ("b", None), ("c", None)]


def test_live_positions_require_numeric_coordinates_in_range(spark, tmp_path):
    positions = {
        "full": {
            "latitude": -90,
            "longitude": 180.0,
            "altitude": 1e3,
            "is_ground": False,
        },
        "loose": {
            "latitude": 1.5,
            "longitude": 0,
            "altitude": "900",
            "is_ground": "true",
        },
        "quoted": {"latitude": "1.5", "longitude": 2},
        "outside": {"latitude": 90.001, "longitude": 2},
        "boolean": {"latitude": True, "longitude": 2},
        "none": None,
    }
    positions["full"]["updated"] = "2026-06-24T15:00:00+02:00"
    rows = [raw_row(name, record(live=live)) for name, live in positions.items()]
    flight = (date(2026, 6, 24), "XXA100")
    assert rows_of(
        promote_raw_fields(spark, write_tables(tmp_path, flights_raw=rows))
    ) == [
        ("full", *flight, at("2026-06-24 13:00"), -90.0, 180.0, 1000.0, False),
        ("loose", *flight, None, 1.5, 0.0, None, None),
    ]


def test_custom_paths_can_be_promoted(spark, tmp_path):
    rows = [
        raw_row("a", record(service={"kind": "cargo", "cabins": []})),
        raw_row("b", record()),
    ]
    fields = [Field("kind", "service.kind"), Field("service", "service")]
    data_dir = write_tables(tmp_path, flights_raw=rows)
    promoted_df = promote_raw_fields(
        spark, data_dir, fields=fields, condition="kind IS NOT NULL"
    )
    assert rows_of(promoted_df, "kind", "service") == [
        ("cargo", '{"cabins":[],"kind":"cargo"}')
    ]


@pytest.mark.parametrize(
    "field", [("a", "b", "colour"), ("a b", "b"), ("a", "b..c"), ("a", "b'")]
)
def test_invalid_field_definition_is_rejected(field):
    with pytest.raises(ValueError):
        Field(*field)
