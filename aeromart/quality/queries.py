"""Named queries that validate the star schema and profile the raw records.

If `data_dir` is a warehouse with published marts, individual checks run against those tables as is.
Otherwise, each check derives only the fact columns it needs from the raw records.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from aeromart.functions.flights import ACCEPTED_STATUSES
from aeromart.marts import fact, physical
from aeromart.marts.calendar import build_calendar
from aeromart.marts.dimensions import DIMENSIONS
from aeromart.marts.inputs import (
    read_fact_rows,
    read_flights,
    read_materialized_listings,
)
from aeromart.marts.staging import LISTING_FIELDS
from aeromart.marts.store import Marts
from aeromart.operators.flatten import unreadable_fields
from aeromart.quality import checks, profiles
from aeromart.quality.quarantine import Quarantine
from aeromart.sources.scratch import work_folder
from aeromart.sources.tables import read_table


def check_suite(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Publish the star schema, run its 17 data quality checks and report the results."""
    marts = Marts(spark, warehouse or work_folder(spark, "marts"))
    marts.rebuild(read_table(spark, data_dir, "flights_raw"))
    return checks.run_checks(marts.read())


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate primary key values in each mart."""
    if (published := Marts(spark, data_dir)).fact.exists():
        return checks.duplicate_primary_keys(published.read())
    dimension_columns = (
        name for dimension in DIMENSIONS for name in dimension.listing_columns
    )
    listings = read_materialized_listings(
        spark, data_dir, *fact.DEDUP_INPUTS, *dimension_columns
    )
    marts = {d.table: d.build(listings, datetime.now(UTC)) for d in DIMENSIONS}
    marts.update(
        fact_flight=fact.current_flights(listings), dim_date=build_calendar(spark)
    )
    return checks.duplicate_primary_keys(marts)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fact rows where a required key, the airline or the status is null."""
    keys = (*checks.ROUTE_KEYS, "airline_key")
    fact_rows = _read_or_build_fact(
        spark, data_dir, ["airline_icao", "flight_status"], keys
    )
    violations = checks.null_columns(
        fact_rows, ["flight_key", "date_key", *keys, "flight_status"]
    )
    return violations.select("raw_id", "column_name", "flight_key", "batch_id")


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fact rows whose date key has no match in the date dimension."""
    published = Marts(spark, data_dir)
    dim_date = (
        published.read()["dim_date"]
        if published.fact.exists()
        else build_calendar(spark)
    )
    orphans = checks.orphan_rows(
        _read_or_build_fact(spark, data_dir), "date_key", dim_date
    )
    return orphans.select("raw_id", "flight_key", "date_key", "batch_id")


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the flight statuses in the fact table that the source API does not document."""
    fact_rows = _read_or_build_fact(spark, data_dir, ["flight_status"])
    return checks.unaccepted_values(fact_rows, "flight_status", ACCEPTED_STATUSES)


def check_duplicate_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicates at the fact table's grain: date, flight code and route."""
    return checks.duplicate_grain(
        _read_or_build_fact(spark, data_dir, keys=checks.ROUTE_KEYS)
    )


def check_codeshare_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List physical flights that appear in the fact table under multiple flight codes."""
    fact_rows = read_fact_rows(spark, data_dir, *physical.IDENTITY_INPUTS)
    return checks.codeshare_duplicates(
        fact.with_hashed_keys(fact_rows, *checks.ROUTE_KEYS)
    )


def check_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every raw date, time or delay that cannot be cast and would fail a strict build."""
    raw = read_table(spark, data_dir, "flights_raw")
    return unreadable_fields(raw, "raw_payload", LISTING_FIELDS).select(
        "raw_id", "field_path", "raw_value", "batch_id"
    )


def quarantine_listings(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Store valid and rejected listings separately, and list the rejects with their reasons."""
    quarantine = Quarantine(spark, warehouse or work_folder(spark, "quarantine"))
    quarantine.rebuild(read_table(spark, data_dir, "flights_raw"))
    return quarantine.rejects().select("raw_id", "batch_id", "reasons")


def quarantine_repair(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Repair quarantined listings using data from other listings, and release those that pass."""
    quarantine = Quarantine(spark, warehouse or work_folder(spark, "quarantine"))
    if not quarantine.table.exists():
        quarantine.rebuild(read_table(spark, data_dir, "flights_raw"))
    return quarantine.repair().selectExpr(
        "raw_id",
        "flight_date",
        "departure_airport_iata AS origin",
        "arrival_airport_iata AS destination",
        "flight_status",
        "arrival_scheduled",
        "nullif(reasons, '') AS remaining_reasons",
        "reasons = '' AS released",
    )


def source_defect_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count known defects in the source records per load date."""
    return profiles.daily_defects(read_table(spark, data_dir, "flights_raw"))


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field and type in the raw records to detect schema drift."""
    return profiles.profile_payload_fields(read_table(spark, data_dir, "flights_raw"))


def delay_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each carrier's reported delays against its own scheduled and actual times."""
    return profiles.delay_discrepancies(
        read_flights(spark, data_dir, *physical.MEASURES)
    )


def _read_or_build_fact(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = (),
    keys: Sequence[str] = (),
) -> DataFrame:
    """Read the published fact table, or build one with the listing `columns` and dimension `keys`."""
    fact_table = Marts(spark, data_dir).fact
    if fact_table.exists():
        return fact_table.read()
    return fact.with_hashed_keys(read_fact_rows(spark, data_dir, *columns), *keys)
