"""Named queries over the full polling history."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from aeromart.history import entities, flights
from aeromart.marts.fact import GRAIN_INPUTS
from aeromart.marts.inputs import read_listings
from aeromart.marts.staging import stage_listings
from aeromart.operators.flatten import Field
from aeromart.sources.tables import read_table

BOARD_AS_OF = datetime(2026, 12, 18, 12, tzinfo=UTC)

LIVE_POSITION_FIELDS = (
    Field("position_time", "live.updated", "time"),
    Field("latitude", "live.latitude", "number"),
    Field("longitude", "live.longitude", "number"),
    Field("altitude", "live.altitude", "number"),
    Field("is_ground", "live.is_ground", "boolean"),
)
VALID_COORDINATES_FILTER = (
    "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
)


def flight_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each flight's status and delays from polling snapshots."""
    return flights.build_state_history(
        _read_snapshots(spark, data_dir, *flights.STATE_COLUMNS)
    )


def flight_board_as_of(
    spark: SparkSession, data_dir: str, *, as_of: datetime = BOARD_AS_OF
) -> DataFrame:
    """Reconstruct every airport's departure board as it was known at a point in time."""
    return flights.get_departure_board_as_of(
        _read_snapshots(spark, data_dir, *flights.BOARD_COLUMNS), as_of
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flight status transitions between polls."""
    return flights.summarize_status_transitions(
        _read_snapshots(spark, data_dir, "flight_status")
    )


def gate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often departure gates change between polls at each airport."""
    return flights.count_gate_changes(
        _read_snapshots(spark, data_dir, "departure_gate")
    )


def estimate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure arrival estimate accuracy by lead time before landing."""
    snapshots_df = _read_snapshots(
        spark, data_dir, "arrival_estimated", "arrival_actual"
    )
    return flights.compute_estimate_accuracy(snapshots_df)


def aircraft_registration_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each aircraft's registration history, which the dimension table does not retain."""
    listings_df = read_listings(spark, data_dir, *entities.REGISTRATION_INPUTS)
    return entities.build_registration_history(listings_df)


def airport_timezone_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each airport's time zone to the most frequent valid value in its listings."""
    return entities.resolve_airport_timezones(
        read_listings(spark, data_dir, *entities.TIMEZONE_INPUTS)
    )


def airline_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the codes that identify the same airline, across case variants and code changes."""
    return entities.group_airline_codes(
        read_listings(spark, data_dir, *entities.CODE_INPUTS)
    )


def promote_raw_fields(
    spark: SparkSession,
    data_dir: str,
    *,
    fields: Sequence[Field] = LIVE_POSITION_FIELDS,
    condition: str = VALID_COORDINATES_FILTER,
) -> DataFrame:
    """Backfill fields that staging omits (live positions by default) from raw records.

    `condition` is the SQL predicate used to filter the rows.
    """
    raw_df = read_table(spark, data_dir, "flights_raw")
    flight_columns = ("flight_date", "flight_icao")
    listings_df = stage_listings(raw_df, flight_columns, extra_fields=fields).filter(
        condition
    )
    return listings_df.select(
        "raw_id", *flight_columns, *(field.name for field in fields)
    )


def _read_snapshots(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return flights.snapshots(read_listings(spark, data_dir, *GRAIN_INPUTS, *columns))
