"""Aircraft rotation analytics: turnarounds, delay propagation and utilization."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    max_by,
    min_by,
    struct,
    upper,
    when,
)

from aeromart.analytics.airlines import compute_airborne_counts
from aeromart.functions.flights import LATE_MINUTES, is_late
from aeromart.functions.times import MINUTE, minutes_between
from aeromart.operators.ordered import OrderedGroups

# Longer ground times count as parking and do not propagate delays.
MAX_GROUND_MINUTES = 360

_INBOUND_COLUMNS = (
    "raw_id",
    "destination",
    "arrival_scheduled",
    "arrival_actual",
    "arrival_delay_minutes",
)
_OUTBOUND_COLUMNS = (
    "origin",
    "departure_scheduled",
    "departure_actual",
    "departure_delay_minutes",
)


def find_turnarounds(flights: DataFrame) -> DataFrame:
    """Pair each aircraft arrival with its next departure from the same airport."""
    scheduled_ground_minutes = minutes_between(
        "previous.arrival_scheduled", "departure_scheduled"
    )
    return (
        _build_rotations(flights)
        .rows.filter(_is_turnaround())
        .select(
            col("raw_id").alias("outbound_raw_id"),
            col("previous.raw_id").alias("inbound_raw_id"),
            "aircraft_icao24",
            col("origin").alias("airport_iata"),
            _ground_minutes().alias("ground_minutes"),
            scheduled_ground_minutes.alias("scheduled_ground_minutes"),
            col("previous.arrival_delay_minutes").alias("inbound_delay_minutes"),
            col("departure_delay_minutes").alias("outbound_delay_minutes"),
        )
    )


def find_propagation_chains(flights: DataFrame) -> DataFrame:
    """Find chains of consecutive turnarounds in which a late arrival led to a late departure.

    This is a gaps-and-islands problem: any flight with no inherited delay may start a chain, so
    the running count of those flights serves as a chain ID, regardless of chain length.
    """
    arrived_late = col("previous.arrival_delay_minutes") >= LATE_MINUTES
    inherits_delay = (
        _is_turnaround() & arrived_late & is_late("departure")
    ).eqNullSafe(True)
    sort_key = struct("departure_actual", "raw_id")
    return (
        _build_rotations(flights)
        .with_running_total("chain", ~inherits_delay)
        .rows.filter(inherits_delay)
        .groupBy("aircraft_icao24", "chain")
        .agg(
            min_by("previous.raw_id", sort_key).alias("root_raw_id"),
            min_by("origin", sort_key).alias("first_airport"),
            max_by("raw_id", sort_key).alias("last_raw_id"),
            count("*").alias("knock_on_flights"),
            F.sum("departure_delay_minutes").alias("knock_on_minutes"),
        )
        .selectExpr("root_raw_id", "* EXCEPT (root_raw_id, chain)")
    )


def compute_utilization(flights: DataFrame) -> DataFrame:
    """Compute airborne minutes per aircraft and UTC day, counting overlapping time once."""
    airborne_duration = when(col("airborne") > 0, col("duration"))
    day = date_from_unix_date(col("bucket").cast("int")).alias("utc_date")
    return (
        compute_airborne_counts(_normalize_icao24(flights), "aircraft_icao24")
        .groupBy("aircraft_icao24", day)
        .agg(
            F.sum("entered").alias("flights"),
            (F.sum(airborne_duration) / MINUTE).alias("airborne_minutes"),
        )
    )


def _normalize_icao24(flights: DataFrame) -> DataFrame:
    return flights.withColumn("aircraft_icao24", upper("aircraft_icao24"))


def _build_rotations(flights: DataFrame) -> OrderedGroups:
    """Order each aircraft's flights by departure time, adding the prior flight as `previous`."""
    departed = _normalize_icao24(flights).dropna(
        subset=["aircraft_icao24", "departure_actual"]
    )
    legs = departed.select("aircraft_icao24", *_INBOUND_COLUMNS, *_OUTBOUND_COLUMNS)
    ordered_legs = OrderedGroups.of(
        legs, ["aircraft_icao24"], ["departure_actual", "raw_id"]
    )
    return ordered_legs.with_neighbours(*_INBOUND_COLUMNS)


def _ground_minutes() -> Column:
    return minutes_between("previous.arrival_actual", "departure_actual")


def _is_turnaround() -> Column:
    same_airport = col("previous.destination") == col("origin")
    return same_airport & _ground_minutes().between(0, MAX_GROUND_MINUTES)
