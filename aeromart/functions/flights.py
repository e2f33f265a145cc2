"""Shared definitions of cancellation, lateness and valid airtime that keep reports consistent."""

from pyspark.sql import Column
from pyspark.sql.functions import avg, col

from aeromart.functions.times import DAY, micros_between

# Flight statuses documented by the API.
ACCEPTED_STATUSES = (
    "scheduled",
    "active",
    "landed",
    "cancelled",
    "incident",
    "diverted",
)

LATE_MINUTES = 15


def is_cancelled() -> Column:
    """Check whether the status is exactly 'cancelled'; a null status returns false."""
    return col("flight_status").eqNullSafe("cancelled")


def is_late(direction: str, threshold_minutes: int = LATE_MINUTES) -> Column:
    """Check whether the 'departure' or 'arrival' is late; a null delay returns null."""
    return col(f"{direction}_delay_minutes") >= threshold_minutes


def arrives_before_departing() -> Column:
    """Check whether scheduled arrival precedes scheduled departure, a known API data issue."""
    return col("arrival_scheduled") < col("departure_scheduled")


def has_valid_airtime() -> Column:
    """Check whether the actual flight duration is positive and at most 24 hours."""
    return micros_between("departure_actual", "arrival_actual").between(1, DAY)


def share(condition: Column) -> Column:
    """Return the fraction of a group's rows where `condition` is true, ignoring nulls."""
    return avg(condition.cast("int"))
