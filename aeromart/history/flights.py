"""Track flight changes across polling snapshots."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, desc, expr

from aeromart.functions.flights import share
from aeromart.functions.times import HOUR, floor_div, micros_between, minutes_between
from aeromart.marts import fact
from aeromart.operators.ordered import OrderedGroups, versions
from aeromart.operators.skew import lookup
from aeromart.operators.survivors import keep_first
from aeromart.sources.scratch import materialize

STATE_COLUMNS = ("flight_status", "departure_delay_minutes", "arrival_delay_minutes")
BOARD_COLUMNS = (
    "flight_status",
    "departure_scheduled",
    "departure_estimated",
    "departure_gate",
)
BOARD_WINDOW = timedelta(hours=24)


def snapshots(listings_df: DataFrame) -> DataFrame:
    """Return the listings that can be tracked over time, with their `flight_key`.

    Listings without a flight code are excluded because different flights would share a key.
    """
    identified_df = fact.eligible_listings(listings_df).filter(
        "flight_identifier != ''"
    )
    return identified_df.withColumn("flight_key", fact.flight_key())


def build_state_history(snapshots_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 flight history with a new version for each status or delay change."""
    return versions(
        _group_in_load_order(snapshots_df, *STATE_COLUMNS),
        STATE_COLUMNS,
        count("*").alias("snapshots"),
    )


def get_departure_board_as_of(snapshots_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return the latest snapshot at `as_of` of each departure scheduled within 24 hours of it."""
    latest_df = _get_latest_snapshots(
        snapshots_df.filter(col("ingestion_timestamp") <= as_of)
    )
    is_in_window = col("departure_scheduled").between(
        as_of - BOARD_WINDOW, as_of + BOARD_WINDOW
    )
    return latest_df.filter(is_in_window).select(
        "flight_key",
        "origin",
        "destination",
        "flight_identifier",
        *BOARD_COLUMNS,
        col("ingestion_timestamp").alias("known_at"),
    )


def summarize_status_transitions(snapshots_df: DataFrame) -> DataFrame:
    """Compute the count and mean elapsed time of each transition between non-null statuses.

    Stale polls show up as backward transitions.
    """
    flight_groups = _group_in_load_order(
        snapshots_df.filter("flight_status IS NOT NULL"), "flight_status"
    )
    elapsed_minutes = minutes_between(
        "previous.ingestion_timestamp", "ingestion_timestamp"
    )
    return (
        flight_groups.with_neighbours("flight_status", "ingestion_timestamp")
        .rows.filter("previous.flight_status != flight_status")
        .groupBy(
            col("previous.flight_status").alias("from_status"),
            col("flight_status").alias("to_status"),
        )
        .agg(
            count("*").alias("transitions"),
            count_distinct("flight_key").alias("flights"),
            avg(elapsed_minutes).alias("mean_minutes"),
        )
    )


def count_gate_changes(snapshots_df: DataFrame) -> DataFrame:
    """Count departure gate changes and affected flights per origin, ignoring null gates."""
    flight_groups = _group_in_load_order(
        snapshots_df.filter("departure_gate IS NOT NULL"), "origin", "departure_gate"
    )
    has_gate_change = col("moves") > 0
    return (
        flight_groups.with_neighbours("departure_gate")
        .rows.groupBy("flight_key", "origin")
        .agg(expr("count_if(previous.departure_gate != departure_gate) AS moves"))
        .groupBy("origin")
        .agg(
            count("*").alias("flights"),
            count_if(has_gate_change).alias("changed_flights"),
            F.sum("moves").alias("changes"),
            share(has_gate_change).alias("changed_share"),
        )
    )


def compute_estimate_accuracy(snapshots_df: DataFrame) -> DataFrame:
    """Compute arrival estimate error by lead time, in whole hours from ingestion to landing."""
    arrivals_df = materialize(
        snapshots_df.select(
            "flight_key",
            "raw_id",
            "ingestion_timestamp",
            "arrival_estimated",
            "arrival_actual",
        )
    )
    landings_df = _get_latest_snapshots(
        arrivals_df.filter("arrival_actual IS NOT NULL")
    ).select("flight_key", col("arrival_actual").alias("landing"))
    estimates_df = arrivals_df.filter("arrival_estimated IS NOT NULL")
    lead_hours = floor_div(micros_between("ingestion_timestamp", "landing"), HOUR)
    error_minutes = minutes_between("landing", "arrival_estimated")
    return (
        lookup(
            estimates_df, landings_df, ["flight_key"], spread_by="raw_id", how="inner"
        )
        .filter("ingestion_timestamp < landing")
        .groupBy(lead_hours.alias("lead_hours"))
        .agg(
            count("*").alias("estimates"),
            avg(error_minutes).alias("mean_error_minutes"),
            avg(F.abs(error_minutes)).alias("mean_abs_error_minutes"),
        )
    )


def _group_in_load_order(snapshots_df: DataFrame, *columns: str) -> OrderedGroups:
    order_by = ["ingestion_timestamp", "raw_id"]
    return OrderedGroups.of(
        snapshots_df.select("flight_key", *order_by, *columns), ["flight_key"], order_by
    )


def _get_latest_snapshots(snapshots_df: DataFrame) -> DataFrame:
    return keep_first(
        snapshots_df, ["flight_key"], [desc("ingestion_timestamp"), "raw_id"]
    )
