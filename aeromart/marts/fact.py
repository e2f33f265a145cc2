"""The flight fact table: one listing per date, flight code and route, with its dimension keys.

A codeshare has its own flight code and so its own fact row. For one row per aircraft movement,
see `aeromart.marts.physical`.
"""

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, desc, lit, md5, when

from aeromart.functions.keys import date_key, hash_key
from aeromart.marts.dimensions import (
    AIRCRAFT,
    AIRLINE,
    AIRPORT,
    Dimension,
    airline_code,
)
from aeromart.marts.staging import ROUTE_COLUMNS, routed_listings
from aeromart.operators.skew import lookup
from aeromart.operators.survivors import keep_first, keep_top
from aeromart.sources.scratch import materialize
from aeromart.sources.sizes import is_broadcastable

SCHEMA = """
    flight_key string, date_key bigint, departure_airport_key string, arrival_airport_key string,
    airline_key string, aircraft_key string, flight_number string, flight_iata string,
    flight_icao string, flight_status string, is_codeshare boolean, codeshare_airline_name string,
    codeshare_flight_number string, departure_scheduled timestamp, departure_estimated timestamp,
    departure_actual timestamp, departure_delay_minutes bigint, departure_terminal string,
    departure_gate string, arrival_scheduled timestamp, arrival_estimated timestamp,
    arrival_actual timestamp, arrival_delay_minutes bigint, arrival_terminal string,
    arrival_gate string, raw_id string, batch_id string, ingestion_timestamp timestamp,
    updated_at timestamp
"""
COLUMNS = tuple(column.split()[0] for column in SCHEMA.split(","))

# The stored table also keeps the columns that later merges rank on, and the batch's source.
STORED_SCHEMA = f"""{SCHEMA},
    flight_identifier string, origin string, destination string, airline_iata string,
    source_name string, flight_date date
"""

GRAIN = ("flight_date", "flight_identifier", "origin", "destination")

# The listing columns needed to derive the grain, and those needed to deduplicate on it.
GRAIN_INPUTS = (*ROUTE_COLUMNS, "flight_icao", "flight_iata")
DEDUP_INPUTS = (*GRAIN_INPUTS, "is_codeshare", "airline_iata")


class _ForeignKey(NamedTuple):
    column: str
    dimension: Dimension
    code: Callable[[], Column]

    def known(self, dimensions: Mapping[str, DataFrame]) -> DataFrame:
        return dimensions[self.dimension.table].select(
            self.dimension.code().alias("_code"),
            col(self.dimension.key).alias(self.column),
        )


_FOREIGN_KEYS = (
    _ForeignKey("departure_airport_key", AIRPORT, lambda: col("origin")),
    _ForeignKey("arrival_airport_key", AIRPORT, lambda: col("destination")),
    _ForeignKey("airline_key", AIRLINE, airline_code),
    _ForeignKey("aircraft_key", AIRCRAFT, lambda: col("aircraft_icao24")),
)


def flight_identifier() -> Column:
    """Return a listing's ICAO flight code, falling back to its IATA flight code."""
    return coalesce("flight_icao", "flight_iata")


def flight_key() -> Column:
    """Hash the grain columns. Null and empty identifiers are separate rows with the same key."""
    return hash_key(col("flight_date").cast("string"), *GRAIN[1:])


def eligible_listings(listings: DataFrame) -> DataFrame:
    """Return the listings eligible for the fact table, with the grain columns added."""
    return routed_listings(listings).withColumn(
        "flight_identifier", flight_identifier()
    )


def deduplicate_by_grain(candidates: DataFrame, *tiebreakers: str) -> DataFrame:
    """Keep one row per grain: non-codeshares first, then by marketing carrier, then the latest.

    The ordering is total, so subsets can be deduplicated separately, then combined and
    deduplicated again with the same result.
    """
    return keep_first(candidates, GRAIN, [*_dedup_order(), *tiebreakers])


def merge_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Compute the inserts and deletes for merging eligible listings, using only ranking columns.

    Returns the `raw_id` and `flight_date` of each incoming row to insert (`enters` is true) and
    each existing row to delete. An existing row takes precedence over an incoming duplicate.
    """
    rank_columns = (
        *GRAIN,
        "is_codeshare",
        "airline_iata",
        "ingestion_timestamp",
        "raw_id",
    )
    candidates = existing.selectExpr(*rank_columns, "false AS enters")
    candidates = candidates.union(incoming.selectExpr(*rank_columns, "true"))
    top_per_side = keep_first(candidates, [*GRAIN, "enters"], _dedup_order())
    ranked = keep_top(top_per_side, GRAIN, [*_dedup_order(), "enters"], 2, "place")
    return ranked.filter("enters = (place = 1)").select(
        "raw_id", "flight_date", "enters"
    )


def current_flights(listings: DataFrame) -> DataFrame:
    """Return the top-ranked listing for each flight, with `flight_key` and `date_key`."""
    flights = deduplicate_by_grain(eligible_listings(listings))
    return flights.withColumns(
        {"flight_key": flight_key(), "date_key": date_key("flight_date")}
    )


def build_fact(
    listings: DataFrame, dimensions: Mapping[str, DataFrame], built_at: datetime
) -> DataFrame:
    """Build the fact table with its dimension keys. Unmatched codes get a null key."""
    flights = with_dimension_keys(current_flights(listings), listings, dimensions)
    return flights.withColumn("updated_at", lit(built_at))


def with_dimension_keys(
    flights: DataFrame, listings: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Add the airport, airline and aircraft keys to `flights`, which are derived from `listings`.

    A dimension that is too large to broadcast is checked against the listings' distinct codes. If
    it contains them all, as it does when built from the same listings, the keys are hashed directly
    to avoid shuffling the wide rows again.
    """
    large_fks = [
        fk
        for fk in _FOREIGN_KEYS
        if not is_broadcastable(dimensions[fk.dimension.table])
    ]
    unmatched_columns = (
        _keys_with_unknown_codes(large_fks, routed_listings(listings), dimensions)
        if large_fks
        else []
    )
    hashed_columns = [
        fk.column for fk in large_fks if fk.column not in unmatched_columns
    ]
    flights = with_hashed_keys(
        materialize(flights) if unmatched_columns else flights, *hashed_columns
    )
    for fk in _FOREIGN_KEYS:
        if fk.column not in hashed_columns:
            with_join_key = flights.withColumn("_code", fk.code())
            flights = lookup(
                with_join_key, fk.known(dimensions), ["_code"], spread_by="raw_id"
            )
    return flights.drop("_code")


def with_hashed_keys(flights: DataFrame, *columns: str) -> DataFrame:
    """Add dimension keys without a join, for reports that do not need the dimensions themselves.

    A surrogate key is the hash of its natural key, so these match the keys that `build_fact`
    produces for the same listings.
    """
    codes = {fk.column: fk.code for fk in _FOREIGN_KEYS}
    return flights.withColumns({column: md5(codes[column]()) for column in columns})


def fact_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two fact snapshots. A flight counts as updated if its ingestion timestamp changed."""
    before = old.selectExpr(*GRAIN, "ingestion_timestamp AS old_loaded")
    after = new.selectExpr(*GRAIN, "ingestion_timestamp AS new_loaded")
    change_type = (
        when(col("old_loaded").isNull(), "inserted")
        .when(col("new_loaded").isNull(), "deleted")
        .otherwise("updated")
    )
    return (
        before.unionByName(after, allowMissingColumns=True)
        .groupBy(*GRAIN)
        .agg(
            F.max("old_loaded").alias("old_loaded"),
            F.max("new_loaded").alias("new_loaded"),
        )
        .filter("old_loaded IS DISTINCT FROM new_loaded")
        .select(*GRAIN, change_type.alias("change_type"), "old_loaded", "new_loaded")
    )


def _dedup_order() -> list[Column | str]:
    carrier_order = asc_nulls_last("airline_iata")
    return ["is_codeshare", carrier_order, desc("ingestion_timestamp"), "raw_id"]


def _keys_with_unknown_codes(
    foreign_keys: list[_ForeignKey],
    listings: DataFrame,
    dimensions: Mapping[str, DataFrame],
) -> list[str]:
    """Return the foreign key columns whose dimension is missing a code found in `listings`."""

    def find_unmatched(fk: _ForeignKey) -> DataFrame:
        codes = listings.select(fk.code().alias("_code")).dropna().distinct()
        return codes.join(fk.known(dimensions), "_code", "anti").select(lit(fk.column))

    unmatched = reduce(DataFrame.union, map(find_unmatched, foreign_keys)).distinct()
    return [column for (column,) in unmatched.collect()]
