"""Physical flights: codeshares and repeated polls deduplicated to one row per aircraft movement.

Delays and traffic are measured per aircraft movement, not per marketed flight code, so the
reports build on this model instead of the flight fact table.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    lit,
    md5,
    min_by,
    struct,
    to_json,
    unix_micros,
    upper,
    when,
)

from aeromart.functions.keys import date_key
from aeromart.marts.dimensions import airline_code
from aeromart.marts.fact import with_dimension_keys
from aeromart.marts.staging import ROUTE_COLUMNS, SIDES, routed_listings
from aeromart.operators.skew import lookup
from aeromart.operators.survivors import keep_first

CODESHARE_COLUMNS = (
    "codeshare_airline_name",
    "codeshare_airline_iata",
    "codeshare_airline_icao",
    "codeshare_flight_number",
)

# The listing columns needed to identify a physical flight.
IDENTITY_INPUTS = (
    *ROUTE_COLUMNS,
    "airline_iata",
    "airline_icao",
    "flight_number",
    *CODESHARE_COLUMNS,
)

IDENTITY = (
    "flight_date",
    "operating_carrier",
    "operating_number",
    "origin",
    "destination",
)
GROUPING_KEYS = (*IDENTITY, "lone_raw_id")

MEASURES = (
    "flight_status",
    "departure_scheduled",
    "departure_actual",
    "departure_delay_minutes",
    "arrival_scheduled",
    "arrival_actual",
    "arrival_delay_minutes",
    "aircraft_icao24",
)

MART = "fact_physical_flight"
MART_SCHEMA = """
    physical_flight_key string, date_key bigint, departure_airport_key string,
    arrival_airport_key string, operating_airline_key string, marketing_airline_key string,
    aircraft_key string, operating_carrier string, operating_number string, flight_status string,
    is_shared boolean, codeshare_count bigint, departure_scheduled timestamp,
    departure_estimated timestamp, departure_actual timestamp, departure_delay_minutes bigint,
    departure_terminal string, departure_gate string, arrival_scheduled timestamp,
    arrival_estimated timestamp, arrival_actual timestamp, arrival_delay_minutes bigint,
    arrival_terminal string, arrival_gate string, raw_id string, batch_id string,
    ingestion_timestamp timestamp, updated_at timestamp, origin string, destination string,
    aircraft_icao24 string, flight_date date
"""
# Stored alongside their surrogate keys so that reports can skip the dimension joins.
NATURAL_KEYS = ("origin", "destination", "aircraft_icao24", "flight_date")
_MART_INPUTS = (
    *MEASURES,
    *(
        f"{side}_{suffix}"
        for side in SIDES
        for suffix in ("estimated", "terminal", "gate")
    ),
    *("airline_iata", "airline_icao", "batch_id", "ingestion_timestamp"),
)


def has_codeshare() -> Column:
    """Check whether any codeshare field is set. `is_codeshare` is also true for empty codeshares."""
    return coalesce(*CODESHARE_COLUMNS).isNotNull()


def with_operating_carrier(listings: DataFrame) -> DataFrame:
    """Add the marketing carrier, operating carrier and operating flight number to each listing.

    `lone_raw_id` is set when the operating carrier or number is null. Such listings cannot be
    identified as duplicates, so it keeps each one as a separate flight.
    """
    is_shared = col("has_codeshare")
    carrier = when(is_shared, airline_code("codeshare_")).otherwise(airline_code())
    number = when(is_shared, col("codeshare_flight_number")).otherwise(
        col("flight_number")
    )
    carrier_columns = {
        "operating_carrier": upper(carrier),
        "operating_number": number,
        "marketing_carrier": upper(airline_code()),
    }
    return (
        listings.withColumn("has_codeshare", has_codeshare())
        .withColumns(carrier_columns)
        .withColumn("lone_raw_id", _lone_raw_id())
    )


def preference() -> list[Column]:
    """Return ascending sort keys: non-codeshares first, then the latest, then the lowest raw_id."""
    return [col("has_codeshare"), -unix_micros("ingestion_timestamp"), col("raw_id")]


def winning_listings(listings: DataFrame) -> DataFrame:
    """Return the top-ranked listing per physical flight, with all its columns, in one shuffle."""
    return keep_first(
        with_operating_carrier(routed_listings(listings)), GROUPING_KEYS, preference()
    )


def physical_flights(
    listings: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Return each physical flight with its top-ranked listing's `measures` and a codeshare count.

    The count takes a second shuffle, over one row per flight and codeshare. That avoids
    collecting a flight's codeshares into one set.
    """
    is_shared = col("has_codeshare")
    codeshare_keys = [
        is_shared,
        *(when(is_shared, col(c)) for c in ("marketing_carrier", "flight_number")),
    ]
    deduplicated = keep_first(
        with_operating_carrier(routed_listings(listings)),
        [*GROUPING_KEYS, *codeshare_keys],
        preference(),
    )
    flights = deduplicated.groupBy(*GROUPING_KEYS).agg(
        min_by(struct("raw_id", *measures), struct(*preference())).alias("winner"),
        count_if(is_shared).alias("codeshare_count"),
    )
    return flights.selectExpr(
        "winner.raw_id",
        *IDENTITY,
        *(f"winner.{name}" for name in measures),
        "codeshare_count",
        "codeshare_count > 0 AS is_shared",
    )


def build_mart(
    listings: DataFrame, dimensions: Mapping[str, DataFrame], built_at: datetime
) -> DataFrame:
    """Build the physical flight fact table, keyed by the hash of each flight's natural key."""
    flights = with_dimension_keys(
        physical_flights(listings, _MART_INPUTS), listings, dimensions
    )
    natural_key = struct(*IDENTITY, _lone_raw_id().alias("lone_raw_id"))
    return with_operating_airline(flights, dimensions["dim_airline"]).withColumns(
        {
            "physical_flight_key": md5(to_json(natural_key)),
            "date_key": date_key("flight_date"),
            "marketing_airline_key": col("airline_key"),
            "updated_at": lit(built_at),
        }
    )


def operating_airlines(dim_airline: DataFrame) -> DataFrame:
    """Return the dimension key and name for each `operating_carrier`.

    The dimension keeps every case variant of a code, so use the one that sorts first.
    """
    normalized = dim_airline.withColumn("operating_carrier", upper(airline_code()))
    return keep_first(normalized, ["operating_carrier"], [airline_code()]).selectExpr(
        "operating_carrier",
        "airline_key AS operating_airline_key",
        "airline_name AS operating_airline_name",
    )


def with_operating_airline(flights: DataFrame, dim_airline: DataFrame) -> DataFrame:
    """Add the dimension key and name of each flight's operating carrier."""
    carriers = operating_airlines(dim_airline)
    return lookup(flights, carriers, ["operating_carrier"], spread_by="raw_id")


def filter_outdated_airline_rows(
    flights: DataFrame, dim_airline: DataFrame
) -> DataFrame:
    """Return the flights whose operating carrier now resolves to another case variant's key."""
    current = operating_airlines(dim_airline).toDF("operating_carrier", "key", "name")
    return flights.join(current, "operating_carrier").filter(
        "key != operating_airline_key"
    )


def _lone_raw_id() -> Column:
    return expr(
        "if(operating_carrier IS NULL OR operating_number IS NULL, raw_id, NULL)"
    )
