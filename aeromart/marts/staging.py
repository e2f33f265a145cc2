"""Typed listings: one row per raw record, with the fields that the marts and reports use."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, nullif

from aeromart.operators.flatten import Field, read_fields

# Placeholder that the API returns for an unknown airline name.
UNKNOWN_AIRLINE_NAME = "empty"


def _side_fields(side: str) -> tuple[Field, ...]:
    return (
        Field(f"{side}_airport_name", f"{side}.airport"),
        Field(f"{side}_airport_iata", f"{side}.iata"),
        Field(f"{side}_airport_icao", f"{side}.icao"),
        Field(f"{side}_timezone", f"{side}.timezone"),
        Field(f"{side}_terminal", f"{side}.terminal"),
        Field(f"{side}_gate", f"{side}.gate"),
        Field(f"{side}_delay_minutes", f"{side}.delay", "rounded"),
        Field(f"{side}_scheduled", f"{side}.scheduled", "time"),
        Field(f"{side}_estimated", f"{side}.estimated", "time"),
        Field(f"{side}_actual", f"{side}.actual", "time"),
    )


# The listing columns and their JSON paths in the API record.
LISTING_FIELDS = (
    Field("flight_date", "flight_date", "date"),
    Field("flight_status", "flight_status"),
    *_side_fields("departure"),
    *_side_fields("arrival"),
    Field("airline_name", "airline.name"),
    Field("airline_iata", "airline.iata"),
    Field("airline_icao", "airline.icao"),
    Field("flight_number", "flight.number"),
    Field("flight_iata", "flight.iata"),
    Field("flight_icao", "flight.icao"),
    Field("codeshare_airline_name", "flight.codeshared.airline_name"),
    Field("codeshare_airline_iata", "flight.codeshared.airline_iata"),
    Field("codeshare_airline_icao", "flight.codeshared.airline_icao"),
    Field("codeshare_flight_number", "flight.codeshared.flight_number"),
    Field("is_codeshare", "flight.codeshared", "present"),
    Field("aircraft_registration", "aircraft.registration"),
    Field("aircraft_icao24", "aircraft.icao24"),
    Field("aircraft_type_iata", "aircraft.iata"),
    Field("aircraft_type_icao", "aircraft.icao"),
)
_FIELD_BY_NAME = {field.name: field for field in LISTING_FIELDS}

LINEAGE_COLUMNS = ("raw_id", "batch_id", "pipeline_run_id", "ingestion_timestamp")
LISTING_COLUMNS = (*LINEAGE_COLUMNS, *_FIELD_BY_NAME)
LISTING_SCHEMA = f"""
    raw_id string, batch_id string, pipeline_run_id string, ingestion_timestamp timestamp,
    {", ".join(field.ddl for field in LISTING_FIELDS)}
"""
ROUTE_COLUMNS = ("flight_date", "departure_airport_iata", "arrival_airport_iata")
SIDES = ("departure", "arrival")


def stage_listings(
    raw: DataFrame,
    columns: Collection[str] | None = None,
    *,
    extra_fields: Sequence[Field] = (),
    strict: bool = False,
) -> DataFrame:
    """Add the typed listing columns to raw rows. No row is dropped.

    Spark cannot prune fields inside a JSON string, so pass `columns` to parse only those needed.
    `extra_fields` extracts JSON paths that are not in the default listing schema.
    With `strict`, malformed JSON or an unparseable date, time or delay fails the query.
    """
    names = _FIELD_BY_NAME if columns is None else dict.fromkeys(columns)
    fields = [*(_FIELD_BY_NAME[name] for name in names), *extra_fields]
    listings = read_fields(raw, "raw_payload", fields, strict=strict)
    if "airline_name" not in names:
        return listings
    return listings.withColumn(
        "airline_name", nullif("airline_name", lit(UNKNOWN_AIRLINE_NAME))
    )


def routed_listings(listings: DataFrame) -> DataFrame:
    """Keep listings with a date and both airport codes, adding the codes as origin and destination."""
    return listings.dropna(subset=list(ROUTE_COLUMNS)).selectExpr(
        "*", "departure_airport_iata AS origin", "arrival_airport_iata AS destination"
    )
