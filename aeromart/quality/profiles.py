"""Profile the source data for known defects, schema drift and internal inconsistencies."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    avg,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    inline,
    lit,
    schema_of_variant,
    struct,
)

from aeromart.functions.flights import arrives_before_departing
from aeromart.functions.json_text import json_type
from aeromart.functions.times import minutes_between, utc_date
from aeromart.marts.dimensions import is_utc_offset
from aeromart.marts.physical import CODESHARE_COLUMNS, has_codeshare
from aeromart.marts.staging import SIDES, UNKNOWN_AIRLINE_NAME, stage_listings
from aeromart.operators.flatten import Field, with_variant
from aeromart.sources.scratch import checkpoint_rows

# Delays are reported in whole minutes, so differences up to this size are rounding error.
DELAY_TOLERANCE_MINUTES = 1

_DEFECT_INPUTS = (
    "flight_status",
    "is_codeshare",
    "aircraft_icao24",
    *CODESHARE_COLUMNS,
    *(f"{side}_{name}" for side in SIDES for name in ("timezone", "scheduled")),
)


def daily_defects(raw: DataFrame) -> DataFrame:
    """Count the listings with each known defect per load date."""
    raw_airline_field = Field("sent_airline_name", "airline.name")
    listings = stage_listings(raw, _DEFECT_INPUTS, extra_fields=[raw_airline_field])
    defects = {
        "sentinel_airline_name": col(raw_airline_field.name) == UNKNOWN_AIRLINE_NAME,
        "missing_status": col("flight_status").isNull(),
        "offset_timezone": is_utc_offset("departure_timezone")
        | is_utc_offset("arrival_timezone"),
        "codeshare_listings": has_codeshare(),
        "hollow_codeshare_flag": col("is_codeshare") & ~has_codeshare(),
        "arrival_before_departure": arrives_before_departing(),
        "missing_aircraft": col("aircraft_icao24").isNull(),
    }
    return listings.groupBy(utc_date("ingestion_timestamp").alias("load_date")).agg(
        count("*").alias("listings"),
        *(count_if(condition).alias(name) for name, condition in defects.items()),
    )


def profile_payload_fields(raw: DataFrame) -> DataFrame:
    """Return every field path and JSON type at any depth, with its count and first/last seen times.

    Values with the same nested schema have the same fields, so each nesting level is grouped by
    schema and only one sample per group is exploded. Only the first level scans the raw table;
    each deeper level is smaller.
    """
    records = with_variant(raw, "raw_payload", "value").selectExpr(
        "string(NULL) AS field_path",
        "value",
        "1L AS listings",
        "ingestion_timestamp AS first_seen",
        "ingestion_timestamp AS last_seen",
    )
    time_aggs = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    total_count = F.sum("listings").alias("listings")
    # A key containing a dot can produce duplicate paths within a record. Such records are grouped
    # separately by the `dotted` column so that each path is counted once.
    dotted_schema = expr("if(contains(value_schema, '.'), value_schema, NULL)")
    deduped_count = expr("if(dotted IS NULL, sum(listings), max(listings)) AS listings")

    def aggregate_by_schema(df: DataFrame, count_expr: Column, *keys: str) -> DataFrame:
        schema = schema_of_variant("value").alias("value_schema")
        groups = df.groupBy(*keys, "field_path", schema)
        examples = groups.agg(
            any_value("value").alias("example"), count_expr, *time_aggs
        )
        return examples.withColumn("json_type", expr(json_type("example")))

    def explode_fields(level: DataFrame) -> DataFrame:
        explode_expr = (
            "explode(variant_get(example, '$', 'map<string, variant>')) AS (key, value)"
        )
        exploded = level.filter("json_type = 'object'").selectExpr("*", explode_expr)
        return exploded.withColumn("field_path", concat_ws(".", "field_path", "key"))

    levels = []
    children = explode_fields(
        aggregate_by_schema(records, total_count).withColumn("dotted", dotted_schema)
    )
    while not levels or not children.isEmpty():
        levels.append(
            checkpoint_rows(aggregate_by_schema(children, deduped_count, "dotted"))
        )
        children = explode_fields(levels[-1])
    field_keys = ["field_path", "json_type"]
    per_group = (
        reduce(DataFrame.unionByName, levels)
        .groupBy("dotted", *field_keys)
        .agg(deduped_count, *time_aggs)
    )
    return per_group.groupBy(*field_keys).agg(total_count, *time_aggs)


def delay_discrepancies(flights: DataFrame) -> DataFrame:
    """Compare reported delays with actual minus scheduled time, per carrier and side."""
    side_structs = (
        struct(
            lit(side).alias("side"),
            F.abs(
                col(f"{side}_delay_minutes")
                - minutes_between(f"{side}_scheduled", f"{side}_actual")
            ).alias("gap"),
        )
        for side in SIDES
    )
    return (
        flights.select("operating_carrier", inline(array(*side_structs)))
        .filter("gap IS NOT NULL")
        .groupBy("operating_carrier", "side")
        .agg(
            count("*").alias("compared"),
            count_if(col("gap") > DELAY_TOLERANCE_MINUTES).alias("mismatched"),
            avg("gap").alias("mean_gap_minutes"),
            F.max("gap").alias("max_gap_minutes"),
        )
    )
