"""Approximate aggregations that use fixed-size sketches to reduce shuffle cost."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    try_divide,
    zeroifnull,
)

from aeromart.functions.times import utc_date
from aeromart.marts import fact
from aeromart.sources.scratch import materialize

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# 2^14 registers give a distinct count with a standard error of 0.8%.
HLL_PRECISION_BITS = 14

DAILY_SKETCH_SCHEMA = "load_date date, listings bigint, flights_sketch binary"

BUSY_ROUTE_SHARE = 0.002


def estimate_delay_quantiles(flights: DataFrame) -> DataFrame:
    """Estimate median and tail arrival delays per carrier. Every estimate is an observed value."""
    estimates = percentile_approx(
        "arrival_delay_minutes", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        flights.filter("arrival_delay_minutes IS NOT NULL")
        .groupBy("operating_carrier")
        .agg(
            count("*").alias("known_delays"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def build_daily_sketches(listings: DataFrame) -> DataFrame:
    """Count listings and build a HyperLogLog sketch of their flight keys per load date."""
    by_load_date = fact.eligible_listings(listings).groupBy(
        utc_date("ingestion_timestamp").alias("load_date")
    )
    return by_load_date.agg(
        count("*").alias("listings"),
        hll_sketch_agg(fact.flight_key(), HLL_PRECISION_BITS).alias("flights_sketch"),
    )


def distinct_flights(sketches: DataFrame) -> DataFrame:
    """Roll up sketches to daily, monthly and total listing counts and distinct flight estimates."""
    load_date = col("load_date")
    periods = array(
        load_date.cast("string"), date_format(load_date, "yyyy-MM"), lit("all")
    )
    return (
        sketches.withColumn("load_period", explode(periods))
        .groupBy("load_period")
        .agg(
            F.sum("listings").alias("listings"),
            hll_sketch_estimate(hll_union_agg("flights_sketch")).alias(
                "distinct_flights"
            ),
        )
    )


def find_busiest_routes(
    listings: DataFrame, min_share: float = BUSY_ROUTE_SHARE
) -> DataFrame:
    """Return the routes that account for at least `min_share` of the listings.

    Route cardinality is low relative to the number of listings, so partial aggregates are as small
    as a sketch would be, and the counts are exact.
    """
    airport_pairs = listings.selectExpr(
        "departure_airport_iata AS origin", "arrival_airport_iata AS destination"
    ).dropna()
    counts = airport_pairs.groupBy(*airport_pairs.columns).agg(
        count("*").alias("estimated_listings")
    )
    routes = materialize(counts)
    total_listings = routes.agg(zeroifnull(F.sum("estimated_listings"))).first()[0]
    busy_routes = routes.filter(
        try_divide("estimated_listings", lit(total_listings)) >= min_share
    )
    return busy_routes.withColumn("total_listings", lit(total_listings).cast("long"))
