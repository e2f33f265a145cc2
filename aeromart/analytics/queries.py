"""Named reports on delays, airlines, airports and aircraft."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from aeromart.analytics import (
    aircraft,
    airlines,
    airports,
    connections,
    delays,
    summaries,
)
from aeromart.functions.flights import LATE_MINUTES
from aeromart.history.entities import TIMEZONE_INPUTS, resolve_airport_timezones
from aeromart.marts import fact, physical
from aeromart.marts.dimensions import AIRPORT
from aeromart.marts.inputs import (
    read_flights,
    read_listings,
    read_materialized_listings,
)
from aeromart.sources.scratch import materialize, work_folder
from aeromart.sources.stored import StoredTable

_SCHEDULED_TIME_COLUMNS = ("departure_scheduled", "arrival_scheduled")
_ACTUAL_TIME_COLUMNS = ("departure_actual", "arrival_actual")


def origin_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report flight counts and mean departure delay per origin airport from the star schema."""
    listings = read_materialized_listings(
        spark,
        data_dir,
        *fact.DEDUP_INPUTS,
        *AIRPORT.listing_columns,
        "departure_delay_minutes",
    )
    fact_rows = fact.with_hashed_keys(
        fact.current_flights(listings), "departure_airport_key"
    )
    return delays.aggregate_by_origin(
        fact_rows, AIRPORT.build(listings, datetime.now(UTC))
    )


def delay_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report departure delays by weekday and scheduled UTC hour."""
    flights = read_flights(
        spark, data_dir, "departure_scheduled", "departure_delay_minutes"
    )
    return delays.aggregate_by_weekday_and_hour(flights)


def delay_by_local_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report departure delays by origin airport and scheduled local hour."""
    departure_columns = ("departure_scheduled", "departure_delay_minutes")
    listings = read_materialized_listings(
        spark, data_dir, *physical.IDENTITY_INPUTS, *TIMEZONE_INPUTS, *departure_columns
    )
    timezones = materialize(resolve_airport_timezones(listings))
    return delays.aggregate_by_local_hour(
        physical.winning_listings(listings), timezones
    )


def delay_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dashboard totals for every combination of season, carrier and origin."""
    return delays.cube(
        read_flights(spark, data_dir, "flight_status", "departure_delay_minutes")
    )


def route_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare routes by volume, carrier count, duration, and median and p90 arrival delay."""
    flights = read_flights(
        spark,
        data_dir,
        "flight_status",
        "arrival_delay_minutes",
        *_SCHEDULED_TIME_COLUMNS,
    )
    return delays.aggregate_by_route(flights)


def disruption_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when an airport's disruption rate was at least twice its prior four-week rate."""
    flights = read_flights(spark, data_dir, "flight_status", "departure_delay_minutes")
    return delays.find_disruption_days(flights)


def airline_reliability(
    spark: SparkSession, data_dir: str, *, threshold: int = LATE_MINUTES
) -> DataFrame:
    """Report cancellation, diversion and on-time rates per operating carrier."""
    flights = read_flights(spark, data_dir, "flight_status", "arrival_delay_minutes")
    return airlines.reliability(flights, threshold)


def airline_rolling_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each carrier's rolling seven-day on-time rate with the previous seven days."""
    return airlines.compute_rolling_reliability(
        read_flights(spark, data_dir, "arrival_delay_minutes")
    )


def worst_flight_numbers(
    spark: SparkSession, data_dir: str, *, count: int = airlines.WORST_SERVICES_COUNT
) -> DataFrame:
    """Rank each carrier's worst services by late arrival rate."""
    return airlines.rank_worst_services(
        read_flights(spark, data_dir, "arrival_delay_minutes"), count
    )


def codeshare_partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each operating carrier's flights sold by each codeshare partner."""
    return airlines.summarize_codeshare_partnerships(
        read_listings(spark, data_dir, *physical.IDENTITY_INPUTS)
    )


def airborne_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each carrier's peak number of concurrent airborne flights."""
    return airlines.find_airborne_peak(
        read_flights(spark, data_dir, *_ACTUAL_TIME_COLUMNS)
    )


def airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures, arrivals and total movements per airport and day."""
    return airports.compute_daily_traffic(
        read_flights(spark, data_dir, "flight_status")
    )


def airport_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each airport's busiest sliding 60-minute window of scheduled movements."""
    return airports.find_peak_hour(
        read_flights(spark, data_dir, "flight_status", *_SCHEDULED_TIME_COLUMNS)
    )


def airport_carrier_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report carrier departure shares and market concentration per airport."""
    return airports.compute_carrier_shares(
        read_flights(spark, data_dir, "flight_status")
    )


def airport_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score airports by weighted PageRank in the route network."""
    return airports.importance(read_flights(spark, data_dir, "flight_status"))


def hub_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum number of flight legs from the busiest hub to each airport."""
    return airports.compute_hops_from_hub(
        read_flights(spark, data_dir, "flight_status")
    )


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each carrier's connections at each airport, and those lost to delay or cancellation."""
    flights = read_flights(
        spark,
        data_dir,
        "flight_status",
        *_SCHEDULED_TIME_COLUMNS,
        *_ACTUAL_TIME_COLUMNS,
    )
    return connections.missed_connections(flights)


def aircraft_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ground time and inbound and outbound delays for each aircraft turnaround."""
    return aircraft.find_turnarounds(read_flights(spark, data_dir, *physical.MEASURES))


def delay_propagation_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace propagated delays in each aircraft's rotation back to the root flight."""
    return aircraft.find_propagation_chains(
        read_flights(spark, data_dir, *physical.MEASURES)
    )


def aircraft_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily airborne time for each known aircraft."""
    return aircraft.compute_utilization(
        read_flights(spark, data_dir, "aircraft_icao24", *_ACTUAL_TIME_COLUMNS)
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each carrier's median and tail arrival delays."""
    return summaries.estimate_delay_quantiles(
        read_flights(spark, data_dir, "arrival_delay_minutes")
    )


def approx_distinct_flights(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Store daily HyperLogLog sketches and use them to estimate distinct flights per period."""
    path = f"{warehouse or work_folder(spark, 'sketches')}/daily_flight_sketches"
    sketch_table = StoredTable(spark, path, summaries.DAILY_SKETCH_SCHEMA)
    sketch_table.replace(
        summaries.build_daily_sketches(
            read_listings(spark, data_dir, *fact.GRAIN_INPUTS)
        )
    )
    return summaries.distinct_flights(sketch_table.read())


def approx_busiest_routes(
    spark: SparkSession, data_dir: str, *, min_share: float = summaries.BUSY_ROUTE_SHARE
) -> DataFrame:
    """Find the routes that account for the largest share of listings."""
    listings = read_listings(
        spark, data_dir, "departure_airport_iata", "arrival_airport_iata"
    )
    return summaries.find_busiest_routes(listings, min_share)
