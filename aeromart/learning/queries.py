"""Named queries that fit a model and apply it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from aeromart.analytics.airports import compute_daily_traffic
from aeromart.functions.flights import is_late
from aeromart.learning import airports, matching, regression
from aeromart.learning.late_arrival import LateArrivalModel
from aeromart.marts.inputs import read_flights, read_listings
from aeromart.marts.physical import IDENTITY
from aeromart.sources.scratch import materialize

TEST_FROM = date(2026, 12, 10)
HISTORY_FROM = date(2026, 10, 21)
HISTORY_UNTIL = date(2026, 12, 15)

_SCHEDULE_AND_DELAY_COLUMNS = (
    "departure_scheduled",
    "arrival_scheduled",
    "arrival_delay_minutes",
)


def late_arrival_model(
    spark: SparkSession, data_dir: str, *, test_from: date = TEST_FROM
) -> DataFrame:
    """Train a late-arrival model on flights before `test_from` and score the later ones."""
    flights = read_flights(spark, data_dir, *_SCHEDULE_AND_DELAY_COLUMNS)
    flights = materialize(
        flights.select("raw_id", *IDENTITY, *_SCHEDULE_AND_DELAY_COLUMNS)
    )
    is_test = col("flight_date") >= test_from
    scored = LateArrivalModel.fit(flights.filter(~is_test)).score(
        flights.filter(is_test)
    )
    return scored.select(
        "raw_id", is_late("arrival").alias("is_late"), "late_probability"
    )


def arrival_delay_regression(
    spark: SparkSession, data_dir: str, *, test_from: date = TEST_FROM
) -> DataFrame:
    """Fit and evaluate a regression of arrival delay on departure delay and flight duration."""
    flights = read_flights(
        spark, data_dir, *_SCHEDULE_AND_DELAY_COLUMNS, "departure_delay_minutes"
    )
    return regression.fit_arrival_delay(flights, test_from)


def airline_adjusted_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare carriers' departure delays, controlling for origin airport."""
    return regression.compute_adjusted_delays(
        read_flights(spark, data_dir, "departure_delay_minutes")
    )


def airport_traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    history_from: date = HISTORY_FROM,
    history_until: date = HISTORY_UNTIL,
) -> DataFrame:
    """Forecast each airport's daily movements for the week after `history_until`."""
    traffic = compute_daily_traffic(read_flights(spark, data_dir, "flight_status"))
    return airports.forecast_traffic(traffic, history_from, history_until)


def airport_profile_clusters(
    spark: SparkSession, data_dir: str, *, clusters: int = airports.NUM_CLUSTERS
) -> DataFrame:
    """Cluster airports by their departure delay and cancellation patterns."""
    flights = read_flights(spark, data_dir, "flight_status", "departure_delay_minutes")
    return airports.cluster_delay_profiles(flights, clusters)


def unidentified_listing_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match listings with a missing or wrong date, code or airport to their most likely flight."""
    return matching.match_listings(read_listings(spark, data_dir, *matching.INPUTS))
