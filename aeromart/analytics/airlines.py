"""Reliability, traffic and codeshare metrics per operating carrier."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    struct,
    timestamp_micros,
    try_divide,
    unix_date,
    unix_micros,
    when,
)

from aeromart.functions.flights import (
    LATE_MINUTES,
    has_valid_airtime,
    is_cancelled,
    is_late,
    share,
)
from aeromart.functions.times import DAY
from aeromart.marts import physical
from aeromart.marts.staging import routed_listings
from aeromart.operators.intervals import coverage_steps
from aeromart.operators.survivors import keep_top

ROLLING_WINDOW_DAYS = 7
WORST_SERVICES_COUNT = 3
MIN_SERVICE_FLIGHTS = 5


def reliability(flights: DataFrame, threshold: int = LATE_MINUTES) -> DataFrame:
    """Compute cancellation, diversion and on-time rates per carrier.

    A flight is on time if it arrives less than `threshold` minutes late.
    """
    return flights.groupBy("operating_carrier").agg(
        count("*").alias("flights"),
        share(is_cancelled()).alias("cancelled_share"),
        share(col("flight_status").eqNullSafe("diverted")).alias("diverted_share"),
        count("arrival_delay_minutes").alias("known_delays"),
        avg("arrival_delay_minutes").alias("mean_arrival_delay"),
        share(~is_late("arrival", threshold)).alias("on_time_share"),
    )


def compute_rolling_reliability(flights: DataFrame) -> DataFrame:
    """Compute trailing-week and previous-week on-time rates per carrier and flight date."""
    daily_counts = (
        flights.filter("operating_carrier IS NOT NULL")
        .groupBy("operating_carrier", "flight_date")
        .agg(
            count("*").alias("flights"),
            count("arrival_delay_minutes").alias("known"),
            count_if(~is_late("arrival")).alias("on_time"),
        )
    )
    carrier_window = Window.partitionBy("operating_carrier").orderBy(
        unix_date("flight_date")
    )
    current_week = carrier_window.rangeBetween(1 - ROLLING_WINDOW_DAYS, 0)
    previous_week = carrier_window.rangeBetween(
        1 - 2 * ROLLING_WINDOW_DAYS, -ROLLING_WINDOW_DAYS
    )

    def on_time_share(window: WindowSpec) -> Column:
        return try_divide(F.sum("on_time").over(window), F.sum("known").over(window))

    return daily_counts.select(
        "operating_carrier",
        "flight_date",
        F.sum("flights").over(current_week).alias("flights_7d"),
        F.sum("known").over(current_week).alias("known_delays_7d"),
        on_time_share(current_week).alias("on_time_share_7d"),
        on_time_share(previous_week).alias("previous_on_time_share"),
    )


def rank_worst_services(
    flights: DataFrame, top_n: int = WORST_SERVICES_COUNT
) -> DataFrame:
    """Return each carrier's `top_n` services (flight number and route) by late arrival rate."""
    service_keys = ["operating_number", "origin", "destination"]
    measures = {
        "flights": count("*"),
        "late_flights": count_if(is_late("arrival")),
        "late_share": share(is_late("arrival")),
    }
    services = (
        flights.dropna(
            subset=["operating_carrier", "operating_number", "arrival_delay_minutes"]
        )
        .groupBy("operating_carrier", *service_keys)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .filter((col("flights") >= MIN_SERVICE_FLIGHTS) & (col("late_flights") > 0))
    )
    sort_order = [desc("late_share"), desc("flights"), *service_keys]
    ranked = keep_top(services, ["operating_carrier"], sort_order, top_n, "late_rank")
    return ranked.select(
        "operating_carrier", col("late_rank").cast("long"), *service_keys, *measures
    )


def summarize_codeshare_partnerships(listings: DataFrame) -> DataFrame:
    """Compute the share of each operating carrier's flights sold by each marketing carrier.

    Every listing is also counted under a null marketing carrier. Those rows produce each operating
    carrier's total in the same aggregations, which avoids a second pass and a join.
    """
    null_partner = lit(None).cast("string")
    partner = when(col("has_codeshare"), col("marketing_carrier"))
    flight_partners = (
        physical.with_operating_carrier(routed_listings(listings))
        .filter("operating_carrier IS NOT NULL")
        .select(
            *physical.GROUPING_KEYS,
            explode(array_distinct(array(null_partner, partner))).alias(
                "marketing_carrier"
            ),
        )
        .distinct()
    )
    carrier_pairs = flight_partners.groupBy(
        "operating_carrier", "marketing_carrier"
    ).agg(
        count("*").alias("flights"),
        count_distinct("origin", "destination").alias("routes"),
    )
    total_flights = F.max("flights").over(Window.partitionBy("operating_carrier"))
    coverage = carrier_pairs.withColumn("covered_share", col("flights") / total_flights)
    return coverage.filter("marketing_carrier IS NOT NULL")


def compute_airborne_counts(flights: DataFrame, key: str) -> DataFrame:
    """Compute the number of `airborne` flights over time, per non-null `key` and UTC day."""
    intervals = flights.filter(col(key).isNotNull() & has_valid_airtime()).select(
        key,
        unix_micros("departure_actual").alias("start"),
        unix_micros("arrival_actual").alias("end"),
    )
    return coverage_steps(intervals, [key], {"airborne": lit(1)}, DAY)


def find_airborne_peak(flights: DataFrame) -> DataFrame:
    """Find each carrier's peak number of concurrent airborne flights and when it first occurred."""
    peak_sort_key = struct(-col("airborne"), "instant")
    return (
        compute_airborne_counts(flights, "operating_carrier")
        .groupBy("operating_carrier")
        .agg(
            F.sum("started").alias("flights"),
            F.max("airborne").alias("peak_airborne"),
            timestamp_micros(F.min(peak_sort_key)["instant"]).alias("peak_at"),
        )
    )
