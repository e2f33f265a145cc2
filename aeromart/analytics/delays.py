"""Flight delay aggregations by time, airport and route."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    from_utc_timestamp,
    grouping,
    grouping_id,
    try_divide,
    unix_date,
    when,
)

from aeromart.functions.flights import is_cancelled, is_late, share
from aeromart.functions.times import minutes_between, utc_hour
from aeromart.marts.calendar import with_calendar
from aeromart.operators.skew import lookup

BASELINE_DAYS = 28
MIN_DISRUPTED_FLIGHTS = 3
DISRUPTION_FACTOR = 2


def _departure_aggregations() -> list[Column]:
    return [
        count("*").alias("flights"),
        count("departure_delay_minutes").alias("known_delays"),
        avg("departure_delay_minutes").alias("mean_departure_delay"),
    ]


def aggregate_by_origin(fact: DataFrame, dim_airport: DataFrame) -> DataFrame:
    """Compute fact row counts and mean departure delay per origin, then join airport names."""
    by_origin = fact.groupBy(col("departure_airport_key").alias("airport_key"))
    airport_names = dim_airport.select("airport_key", "airport_iata", "airport_name")
    return airport_names.join(by_origin.agg(*_departure_aggregations()), "airport_key")


def aggregate_by_weekday_and_hour(flights: DataFrame) -> DataFrame:
    """Aggregate departure delays by flight date weekday and scheduled UTC departure hour."""
    hour = utc_hour("departure_scheduled").alias("scheduled_hour")
    return (
        with_calendar(flights, "day_of_week_number")
        .groupBy("day_of_week_number", hour)
        .agg(
            *_departure_aggregations(),
            F.max("departure_delay_minutes").alias("max_departure_delay"),
        )
    )


def aggregate_by_local_hour(flights: DataFrame, timezones: DataFrame) -> DataFrame:
    """Aggregate departure delays by origin and local hour (null if the time zone is unknown)."""
    origin_timezones = timezones.select(col("airport_iata").alias("origin"), "timezone")
    scheduled = flights.filter("departure_scheduled IS NOT NULL")
    local_hour = utc_hour(from_utc_timestamp("departure_scheduled", col("timezone")))
    return (
        lookup(scheduled, origin_timezones, ["origin"], spread_by="raw_id")
        .groupBy("origin", local_hour.alias("local_hour"))
        .agg(
            *_departure_aggregations(), share(is_late("departure")).alias("late_share")
        )
    )


def cube(flights: DataFrame) -> DataFrame:
    """Compute totals for every grouping set of season, carrier and origin.

    The cube expands each input row into eight, so flights are pre-aggregated by route.
    """
    dimensions = ["season", "operating_carrier", "origin"]
    route_totals = (
        with_calendar(flights, "season")
        .groupBy(*dimensions, "destination")
        .agg(
            count("*").alias("flights"),
            count_if(is_cancelled()).alias("cancelled"),
            count("departure_delay_minutes").alias("known_delays"),
            F.sum(col("departure_delay_minutes").cast("double")).alias("delay"),
        )
    )
    totals = route_totals.cube(*dimensions).agg(
        grouping_id().alias("grouping_level"),
        F.sum("flights").alias("flights"),
        F.sum("cancelled").alias("cancelled"),
        count_distinct("destination").alias("destinations"),
        try_divide(F.sum("delay"), F.sum("known_delays")).alias("mean_departure_delay"),
    )
    return totals.selectExpr("grouping_level", "* EXCEPT (grouping_level)")


def aggregate_by_route(flights: DataFrame) -> DataFrame:
    """Compute flight counts, carrier counts and exact arrival delay percentiles per directed route.

    A single grouping-sets aggregation gives each route one row per carrier and one histogram row
    per distinct delay. Percentiles come from the histogram, so no task has to sort a route's
    individual flights.
    """
    route_keys = ["origin", "destination"]
    carrier_column = "operating_carrier"
    delay_column = "arrival_delay_minutes"
    scheduled_minutes = minutes_between("departure_scheduled", "arrival_scheduled")
    valid_duration = when(scheduled_minutes > 0, scheduled_minutes)
    subtotals = flights.groupingSets(
        [[*route_keys, carrier_column], [*route_keys, delay_column]],
        *route_keys,
        carrier_column,
        delay_column,
    ).agg(
        (grouping(delay_column) == 1).alias("is_carrier_row"),
        count("*").alias("flights"),
        count_if(is_cancelled()).alias("cancelled"),
        count(valid_duration).alias("timed"),
        F.sum(valid_duration).alias("minutes"),
    )
    known_delays = F.sum(when(col(delay_column).isNotNull(), col("flights")))
    route_window = Window.partitionBy(*route_keys)
    rank_columns = {
        "position": known_delays.over(route_window.orderBy(delay_column)),
        "known": known_delays.over(route_window),
    }

    def sum_carrier_rows(column: str) -> Column:
        return F.sum(when(col("is_carrier_row"), col(column)))

    def percentile(percent: int) -> Column:
        return F.min(
            when(col("position") * 100 >= col("known") * percent, col(delay_column))
        )

    return (
        subtotals.withColumns(rank_columns)
        .groupBy(*route_keys)
        .agg(
            sum_carrier_rows("flights").alias("flights"),
            count(carrier_column).alias("carriers"),
            sum_carrier_rows("cancelled").alias("cancelled"),
            try_divide(sum_carrier_rows("minutes"), sum_carrier_rows("timed")).alias(
                "mean_scheduled_minutes"
            ),
            percentile(50).alias("median_arrival_delay"),
            percentile(90).alias("p90_arrival_delay"),
        )
    )


def find_disruption_days(flights: DataFrame) -> DataFrame:
    """Find days when an origin's late-or-cancelled rate was at least twice its rolling baseline."""
    daily_counts = flights.groupBy("origin", "flight_date").agg(
        count("*").alias("flights"),
        count_if(is_cancelled() | is_late("departure")).alias("disrupted"),
    )
    origin_window = Window.partitionBy("origin").orderBy(unix_date("flight_date"))
    baseline_window = origin_window.rangeBetween(-BASELINE_DAYS, -1)
    baselines = {
        f"baseline_{name}": F.sum(name).over(baseline_window)
        for name in ("flights", "disrupted")
    }

    def multiply_as_decimal(left: str, right: str) -> Column:
        # Cross-multiplying compares the rates exactly, but a hub's counts can overflow a long.
        return col(left).cast("decimal(19, 0)") * col(right)

    is_anomalous = multiply_as_decimal(
        "disrupted", "baseline_flights"
    ) >= DISRUPTION_FACTOR * multiply_as_decimal("baseline_disrupted", "flights")
    return daily_counts.withColumns(baselines).filter(
        (col("disrupted") >= MIN_DISRUPTED_FLIGHTS) & is_anomalous
    )
