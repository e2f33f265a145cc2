"""Same-carrier connection counts, computed without enumerating flight pairs.

The number of connections at a hub is quadratic in its traffic. This implementation scales
near-linearly with the number of flights.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lit,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from aeromart.functions.flights import is_cancelled
from aeromart.functions.times import HOUR, MINUTE
from aeromart.operators.intervals import range_join_groups

MIN_TRANSFER = 45 * MINUTE
MAX_TRANSFER = 180 * MINUTE

_TIME_BUCKET_SIZE = 6 * HOUR
_HUB_KEYS = ("airport_iata", "operating_carrier")


def missed_connections(flights: DataFrame) -> DataFrame:
    """Count scheduled, cancelled, undecided and missed connections per airport and carrier.

    A return to the inbound flight's origin is not a connection. To exclude these round trips, pair
    counts per `other_end` are subtracted from the airport-wide count.
    """
    join_keys = [*_HUB_KEYS, "other_end"]
    cells = range_join_groups(
        _build_transfer_intervals(flights),
        join_keys,
        ["flies", "actual"],
        _TIME_BUCKET_SIZE,
    )

    is_departure = col("is_point")
    weight = col("weight")
    has_actual_time = col("actual").isNotNull()
    # Arrivals sort first on ties, so a connection with exactly the minimum transfer is not missed.
    cells = cells.with_running_total(
        "already_gone", when(is_departure & has_actual_time, weight).otherwise(0)
    )

    def count_pairs(condition: Column) -> Column:
        departures = F.sum(when(is_departure & condition, weight))
        return departures * F.sum(when(~is_departure & condition, weight))

    cell_counts = cells.rows.groupBy(*join_keys, "cell").agg(
        count_pairs(lit(True)).alias("scheduled"),
        count_pairs(col("flies")).alias("flown"),
        count_pairs(has_actual_time).alias("decided"),
        F.sum(
            when(~is_departure & has_actual_time, weight * col("already_gone"))
        ).alias("missed"),
    )

    def net_count(column: str) -> Column:
        sign = when(col("other_end").isNull(), 1).otherwise(-1)
        return zeroifnull(F.sum(sign * col(column)))

    totals = cell_counts.groupBy(*_HUB_KEYS).agg(
        net_count("scheduled").alias("connections"),
        (net_count("scheduled") - net_count("flown")).alias("cancelled"),
        (net_count("flown") - net_count("decided")).alias("undecided"),
        net_count("missed").alias("missed"),
    )
    return totals.filter("connections > 0")


def _build_transfer_intervals(flights: DataFrame) -> DataFrame:
    """Map departures to points in scheduled time and arrivals to their transfer intervals.

    For a departure, `actual` is the actual departure time. For an arrival, it is the actual arrival
    time plus the minimum transfer time.
    """
    not_cancelled = ~is_cancelled()
    scheduled_arrival = unix_micros("arrival_scheduled")
    arrival = struct(
        col("destination").alias("airport_iata"),
        col("origin").alias("other_end"),
        (scheduled_arrival + MIN_TRANSFER).alias("start"),
        (scheduled_arrival + MAX_TRANSFER + 1).alias("end"),
        when(not_cancelled, unix_micros("arrival_actual") + MIN_TRANSFER).alias(
            "actual"
        ),
    )
    departure = struct(
        col("origin").alias("airport_iata"),
        col("destination").alias("other_end"),
        unix_micros("departure_scheduled").alias("start"),
        lit(None).cast("long").alias("end"),
        when(not_cancelled, unix_micros("departure_actual")).alias("actual"),
    )
    return (
        flights.filter("operating_carrier IS NOT NULL")
        .select(
            "operating_carrier",
            not_cancelled.alias("flies"),
            inline(array(arrival, departure)),
        )
        .filter("start IS NOT NULL")
        .withColumn("other_end", explode(array(lit(None), "other_end")))
    )
