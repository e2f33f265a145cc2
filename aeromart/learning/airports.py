"""Airport traffic forecasting and clustering by delay profile."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    flatten,
    greatest,
    lit,
    map_from_entries,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
)

from aeromart.functions.flights import LATE_MINUTES, is_cancelled, share
from aeromart.operators.kmeans import refine_clusters
from aeromart.operators.ordered import OrderedGroups
from aeromart.sources.scratch import materialize

# Weeks of history at which an airport's weekday estimate and the network prior have equal weight.
NETWORK_WEEKS = 16

VERY_LATE_MINUTES = 60
MIN_PROFILE_FLIGHTS = 10
NUM_CLUSTERS = 4

_OUTCOMES = ("on_time", "late", "very_late", "cancelled")


def forecast_traffic(traffic: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Forecast each airport's movements for the seven days after `last_day`, alongside actuals.

    The forecast is a weighted average of the airport's weekday baseline and its weekly baseline
    scaled by network-wide weekly seasonality, which is far less noisy. Days without traffic count
    as zero. All baselines use a robust estimator, so one-off spikes are not extrapolated.
    """
    num_days = (last_day - first_day).days + 1
    if num_days < 7:
        raise ValueError("a forecast needs at least a week of history")
    # Days 0 to 6 are the forecast horizon; the history runs backward from day -1.
    daily = traffic.withColumn("day", datediff("flight_date", lit(last_day)) - 1)
    daily = materialize(daily.filter(col("day").between(-num_days, 6)))
    movements_map = map_from_entries(collect_list(struct("day", "movements"))).alias(
        "moved"
    )

    def get_movements(day: Column) -> Column:
        return coalesce(col("moved")[day], lit(0))

    def estimate_baseline(weekday: Column) -> Column:
        return _hodges_lehmann_estimate(
            transform(sequence(weekday - 7, lit(-num_days), lit(-7)), get_movements)
        )

    def sum_week(end: Column) -> Column:
        """Sum a week's movements. An incomplete oldest week is extended to overlap the next."""
        start = greatest(end - 6, lit(-num_days))
        return sum(get_movements(start + day) for day in range(7))

    network = (
        daily.groupBy("day")
        .agg(F.sum("movements").alias("movements"))
        .agg(movements_map)
    )
    (seasonality,) = network.select(
        transform(lit(list(range(7))), estimate_baseline)
    ).first()
    shares = lit(
        [x / sum(seasonality) if any(seasonality) else 1 / 7 for x in seasonality]
    )

    week_totals = transform(sequence(lit(-1), lit(-num_days), lit(-7)), sum_week)
    airports = (
        daily.groupBy("airport_iata")
        .agg(movements_map)
        .filter(array_max(week_totals) > 0)
    )
    day, weeks = col("day"), num_days / 7
    prior = col("usual_week") * shares[day]
    forecast = (weeks * estimate_baseline(day) + NETWORK_WEEKS * prior) / (
        weeks + NETWORK_WEEKS
    )
    return (
        airports.withColumn("usual_week", _hodges_lehmann_estimate(week_totals))
        .withColumn("day", F.expr("explode(sequence(0, 6))"))
        .select(
            "airport_iata",
            date_add(lit(last_day), day + 1).alias("flight_date"),
            get_movements(day).alias("actual_movements"),
            forecast.alias("forecast_movements"),
        )
    )


def cluster_delay_profiles(
    flights: DataFrame, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Cluster origins by their shares of on-time, late, very late and cancelled departures.

    K-means is initialized with equal-sized buckets ordered by on-time share. This makes the result
    deterministic and never worse than that baseline.
    """
    delay = col("departure_delay_minutes")
    outcome = (
        when(is_cancelled(), "cancelled")
        .when(delay < LATE_MINUTES, "on_time")
        .when(delay < VERY_LATE_MINUTES, "late")
        .when(delay.isNotNull(), "very_late")
    )
    shares = {f"{name}_share": share(outcome == name) for name in _OUTCOMES}
    profiles = materialize(
        flights.filter(outcome.isNotNull())
        .groupBy("origin")
        .agg(
            F.count("*").alias("flights"),
            *(expr.alias(name) for name, expr in shares.items()),
        )
        .filter(col("flights") >= MIN_PROFILE_FLIGHTS)
    )
    initial_clusters = _assign_initial_clusters(
        profiles, ["on_time_share", "origin"], num_clusters
    )
    return refine_clusters(materialize(initial_clusters), list(shares), "cluster_id")


def _hodges_lehmann_estimate(values: Column) -> Column:
    """Compute the Hodges-Lehmann estimate of an array: the median of all pairwise means."""

    def estimate(sample: Column) -> Column:
        sums = transform(sample, lambda x: transform(sample, lambda y: x + y))
        count = F.size(sample) * F.size(sample)
        middle = F.slice(
            sort_array(flatten(sums)), shiftright(count + 1, 1), 2 - count % 2
        )
        return (array_min(middle) + array_max(middle)) / 4

    return transform(array(values), estimate)[0]


def _assign_initial_clusters(
    df: DataFrame, order_cols: list[str], num_clusters: int
) -> DataFrame:
    """Add `cluster_id` by splitting the ordered rows into near-equal buckets, larger ones first."""
    size, remainder = divmod(df.count(), num_clusters)
    upper_bounds = [size * i + min(i, remainder) for i in range(1, num_clusters + 1)]
    ordered = OrderedGroups.of(
        df.withColumn("line", lit(0)), ["line"], order_cols, stored=True
    )
    cluster_id = F.size(
        F.filter(lit(upper_bounds), lambda bound: bound < col("position"))
    )
    return ordered.with_running_total("position", lit(1)).rows.select(
        *df.columns, cluster_id.cast("long").alias("cluster_id")
    )
