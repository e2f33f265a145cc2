"""Airport traffic and route network metrics. Cancelled flights are excluded."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    named_struct,
    rank,
    struct,
    unix_micros,
)

from aeromart.functions.flights import is_cancelled
from aeromart.functions.times import DAY, HOUR
from aeromart.operators.graph import hop_counts, pagerank
from aeromart.operators.intervals import coverage_steps
from aeromart.sources.scratch import materialize


def movements(
    flights: DataFrame, departure_time: Column | str, arrival_time: Column | str
) -> DataFrame:
    """Explode each non-cancelled flight into a departure row and an arrival row.

    The output columns are `airport_iata`, `is_departure` and `at`.
    """

    def build_movement(
        airport_column: str, is_departure: bool, event_time: Column | str
    ) -> Column:
        fields = (
            lit("airport_iata"),
            airport_column,
            lit("is_departure"),
            lit(is_departure),
        )
        return named_struct(*fields, lit("at"), event_time)

    events = array(
        build_movement("origin", True, departure_time),
        build_movement("destination", False, arrival_time),
    )
    return flights.filter(~is_cancelled()).select(inline(events))


def compute_daily_traffic(flights: DataFrame) -> DataFrame:
    """Count daily departures and arrivals per airport, attributing both to the flight date."""
    return (
        movements(flights, "flight_date", "flight_date")
        .groupBy("airport_iata", col("at").alias("flight_date"))
        .agg(
            count_if("is_departure").alias("departures"),
            count_if(~col("is_departure")).alias("arrivals"),
            count("*").alias("movements"),
        )
    )


def find_peak_hour(flights: DataFrame) -> DataFrame:
    """Find each airport's busiest 60-minute window that starts at a scheduled movement.

    Timestamps are negated so that each movement's one-hour interval covers exactly the start times
    of the windows containing it. The busiest window starts at the point of maximum overlap. Ties
    resolve to the earliest window.
    """
    scheduled = movements(flights, "departure_scheduled", "arrival_scheduled").dropna(
        subset="at"
    )
    negated_time = -unix_micros("at")
    window_counts = coverage_steps(
        scheduled.withColumns({"start": negated_time, "end": negated_time + HOUR}),
        ["airport_iata"],
        {"moving": lit(1), "departing": col("is_departure")},
        DAY,
    )
    peaks = (
        window_counts.filter("started > 0")
        .groupBy("airport_iata")
        .agg(
            F.max(struct("moving", "instant", "departing")).alias("peak"),
            F.sum("started").alias("movements"),
        )
    )
    return peaks.selectExpr(
        "airport_iata",
        "timestamp_micros(-peak.instant) AS peak_start",
        "peak.moving AS peak_movements",
        "peak.departing AS peak_departures",
        "movements",
    )


def compute_carrier_shares(flights: DataFrame) -> DataFrame:
    """Compute each known carrier's departure share and the Herfindahl index per origin."""
    origin_window = Window.partitionBy("origin")
    return (
        flights.filter(~is_cancelled() & col("operating_carrier").isNotNull())
        .groupBy("origin", "operating_carrier")
        .agg(count("*").alias("departures"))
        .select(
            "*",
            (col("departures") / F.sum("departures").over(origin_window)).alias(
                "departure_share"
            ),
            rank()
            .over(origin_window.orderBy(desc("departures")))
            .cast("long")
            .alias("carrier_rank"),
        )
        .withColumn(
            "concentration", F.sum(col("departure_share") ** 2).over(origin_window)
        )
    )


def importance(flights: DataFrame) -> DataFrame:
    """Compute each airport's PageRank in the route graph, weighting edges by flight count."""
    routes = _build_route_edges(flights)
    ranks = pagerank(routes).toDF("airport_iata", "importance")
    return ranks.join(_count_departures(routes), "airport_iata", "left").fillna(
        {"departures": 0}
    )


def compute_hops_from_hub(flights: DataFrame) -> DataFrame:
    """Compute the minimum hop count to each airport from the one with the most departures."""
    routes = _build_route_edges(flights)
    hub_row = (
        _count_departures(routes).orderBy(desc("departures"), "airport_iata").first()
    )
    hub = hub_row["airport_iata"] if hub_row else None
    return hop_counts(routes, hub).select(
        col("node").alias("airport_iata"),
        lit(hub).cast("string").alias("hub_iata"),
        col("hops").alias("legs"),
    )


def _build_route_edges(flights: DataFrame) -> DataFrame:
    routes = flights.filter(~is_cancelled()).groupBy("origin", "destination").count()
    return materialize(routes.toDF("source", "target", "weight"))


def _count_departures(routes: DataFrame) -> DataFrame:
    return routes.groupBy("source").sum("weight").toDF("airport_iata", "departures")
