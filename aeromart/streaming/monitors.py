"""Streaming jobs that process raw rows for near-real-time monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    lit,
    timestamp_micros,
    when,
)

from aeromart.functions.flights import LATE_MINUTES, is_late
from aeromart.functions.times import HOUR, period_number, utc_date
from aeromart.history.flights import snapshots
from aeromart.marts import fact
from aeromart.marts.staging import stage_listings
from aeromart.marts.store import Marts, mart_listings
from aeromart.operators.skew import lookup
from aeromart.operators.survivors import keep_first
from aeromart.sources.scratch import materialize
from aeromart.streaming.job import StreamJob

ALERT_STATUSES = ("cancelled", "diverted", "incident")
LONG_DELAY_MINUTES = 120
WINDOW_HOURS = 3


class FactUpsert(StreamJob):
    """Upserts listings into the full star schema. The result is independent of arrival order."""

    name = "fact-upsert"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.marts = Marts(spark, folder)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return mart_listings(stream)

    def absorb(self, rows: DataFrame, batch_id: int) -> None:
        self.marts.merge(rows)

    def read(self) -> DataFrame:
        return self.marts.fact.read()


class DisruptionAlerts(StreamJob):
    """Emits one alert per flight and alert kind, timestamped by the earliest matching snapshot."""

    name = "disruption-alerts"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        alert_ddl = """
            flight_key string, alert_kind string, origin string, raised_at timestamp,
            raw_id string, flight_date date
        """
        self.alerts = self._table("disruption_alerts", alert_ddl, "flight_date")

    def prepare(self, stream: DataFrame) -> DataFrame:
        columns = (*fact.GRAIN_INPUTS, "flight_status", "departure_delay_minutes")
        status = col("flight_status")
        alert_kinds = array(
            when(status.isin(*ALERT_STATUSES), status),
            when(is_late("departure", LONG_DELAY_MINUTES), "long_delay"),
        )
        return snapshots(stage_listings(stream, columns)).select(
            "flight_key",
            explode(array_compact(alert_kinds)).alias("alert_kind"),
            "origin",
            col("ingestion_timestamp").alias("raised_at"),
            "raw_id",
            "flight_date",
        )

    def absorb(self, rows: DataFrame, batch_id: int) -> None:
        def get_earliest_alerts(df: DataFrame) -> DataFrame:
            return keep_first(df, ["flight_key", "alert_kind"], ["raised_at", "raw_id"])

        self.alerts.merge(rows, get_earliest_alerts, mark=batch_id)

    def read(self) -> DataFrame:
        return self.alerts.read().drop("flight_date")


class DelayWindows(StreamJob):
    """Counts listings, flights and late flights per origin over windows that slide hourly.

    Distinct flight counts are not additive, so the state is one row per flight and hour. Each
    micro-batch upserts those rows and then recomputes only the windows that contain its hours.
    """

    name = "delay-windows"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        hourly_ddl = """
            hour bigint, origin string, flight_key string, listings bigint,
            max_departure_delay bigint, day date
        """
        window_ddl = """
            window_start timestamp, origin string, listings bigint, flights bigint,
            late_flights bigint, max_departure_delay bigint, day date
        """
        self.flight_hours = self._table("flight_hours", hourly_ddl, "day")
        self.windows = self._table("delay_windows", window_ddl, "day")

    def prepare(self, stream: DataFrame) -> DataFrame:
        listings = stage_listings(
            stream, (*fact.GRAIN_INPUTS, "departure_delay_minutes")
        )
        return fact.eligible_listings(listings).select(
            period_number("ingestion_timestamp", HOUR).alias("hour"),
            "origin",
            fact.flight_key().alias("flight_key"),
            lit(1).cast("long").alias("listings"),
            col("departure_delay_minutes").alias("max_departure_delay"),
            utc_date("ingestion_timestamp").alias("day"),
        )

    def absorb(self, rows: DataFrame, batch_id: int) -> None:
        self.flight_hours.merge(
            rows, lambda df: _aggregate_by_flight(df, "day", "hour"), mark=batch_id
        )

        starts = materialize(_explode_windows(rows).select("start").distinct())
        hours = starts.selectExpr(
            f"explode(sequence(start, start + {WINDOW_HOURS - 1})) AS hour"
        )
        partitions = self.flight_hours.partitions_of(_with_day(hours, "hour"))
        windowed_df = _explode_windows(self.flight_hours.read(partitions))
        windowed_df = lookup(
            windowed_df, starts, ["start"], spread_by="flight_key", how="semi"
        )
        window_start = timestamp_micros(col("start") * HOUR)
        recomputed_df = (
            _aggregate_by_flight(windowed_df, "start")
            .groupBy(window_start.alias("window_start"), "origin")
            .agg(
                F.sum("listings").alias("listings"),
                count("*").alias("flights"),
                count_if(col("max_departure_delay") >= LATE_MINUTES).alias(
                    "late_flights"
                ),
                F.max("max_departure_delay").alias("max_departure_delay"),
            )
            .withColumn("day", utc_date("window_start"))
        )

        def replace_affected_windows(existing_df: DataFrame) -> DataFrame:
            keyed_df = existing_df.withColumn(
                "start", period_number("window_start", HOUR)
            )
            unchanged_df = lookup(
                keyed_df, starts, ["start"], spread_by="origin", how="anti"
            )
            return unchanged_df.drop("start").unionByName(recomputed_df)

        partitions = self.windows.partitions_of(_with_day(starts, "start"))
        self.windows.update(partitions, replace_affected_windows, mark=batch_id)

    def read(self) -> DataFrame:
        return self.windows.read().drop("day")


def _aggregate_by_flight(df: DataFrame, *period_cols: str) -> DataFrame:
    return df.groupBy(*period_cols, "origin", "flight_key").agg(
        F.sum("listings").alias("listings"),
        F.max("max_departure_delay").alias("max_departure_delay"),
    )


def _explode_windows(df: DataFrame) -> DataFrame:
    """Explode each row into one row per window containing its `hour`, adding the window `start`."""
    return df.selectExpr(
        "*", f"explode(sequence(hour - {WINDOW_HOURS - 1}, hour)) AS start"
    )


def _with_day(df: DataFrame, hour_col: str) -> DataFrame:
    """Add a UTC `day` column derived from `hour_col`, which holds hours since the epoch."""
    return df.withColumn("day", utc_date(timestamp_micros(col(hour_col) * HOUR)))
