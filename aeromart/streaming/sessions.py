"""Sessionize polling activity per source. Data missed between sessions cannot be backfilled."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    lag,
    lit,
    timestamp_micros,
    unix_micros,
)

from aeromart.functions.times import HOUR, micros_between, period_number, utc_date
from aeromart.operators.skew import lookup
from aeromart.sources.scratch import materialize
from aeromart.sources.stored import StoredTable
from aeromart.streaming.job import StreamJob

MAX_GAP = 6 * HOUR


class PollingSessions(StreamJob):
    """Maintains a table of polling sessions, which late-arriving rows can extend or merge.

    Time is bucketed into slots of length `MAX_GAP`, so a source's rows within a slot always belong
    to the same session. The state is one row per source, slot and run, and sorting is limited to
    each source's slots (at most four per day).
    """

    name = "polling-sessions"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        slot_ddl = """
            source_name string, slot bigint, pipeline_run_id string, first_seen timestamp,
            last_seen timestamp, listings bigint, day date
        """
        session_ddl = """
            source_name string, session_start timestamp, session_end timestamp, listings bigint,
            runs bigint, end_day date
        """
        self.slot_runs = self._table("polling_slots", slot_ddl, "day")
        self.sessions = self._table("polling_sessions", session_ddl, "end_day")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            "source_name",
            period_number("ingestion_timestamp", MAX_GAP).alias("slot"),
            "pipeline_run_id",
            col("ingestion_timestamp").alias("first_seen"),
            col("ingestion_timestamp").alias("last_seen"),
            lit(1).cast("long").alias("listings"),
            utc_date("ingestion_timestamp").alias("day"),
        )

    def absorb(self, rows: DataFrame, batch_id: int) -> None:
        self.slot_runs.merge(rows, _aggregate_by_slot_and_run, mark=batch_id)

        # Sessions that ended more than MAX_GAP before their source's first new row are unaffected.
        cutoff = timestamp_micros(unix_micros(F.min("first_seen")) - MAX_GAP)
        cutoffs = materialize(rows.groupBy("source_name").agg(cutoff.alias("since")))
        partitions = _partitions_since(self.sessions, cutoffs)
        existing_df = lookup(
            self.sessions.read(partitions),
            cutoffs,
            ["source_name"],
            spread_by="session_start",
        )
        is_affected = (col("session_end") >= col("since")).eqNullSafe(True)

        # Recompute the affected sessions from their original start times.
        starts = existing_df.filter(is_affected).selectExpr(
            "source_name", "session_start AS since"
        )
        bounds = materialize(
            cutoffs.union(starts)
            .groupBy("source_name")
            .agg(F.min("since").alias("since"))
        )
        recent_df = self.slot_runs.read(_partitions_since(self.slot_runs, bounds))
        slots = lookup(
            recent_df, bounds, ["source_name"], spread_by="pipeline_run_id", how="inner"
        )
        recomputed = _sessionize(slots.filter("first_seen >= since"))
        unchanged = existing_df.filter(~is_affected).drop("since")
        self.sessions.update(
            partitions, lambda _: unchanged.unionByName(recomputed), mark=batch_id
        )

    def read(self) -> DataFrame:
        return self.sessions.read().drop("end_day")


def _partitions_since(table: StoredTable, bounds: DataFrame) -> list[str]:
    """List the table's partitions on or after the date of the earliest `since` in `bounds`."""
    min_date = bounds.agg(utc_date(F.min("since")).cast("string")).first()[0]
    return [day for day in table.partitions() if min_date and day >= min_date]


def _aggregate_by_slot_and_run(pieces: DataFrame) -> DataFrame:
    return pieces.groupBy("source_name", "slot", "pipeline_run_id", "day").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("listings").alias("listings"),
    )


def _sessionize(pieces: DataFrame) -> DataFrame:
    slot_keys = ["source_name", "slot"]
    window_spec = Window.partitionBy("source_name").orderBy("slot")
    gap = micros_between(lag(F.max("last_seen")).over(window_spec), F.min("first_seen"))
    session_ids = (
        pieces.groupBy(*slot_keys)
        .agg((gap > MAX_GAP).alias("follows_break"))
        .select(
            *slot_keys, count_if("follows_break").over(window_spec).alias("session")
        )
    )
    return (
        lookup(pieces, session_ids, slot_keys, spread_by="pipeline_run_id", how="inner")
        .groupBy("source_name", "session")
        .agg(
            F.min("first_seen").alias("session_start"),
            F.max("last_seen").alias("session_end"),
            F.sum("listings").alias("listings"),
            count_distinct("pipeline_run_id").alias("runs"),
        )
        .withColumn("end_day", utc_date("session_end"))
        .drop("session")
    )
