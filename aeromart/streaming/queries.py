"""Named queries that run a streaming job over all available input and return its output.

Rerunning a query with the same `warehouse` resumes from its checkpoint and reads only new files.
By default, each query starts in a new shared scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from aeromart.marts.fact import GRAIN
from aeromart.marts.staging import stage_listings
from aeromart.sources.scratch import work_folder
from aeromart.streaming.job import StreamJob
from aeromart.streaming.landing import CommittedListings, DistinctPayloads, PageLanding
from aeromart.streaming.monitors import DelayWindows, DisruptionAlerts, FactUpsert
from aeromart.streaming.sessions import PollingSessions


def stream_ingest(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Ingest a stream of pages as raw records, exactly once across redeliveries and restarts."""
    raw_df = _drain_stream(PageLanding, spark, data_dir, warehouse)
    staged_df = stage_listings(raw_df, ["flight_icao", "flight_status"])
    return staged_df.drop("raw_id", "source_endpoint", "raw_payload")


def stream_fact_upsert(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Upsert listings into the flight fact table as they arrive."""
    return _drain_stream(FactUpsert, spark, data_dir, warehouse).select(
        *GRAIN,
        "flight_key",
        "raw_id",
        "flight_status",
        "departure_delay_minutes",
        "arrival_delay_minutes",
        "ingestion_timestamp",
    )


def stream_distinct_payloads(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Deduplicate identical payloads across polls and sources, and count their occurrences."""
    return _drain_stream(DistinctPayloads, spark, data_dir, warehouse).drop(
        "raw_payload"
    )


def stream_delay_windows(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Monitor activity and delays per origin airport over sliding three-hour windows."""
    return _drain_stream(DelayWindows, spark, data_dir, warehouse)


def stream_disruption_alerts(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Emit one alert per flight and kind: cancellation, diversion, incident or long delay."""
    return _drain_stream(DisruptionAlerts, spark, data_dir, warehouse)


def stream_committed_listings(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Emit raw records only after the audit stream confirms that their run succeeded."""
    return _drain_stream(CommittedListings, spark, data_dir, warehouse).select(
        "raw_id", "pipeline_run_id", "batch_id", "committed_at", "wait_seconds"
    )


def stream_polling_sessions(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Track each source's periods of continuous polling."""
    return _drain_stream(PollingSessions, spark, data_dir, warehouse)


def _drain_stream(
    job_cls: type[StreamJob], spark: SparkSession, data_dir: str, warehouse: str | None
) -> DataFrame:
    job = job_cls(spark, warehouse or work_folder(spark, "stream"))
    return job.drain(job.source(data_dir))
