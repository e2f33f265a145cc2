"""Ingestion health reports, built from the run ledger and the raw table's lineage columns."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, lit, when

from aeromart.functions.keys import batch_id
from aeromart.functions.times import seconds_between, utc_date
from aeromart.ingest.batches import BATCH_KEYS
from aeromart.ingest.runs import FAILED, SKIPPED, SUCCESS
from aeromart.operators.ordered import OrderedGroups
from aeromart.operators.skew import lookup


def reconcile_with_raw(runs: DataFrame, raw: DataFrame) -> DataFrame:
    """Reconcile each run's reported `rows_loaded` with its row count in the raw table.

    A run with no remaining rows is marked 'replaced' if its batch contains another run's rows.
    """
    raw_counts = raw.groupBy("pipeline_run_id").agg(count("*").alias("raw_rows"))
    nonempty_batches = (
        raw.select(*BATCH_KEYS).distinct().withColumn("batch_has_rows", lit(True))
    )
    runs_with_batch = runs.withColumn("batch_id", batch_id("execution_start"))
    verdict = (
        when(col("execution_status").isNull(), "unaudited")
        .when(col("rows_loaded") == col("raw_rows"), "match")
        .when((col("raw_rows") == 0) & col("batch_has_rows"), "replaced")
        .otherwise("mismatch")
    )
    return (
        lookup(
            runs_with_batch, nonempty_batches, BATCH_KEYS, spread_by="pipeline_run_id"
        )
        .join(raw_counts, "pipeline_run_id", "full")
        .fillna({"raw_rows": 0})
        .withColumn("verdict", verdict)
        .select(
            "pipeline_run_id", "execution_status", "rows_loaded", "raw_rows", "verdict"
        )
    )


def compute_daily_health(runs: DataFrame) -> DataFrame:
    """Aggregate run outcomes and row counts by UTC day.

    Duration and throughput cover only successful runs with a positive duration.
    """
    status = col("execution_status")
    seconds = seconds_between("execution_start", "execution_end")
    is_timed = (status == SUCCESS) & (seconds > 0)
    timed_seconds = when(is_timed, seconds)
    timed_rows = when(is_timed, col("rows_loaded"))
    return runs.groupBy(utc_date("execution_start").alias("run_date")).agg(
        count("*").alias("runs"),
        count_distinct("source_name").alias("sources"),
        count_if(status == SUCCESS).alias("succeeded"),
        count_if(status == FAILED).alias("failed"),
        count_if(status == SKIPPED).alias("skipped"),
        F.sum("rows_loaded").alias("rows_loaded"),
        F.sum("rows_rejected").alias("rows_rejected"),
        avg(timed_seconds).alias("mean_seconds"),
        (F.sum(timed_rows) / F.sum(timed_seconds)).alias("rows_per_second"),
    )


def find_outages(runs: DataFrame) -> DataFrame:
    """Find each streak of consecutive unsuccessful runs per source, with its recovery time."""
    status = col("execution_status")
    ordered_runs = OrderedGroups.of(
        runs.withColumn("succeeded", status == SUCCESS),
        ["source_name"],
        ["execution_start", "pipeline_run_id"],
        stored=True,
    )
    is_series_start = col("opens_series")
    is_series_end = col("closes_series")
    return (
        ordered_runs.with_series(["succeeded"], "execution_start")
        .rows.filter("NOT succeeded")
        .groupBy("source_name", "series_number")
        .agg(
            F.max(when(is_series_start, col("pipeline_run_id"))).alias("first_run_id"),
            F.min("execution_start").alias("started_at"),
            F.max(when(is_series_start, col("failure_reason"))).alias("first_reason"),
            count("*").alias("runs"),
            count_if(status == SKIPPED).alias("skipped_runs"),
            F.max(when(is_series_end, col("next.execution_start"))).alias(
                "recovered_at"
            ),
        )
        .selectExpr("first_run_id", "* EXCEPT (first_run_id, series_number)")
    )


def compute_freshness(raw: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the age at `as_of` of the latest raw row for each source and endpoint."""
    last_loaded = F.max("ingestion_timestamp")
    return raw.groupBy("source_name", "source_endpoint").agg(
        last_loaded.alias("last_loaded"),
        seconds_between(last_loaded, lit(as_of)).alias("age_seconds"),
        count_distinct("batch_id").alias("batches"),
        count("*").alias("row_count"),
    )
