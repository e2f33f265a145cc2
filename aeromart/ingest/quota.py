"""The usage ledger, which tracks each source's request count against its monthly quota.

Sources are registered manually with `add_missing_sources`. No job adds them, and a source without
a ledger row is not allowed to run.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    when,
    zeroifnull,
)

from aeromart.functions.keys import batch_id
from aeromart.functions.times import utc_month
from aeromart.ingest.runs import SUCCESS
from aeromart.operators.skew import lookup
from aeromart.operators.survivors import keep_first

MONTHLY_LIMIT = 100

COUNTER_COLUMN = "requests_used_this_month"


def add_missing_sources(ledger: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add a zero-usage row for each source in `names` that is missing from the ledger."""
    sources = ledger.sparkSession.range(1).select(
        explode(lit(sorted(set(names)))).alias("source_name"),
        lit(0).alias(COUNTER_COLUMN),
    )
    return ledger.unionByName(
        sources.join(ledger, "source_name", "anti"), allowMissingColumns=True
    )


def reset_monthly_counters(ledger: DataFrame, now: datetime) -> DataFrame:
    """Reset the counters whose usage month differs from the month of `now`."""
    month = utc_month(lit(now))
    is_current_month = col("usage_month").eqNullSafe(month)
    return ledger.withColumns(
        {
            COUNTER_COLUMN: when(is_current_month, col(COUNTER_COLUMN)).otherwise(0),
            "usage_month": month,
            "updated_at": when(is_current_month, col("updated_at")).otherwise(lit(now)),
        }
    )


def gate(ledger: DataFrame, sources: DataFrame, now: datetime, limit: int) -> DataFrame:
    """Return whether each source in `ledger` or `sources` may run at `now`, and its quota left."""
    counters = reset_monthly_counters(ledger, now).select(
        "source_name",
        lit(True).alias("has_ledger_row"),
        col(COUNTER_COLUMN).alias("requests_used"),
    )
    within_quota = coalesce(col("requests_used") < limit, lit(False))
    remaining = when(within_quota, limit - col("requests_used")).otherwise(0)
    return (
        counters.join(sources.select("source_name").distinct(), "source_name", "full")
        .fillna({"has_ledger_row": False})
        .withColumns({"allowed": within_quota, "remaining": remaining})
    )


def increment_usage(ledger: DataFrame, fetches: DataFrame) -> DataFrame:
    """Add the requests of successful fetches to the counters. A null count defaults to one."""
    usage_by_source = fetches.groupBy("source_name").agg(
        F.sum(coalesce("requests_made", lit(1))).alias("requests"),
        F.max("fetched_at").alias("last_fetch"),
    )
    last_batch = when(col("last_fetch").isNotNull(), batch_id("last_fetch"))
    return ledger.join(usage_by_source, "source_name", "left").select(
        "source_name",
        (col(COUNTER_COLUMN) + zeroifnull("requests")).alias(COUNTER_COLUMN),
        "usage_month",
        coalesce("last_fetch", "last_successful_run").alias("last_successful_run"),
        coalesce(last_batch, "last_batch_id").alias("last_batch_id"),
        coalesce("last_fetch", "updated_at").alias("updated_at"),
    )


def reconcile(
    ledger: DataFrame, provider_usage: DataFrame, runs: DataFrame
) -> DataFrame:
    """Compare each counter with the provider's latest report plus subsequent successful runs.

    The provider also counts retries and calls made outside this library, so counters drift.
    """
    join_keys = ["source_name", "usage_month"]
    latest_reports = keep_first(
        provider_usage.filter("requests_counted IS NOT NULL"),
        join_keys,
        [desc("reported_at"), desc("report_id")],
    )
    successful_runs = runs.filter(col("execution_status") == SUCCESS).withColumn(
        "usage_month", utc_month("execution_start")
    )
    runs_since_report = (
        lookup(
            successful_runs,
            latest_reports,
            join_keys,
            spread_by="pipeline_run_id",
            how="inner",
        )
        .filter("execution_start >= reported_at")
        .groupBy(*join_keys)
        .agg(count("*").alias("runs_since"))
    )
    expected_usage = col("requests_counted") + zeroifnull("runs_since")
    return (
        ledger.join(latest_reports, join_keys, "left")
        .join(runs_since_report, join_keys, "left")
        .select(
            *join_keys,
            col(COUNTER_COLUMN).alias("tracked"),
            "report_id",
            coalesce(expected_usage, COUNTER_COLUMN).alias("reconciled"),
            (expected_usage - col(COUNTER_COLUMN)).alias("drift"),
        )
    )


def with_reconciled_counters(ledger: DataFrame, reconciliation: DataFrame) -> DataFrame:
    """Replace the ledger's counters with the values computed by `reconcile`."""
    counters = reconciliation.select(
        "source_name", col("reconciled").alias(COUNTER_COLUMN)
    )
    return (
        ledger.drop(COUNTER_COLUMN)
        .join(counters, "source_name", "left")
        .select(ledger.columns)
    )
