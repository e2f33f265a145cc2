"""Determine the run outcome of each fetched page and the resulting updates to both ledgers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    create_map,
    lit,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from aeromart.functions.times import utc_month
from aeromart.operators.ordered import OrderedGroups
from aeromart.operators.skew import lookup

# Run statuses and the reason for a skipped run, as stored in the run ledger.
SUCCESS = "SUCCESS"
FAILED = "FAILED"
SKIPPED = "SKIPPED"
QUOTA_EXHAUSTED = "Monthly API quota exhausted"

# Failure reason prefix for a valid page that failed to load and can therefore be retried.
LOAD_FAILED = "The load failed: "

FAILURE_REASONS = {
    "no_body": "The fetch returned no response",
    "bad_json": "The response is not one complete JSON object",
    "no_data": "The response has no array 'data'",
    "no_count": "The response has no 'pagination.count'",
}

OUTCOME_SCHEMA = """
    page_id bigint, pipeline_run_id string, source_name string, batch_id string,
    execution_status string, rows_extracted bigint, rows_loaded bigint, rows_rejected bigint,
    failure_reason string, fetched_at timestamp, usage_month string, requests_used bigint,
    attempt bigint, execution_start timestamp
"""


def decide_runs(
    attempts: DataFrame, ledger: DataFrame, limit: int, load_error: Column
) -> DataFrame:
    """Compute the outcome of each run as if each source's runs executed sequentially.

    `attempts` holds page summaries with an `attempt` number and an `execution_start`, which
    determines the usage month. A page with a non-null `load_error` cannot be loaded.

    No sequential replay is needed. Only successful runs increment the counter, so a run is within
    quota if and only if the month's initial usage plus its earlier loadable pages is below `limit`.
    `requests_used` is the counter after the run.
    """
    runs = attempts.withColumns(
        {
            "usage_month": utc_month("execution_start"),
            "problem": _failure_reason(load_error),
        }
    )
    is_loadable = col("problem").isNull()
    ordered_runs = OrderedGroups.of(
        runs, ["source_name", "usage_month"], ["fetched_at", "page_id"]
    )
    running_totals = ordered_runs.with_running_total(
        "loadable_so_far", is_loadable
    ).rows
    joined = lookup(
        running_totals,
        _get_initial_counters(runs, ledger),
        ["source_name"],
        spread_by="page_id",
    )

    initial_usage = when(col("usage_month") > col("first_month"), 0).otherwise(
        col("opening")
    )
    uncapped_usage = initial_usage + col("loadable_so_far")
    within_quota = uncapped_usage - is_loadable.cast("long") < limit
    exhausted_usage = when(initial_usage < limit, limit).otherwise(initial_usage)
    rows_extracted = when(within_quota, zeroifnull("actual_count")).otherwise(0)
    rows_loaded = when(is_loadable, rows_extracted).otherwise(0)
    status = (
        when(within_quota & is_loadable, SUCCESS)
        .when(within_quota, FAILED)
        .otherwise(SKIPPED)
    )
    return joined.select(
        "page_id",
        "pipeline_run_id",
        "source_name",
        "batch_id",
        status.alias("execution_status"),
        rows_extracted.alias("rows_extracted"),
        rows_loaded.alias("rows_loaded"),
        (rows_extracted - rows_loaded).alias("rows_rejected"),
        when(within_quota, col("problem"))
        .otherwise(QUOTA_EXHAUSTED)
        .alias("failure_reason"),
        "fetched_at",
        "usage_month",
        when(within_quota, uncapped_usage)
        .otherwise(exhausted_usage)
        .alias("requests_used"),
        "attempt",
        "execution_start",
    )


def update_usage_ledger(ledger: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Update the usage ledger from each source's latest run and latest successful run."""
    order_cols = ("execution_start", "fetched_at", "page_id")
    run = struct(*order_cols, "batch_id", "usage_month", "requests_used")
    last_runs = outcomes.groupBy("source_name").agg(
        F.max(run).alias("run"),
        F.max(when(col("execution_status") == SUCCESS, run)).alias("success"),
    )
    has_run = col("run").isNotNull()
    has_success = col("success").isNotNull()
    changed = has_success | (
        has_run & ~col("usage_month").eqNullSafe(col("run.usage_month"))
    )

    def update_when(column: str, condition: Column, value: Column) -> Column:
        return when(condition, value).otherwise(col(column)).alias(column)

    return ledger.join(last_runs, "source_name", "left").select(
        "source_name",
        update_when("requests_used_this_month", has_run, col("run.requests_used")),
        update_when("usage_month", has_run, col("run.usage_month")),
        update_when("last_successful_run", has_success, col("success.execution_start")),
        update_when("last_batch_id", has_success, col("success.batch_id")),
        update_when("updated_at", changed, col("run.execution_start")),
    )


def _failure_reason(load_error: Column) -> Column:
    reasons = create_map(
        *(lit(text) for pair in FAILURE_REASONS.items() for text in pair)
    )
    load_failure_reason = concat(lit(LOAD_FAILED), load_error)
    return coalesce(try_element_at(reasons, "verdict"), load_failure_reason)


def _get_initial_counters(runs: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each registered source's counter before its first run. Later months start at zero."""
    first_months = runs.groupBy("source_name").agg(
        F.min("usage_month").alias("first_month")
    )
    return ledger.join(first_months, "source_name").selectExpr(
        "source_name",
        "first_month",
        "if(usage_month <=> first_month, requests_used_this_month, 0) AS opening",
    )
