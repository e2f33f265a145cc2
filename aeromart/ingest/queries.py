"""Named queries that load pages, maintain the ledgers and report on ingestion.

The tables in `data_dir` are read-only. Queries that modify a table work on a copy in `warehouse`,
which defaults to a new directory in the shared scratch space.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from aeromart.ingest import batches, monitoring, pages, quota
from aeromart.ingest.job import Ingestion
from aeromart.marts.staging import stage_listings
from aeromart.sources.scratch import materialize, work_folder
from aeromart.sources.stored import StoredTable
from aeromart.sources.tables import import_table, read_table

NOW = datetime(2026, 12, 30, tzinfo=UTC)
STOP_AT = datetime(2026, 12, 31, tzinfo=UTC)


def page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each response and compare its declared and actual record counts."""
    summaries = pages.summarize_pages(read_table(spark, data_dir, "api_pages"))
    return summaries.select(
        "page_id", "declared_count", "actual_count", "unfetched", "verdict"
    )


def page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract full raw records and their lineage from responses, and log rejected pages."""
    records = pages.page_records(read_table(spark, data_dir, "api_pages"))
    return stage_listings(records.drop("batch_date"), ["flight_icao"])


def page_slice(
    spark: SparkSession, data_dir: str, *, offset: int = 0, limit: int = 100
) -> DataFrame:
    """Paginate each source's fetched records by offset and limit."""
    records = pages.slice_records(
        read_table(spark, data_dir, "api_pages"), offset, limit
    )
    return stage_listings(records, ["flight_icao"]).select(
        "source_name", "record_offset", "page_id", "record_index", "flight_icao"
    )


def batch_replace(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Overwrite raw batches from all loadable pages, ignoring quota, and summarize each batch."""
    raw = _import_stored_table(spark, data_dir, warehouse, "flights_raw")
    pending_pages = read_table(spark, data_dir, "api_pages")
    batches.load_pages(
        raw, pending_pages, materialize(pages.get_loadable_pages(pending_pages))
    )
    return batches.summarize_batches(raw.read())


def ingest_run(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = quota.MONTHLY_LIMIT,
    warehouse: str | None = None,
) -> DataFrame:
    """Run the ingestion job on all pending pages and return each run's outcome."""
    ingestion = _create_ingestion(spark, data_dir, warehouse, limit)
    return ingestion.run(read_table(spark, data_dir, "api_pages")).outcomes.select(
        "page_id",
        "pipeline_run_id",
        "source_name",
        "batch_id",
        "execution_status",
        "rows_extracted",
        "rows_loaded",
        "rows_rejected",
        "failure_reason",
    )


def ingest_resume(
    spark: SparkSession,
    data_dir: str,
    *,
    stop_at: datetime = STOP_AT,
    limit: int = quota.MONTHLY_LIMIT,
    warehouse: str | None = None,
) -> DataFrame:
    """Ingest up to `stop_at`, restart twice from persisted state, and return the usage ledger."""
    pending_pages = read_table(spark, data_dir, "api_pages")
    ingestion = _create_ingestion(spark, data_dir, warehouse, limit)
    ingestion.run(pending_pages.filter(col("fetched_at") < stop_at))
    for _ in range(2):
        Ingestion(spark, ingestion.warehouse, limit).run(pending_pages)
    return ingestion.usage.read().drop("updated_at")


def run_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = quota.MONTHLY_LIMIT,
    warehouse: str | None = None,
) -> DataFrame:
    """Ingest all pending pages and return the updated run ledger, including earlier runs."""
    ingestion = _create_ingestion(spark, data_dir, warehouse, limit)
    ingestion.run(read_table(spark, data_dir, "api_pages"))
    return ingestion.audit.read()


def quota_gate(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = NOW,
    limit: int = quota.MONTHLY_LIMIT,
) -> DataFrame:
    """Check whether each known source's monthly quota allows another run."""
    ledger = read_table(spark, data_dir, "usage_ledger")
    return quota.gate(ledger, read_table(spark, data_dir, "api_pages"), now, limit)


def quota_rollover(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = NOW,
    warehouse: str | None = None,
) -> DataFrame:
    """Reset counters that are not for the month of `now`, and save the usage ledger."""
    ledger = _import_stored_table(spark, data_dir, warehouse, "usage_ledger")
    ledger.replace(quota.reset_monthly_counters(ledger.read(), now))
    return ledger.read()


def usage_increment(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Add the requests of all successful fetches, including retries, and save the usage ledger."""
    ledger = _import_stored_table(spark, data_dir, warehouse, "usage_ledger")
    fetches = pages.get_loadable_pages(read_table(spark, data_dir, "api_pages"))
    ledger.replace(quota.increment_usage(ledger.read(), fetches))
    return ledger.read()


def usage_reconciliation(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Reconcile the usage ledger with provider-reported usage, save it, and return the drift."""
    ledger = _import_stored_table(spark, data_dir, warehouse, "usage_ledger")
    provider_usage = read_table(spark, data_dir, "provider_usage")
    runs = read_table(spark, data_dir, "run_ledger")
    reconciliation = materialize(quota.reconcile(ledger.read(), provider_usage, runs))
    ledger.replace(quota.with_reconciled_counters(ledger.read(), reconciliation))
    return reconciliation


def run_raw_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's reported row count with the raw table."""
    runs = read_table(spark, data_dir, "run_ledger")
    return monitoring.reconcile_with_raw(
        runs, read_table(spark, data_dir, "flights_raw")
    )


def run_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily ingestion outcomes, row counts and throughput."""
    return monitoring.compute_daily_health(read_table(spark, data_dir, "run_ledger"))


def ingest_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive failed or skipped runs for each source."""
    return monitoring.find_outages(read_table(spark, data_dir, "run_ledger"))


def source_freshness(
    spark: SparkSession, data_dir: str, *, as_of: datetime = NOW
) -> DataFrame:
    """Report the age of the latest raw record for each source and endpoint."""
    return monitoring.compute_freshness(
        read_table(spark, data_dir, "flights_raw"), as_of
    )


def _import_stored_table(
    spark: SparkSession, data_dir: str, warehouse: str | None, name: str
) -> StoredTable:
    return import_table(
        spark, data_dir, warehouse or work_folder(spark, "ingest"), name
    )


def _create_ingestion(
    spark: SparkSession, data_dir: str, warehouse: str | None, limit: int
) -> Ingestion:
    ingestion = Ingestion(spark, warehouse or work_folder(spark, "ingest"), limit)
    ingestion.import_state(data_dir)
    return ingestion
