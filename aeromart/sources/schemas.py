"""Explicit schemas for the input tables. Schema inference is never used."""

FLIGHTS_RAW = """
    raw_id string, source_name string, source_endpoint string, batch_id string,
    pipeline_run_id string, ingestion_timestamp timestamp, raw_payload string
"""

# The warehouse raw table also records each row's source page, if known, and its batch date.
STORED_RAW = f"page_id bigint, record_index bigint, {FLIGHTS_RAW}, batch_date date"

API_PAGES = """
    page_id bigint, pipeline_run_id string, source_name string, fetched_at timestamp,
    requests_made bigint, body string
"""

RUN_LEDGER = """
    pipeline_run_id string, source_name string, execution_start timestamp,
    execution_end timestamp, rows_extracted bigint, rows_loaded bigint, rows_rejected bigint,
    execution_status string, failure_reason string
"""

USAGE_LEDGER = """
    source_name string, requests_used_this_month bigint, usage_month string,
    last_successful_run timestamp, last_batch_id string, updated_at timestamp
"""

PROVIDER_USAGE = """
    report_id bigint, source_name string, usage_month string, requests_counted bigint,
    reported_at timestamp
"""

INPUT_TABLES = {
    "flights_raw": FLIGHTS_RAW,
    "api_pages": API_PAGES,
    "run_ledger": RUN_LEDGER,
    "usage_ledger": USAGE_LEDGER,
    "provider_usage": PROVIDER_USAGE,
}
