"""Tests for batch loads, usage and run ledgers, and restart recovery."""

from datetime import timedelta
from itertools import count

import pytest

from aeromart.ingest import queries
from aeromart.ingest.batches import summarize_batches
from aeromart.ingest.job import Ingestion
from aeromart.sources.tables import import_table, read_table
from tests.builders import (
    MALFORMED_JSON_SUFFIXES,
    at,
    body,
    frame,
    page_row,
    raw_row,
    record,
    usage_row,
    write_tables,
)
from tests.compare import rows_of
from tests.failures import failing_writes

EXISTING_ROWS = [
    *(raw_row(f"noon-{n}", record()) for n in range(3)),
    *(raw_row(f"one-{n}", record(), "2026-06-24 13:00") for n in range(2)),
    raw_row("other", record(), source_name="other"),
    raw_row("yesterday", record(), "2026-06-23 12:00"),
    raw_row("oddly-named", record(), batch_id="manual"),
]
PENDING_PAGES = [
    page_row(1, body([record()]), "2026-06-24 12:30"),
    page_row(2, '{"data": [{}, {}]}', "2026-06-24 13:30"),
    page_row(3, body([record()] * 2), "2026-06-25 09:00"),
    page_row(4, body([record()]), "2026-06-26 09:00"),
]
EXPECTED_AUDIT_ROWS = [
    ("run-1", "SUCCESS", 1, 1, 0),
    ("run-2", "FAILED", 2, 0, 2),
    ("run-3", "SUCCESS", 2, 2, 0),
    ("run-4", "SKIPPED", 0, 0, 0),
]
EXPECTED_ROWS_PER_RUN = {"earlier-run": 5, "run-1": 1, "run-3": 2}


@pytest.fixture
def data_dir(tmp_path):
    tables = {
        "api_pages": PENDING_PAGES,
        "usage_ledger": [usage_row(used=98)],
        "run_ledger": [],
    }
    return write_tables(tmp_path / "data", flights_raw=EXISTING_ROWS, **tables)


@pytest.fixture
def warehouse(tmp_path):
    return str(tmp_path / "warehouse")


@pytest.fixture
def ingestion(spark, data_dir, warehouse):
    job = Ingestion(spark, warehouse)
    job.import_state(data_dir)
    return job


@pytest.fixture
def waiting(spark, data_dir):
    return read_table(spark, data_dir, "api_pages")


def ingestion_state(job):
    """Return the row count per run, the monthly request counter and the audit rows."""
    count_cols = ("rows_extracted", "rows_loaded", "rows_rejected")
    return (
        dict(rows_of(job.raw.read().groupBy("pipeline_run_id").count())),
        job.usage.read().first()["requests_used_this_month"],
        rows_of(job.audit.read(), "pipeline_run_id", "execution_status", *count_cols),
    )


def test_runs_are_loaded_counted_and_audited_and_restart_is_noop(ingestion, waiting):
    report = ingestion.run(waiting)
    assert (report.failed, report.counts) == (
        1,
        {"SUCCESS": 2, "FAILED": 1, "SKIPPED": 1},
    )
    assert ingestion_state(ingestion) == (
        EXPECTED_ROWS_PER_RUN,
        100,
        EXPECTED_AUDIT_ROWS,
    )

    tables = (ingestion.raw, ingestion.usage, ingestion.audit, ingestion.journal)
    versions_before = [table.version() for table in tables]
    assert Ingestion(ingestion.spark, ingestion.warehouse).run(waiting).counts == {}
    assert [table.version() for table in tables] == versions_before


def test_failed_load_preserves_existing_batch_and_usage_counter(ingestion, waiting):
    with failing_writes("flights_raw"):
        report = ingestion.run(waiting)
    failed_runs = [
        (f"run-{n}", "FAILED", size, 0, size) for n, size in enumerate([1, 2, 2, 1], 1)
    ]
    assert ingestion_state(ingestion) == ({"earlier-run": 8}, 98, failed_runs)
    assert (
        "unavailable" in report.outcomes.filter("page_id = 1").first()["failure_reason"]
    )


def test_retry_loads_once_within_quota_and_updates_ledgers(spark, ingestion, waiting):
    with failing_writes("flights_raw"):
        ingestion.run(waiting)
    june_job, july_job = (
        Ingestion(spark, ingestion.warehouse, clock=lambda day=day: at(day))
        for day in ("2026-06-30", "2026-07-01")
    )
    assert june_job.retry(waiting).counts == {"SUCCESS": 2, "SKIPPED": 1}
    assert july_job.retry(waiting).counts == {"SUCCESS": 1}
    assert july_job.retry(waiting).counts == july_job.run(waiting).counts == {}
    retries_df = (
        july_job.attempts().filter("attempt > 1").drop("source_name", "batch_id")
    )
    assert rows_of(retries_df) == [
        (1, 2, "SUCCESS", 99, 1),
        (3, 2, "SUCCESS", 100, 2),
        (4, 2, "SKIPPED", 100, 0),
        (4, 3, "SUCCESS", 1, 1),
    ]
    assert (
        len(set(rows_of(july_job.audit.read(), "pipeline_run_id")))
        == july_job.audit.read().count()
        == 8
    )


@pytest.mark.parametrize("size", [0, 2])
def test_stale_or_malformed_page_does_not_replace_batch(spark, ingestion, size):
    ingestion = Ingestion(spark, ingestion.warehouse, monthly_limit=200)
    ingestion.run(
        frame(spark, "api_pages", [page_row(1, body([{}] * size), "2026-06-24 12:50")])
    )
    late_pages = [page_row(2, body([{}] * 5), "2026-06-24 12:10")]
    late_pages += [
        page_row(n, body([]) + suffix, "2026-06-24 12:55")
        for n, suffix in enumerate(MALFORMED_JSON_SUFFIXES, 3)
    ]
    assert ingestion.run(frame(spark, "api_pages", late_pages)).failed == len(
        MALFORMED_JSON_SUFFIXES
    )
    batch_df = ingestion.raw.read().filter(
        "source_name = 'feed' AND batch_id = 'batch_20260624_12'"
    )
    assert rows_of(batch_df, "page_id") == [(1,)] * size


def test_run_duration_excludes_queue_time(spark, ingestion, waiting):
    ticks = (at("2027-01-01") + timedelta(seconds=seconds) for seconds in count(0, 7))
    Ingestion(spark, ingestion.warehouse, clock=lambda: next(ticks)).run(waiting)
    expected = [
        (page["fetched_at"], page["fetched_at"] + timedelta(seconds=7))
        for page in PENDING_PAGES
    ]
    assert (
        rows_of(ingestion.audit.read(), "execution_start", "execution_end") == expected
    )


def test_rerun_rewrites_only_one_file_in_date_partition(spark, tmp_path, warehouse):
    rows = [raw_row(str(n), record(), source_name=f"feed-{n}") for n in range(200)]
    rerun_pages = [page_row(1, body([record()]), source_name="feed-7")]
    data_dir = write_tables(tmp_path, flights_raw=rows, api_pages=rerun_pages)
    raw_table = import_table(spark, data_dir, warehouse, "flights_raw")
    files_before = set(raw_table.read().inputFiles())
    assert queries.batch_replace(spark, data_dir, warehouse=warehouse).count() == 200
    assert (
        len(files_before) >= 4
        and len(files_before - set(raw_table.read().inputFiles())) == 1
    )


def test_journal_can_be_compacted_between_runs(spark, ingestion):
    def ingest_page(page_id):
        return ingestion.run(
            frame(spark, "api_pages", [page_row(page_id, None)])
        ).counts

    assert ingest_page(1) == ingest_page(2) == {"FAILED": 1}
    ingestion.journal.compact()
    assert len(ingestion.journal.version().folders) == 1
    assert (ingest_page(2), ingest_page(3), ingestion.audit.read().count()) == (
        {},
        {"FAILED": 1},
        3,
    )


def test_failed_audit_write_is_non_fatal_and_backfilled(ingestion, waiting):
    with failing_writes("run_ledger"):
        assert ingestion.run(waiting).counts["SUCCESS"] == 2
    assert ingestion_state(ingestion) == (EXPECTED_ROWS_PER_RUN, 100, [])
    ingestion.run(waiting)
    assert ingestion_state(ingestion) == (
        EXPECTED_ROWS_PER_RUN,
        100,
        EXPECTED_AUDIT_ROWS,
    )


@pytest.mark.parametrize("table", ["ingest_journal", "usage_ledger"])
def test_ingests_exactly_once_after_crash_between_writes(ingestion, waiting, table):
    with failing_writes(table), pytest.raises(OSError):
        ingestion.run(waiting)
    Ingestion(ingestion.spark, ingestion.warehouse).run(waiting)
    assert ingestion_state(ingestion) == (
        EXPECTED_ROWS_PER_RUN,
        100,
        EXPECTED_AUDIT_ROWS,
    )


def test_quota_resets_in_new_month(spark, ingestion):
    times = ["2026-06-30 23:59:59", "2026-07-01 00:00", "2026-07-01 01:00"]
    pages_df = frame(
        spark, "api_pages", [page_row(n, body([]), t) for n, t in enumerate(times)]
    )
    outcomes_df = (
        Ingestion(spark, ingestion.warehouse, monthly_limit=1).run(pages_df).outcomes
    )
    statuses = rows_of(outcomes_df, "page_id", "execution_status")
    assert statuses == [(0, "SKIPPED"), (1, "SUCCESS"), (2, "SKIPPED")]
    assert rows_of(ingestion.usage.read().drop("updated_at")) == [
        ("feed", 1, "2026-07", at("2026-07-01"), "batch_20260701_00")
    ]


def test_load_replaces_or_clears_only_target_batches_and_is_idempotent(
    spark, tmp_path, warehouse
):
    pages = [
        page_row(1, body([record()] * 9), "2026-06-24 12:10"),
        page_row(3, body([None]), "2026-06-24 12:20"),
        page_row(2, body([record()] * 9), "2026-06-24 12:20"),
        page_row(4, None, "2026-06-24 12:30"),
        page_row(5, body([]), "2026-06-23 12:59"),
    ]
    data_dir = write_tables(tmp_path, flights_raw=EXISTING_ROWS, api_pages=pages * 2)
    expected = [
        ("feed", "batch_20260624_12", "run-3", 1, at("2026-06-24 12:20")),
        ("feed", "batch_20260624_13", "earlier-run", 2, at("2026-06-24 13:00")),
        ("feed", "manual", "earlier-run", 1, at("2026-06-24 12:00")),
        ("other", "batch_20260624_12", "earlier-run", 1, at("2026-06-24 12:00")),
    ]
    for _ in range(2):
        assert (
            rows_of(queries.batch_replace(spark, data_dir, warehouse=warehouse))
            == expected
        )
    assert (
        rows_of(summarize_batches(read_table(spark, warehouse, "flights_raw")))
        == expected
    )


def test_new_batch_is_appended_without_rewriting_date_partition(spark, ingestion):
    files_before = set(ingestion.raw.read().inputFiles())
    ingestion.run(
        frame(spark, "api_pages", [page_row(1, body([{}]), "2026-06-24 20:00")])
    )
    assert files_before < set(ingestion.raw.read().inputFiles())


def test_failed_update_preserves_ledger_and_rollover_is_idempotent(
    spark, data_dir, warehouse
):
    def run_rollover(now):
        return rows_of(
            queries.quota_rollover(spark, data_dir, now=at(now), warehouse=warehouse)
        )

    expected = [("feed", 0, "2026-07", None, None, at("2026-07-02"))]
    assert run_rollover("2026-07-02") == expected
    with failing_writes("usage_ledger"), pytest.raises(OSError):
        queries.usage_increment(spark, data_dir, warehouse=warehouse)
    assert run_rollover("2026-07-20") == expected


def test_reconciled_counters_are_persisted(spark, awkward_dir, warehouse):
    report_df = queries.usage_reconciliation(spark, awkward_dir, warehouse=warehouse)
    ledger_df = read_table(spark, warehouse, "usage_ledger")
    counters = rows_of(ledger_df, "source_name", "requests_used_this_month")
    assert counters == rows_of(report_df, "source_name", "reconciled")
    assert counters != rows_of(report_df, "source_name", "tracked")
