"""Streams give the batch result, whatever the order, the split and the stops on the way."""

import os
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from aeromart.sources import scratch
from aeromart.sources.page_files import stream_page_files
from aeromart.streaming import landing, queries
from aeromart.streaming.landing import CommittedListings, DistinctPayloads, PageLanding
from aeromart.streaming.monitors import DisruptionAlerts
from tests import awkward
from tests.builders import at, body, raw_row, record, write_tables
from tests.compare import assert_matches, rows_of, run_specification
from tests.failures import failing_writes

# The table that each job writes last. A stop there leaves the micro-batch half applied.
LAST_WRITTEN_TABLES = {
    queries.stream_ingest: "bad_pages",
    queries.stream_fact_upsert: "fact_flight",
    queries.stream_distinct_payloads: "distinct_payloads",
    queries.stream_delay_windows: "delay_windows",
    queries.stream_disruption_alerts: "disruption_alerts",
    queries.stream_committed_listings: "open_runs",
    queries.stream_polling_sessions: "polling_sessions",
}


@pytest.mark.parametrize("query", LAST_WRITTEN_TABLES, ids=lambda query: query.__name__)
def test_shuffled_deliveries_with_a_stop_in_between(spark, tmp_path, query):
    tables = awkward.tables()
    for rows in tables.values():
        Random(8).shuffle(rows)
    warehouse = str(tmp_path / "warehouse")

    def deliver(part):
        return write_tables(
            tmp_path, **{name: rows[part::3] for name, rows in tables.items()}
        )

    query(spark, deliver(0), warehouse=warehouse)
    stop = pytest.raises(StreamingQueryException, match="unavailable")
    with failing_writes(LAST_WRITTEN_TABLES[query]), stop:
        query(spark, deliver(1), warehouse=warehouse)
    data_dir = deliver(2)
    expected = run_specification(query.__name__, data_dir)
    for _ in range(2):
        assert_matches(query(spark, data_dir, warehouse=warehouse), expected)


def test_late_rows_rewrite_no_stored_payload(spark, tmp_path):
    job = DistinctPayloads(spark, str(tmp_path / "out"))
    files = []
    for numbers in ([1, 2], [2, 3]):
        rows = [
            raw_row(f"{numbers}-{number}", record("A", number)) for number in numbers
        ]
        job.drain(job.source(write_tables(tmp_path, flights_raw=rows)))
        files.append(set(job.payloads.read().inputFiles()))
    assert files[0] < files[1] and job.payloads.read().count() == 3
    assert rows_of(job.read(), "copies") == [(1,), (1,), (2,)]


def test_waiting_rows_are_written_once_and_let_go_when_audited(spark, tmp_path):
    job = CommittedListings(spark, str(tmp_path / "out"))

    def deliver(loaded, audited):
        raw = [raw_row(run, {}, pipeline_run_id=run) for run in loaded]
        ended = {"execution_status": "SUCCESS", "execution_end": at("2026-06-25")}
        runs = [{"pipeline_run_id": run, **ended} for run in audited]
        released = job.drain(
            job.source(write_tables(tmp_path, flights_raw=raw, run_ledger=runs))
        )
        return (
            "".join(run for (run,) in rows_of(released, "raw_id")),
            job.waiting.version().folders,
        )

    released, first = deliver("abc", "a")
    assert released == "a" and job.waiting.read().count() == 2
    assert deliver("d", "bd") == ("abd", first)
    assert deliver("b", "c") == ("abbcd", [])


def test_a_released_payload_is_joined_and_written_once(
    spark, tmp_path, monkeypatch, either_size
):
    def join(rows, *arguments, **options):
        if "raw_payload" in rows.columns:
            joined.append(rows.count())
        return lookup(rows, *arguments, **options)

    def write(writer, path):
        parquet(writer, path)
        if "raw_payload" in writer._df.columns:
            written.append(writer._df.count())

    joined = []
    written = []
    lookup = landing.lookup
    parquet = DataFrameWriter.parquet
    monkeypatch.setattr(landing, "lookup", join)
    monkeypatch.setattr(DataFrameWriter, "parquet", write)
    raw = [raw_row(str(run), {}, pipeline_run_id=str(run)) for run in range(100)]
    ended = {"execution_status": "SUCCESS", "execution_end": at("2026-06-25")}
    runs = [{"pipeline_run_id": str(run), **ended} for run in range(95)]
    data_dir = write_tables(tmp_path, flights_raw=raw, run_ledger=runs)
    assert queries.stream_committed_listings(spark, data_dir).count() == 95
    assert sum(written) == 100 and sum(joined) < 110


def test_a_late_row_unites_two_sessions_and_leaves_the_others(spark, tmp_path):
    def poll(*times, **columns):
        rows = [raw_row(time, {}, f"2026-06-{time}", **columns) for time in times]
        data_dir = write_tables(tmp_path, flights_raw=rows)
        return queries.stream_polling_sessions(
            spark, data_dir, warehouse=str(tmp_path / "out")
        )

    poll("20 01:00", "23 15:00", "23 21:00", "24 03:00", "24 15:00", "24 21:00:01")
    poll("24 04:00", source_name="other")
    assert rows_of(poll("24 09:00", pipeline_run_id="late")) == [
        ("feed", at("2026-06-20 01:00"), at("2026-06-20 01:00"), 1, 1),
        ("feed", at("2026-06-23 15:00"), at("2026-06-24 15:00"), 5, 2),
        ("feed", at("2026-06-24 21:00:01"), at("2026-06-24 21:00:01"), 1, 1),
        ("other", at("2026-06-24 04:00"), at("2026-06-24 04:00"), 1, 1),
    ]


def test_tables_without_their_checkpoint_are_refused(spark, awkward_dir, tmp_path):
    job = DisruptionAlerts(spark, str(tmp_path))
    job.alerts.append(job.alerts.read(), mark=5)
    with pytest.raises(FileNotFoundError, match="checkpoints/disruption-alerts"):
        job.drain(job.source(awkward_dir))


def test_page_files_of_one_hour_all_land_and_bad_ones_are_kept_aside(spark, tmp_path):
    folder = tmp_path / "pages" / "feed"
    folder.mkdir(parents=True)
    (folder / "1.json").write_text(body([record()]))
    (folder / "2.json").write_text(body([record(), None]).replace(", ", ",\n"))
    (folder / "3.json").write_text("<html>")
    job = PageLanding(spark, str(tmp_path / "out"))
    landed = job.drain(
        stream_page_files(spark, str(folder.parent), max_files_per_batch=1)
    )
    assert landed.count() == 3
    assert rows_of(job.bad_pages.read(), "verdict", "body") == [("bad_json", "<html>")]


def test_a_file_that_turns_up_months_late_still_lands(spark, tmp_path):
    folder = tmp_path / "pages" / "feed"
    folder.mkdir(parents=True)
    job = PageLanding(spark, str(tmp_path / "out"))
    for count, fetched in enumerate([at("2026-06-24"), at("2026-01-01")], start=1):
        (folder / f"{count}.json").write_text(body([record()]))
        os.utime(folder / f"{count}.json", (fetched.timestamp(), fetched.timestamp()))
        assert job.drain(stream_page_files(spark, str(folder.parent))).count() == count


def test_a_running_stream_picks_up_new_files_and_leaves_no_scratch(
    spark, tmp_path, monkeypatch
):
    def deliver(status):
        return write_tables(
            tmp_path, flights_raw=[raw_row(status, record(flight_status=status))]
        )

    monkeypatch.setattr(
        scratch, "shared_folder", lambda session: str(tmp_path / "shared")
    )
    job = DisruptionAlerts(spark, str(tmp_path / "out"))
    running = job.start(job.source(deliver("diverted")), interval="1 second")
    try:
        running.processAllAvailable()
        assert rows_of(job.read(), "alert_kind") == [("diverted",)]
        deliver("incident")
        running.processAllAvailable()
    finally:
        running.stop()
    assert rows_of(job.read(), "alert_kind") == [("diverted",), ("incident",)]
    assert (tmp_path / "shared").is_dir() and not list(
        tmp_path.glob("shared/aeromart-*")
    )
