"""End-to-end CLI tests, from an empty warehouse to reports."""

import pytest

from aeromart.cli import main
from aeromart.plans.catalog import named_queries
from tests.builders import body, page_row, raw_row, record, write_tables
from tests.compare import rows_of


@pytest.fixture
def run(spark, tmp_path):
    def run_command(name, *args):
        return main(
            [name, "--warehouse", str(tmp_path / "warehouse"), *map(str, args)], spark
        )

    return run_command


def test_ingests_page_files_and_builds_validated_marts(run, tmp_path, capsys):
    pages_dir = tmp_path / "pages"
    (pages_dir / "feed").mkdir(parents=True)
    (pages_dir / "feed" / "1.json").write_text(body([record(), record("B")]))
    with pytest.raises(SystemExit):
        run("ingest", "--page-files", pages_dir)
    assert "no usage ledger" in capsys.readouterr().err
    assert run("add-sources", "feed") == 0
    assert run("refresh", "--page-files", pages_dir) == 0
    assert capsys.readouterr().out.count("pass ") == 17

    (pages_dir / "feed" / "2.json").write_text('{"error": "unavailable"}')
    assert run("ingest", "--page-files", pages_dir) == 1
    (pages_dir / "feed" / "empty.json").touch()
    assert run("ingest", "--page-files", pages_dir) == 1
    assert run("retry", "--page-files", pages_dir) == 0
    (pages_dir / "feed" / "3.json").write_text(body([]))
    assert run("ingest", "--page-files", pages_dir, "--monthly-limit", 1) == 0

    statement = "SELECT sum(stg_flights.departure_delay_minutes) FROM stg_flights JOIN fact_flight"
    assert run("sql", f"{statement} USING (raw_id)") == 0
    assert "|24 " in capsys.readouterr().out
    assert run("sql", "SELECT max(operating_carrier) FROM fact_physical_flight") == 0
    assert "|XB " in capsys.readouterr().out


def test_failing_check_sets_exit_code_and_prints_violations(run, tmp_path, capsys):
    out_of_range_row = raw_row("stray", record(flight_date="2027-01-01"))
    data_dir = write_tables(tmp_path, flights_raw=[out_of_range_row])
    with pytest.raises(SystemExit):
        run("check")
    run("publish", "--data", data_dir)
    assert run("check") == 1
    assert run("check", "--violations", "fact_flight.date_key.relationships") == 1
    stdout = capsys.readouterr().out
    assert "FAIL fact_flight.date_key.relationships: 1" in stdout and "stray" in stdout
    assert run("check", "--only", "fact_flight.airline_key.relationships") == 0
    assert run("check", "--audit") == 1
    assert "|20270101 " in capsys.readouterr().out

    run("publish", "--data", data_dir, "--calendar-until", "2027-12-31", "--strict")
    assert run("check") == 0


def test_named_query_accepts_parameters_and_writes_output(spark, tmp_path):
    data_dir = write_tables(tmp_path, flights_raw=[raw_row("a", record())])
    args = [
        "query",
        "source_freshness",
        "--data",
        data_dir,
        "--output",
        f"{tmp_path}/out",
    ]
    with pytest.raises(SystemExit):
        main([*args, "--set", "colour=red"], spark)
    assert main([*args, "--set", "as_of=2026-06-24T12:01"], spark) == 0
    assert rows_of(spark.read.parquet(f"{tmp_path}/out"), "age_seconds") == [(60.0,)]


def test_stream_output_table_is_queryable_with_sql(run, tmp_path, capsys):
    for status in ("diverted", "incident"):
        row = raw_row(status, record(flight_status=status))
        data_dir = write_tables(tmp_path, flights_raw=[row])
    assert run("stream", "disruption-alerts", "--data", data_dir, "--max-files", 1) == 0
    run("sql", "SELECT count(*) FROM disruption_alerts")
    assert "|2 " in capsys.readouterr().out
    run("unused-folders")
    assert capsys.readouterr().out.count("/write=v1-") == 1
    with pytest.raises(SystemExit):
        run("stream", "disruption-alerts", "--data", tmp_path / "nowhere")
    assert "nowhere/flights_raw.parquet" in capsys.readouterr().err


def test_marts_include_streamed_and_batch_loaded_pages(spark, run, tmp_path):
    stream_pages = [page_row(1, body([record("A", 1)]))]
    batch_pages = [
        page_row(
            2, body([record("A", 2, service={"kind": "cargo"})]), "2026-06-24 13:00"
        )
    ]
    run(
        "stream",
        "page-landing",
        "--data",
        write_tables(tmp_path / "a", api_pages=stream_pages),
    )
    run("update")
    run("load", "--data", write_tables(tmp_path / "b", api_pages=batch_pages))
    run("compact")
    run("update", "--calendar-until", "2027-01-31")
    run("sql", "SELECT max(date_key) FROM dim_date", "--output", tmp_path / "last")
    assert rows_of(spark.read.parquet(f"{tmp_path}/last")) == [(20270131,)]
    run("sql", "SELECT flight_icao FROM fact_flight", "--output", tmp_path / "fact")
    assert rows_of(spark.read.parquet(f"{tmp_path}/fact")) == [("XXA1",), ("XXA2",)]

    param_args = [
        "--set",
        "fields=kind:service.kind",
        "--set",
        "condition=kind IS NOT NULL",
    ]
    path_args = ["--data", f"{tmp_path}/warehouse", "--output", f"{tmp_path}/kinds"]
    main(["query", "promote_raw_fields", *path_args, *param_args], spark)
    assert rows_of(spark.read.parquet(f"{tmp_path}/kinds"), "kind") == [("cargo",)]


def test_list_prints_one_line_per_query(capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(named_queries())
