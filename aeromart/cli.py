"""Load flight listings, build and check the star schema, and run reports.

If a run or a check fails, the command records all results and then exits with status 1.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from aeromart.ingest import batches, pages
from aeromart.ingest.job import Ingestion
from aeromart.ingest.quota import MONTHLY_LIMIT, add_missing_sources
from aeromart.marts import calendar
from aeromart.marts.staged import StagedListings
from aeromart.marts.store import (
    Marts,
    register_temp_views,
    mart_listings,
    staging_models,
)
from aeromart.operators.flatten import Field
from aeromart.plans.catalog import named_queries
from aeromart.plans.refresh import Refresh
from aeromart.quality.checks import (
    AUDIT_CHECKS,
    MART_CHECKS,
    failing_values,
    run_checks,
)
from aeromart.quality.quarantine import Quarantine
from aeromart.session import build_session
from aeromart.sources.page_files import read_page_files, stream_page_files
from aeromart.sources.scratch import materialize
from aeromart.sources.stored import NO_WATERMARK, StoredTable, stored_tables
from aeromart.sources.tables import read_table, stored_input
from aeromart.streaming.landing import CommittedListings, DistinctPayloads, PageLanding
from aeromart.streaming.monitors import DelayWindows, DisruptionAlerts, FactUpsert
from aeromart.streaming.sessions import PollingSessions

STREAM_JOBS = {
    job.name: job
    for job in (
        PageLanding,
        CommittedListings,
        DistinctPayloads,
        FactUpsert,
        DelayWindows,
        DisruptionAlerts,
        PollingSessions,
    )
}
CHECKS = {check.label: check for check in AUDIT_CHECKS}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command is list_queries:
        return list_queries()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("aeromart").setLevel(logging.INFO)
    try:
        return options.command(spark or build_session(options.master), options)
    except (argparse.ArgumentTypeError, FileNotFoundError) as error:
        parser.error(str(error))


def add_sources(spark: SparkSession, options: argparse.Namespace) -> int:
    """Register sources in the usage ledger; only registered sources may run."""
    ledger_table = stored_input(spark, options.warehouse, "usage_ledger")
    ledger_table.replace(add_missing_sources(ledger_table.read(), options.sources))
    return 0


def ingest(spark: SparkSession, options: argparse.Namespace) -> int:
    """Validate and load unprocessed pages, with quota checks, usage tracking and auditing."""
    ingestion = Ingestion(spark, options.warehouse, options.monthly_limit)
    if options.start_from:
        ingestion.import_state(options.start_from)
    return int(ingestion.run(_read_input_pages(spark, options)).failed > 0)


def retry(spark: SparkSession, options: argparse.Namespace) -> int:
    """Retry pages that failed to load, with the usual quota checks, usage tracking and auditing."""
    ingestion = Ingestion(spark, options.warehouse, options.monthly_limit)
    return int(ingestion.retry(_read_input_pages(spark, options)).failed > 0)


def load(spark: SparkSession, options: argparse.Namespace) -> int:
    """Backfill valid pages, overwriting their batches without quota checks or auditing."""
    pages_df = _read_input_pages(spark, options)
    summaries_df = materialize(pages.summarize_pages(pages_df))
    rejected = pages.log_rejected_pages(summaries_df)
    raw_table = stored_input(spark, options.warehouse, "flights_raw")
    batches.load_pages(raw_table, pages_df, summaries_df.filter(pages.is_loadable()))
    return int(bool(rejected))


def withdraw(spark: SparkSession, options: argparse.Namespace) -> int:
    """Delete a batch from the raw table, for one source or for all."""
    condition = col("batch_id") == options.batch_id
    if options.source:
        condition &= col("source_name") == options.source
    batches.withdraw(_require_raw_table(spark, options.warehouse), condition)
    return 0


def publish(spark: SparkSession, options: argparse.Namespace) -> int:
    """Rebuild the star schema from all raw records."""
    raw_table = stored_input(spark, options.warehouse, "flights_raw")
    if options.data or not raw_table.exists():
        raw_df = read_table(spark, options.data or options.warehouse, "flights_raw")
        watermark = NO_WATERMARK
    else:
        watermark = raw_table.version().number
        raw_df = raw_table.read(number=watermark)
    _open_marts(spark, options).rebuild(raw_df, strict=options.strict, mark=watermark)
    return 0


def update(spark: SparkSession, options: argparse.Namespace) -> int:
    """Update the star schema from the warehouse's raw table, rewriting only the changed dates."""
    _open_marts(spark, options).follow(
        _require_raw_table(spark, options.warehouse), incremental=True
    )
    return 0


def stage(spark: SparkSession, options: argparse.Namespace) -> int:
    """Persist typed listings from the raw table so queries do not have to parse it again."""
    _require_raw_table(spark, options.warehouse)
    StagedListings(spark, options.warehouse).update()
    return 0


def check(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run data quality checks on the published marts, or list the violations."""
    marts = _read_published_marts(spark, options.warehouse)
    selected_checks = [CHECKS[label] for label in options.only]
    if options.violations:
        violations_df = CHECKS[options.violations].violations(marts)
    elif options.audit:
        violations_df = failing_values(marts, selected_checks or AUDIT_CHECKS)
    else:
        return _print_checks(run_checks(marts, selected_checks or MART_CHECKS))
    violations_df = materialize(violations_df)
    _write_or_show(violations_df, options)
    return int(not violations_df.isEmpty())


def refresh(spark: SparkSession, options: argparse.Namespace) -> int:
    """Ingest, rebuild and check; stages that are up to date are skipped."""
    monthly_limit = options.monthly_limit
    end_date = options.calendar_until
    job = Refresh(
        spark, options.warehouse, monthly_limit, end_date, physical_flights=True
    )
    if options.start_from:
        job.ingestion.import_state(options.start_from)
    report = job.run(_read_input_pages(spark, options), incremental=options.incremental)
    return _print_checks(report.checks) or int(report.runs.failed > 0)


def stream(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a streaming job from its checkpoint."""
    job = STREAM_JOBS[options.job](spark, options.warehouse)
    if not options.page_files:
        source_df = job.source(options.data, options.max_files)
    elif isinstance(job, PageLanding):
        source_df = stream_page_files(spark, options.page_files, options.max_files)
    else:
        raise argparse.ArgumentTypeError(f"only {PageLanding.name} reads page files")
    job.start(source_df, options.every).awaitTermination()
    return 0


def query(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a named query."""
    query_func = named_queries()[options.name]
    _write_or_show(
        query_func(spark, options.data, **_parse_parameters(query_func, options.set)),
        options,
    )
    return 0


def sql(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run SQL on the warehouse's tables and the staging views of its raw table."""
    tables = {
        name: table.read()
        for name, table in stored_tables(spark, options.warehouse).items()
    }
    if options.data:
        tables["flights_raw"] = read_table(spark, options.data, "flights_raw")
    if "flights_raw" in tables:
        tables |= staging_models(mart_listings(tables["flights_raw"]))
    if (quarantine := Quarantine(spark, options.warehouse)).table.exists():
        tables |= {
            "valid_listings": quarantine.valid(),
            "quarantine": quarantine.rejects(),
        }
    register_temp_views(tables)
    _write_or_show(spark.sql(options.statement), options)
    return 0


def compact(spark: SparkSession, options: argparse.Namespace) -> int:
    """Compact the small files created by appends. No other job may write concurrently."""
    for table in stored_tables(spark, options.warehouse).values():
        table.compact()
    return 0


def unused_folders(spark: SparkSession, options: argparse.Namespace) -> int:
    """List the folders of failed and superseded writes, which can be removed while no job runs."""
    for table in stored_tables(spark, options.warehouse).values():
        for folder in table.unused_folders():
            print(folder)
    return 0


def list_queries() -> int:
    """List the named queries and their parameters."""
    for name, query_func in named_queries().items():
        print(
            f"{name}({', '.join(_get_keyword_only_params(query_func))}): {inspect.getdoc(query_func).splitlines()[0]}"
        )
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="aeromart", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *option_groups: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    add_command("add-sources", add_sources, _add_warehouse_args).add_argument(
        "sources", nargs="+"
    )
    add_command(
        "ingest", ingest, _add_warehouse_args, _add_input_args, _add_ingestion_args
    )
    add_command("retry", retry, _add_warehouse_args, _add_input_args, _add_quota_args)
    add_command("load", load, _add_warehouse_args, _add_input_args)
    add_command("withdraw", withdraw, _add_warehouse_args, _add_batch_args)
    add_command(
        "publish", publish, _add_warehouse_args, _add_raw_input_args, _add_calendar_args
    ).add_argument(
        "--strict",
        action="store_true",
        help="fail on an unreadable date, time or delay",
    )
    add_command("update", update, _add_warehouse_args, _add_calendar_args)
    add_command("stage", stage, _add_warehouse_args)
    add_command("check", check, _add_warehouse_args, _add_check_args, _add_output_args)
    add_command(
        "refresh",
        refresh,
        _add_warehouse_args,
        _add_input_args,
        _add_ingestion_args,
        _add_calendar_args,
    ).add_argument(
        "--incremental",
        action="store_true",
        help="rewrite only the flight dates that changed",
    )
    add_command(
        "stream", stream, _add_warehouse_args, _add_input_args, _add_streaming_args
    )
    add_command("query", query, _add_query_args, _add_output_args)
    add_command(
        "sql", sql, _add_warehouse_args, _add_raw_input_args, _add_output_args
    ).add_argument("statement")
    add_command("compact", compact, _add_warehouse_args)
    add_command("unused-folders", unused_folders, _add_warehouse_args)
    add_command("list", list_queries)
    return parser


def _add_warehouse_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )


def _add_input_args(parser: argparse.ArgumentParser) -> None:
    input_group = parser.add_mutually_exclusive_group(required=True)
    input_group.add_argument(
        "--data", help="folder of the input tables as <name>.parquet"
    )
    input_group.add_argument(
        "--page-files", help="folder of responses as <source>/<file>"
    )


def _add_raw_input_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--data", help="folder of flights_raw.parquet; by default the warehouse's"
    )


def _add_batch_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("batch_id", help="such as batch_20260624_12")
    parser.add_argument(
        "--source", help="by default, every source's batch of that hour"
    )


def _add_check_args(parser: argparse.ArgumentParser) -> None:
    label_kwargs = {"choices": CHECKS, "metavar": "TABLE.COLUMN.CHECK"}
    parser.add_argument(
        "--only",
        action="append",
        default=[],
        help="run just this check",
        **label_kwargs,
    )
    mode_group = parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--violations", help="list the violations of this check", **label_kwargs
    )
    mode_group.add_argument(
        "--audit",
        action="store_true",
        help="list all offending values; checks every foreign key",
    )


def _add_quota_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--monthly-limit", type=int, default=MONTHLY_LIMIT, help="runs per source"
    )


def _add_ingestion_args(parser: argparse.ArgumentParser) -> None:
    _add_quota_args(parser)
    parser.add_argument(
        "--start-from", help="folder of a raw table and ledgers to import once"
    )


def _add_calendar_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--calendar-until",
        type=date.fromisoformat,
        default=calendar.LAST_DAY,
        help="last day of the date dimension (%(default)s)",
    )


def _add_streaming_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("job", choices=STREAM_JOBS)
    parser.add_argument(
        "--every", help="such as '1 minute'; by default, stop when input runs out"
    )
    parser.add_argument("--max-files", type=int, help="input files per micro-batch")


def _add_query_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "name", choices=named_queries(), metavar="NAME", help="see 'list'"
    )
    parser.add_argument(
        "--data", required=True, help="folder of the input tables, or a warehouse"
    )
    parser.add_argument("--set", action="append", default=[], metavar="PARAMETER=VALUE")


def _add_output_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="new folder for all rows as Parquet; else print the first"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="rows to print (%(default)s)"
    )


def _read_input_pages(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.page_files:
        return read_page_files(spark, options.page_files)
    return read_table(spark, options.data, "api_pages")


def _require_raw_table(spark: SparkSession, warehouse: str) -> StoredTable:
    raw_table = stored_input(spark, warehouse, "flights_raw")
    if not raw_table.exists():
        raise FileNotFoundError(f"{warehouse} has no raw table")
    return raw_table


def _open_marts(spark: SparkSession, options: argparse.Namespace) -> Marts:
    return Marts(
        spark, options.warehouse, options.calendar_until, physical_flights=True
    )


def _read_published_marts(spark: SparkSession, warehouse: str) -> dict[str, DataFrame]:
    marts = Marts(spark, warehouse)
    if not marts.fact.exists():
        raise FileNotFoundError(f"no marts have been published in {warehouse}")
    return marts.read()


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=False)


def _print_checks(report_df: DataFrame) -> int:
    results = sorted(report_df.collect())
    for table, column, check_name, failure_count, passed in results:
        print(
            f"{'pass' if passed else 'FAIL'} {table}.{column}.{check_name}: {failure_count}"
        )
    return int(not all(result["passed"] for result in results))


def _get_keyword_only_params(func: Callable) -> dict[str, inspect.Parameter]:
    params = inspect.signature(func).parameters
    return {
        name: param
        for name, param in params.items()
        if param.kind is param.KEYWORD_ONLY
    }


def _parse_parameters(func: Callable, assignments: Sequence[str]) -> dict[str, object]:
    """Parse `name=value` strings into keyword arguments using the type annotations of `func`."""
    converters = {
        int: int,
        float: float,
        bool: lambda text: {"true": True, "false": False}[text.lower()],
        date: date.fromisoformat,
        datetime: _parse_timestamp,
        Sequence[Field]: lambda text: [
            Field(*field.split(":")) for field in text.split(",")
        ],
    }
    params = _get_keyword_only_params(func)
    kwargs = {}
    for assignment in assignments:
        name, _, text = assignment.partition("=")
        try:
            kwargs[name] = converters.get(params[name].annotation, str)(text)
        except (KeyError, TypeError, ValueError) as error:
            param_names = ", ".join(params) or "none"
            message = f"cannot set {assignment!r} ({error}); parameters: {param_names}"
            raise argparse.ArgumentTypeError(message) from error
    return kwargs


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)
