"""The ingestion job: quota-check, validate, load, count and audit every page exactly once.

The job writes to three tables with no transaction across them, so it runs in numbered cycles:

1. Load the raw table. This step is idempotent.
2. Append the outcomes to a journal. This is the commit point: the pages now count as processed.
3. Sync the usage ledger and the run ledger with the journal. Each stores its last applied cycle
   atomically with its rows.

If the job stops before step 2, the cycle is rerun; if it stops later, the ledgers catch up.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, concat_ws, lit

from aeromart.functions.keys import batch_date, hash_key
from aeromart.functions.times import after
from aeromart.ingest import runs
from aeromart.ingest.batches import load_pages, read_batch_partitions
from aeromart.ingest.pages import filter_pages_by_id, summarize_pages
from aeromart.ingest.quota import MONTHLY_LIMIT
from aeromart.sources.concurrent import run_concurrently
from aeromart.sources.scratch import materialize
from aeromart.sources.stored import StoredTable
from aeromart.sources.tables import import_table, stored_input

logger = logging.getLogger(__name__)

STATE_TABLES = ("flights_raw", "usage_ledger", "run_ledger")

JOURNAL_SCHEMA = (
    f"{runs.OUTCOME_SCHEMA}, execution_end timestamp, cycle bigint, batch_date date"
)


@dataclass(frozen=True)
class IngestReport:
    """The run outcomes of one ingestion call, with run counts by status."""

    outcomes: DataFrame
    counts: dict[str, int]

    @property
    def failed(self) -> int:
        """The number of runs that failed."""
        return self.counts.get(runs.FAILED, 0)


class Ingestion:
    """Maintains the raw table, the two ledgers and the journal in a warehouse directory.

    A run's audited duration is the duration of its cycle, as measured by `clock`. It excludes the
    time the page spent waiting to be processed.
    """

    def __init__(
        self,
        spark: SparkSession,
        warehouse: str,
        monthly_limit: int = MONTHLY_LIMIT,
        clock: Callable[[], datetime] = partial(datetime.now, UTC),
    ):
        self.spark = spark
        self.warehouse = warehouse
        self.monthly_limit = monthly_limit
        self.clock = clock
        self.raw = stored_input(spark, warehouse, "flights_raw")
        self.usage = stored_input(spark, warehouse, "usage_ledger")
        self.audit = stored_input(spark, warehouse, "run_ledger")
        self.journal = StoredTable(
            spark, f"{warehouse}/ingest_journal", JOURNAL_SCHEMA, "batch_date"
        )

    def import_state(self, data_dir: str) -> None:
        """Import the raw table and ledgers from `data_dir`, skipping any that already exist."""
        import_fn = partial(import_table, self.spark, data_dir, self.warehouse)
        run_concurrently(
            self.spark, [partial(import_fn, name) for name in STATE_TABLES]
        )

    def run(
        self, pages: DataFrame, *, unstorable: Column | None = None
    ) -> IngestReport:
        """Ingest the pages that no earlier call has processed.

        Pages run in fetch order, after all runs from earlier calls. `unstorable` holds the error
        message for each page with a known storage failure, and null otherwise. Such a page is
        recorded as a failed load and can be reprocessed with `retry`.
        """
        started_at = self._begin()
        first_attempt_cols = {"attempt": lit(1), "execution_start": col("fetched_at")}
        attempts = summarize_pages(self._unhandled(pages)).withColumns(
            first_attempt_cols
        )
        return self._cycle(pages, attempts, started_at, unstorable)

    def retry(self, pages: DataFrame) -> IngestReport:
        """Retry the pages that failed to load and have not succeeded since.

        A retry is a new run that starts now: it has its own ID and audit row, and uses the current
        month's quota. It loads into the page's original batch, unless a later page already has.
        """
        started_at = self._begin()
        failed = self.journal.read().filter(
            col("failure_reason").startswith(runs.LOAD_FAILED)
        )
        attempts_by_page = (
            self.journal.read().join(failed, "page_id", "semi").groupBy("page_id")
        )
        pending = attempts_by_page.agg(
            (F.max("attempt") + 1).alias("attempt"),
            bool_or(col("execution_status") == runs.SUCCESS).alias("recovered"),
        ).filter("NOT recovered")
        retry_cols = {
            "pipeline_run_id": hash_key(
                "pipeline_run_id", concat_ws("|", "page_id", "attempt")
            ),
            "execution_start": lit(started_at),
        }
        attempts = summarize_pages(
            filter_pages_by_id(pages, materialize(pending))
        ).withColumns(retry_cols)
        return self._cycle(pages, attempts, started_at)

    def attempts(self) -> DataFrame:
        """Return every run with its resulting usage counter and its current raw row count."""
        run_keys = ["page_id", "pipeline_run_id"]
        raw_counts = (
            self.raw.read().filter("page_id IS NOT NULL").groupBy(run_keys).count()
        )
        joined = self.journal.read().join(raw_counts, run_keys, "left")
        columns = ("source_name", "batch_id", "execution_status", "requests_used")
        return joined.selectExpr(
            "page_id", "attempt", *columns, "zeroifnull(count) AS stored_rows"
        )

    def _begin(self) -> datetime:
        if not self.usage.exists():
            # Without a usage ledger, every page would be skipped and never reprocessed.
            raise FileNotFoundError(
                f"{self.warehouse} has no usage ledger; import or add sources"
            )
        self._catch_up()
        return self.clock()

    def _cycle(
        self,
        pages: DataFrame,
        attempts: DataFrame,
        started_at: datetime,
        error: Column | None = None,
    ) -> IngestReport:
        attempts = materialize(attempts)
        if attempts.isEmpty():
            return IngestReport(self.journal.read([]), {})

        outcomes = self._load(pages, attempts, lit(error))
        cycle = self.journal.version().mark + 1
        journal_cols = {
            "execution_end": after("execution_start", self.clock() - started_at),
            "cycle": lit(cycle),
            "batch_date": batch_date("batch_id"),
        }
        self.journal.append(outcomes.withColumns(journal_cols), mark=cycle)
        self._catch_up()

        results = self._outcomes_of(cycle)
        report = IngestReport(
            results, dict(results.groupBy("execution_status").count().collect())
        )
        logger.log(
            logging.WARNING if report.failed else logging.INFO,
            "Runs: %s",
            report.counts,
        )
        return report

    def _outcomes_of(self, cycle: int) -> DataFrame:
        # Each earlier cycle wrote a table version, so that many versions can be skipped on read.
        return self.journal.written_between(cycle).filter(col("cycle") == cycle)

    def _unhandled(self, pages: DataFrame) -> DataFrame:
        if not self.journal.exists():
            return pages
        page_ids = pages.select("page_id").distinct()
        return filter_pages_by_id(
            pages, materialize(page_ids.join(self.journal.read(), "page_id", "anti"))
        )

    def _load(
        self, pages: DataFrame, attempts: DataFrame, known_error: Column
    ) -> DataFrame:
        """Load the valid pages within quota. On a load error, those runs fail and use no quota."""
        decide_outcomes = partial(
            runs.decide_runs, attempts, self.usage.read(), self.monthly_limit
        )
        outcomes = materialize(decide_outcomes(known_error))
        is_success = col("execution_status") == runs.SUCCESS
        # An empty page writes no raw rows, so only the journal records that it was loaded.
        prior_runs = read_batch_partitions(self.journal, outcomes)
        try:
            load_pages(
                self.raw,
                pages,
                outcomes.filter(is_success),
                prior_runs.filter(is_success),
            )
        except Exception as error:
            logger.exception("The load failed and left the raw table as it was")
            return decide_outcomes(lit(str(error).partition("\n")[0]))
        return outcomes

    def _catch_up(self) -> None:
        run_concurrently(self.spark, [self._count_usage, self._write_audit])

    def _count_usage(self) -> None:
        for cycle in self._cycles_missing_from(self.usage):
            ledger = runs.update_usage_ledger(
                self.usage.read(), self._outcomes_of(cycle)
            )
            self.usage.replace(ledger, mark=cycle)

    def _write_audit(self) -> None:
        try:
            for cycle in self._cycles_missing_from(self.audit):
                self.audit.append(self._outcomes_of(cycle), mark=cycle)
        except Exception:
            logger.exception(
                "The audit rows could not be written; the next call will add them"
            )

    def _cycles_missing_from(self, table: StoredTable) -> range:
        return range(table.version().mark + 1, self.journal.version().mark + 1)
