"""End-to-end refresh: ingest pending pages, build the marts and run data quality checks."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from aeromart.ingest.job import Ingestion, IngestReport
from aeromart.ingest.quota import MONTHLY_LIMIT
from aeromart.marts.calendar import LAST_DAY
from aeromart.marts.store import Marts
from aeromart.quality import checks
from aeromart.sources.stored import StoredTable


@dataclass(frozen=True)
class RefreshReport:
    """The ingestion runs and data quality check results of a refresh."""

    runs: IngestReport
    checks: DataFrame


class Refresh:
    """Orchestrates ingestion, the star schema build and its checks in one warehouse directory.

    The marts track the raw table version they were built from, and the check report tracks the
    mart versions. A rerun executes only the stale stages and is a no-op if all are up to date.
    """

    def __init__(
        self,
        spark: SparkSession,
        warehouse: str,
        monthly_limit: int = MONTHLY_LIMIT,
        last_day: date = LAST_DAY,
        *,
        physical_flights: bool = False,
    ):
        self.ingestion = Ingestion(spark, warehouse, monthly_limit)
        self.marts = Marts(
            spark, warehouse, last_day, physical_flights=physical_flights
        )
        self.check_report = StoredTable(
            spark, f"{warehouse}/check_report", checks.REPORT_SCHEMA
        )

    def run(self, pages: DataFrame, *, incremental: bool = False) -> RefreshReport:
        """Ingest, build and validate. Failed runs and failed checks are reported, not raised.

        The marts are fully rebuilt by default; `incremental` rebuilds only the changed dates.
        """
        ingest_report = self.ingestion.run(pages)
        self.marts.follow(self.ingestion.raw, incremental=incremental)
        results = checks.run_checks(self.marts.read())
        mart_tables = [self.marts.fact, *self.marts.dimensions.tables.values()]
        self.check_report.replace(
            results, mark=sum(table.version().number for table in mart_tables)
        )
        return RefreshReport(ingest_report, self.check_report.read())
