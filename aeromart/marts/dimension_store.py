"""Stored dimension tables and the occurrence counts used to propagate listing deletes to them."""

from collections.abc import Callable
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col

from aeromart.marts import calendar
from aeromart.marts.dimensions import (
    DIMENSIONS,
    OCCURRENCES_SCHEMA,
    Dimension,
    count_occurrences,
    update_occurrence_counts,
)
from aeromart.sources.concurrent import run_concurrently
from aeromart.sources.scratch import materialize
from aeromart.sources.stored import NO_WATERMARK, StoredTable

# Watermark value for a dimension that still has orphaned rows, which no listing references.
_UPDATE_PENDING = 1


class StoredDimensions:
    """The four dimension `tables` of a warehouse. Each is rewritten only when its rows change."""

    def __init__(self, spark: SparkSession, warehouse: str, last_day: date):
        self.spark = spark
        self.last_day = last_day
        schemas = {
            "dim_date": calendar.SCHEMA,
            **{dim.table: dim.schema for dim in DIMENSIONS},
        }
        self.tables = {
            name: StoredTable(spark, f"{warehouse}/{name}", schema)
            for name, schema in schemas.items()
        }
        self._mentions = StoredTable(
            spark, f"{warehouse}/dimension_mentions", OCCURRENCES_SCHEMA
        )

    @property
    def mark(self) -> int:
        """The watermark: the raw table version that the occurrence counts reflect."""
        return self._mentions.version().mark

    def read(self) -> dict[str, DataFrame]:
        """Return the dimensions keyed by table name."""
        return {name: table.read() for name, table in self.tables.items()}

    def read_settled(self) -> dict[str, DataFrame]:
        """Return the dimensions, excluding the orphaned rows that `settle` will delete."""
        tables = self.read()
        for dim in DIMENSIONS:
            if self.tables[dim.table].version().mark == _UPDATE_PENDING:
                rows = dim.revise(
                    tables[dim.table], self._mentions.read(), datetime.now(UTC)
                )
                tables[dim.table] = rows.filter("NOT vanished")
        return tables

    def rebuild(
        self,
        listings: DataFrame,
        built_at: datetime,
        mark: int,
        meanwhile: Callable[[], None],
    ) -> None:
        """Rebuild all four dimensions from `listings`.

        The `meanwhile` callback runs concurrently with the writes, after `mark` is stored.
        """
        self._mentions.start_over(count_occurrences(listings), mark=mark)
        occurrences = self._mentions.read()
        tables = {
            dim.table: dim.from_mentions(occurrences, built_at) for dim in DIMENSIONS
        }
        tables["dim_date"] = calendar.build_calendar(self.spark, last=self.last_day)
        writes = [
            partial(self.tables[name].start_over, rows) for name, rows in tables.items()
        ]
        run_concurrently(self.spark, [*writes, meanwhile])

    def update(
        self, removed: DataFrame, added: DataFrame, built_at: datetime, mark: int | None
    ) -> None:
        """Apply listing changes. Rows that facts may still reference are kept until `settle`."""
        self._mentions.replace(
            update_occurrence_counts(self._mentions.read(), removed, added), mark=mark
        )

        def update_dimension(dimension: Dimension) -> None:
            table = self.tables[dimension.table]
            rows = materialize(
                dimension.revise(table.read(), self._mentions.read(), built_at)
            )
            is_updated = col("updated_at") == built_at
            has_updates, has_orphans = rows.agg(
                bool_or(is_updated), bool_or("vanished")
            ).first()
            if has_updates or has_orphans:
                table.start_over(
                    rows, mark=_UPDATE_PENDING if has_orphans else NO_WATERMARK
                )

        self._for_each(update_dimension)

    def merge(self, listings: DataFrame, built_at: datetime) -> None:
        """Upsert rows from listings outside the raw table, invalidating the occurrence counts."""
        if self.mark != NO_WATERMARK:
            self._mentions.start_over(self._mentions.read().limit(0))

        def upsert_dimension(dimension: Dimension) -> None:
            table = self.tables[dimension.table]
            rows = dimension.merge(table.read(), listings, built_at)
            if (
                not table.exists()
                or not rows.filter(col("updated_at") == built_at).isEmpty()
            ):
                table.start_over(rows)

        self._for_each(upsert_dimension)
        self._extend_calendar()

    def settle(self) -> None:
        """Delete orphaned dimension rows and extend the calendar through `last_day`."""
        for name, rows in self.read_settled().items():
            if self.tables[name].version().mark == _UPDATE_PENDING:
                self.tables[name].start_over(rows)
        self._extend_calendar()

    def _extend_calendar(self) -> None:
        dim_date = self.tables["dim_date"]
        if dim_date.read().filter(col("full_date") >= self.last_day).isEmpty():
            dim_date.replace(calendar.build_calendar(self.spark, last=self.last_day))

    def _for_each(self, action: Callable[[Dimension], None]) -> None:
        run_concurrently(
            self.spark, [partial(action, dimension) for dimension in DIMENSIONS]
        )
