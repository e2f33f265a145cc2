"""Typed listings persisted alongside a warehouse's raw table.

JSON parsing dominates the cost of a report. While this table is up to date, the named queries read
the few columns that they need from it instead.
"""

from pyspark.sql import DataFrame, SparkSession

from aeromart.marts.staging import LISTING_SCHEMA, stage_listings
from aeromart.sources.scratch import materialize
from aeromart.sources.stored import StoredTable
from aeromart.sources.tables import RAW_KEY, stored_input


class StagedListings:
    """The `listings` staging table. Its `mark` is the last raw table version processed."""

    def __init__(self, spark: SparkSession, warehouse: str):
        self.raw = stored_input(spark, warehouse, "flights_raw")
        self.table = StoredTable(
            spark,
            f"{warehouse}/listings",
            f"{LISTING_SCHEMA}, batch_date date",
            "batch_date",
        )

    def is_current(self) -> bool:
        """Check whether the table exists and is up to date with the raw table."""
        return self.table.version().mark == self.raw.version().number

    def update(self) -> None:
        """Incrementally sync with the raw table, parsing only new rows."""
        raw_version = self.raw.version().number
        if not self.table.exists():
            self.table.replace(stage_listings(self.raw.read()), mark=raw_version)
        elif not self.is_current():
            removed, added = self.raw.changes(
                self.table.version().mark, raw_version, RAW_KEY
            )
            removed = materialize(removed.select("raw_id", "batch_date"))

            def apply_changes(existing: DataFrame) -> DataFrame:
                new_listings = stage_listings(added).selectExpr(existing.columns)
                return existing.join(removed, "raw_id", "anti").unionByName(
                    new_listings
                )

            self.table.update(
                self.table.partitions_of(removed), apply_changes, mark=raw_version
            )
