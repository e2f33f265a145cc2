"""Persisted star schema with full rebuilds and incremental updates of affected date partitions."""

from collections.abc import Callable
from datetime import UTC, date, datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import trunc, xxhash64

from aeromart.ingest.batches import BATCH_KEYS, BatchLoad, rows_in, stored_rows_in
from aeromart.marts import calendar, fact, physical
from aeromart.marts.dimension_store import StoredDimensions
from aeromart.marts.dimensions import DIMENSIONS
from aeromart.marts.staging import LISTING_COLUMNS, routed_listings, stage_listings
from aeromart.operators.screen import anti_join, prefilter_by_keys, semi_join
from aeromart.operators.skew import lookup
from aeromart.sources.concurrent import run_concurrently
from aeromart.sources.scratch import materialize
from aeromart.sources.stored import NO_WATERMARK, StoredTable
from aeromart.sources.tables import RAW_KEY

# Takes a DataFrame of (source_name, batch_id) and returns the raw rows of those batches.
BatchReader = Callable[[DataFrame], DataFrame]

PRIMARY_KEYS = {
    "fact_flight": "flight_key",
    "dim_date": "date_key",
    **{dimension.table: dimension.key for dimension in DIMENSIONS},
}


def mart_listings(raw: DataFrame, *, strict: bool = False) -> DataFrame:
    """Parse raw rows into the columns the marts need. Materialize the result to parse only once."""
    return stage_listings(raw, strict=strict).selectExpr(
        *LISTING_COLUMNS, "source_name"
    )


def staging_models(listings: DataFrame) -> dict[str, DataFrame]:
    """Return the four staging models by name: listings and each dimension's deduplicated rows."""
    models = {dimension.view: dimension.winners(listings) for dimension in DIMENSIONS}
    return {"stg_flights": listings.selectExpr(*LISTING_COLUMNS), **models}


def register_temp_views(models: dict[str, DataFrame]) -> None:
    """Register each model as a temporary view under its name."""
    for name, model in models.items():
        model.createOrReplaceTempView(name)


class Marts:
    """The flight fact table and its four dimensions, stored in a warehouse directory.

    Rebuilds and updates also maintain the physical flights fact table if `physical_flights` is set
    or that table already exists. Each table is committed atomically, with the flight fact last. An
    interrupted job leaves every table readable and is safe to rerun.
    """

    def __init__(
        self,
        spark: SparkSession,
        warehouse: str,
        last_day: date = calendar.LAST_DAY,
        *,
        physical_flights: bool = False,
    ):
        def open_table(name: str, schema: str, partition_by: str) -> StoredTable:
            return StoredTable(spark, f"{warehouse}/{name}", schema, partition_by)

        self.spark = spark
        self.dimensions = StoredDimensions(spark, warehouse, last_day)
        self.fact = open_table("fact_flight", fact.STORED_SCHEMA, "flight_date")
        self.physical = open_table(physical.MART, physical.MART_SCHEMA, "flight_date")
        self._keeps_physical = physical_flights or self.physical.exists()
        # Index from flight and date to the batches and raw rows that list, or once listed, them.
        index_schema = """
            source_name string, batch_id string, flight_date date, flight_digest bigint,
            raw_digest bigint, flight_month date
        """
        self._batch_dates = open_table(
            "batch_flight_dates", index_schema, "flight_month"
        )

    def read(self) -> dict[str, DataFrame]:
        """Return the five marts by name, with their published columns."""
        fact_df = self.fact.read().selectExpr(*fact.COLUMNS)
        return {"fact_flight": fact_df, **self.dimensions.read()}

    def shows(self, raw: StoredTable) -> bool:
        """Return whether the last build or update completed and `raw` has not changed since."""
        return self.fact.version().mark == self.dimensions.mark == raw.version().number

    def rebuild(
        self, raw: DataFrame, *, strict: bool = False, mark: int = NO_WATERMARK
    ) -> dict[str, DataFrame]:
        """Rebuild all marts from `raw`, then register and return the staging models.

        `mark` is the watermark: the warehouse raw table version that `raw` was read from, if any.
        """
        built_at = datetime.now(UTC)
        listings = materialize(mart_listings(raw, strict=strict))
        write_index = partial(self._batch_dates.replace, _batch_dates(listings))
        self.dimensions.rebuild(listings, built_at, mark, meanwhile=write_index)
        dimensions = self.dimensions.read()
        if self._keeps_physical:
            self.physical.replace(physical.build_mart(listings, dimensions, built_at))
        self.fact.start_over(fact.build_fact(listings, dimensions, built_at), mark=mark)
        models = staging_models(listings)
        register_temp_views(models)
        return models

    def merge(self, listings: DataFrame) -> None:
        """Upsert new or late-arriving `mart_listings` into the five marts, matching a full rebuild.

        The merge is idempotent. `listings` is evaluated several times.
        """
        built_at = datetime.now(UTC)
        self.dimensions.merge(listings, built_at)
        self._upsert(listings, self.fact.read([]), built_at, mark=None)

    def reload(self, raw: DataFrame, load: BatchLoad) -> DataFrame:
        """Apply a batch load to marts built from `raw` and return the fact table changes."""
        old_version = self.fact.version().number
        added = load.records.select(raw.columns)
        self._apply(
            rows_in(raw, load.batches), added, partial(rows_in, load.applied_to(raw))
        )
        changes = self.fact.changes(old_version, self.fact.version().number, ["raw_id"])
        return fact.fact_changes(*changes)

    def follow(self, raw: StoredTable, *, incremental: bool = False) -> None:
        """Sync the marts with a stored raw table. The fact watermark is the last version applied.

        An interrupted update is completed before the next one starts. Marts built from any other
        source are rebuilt.
        """
        applied = self.fact.version().mark
        started = self.dimensions.mark
        latest = raw.version().number
        is_complete = (
            min(applied, started) > 0 and self._keeps_physical == self.physical.exists()
        )
        if not is_complete or (applied != latest and not incremental):
            self.rebuild(raw.read(number=latest), mark=latest)
            return
        for old_version, new_version in pairwise(sorted({applied, started, latest})):
            read_batches = partial(stored_rows_in, raw, version=new_version)
            self._apply(
                *raw.changes(old_version, new_version, RAW_KEY),
                read_batches,
                mark=new_version,
            )
        self.dimensions.settle()

    def _apply(
        self,
        removed_raw: DataFrame,
        added_raw: DataFrame,
        read_batches: BatchReader,
        mark: int | None = None,
    ) -> None:
        """Apply raw row deletes and inserts. `read_batches` reads batches after those changes.

        A flight whose selected listing is deleted may fall back to one in another batch. Listings
        of those flights are reparsed; physical flights need all listings on the affected dates.
        """
        built_at = datetime.now(UTC)
        is_resumed = mark == self.dimensions.mark
        removed, added = (
            materialize(mart_listings(rows)) for rows in (removed_raw, added_raw)
        )
        old_airlines = self.dimensions.read()["dim_airline"]
        writes = [
            partial(self.dimensions.update, removed, added, built_at, mark),
            partial(self._batch_dates.append, _batch_dates(added)),
        ]
        run_concurrently(self.spark, writes)

        existing = self.fact.read_near(removed).select(
            "raw_id", "flight_date", _flight_digest()
        )
        orphans = materialize(existing.join(removed, "raw_id", "semi"))
        affected = (
            routed_listings(removed.union(added)) if self._keeps_physical else orphans
        )
        dates = materialize(affected.select("flight_date").distinct())
        flights = None if self._keeps_physical else orphans.select("flight_digest")
        reparsed = (
            added.limit(0)
            if dates.isEmpty()
            else self._listings_on(dates, flights, read_batches)
        )
        if self._keeps_physical:
            self._renew_physical(dates, reparsed, built_at)
            self._rekey_physical(None if is_resumed else old_airlines)
        self._upsert(added.unionByName(reparsed), orphans, built_at, mark)
        self.dimensions.settle()

    def _listings_on(
        self, dates: DataFrame, flights: DataFrame | None, read_batches: BatchReader
    ) -> DataFrame:
        """Return the listings on `dates`, approximately filtered by `flights` digests if given."""
        index = self._batch_dates.read_near(_with_month(dates))
        entries = lookup(
            index, dates, ["flight_date"], spread_by="source_name", how="semi"
        )
        # An index written without digests only supports pruning at the batch level.
        prune_by_flight = (
            flights is not None and index.filter("raw_digest IS NULL").isEmpty()
        )
        if prune_by_flight:
            entries = materialize(semi_join(entries, flights))
        rows = read_batches(materialize(entries.select(*BATCH_KEYS).distinct()))
        if prune_by_flight:
            rows = prefilter_by_keys(
                rows.select("*", _raw_digest()), entries.select("raw_digest")
            )
        listings = mart_listings(rows)
        return materialize(
            lookup(listings, dates, ["flight_date"], spread_by="raw_id", how="semi")
        )

    def _upsert(
        self,
        listings: DataFrame,
        orphans: DataFrame,
        built_at: datetime,
        mark: int | None,
    ) -> None:
        """Upsert fact rows, rewriting only date partitions with deletes and appending the rest."""
        candidates = fact.eligible_listings(listings)
        orphans = orphans["raw_id", "flight_date"]
        existing = prefilter_by_keys(
            self.fact.read_near(candidates), candidates.select(*fact.GRAIN)
        )
        changes = materialize(
            fact.merge_changes(existing.join(orphans, "raw_id", "anti"), candidates)
        )
        deletes = orphans.union(changes.filter("NOT enters").drop("enters"))
        listings_to_insert = semi_join(
            listings, changes.filter("enters").select("raw_id")
        )
        inserts = fact.build_fact(listings_to_insert, self.dimensions.read(), built_at)

        def apply_changes(rows: DataFrame) -> DataFrame:
            unchanged = anti_join(rows, deletes.select("raw_id"))
            return inserts.select(rows.columns).unionByName(unchanged)

        self.fact.update(self.fact.partitions_of(deletes), apply_changes, mark=mark)

    def _renew_physical(
        self, dates: DataFrame, listings: DataFrame, built_at: datetime
    ) -> None:
        """Rebuild `dates` from all `listings`, since deduplication loses the codeshare counts."""
        rebuilt = physical.build_mart(
            listings, self.dimensions.read_settled(), built_at
        )

        def replace_dates(rows: DataFrame) -> DataFrame:
            unchanged = lookup(
                rows, dates, ["flight_date"], spread_by="raw_id", how="anti"
            )
            return rebuilt.select(rows.columns).unionByName(unchanged)

        self.physical.update(self.physical.partitions_of(dates), replace_dates)

    def _rekey_physical(self, old_airlines: DataFrame | None) -> None:
        """Update keys of respelled carriers, skipping the scan if `old_airlines` rules them out."""
        airlines = self.dimensions.read_settled()["dim_airline"]
        if old_airlines is not None:
            old_keys = physical.operating_airlines(old_airlines)
            if physical.filter_outdated_airline_rows(old_keys, airlines).isEmpty():
                return
        keys = self.physical.read()[
            "flight_date", "operating_carrier", "operating_airline_key"
        ]
        outdated = physical.filter_outdated_airline_rows(keys.distinct(), airlines)

        def update_airline_keys(rows: DataFrame) -> DataFrame:
            return physical.with_operating_airline(
                rows.drop("operating_airline_key"), airlines
            )

        self.physical.update(self.physical.partitions_of(outdated), update_airline_keys)


def _batch_dates(listings: DataFrame) -> DataFrame:
    eligible = fact.eligible_listings(listings)
    return _with_month(
        eligible.select(*BATCH_KEYS, "flight_date", _flight_digest(), _raw_digest())
    )


def _flight_digest() -> Column:
    return xxhash64(*fact.GRAIN).alias("flight_digest")


def _raw_digest() -> Column:
    return xxhash64("raw_id").alias("raw_digest")


def _with_month(rows: DataFrame) -> DataFrame:
    return rows.withColumn("flight_month", trunc("flight_date", "month"))
