"""Idempotent loads: a page overwrites all raw rows in its source's hourly batch."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, desc_nulls_last, lit

from aeromart.functions.keys import batch_date
from aeromart.ingest.pages import inspect_pages, filter_pages_by_id, explode_records
from aeromart.operators.skew import lookup
from aeromart.operators.survivors import keep_first
from aeromart.sources.scratch import materialize
from aeromart.sources.sizes import is_broadcastable
from aeromart.sources.stored import StoredTable

BATCH_KEYS = ("source_name", "batch_id")


@dataclass(frozen=True)
class BatchLoad:
    """The batches to overwrite and their replacement raw rows. A batch with no rows is cleared."""

    batches: DataFrame
    records: DataFrame

    def applied_to(self, raw: DataFrame) -> DataFrame:
        """Return `raw` with this load's batches replaced by its records."""
        return self.records.select(raw.columns).unionByName(
            exclude_batches(raw, self.batches)
        )

    def store(self, raw: StoredTable) -> None:
        """Atomically apply this load to a stored raw table.

        Only the (date, source bucket) partitions that already contain one of the batches are
        rewritten. Rows for other partitions are appended.
        """
        if not self.batches.isEmpty():
            raw.update(
                raw.partitions_of(stored_rows_in(raw, self.batches)), self.applied_to
            )


def plan_load(
    pages_df: DataFrame, accepted_df: DataFrame, *loaded_dfs: DataFrame
) -> BatchLoad:
    """Plan one load equivalent to sequentially loading the pages summarized in `accepted_df`.

    Only the latest page of each batch would remain, so only that page is exploded, using the run
    ID from its summary. A batch is left unchanged if `loaded_dfs` contains a later page for it.
    """
    candidates_df = accepted_df.select(
        *BATCH_KEYS, "fetched_at", "page_id", "pipeline_run_id"
    )
    for loaded_df in loaded_dfs:
        candidates_df = candidates_df.union(
            loaded_df.select(*BATCH_KEYS, "fetched_at", "page_id", lit(None))
        )
    order_by = [desc("fetched_at"), desc("page_id"), desc_nulls_last("pipeline_run_id")]
    latest_df = materialize(
        keep_first(candidates_df, BATCH_KEYS, order_by).dropna(subset="pipeline_run_id")
    )
    selected_pages_df = filter_pages_by_id(
        pages_df.drop("pipeline_run_id"), latest_df.select("page_id", "pipeline_run_id")
    )
    records_df = explode_records(
        inspect_pages(selected_pages_df.dropDuplicates(["page_id"]))
    )
    return BatchLoad(latest_df.select(*BATCH_KEYS), records_df)


def load_pages(
    raw: StoredTable,
    pages_df: DataFrame,
    accepted_df: DataFrame,
    *loaded_dfs: DataFrame
) -> None:
    """Load the accepted pages, skipping batches that have a later page in `raw` or `loaded_dfs`."""
    existing_df = read_batch_partitions(raw, accepted_df).filter("page_id IS NOT NULL")
    existing_df = existing_df.withColumn("fetched_at", col("ingestion_timestamp"))
    plan_load(pages_df, accepted_df, existing_df, *loaded_dfs).store(raw)


def withdraw(raw: StoredTable, condition: Column) -> None:
    """Delete the batches whose source_name and batch_id match `condition`."""
    batches = materialize(raw.read().select(*BATCH_KEYS).filter(condition).distinct())
    BatchLoad(batches, raw.read([])).store(raw)


def read_batch_partitions(
    table: StoredTable, batches: DataFrame, version: int | None = None
) -> DataFrame:
    """Read the partitions that could contain `batches` from a table partitioned by `batch_date`."""
    dated_batches_df = batches.withColumn("batch_date", batch_date("batch_id"))
    return table.read_near(dated_batches_df, version)


def stored_rows_in(
    raw: StoredTable, batches: DataFrame, version: int | None = None
) -> DataFrame:
    """Read the raw rows of `batches`, pruning all other date and bucket partitions."""
    return rows_in(read_batch_partitions(raw, batches, version), batches)


def rows_in(rows: DataFrame, batches: DataFrame) -> DataFrame:
    """Return the raw rows that belong to any of `batches`."""
    candidates_df = rows.filter(_is_in_batch_range(batches))
    return lookup(candidates_df, batches, BATCH_KEYS, spread_by="raw_id", how="semi")


def exclude_batches(rows: DataFrame, batches: DataFrame) -> DataFrame:
    """Return the raw rows that do not belong to any of `batches`."""
    is_in_range = _is_in_batch_range(batches)
    unmatched_df = lookup(
        rows.filter(is_in_range), batches, BATCH_KEYS, spread_by="raw_id", how="anti"
    )
    return rows.filter(~is_in_range).unionByName(unmatched_df)


def summarize_batches(raw: DataFrame) -> DataFrame:
    """Return the row count and latest load time for each run in each batch."""
    return raw.groupBy(*BATCH_KEYS, "pipeline_run_id").agg(
        count("*").alias("row_count"), F.max("ingestion_timestamp").alias("last_loaded")
    )


def _is_in_batch_range(batches: DataFrame) -> Column:
    """Build a `batch_id` range predicate that keeps out-of-range rows out of a shuffle join."""
    if is_broadcastable(batches):
        return lit(True)
    bounds = batches.agg(F.min("batch_id"), F.max("batch_id")).first()
    return col("batch_id").between(*bounds).eqNullSafe(True)
