"""Streaming jobs that validate, deduplicate and filter raw records for downstream consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from aeromart.functions.times import seconds_between, utc_date
from aeromart.ingest import pages
from aeromart.ingest.runs import SUCCESS
from aeromart.marts.staging import stage_listings
from aeromart.operators.screen import prefilter_by_keys
from aeromart.operators.skew import lookup
from aeromart.sources import schemas
from aeromart.sources.concurrent import run_concurrently
from aeromart.sources.scratch import materialize
from aeromart.sources.stored import StoredTable
from aeromart.sources.tables import read_stream, stored_input
from aeromart.streaming.job import StreamJob


class PageLanding(StreamJob):
    """Loads each valid page's records into the raw table once and quarantines invalid pages.

    Duplicates of a page share its source and fetch time, so deduplication only scans the
    partitions that the micro-batch touches. The same check makes replays idempotent.
    """

    name = "page-landing"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.records = stored_input(spark, folder, "flights_raw")
        self.bad_pages = self._table(
            "bad_pages",
            f"{schemas.API_PAGES}, verdict string, batch_date date",
            "batch_date",
        )

    def source(
        self, data_dir: str, max_files_per_batch: int | None = None
    ) -> DataFrame:
        return read_stream(self.spark, data_dir, "api_pages", max_files_per_batch)

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Keep the parsed records for valid pages and the raw body for invalid ones.
        output_cols = {
            "records": when(pages.is_loadable(), col("records")),
            "body": when(~pages.is_loadable(), col("body")),
            "batch_date": utc_date("fetched_at"),
        }
        return pages.inspect_pages(stream).withColumns(output_cols)

    def absorb(self, rows: DataFrame, batch_id: int) -> None:
        def deduplicate(table: StoredTable, incoming_df: DataFrame) -> DataFrame:
            existing_ids = table.read_near(incoming_df).select("page_id").distinct()
            return incoming_df.dropDuplicates(["page_id"]).join(
                existing_ids, "page_id", "anti"
            )

        valid = pages.explode_records(
            deduplicate(self.records, rows.filter(pages.is_loadable()))
        )
        invalid = deduplicate(self.bad_pages, rows.filter(~pages.is_loadable()))
        run_concurrently(
            self.spark,
            [
                lambda: self.records.append(valid),
                lambda: self.bad_pages.append(invalid),
            ],
        )

    def read(self) -> DataFrame:
        return self.records.read().drop("batch_date")


class DistinctPayloads(StreamJob):
    """Deduplicates payloads and tracks their occurrence counts and timestamps in a separate table.

    Both tables are append-only. Duplicate payloads share a flight date regardless of when they
    arrive, so each micro-batch only checks its own date partitions for existing hashes.
    """

    name = "distinct-payloads"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        occurrence_ddl = """
            text_key binary, payload_hash string, first_raw_id string, copies bigint,
            first_seen timestamp, last_seen timestamp
        """
        payload_ddl = (
            "text_key binary, payload_hash string, raw_payload string, flight_date date"
        )
        self.sightings = self._table("payload_sightings", occurrence_ddl)
        self.payloads = self._table("distinct_payloads", payload_ddl, "flight_date")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stage_listings(stream, ["flight_date"]).selectExpr(
            "unhex(sha2(raw_payload, 256)) AS text_key",
            "md5(raw_payload) AS payload_hash",
            "raw_payload",
            "raw_id AS first_raw_id",
            "1L AS copies",
            "ingestion_timestamp AS first_seen",
            "ingestion_timestamp AS last_seen",
            "flight_date",
        )

    def absorb(self, rows: DataFrame, batch_id: int) -> None:
        self.sightings.append(_aggregate_by_payload(rows), mark=batch_id)
        existing_df = self.payloads.read_near(rows)
        new_df = rows.dropDuplicates(["text_key"]).join(existing_df, "text_key", "anti")
        self.payloads.append(new_df, mark=batch_id)

    def read(self) -> DataFrame:
        return _aggregate_by_payload(self.sightings.read()).drop("text_key")


class CommittedListings(StreamJob):
    """Buffers raw rows until their run is audited, then emits the rows of successful runs.

    A row and its run's audit record may arrive in either order. Only rows of unaudited runs stay
    buffered, whereas a stream-stream join would keep every row in state indefinitely. Buffered rows
    are written once, partitioned by micro-batch ID (`arrival`). A partition is read when one of its
    runs is audited and dropped once all of them are.

    Run status is resolved on a narrow projection of the micro-batch. Payloads go directly from the
    source to the target table, with one shuffle if there are too many runs to broadcast.
    """

    name = "committed-listings"
    writes_batches_down = False

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.verdicts = self._table(
            "run_verdicts",
            "pipeline_run_id string, succeeded boolean, committed_at timestamp",
        )
        self.waiting = self._table(
            "waiting_listings", f"{schemas.FLIGHTS_RAW}, arrival bigint", "arrival"
        )
        self.open_runs = self._table(
            "open_runs", "pipeline_run_id string, arrival bigint"
        )
        self.released = self._table(
            "committed_listings",
            f"{schemas.FLIGHTS_RAW}, committed_at timestamp, wait_seconds double",
        )

    def source(
        self, data_dir: str, max_files_per_batch: int | None = None
    ) -> DataFrame:
        """Union the raw and audit streams. Audit rows have a null `raw_id`."""
        raw_stream = read_stream(
            self.spark, data_dir, "flights_raw", max_files_per_batch
        )
        audit_stream = read_stream(
            self.spark, data_dir, "run_ledger", max_files_per_batch
        )
        return raw_stream.unionByName(audit_stream, allowMissingColumns=True)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            *(name for name in self.waiting.schema.names if name != "arrival"),
            (col("execution_status") == SUCCESS).alias("succeeded"),
            col("execution_end").alias("committed_at"),
        )

    def absorb(self, rows: DataFrame, batch_id: int) -> None:
        batch_runs = rows.select(
            *self.verdicts.schema.names, isnull("raw_id").alias("is_audit")
        )
        batch_runs = materialize(batch_runs.distinct(), self.spark)
        self.verdicts.append(batch_runs.filter("is_audit"), mark=batch_id)
        incoming_df = rows.filter("raw_id IS NOT NULL").withColumn(
            "arrival", lit(batch_id)
        )
        incoming_df = incoming_df.select(self.waiting.schema.names)
        run_key = ["pipeline_run_id"]
        join_keys = [*run_key, "arrival"]
        pending_runs = self.open_runs.read().union(
            batch_runs.filter("NOT is_audit").select(*run_key, lit(batch_id))
        )
        run_ids = pending_runs.select(run_key).distinct()
        audits = lookup(
            self.verdicts.read(), run_ids, run_key, spread_by="committed_at", how="semi"
        )
        statuses = materialize(
            pending_runs.join(audits.dropDuplicates(run_key), run_key, "left")
        )
        is_audited = isnotnull("succeeded")
        audited_runs = statuses.filter(is_audited)
        unaudited_runs = statuses.filter(~is_audited)

        # A partition also contains rows from runs already emitted, which must not be emitted again.
        ready_partitions = self.waiting.partitions_of(audited_runs)
        pending_df = self.waiting.read(ready_partitions).union(incoming_df)
        audited_df = lookup(
            pending_df, audited_runs, join_keys, spread_by="raw_id", how="inner"
        )
        wait_seconds = seconds_between("ingestion_timestamp", "committed_at")
        self.released.append(
            audited_df.filter("succeeded").withColumn("wait_seconds", wait_seconds),
            mark=batch_id,
        )
        # Write order matters: a replay must still find the state that the remaining writes need.
        candidates_df = prefilter_by_keys(incoming_df, unaudited_runs.select(run_key))
        buffered_df = lookup(
            candidates_df, audited_runs, join_keys, spread_by="raw_id", how="anti"
        )
        partitions_to_drop = set(ready_partitions) - set(
            self.waiting.partitions_of(unaudited_runs)
        )
        self.waiting.update(partitions_to_drop, lambda _: buffered_df, mark=batch_id)
        self.open_runs.replace(unaudited_runs, mark=batch_id)

    def read(self) -> DataFrame:
        return self.released.read()


def _aggregate_by_payload(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy("text_key", "payload_hash").agg(
        F.min(struct("first_seen", "first_raw_id"))["first_raw_id"].alias(
            "first_raw_id"
        ),
        F.sum("copies").alias("copies"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
