"""Validate API responses and extract their records."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count_distinct,
    expr,
    lit,
    posexplode,
    try_subtract,
    when,
)

from aeromart.functions.json_text import (
    json_integer,
    escape_lossy_values,
    unescape_lossy_values,
)
from aeromart.functions.keys import batch_id
from aeromart.functions.times import utc_date
from aeromart.operators.flatten import with_struct
from aeromart.operators.ordered import OrderedGroups
from aeromart.sources.scratch import materialize
from aeromart.sources.sizes import is_broadcastable

logger = logging.getLogger(__name__)

ENDPOINT = "/v1/flights"

# A record count mismatch is reported, but the records are still loaded.
LOADABLE_VERDICTS = ("ok", "mismatch")

_ENVELOPE_SCHEMA = (
    "struct<pagination: struct<count: variant, total: variant, offset: variant>,"
    " data: array<string>>"
)


def inspect_pages(pages: DataFrame) -> DataFrame:
    """Add each page's batch ID, `records`, declared and actual counts, and validation `verdict`.

    `unfetched` is the number of records available from the API after this page.
    """
    inspected = _parse_and_validate(pages, escape_lossy_values("body"))
    return inspected.withColumn("records", expr(unescape_lossy_values("records")))


def _parse_and_validate(pages: DataFrame, body_expr: str) -> DataFrame:
    count, total, offset = (
        f"page.pagination.{key}" for key in ("count", "total", "offset")
    )
    parsed = with_struct(pages, body_expr, _ENVELOPE_SCHEMA, "page").selectExpr(
        *pages.columns,
        "page IS NOT NULL AS is_object",
        f"{count} IS NOT NULL AS has_count",
        f"{json_integer(count)} AS declared_count",
        f"try_subtract({json_integer(total)}, {json_integer(offset)}) AS offered",
        "bigint(array_size(page.data)) AS actual_count",
        "page.data AS records",
    )
    actual_count = col("actual_count")
    remaining_count = try_subtract("offered", actual_count)
    verdict = (
        when(col("body").isNull(), "no_body")
        .when(~col("is_object"), "bad_json")
        .when(actual_count.isNull(), "no_data")
        .when(~col("has_count"), "no_count")
        .when(col("declared_count") == actual_count, "ok")
        .otherwise("mismatch")
    )
    derived_cols = {
        "batch_id": batch_id("fetched_at"),
        "unfetched": when(remaining_count < 0, 0).otherwise(remaining_count),
        "verdict": verdict,
    }
    return parsed.withColumns(derived_cols).drop("is_object", "has_count", "offered")


def is_loadable() -> Column:
    """Return whether an inspected page can be loaded."""
    return col("verdict").isin(*LOADABLE_VERDICTS)


def summarize_pages(pages: DataFrame) -> DataFrame:
    """Return one validation summary per page.

    Response bodies are dropped before deduplication to avoid shuffling them.
    """
    return _parse_and_validate(pages, "body").drop("body", "records").distinct()


def get_loadable_pages(pages: DataFrame) -> DataFrame:
    """Return the summaries of the pages that can be loaded."""
    return summarize_pages(pages).filter(is_loadable())


def log_rejected_pages(inspected: DataFrame) -> dict[str, int]:
    """Log a warning about pages that cannot be loaded, and return their counts by verdict."""
    verdicts = (
        inspected.filter(~is_loadable())
        .groupBy("verdict")
        .agg(count_distinct("page_id"))
    )
    counts = dict(verdicts.collect())
    if counts:
        logger.warning("Pages that give no records: %s", counts)
    return counts


def explode_records(inspected: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode loadable pages into one raw table row per record, keeping `passthrough_cols`.

    The full payload is preserved. `raw_id` is built from the page ID and record index, so it is
    stable across reloads.
    """
    records = inspected.filter(is_loadable()).select(
        "*", posexplode("records").alias("record_index", "raw_payload")
    )
    return records.select(
        "page_id",
        col("record_index").cast("long"),
        concat_ws("-", lit("page"), "page_id", "record_index").alias("raw_id"),
        "source_name",
        lit(ENDPOINT).alias("source_endpoint"),
        "batch_id",
        "pipeline_run_id",
        col("fetched_at").alias("ingestion_timestamp"),
        "raw_payload",
        utc_date("fetched_at").alias("batch_date"),
        *passthrough_cols,
    )


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate pages by `page_id`.

    If the duplicate IDs can be broadcast, only the bodies of those pages are shuffled.
    """
    duplicate_ids = materialize(
        pages.groupBy("page_id").count().filter("count > 1").drop("count")
    )
    if not is_broadcastable(duplicate_ids):
        return pages.dropDuplicates(["page_id"])
    unique, duplicates = (
        pages.join(broadcast(duplicate_ids), "page_id", how) for how in ("anti", "semi")
    )
    return unique.union(duplicates.dropDuplicates(["page_id"]))


def page_records(pages: DataFrame) -> DataFrame:
    """Deduplicate pages and return the raw rows of the loadable ones.

    Response bodies are parsed eagerly and only once, and rejected pages are logged.
    """
    inspected = materialize(inspect_pages(deduplicate_pages(pages)).drop("body"))
    log_rejected_pages(inspected)
    return explode_records(inspected)


def filter_pages_by_id(pages: DataFrame, page_ids: DataFrame) -> DataFrame:
    """Inner join pages to `page_ids`, keeping its other columns. Duplicates may remain."""
    if is_broadcastable(page_ids):
        return pages.join(broadcast(page_ids), "page_id")
    # Deduplicate map-side first, or the join would send all duplicates of a page to one task.
    return pages.dropDuplicates(["page_id"]).join(page_ids, "page_id")


def slice_records(pages: DataFrame, offset: int, limit: int) -> DataFrame:
    """Return up to `limit` records per source, starting at `offset`, indexed by `record_offset`.

    Offsets come from a running total of page sizes, so only pages in the slice are exploded.
    """
    sizes = get_loadable_pages(pages).select(
        "source_name", "fetched_at", "page_id", "actual_count"
    )
    ordered_pages = OrderedGroups.of(sizes, ["source_name"], ["fetched_at", "page_id"])
    page_offsets = (
        ordered_pages.with_running_total("page_end", col("actual_count"))
        .rows.withColumn("page_start", col("page_end") - col("actual_count"))
        .filter((col("page_end") > offset) & (col("page_start") < offset + limit))
        .select("page_id", "page_start")
    )
    slice_pages = filter_pages_by_id(pages, materialize(page_offsets)).dropDuplicates(
        ["page_id"]
    )
    return (
        explode_records(inspect_pages(slice_pages), "page_start")
        .withColumn("record_offset", col("page_start") + col("record_index"))
        .filter(col("record_offset").between(offset, offset + limit - 1))
        .drop("page_start")
    )
