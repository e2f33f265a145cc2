"""Readers for report inputs, based on the raw table in a data directory.

Each reader takes the listing columns that the report needs in addition to the reader's own. Other
fields are not parsed, and parsing is skipped if the warehouse has up-to-date staged listings.
"""

from pyspark.sql import DataFrame, SparkSession

from aeromart.marts import fact, physical
from aeromart.marts.staged import StagedListings
from aeromart.marts.staging import stage_listings
from aeromart.marts.store import Marts
from aeromart.sources.files import Folder
from aeromart.sources.scratch import materialize
from aeromart.sources.tables import read_table, stored_input


def read_listings(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read every raw row as a listing with at least `columns`, or all columns if none are given."""
    staged = StagedListings(spark, data_dir)
    if staged.is_current():
        return staged.table.read()
    return stage_listings(read_table(spark, data_dir, "flights_raw"), columns or None)


def read_materialized_listings(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Like `read_listings`, but eagerly materialized, for reports that scan the listings twice."""
    listings = read_listings(spark, data_dir, *columns)
    return materialize(
        listings.select("raw_id", "ingestion_timestamp", *dict.fromkeys(columns))
    )


def read_fact_rows(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read listings deduplicated to the fact table's grain, without dimension keys."""
    return fact.current_flights(
        read_listings(spark, data_dir, *fact.DEDUP_INPUTS, *columns)
    )


def read_flights(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read one row per physical flight: its natural key, plus its listing's raw_id and `columns`.

    If the warehouse has an up-to-date mart with these columns, scan it without parsing or shuffling.
    """
    output_columns = list(dict.fromkeys(["raw_id", *physical.IDENTITY, *columns]))
    if Folder(spark, data_dir).has(f"{physical.MART}/versions"):
        marts = Marts(spark, data_dir)
        raw = stored_input(spark, data_dir, "flights_raw")
        if marts.shows(raw) and set(output_columns) <= set(marts.physical.schema.names):
            return marts.physical.read().select(output_columns)
    listings = read_listings(spark, data_dir, *physical.IDENTITY_INPUTS, *columns)
    return physical.winning_listings(listings).select(output_columns)
