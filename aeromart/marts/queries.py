"""Named queries that build the staging models, the star schema and physical flights.

Queries that write tables do so in `warehouse`, by default a new folder in the shared scratch space.
"""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, md5, struct, when

from aeromart.ingest import batches, pages
from aeromart.marts import calendar, dimensions, fact, physical
from aeromart.marts.dimensions import AIRCRAFT, AIRLINE, AIRPORT, Dimension
from aeromart.marts.inputs import (
    read_fact_rows,
    read_listings,
    read_materialized_listings,
)
from aeromart.marts.staging import LISTING_COLUMNS, stage_listings
from aeromart.marts.store import PRIMARY_KEYS, Marts, register_temp_views, mart_listings
from aeromart.sources.scratch import materialize, work_folder
from aeromart.sources.tables import read_table

MERGE_FROM = datetime(2026, 12, 15, tzinfo=UTC)


def stg_flights(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Flatten every raw record into 41 typed columns, also exposed as the view stg_flights."""
    raw = read_table(spark, data_dir, "flights_raw")
    listings = stage_listings(raw, strict=strict).selectExpr(*LISTING_COLUMNS)
    listings.createOrReplaceTempView("stg_flights")
    return listings


def codeshare_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each listing has a codeshare object, and whether any of its fields are set."""
    listings = read_listings(
        spark, data_dir, "is_codeshare", *physical.CODESHARE_COLUMNS
    )
    return listings.select(
        "raw_id", "is_codeshare", physical.has_codeshare().alias("has_codeshare")
    )


def airport_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct combinations of airport attributes, to expose API inconsistencies."""
    return dimensions.airport_candidates(
        read_listings(spark, data_dir, *AIRPORT.listing_columns)
    )


def airline_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct attribute combinations of marketing carriers and codeshare operators."""
    return dimensions.airline_candidates(
        read_listings(spark, data_dir, *AIRLINE.listing_columns)
    )


def stg_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one row per airport, without cleaning the time zone."""
    return AIRPORT.winners(read_listings(spark, data_dir, *AIRPORT.listing_columns))


def stg_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one row per airline code."""
    return AIRLINE.winners(read_listings(spark, data_dir, *AIRLINE.listing_columns))


def stg_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one row per aircraft."""
    return AIRCRAFT.winners(read_listings(spark, data_dir, *AIRCRAFT.listing_columns))


def dim_airport(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Write the airport dimension, built from all departure and arrival airports."""
    return _publish_dimension(AIRPORT, _marts(spark, warehouse), data_dir)


def dim_airline(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Write the airline dimension, built from marketing and operating carriers."""
    return _publish_dimension(AIRLINE, _marts(spark, warehouse), data_dir)


def dim_aircraft(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Write the aircraft dimension, built from the few listings that identify an aircraft."""
    return _publish_dimension(AIRCRAFT, _marts(spark, warehouse), data_dir)


def calendar_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fact rows for every day in the date dimension, to expose gaps in coverage."""
    counts = (
        read_fact_rows(spark, data_dir)
        .groupBy("date_key")
        .agg(count("*").alias("flights"))
    )
    return (
        calendar.build_calendar(spark)
        .join(counts, "date_key", "left")
        .fillna({"flights": 0})
    )


def flight_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which listing deduplication keeps for each date, flight code and route."""
    return read_fact_rows(spark, data_dir).select(
        *fact.GRAIN, "raw_id", "is_codeshare", "airline_iata", "ingestion_timestamp"
    )


def fact_flight(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Write the flight fact table, with keys resolved against freshly built dimensions."""
    marts = _marts(spark, warehouse)
    marts.rebuild(read_table(spark, data_dir, "flights_raw"))
    return marts.read()["fact_flight"]


def publish_marts(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the staging views and the star schema, and count the rows and keys of each model."""
    marts = _marts(spark, warehouse)
    views = marts.rebuild(read_table(spark, data_dir, "flights_raw"))

    def summarize_model(name: str, model: DataFrame) -> DataFrame:
        key = PRIMARY_KEYS.get(name)
        return model.agg(
            lit(name).alias("model_name"),
            lit("table" if key else "view").alias("materialization"),
            count("*").alias("row_count"),
            (count_distinct(key) if key else lit(None).cast("long")).alias(
                "distinct_keys"
            ),
        )

    models = {**views, **marts.read()}
    return reduce(
        DataFrame.unionByName, (summarize_model(*model) for model in models.items())
    )


def fact_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    merge_from: datetime = MERGE_FROM,
    warehouse: str | None = None,
) -> DataFrame:
    """Merge later loads into a fact table built from earlier ones, and report each row's action.

    The merge is applied twice to simulate a retry.
    """
    raw = read_table(spark, data_dir, "flights_raw")
    is_incremental = col("ingestion_timestamp") >= merge_from
    marts = _marts(spark, warehouse)
    marts.rebuild(raw.filter(~is_incremental))
    baseline = marts.fact.read().select(struct(*fact.GRAIN).alias("grain"), "raw_id")
    incoming = materialize(mart_listings(raw.filter(is_incremental)))
    marts.merge(incoming)
    marts.merge(incoming)
    action = (
        when(col("first_raw_id").isNull(), "inserted")
        .when(col("first_raw_id") == col("raw_id"), "unchanged")
        .otherwise("updated")
    )
    return (
        marts.fact.read()
        .withColumn("grain", struct(*fact.GRAIN))
        .join(baseline.withColumnRenamed("raw_id", "first_raw_id"), "grain", "left")
        .select(
            *fact.GRAIN,
            "raw_id",
            "flight_status",
            "airline_key",
            action.alias("merge_action"),
        )
    )


def fact_reload_changes(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Load the pending API pages' batches into the fact table, and list the changed flights."""
    raw = read_table(spark, data_dir, "flights_raw")
    pending_pages = read_table(spark, data_dir, "api_pages")
    marts = _marts(spark, warehouse)
    marts.rebuild(raw)
    load_plan = batches.plan_load(
        pending_pages, pages.get_loadable_pages(pending_pages)
    )
    return marts.reload(raw, load_plan)


def physical_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate codeshares and repeated polls to one row per physical flight."""
    listings = read_listings(
        spark, data_dir, *physical.IDENTITY_INPUTS, *physical.MEASURES
    )
    return physical.physical_flights(listings)


def publish_physical_flights(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Store physical flights with all their keys beside the marts, as fact_physical_flight."""
    marts = Marts(
        spark, warehouse or work_folder(spark, "marts"), physical_flights=True
    )
    marts.rebuild(read_table(spark, data_dir, "flights_raw"))
    register_temp_views(
        {"fact_physical_flight": marts.physical.read().drop(*physical.NATURAL_KEYS)}
    )
    return spark.sql("SELECT * FROM fact_physical_flight")


def operating_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operating and marketing airline of each physical flight."""
    listings = read_materialized_listings(
        spark, data_dir, *physical.IDENTITY_INPUTS, "airline_name"
    )
    airlines = materialize(AIRLINE.build(listings, datetime.now(UTC)))
    return physical.with_operating_airline(
        physical.winning_listings(listings), airlines
    ).select(
        "raw_id",
        "operating_carrier",
        "operating_airline_key",
        "operating_airline_name",
        md5(dimensions.airline_code()).alias("marketing_airline_key"),
    )


def _marts(spark: SparkSession, warehouse: str | None) -> Marts:
    return Marts(spark, warehouse or work_folder(spark, "marts"))


def _publish_dimension(dimension: Dimension, marts: Marts, data_dir: str) -> DataFrame:
    listings = read_listings(marts.spark, data_dir, *dimension.listing_columns)
    dimension.winners(listings).createOrReplaceTempView(dimension.view)
    table = marts.dimensions.tables[dimension.table]
    table.replace(dimension.build(listings, datetime.now(UTC)))
    return table.read()
