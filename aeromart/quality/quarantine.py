"""Quarantine invalid listings with their rejection reasons, and repair them where possible."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    desc,
    from_utc_timestamp,
    isnull,
    lower,
    trim,
    when,
)

from aeromart.functions.flights import ACCEPTED_STATUSES, arrives_before_departing
from aeromart.functions.times import after, utc_date
from aeromart.history.entities import resolve_airport_timezones
from aeromart.marts.dimensions import airport_occurrences
from aeromart.marts.staging import (
    LINEAGE_COLUMNS,
    LISTING_COLUMNS,
    LISTING_SCHEMA,
    SIDES,
    stage_listings,
)
from aeromart.operators.skew import lookup
from aeromart.operators.survivors import keep_first
from aeromart.sources.scratch import materialize
from aeromart.sources.stored import StoredTable

VALID = "valid"
MENDED = "mended"
REJECTED = "rejected"

_RAW_COLUMNS = (*LINEAGE_COLUMNS, "source_name", "source_endpoint", "raw_payload")
_SCHEMA = f"""{LISTING_SCHEMA},
    source_name string, source_endpoint string, raw_payload string, reasons string, standing string
"""


def with_rejection_reasons(listings: DataFrame) -> DataFrame:
    """Add `reasons`, a comma-separated list of failed validation rules (empty if valid)."""
    rules = {
        "missing_date": col("flight_date").isNull(),
        "missing_origin": col("departure_airport_iata").isNull(),
        "missing_destination": col("arrival_airport_iata").isNull(),
        "bad_status": ~col("flight_status").isin(*ACCEPTED_STATUSES),
        "arrival_before_departure": arrives_before_departing(),
    }
    failed_rules = (when(condition, name) for name, condition in rules.items())
    return listings.withColumn("reasons", concat_ws(",", *failed_rules))


def repair_rejects(rejects: DataFrame, listings: DataFrame) -> DataFrame:
    """Repair common data errors in `rejects`, using `listings` as reference data.

    A missing airport IATA code is imputed with the most frequent one for its ICAO code. A missing
    date is derived from the scheduled departure in the origin's time zone. A status is normalized
    if only its case or padding is wrong, and an arrival that is a day early is shifted by 24 hours.
    """
    code_pairs = airport_occurrences(
        listings, ("airport_iata", "airport_icao")
    ).dropna()
    pair_counts = code_pairs.groupBy("airport_icao", "airport_iata").count()
    iata_lookup = keep_first(
        pair_counts, ["airport_icao"], [desc("count"), "airport_iata"]
    ).drop("count")
    iata_lookup = materialize(iata_lookup)
    for side in SIDES:
        icao = f"{side}_airport_icao"
        iata = f"{side}_airport_iata"
        rejects = lookup(
            rejects, iata_lookup.toDF(icao, "usual"), [icao], spread_by="raw_id"
        )
        rejects = rejects.withColumn(iata, coalesce(iata, "usual")).drop("usual")

    origin = "departure_airport_iata"
    timezones = resolve_airport_timezones(listings).selectExpr(
        f"airport_iata AS {origin}", "timezone AS zone"
    )
    local_date = utc_date(from_utc_timestamp("departure_scheduled", col("zone")))
    normalized_status = lower(trim("flight_status"))
    shifted_arrival = after("arrival_scheduled", timedelta(hours=24))
    is_day_early = arrives_before_departing() & (
        shifted_arrival >= col("departure_scheduled")
    )
    corrections = {
        "flight_date": when(isnull("flight_date"), local_date),
        "flight_status": when(
            normalized_status.isin(*ACCEPTED_STATUSES), normalized_status
        ),
        "arrival_scheduled": when(is_day_early, shifted_arrival),
    }
    with_timezone = lookup(
        rejects, materialize(timezones), [origin], spread_by="raw_id"
    )
    repaired_columns = {
        name: coalesce(expr, name) for name, expr in corrections.items()
    }
    return with_timezone.withColumns(repaired_columns).drop("zone")


class Quarantine:
    """Stores every raw row as a listing, partitioned by `standing`: valid, mended or rejected.

    The partitions share one table, so one pass populates them and one write reclassifies a listing.
    """

    def __init__(self, spark: SparkSession, warehouse: str):
        self.table = StoredTable(
            spark, f"{warehouse}/screened_listings", _SCHEMA, "standing"
        )

    def valid(self) -> DataFrame:
        """Return the listings that pass validation, with repaired ones flagged as `mended`."""
        is_repaired = (col("standing") == MENDED).alias("mended")
        return self.table.read([VALID, MENDED]).select(*LISTING_COLUMNS, is_repaired)

    def rejects(self) -> DataFrame:
        """Return the quarantined raw rows, unmodified, with their rejection `reasons`."""
        return self.table.read([REJECTED]).select(*_RAW_COLUMNS, "reasons")

    def rebuild(self, raw: DataFrame) -> None:
        """Validate all of `raw` and overwrite the table, without a shuffle."""
        validated = with_rejection_reasons(stage_listings(raw))
        payload = when(col("reasons") != "", col("raw_payload"))
        classified = validated.withColumns(
            {"standing": _validation_status(VALID), "raw_payload": payload}
        )
        self.table.replace(classified)

    def repair(self) -> DataFrame:
        """Repair rejects, release those that now pass, and return all current and former rejects.

        Only original source values are used as reference data, so the repair is idempotent.
        """
        invalid_raw = self.table.read([MENDED, REJECTED]).select(
            *_RAW_COLUMNS, "standing"
        )
        originals = materialize(stage_listings(invalid_raw))
        reference = self.table.read([VALID]).unionByName(
            originals, allowMissingColumns=True
        )
        revalidated = with_rejection_reasons(
            repair_rejects(originals.filter(col("standing") == REJECTED), reference)
        )
        self.table.update(
            [REJECTED],
            lambda _: revalidated.withColumn("standing", _validation_status(MENDED)),
        )
        return self.table.read([MENDED, REJECTED])


def _validation_status(status_if_valid: str) -> Column:
    return when(col("reasons") == "", status_if_valid).otherwise(REJECTED)
