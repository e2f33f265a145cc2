"""Match listings with a malformed identity to the physical flights they describe.

Unmatched, such a listing is missing from the reports or counted as a separate flight. Matching uses
the fields that can still be trusted: first all of them exactly, then with a tolerance on the
departure time, and then with each field omitted in turn. This also detects well-formed but wrong
values: a flight with few listings that differs in one field from a flight with many more.

Flights are grouped and aggregated by blocking key, which avoids a pairwise join of listings and
candidates. Most flights match no relevant key and most listings are valid, so both are prefiltered
before the shuffle.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    datediff,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    md5,
    min_by,
    nullif,
    posexplode,
    regexp_replace,
    struct,
    to_json,
    trim,
    upper,
    when,
    xxhash64,
    zeroifnull,
)

from aeromart.functions.times import MINUTE, period_number, utc_date
from aeromart.marts import physical
from aeromart.marts.fact import flight_identifier
from aeromart.operators.screen import prefilter_by_keys
from aeromart.operators.skew import lookup
from aeromart.operators.survivors import keep_first
from aeromart.sources.scratch import materialize

INPUTS = (
    *physical.IDENTITY_INPUTS,
    "flight_iata",
    "flight_icao",
    "departure_scheduled",
)

# A match requires a time field and at least this many service fields.
MIN_SERVICE_MATCH_FIELDS = 2

# Departures in the same or an adjacent slot of this length may be the same flight, rescheduled.
SLOT_DURATION = 15 * MINUTE

# A well-formed identity is only corrected to a flight with at least this many times its listings.
SUPPORT_RATIO = 3

_SERVICE_MATCH_FIELDS = ("carrier", "number", "leaves", "reaches")
_MATCH_FIELDS = (*_SERVICE_MATCH_FIELDS, "departs", "slot", "day")

# Blocking rules in priority order: (time field, omitted field, defect reported when a well-formed
# identity matches another flight under the rule). Omitting the flight number requires an exact
# departure time, since a carrier can serve a route twice in half an hour.
_BLOCKING_RULES = (
    ("departs", None, "wrong_date"),
    ("slot", None, "wrong_date"),
    ("day", None, None),
    ("departs", "number", "wrong_number"),
    ("slot", "carrier", "wrong_carrier"),
    ("slot", "leaves", "wrong_airport"),
    ("slot", "reaches", "wrong_airport"),
)

_IDENTITY_DEFECTS = {
    "missing_date": "flight_date IS NULL",
    "wrong_date": "flight_date IS NOT NULL AND day IS NULL",
    "missing_carrier": "carrier IS NULL",
    "missing_number": "number IS NULL",
    "misspelled_code": "carrier != operating_carrier OR number != operating_number",
    "missing_airport": "leaves IS NULL OR reaches IS NULL",
    "misspelled_airport": "leaves != origin OR reaches != destination",
}
_CODE_DEFECTS = {
    "missing_flight_code": "lacks_flight_code",
    "wrong_flight_code": "code_disagrees",
}


def match_listings(listings: DataFrame) -> DataFrame:
    """Return one row per defective listing, with its `defects` and best matching flight.

    Among multiple `candidates`, the one with the most listings is chosen, and `confidence` is its
    share of all the candidates' listings. The flight columns are null if there is no candidate,
    which usually means that the flight was observed only once.
    """
    validated = _with_defects(
        _with_carrier(materialize(_extract_match_fields(listings)))
    )
    # Listings with the same well-formed identity share a lookup id; all others get their own. The
    # id includes the departure date, as a wrong date can be that of a daily service's next flight.
    identity_hash = md5(to_json(struct(*physical.IDENTITY, utc_date("departs"))))
    lookup_id = when(col("is_sound"), identity_hash).otherwise(col("raw_id"))
    validated = materialize(validated.withColumn("asker", lookup_id))
    flights = materialize(_with_slot(_get_well_formed_flights(validated)))
    malformed = _with_slot(validated.filter("NOT is_sound")).withColumn(
        "listings", lit(0)
    )
    lookups = materialize(
        _build_lookups(malformed).unionByName(_prefilter_lookups(flights))
    )

    candidates = prefilter_by_keys(
        _index_by_blocking_key(flights, lookups), lookups.select("digest")
    ).groupBy("search")
    best_by_key = candidates.agg(
        min_by("flight", struct(-col("listings"), "flight.raw_id")).alias("flight"),
        count_distinct("flight.raw_id").alias("candidates"),
        F.max("listings").alias("support"),
        (F.max("listings") / F.sum("listings")).alias("confidence"),
    )
    matches = lookup(
        lookups, materialize(best_by_key), ["search"], spread_by="asker", how="inner"
    )
    supported = matches.filter(col("support") >= SUPPORT_RATIO * col("own"))
    supported = materialize(
        supported.select("asker", "tier", "flight", "candidates", "confidence")
    )
    defective_ids = validated.filter("defects != ''").select("asker")
    flagged_ids = materialize(defective_ids.union(supported.select("asker")).distinct())
    self_matches = flights.selectExpr(
        "asker", "flight", "1L AS candidates", "1D AS confidence"
    )
    all_matches = supported.unionByName(
        prefilter_by_keys(self_matches, flagged_ids), allowMissingColumns=True
    )
    best_matches = keep_first(all_matches, ["asker"], [asc_nulls_last("tier")])
    joined = lookup(
        prefilter_by_keys(validated, flagged_ids),
        best_matches,
        ["asker"],
        spread_by="raw_id",
    )

    _, omitted_field, rule_defect = (
        lit(list(column))[col("tier")] for column in zip(*_BLOCKING_RULES)
    )
    inferred_defect = when(col("is_sound") | omitted_field.isNotNull(), rule_defect)
    return joined.select(
        "raw_id",
        concat_ws(",", nullif("defects", lit("")), inferred_defect).alias("defects"),
        col("flight.raw_id").alias("flight_raw_id"),
        *(f"flight.{name}" for name in physical.IDENTITY),
        zeroifnull("candidates").alias("candidates"),
        "confidence",
    ).filter("defects != ''")


def _extract_match_fields(listings: DataFrame) -> DataFrame:
    """Select each listing's raw identity and its normalized match fields."""

    def normalize(column: Column | str) -> Column:
        return nullif(upper(trim(column)), lit(""))

    def operator_code(system: str) -> Column:
        return normalize(
            expr(f"if(has_codeshare, codeshare_airline_{system}, airline_{system})")
        )

    def has_code_mismatch(system: str) -> Column:
        """Check if the flight code differs from airline code plus number, ignoring zero padding."""
        composed = concat(normalize(f"airline_{system}"), normalize("flight_number"))
        codes = (normalize(f"flight_{system}"), composed)
        actual, expected = (regexp_replace(code, r"\s|(?<!\d)0+", "") for code in codes)
        return actual != expected

    # The flight date is local, so it can differ from the UTC departure date by at most one day.
    date_diff_days = F.abs(datediff("flight_date", utc_date("departure_scheduled")))
    return physical.with_operating_carrier(listings).select(
        "raw_id",
        "ingestion_timestamp",
        "has_codeshare",
        "flight_date",
        "operating_carrier",
        "operating_number",
        col("departure_airport_iata").alias("origin"),
        col("arrival_airport_iata").alias("destination"),
        normalize(flight_identifier()).isNull().alias("lacks_flight_code"),
        coalesce(has_code_mismatch("icao"), has_code_mismatch("iata")).alias(
            "code_disagrees"
        ),
        operator_code("iata").alias("iata"),
        operator_code("icao").alias("icao"),
        normalize("operating_number").alias("number"),
        normalize("departure_airport_iata").alias("leaves"),
        normalize("arrival_airport_iata").alias("reaches"),
        col("departure_scheduled").alias("departs"),
        when(zeroifnull(date_diff_days) <= 1, col("flight_date")).alias("day"),
    )


def _with_carrier(listings: DataFrame) -> DataFrame:
    """Add `carrier`: the IATA code, or else the ICAO code if it never appears with an IATA code."""
    icao_with_iata = (
        listings.dropna(subset=["iata", "icao"])
        .selectExpr("icao", "true AS has_iata")
        .distinct()
    )
    joined = lookup(listings, materialize(icao_with_iata), ["icao"], spread_by="raw_id")
    return joined.withColumn(
        "carrier", expr("coalesce(iata, if(has_iata, NULL, icao))")
    )


def _with_defects(listings: DataFrame) -> DataFrame:
    """Add `defects` (names of failed checks) and `is_sound` (physical identity is well formed)."""
    checks = _IDENTITY_DEFECTS | _CODE_DEFECTS
    defects_sql = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in checks.items()
    )
    return listings.selectExpr(
        "*",
        f"concat_ws(',', {defects_sql}) AS defects",
        f"({' OR '.join(_IDENTITY_DEFECTS.values())}) IS NOT TRUE AS is_sound",
    )


def _with_slot(rows: DataFrame) -> DataFrame:
    return rows.withColumn("slot", period_number("departs", SLOT_DURATION))


def _blocking_keys() -> Column:
    """Return one key per rule in `_BLOCKING_RULES`, or null where too few fields are present.

    A rule that omits a field applies only if all service fields are present.
    """
    non_null_count = sum(
        col(name).isNotNull().cast("int") for name in _SERVICE_MATCH_FIELDS
    )

    def build_key(time_field: str, omitted_field: str | None) -> Column:
        key_fields = {time_field, *_SERVICE_MATCH_FIELDS} - {omitted_field}
        columns = (
            when(lit(name in key_fields), col(name)).alias(name)
            for name in _MATCH_FIELDS
        )
        has_enough_fields = non_null_count >= (
            len(_SERVICE_MATCH_FIELDS) if omitted_field else MIN_SERVICE_MATCH_FIELDS
        )
        # Fall back to the day only when the departure time is missing.
        has_usable_time = isnotnull(time_field) & (
            isnull("departs") if time_field == "day" else lit(True)
        )
        return when(has_enough_fields & has_usable_time, struct(*columns))

    return array(
        *(
            build_key(time_field, omitted_field)
            for time_field, omitted_field, _ in _BLOCKING_RULES
        )
    )


def _build_lookups(records: DataFrame) -> DataFrame:
    """Explode each record into one row per blocking key (`search`).

    Rows include the rule index (`tier`), key hash (`digest`) and record's listing count (`own`).
    """
    listing_count = col("listings").alias("own")
    keys = posexplode(_blocking_keys())
    lookups = records.select("asker", listing_count, keys.alias("tier", "search"))
    return lookups.filter("search IS NOT NULL").withColumn("digest", xxhash64("search"))


def _prefilter_lookups(flights: DataFrame) -> DataFrame:
    """Build lookups for well-formed identities, pruning most that have no better-supported match.

    Only key hashes are shuffled. A hash collision can only cause false positives.
    """
    lookups = _build_lookups(flights)
    candidates = _index_by_blocking_key(
        flights.filter(col("listings") >= SUPPORT_RATIO), lookups
    )
    counts = lookups.selectExpr("digest", "own", "NULL AS listings")
    counts = counts.union(candidates.selectExpr("digest", "NULL", "listings"))
    meets_support_ratio = F.max("listings") >= SUPPORT_RATIO * F.min("own")
    support_by_hash = counts.groupBy("digest").agg(
        meets_support_ratio.alias("outnumbered")
    )
    return prefilter_by_keys(
        lookups, materialize(support_by_hash.filter("outnumbered").select("digest"))
    )


def _get_well_formed_flights(validated: DataFrame) -> DataFrame:
    """Return the match fields, listing count and physical flight per well-formed lookup id."""
    grouped = validated.filter("is_sound").groupBy(
        "asker", *physical.IDENTITY, *_SERVICE_MATCH_FIELDS, "day"
    )
    canonical_id = F.min("first").over(Window.partitionBy(*physical.IDENTITY))["raw_id"]
    return grouped.agg(
        F.min(struct(*physical.preference())).alias("first"),
        min_by("departs", struct(*physical.preference())).alias("departs"),
        count("*").alias("listings"),
    ).withColumn("flight", struct(canonical_id.alias("raw_id"), *physical.IDENTITY))


def _index_by_blocking_key(flights: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return one row per flight and blocking key, for the field combinations used in `lookups`."""
    # Only 33 field combinations can form a key, which bounds the collect to the driver.
    used_masks = lookups.select(
        *(isnotnull(f"search.{name}") for name in _MATCH_FIELDS)
    ).distinct()
    combinations = lit([list(row) for row in used_masks.collect()]).cast(
        "array<array<boolean>>"
    )
    mask = col("uses")
    has_required_fields = reduce(
        and_, (~mask[i] | isnotnull(name) for i, name in enumerate(_MATCH_FIELDS))
    )
    key = struct(
        *(when(mask[i], col(name)).alias(name) for i, name in enumerate(_MATCH_FIELDS))
    )
    slots = f"if(uses[{_MATCH_FIELDS.index('slot')}], array(slot - 1, slot, slot + 1), array(slot))"
    return (
        flights.withColumn("uses", explode(combinations))
        .filter(has_required_fields)
        .withColumn("slot", explode(expr(slots)))
        .select(
            "flight", "listings", key.alias("search"), xxhash64(key).alias("digest")
        )
    )
