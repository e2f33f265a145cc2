"""Airport, airline and aircraft details derived from all listings but absent from dimensions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    expr,
    inline,
    lit,
    struct,
    upper,
    when,
    zeroifnull,
)

from aeromart.marts.dimensions import airport_occurrences
from aeromart.operators.graph import connected_components
from aeromart.operators.ordered import OrderedGroups, versions
from aeromart.operators.skew import lookup

TIMEZONE_INPUTS = (
    "departure_airport_iata",
    "departure_timezone",
    "arrival_airport_iata",
    "arrival_timezone",
)
CODE_INPUTS = (
    "airline_iata",
    "airline_icao",
    "codeshare_airline_iata",
    "codeshare_airline_icao",
)
REGISTRATION_INPUTS = (
    "aircraft_icao24",
    "departure_scheduled",
    "aircraft_registration",
)


def build_registration_history(listings_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each aircraft's registration, ordered by departure time."""
    observations_df = (
        listings_df.dropna(subset=list(REGISTRATION_INPUTS))
        .withColumn("aircraft_icao24", upper("aircraft_icao24"))
        .groupBy(*REGISTRATION_INPUTS)
        .count()
    )
    aircraft_groups = OrderedGroups.of(
        observations_df,
        ["aircraft_icao24"],
        ["departure_scheduled", "aircraft_registration"],
    )
    return versions(
        aircraft_groups, ["aircraft_registration"], F.sum("count").alias("listings")
    )


def resolve_airport_timezones(listings_df: DataFrame) -> DataFrame:
    """Return each airport's most frequent IANA time zone, breaking ties lexicographically."""
    occurrences_df = airport_occurrences(listings_df, ("airport_iata", "timezone"))
    counts_df = occurrences_df.groupBy("airport_iata", "timezone").count()
    candidates_df = counts_df.withColumn(
        "votes", when(_is_iana_timezone(), col("count"))
    )
    sort_key = when(col("votes").isNotNull(), struct(-col("votes"), "timezone"))
    return candidates_df.groupBy("airport_iata").agg(
        F.min(sort_key)["timezone"].alias("timezone"),
        zeroifnull(F.max("votes")).alias("votes"),
        count("votes").alias("usable_zones"),
        F.sum("count").alias("mentions"),
    )


def group_airline_codes(listings_df: DataFrame) -> DataFrame:
    """Group airline codes into families: connected components of co-occurring IATA/ICAO codes."""

    def normalize_code(column: str, code_system: str) -> Column:
        return when(col(column) != "", concat(lit(f"{code_system}:"), upper(column)))

    def build_edge(prefix: str) -> Column:
        iata = normalize_code(f"{prefix}airline_iata", "IATA")
        icao = normalize_code(f"{prefix}airline_icao", "ICAO")
        return struct(
            coalesce(iata, icao).alias("source"), coalesce(icao, iata).alias("target")
        )

    edges_df = listings_df.select(
        inline(array(build_edge(""), build_edge("codeshare_")))
    ).dropna()
    components_df = connected_components(edges_df).toDF("airline_code", "family_code")
    sizes_df = components_df.groupBy("family_code").agg(count("*").alias("family_size"))
    return lookup(
        components_df, sizes_df, ["family_code"], spread_by="airline_code"
    ).select("airline_code", "family_code", "family_size")


def _is_iana_timezone() -> Column:
    """Check whether `timezone` is an Area/Location zone ID that Spark supports.

    The JVM also accepts zones under SystemV/, which are not IANA names.
    """
    return expr(
        "timezone LIKE '%/%' AND timezone NOT LIKE 'SystemV/%'"
        " AND try_make_timestamp(2000, 1, 1, 0, 0, 0, timezone) IS NOT NULL"
    )
