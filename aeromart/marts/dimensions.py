"""The airport, airline and aircraft dimensions.

The API returns inconsistent attributes for the same entity. Each dimension first extracts the
distinct attribute combinations (candidates) from the listings, then keeps one whole candidate row
per natural key.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    md5,
    struct,
    substring,
    when,
)

from aeromart.marts.staging import SIDES
from aeromart.operators.survivors import keep_first

AIRPORT_COLUMNS = ("airport_iata", "airport_icao", "airport_name", "timezone")
AIRLINE_COLUMNS = ("airline_iata", "airline_icao", "airline_name")
AIRCRAFT_COLUMNS = (
    "aircraft_icao24",
    "aircraft_registration",
    "aircraft_type_iata",
    "aircraft_type_icao",
)

OCCURRENCES_SCHEMA = "dimension string, description array<string>, mentions bigint"


def is_utc_offset(timezone: str) -> Column:
    """Check whether a time zone is a bare UTC offset such as '+8', which has no DST rules."""
    return substring(timezone, 1, 1).isin("+", "-")


def clean_timezone() -> Column:
    """Return `timezone`, or null if it is a UTC offset. Other values are not validated."""
    return when(~is_utc_offset("timezone"), col("timezone"))


def airline_code(prefix: str = "") -> Column:
    """Return an airline's IATA code, falling back to its ICAO code."""
    return coalesce(f"{prefix}airline_iata", f"{prefix}airline_icao")


def airport_occurrences(
    listings: DataFrame, columns: tuple[str, ...] = AIRPORT_COLUMNS
) -> DataFrame:
    """Unpivot departure and arrival airports in one pass, dropping those without an IATA code."""
    side_structs = ", ".join(
        "struct(" + ", ".join(f"{side}_{name} AS {name}" for name in columns) + ")"
        for side in SIDES
    )
    return listings.selectExpr(f"inline(array({side_structs}))").filter(
        "airport_iata IS NOT NULL"
    )


def airport_candidates(listings: DataFrame) -> DataFrame:
    """Count each distinct combination of airport attributes across departures and arrivals."""
    counts = airport_occurrences(listings).groupBy(*AIRPORT_COLUMNS).count()
    return counts.select(
        *AIRPORT_COLUMNS,
        clean_timezone().alias("clean_timezone"),
        col("count").alias("mentions"),
    )


def airline_candidates(listings: DataFrame) -> DataFrame:
    """Count each distinct combination of airline attributes as marketing and operating carrier.

    A marketing carrier needs an IATA or ICAO code; a codeshare operator needs an IATA code.
    """
    marketing_carrier = struct(*AIRLINE_COLUMNS, lit(True).alias("sells"))
    operating_carrier = struct(
        *(col(f"codeshare_{name}").alias(name) for name in AIRLINE_COLUMNS),
        lit(False).alias("sells"),
    )
    return (
        listings.select(inline(array(marketing_carrier, operating_carrier)))
        .filter("airline_iata IS NOT NULL OR (sells AND airline_icao IS NOT NULL)")
        .groupBy(*AIRLINE_COLUMNS)
        .agg(
            count_if("sells").alias("marketing_mentions"),
            count_if(~col("sells")).alias("operating_mentions"),
        )
    )


def aircraft_candidates(listings: DataFrame) -> DataFrame:
    """Count each distinct combination of aircraft attributes."""
    grouped = listings.filter("aircraft_icao24 IS NOT NULL").groupBy(*AIRCRAFT_COLUMNS)
    return grouped.agg(count("*").alias("mentions"))


@dataclass(frozen=True)
class Dimension:
    """Defines how an entity's staging view and dimension table are built from listings.

    `preference` ranks the candidates for each `code`, ascending with nulls last. Its first entry is
    the business rule; the rest are deterministic tiebreakers. `cleaning` is applied after
    deduplication. `mentions` is the SQL expression for a candidate's occurrence count.
    """

    table: str
    view: str
    key: str
    columns: tuple[str, ...]
    listing_columns: tuple[str, ...]
    candidates: Callable[[DataFrame], DataFrame]
    code: Callable[[], Column]
    preference: Callable[[], list[Column | str]]
    cleaning: Callable[[], dict[str, Column]] = dict
    mentions: str = "mentions"

    @property
    def schema(self) -> str:
        """The schema of the dimension table."""
        string_columns = ", ".join(
            f"{name} string" for name in (self.key, *self.columns)
        )
        return f"{string_columns}, updated_at timestamp"

    def winners(self, listings: DataFrame) -> DataFrame:
        """Build the staging view: the top-ranked candidate for each code, before cleaning."""
        return self._choose(self.candidates(listings).select(*self.columns))

    def build(self, listings: DataFrame, built_at: datetime) -> DataFrame:
        """Build the dimension table: cleaned staging rows with a surrogate key and build time."""
        return self._as_table(self.winners(listings), built_at)

    def from_mentions(self, counts: DataFrame, built_at: datetime) -> DataFrame:
        """Build the dimension table from the output of `count_occurrences`."""
        exprs = (
            f"description[{index}] AS {name}" for index, name in enumerate(self.columns)
        )
        candidates = counts.filter(col("dimension") == self.table).selectExpr(*exprs)
        return self._as_table(self._choose(candidates), built_at)

    def revise(
        self, existing: DataFrame, counts: DataFrame, built_at: datetime
    ) -> DataFrame:
        """Like `from_mentions`, but keep rows whose code no longer occurs, flagged as `vanished`.

        Unchanged rows keep their `updated_at`.
        """
        rebuilt = self.from_mentions(counts, built_at).withColumn(
            "vanished", lit(False)
        )
        versions = rebuilt.union(existing.withColumn("vanished", lit(True)))
        distinct_versions = versions.groupBy(self.key, *self.columns).agg(
            F.min("updated_at").alias("updated_at"), F.min("vanished").alias("vanished")
        )
        return keep_first(distinct_versions, [self.key], ["vanished"])

    def merge(
        self, existing: DataFrame, listings: DataFrame, built_at: datetime
    ) -> DataFrame:
        """Merge new listings into the existing dimension. Unchanged rows keep `updated_at`."""
        return self._choose(
            existing.unionByName(self.build(listings, built_at)), "updated_at"
        )

    def _as_table(self, deduplicated: DataFrame, built_at: datetime) -> DataFrame:
        return deduplicated.withColumns(self.cleaning()).select(
            md5(self.code()).alias(self.key),
            *self.columns,
            lit(built_at).alias("updated_at"),
        )

    def _choose(self, candidates: DataFrame, *tiebreakers: str) -> DataFrame:
        order = [
            asc_nulls_last(column) for column in (*self.preference(), *tiebreakers)
        ]
        return keep_first(candidates, [self.code()], order)


AIRPORT = Dimension(
    table="dim_airport",
    view="stg_airports",
    key="airport_key",
    columns=AIRPORT_COLUMNS,
    listing_columns=tuple(
        f"{side}_{name}" for side in SIDES for name in AIRPORT_COLUMNS
    ),
    candidates=airport_candidates,
    code=lambda: col("airport_iata"),
    preference=lambda: ["airport_name", clean_timezone(), "airport_icao", "timezone"],
    cleaning=lambda: {"timezone": clean_timezone()},
)

AIRLINE = Dimension(
    table="dim_airline",
    view="stg_airlines",
    key="airline_key",
    columns=AIRLINE_COLUMNS,
    listing_columns=(
        *AIRLINE_COLUMNS,
        *(f"codeshare_{name}" for name in AIRLINE_COLUMNS),
    ),
    candidates=airline_candidates,
    code=airline_code,
    preference=lambda: ["airline_name", "airline_iata", "airline_icao"],
    mentions="marketing_mentions + operating_mentions",
)

AIRCRAFT = Dimension(
    table="dim_aircraft",
    view="stg_aircraft",
    key="aircraft_key",
    columns=AIRCRAFT_COLUMNS,
    listing_columns=AIRCRAFT_COLUMNS,
    candidates=aircraft_candidates,
    code=lambda: col("aircraft_icao24"),
    preference=lambda: [
        "aircraft_registration",
        "aircraft_type_iata",
        "aircraft_type_icao",
    ],
)

DIMENSIONS = (AIRPORT, AIRLINE, AIRCRAFT)


def count_occurrences(listings: DataFrame) -> DataFrame:
    """Count how often each candidate of every dimension occurs in `listings`.

    Unlike deduplicated rows, counts can be decremented when listings are removed.
    """
    counts = (
        dimension.candidates(listings).selectExpr(
            f"'{dimension.table}' AS dimension",
            f"array({', '.join(dimension.columns)}) AS description",
            f"{dimension.mentions} AS mentions",
        )
        for dimension in DIMENSIONS
    )
    return reduce(DataFrame.unionByName, counts)


def update_occurrence_counts(
    existing: DataFrame, removed: DataFrame, added: DataFrame
) -> DataFrame:
    """Incrementally update the output of `count_occurrences` for removed and added listings."""
    decrements = count_occurrences(removed).withColumn("mentions", -col("mentions"))
    combined = existing.union(decrements).union(count_occurrences(added))
    totals = combined.groupBy("dimension", "description").agg(
        F.sum("mentions").alias("mentions")
    )
    return totals.filter("mentions > 0")
