"""Declarative data quality checks for the star schema. A check passes if it has no violations."""

from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, when

from aeromart.functions.flights import ACCEPTED_STATUSES
from aeromart.marts.fact import flight_identifier
from aeromart.marts.physical import with_operating_carrier
from aeromart.marts.store import PRIMARY_KEYS

ROUTE_KEYS = ("departure_airport_key", "arrival_airport_key")

REPORT_SCHEMA = """
    table_name string, column_name string, check_name string, failures bigint, passed boolean
"""

Tables = Mapping[str, DataFrame]


def duplicate_groups(
    df: DataFrame, keys: Sequence[str], count_column: str
) -> DataFrame:
    """Return the duplicate combinations of `keys` with their counts, treating nulls as equal."""
    key_counts = df.groupBy(*keys).agg(count("*").alias(count_column))
    return key_counts.filter(col(count_column) > 1)


def duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the duplicate non-null values of `column` with their `occurrences`."""
    return duplicate_groups(df.filter(col(column).isNotNull()), [column], "occurrences")


def null_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null value in `columns`, naming the column in `column_name`."""
    name_exprs = ", ".join(
        f"if({column} IS NULL, '{column}', NULL)" for column in columns
    )
    incomplete = df.filter(" OR ".join(f"{column} IS NULL" for column in columns))
    return incomplete.selectExpr(
        "*", f"explode(array_compact(array({name_exprs}))) AS column_name"
    )


def orphan_rows(df: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """Return rows whose non-null foreign key `column` is missing from that column of `parent`."""
    return df.filter(col(column).isNotNull()).join(
        parent.select(column), column, "anti"
    )


def unaccepted_values(
    df: DataFrame, column: str, accepted: Collection[str]
) -> DataFrame:
    """Return the non-null values that are not in `accepted`, with their `occurrences`."""
    invalid_rows = df.filter(~col(column).isin(*accepted))
    return invalid_rows.groupBy(column).agg(count("*").alias("occurrences"))


def duplicate_grain(fact: DataFrame) -> DataFrame:
    """Return duplicates at the fact table's grain: date, flight code and route."""
    with_id = fact.withColumn("flight_identifier", flight_identifier())
    return duplicate_groups(
        with_id, ["date_key", "flight_identifier", *ROUTE_KEYS], "duplicate_count"
    )


def codeshare_duplicates(fact_listings: DataFrame) -> DataFrame:
    """Return physical flights that appear in the fact table under multiple flight codes.

    `duplicate_grain` misses these because it compares marketing flight codes.
    """
    flight_keys = ["date_key", "operating_carrier", "operating_number", *ROUTE_KEYS]
    identified = with_operating_carrier(fact_listings).filter("lone_raw_id IS NULL")
    return duplicate_groups(identified, flight_keys, "duplicate_count")


@dataclass(frozen=True)
class Check:
    """A data quality rule for one table column, with a function that returns its violations.

    The remaining fields express the rule declaratively so that checks can share a scan. Among rows
    matching the SQL predicate `suspect`, a result of the SQL expression `value` fails if it occurs
    more than `allowed` times and is not a primary key of the `parent` table. Violations are counted
    per row if `counts_rows` is set, and per distinct value otherwise.
    """

    table: str
    column: str
    name: str
    violations: Callable[[Tables], DataFrame]
    suspect: str
    value: str
    allowed: int = 0
    parent: str | None = None
    counts_rows: bool = False

    @property
    def label(self) -> str:
        """The unique identifier of this check."""
        return f"{self.table}.{self.column}.{self.name}"


def unique(table: str, column: str) -> Check:
    """Build a check that the non-null values of `column` are unique."""

    def find_violations(tables: Tables) -> DataFrame:
        return duplicate_values(tables[table], column)

    return Check(
        table,
        column,
        "unique",
        find_violations,
        f"{column} IS NOT NULL",
        column,
        allowed=1,
    )


def not_null(table: str, column: str) -> Check:
    """Build a check that `column` contains no nulls."""

    def find_violations(tables: Tables) -> DataFrame:
        return null_columns(tables[table], [column])

    predicate = f"{column} IS NULL"
    return Check(
        table, column, "not_null", find_violations, predicate, column, counts_rows=True
    )


def relationship(table: str, column: str, parent: str) -> Check:
    """Build a referential integrity check from `column` to the primary key of `parent`."""

    def find_violations(tables: Tables) -> DataFrame:
        parent_keys = tables[parent].selectExpr(f"{PRIMARY_KEYS[parent]} AS {column}")
        return orphan_rows(tables[table], column, parent_keys)

    rule = {"suspect": f"{column} IS NOT NULL", "value": column, "parent": parent}
    return Check(
        table, column, "relationships", find_violations, **rule, counts_rows=True
    )


def accepted_values(table: str, column: str, accepted: Collection[str]) -> Check:
    """Build a check that every non-null value of `column` is in `accepted`."""

    def find_violations(tables: Tables) -> DataFrame:
        return unaccepted_values(tables[table], column, accepted)

    predicate = f"{column} NOT IN ({', '.join(map(repr, accepted))})"
    return Check(table, column, "accepted_values", find_violations, predicate, column)


def unique_grain(table: str) -> Check:
    """Build a check that rows are unique by date, flight code and route."""

    def find_violations(tables: Tables) -> DataFrame:
        return duplicate_grain(tables[table])

    key_exprs = ", ".join(
        f"coalesce(string({key}), '')" for key in ("date_key", *ROUTE_KEYS)
    )
    grain = f"concat_ws('|', {key_exprs}, coalesce(flight_icao, flight_iata))"
    return Check(
        table, "*", "duplicate_grain", find_violations, "true", grain, allowed=1
    )


MART_CHECKS = (
    *(
        rule(table, key)
        for table, key in PRIMARY_KEYS.items()
        for rule in (unique, not_null)
    ),
    not_null("dim_airport", "airport_iata"),
    *(not_null("fact_flight", column) for column in ("date_key", *ROUTE_KEYS)),
    relationship("fact_flight", "date_key", "dim_date"),
    accepted_values("fact_flight", "flight_status", ACCEPTED_STATUSES),
    unique_grain("fact_flight"),
)

# The build guarantees these additional constraints, but writes that bypass it can violate them.
AUDIT_CHECKS = (
    *MART_CHECKS,
    *(relationship("fact_flight", column, "dim_airport") for column in ROUTE_KEYS),
    relationship("fact_flight", "airline_key", "dim_airline"),
    relationship("fact_flight", "aircraft_key", "dim_aircraft"),
)


def run_checks(tables: Tables, checks: Sequence[Check] = MART_CHECKS) -> DataFrame:
    """Return one row per check with its violation count, scanning each table once."""
    violations = _find_violations(tables, checks)
    failures = when(
        _check_attribute(checks, "counts_rows"), col("occurrences")
    ).otherwise(1)
    zero_counts = violations.sparkSession.range(
        len(checks), numPartitions=1
    ).selectExpr("int(id)", "0L")
    by_check = (
        violations.select("number", failures.alias("failures"))
        .union(zero_counts)
        .groupBy("number")
    )
    return by_check.agg(F.sum("failures").alias("failures")).select(
        *_check_name_columns(checks), "failures", (col("failures") == 0).alias("passed")
    )


def failing_values(tables: Tables, checks: Sequence[Check] = AUDIT_CHECKS) -> DataFrame:
    """Return each check's failing values as strings in `bad_value`, with their `occurrences`."""
    return _find_violations(tables, checks).select(
        *_check_name_columns(checks), "bad_value", "occurrences"
    )


def _find_violations(tables: Tables, checks: Sequence[Check]) -> DataFrame:
    """Find failing values, matching candidates against parent keys in a single aggregation."""
    exprs_by_table = defaultdict(list)
    for index, check in enumerate(checks):
        format_struct = f"struct({index} AS number, string({{}}) AS bad_value, {{}} AS excuses)".format
        exprs_by_table[check.table].append(
            f"if({check.suspect}, {format_struct(check.value, False)}, NULL)"
        )
        if check.parent:
            exprs_by_table[check.parent].append(
                format_struct(PRIMARY_KEYS[check.parent], True)
            )
    scans = (
        tables[table]
        .selectExpr(f"inline(array({', '.join(exprs)}))")
        .filter("number IS NOT NULL")
        for table, exprs in exprs_by_table.items()
    )
    return (
        reduce(DataFrame.unionByName, scans)
        .groupBy("number", "bad_value")
        .agg(count("*").alias("occurrences"), bool_or("excuses").alias("excused"))
        .filter(
            ~col("excused") & (col("occurrences") > _check_attribute(checks, "allowed"))
        )
    )


def _check_attribute(checks: Sequence[Check], field: str) -> Column:
    values = ", ".join(repr(getattr(check, field)) for check in checks)
    return expr(f"array({values})[number]")


def _check_name_columns(checks: Sequence[Check]) -> list[Column]:
    aliases = {"table": "table_name", "column": "column_name", "name": "check_name"}
    return [
        _check_attribute(checks, field).alias(alias) for field, alias in aliases.items()
    ]


def duplicate_primary_keys(tables: Tables) -> DataFrame:
    """Return the duplicate primary key values in each mart, using a single shuffle."""
    key_dfs = (
        tables[table].selectExpr(
            f"'{table}' AS table_name",
            f"'{key}' AS column_name",
            f"string({key}) AS key_value",
        )
        for table, key in PRIMARY_KEYS.items()
    )
    non_null_keys = reduce(DataFrame.unionByName, key_dfs).filter(
        "key_value IS NOT NULL"
    )
    return duplicate_groups(non_null_keys, non_null_keys.columns, "occurrences")
