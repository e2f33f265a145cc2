"""Compare dimension rows between two snapshots of the star schema."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when, zeroifnull

from aeromart.marts.store import PRIMARY_KEYS

# The human-readable label column of each dimension.
LABEL_COLUMNS = {
    "dim_airport": "airport_name",
    "dim_airline": "airline_name",
    "dim_aircraft": "aircraft_registration",
    "dim_date": "season",
}

# A flight that returns to its origin counts as a single reference to that airport.
_DIMENSION_REFERENCES_SQL = """stack(5,
    'dim_airport', departure_airport_key,
    'dim_airport', nullif(arrival_airport_key, departure_airport_key),
    'dim_airline', airline_key,
    'dim_aircraft', aircraft_key,
    'dim_date', string(date_key)) AS (table_name, key_value)"""


def dimension_changes(
    old: Mapping[str, DataFrame], new: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each key in either snapshot with its change type, labels and fact count in `new`."""
    join_keys = ["table_name", "key_value"]
    change_type = (
        when(isnull("in_old"), "inserted")
        .when(isnull("in_new"), "deleted")
        .when(col("old_label").eqNullSafe(col("new_label")), "kept")
        .otherwise("relabelled")
    )
    return (
        _dimension_labels(old, "old")
        .join(_dimension_labels(new, "new"), join_keys, "full")
        .join(
            new["fact_flight"]
            .selectExpr(_DIMENSION_REFERENCES_SQL)
            .groupBy(join_keys)
            .count(),
            join_keys,
            "left",
        )
        .withColumns({"change_type": change_type, "fact_rows": zeroifnull("count")})
        .select(*join_keys, "change_type", "old_label", "new_label", "fact_rows")
    )


def _dimension_labels(marts: Mapping[str, DataFrame], snapshot: str) -> DataFrame:
    label_dfs = (
        marts[table].selectExpr(
            f"'{table}'", f"string({PRIMARY_KEYS[table]})", label_col, "true"
        )
        for table, label_col in LABEL_COLUMNS.items()
    )
    column_names = ("table_name", "key_value", f"{snapshot}_label", f"in_{snapshot}")
    return reduce(DataFrame.union, label_dfs).toDF(*column_names)
