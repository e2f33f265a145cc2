"""Detect skewed keys and mitigate join skew with salting."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
    xxhash64,
)

from aeromart.sources.sizes import is_broadcastable, shuffle_partitions

# Keys with fewer rows than this threshold are not worth salting.
HOT_ROWS_SETTING = "spark.aeromart.minHotGroupRows"
DEFAULT_HOT_ROWS = 100_000

# Salt buckets hash to arbitrary partitions, so balancing the load takes several per task.
SALTS_PER_TASK = 32


@dataclass(frozen=True)
class HotGroups:
    """Skewed key groups. `loads` maps each key hash to the number of tasks its rows would fill."""

    key_hash: Column
    loads: dict[int, float]

    def contain_row(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return self.key_hash.isin(list(self.loads))

    def salts(self) -> Column:
        """Return the salt bucket count for a row's key; in total at most SALTS_PER_TASK per task."""
        salt_counts = [
            math.floor(load * SALTS_PER_TASK) for load in self.loads.values()
        ]
        salts_by_hash = map_from_arrays(lit(list(self.loads)), lit(salt_counts))
        return when(self.contain_row(), salts_by_hash[self.key_hash]).otherwise(1)


def find_hot_groups(
    rows: DataFrame, keys: Sequence[str], counts: str | None = None
) -> HotGroups | None:
    """Return the key groups larger than the average shuffle partition, or None if there are none.

    There are always fewer such groups than shuffle partitions, which bounds the driver collect.
    `counts` names a column of pre-aggregated row counts.
    """
    key_hash = xxhash64(*keys)
    num_partitions = shuffle_partitions(rows)
    min_rows = int(rows.sparkSession.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))
    count_expr = F.sum(counts) if counts else count("*")
    group_sizes = rows.groupBy(key_hash.alias("group")).agg(count_expr.alias("size"))
    # Small groups only contribute to the total, so each task pre-aggregates them under a null key.
    candidate = when(col("size") > min_rows, col("group")).alias("candidate")
    candidates = group_sizes.groupBy(candidate).agg(F.sum("size").alias("size"))
    with_total = candidates.rollup("candidate").agg(F.sum("size").alias("size"))
    largest = with_total.orderBy(desc("size")).limit(num_partitions + 2).collect()
    avg_size = max((size for _, size in largest), default=0) / num_partitions
    loads = {
        group: size / avg_size
        for group, size in largest
        if group is not None and size > avg_size
    }
    return HotGroups(key_hash, loads) if loads else None


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: str,
    how: str = "left",
    counts: str | None = None,
) -> DataFrame:
    """Join `rows` to a lookup `table` with unique keys, using a left, inner, semi or anti join.

    The table is broadcast if it fits the session's broadcast threshold. Otherwise it is shuffled,
    and hot keys (including null) are salted on the `spread_by` column. Detecting hot keys takes an
    extra scan of `rows`, unless `counts` names a column of `table` with the row count per key.
    """
    if is_broadcastable(table):
        return rows.join(broadcast(table), list(keys), how)
    if counts:
        return _salted_join(
            rows, keys, find_hot_groups(table, keys, counts), spread_by, how, table
        )
    return make_salted_joiner(rows, keys, spread_by=spread_by, how=how)(table)


def make_salted_joiner(
    rows: DataFrame, keys: Sequence[str], *, spread_by: str, how: str = "inner"
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins `rows` to any table with unique keys, salting hot keys.

    Hot keys are detected once, so a loop can join a new table per iteration without an extra scan.
    """
    hot = None if is_broadcastable(rows) else find_hot_groups(rows, keys)
    return partial(_salted_join, rows, keys, hot, spread_by, how)


def _salted_join(
    rows: DataFrame,
    keys: Sequence[str],
    hot: HotGroups | None,
    spread_by: str,
    how: str,
    table: DataFrame,
) -> DataFrame:
    if hot is None:
        return rows.join(table, list(keys), how)
    salted = rows.withColumn("_salt", pmod(F.hash(spread_by), hot.salts()))
    replicated = table.withColumn("_salt", explode(sequence(lit(0), hot.salts() - 1)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")
