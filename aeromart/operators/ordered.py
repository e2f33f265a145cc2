"""Skew-tolerant lag/lead, running totals and gaps-and-islands over ordered groups of any size.

A window function processes each group in one task. To avoid that, skewed groups are first
range-partitioned into consecutive slices. Windows run per slice, and one summary row per slice
propagates values across slice boundaries. Other groups, and inputs without skew, use a plain
window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lag,
    lead,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from aeromart.operators.skew import find_hot_groups
from aeromart.sources.scratch import materialize
from aeromart.sources.sizes import is_broadcastable, shuffle_partitions


@dataclass(frozen=True)
class OrderedGroups:
    """`rows` grouped by `keys` and sorted ascending by `order`. Each method adds columns to `rows`.

    Rows that tie on `order` must be interchangeable.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    sliced: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *,
        stored: bool = False,
    ) -> Self:
        """Detect and range-partition skewed groups. Set `stored` if `df` is cheap to reread."""
        if not stored:
            if is_broadcastable(df):
                return cls(df, keys, order)
            df = materialize(df)
        hot_groups = find_hot_groups(df, keys)
        if hot_groups is None:
            return cls(df, keys, order)
        skewed = df.filter(hot_groups.contain_row())
        unskewed = df.filter(~hot_groups.contain_row())
        # Range boundaries are nondeterministic across evaluations, so materialize the slices.
        partitioned = skewed.repartitionByRange(shuffle_partitions(df), *keys, *order)
        slices = materialize(partitioned.withColumn("_slice", spark_partition_id()))
        return cls(
            slices.unionByName(unskewed, allowMissingColumns=True),
            keys,
            order,
            sliced=True,
        )

    def with_columns(self, **columns: Column) -> Self:
        """Add columns that depend only on the current row."""
        return replace(self, rows=self.rows.withColumns(columns))

    def with_neighbours(self, *columns: str) -> Self:
        """Add lag and lead structs of `columns` as `previous` and `next`, null at group bounds."""
        values = struct(*columns)
        sort_key = struct(*self.order)
        window = self._within_slice()
        df = self.rows.withColumns(
            {"previous": lag(values).over(window), "next": lead(values).over(window)}
        )
        if self.sliced:
            summary_window = self._across_slices()
            df = self._join_slice_summary(
                df,
                lag(max_by(values, sort_key)).over(summary_window).alias("_before"),
                lead(min_by(values, sort_key)).over(summary_window).alias("_after"),
            )
            neighbours = {
                "previous": coalesce("previous", "_before"),
                "next": coalesce("next", "_after"),
            }
            df = df.withColumns(neighbours).drop("_before", "_after")
        return replace(self, rows=df)

    def with_running_total(self, name: str, amount: Column) -> Self:
        """Add the cumulative sum of a non-null integer or boolean, including the current row."""
        total = F.sum(amount.cast("long"))
        window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        df = self.rows.withColumn(name, total.over(window))
        if self.sliced:
            preceding_slices = self._across_slices().rowsBetween(
                Window.unboundedPreceding, -1
            )
            df = self._join_slice_summary(
                df, F.sum(total).over(preceding_slices).alias("_before")
            )
            df = df.withColumn(name, col(name) + zeroifnull("_before")).drop("_before")
        return replace(self, rows=df)

    def with_extreme(
        self, name: str, agg_func: Callable[[Column], Column], value: Column
    ) -> Self:
        """Add the `F.min` or `F.max` of `value` over the whole group."""
        frame = (Window.unboundedPreceding, Window.unboundedFollowing)
        slice_agg = agg_func(value).over(self._within_slice().rowsBetween(*frame))
        df = self.rows.withColumn(name, slice_agg)
        if self.sliced:
            group_agg = agg_func(agg_func(value)).over(
                self._across_slices().rowsBetween(*frame)
            )
            df = self._join_slice_summary(df, group_agg.alias("_overall"))
            df = df.withColumn(name, coalesce("_overall", name)).drop("_overall")
        return replace(self, rows=df)

    def with_series(self, state_cols: Sequence[str], *extra_cols: str) -> Self:
        """Number the runs of consecutive rows with equal `state_cols`, using null-safe equality.

        Adds a 1-based `series_number` and the flags `opens_series` and `closes_series`. The
        `previous` and `next` structs contain `state_cols` and `extra_cols`.
        """

        def differs_from(neighbour: str) -> Column:
            same_state = " AND ".join(
                f"{neighbour}.{column} <=> {column}" for column in state_cols
            )
            return expr(f"{neighbour} IS NULL OR NOT ({same_state})")

        return (
            self.with_neighbours(*state_cols, *extra_cols)
            .with_columns(
                opens_series=differs_from("previous"),
                closes_series=differs_from("next"),
            )
            .with_running_total("series_number", col("opens_series"))
        )

    def _within_slice(self) -> WindowSpec:
        keys = [*self.keys, "_slice"] if self.sliced else self.keys
        return Window.partitionBy(*keys).orderBy(*self.order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy("_group").orderBy("_slice")

    def _join_slice_summary(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        # Skewed groups and range boundaries are each bounded by the shuffle partition count, so the
        # broadcast summary has at most twice that many rows. A struct key makes the join null-safe.
        group_key = struct(*self.keys)
        slices = self.rows.filter(col("_slice").isNotNull()).withColumn(
            "_group", group_key
        )
        summary = slices.groupBy("_group", "_slice").agg(*aggregates)
        joined = df.withColumn("_group", group_key).join(
            broadcast(summary), ["_group", "_slice"], "left"
        )
        return joined.drop("_group")


def versions(
    groups: OrderedGroups, state_cols: Sequence[str], *measures: Column
) -> DataFrame:
    """Build an SCD Type 2 table: one row per run of equal `state_cols`, aggregating `measures`.

    The first order column is the timestamp. A version is valid from its first row's timestamp
    until the next version starts; the latest version has a null `valid_to`.
    """
    time_col = groups.order[0]
    return (
        groups.with_series(state_cols, time_col)
        .rows.groupBy(
            *groups.keys, col("series_number").alias("version_number"), *state_cols
        )
        .agg(
            F.min(time_col).alias("valid_from"),
            F.max(when(col("closes_series"), col(f"next.{time_col}"))).alias(
                "valid_to"
            ),
            *measures,
        )
    )
