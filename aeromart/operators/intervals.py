"""Count time interval overlaps without enumerating the overlapping pairs.

Times are epoch microseconds, and intervals are half-open: [start, end). Both operators bucket by
time and pre-aggregate equal timestamps before sorting. A bucket that is still too large for one
task is range-partitioned like any other skewed group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from aeromart.functions.times import floor_div
from aeromart.operators.ordered import OrderedGroups


def coverage_steps(
    intervals: DataFrame,
    keys: Sequence[str],
    weights: Mapping[str, Column],
    bucket_length: int,
) -> DataFrame:
    """Compute weighted coverage over time as a step function of non-empty `start`-`end` intervals.

    Returns one row per key, `bucket` and `instant` at which an interval starts or ends. Each weight
    column holds its sum over the intervals active at that instant and is constant for `duration`.
    `started` counts the intervals that start at the instant; `entered` also counts those carried
    over from the previous bucket.
    """
    step, instant = col("step"), col("instant")
    deltas = (
        _bucketed_endpoints(intervals, bucket_length)
        .groupBy(*keys, "bucket", "instant")
        .agg(
            count_if(instant == col("start")).alias("started"),
            count_if(step > 0).alias("entered"),
            *(
                F.sum(step * weight.cast("long")).alias(name)
                for name, weight in weights.items()
            ),
        )
    )
    groups = OrderedGroups.of(deltas, [*keys, "bucket"], ["instant"])
    for name in weights:
        groups = groups.with_running_total(name, col(name))
    duration = zeroifnull(col("next.instant") - instant).alias("duration")
    return groups.with_neighbours("instant").rows.select(*deltas.columns, duration)


def range_join_groups(
    df: DataFrame, keys: Sequence[str], attributes: Sequence[str], bucket_length: int
) -> OrderedGroups:
    """Turn the range join of points and intervals into groups, in n log n rows instead of n².

    A row with a null `end` is a point at `start`; the others are non-empty intervals. The result
    has the keys, `cell`, `is_point`, the attributes and a signed `weight`. Over all cells, the
    products of a point's and an interval's weights add up to 1 if the interval holds the point,
    and otherwise to 0. A count of pairs is therefore a sum of per-cell products. Each cell is
    ordered by the attributes, intervals first, so a running total can add a condition on them.

    An interval is the points before its end minus the points before its start. With instants
    replaced by their ranks, a point is before an edge exactly if, at the highest bit in which the
    ranks differ, the point has 0 and the edge has 1. That bit and those above it name the cell.
    """
    is_point, rank = col("is_point"), col("rank")
    intervals = df.withColumns(
        {"is_point": col("end").isNull(), "end": coalesce("end", col("start") + 1)}
    )
    events = (
        _bucketed_endpoints(intervals, bucket_length)
        .filter(~is_point | (col("step") > 0))
        .groupBy(*keys, "bucket", "instant", "is_point", *attributes)
        .agg(F.sum(when(is_point, 1).otherwise(-col("step"))).alias("weight"))
    )
    ranked = (
        OrderedGroups.of(events, [*keys, "bucket"], ["instant", *attributes])
        .with_series(["instant"])
        .with_columns(rank=col("series_number") - 1)
        .with_extreme("first_point", F.min, when(is_point, rank))
        .with_extreme("last_edge", F.max, when(~is_point, rank))
    )
    highest_bit = "length(bin(rank ^ if(is_point, last_edge, first_point))) - 1"
    cell_sql = "struct(bucket, bit, shiftright(rank, bit + 1) AS higher_bits) AS cell"
    cells = (
        ranked.rows.filter("if(is_point, rank < last_edge, rank > first_point)")
        .selectExpr("*", f"explode(sequence(0, {highest_bit})) AS bit")
        .filter("getbit(rank, bit) = if(is_point, 0, 1)")
        .selectExpr(*keys, cell_sql, "is_point", *attributes, "weight")
    )
    # Each cell belongs to one bucket, so it can only be skewed if that bucket was.
    make_groups = OrderedGroups.of if ranked.sliced else OrderedGroups
    return make_groups(cells, [*keys, "cell"], [*attributes, "is_point"])


def _bucketed_endpoints(intervals: DataFrame, bucket_length: int) -> DataFrame:
    """Split each `start`-`end` interval at bucket boundaries and emit each segment's endpoints.

    Adds `bucket`, `instant` and `step`, which is 1 at a segment's start and -1 at its end.
    """
    start, end = col("start"), col("end")
    buckets = sequence(
        floor_div(start, bucket_length), floor_div(end - 1, bucket_length)
    )
    bucket_start = col("bucket") * bucket_length
    endpoints = array(
        struct(greatest(start, bucket_start).alias("instant"), lit(1).alias("step")),
        struct(
            least(end, bucket_start + bucket_length).alias("instant"),
            lit(-1).alias("step"),
        ),
    )
    return intervals.withColumn("bucket", explode(buckets)).select(
        "*", inline(endpoints)
    )
