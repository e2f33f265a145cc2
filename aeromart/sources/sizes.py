"""Helpers for estimating the size of a job before it runs."""

from pyspark.sql import DataFrame

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def shuffle_partitions(df: DataFrame) -> int:
    """Return the configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))


def is_broadcastable(df: DataFrame) -> bool:
    """Whether all the files behind `rows` fit within `spark.sql.autoBroadcastJoinThreshold`.

    This adds up measured sizes. It does not trust a guess at what filters and aggregations leave,
    so a small result of a large input counts as small only once it has been written down.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return sum(int(str(size)) for size in sizes) <= threshold
