"""The date dimension."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    date_add,
    dayname,
    dayofmonth,
    dayofweek,
    lit,
    month,
    monthname,
    quarter,
    weekday,
    weekofyear,
    year,
)

from aeromart.functions.keys import date_key

FIRST_DAY = date(2024, 1, 1)
LAST_DAY = date(2026, 12, 31)

# Northern Hemisphere meteorological seasons: three months each, starting in December.
SEASONS = ("Winter", "Spring", "Summer", "Autumn")

SCHEMA = """
    date_key bigint, full_date date, year bigint, quarter bigint, month_number bigint,
    month_name string, week_of_year bigint, day_of_month bigint, day_of_week_number bigint,
    day_of_week_name string, is_weekend boolean, season string
"""


def build_calendar(
    spark: SparkSession, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Return one row per day from `first` to `last`, in order. Uses ISO weeks; Sunday is day 0."""
    day = col("full_date")
    season_index = (month(day) % 12 / 3).cast("int")
    offsets = spark.range((last - first).days + 1, numPartitions=1)
    days = offsets.select(
        date_add(lit(first), col("id").cast("int")).alias("full_date")
    )
    return days.select(
        date_key(day).alias("date_key"),
        day,
        year(day).cast("long").alias("year"),
        quarter(day).cast("long").alias("quarter"),
        month(day).cast("long").alias("month_number"),
        monthname(day).alias("month_name"),
        weekofyear(day).cast("long").alias("week_of_year"),
        dayofmonth(day).cast("long").alias("day_of_month"),
        (dayofweek(day) - 1).cast("long").alias("day_of_week_number"),
        dayname(day).alias("day_of_week_name"),
        (weekday(day) >= 5).alias("is_weekend"),
        lit(list(SEASONS))[season_index].alias("season"),
    )


def with_calendar(df: DataFrame, *attributes: str) -> DataFrame:
    """Add calendar attributes for `flight_date`; they are null for dates outside the calendar."""
    dim_date = build_calendar(df.sparkSession).select(
        col("full_date").alias("flight_date"), *attributes
    )
    # Safe to broadcast: the calendar covers three years regardless of input size.
    return df.join(broadcast(dim_date), "flight_date", "left")
