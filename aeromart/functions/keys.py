"""Batch IDs and surrogate keys. All are deterministic, so retries produce the same values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    date_format,
    dayofmonth,
    lit,
    lpad,
    md5,
    month,
    regexp_extract,
    try_to_date,
    year,
)

from aeromart.functions.times import utc_date, utc_hour


def batch_id(started_at: Column | str) -> Column:
    """Build the hourly batch ID from a run's start time: batch_YYYYMMDD_HH in UTC."""
    day = date_format(utc_date(started_at), "yyyyMMdd")
    hour = lpad(utc_hour(started_at).cast("string"), 2, "0")
    return concat_ws("_", lit("batch"), day, hour)


def batch_date(batch_id_col: Column | str) -> Column:
    """Extract the date from a batch ID; null if the ID does not match the expected format."""
    return try_to_date(regexp_extract(batch_id_col, r"^batch_(\d{8})_", 1), "yyyyMMdd")


def date_key(date_col: Column | str) -> Column:
    """Convert a date to a YYYYMMDD integer key."""
    return (
        year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)
    ).cast("long")


def hash_key(*columns: Column | str) -> Column:
    """Return the MD5 hash of the columns joined by '|', treating nulls as empty strings."""
    return md5(concat_ws("|", *(coalesce(column, lit("")) for column in columns)))
