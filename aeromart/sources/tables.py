"""Read the input tables from a directory of Parquet exports or from a warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from aeromart.functions.keys import batch_date
from aeromart.sources import schemas
from aeromart.sources.files import Folder
from aeromart.sources.sizes import SHUFFLE_PARTITIONS
from aeromart.sources.stored import StoredTable

# Key columns used to diff raw rows between table versions.
RAW_KEY = ["raw_id", "pipeline_run_id"]

MIN_SOURCE_BUCKETS = 4
SHUFFLE_PARTITIONS_PER_BUCKET = 64


def stored_input(spark: SparkSession, warehouse: str, name: str) -> StoredTable:
    """Return the writable warehouse table for an input.

    Raw rows are partitioned by batch date and source bucket, the unit that a rerun rewrites.
    Partitioning by source and hour would leave only about a hundred rows per directory. The bucket
    count is set at table creation, using the session's shuffle partitions as a proxy for data size.
    """
    if name == "flights_raw":
        num_buckets = (
            int(spark.conf.get(SHUFFLE_PARTITIONS)) // SHUFFLE_PARTITIONS_PER_BUCKET
        )
        bucket = f"pmod(hash(source_name), {max(num_buckets, MIN_SOURCE_BUCKETS)})"
        return StoredTable(
            spark, f"{warehouse}/{name}", schemas.STORED_RAW, "batch_date", bucket
        )
    return StoredTable(spark, f"{warehouse}/{name}", schemas.INPUT_TABLES[name])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the stored table `<name>` in `data_dir`, falling back to the `<name>.parquet` export."""
    schema = StructType.fromDDL(schemas.INPUT_TABLES[name])
    if Folder(spark, data_dir).has(f"{name}/versions"):
        return stored_input(spark, data_dir, name).read().select(schema.names)
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


def import_table(
    spark: SparkSession, data_dir: str, warehouse: str, name: str
) -> StoredTable:
    """Copy an input table into the warehouse if it does not already exist there."""
    table = stored_input(spark, warehouse, name)
    if not table.exists():
        df = read_table(spark, data_dir, name)
        if name == "flights_raw":
            null_cols = dict.fromkeys(["page_id", "record_index"], lit(None))
            df = df.withColumns({**null_cols, "batch_date": batch_date("batch_id")})
        table.replace(df)
    return table


def stream_reader(
    spark: SparkSession, max_files_per_batch: int | None
) -> DataStreamReader:
    """Build a file stream reader, overriding the 7-day `maxFileAge` so old files are not skipped."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader


def read_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read the `<name>.parquet` export as a stream, picking up files added to that directory."""
    if not Folder(spark, data_dir).has(f"{name}.parquet"):
        raise FileNotFoundError(f"{data_dir}/{name}.parquet does not exist")
    reader = stream_reader(spark, max_files_per_batch).schema(
        schemas.INPUT_TABLES[name]
    )
    # The streaming file source rejects a single-file path, but accepts a glob that matches one.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
