"""Read API response files saved by a poller as rows of the pages table.

Each file holds one response, possibly multiline, at any depth under a directory named after its
source: `<folder>/<source name>/<any path>`. Its modification time is used as the fetch time. IDs are
derived from the path relative to `<folder>`, so a redelivered file maps to the same page.

Spark ignores files whose names start with a dot, so a poller should write to a dot-prefixed name
and rename the file once it is complete.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    element_at,
    explode,
    lit,
    regexp_replace,
    replace,
    split,
    timestamp_millis,
    url_decode,
    xxhash64,
)

from aeromart.functions.keys import hash_key
from aeromart.sources.files import Folder
from aeromart.sources.tables import stream_reader


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all page files under `folder`. Empty files left by failed fetches get a null body."""
    root = Folder(spark, folder)
    text_df = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    files = _with_file_metadata(text_df, root)
    # Spark lists empty files but reads no rows from them. The file list is already on the driver.
    input_files = spark.range(1).select(
        explode(split(lit(" ".join(text_df.inputFiles())), " "))
    )
    paths = input_files.filter("col != ''").select(
        _relative_path(root, col("col")).alias("path")
    )
    empty_paths = [path for (path,) in paths.join(files, "path", "anti").collect()]
    if empty_paths:
        path_mtimes = [(path, root.modified_millis(path)) for path in empty_paths]
        empty_files = spark.createDataFrame(path_mtimes, "path string, millis long")
        files = files.union(
            empty_files.select("path", timestamp_millis("millis"), lit(None))
        )
    return _as_pages(files, root)


def stream_page_files(
    spark: SparkSession, folder: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream the page files under `folder` as they arrive. Empty files are skipped."""
    root = Folder(spark, folder)
    reader = stream_reader(spark, max_files_per_batch)
    text_df = reader.text(folder, wholetext=True, recursiveFileLookup=True)
    return _as_pages(_with_file_metadata(text_df, root), root)


def _with_file_metadata(text_df: DataFrame, root: Folder) -> DataFrame:
    return text_df.select(
        _relative_path(root, col("_metadata.file_path")).alias("path"),
        col("_metadata.file_modification_time").alias("fetched_at"),
        col("value").alias("body"),
    )


def _relative_path(root: Folder, uri: Column) -> Column:
    encoded_path = regexp_replace(
        uri, rf"^[^/]*(//[^/]*)?(/[^/]+){{{root.depth()}}}/", ""
    )
    # A plus sign is literal in a URI, so escape it to stop url_decode from turning it into a space.
    return url_decode(replace(encoded_path, lit("+"), lit("%2B")))


def _as_pages(files: DataFrame, root: Folder) -> DataFrame:
    """Convert files to page rows. Files directly under `root` use its name as their source."""
    parts = concat(lit([root.path.rpartition("/")[2]]), split("path", "/", 2))
    source = element_at(parts, -2)
    name = element_at(parts, -1)
    return files.select(
        xxhash64(source, name).alias("page_id"),
        hash_key(source, name).alias("pipeline_run_id"),
        source.alias("source_name"),
        "fetched_at",
        lit(1).cast("long").alias("requests_made"),
        "body",
    )
