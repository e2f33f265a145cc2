"""Versioned Parquet tables with atomic writes.

Overwriting Parquet in place deletes the old rows before the new ones are committed, cannot empty a
partition, and breaks concurrent readers. Instead, each write goes to a new directory and is then
committed by a small version manifest that lists the table's directories:

    data/write=<id>/[<partition column>=<value>/[bucket=<number>/]]*.parquet
    versions/0000000007.json

Files are never deleted; `unused_folders` lists the directories a retention job can remove. Each
table supports only one writer at a time.
"""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import DateType, StructType

from aeromart.sources.files import Folder
from aeromart.sources.sizes import is_broadcastable, shuffle_partitions

NO_WATERMARK = -1

# Dates come from untrusted records. Dates outside this range go to the null partition, with the
# original value preserved in an overflow column.
PARTITIONED_DAYS = (date(2015, 1, 1), date(2044, 12, 31))

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_OVERFLOW = "_overflow_day"


class Version(NamedTuple):
    """Metadata for a table snapshot. Version 0 means the table has never been written."""

    schema: str
    partition_by: str | None
    number: int
    mark: int
    folders: list[str]
    bucket: str | None = None


class StoredTable:
    """A table with a declared schema, optionally partitioned by a column.

    `bucket` is a SQL expression for a small bucket number that subdivides each partition. It is
    fixed by the table's first write.

    Every write accepts an optional `mark`, an increasing high-water mark such as a micro-batch ID.
    It is committed with the data, and writes that do not advance it are skipped, which makes
    replays idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
        bucket: str | None = None,
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self.partition_by = partition_by
        self._by_day = (
            bool(partition_by) and self.schema[partition_by].dataType == DateType()
        )
        self._root = Folder(spark, path)
        self._seen = Version(
            " ".join(schema.split()), partition_by, 0, NO_WATERMARK, [], bucket
        )

    def version(self) -> Version:
        """Return the latest committed version. Skips the directory listing once one is cached."""
        latest = (
            self._seen
            if self._seen.number
            else _latest_version(self._root) or self._seen
        )
        while self._root.has(_version_file(latest.number + 1)):
            latest = _read_version(self._root, latest.number + 1)
        self._seen = latest
        return latest

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version().number > 0

    def partitions(self) -> list[str]:
        """List the non-empty partitions."""
        return sorted({_partition_of(folder) for folder in self.version().folders})

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """List the partitions that `rows` map to. `PARTITIONED_DAYS` bounds date partitions."""
        default = lit(_NULL_PARTITION)
        levels = (
            coalesce(value.cast("string"), default) for value in self._levels().values()
        )
        return [
            name
            for (name,) in rows.select(concat_ws("/", *levels)).distinct().collect()
        ]

    def read(
        self, partitions: Collection[object] | None = None, number: int | None = None
    ) -> DataFrame:
        """Read version `number` (the latest by default), optionally limited to `partitions`.

        The result is a snapshot and is unaffected by later writes.
        """
        folders = self._folders_in(number)
        if partitions is not None:
            requested = _partition_names(partitions)
            folders = {
                folder for folder in folders if _partition_of(folder) in requested
            }
        return self._scan(folders)

    def read_near(self, rows: DataFrame, number: int | None = None) -> DataFrame:
        """Read only the partitions that `rows` map to."""
        return self.read(self.partitions_of(rows) if self.exists() else [], number)

    def written_between(self, old: int, new: int | None = None) -> DataFrame:
        """Read the directories that are in version `new` but not in version `old`."""
        return self._scan(self._folders_in(new) - self._folders_in(old))

    def changes(
        self, old: int, new: int, key_cols: list[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Return the (deleted, inserted) rows between versions, reading only changed directories."""
        old_df = self.written_between(new, old)
        new_df = self.written_between(old, new)
        return old_df.join(new_df, key_cols, "anti"), new_df.join(
            old_df, key_cols, "anti"
        )

    def replace(self, rows: DataFrame, *, mark: int | None = None) -> None:
        """Overwrite the table with `rows`."""
        self._write(lambda: rows, lambda folder: False, mark)

    def start_over(self, rows: DataFrame, *, mark: int = NO_WATERMARK) -> None:
        """Unconditionally overwrite the table with `rows` and reset its high-water mark to `mark`."""
        self._commit(self.version()._replace(mark=mark, folders=[]), rows)

    def append(self, rows: DataFrame, *, mark: int | None = None) -> None:
        """Append `rows` without rewriting existing data."""
        self._write(lambda: rows, lambda folder: True, mark)

    def update(
        self,
        partitions: Collection[object],
        transform: Callable[[DataFrame], DataFrame],
        *,
        mark: int | None = None,
    ) -> None:
        """Overwrite `partitions` with the result of applying `transform` to their rows.

        Other partitions are not read; any output rows that belong to them are appended.
        """
        overwritten = _partition_names(partitions)
        self._write(
            lambda: transform(self.read(partitions)),
            lambda folder: _partition_of(folder) not in overwritten,
            mark,
        )

    def merge(
        self,
        rows: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        *,
        mark: int | None = None,
    ) -> None:
        """Upsert `rows` by applying `combine` to their union with the affected partitions.

        The partition column must be determined by the key that `combine` groups by. `rows` is
        evaluated twice.
        """
        rows = rows.selectExpr(self.schema.names)
        partitions = self.partitions_of(rows)
        self.update(
            partitions,
            lambda target_df: combine(target_df.unionByName(rows)),
            mark=mark,
        )

    def compact(self) -> None:
        """Compact data that appends have fragmented across multiple directories."""
        folders = self.version().folders
        if not self.partition_by:
            if len(folders) > 1:
                self.replace(self.read())
            return
        counts = Counter(map(_partition_of, folders))
        if fragmented := [
            partition for partition, count in counts.items() if count > 1
        ]:
            self.update(fragmented, lambda df: df)

    def unused_folders(self) -> list[str]:
        """List directories from failed or superseded writes, deletable once no job is using them."""
        active = set(self.version().folders)
        written = (
            name
            for write in self._root.names("data")
            for name in self._folders_of(write)
        )
        return [
            f"{self._root.path}/data/{name}" for name in written if name not in active
        ]

    def _folders_in(self, number: int | None) -> set[str]:
        if number is None:
            return set(self.version().folders)
        return set(_read_version(self._root, number).folders) if number else set()

    def _levels(self) -> dict[str, Column]:
        """Map each partition level's column name to the expression that computes its value."""
        value = col(self.partition_by)
        bucket = self.version().bucket
        if self._by_day:
            value = when(value.between(*PARTITIONED_DAYS), value)
        return {self.partition_by: value} | ({"bucket": expr(bucket)} if bucket else {})

    def _scan(self, folders: Collection[str]) -> DataFrame:
        if not folders:
            null_exprs = (f"NULL AS {name}" for name in self.schema.names)
            return self.spark.range(0).selectExpr(*null_exprs).limit(0).to(self.schema)
        base_path = f"{self._root.path}/data"
        partition_col = self.partition_by
        schema = StructType(list(self.schema)).add(_OVERFLOW, DateType())
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        df = reader.parquet(*(f"{base_path}/{name}" for name in sorted(folders)))
        if self._by_day and any(_NULL_PARTITION in folder for folder in folders):
            # Union two branches so that date filters still benefit from partition pruning.
            overflow = df.filter(isnull(partition_col)).withColumn(
                partition_col, col(_OVERFLOW)
            )
            df = df.filter(isnotnull(partition_col)).union(overflow)
        return df.selectExpr(self.schema.names)

    def _write(
        self,
        rows: Callable[[], DataFrame],
        should_retain: Callable[[str], bool],
        mark: int | None,
    ) -> None:
        current = self.version()
        if mark is None or mark > current.mark:
            base = current._replace(folders=[*filter(should_retain, current.folders)])
            self._commit(base if mark is None else base._replace(mark=mark), rows())

    def _commit(self, base: Version, rows: DataFrame) -> None:
        write = f"write=v{base.number + 1}-{uuid.uuid4().hex[:12]}"
        self._writer(rows).parquet(f"{self._root.path}/data/{write}")
        new = base._replace(
            number=base.number + 1, folders=base.folders + self._folders_of(write)
        )
        self._root.create_text(
            _version_file(new.number), json.dumps(new._asdict(), indent=1)
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        rows = rows.selectExpr(self.schema.names).to(self.schema)
        if not self.partition_by:
            return rows.write
        levels = self._levels()
        if not self._by_day:
            return rows.withColumns(levels).write.partitionBy(*levels)
        overflow = when(levels[self.partition_by].isNull(), col(self.partition_by))
        rows = rows.withColumns({_OVERFLOW: overflow, **levels})
        if is_broadcastable(rows):
            # Opening files dominates small writes, and rebalancing would leave it all to one task.
            rows = rows.repartition(shuffle_partitions(rows), *levels)
        else:
            # Rebalance to write one file per small partition and split large ones across tasks.
            rows = rows.hint("rebalance", *levels)
        return rows.write.partitionBy(*levels)

    def _folders_of(self, write: str) -> list[str]:
        if not self.partition_by:
            return [write]
        pattern = "/".join(["data", write, *(f"{level}=*" for level in self._levels())])
        return [folder.removeprefix("data/") for folder in self._root.matches(pattern)]


def stored_tables(spark: SparkSession, warehouse: str) -> dict[str, StoredTable]:
    """Return all committed tables in a warehouse directory, keyed by name."""
    tables = {}
    for name in Folder(spark, warehouse).names():
        path = f"{warehouse}/{name}"
        if version := _latest_version(Folder(spark, path)):
            tables[name] = StoredTable(
                spark, path, version.schema, version.partition_by
            )
    return tables


def _version_file(number: int) -> str:
    return f"versions/{number:010d}.json"


def _read_version(root: Folder, number: int) -> Version:
    return Version(**json.loads(root.read_text(_version_file(number))))


def _latest_version(root: Folder) -> Version | None:
    filename = root.last_name("versions")
    return (
        _read_version(root, int(filename.removesuffix(".json"))) if filename else None
    )


def _partition_names(values: Collection[object]) -> set[str]:
    return {_NULL_PARTITION if value is None else str(value) for value in values}


def _partition_of(folder: str) -> str:
    return "/".join(level.partition("=")[2] for level in folder.split("/")[1:])
