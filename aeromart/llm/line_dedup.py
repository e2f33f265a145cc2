"""Remove boilerplate lines using an incremental index of line hashes.

The index consists of a few runs: Parquet folders, bucketed and sorted by hash. Each batch is
sort-merge anti-joined with the runs to find its new lines, then written as a level 0 run. A full
level is compacted into one run of the next, so a hash is rewritten a logarithmic number of times.
"""

import json
import string
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    length,
    lit,
    posexplode,
    size,
    split,
    struct,
    substr,
    when,
    xxhash64,
)

from aeromart.llm.text import ascii_lower, fingerprint, null_to_empty
from aeromart.operators.skew import lookup
from aeromart.sources.files import Folder
from aeromart.sources.scratch import materialize, work_folder
from aeromart.sources.sizes import shuffle_partitions

RUN_SCHEMA = "line binary, documents bigint, keeper bigint"


class LineIndex:
    """An index from each `line` hash to its document count (`documents`) and owner (`keeper`).

    The owner is the largest doc_id in the first batch that contained the line. A batch is committed
    by writing a small state file that lists its run, so a failed job leaves the index unchanged.
    `buckets` applies only to a new index. Folders of compacted runs are not deleted.
    """

    def __init__(
        self, spark: SparkSession, path: str, *, buckets: int, runs_per_level: int = 3
    ):
        if runs_per_level < 2:
            raise ValueError("a level must have room for at least two runs")
        self._spark = spark
        self._folder = Folder(spark, path)
        self._runs_per_level = runs_per_level
        self._state = {"buckets": buckets, "last_batch": -1, "levels": []}
        if latest := self._folder.last_name("states"):
            self._state = json.loads(self._folder.read_text(f"states/{latest}"))

    @property
    def levels(self) -> list[list[str]]:
        """The run names at each level, starting at level 0."""
        return [list(level) for level in self._state["levels"]]

    def add(self, batch_id: int, lines: DataFrame) -> None:
        """Index the `extract_line_keys` output for new documents.

        Does nothing unless `batch_id` is greater than that of the last committed batch.
        """
        if batch_id <= self._state["last_batch"]:
            return
        docs_by_line = lines.select("line", "doc_id").distinct().groupBy("line")
        batch_stats = docs_by_line.agg(
            count("*").alias("documents"), F.max("doc_id").alias("keeper")
        )
        scratch = work_folder(self._spark, "lines")
        batch_stats = self._read_run(self._write_run(batch_stats, scratch), scratch)
        counts = batch_stats.withColumn("keeper", lit(None))
        new_owners = self.unseen(batch_stats).withColumn("documents", lit(0))
        levels = self._compacted(self._write_run(self._merged([counts, new_owners])))
        state = {**self._state, "last_batch": batch_id, "levels": levels}
        self._folder.create_text(f"states/{batch_id:020}.json", json.dumps(state))
        self._state = state

    def unseen(self, lines: DataFrame) -> DataFrame:
        """Return rows whose `line` is not indexed. Runs are read by bucket, without a shuffle."""
        for run in self._runs():
            lines = lines.join(run.select("line").hint("merge"), "line", "anti")
        return lines

    def totals(self) -> DataFrame:
        """Return one row per line, aggregated over all runs: `line`, `documents` and `keeper`."""
        empty_run = self._spark.sql(
            "SELECT X'' AS line, 0L AS documents, 0L AS keeper LIMIT 0"
        )
        return self._merged([empty_run, *self._runs()])

    def _compacted(self, run_name: str) -> list[list[str]]:
        """Return the levels after adding a run to level 0 and compacting each full level."""
        levels = self.levels
        for level in levels:
            level.append(run_name)
            if len(level) < self._runs_per_level:
                return levels
            run_name = self._write_run(
                self._merged([self._read_run(name) for name in level])
            )
            level.clear()
        return [*levels, [run_name]]

    def _runs(self) -> list[DataFrame]:
        return [self._read_run(name) for level in self.levels for name in level]

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        """Merge runs by line. A line appears at most once per run, with a `keeper` in only one."""
        # Spark 4.1 incorrectly treats a union of bucketed scans as co-partitioned and would skip
        # the shuffle. A computed key hides the partitioning and forces the shuffle.
        rows = reduce(DataFrame.union, runs).withColumn("line", substr("line", lit(1)))
        by_line = rows.repartition(self._state["buckets"], "line").groupBy("line")
        return by_line.agg(
            F.sum("documents").alias("documents"), F.max("keeper").alias("keeper")
        )

    def _write_run(self, rows: DataFrame, folder: str | None = None) -> str:
        name = f"run_{uuid.uuid4().hex}"
        buckets = self._state["buckets"]
        rows = rows.withColumn("keeper", col("keeper").cast("long"))
        writer = (
            rows.repartition(buckets, "line")
            .write.bucketBy(buckets, "line")
            .sortBy("line")
        )
        writer.saveAsTable(
            name, format="parquet", path=f"{folder or self._folder.path}/{name}"
        )
        self._spark.sql(f"DROP TABLE {name}")
        return name

    def _read_run(self, name: str, folder: str | None = None) -> DataFrame:
        """Read a run via a short-lived external table, as bucketing requires a catalog entry."""
        table = f"run_{uuid.uuid4().hex}"
        location = f"{folder or self._folder.path}/{name}"
        self._spark.sql(
            f"CREATE TABLE {table} ({RUN_SCHEMA}) USING parquet CLUSTERED BY (line) "
            f"SORTED BY (line) INTO {self._state['buckets']} BUCKETS LOCATION {location!r}"
        )
        run = self._spark.table(table)
        self._spark.sql(f"DROP TABLE {table}")
        return run


def dedup_lines(
    docs: DataFrame, *, min_chars: int = 40, min_documents: int = 5, batches: int = 3
) -> DataFrame:
    """Drop lines shared by at least `min_documents` documents from all but the largest doc_id.

    `docs` (doc_id, text) is added to a new index in `batches` ranges of descending doc_id; the
    batch count does not affect the result. See `extract_line_keys` for how lines are compared and
    `drop_lines` for the output. Rows with the same doc_id count as one document, and a null doc_id
    sorts lowest.
    """
    spark = docs.sparkSession
    lines = materialize(extract_line_keys(docs, min_chars))
    index = LineIndex(
        spark, work_folder(spark, "lines"), buckets=shuffle_partitions(docs)
    )
    boundaries = lines.approxQuantile(
        "doc_id", [i / batches for i in range(batches)], 0.01
    )[1:]
    batch_expr = sum(
        (when(col("doc_id") > boundary, 0).otherwise(1) for boundary in boundaries),
        lit(0),
    )
    for batch_id in range(len(boundaries) + 1):
        index.add(batch_id, lines.filter(batch_expr == batch_id))
    return drop_lines(docs, lines, index, min_documents)


def extract_line_keys(docs: DataFrame, min_chars: int = 40) -> DataFrame:
    """Return doc_id, `version`, `number` and `line` for each line eligible for deduplication.

    Text is split on line feeds. A line's key is its text with ASCII whitespace trimmed and ASCII
    letters lowercased, and must have at least `min_chars` code points. `line` is the key's hash.
    `version` distinguishes different texts with the same doc_id.
    """
    texts = docs.select(
        "doc_id",
        xxhash64(null_to_empty()).alias("version"),
        null_to_empty().alias("text"),
    )
    exploded = posexplode(split("text", "\n")).alias("number", "line")
    stripped = btrim("line", lit(string.whitespace))
    long_lines = texts.select("doc_id", "version", exploded).filter(
        length(stripped) >= min_chars
    )
    return long_lines.withColumn("line", fingerprint(ascii_lower(stripped)))


def drop_lines(
    docs: DataFrame, lines: DataFrame, index: LineIndex, min_documents: int = 5
) -> DataFrame:
    """Return doc_id, the remaining `text`, the original `n_lines` and `n_dropped` per `docs` row.

    `lines` is the `extract_line_keys` output for `docs`. Lines indexed in at least `min_documents`
    documents are dropped from all but their `keeper`. Null or empty text counts as one empty line.
    """
    common_lines = materialize(index.totals().filter(col("documents") >= min_documents))
    duplicates = lookup(lines, common_lines, ["line"], spread_by="doc_id", how="inner")
    by_text = duplicates.filter("NOT doc_id <=> keeper").groupBy(
        expr("(doc_id, version) AS key")
    )
    lines_to_drop = materialize(by_text.agg(collect_set("number").alias("dropped")))

    key = struct("doc_id", xxhash64(null_to_empty()).alias("version"))
    texts = docs.select(key.alias("key"), null_to_empty().alias("text")).join(
        lines_to_drop, "key", "left"
    )
    split_docs = texts.select(
        "key.doc_id",
        split("text", "\n").alias("lines"),
        coalesce("dropped", array()).alias("dropped"),
    )
    remaining_lines_sql = "transform(array_except(sequence(0, size(lines) - 1), dropped), number -> lines[number])"
    return split_docs.select(
        "doc_id",
        array_join(expr(remaining_lines_sql), "\n").alias("text"),
        size("lines").cast("long").alias("n_lines"),
        size("dropped").cast("long").alias("n_dropped"),
    )
