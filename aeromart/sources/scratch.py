"""Store intermediate results in the cluster's shared directory so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from aeromart.session import is_local
from aeromart.sources.files import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Where that is unset, a local session gets a temporary folder. A cluster does not, because
    its executors would each see a different one.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(sc.master):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="aeromart-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def work_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared scratch directory that lasts until the application or scope ends."""
    temp_dir = TemporaryFolder(spark, shared_folder(spark), f"aeromart-{purpose}")
    if (scope := _scratch_scope.get()) is not None:
        scope.callback(temp_dir.remove)
    return temp_dir.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this block's scratch directories on exit, so long-running jobs do not leak storage."""
    with ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `rows` to temporary Parquet and read them back, using the `spark` session if given.

    This gives downstream jobs column pruning and the planner accurate size statistics.
    """
    spark = spark or rows.sparkSession
    path = f"{work_folder(spark, 'rows')}/table"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Write `rows` to a reliable checkpoint. Use this when consumers always read every column."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()
