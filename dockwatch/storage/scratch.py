"""Working space in the shared folder named by ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from dockwatch.storage.filesystem import OwnedFolder
from dockwatch.storage.tables import create_table, session_setting

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the shared folder accessible to all executors.

    It must be configured except in local mode, which falls back to a temporary folder that is
    deleted when the application exits.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    temp_dir = Path(tempfile.gettempdir(), f"dockwatch-{uuid.uuid4().hex}")
    sc.setCheckpointDir(OwnedFolder(spark, f"file://{temp_dir}").path)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> OwnedFolder:
    """Create an empty folder, deleted when its :func:`scratch_scope` or the application exits."""
    name = f"dockwatch-{purpose}-{uuid.uuid4().hex}"
    folder = OwnedFolder(spark, f"{shared_folder(spark).rstrip('/')}/{name}")
    if scope := _SCOPE.get():
        scope.callback(folder.remove)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders this thread creates in the block on exit, even after an error.

    Results needed afterwards must be written to a folder created outside the block.
    """
    with ExitStack() as scope:
        scope.callback(_SCOPE.reset, _SCOPE.set(scope))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the rows to the shared folder, so they survive executor loss."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return rows.checkpoint()


def write_scratch_table(rows: DataFrame, purpose: str) -> DataFrame:
    """Write rows to the shared folder and read them back, so they survive executor loss.

    Unlike a checkpoint, the table is compressed, supports column pruning, and gives the planner
    size statistics. Upstream shuffle files are cleaned up as soon as the write completes.
    """
    return write_and_read_back(
        rows, f"{scratch_folder(rows.sparkSession, purpose).path}/rows"
    )


def write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    """Like :func:`write_scratch_table`, but write to the given path, which must not exist."""
    spark = rows.sparkSession
    with session_setting(spark, _RELEASE_SHUFFLES, "true"):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`write_scratch_table`, but delete the table when the block exits.

    This keeps long-running streams from accumulating temporary files.
    """
    folder = scratch_folder(rows.sparkSession, "staged")
    try:
        yield create_table(rows, f"{folder.path}/rows")
    finally:
        folder.remove()
