"""Replay archived tables as files, to backfill the jobs that read or watch a folder."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from dockwatch.functions.clock import date_of, week_start
from dockwatch.storage import filesystem
from dockwatch.storage.scratch import scratch_folder
from dockwatch.storage.tables import write_text, write_text_folders, write_unshuffled


def restore_feed(feed_lines: DataFrame, *, in_order: bool = False) -> str:
    """Write archived lines to a scratch folder under their file names, and return the folder.

    Each file becomes a folder of part files, so no task has to write a whole file. Set ``in_order``
    to preserve line order, at the cost of a full shuffle.
    """
    folder = f"{scratch_folder(feed_lines.sparkSession, 'feed').path}/files"
    write_text_folders(feed_lines, folder, "file_name", "line_id" if in_order else None)
    return folder


class Replay:
    """Archived data staged for delivery to a watched folder, ``inbox``.

    A delivery is a folder of part files, written in parallel and by default without a full shuffle,
    regardless of size. Use a replay as a context manager. The copied data and the ``checkpoint``
    folder provided for the consuming stream are removed on exit.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._scratch = scratch_folder(spark, "replay")
        self._waiting = f"{self._scratch.path}/waiting"
        self.inbox = f"{self._scratch.path}/inbox"
        self.checkpoint = f"{self._scratch.path}/checkpoint"
        filesystem.make_folder(spark, self.inbox)

    @classmethod
    def of_feed(cls, feed_lines: DataFrame, *, in_order: bool = False) -> "Replay":
        """Stage one delivery per archived file. See :func:`restore_feed` for ``in_order``."""
        replay = cls(feed_lines.sparkSession)
        lines = feed_lines.withColumnRenamed("file_name", "delivery")
        write_text(lines, replay._waiting, "delivery", "line_id" if in_order else None)
        return replay

    @classmethod
    def of_readings(cls, readings: DataFrame, columns: Iterable[str]) -> "Replay":
        """Stage one delivery per ``received_at`` week, so late readings are also replayed late.

        Only the given columns are copied; a stream reads the others as null.
        """
        replay = cls(readings.sparkSession)
        rows = readings.select(
            week_start(date_of("received_at")).alias("delivery"), *columns
        )
        write_unshuffled(rows, replay._waiting, "delivery")
        return replay

    def waiting(self) -> list[str]:
        """Return the names of pending deliveries, in code-point order."""
        folders = filesystem.glob(self.spark, f"{self._waiting}/delivery=*")
        return [
            filesystem.base_name(folder).removeprefix("delivery=") for folder in folders
        ]

    def deliver(self, names: Iterable[str]) -> None:
        """Move each delivery into the inbox with one rename, so no batch reads a partial delivery.

        A name with no archived rows is delivered as an empty file.
        """
        for name in names:
            folder = f"{self._waiting}/delivery={name}"
            if not filesystem.exists(self.spark, folder):
                filesystem.make_empty_file(self.spark, f"{folder}/part-empty")
            filesystem.move(self.spark, folder, f"{self.inbox}/{name}")

    def __enter__(self) -> "Replay":
        return self

    def __exit__(self, *exc_info) -> None:
        self._scratch.remove()
