"""Start, resume and stop streaming jobs that read from a watched directory."""

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dockwatch.sources.feed import stream_lines, stream_readings
from dockwatch.storage import filesystem

# Called with a micro-batch and its batch ID. The same batch may be replayed after a crash.
BatchHandler = Callable[[DataFrame, int], None]

DEFAULT_INTERVAL_SECONDS = 10

_POLL_SECONDS = 0.02
_TIMEOUT_MESSAGE = "the run time is up, so this batch is left for the next run"


@dataclass(frozen=True)
class Watch:
    """Source, checkpoint and trigger settings for a streaming job.

    Attributes:
        folder: Input directory to watch for new files.
        checkpoint: Checkpoint location. It is never deleted, so a job resumes where it stopped.
        interval_seconds: Trigger interval. ``None`` uses the ``availableNow`` trigger, which
            processes the existing files and then terminates the query.
        files_per_batch: Maximum files per micro-batch. Defaults to all new files. Each part of a
            feed file counts toward the limit, so a feed file may be split across batches.
        only: Names of the feed files to include. ``None`` includes all files.
    """

    spark: SparkSession
    folder: str
    checkpoint: str
    interval_seconds: float | None = DEFAULT_INTERVAL_SECONDS
    files_per_batch: int | None = None
    only: Sequence[str] | None = None
    _closing: threading.Event = field(
        default_factory=threading.Event, init=False, compare=False
    )

    def lines(self) -> DataFrame:
        """Read the input directory as a stream of raw feed lines."""
        return stream_lines(self.spark, self.folder, self.only, self.files_per_batch)

    def readings(self) -> DataFrame:
        """Read the input directory as a stream of typed readings."""
        return stream_readings(self.spark, self.folder, self.files_per_batch)

    def start(
        self,
        stream: DataFrame,
        batch_handler: BatchHandler,
        output: str | None = None,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Return the active query for this checkpoint, resuming or creating it if needed.

        ``output`` is the path where the job writes rows by batch ID. A new job rejects a non-empty
        path, because it would mistake the existing batches for its own.
        """
        query_name = f"dockwatch {self.checkpoint}"
        for query in self.spark.streams.active:
            if query.name == query_name:
                return query
        has_output = output and filesystem.has_glob_match(self.spark, f"{output}/*")
        if has_output and not filesystem.has_glob_match(
            self.spark, f"{self.checkpoint}/*"
        ):
            raise FileExistsError(
                f"{output} was not written from the checkpoint {self.checkpoint}"
            )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if self._closing.is_set():
                raise TimeoutError(_TIMEOUT_MESSAGE)
            batch_handler(batch_df, batch_id)

        writer = stream.writeStream.queryName(query_name).outputMode(output_mode)
        writer = writer.foreachBatch(process_batch)
        if self.interval_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{self.interval_seconds:.3f} seconds"
            )
        return writer.start(checkpointLocation=self.checkpoint)

    def run(
        self, job: Callable[["Watch"], StreamingQuery], seconds: float | None = None
    ) -> None:
        """Run a job until it terminates or times out, leaving the Spark session running.

        On timeout, the in-flight micro-batch completes and no further batches are processed.
        """
        query = job(self)
        try:
            query.awaitTermination(seconds)
            self._closing.set()
            while (
                not query.awaitTermination(_POLL_SECONDS)
                and query.status["isTriggerActive"]
            ):
                continue
        except StreamingQueryException as error:
            if _TIMEOUT_MESSAGE not in str(error):
                raise
        finally:
            query.stop()
            self._closing.clear()


def drain_and_stop(query: StreamingQuery) -> None:
    """Process all available files, then stop the query, leaving the Spark session running."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
