"""Station counts and rankings by arrival time. Event time is ignored."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockwatch import console
from dockwatch.analytics.rankings import count_by_station
from dockwatch.functions.clock import SECOND, date_of, floor_to, from_micros, to_micros
from dockwatch.operators.parsing import parse_runout_lines
from dockwatch.operators.ranking import ranking_order, top_k, with_batch_rank, with_rank
from dockwatch.storage.versions import BatchTable, VersionedTable
from dockwatch.streaming.merging import add_counts, batch_label
from dockwatch.streaming.watch import DEFAULT_INTERVAL_SECONDS, BatchHandler, Watch


def _stream_runouts(watch: Watch, strict: bool) -> DataFrame:
    return parse_runout_lines(watch.lines(), strict=strict).select(
        "file_name", "station"
    )


def rank_each_file(
    watch: Watch, sink: BatchHandler, *, strict: bool = True
) -> StreamingQuery:
    """Emit each input file's station ranking to ``sink``, highest count first. No state is kept.

    The output columns are ``file_name``, ``station``, ``n`` and ``place``.
    """

    def process_batch(runouts_df: DataFrame, batch_id: int) -> None:
        ranked_df = with_batch_rank(
            count_by_station(runouts_df, "file_name"), ["file_name"]
        )
        sink(ranked_df.orderBy("file_name", *ranking_order()), batch_id)

    return watch.start(_stream_runouts(watch, strict), process_batch)


def file_ranking_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the table written by :func:`store_file_rankings`."""
    schema = "batch_id bigint, file_name string, station string, n bigint, place bigint"
    return BatchTable(spark, path, schema)


def store_file_rankings(
    watch: Watch, path: str, *, strict: bool = True
) -> StreamingQuery:
    """Write the station ranking for each input file."""
    return rank_each_file(
        watch, file_ranking_table(watch.spark, path).write, strict=strict
    )


def preview_each_file(
    watch: Watch, sink: BatchHandler, k: int = 10, *, strict: bool = True
) -> StreamingQuery:
    """Emit the top ``k`` stations by run-out count for each input file, breaking ties by name.

    ``place`` is the row number, and ``has_more`` flags files with more than ``k`` such stations.
    """
    has_more = F.max("place").over(Window.partitionBy("file_name")) > k

    def process_batch(runouts_df: DataFrame, batch_id: int) -> None:
        top_df = top_k(count_by_station(runouts_df, "file_name"), k + 1, ["file_name"])
        preview_df = top_df.withColumn("has_more", has_more).filter(F.col("place") <= k)
        sink(preview_df, batch_id)

    return watch.start(_stream_runouts(watch, strict), process_batch)


def preview_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the table written by :func:`store_previews`."""
    schema = "file_name string, place int, station string, n bigint, has_more boolean, batch_id bigint"
    return BatchTable(spark, path, schema)


def store_previews(
    watch: Watch, path: str, out: console.Output = print, *, strict: bool = True
) -> StreamingQuery:
    """Write and print the top ten stations by run-out count for each input file."""
    table = preview_table(watch.spark, path)

    def write_and_print(preview_df: DataFrame, batch_id: int) -> None:
        table.write(preview_df, batch_id)
        console.print_batch(table.read([batch_id]).orderBy("place"), batch_id, out=out)

    return preview_each_file(watch, write_and_print, strict=strict)


def rank_sliding_windows(
    watch: Watch,
    counts_folder: str,
    sink: BatchHandler,
    window: int = 2,
    slide: int = 1,
    *,
    strict: bool = True,
) -> StreamingQuery:
    """Emit a ranking over the last ``window`` batches, once every ``slide`` batches.

    Per-batch counts are persisted in ``counts_folder``, so windows stay complete across restarts.
    A window of 1 produces a single ranking for all files in a micro-batch.
    """
    if window < 1 or slide < 1:
        raise ValueError("the window and the slide must be at least one batch")
    schema = "station string, n bigint, batch_id bigint"
    counts_table = BatchTable(watch.spark, counts_folder, schema)

    def process_batch(runouts_df: DataFrame, batch_id: int) -> None:
        counts_table.write(count_by_station(runouts_df), batch_id)
        if (batch_id + 1) % slide == 0:
            window_df = counts_table.read(range(batch_id - window + 1, batch_id + 1))
            totals_df = window_df.groupBy("station").agg(F.sum("n").alias("n"))
            sink(with_batch_rank(totals_df).orderBy(*ranking_order()), batch_id)

    return watch.start(_stream_runouts(watch, strict), process_batch, counts_folder)


def sliding_table(spark: SparkSession, folder: str) -> BatchTable:
    """Return the rankings table written by :func:`store_sliding_rankings`."""
    schema = "batch_id bigint, station string, n bigint, place bigint"
    return BatchTable(spark, f"{folder}/rankings", schema)


def store_sliding_rankings(
    watch: Watch, folder: str, window: int = 2, slide: int = 1, *, strict: bool = True
) -> StreamingQuery:
    """Write a ranking over the last ``window`` batches, once every ``slide`` batches."""
    sink = sliding_table(watch.spark, folder).write
    return rank_sliding_windows(
        watch, f"{folder}/counts", sink, window, slide, strict=strict
    )


def interval_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table maintained by :func:`rank_arrival_intervals`."""
    schema = "interval_start timestamp_ntz, station string, n bigint, place bigint, arrived_on date"
    return VersionedTable(spark, path, schema, "arrived_on", prune=True)


def rank_arrival_intervals(
    watch: Watch,
    listing: DataFrame,
    path: str,
    seconds: int = DEFAULT_INTERVAL_SECONDS,
    *,
    strict: bool = True,
) -> StreamingQuery:
    """Rank stations within tumbling windows of file arrival time.

    ``listing`` maps each ``file_name`` to its ``arrived_at``; unlisted files are ignored. The
    result is independent of processing time and micro-batch boundaries.
    """
    if seconds < 1:
        raise ValueError("an interval must last at least a second")
    table = interval_table(watch.spark, path)
    start_ts = from_micros(floor_to(to_micros("arrived_at"), seconds * SECOND))
    arrivals_df = listing.select(
        "file_name",
        start_ts.alias("interval_start"),
        date_of(start_ts).alias("arrived_on"),
    )

    def merge_and_rank(existing_df: DataFrame, counts_df: DataFrame) -> DataFrame:
        return with_rank(add_counts(existing_df, counts_df), ["interval_start"])

    def process_batch(runouts_df: DataFrame, batch_id: int) -> None:
        counts_df = count_by_station(runouts_df, "file_name").join(
            arrivals_df, "file_name"
        )
        table.merge(counts_df.drop("file_name"), merge_and_rank, batch_label(batch_id))

    return watch.start(_stream_runouts(watch, strict), process_batch, path)


def file_counts_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the table written by :func:`store_file_counts`."""
    schema = "file_name string, station string, n bigint, batch_id bigint"
    return BatchTable(spark, path, schema)


def store_batch_counts(table: BatchTable, runouts: DataFrame, batch_id: int) -> None:
    """Write a batch's run-out counts per file and station, replacing its previous output."""
    table.write(count_by_station(runouts, "file_name"), batch_id)


def store_file_counts(
    watch: Watch, path: str, *, strict: bool = True
) -> StreamingQuery:
    """Write run-out counts per file and station. Replaying a batch is idempotent."""
    table = file_counts_table(watch.spark, path)
    return watch.start(
        _stream_runouts(watch, strict), partial(store_batch_counts, table), path
    )


def _totals_table(spark: SparkSession, path: str) -> BatchTable:
    schema = "run_no int, station string, total bigint, batch_id bigint"
    return BatchTable(spark, path, schema)


def keep_running_totals(
    watch: Watch, path: str, run_no: int | None = None, *, strict: bool = True
) -> StreamingQuery:
    """Maintain each station's cumulative run-out count across runs, and log every update.

    The totals live in the state store, one value per station, and are restored from the checkpoint.
    ``run_no`` identifies this run and must be greater than those of earlier runs; it defaults to
    the last logged run number plus one.
    """
    table = _totals_table(watch.spark, path)
    if run_no is None:
        run_no = table.read().agg(F.zeroifnull(F.max("run_no"))).first()[0] + 1

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        table.write(updates_df.withColumn("run_no", F.lit(run_no)), batch_id)

    totals_df = count_by_station(_stream_runouts(watch, strict)).withColumnRenamed(
        "n", "total"
    )
    return watch.start(totals_df, process_batch, path, output_mode="update")


def totals_by_run(spark: SparkSession, path: str) -> DataFrame:
    """Return the logged run-out count ``n`` and cumulative ``total`` for each run and station."""
    prev_total = F.lag("total", default=0).over(
        Window.partitionBy("station").orderBy("run_no")
    )
    return (
        _totals_table(spark, path)
        .read()
        .groupBy("run_no", "station")
        .agg(F.max("total").alias("total"))
        .select("run_no", "station", (F.col("total") - prev_total).alias("n"), "total")
    )
