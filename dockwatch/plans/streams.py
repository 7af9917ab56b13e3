"""Backfills that run streaming jobs over the archive and return the tables written to ``output``.

The archive is replayed into a watched folder and each job runs until it has caught up. Most jobs
are stopped halfway and resumed from their checkpoint, as a long backfill would be.
"""

import sys
from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockwatch.operators.parsing import parse_runout_lines
from dockwatch.operators.ranking import with_running_totals
from dockwatch.plans.defaults import SELECTED_FILES, output_path
from dockwatch.sources.dataset import read_table
from dockwatch.sources.feed import scan_lines
from dockwatch.sources.replay import Replay
from dockwatch.streaming import daily, episodes, rankings, routing, views
from dockwatch.streaming.watch import DEFAULT_INTERVAL_SECONDS, Watch, drain_and_stop

Job = Callable[[Watch], StreamingQuery]

_COUNTED_COLUMNS = ("status", "station", "observed_at", "bikes")


def _build_watch(replay: Replay, only: Sequence[str] | None = None) -> Watch:
    """Build a watch on the replay's inbox that triggers a micro-batch as soon as files arrive."""
    return Watch(replay.spark, replay.inbox, replay.checkpoint, 0, only=only)


def _build_feed_replay(spark: SparkSession, data_dir: str) -> Replay:
    return Replay.of_feed(read_table(spark, data_dir, "feed_lines"))


def _build_history_replay(
    spark: SparkSession, data_dir: str, *more_columns: str
) -> Replay:
    readings = read_table(spark, data_dir, "readings")
    return Replay.of_readings(readings, [*_COUNTED_COLUMNS, *more_columns])


def _run_in_halves(replay: Replay, job: Job) -> None:
    """Run a job on the older half of the deliveries, then resume it for the newer half."""
    with replay:
        for half in _split_in_half(replay.waiting()):
            replay.deliver(half)
            drain_and_stop(job(_build_watch(replay)))


def _split_in_half(names: list[str]) -> list[list[str]]:
    midpoint = len(names) // 2
    return [half for half in (names[:midpoint], names[midpoint:]) if half]


def _deliver_files_sequentially(
    replay: Replay, names: Iterable[str], query: StreamingQuery
) -> None:
    """Run one micro-batch per file by letting the query catch up after each, then stop it."""
    try:
        for name in names:
            replay.deliver([name])
            query.processAllAvailable()
    finally:
        query.stop()


def _numbered_files(spark: SparkSession, data_dir: str, *order: str) -> DataFrame:
    """Assign each listed file a zero-based ``batch_id`` from its position in the sort order."""
    feed_files = read_table(spark, data_dir, "feed_files")
    numbered = with_running_totals(
        feed_files, {"place": F.lit(1)}, [*order, "file_name"]
    )
    return numbered.selectExpr("place - 1 AS batch_id", "file_name")


def _run_file_by_file(
    spark: SparkSession, data_dir: str, job: Job, *order: str
) -> None:
    """Run a job with one micro-batch per listed file, including empty files."""
    feed_files = read_table(spark, data_dir, "feed_files").orderBy(*order, "file_name")
    with _build_feed_replay(spark, data_dir) as replay:
        names = (row["file_name"] for row in feed_files.toLocalIterator())
        _deliver_files_sequentially(replay, names, job(_build_watch(replay)))


def stream_batch_ranking(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank stations within each arriving file, keeping no state between micro-batches."""
    path = output_path(spark, output, "batch_rankings")
    job = partial(rankings.store_file_rankings, path=path, strict=False)
    _run_file_by_file(spark, data_dir, job)
    return rankings.file_ranking_table(spark, path).read()


def stream_selected_days_preview(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    only: Sequence[str] = SELECTED_FILES,
) -> DataFrame:
    """Stream only the named files; print and store each file's top ten stations by run-outs."""
    path = output_path(spark, output, "previews")
    show = partial(print, file=sys.stderr)
    with _build_feed_replay(spark, data_dir) as replay:
        query = rankings.store_previews(
            _build_watch(replay, only), path, show, strict=False
        )
        _deliver_files_sequentially(replay, replay.waiting(), query)
    return rankings.preview_table(spark, path).read().drop("batch_id")


def stream_interval_ranking(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seconds: int = DEFAULT_INTERVAL_SECONDS,
) -> DataFrame:
    """Rank stations within tumbling windows of file arrival time (ten seconds by default)."""
    feed_files = read_table(spark, data_dir, "feed_files")
    path = output_path(spark, output, "interval_rankings")
    _run_in_halves(
        _build_feed_replay(spark, data_dir),
        lambda watch: rankings.rank_arrival_intervals(
            watch, feed_files, path, seconds, strict=False
        ),
    )
    return rankings.interval_table(spark, path).read().drop("arrived_on")


def stream_sliding_ranking(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    window: int = 2,
    slide: int = 1,
) -> DataFrame:
    """Rank stations over a sliding window of files: by default the last two, after each file."""
    folder = output_path(spark, output, "sliding_rankings")
    job = partial(
        rankings.store_sliding_rankings, window=window, slide=slide, strict=False
    )
    _run_file_by_file(spark, data_dir, partial(job, folder=folder))
    return rankings.sliding_table(spark, folder).read()


def stream_result_sink(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    redo_file: str = "readings_20170503.csv",
) -> DataFrame:
    """Store each file's station counts, then reprocess one batch to simulate crash recovery."""
    path = output_path(spark, output, "file_counts")
    table = rankings.file_counts_table(spark, path)
    with _build_feed_replay(spark, data_dir) as replay:
        batches = _split_in_half(replay.waiting())
        for names in batches:
            replay.deliver(names)
            drain_and_stop(
                rankings.store_file_counts(_build_watch(replay), path, strict=False)
            )
        for batch_id, names in enumerate(batches):
            if redo_file in names:
                runouts = parse_runout_lines(
                    scan_lines(spark, replay.inbox, names), strict=False
                )
                rankings.store_batch_counts(table, runouts, batch_id)
    return table.read().drop("batch_id")


def stream_resume_from_checkpoint(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pause_before: str = "readings_20170501.csv",
) -> DataFrame:
    """Count run-outs in three runs on one checkpoint: earlier files, later files, no new files."""
    path = output_path(spark, output, "running_totals")
    with _build_feed_replay(spark, data_dir) as replay:
        names = replay.waiting()
        earlier = [name for name in names if name < pause_before]
        for run_no, new_files in enumerate(
            [earlier, names[len(earlier) :], []], start=1
        ):
            replay.deliver(new_files)
            drain_and_stop(
                rankings.keep_running_totals(
                    _build_watch(replay), path, run_no, strict=False
                )
            )
    return rankings.totals_by_run(spark, path)


def stream_running_slot_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each station's weekly run-out profile as files arrive."""
    path = output_path(spark, output, "slot_profiles")
    _run_in_halves(
        _build_feed_replay(spark, data_dir),
        lambda watch: views.keep_slot_profiles(watch, path, strict=False),
    )
    return views.profile_table(spark, path).read()


def stream_runout_episodes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build each station's episodes from arriving files, updating them when late data arrives."""
    path = output_path(spark, output, "live_episodes")
    _run_in_halves(
        _build_feed_replay(spark, data_dir),
        lambda watch: episodes.keep_episodes(watch, path, strict=False),
    )
    return episodes.episode_table(spark, path).read().drop("end_date")


def stream_distinct_runouts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate run-outs across redelivered lines and files."""
    path = output_path(spark, output, "distinct_runouts")
    _run_in_halves(
        _build_feed_replay(spark, data_dir),
        lambda watch: routing.pass_distinct_runouts(watch, path, strict=False),
    )
    return routing.distinct_runouts(spark, path).drop("obs_date")


def stream_late_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Route run-outs over an hour behind the feed to a side output, and count them per file."""
    folder = output_path(spark, output, "lateness")
    job = partial(routing.divert_late_lines, folder=folder, strict=False)
    _run_file_by_file(spark, data_dir, job, "arrived_at")
    files = _numbered_files(spark, data_dir, "arrived_at")
    counts = routing.lateness_table(spark, folder).read()
    return files.join(counts, "batch_id").select(
        "file_name", "cutoff", "on_time", "late"
    )


def stream_live_daily_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each station's daily run-outs, retracting those that later lines correct."""
    folder = output_path(spark, output, "daily_report")
    replay = Replay.of_feed(read_table(spark, data_dir, "feed_lines"), in_order=True)
    _run_in_halves(replay, partial(daily.keep_daily_report, folder=folder))
    return daily.read_daily_report(spark, folder)


def stream_hourly_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count run-outs in sliding two-hour event-time windows as readings arrive."""
    path = output_path(spark, output, "hourly_windows")
    _run_in_halves(
        _build_history_replay(spark, data_dir),
        lambda watch: views.keep_hourly_windows(watch, path),
    )
    return (
        views.window_table(spark, path).read().filter(F.col("n") > 0).drop("start_date")
    )


def stream_station_board(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a table of each station's latest reading and the last time it had bikes."""
    path = output_path(spark, output, "station_board")
    _run_in_halves(
        _build_history_replay(spark, data_dir, "reading_id", "docks"),
        lambda watch: views.keep_station_board(watch, path),
    )
    return views.board_table(spark, path).read().drop("reading_id")


def stream_empty_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit one alert for each episode that lasts at least half an hour."""
    folder = output_path(spark, output, "empty_alerts")
    _run_in_halves(
        _build_history_replay(spark, data_dir),
        lambda watch: episodes.keep_alerts(watch, folder),
    )
    return episodes.read_alerts(spark, folder)


def stream_district_runouts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain daily run-out totals per district by joining run-outs to the station register."""
    folder = output_path(spark, output, "district_totals")
    register = read_table(spark, data_dir, "station_register")
    _run_in_halves(
        _build_history_replay(spark, data_dir),
        lambda watch: views.keep_district_totals(watch, register, folder),
    )
    return views.district_table(spark, folder).read()
