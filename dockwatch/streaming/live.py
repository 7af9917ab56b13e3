"""Registry of streaming jobs, with a common interface for running them on a watched folder."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dockwatch.streaming import daily, episodes, rankings, routing, views


@dataclass(frozen=True)
class LiveJob:
    """Entry points for starting a streaming job and reading its output.

    ``start`` takes a watch, the dataset table named by ``needs`` (if any), and the output path.
    """

    start: Callable[..., StreamingQuery]
    read: Callable[[SparkSession, str], DataFrame]
    needs: str | None = None


def _make_table_reader(table_factory) -> Callable[[SparkSession, str], DataFrame]:
    return lambda spark, path: table_factory(spark, path).read()


LIVE_JOBS = {
    "daily_report": LiveJob(daily.keep_daily_report, daily.read_daily_report),
    "file_rankings": LiveJob(
        rankings.store_file_rankings, _make_table_reader(rankings.file_ranking_table)
    ),
    "file_previews": LiveJob(
        rankings.store_previews, _make_table_reader(rankings.preview_table)
    ),
    "file_counts": LiveJob(
        rankings.store_file_counts, _make_table_reader(rankings.file_counts_table)
    ),
    "sliding_rankings": LiveJob(
        rankings.store_sliding_rankings, _make_table_reader(rankings.sliding_table)
    ),
    "interval_rankings": LiveJob(
        rankings.rank_arrival_intervals,
        _make_table_reader(rankings.interval_table),
        "feed_files",
    ),
    "running_totals": LiveJob(rankings.keep_running_totals, rankings.totals_by_run),
    "slot_profiles": LiveJob(
        views.keep_slot_profiles, _make_table_reader(views.profile_table)
    ),
    "episodes": LiveJob(
        episodes.keep_episodes, _make_table_reader(episodes.episode_table)
    ),
    "distinct_runouts": LiveJob(
        routing.pass_distinct_runouts, routing.distinct_runouts
    ),
    "late_lines": LiveJob(
        routing.divert_late_lines, _make_table_reader(routing.lateness_table)
    ),
    "hourly_windows": LiveJob(
        views.keep_hourly_windows, _make_table_reader(views.window_table)
    ),
    "station_board": LiveJob(
        views.keep_station_board, _make_table_reader(views.board_table)
    ),
    "alerts": LiveJob(episodes.keep_alerts, episodes.read_alerts),
    "district_totals": LiveJob(
        views.keep_district_totals,
        _make_table_reader(views.district_table),
        "station_register",
    ),
}
