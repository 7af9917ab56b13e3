"""Tests for streaming jobs: late data, restarts, crash recovery and batch replay."""

import datetime
import time
from dataclasses import replace
from functools import partial
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from dockwatch import cli, console
from dockwatch.sources.dataset import SCHEMAS
from dockwatch.sources.replay import Replay
from dockwatch.storage.versions import MergingTable
from dockwatch.streaming import daily, episodes, rankings, routing, views
from dockwatch.streaming.live import LIVE_JOBS
from dockwatch.streaming.watch import Watch, drain_and_stop
from tests.awkward import write_dataset
from tests.support import (
    timestamp_at,
    crash_before_completion,
    deliver,
    in_order,
    line,
    make_readings_df,
    rows_of,
)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def watch(spark, inbox, tmp_path):
    checkpoint = str(tmp_path / "checkpoint")
    return Watch(
        spark, str(inbox), checkpoint, interval_seconds=None, files_per_batch=1
    )


class BatchRecorder(dict):
    """Batch handler that records (station, count) rows by batch ID, preserving row order."""

    def __call__(self, ranking_df, batch_id):
        self[batch_id] = in_order(ranking_df, "station", "n")


def _add_readings(watch: Watch, rows: list[tuple], first_id: int = 1) -> None:
    make_readings_df(watch.spark, rows, first_id).coalesce(1).write.parquet(
        watch.folder, "append"
    )


def _make_runout_polls(station: str, start: str, minutes: range) -> list[tuple]:
    return [
        (station, timestamp_at(start) + datetime.timedelta(minutes=minute), 0)
        for minute in minutes
    ]


def _run_with_replay(job) -> None:
    """Fail a job between its next batch write and the checkpoint commit, then restart it."""
    original_start = Watch.start

    def start_with_failure(watch, stream, handler, *args, **kwargs):
        def process_then_fail(batch_df, batch_id):
            handler(batch_df, batch_id)
            raise OSError("staged crash")

        return original_start(watch, stream, process_then_fail, *args, **kwargs)

    with mock.patch.object(Watch, "start", start_with_failure):
        with pytest.raises(StreamingQueryException, match="staged crash"):
            drain_and_stop(job())
    drain_and_stop(job())


def test_each_file_is_ranked_in_its_own_batch_even_if_empty(watch, inbox):
    deliver(inbox, "1.csv", [line("A"), line("B"), line("B")])
    deliver(inbox, "2.csv", [])
    deliver(inbox, "3.csv", [line("A", "no time needed")])
    recorder = BatchRecorder()
    rankings.rank_each_file(watch, recorder).awaitTermination()
    assert recorder == {0: [("B", 2), ("A", 1)], 1: [], 2: [("A", 1)]}


def test_active_query_is_reused_and_stops_cleanly(spark, watch, inbox):
    assert Watch(spark, watch.folder, watch.checkpoint).interval_seconds == 10
    live_watch = replace(watch, interval_seconds=0.2)
    recorder = BatchRecorder()
    query = rankings.rank_each_file(live_watch, recorder)
    assert rankings.rank_each_file(live_watch, BatchRecorder()).runId == query.runId
    deliver(inbox, "1.csv", [line("A")])
    drain_and_stop(query)
    assert recorder == {0: [("A", 1)]}
    assert spark.streams.active == []
    assert Path(watch.checkpoint, "commits", "0").exists()


def test_strict_mode_fails_on_malformed_line(watch, inbox):
    deliver(inbox, "1.csv", [line("A"), "too;short"])
    recorder = BatchRecorder()
    with pytest.raises(StreamingQueryException, match="expected seven fields"):
        drain_and_stop(rankings.rank_each_file(watch, recorder))
    drain_and_stop(rankings.rank_each_file(watch, recorder, strict=False))
    assert recorder == {0: [("A", 1)]}


def test_file_with_an_old_modification_time_is_not_skipped(watch, inbox):
    (inbox / "new.csv").write_text(line("A"))
    recorder = BatchRecorder()
    drain_and_stop(rankings.rank_each_file(watch, recorder))
    deliver(inbox, "years_old.csv", [line("B")])
    drain_and_stop(rankings.rank_each_file(watch, recorder))
    assert recorder == {0: [("A", 1)], 1: [("B", 1)]}


def test_preview_shows_top_rows_of_allowlisted_files(watch, inbox):
    deliver(inbox, "1.csv", [line("C"), line("B"), line("A"), line("C")])
    deliver(inbox, "1.csv.bak", ["would stop a strict job"])
    output_lines = []

    def show(preview_df, batch_id):
        ordered_df = preview_df.orderBy("place").select("station", "has_more")
        console.print_batch(ordered_df, batch_id, out=output_lines.append)

    drain_and_stop(
        rankings.preview_each_file(replace(watch, only=["1.csv", "2.csv"]), show, k=2)
    )
    assert output_lines == [
        "--- batch 0 ---",
        "station\thas_more",
        "C\tTrue",
        "A\tTrue",
    ]


def test_sliding_window_survives_restart_and_emits_on_each_slide(watch, inbox, out):
    recorder = BatchRecorder()
    for index, station in enumerate("ABBC"):
        deliver(inbox, f"{index}.csv", [line(station)])
        drain_and_stop(
            rankings.rank_sliding_windows(watch, out, recorder, window=3, slide=2)
        )
    assert recorder == {1: [("A", 1), ("B", 1)], 3: [("B", 2), ("C", 1)]}


def test_arrival_interval_counts_are_aggregated_across_batches(
    spark, watch, inbox, out
):
    arrivals = [
        ("1.csv", timestamp_at("06:00:00")),
        ("2.csv", timestamp_at("06:00:29")),
        ("3.csv", timestamp_at("06:00:30")),
    ]
    feed_files_df = spark.createDataFrame(arrivals, SCHEMAS["feed_files"])
    for name, _ in arrivals:
        deliver(inbox, name, [line("A")])
    _run_with_replay(
        lambda: rankings.rank_arrival_intervals(watch, feed_files_df, out, seconds=30)
    )
    counts_df = rankings.interval_table(spark, out).read()
    assert rows_of(counts_df, "interval_start", "n") == [
        (timestamp_at("06:00:00"), 2),
        (timestamp_at("06:00:30"), 1),
    ]


def test_replayed_batch_overwrites_its_own_counts(spark, watch, inbox, out):
    deliver(inbox, "1.csv", [line("A")])
    drain_and_stop(rankings.store_file_counts(watch, out))
    deliver(inbox, "2.csv", [line("A"), line("A")])
    _run_with_replay(lambda: rankings.store_file_counts(watch, out))
    counts_df = rankings.file_counts_table(spark, out).read()
    assert rows_of(counts_df) == [("1.csv", "A", 1, 0), ("2.csv", "A", 2, 1)]


def test_totals_resume_after_a_crash(spark, watch, inbox, out):
    deliver(inbox, "1.csv", [line("A"), line("B")])
    drain_and_stop(rankings.keep_running_totals(watch, out, run_no=1))
    deliver(inbox, "2.csv", [line("A"), line("A")])
    with crash_before_completion():
        drain_and_stop(rankings.keep_running_totals(watch, out, run_no=2))
    drain_and_stop(rankings.keep_running_totals(watch, out, run_no=3))
    totals_df = rankings.totals_by_run(spark, out)
    assert rows_of(totals_df) == [(1, "A", 1, 1), (1, "B", 1, 1), (3, "A", 2, 3)]


def test_profiles_are_updated_after_each_batch(spark, watch, inbox, out):
    table = views.profile_table(spark, out)
    deliver(inbox, "1.csv", [line("A")])
    drain_and_stop(views.keep_slot_profiles(watch, out))
    assert rows_of(table.read()) == [("A", "Monday_6", 1, 1, 100.0)]
    deliver(inbox, "2.csv", [line("A", "30-04-2017 23:00:00")] * 3)
    _run_with_replay(lambda: views.keep_slot_profiles(watch, out))
    assert rows_of(table.read()) == [
        ("A", "Monday_6", 1, 4, 25.0),
        ("A", "Sunday_23", 3, 4, 75.0),
    ]


def test_rejects_table_written_from_different_checkpoint(watch, inbox, out):
    deliver(inbox, "1.csv", [line("A")])
    drain_and_stop(views.keep_slot_profiles(watch, out))
    with pytest.raises(FileExistsError, match="not written from the checkpoint"):
        views.keep_slot_profiles(
            replace(watch, checkpoint=f"{watch.checkpoint}-new"), out
        )


def test_late_reading_updates_emitted_windows(spark, watch, out):
    _add_readings(
        watch,
        [("A", timestamp_at("00:10"), 0), ("A", timestamp_at("2017-06-01 12:00"), 4)],
    )
    drain_and_stop(views.keep_hourly_windows(watch, out))
    _add_readings(watch, [("A", timestamp_at("01:00"), 3)])
    _run_with_replay(lambda: views.keep_hourly_windows(watch, out))
    windows_df = views.window_table(spark, out).read().filter("n > 0")
    assert rows_of(windows_df, "window_start", "n", "valid") == [
        (timestamp_at("2017-04-30 23:00"), 1, 1),
        (timestamp_at("00:00"), 1, 2),
    ]


def test_board_keeps_latest_reading_and_applies_corrections(spark, watch, out):
    _add_readings(
        watch, [("A", timestamp_at("07:00"), 0), ("B", timestamp_at("07:00"), 0)]
    )
    drain_and_stop(views.keep_station_board(watch, out))
    _add_readings(
        watch,
        [("A", timestamp_at("06:00"), 5), ("B", timestamp_at("07:00"), 2)],
        first_id=10,
    )
    _run_with_replay(lambda: views.keep_station_board(watch, out))
    board_df = views.board_table(spark, out).read()
    assert rows_of(
        board_df, "station", "observed_at", "bikes", "is_empty", "last_stocked_at"
    ) == [
        ("A", timestamp_at("07:00"), 0, True, timestamp_at("06:00")),
        ("B", timestamp_at("07:00"), 2, False, timestamp_at("07:00")),
    ]


def test_board_sorts_only_readings_at_latest_timestamp_per_station(spark, watch, out):
    corrected_rows = [("A", timestamp_at("07:00"), 2), ("A", timestamp_at("07:00"), 0)]
    runout_rows = [
        ("B", timestamp_at("04:00"), 5),
        *_make_runout_polls("B", "05:00", range(100)),
    ]
    _add_readings(
        watch,
        _make_runout_polls("A", "00:00", range(300)) + corrected_rows + runout_rows,
    )
    original_board, row_counts = views._board, []

    def board_spy(df):
        row_counts.append(df.count())
        return original_board(df)

    with mock.patch.object(views, "_board", board_spy):
        drain_and_stop(views.keep_station_board(watch, out))
    assert row_counts == [3]
    board_df = views.board_table(spark, out).read()
    assert rows_of(board_df, "station", "observed_at", "bikes", "last_stocked_at") == [
        ("A", timestamp_at("07:00"), 0, timestamp_at("07:00")),
        ("B", timestamp_at("06:39"), 0, timestamp_at("04:00")),
    ]


def test_readings_are_partitioned_by_week_without_sorting(spark):
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_parquet = DataFrameWriter.parquet
    writer_limits = []

    def parquet_spy(*args, **kwargs):
        writer_limits.append(int(spark.conf.get(max_writers_key)))
        original_parquet(*args, **kwargs)

    weeks = ["2017-05-01", "2017-05-08", "2017-05-15"]
    readings_df = make_readings_df(
        spark, [("A", timestamp_at(week), 0) for week in weeks * 2]
    ).coalesce(1)
    with mock.patch.object(DataFrameWriter, "parquet", parquet_spy):
        replay = Replay.of_readings(readings_df, ["reading_id"])
    with replay:
        assert (
            min(writer_limits) > len(weeks) and spark.conf.get(max_writers_key) == "0"
        )
        assert replay.waiting() == weeks
        replay.deliver(weeks[1:2])
        assert rows_of(spark.read.parquet(f"{replay.inbox}/*")) == [(2,), (5,)]


def test_district_totals_recover_from_crash_between_table_writes(spark, watch, out):
    entries = [(1, "A", "North", 0.0, 0.0, 9, timestamp_at("06:30"), None)]
    register_df = spark.createDataFrame(entries, SCHEMAS["station_register"])
    _add_readings(
        watch, [("A", timestamp_at("06:00"), 0), ("A", timestamp_at("06:30"), 0)]
    )
    drain_and_stop(views.keep_district_totals(watch, register_df, out))
    _add_readings(
        watch, [("A", timestamp_at("08:00"), 0), ("B", timestamp_at("08:00"), 0)]
    )
    with crash_before_completion(after=1):
        drain_and_stop(views.keep_district_totals(watch, register_df, out))
    drain_and_stop(views.keep_district_totals(watch, register_df, out))
    totals_df = views.district_table(spark, out).read()
    assert rows_of(totals_df, "district", "n", "stations") == [
        ("North", 2, 1),
        ("unknown", 2, 2),
    ]


@pytest.mark.parametrize("missing", [1, 2 * 288 + 1, 4 * 288 + 1])
def test_late_line_merges_multi_day_episodes(spark, watch, inbox, out, missing):
    outage = _make_runout_polls("A", "2017-04-26 23:55", range(0, 4 * 1440 + 11, 5))
    lines = [line("A", f"{ts:%d-%m-%Y %H:%M:%S}") for _, ts, _ in outage]
    late_line = lines.pop(missing)
    deliver(inbox, "1.csv", lines)
    table = episodes.episode_table(spark, out)
    drain_and_stop(episodes.keep_episodes(watch, out))
    assert table.read().count() == 2
    deliver(inbox, "2.csv", [late_line])
    _run_with_replay(lambda: episodes.keep_episodes(watch, out))
    assert rows_of(table.read(), "start_ts", "end_ts", "n") == [
        (timestamp_at("2017-04-26 23:55"), timestamp_at("00:05"), len(outage))
    ]


def test_alert_is_raised_immediately_and_updated_by_late_readings(spark, watch, out):
    _add_readings(
        watch,
        _make_runout_polls("A", "00:05", range(0, 31, 5))
        + _make_runout_polls("B", "00:05", range(30)),
    )
    drain_and_stop(episodes.keep_alerts(watch, out))
    assert rows_of(episodes.read_alerts(spark, out)) == [
        ("A", timestamp_at("00:05"), timestamp_at("00:35"))
    ]
    _add_readings(watch, _make_runout_polls("A", "2017-04-30 23:51", range(0, 11, 5)))
    with crash_before_completion(after=1):
        drain_and_stop(episodes.keep_alerts(watch, out))
    drain_and_stop(episodes.keep_alerts(watch, out))
    assert rows_of(episodes.read_alerts(spark, out)) == [
        ("A", timestamp_at("2017-04-30 23:51"), timestamp_at("00:25"))
    ]


def test_deduplicates_across_restarts(spark, watch, inbox, out):
    deliver(inbox, "1.csv", [line("A"), line("A")])
    drain_and_stop(routing.pass_distinct_runouts(watch, out))
    deliver(inbox, "2.csv", [line("A", "1-5-2017 6:0:0"), line("B")])
    _run_with_replay(lambda: routing.pass_distinct_runouts(watch, out))
    assert rows_of(routing.distinct_runouts(spark, out), "station") == [("A",), ("B",)]


def test_late_data_cutoff_survives_restart_and_replay(spark, watch, inbox, out):
    deliver(inbox, "1.csv", [line("A", "01-05-2017 08:00:00")])
    deliver(inbox, "2.csv", [])
    drain_and_stop(routing.divert_late_lines(watch, out))
    lines = [
        line("A", f"01-05-2017 {time}") for time in ("06:59:59", "07:00:00", "23:00:00")
    ]
    deliver(inbox, "3.csv", lines)
    _run_with_replay(lambda: routing.divert_late_lines(watch, out))
    counts_df = routing.lateness_table(spark, out).read()
    assert rows_of(counts_df, "batch_id", "cutoff", "on_time", "late") == [
        (0, None, 1, 0),
        (1, timestamp_at("07:00"), 0, 0),
        (2, timestamp_at("07:00"), 2, 1),
    ]
    assert rows_of(routing.late_line_table(spark, out).read()) == [
        ("3.csv", lines[0], 2)
    ]


def test_multipart_file_is_processed_in_one_batch_by_default(spark, inbox, tmp_path):
    deliver(inbox / "1.csv", "part-0", [line("A")])
    deliver(inbox / "1.csv", "part-1", [line("A")])
    recorder = BatchRecorder()
    watch = Watch(spark, str(inbox), f"{tmp_path}/checkpoint", interval_seconds=None)
    watch.run(lambda live_watch: rankings.rank_each_file(live_watch, recorder))
    assert recorder == {0: [("A", 2)]}


def test_timed_run_finishes_current_batch_and_defers_remaining_files(
    spark, watch, inbox
):
    for name in "ABC":
        deliver(inbox, f"{name}.csv", [line(name)])
    recorder, started_batches = BatchRecorder(), []

    def record_with_delay(ranking_df, batch_id):
        started_batches.append(batch_id)
        time.sleep(1)
        recorder(ranking_df, batch_id)

    def start_and_wait_for_batch(live_watch):
        query = rankings.rank_each_file(live_watch, record_with_delay)
        while not started_batches and query.isActive:
            time.sleep(0.01)
        return query

    replace(watch, interval_seconds=0).run(start_and_wait_for_batch, seconds=0.1)
    assert (
        recorder == {0: [("A", 1)]}
        and started_batches == [0]
        and spark.streams.active == []
    )
    watch.run(lambda live_watch: rankings.rank_each_file(live_watch, record_with_delay))
    assert started_batches == [0, 1, 2] and recorder[2] == [("C", 1)]


def test_batch_writes_only_affected_stations(spark, watch, out):
    _add_readings(watch, [(name, timestamp_at("07:00"), 0) for name in "ABCDEF"])
    drain_and_stop(views.keep_station_board(watch, out))
    files_before = set(Path(out).rglob("part-*"))
    _add_readings(watch, [("C", timestamp_at("08:00"), 3)], first_id=10)
    drain_and_stop(views.keep_station_board(watch, out))
    new_files = map(str, set(Path(out).rglob("part-*")) - files_before)
    assert rows_of(spark.read.parquet(*new_files), "station") == [("C",)]
    assert views.board_table(spark, out).read().count() == 6


def test_daily_report_deduplicates_keeping_last_line_of_last_file(
    spark, watch, inbox, out
):
    deliver(
        inbox, "2.csv", [line("A"), line("A", bikes=4), line("B", bikes=1), line("B")]
    )
    drain_and_stop(daily.keep_daily_report(watch, out))
    deliver(
        inbox,
        "1.csv",
        [line("B", bikes=9), line("C"), line("C", "1-5-2017 7:0:0", "00"), ""],
    )
    _run_with_replay(lambda: daily.keep_daily_report(watch, out))
    deliver(inbox, "3.csv", [line("C", "1-5-2017 6:0:0", bikes=2)])
    drain_and_stop(daily.keep_daily_report(watch, out))
    report_df = daily.read_daily_report(spark, out).drop("obs_date")
    assert rows_of(report_df) == [("A", 1, 0, 1), ("B", 1, 1, 0), ("C", 2, 0, 1)]


def test_daily_report_partitions_large_batch_with_skewed_key(
    spark, watch, inbox, out, small_portions
):
    timestamps = [
        f"{ts:%d-%m-%Y %H:%M:%S}"
        for _, ts, _ in _make_runout_polls("A", "00:00", range(900))
    ]
    duplicates = [line("B")] * 599 + [line("B", bikes=3)]
    deliver(inbox, "1.csv", [line("A", ts) for ts in timestamps] + duplicates)
    drain_and_stop(daily.keep_daily_report(watch, out))
    polls_df = spark.read.parquet(f"{out}/polls/version=1/changes")
    rows_per_file_df = polls_df.groupBy("_metadata.file_name").count()
    assert max(rows_of(rows_per_file_df, "count")) <= (300,)
    report_df = daily.read_daily_report(spark, out).drop("obs_date")
    assert rows_of(report_df) == [("A", 900, 900, 0), ("B", 1, 0, 1)]


def test_daily_report_applies_corrections_to_compacted_polls(spark, watch, inbox, out):
    deliver(inbox, "1.csv", [line("A"), line("B", "02-05-2017 06:00:00")])
    deliver(inbox, "2.csv", [])
    deliver(inbox, "3.csv", [line("A", bikes=2)])
    with mock.patch.object(daily, "MergingTable", partial(MergingTable, max_pending=1)):
        drain_and_stop(daily.keep_daily_report(watch, out))
    report_df = daily.read_daily_report(spark, out).drop("obs_date")
    assert rows_of(report_df) == [("A", 1, 0, 1), ("B", 1, 1, 0)]


@pytest.mark.parametrize("job", LIVE_JOBS)
def test_every_live_job_runs_from_cli(watch, inbox, out, capsys, job):
    if job in ("hourly_windows", "station_board", "alerts", "district_totals"):
        _add_readings(watch, _make_runout_polls("A", "06:00", range(0, 31, 5)))
    else:
        deliver(inbox, "1.csv", [line("A"), "broken"])
    data_dir = write_dataset(
        inbox.parent, {"feed_files": [("1.csv", timestamp_at("06:00"))]}
    )
    options = ["--once", "--skip-bad-lines", "--data", data_dir]
    cli.main(["stream", job, watch.folder, watch.checkpoint, out, *options])
    capsys.readouterr()
    cli.main(["show", job, out])
    assert len(capsys.readouterr().out.splitlines()) > 1
    assert Path(watch.checkpoint, "commits", "0").exists()
