"""Test reports on a directory of feed files against hand-computed results."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, SparkRuntimeException

from dockwatch import cli, reports
from dockwatch.operators.parsing import accepted_lines, parse_lines, rejected_lines
from dockwatch.sources.dataset import read_table
from dockwatch.sources.feed import scan_lines
from tests.support import timestamp_at, deliver, in_order, line, make_lines_df, rows_of

QUAY = "King's Quay"
MILL = "Mill Road"
MARKET = "Market Square"
ABBEY = "Abbey Gate"
# Synthetic lines that are deliberately malformed.
MALFORMED_LINES = [
    "",
    "0;a;b;c;d;0",
    "0;a;b;c;d;0;1;2",
    '0;"B;C";a;b;01-05-2017 06:00:00;0;1',
]


@pytest.fixture
def feed(tmp_path):
    feed_dir = tmp_path / "feed"
    monday = [line(QUAY, f"01-05-2017 06:{minute:02d}:00") for minute in (0, 5, 15)]
    monday += [line(QUAY, "01-05-2017 06:10:00", 3), line(MILL), line(MARKET, bikes=7)]
    monday += [f"1;{MILL};a;b;01-05-2017 06:05:00;0;15"]
    friday = [line(QUAY, "05-05-2017 23:55:00"), line(MILL), line(MARKET, bikes="00")]
    sunday = [line(name, "07-05-2017 00:00:00") for name in (QUAY, MILL, ABBEY, MARKET)]
    for day, lines in (("01", monday), ("05", friday), ("07", sunday)):
        deliver(feed_dir, f"readings_201705{day}.csv", lines)
    return feed_dir


def test_ranking_is_ordered_and_ties_share_a_rank(spark, feed):
    assert in_order(reports.ranking(spark, str(feed))) == [
        (QUAY, 5, 1, 4),
        (MILL, 3, 2, 4),
        (ABBEY, 1, 3, 4),
        (MARKET, 1, 3, 4),
    ]


def test_profile_is_ordered_by_percentage(spark, feed):
    assert in_order(reports.profile(spark, str(feed), QUAY)) == [
        ("Monday_6", 3, 5, 60.0),
        ("Friday_23", 1, 5, 20.0),
        ("Sunday_0", 1, 5, 20.0),
    ]
    assert reports.profile(spark, str(feed), QUAY.upper()).isEmpty()


def test_profile_preserves_wall_clock_times_and_float_precision(spark, tmp_path):
    times = ["26-03-2017 01:30:00", "1-5-2017 6:5:0", "01-05-2017  06:05:00"]
    deliver(tmp_path, "a.csv", [line(MILL, time) for time in times])
    assert in_order(reports.profile(spark, str(tmp_path), MILL), "slot", "pct") == [
        ("Monday_6", 66.66666666666666),
        ("Sunday_1", 33.33333333333333),
    ]


def test_episodes_are_chronological_and_respect_interval(spark, feed):
    assert in_order(
        reports.episodes(spark, str(feed), QUAY), "start_ts", "end_ts", "n"
    ) == [
        (timestamp_at("06:00"), timestamp_at("06:05"), 2),
        (timestamp_at("06:15"), timestamp_at("06:15"), 1),
        (timestamp_at("2017-05-05 23:55"), timestamp_at("2017-05-05 23:55"), 1),
        (timestamp_at("2017-05-07"), timestamp_at("2017-05-07"), 1),
    ]
    assert in_order(reports.episodes(spark, str(feed), QUAY, 10), "n") == [
        (3,),
        (1,),
        (1,),
    ]
    with pytest.raises(ValueError, match="positive"):
        reports.episodes(spark, str(feed), QUAY, 0)


@pytest.mark.parametrize("strict", [True, False])
def test_only_literal_zero_counts_as_runout(spark, tmp_path, strict):
    deliver(
        tmp_path,
        "a.csv",
        [line(MILL, bikes=text) for text in ("0", "00", " 0", "0.0", "")],
    )
    assert rows_of(reports.counts(spark, str(tmp_path), strict=strict)) == [(MILL, 1)]


@pytest.mark.parametrize("bad", MALFORMED_LINES)
def test_malformed_line_raises_only_in_strict_mode(spark, tmp_path, bad):
    deliver(tmp_path, "a.csv", [line(MILL), bad])
    feed_dir = str(tmp_path)
    for report_df in (
        reports.ranking(spark, feed_dir),
        reports.profile(spark, feed_dir, QUAY),
        parse_lines(make_lines_df(spark, [bad])),
    ):
        # Spark wraps the error when two branches of a plan share the failed stage.
        with pytest.raises(
            (SparkRuntimeException, Py4JJavaError), match="expected seven fields"
        ):
            report_df.count()
    assert rows_of(reports.counts(spark, feed_dir, strict=False)) == [(MILL, 1)]


def test_invalid_timestamp_fails_only_the_affected_station_profile(spark, tmp_path):
    invalid_ts = "31-02-2017 06:00:00"
    deliver(
        tmp_path,
        "a.csv",
        [line(MILL, invalid_ts), line(QUAY), line(QUAY, invalid_ts, bikes=4)],
    )
    feed_dir = str(tmp_path)
    assert rows_of(reports.counts(spark, feed_dir)) == [(QUAY, 1), (MILL, 1)]
    assert rows_of(reports.profile(spark, feed_dir, QUAY), "slot") == [("Monday_6",)]
    with pytest.raises(SparkRuntimeException, match="a.csv: bad time: 0;Mill Road"):
        reports.profile(spark, feed_dir, MILL).collect()
    assert reports.profile(spark, feed_dir, MILL, strict=False).isEmpty()


def test_parser_handles_crlf_and_preserves_empty_fields(spark, tmp_path):
    deliver(tmp_path, "a.csv", ["0;;a;b;;0;"], ending="\r\n")
    parsed_df = parse_lines(scan_lines(spark, str(tmp_path)))
    assert rows_of(parsed_df, "station", "observed_at", "docks") == [("", "", "")]


def test_each_line_is_either_accepted_or_rejected(spark, awkward_data):
    lines_df = read_table(spark, awkward_data, "feed_lines")
    line_ids = rows_of(accepted_lines(lines_df), "line_id") + rows_of(
        rejected_lines(lines_df), "line_id"
    )
    assert sorted(line_ids) == rows_of(lines_df, "line_id")


def test_allow_list_reads_only_exact_file_names(spark, tmp_path):
    for name in ("a.csv", "a.csv.bak", "A.csv", "b 1+[x],{y}.csv", "b.csv"):
        deliver(tmp_path, name, [name])
    lines_df = scan_lines(
        spark, str(tmp_path), ["a.csv", "b 1+[x],{y}.csv", "*.csv", "absent.csv"]
    )
    assert len(lines_df.inputFiles()) == 2
    assert rows_of(lines_df) == [
        ("a.csv", "a.csv"),
        ("b 1+[x],{y}.csv", "b 1+[x],{y}.csv"),
    ]


def test_scan_returns_empty_for_no_matches_and_raises_for_missing_directory(
    spark, feed
):
    assert scan_lines(spark, f"{feed}/*.txt").isEmpty()
    assert scan_lines(spark, str(feed), ["absent.csv"]).isEmpty()
    assert scan_lines(spark, str(feed), []).isEmpty()
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        scan_lines(spark, f"{feed}/nowhere/*.csv")


def _capture_cli_output(capsys, *argv):
    cli.main([str(arg) for arg in argv])
    return capsys.readouterr().out.splitlines()


@pytest.mark.usefixtures("spark")
class TestCommandLine:
    def test_ranking_prints_station_count_first(self, feed, capsys):
        assert _capture_cli_output(capsys, "ranking", feed)[:3] == [
            "4",
            "place\tstation\tn",
            f"1\t{QUAY}\t5",
        ]
        assert _capture_cli_output(capsys, "ranking", f"{feed}/*.txt") == ["0"]

    def test_counts_profile_and_episodes_output(self, feed, capsys):
        assert f"{MILL}\t3" in _capture_cli_output(capsys, "counts", feed)
        assert (
            _capture_cli_output(capsys, "profile", feed, QUAY)[1]
            == "Monday_6\t3\t5\t60.0"
        )
        assert (
            len(_capture_cli_output(capsys, "episodes", feed, QUAY, "--minutes", 10))
            == 4
        )

    def test_watch_prints_each_batch_once(self, feed, tmp_path, capsys):
        command = ["watch", feed, tmp_path / "state", "--once", "--files-per-batch", 1]
        output = _capture_cli_output(capsys, *command)
        assert output[:2] == ["--- batch 0 ---", "station\tn\tplace"]
        assert output[2:5] == [f"{QUAY}\t3\t1", f"{MILL}\t1\t2", "--- batch 1 ---"]
        assert "--- batch 2 ---" in output
        assert _capture_cli_output(capsys, *command) == []

    def test_run_writes_tables_and_result(self, spark, sample_data, tmp_path, capsys):
        command = [
            "run",
            "all_station_episodes",
            sample_data,
            "--result",
            tmp_path / "rows",
        ]
        assert _capture_cli_output(capsys, *command, "--output", tmp_path) == []
        stored_df = spark.read.parquet(f"{tmp_path}/episodes")
        assert stored_df.count() == spark.read.parquet(f"{tmp_path}/rows").count() > 0
        with pytest.raises(SystemExit, match="rows already exists"):
            _capture_cli_output(capsys, *command)
        assert (
            len(_capture_cli_output(capsys, "run", "top_stations", sample_data)) == 11
        )
        assert any(
            text.startswith("top_stations")
            for text in _capture_cli_output(capsys, "jobs")
        )
