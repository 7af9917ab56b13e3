"""Tests for table storage: idempotent writes, crash recovery and scratch folders."""

import datetime
import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from dockwatch import plans, reports
from dockwatch.ingest import daily_ranking, feed, history
from dockwatch.ingest.folder import load_folder, get_history_with_lineage
from dockwatch.operators.parsing import check_lines
from dockwatch.sources.dataset import read_table
from dockwatch.sources.feed import scan_lines, scan_numbered_lines
from dockwatch.sources.replay import restore_feed
from dockwatch.storage import filesystem
from dockwatch.storage.scratch import scratch_folder, scratch_scope, shared_folder
from dockwatch.storage.tables import create_table
from dockwatch.storage.versions import (
    GRACE_VERSIONS,
    MergingTable,
    VersionedFolder,
    VersionedTable,
)
from tests.support import (
    timestamp_at,
    crash_before_completion,
    deliver,
    line,
    make_lines_df,
    make_readings_df,
    rows_of,
)

MAY_1 = datetime.date(2017, 5, 1)
MAY_2 = datetime.date(2017, 5, 2)


def _data_files(folder: Path) -> set[Path]:
    return set(folder.rglob("part-*"))


@pytest.fixture
def table(spark, tmp_path):
    seed_table = VersionedTable(
        spark, str(tmp_path / "table"), "name string, day int", "day"
    )
    seed_table.write(spark.createDataFrame([("a", 1), ("b", 2)], seed_table.schema))
    return seed_table


def test_write_overwrites_only_affected_partitions(spark, table):
    snapshot_df = table.read()
    table.write(spark.createDataFrame([("c", 2), ("d", 3)], table.schema))
    assert rows_of(table.read()) == [("a", 1), ("c", 2), ("d", 3)]
    assert rows_of(table.read([2, 9])) == [("c", 2)]
    assert rows_of(snapshot_df) == [("a", 1), ("b", 2)]
    assert table.superseded() == [f"{table.path}/version=1/day=2"]


def test_reader_sees_only_committed_versions(spark, tmp_path):
    writer = VersionedFolder(spark, str(tmp_path))
    reader = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        reader.current()
    for committed_count in range(11):
        with writer.new_version() as path:
            assert len(reader.versions()) == committed_count
        assert (
            reader.current() == VersionedFolder(spark, str(tmp_path)).current() == path
        )


def test_empty_overwrite_clears_partition(table):
    table.write(table.read().limit(0), replacing=["1"])
    assert rows_of(table.read()) == [("b", 2)]


def test_existing_data_is_never_overwritten(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(AnalysisException, match="already exists"):
        create_table(spark.range(1), str(tmp_path))
    with pytest.raises(FileExistsError):
        filesystem.OwnedFolder(spark, str(tmp_path))
    feed.export_runouts(make_lines_df(spark, [line("A")]), str(tmp_path))
    assert (tmp_path / "precious.txt").read_text() == "keep"


def test_scratch_folder_is_created_in_shared_folder(spark):
    folder = scratch_folder(spark, "trial")
    assert Path(folder.path).parent == Path(spark.conf.get("spark.checkpoint.dir"))
    folder.remove()
    assert not Path(folder.path).exists()


def test_scratch_scope_cleans_up_only_its_own_folders(spark):
    def filter_existing(*folders):
        return [folder for folder in folders if Path(folder.path).exists()]

    before = scratch_folder(spark, "before")
    with pytest.raises(InterruptedError), scratch_scope(), ThreadPoolExecutor(
        1
    ) as pool:
        outer = scratch_folder(spark, "outer")
        other_thread = pool.submit(scratch_folder, spark, "elsewhere").result()
        with scratch_scope():
            inner = scratch_folder(spark, "inner")
        assert filter_existing(outer, inner) == [outer]
        last = scratch_folder(spark, "last")
        raise InterruptedError
    after = scratch_folder(spark, "after")
    assert filter_existing(before, outer, other_thread, last, after) == [
        before,
        other_thread,
        after,
    ]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_reload_appends_only_new_lines(spark, tmp_path):
    lines = [
        line("A"),
        line("A"),
        "broken",
        line("B", "02-05-2017 06:00:00"),
        line("", bikes=1),
    ]
    paths = str(tmp_path / "typed"), str(tmp_path / "quarantine")
    feed.load_readings(make_lines_df(spark, lines[:3]), *paths)
    loaded_df = feed.load_readings(make_lines_df(spark, lines), *paths)
    assert rows_of(loaded_df, "line_id", "obs_date") == [
        (1, MAY_1),
        (2, MAY_1),
        (4, MAY_2),
    ]
    assert (tmp_path / "typed" / "obs_date=2017-05-02").is_dir()
    rejected_df = spark.read.parquet(paths[1])
    assert rows_of(rejected_df, "line_id", "reason") == [
        (3, "field_count"),
        (5, "no_station"),
    ]


def test_uncommitted_files_from_failed_load_are_not_published(spark, tmp_path):
    lines_df = make_lines_df(spark, [line("A")])
    uncommitted_dir = tmp_path / "typed" / "_temporary" / "0" / "task_0_0001_m_000000"
    feed.load_readings(lines_df, f"{tmp_path}/elsewhere", f"{tmp_path}/quarantine")
    shutil.copytree(tmp_path / "elsewhere", uncommitted_dir)
    loaded_df = feed.load_readings(
        lines_df, f"{tmp_path}/typed", f"{tmp_path}/quarantine"
    )
    assert rows_of(loaded_df, "line_id") == [(1,)]


def test_second_export_replaces_the_first(spark, tmp_path):
    folder = str(tmp_path)
    first = feed.export_runouts(
        make_lines_df(spark, [line("A", "09-05-2017 06:00:00")]), folder
    )
    lines = [line("B"), line("B", "never"), line("C", bikes=2)]
    second = feed.export_runouts(make_lines_df(spark, lines), folder)
    assert rows_of(feed.read_export(spark, folder)) == [
        ("20170501", "B", lines[0]),
        ("undated", "B", lines[1]),
    ]
    assert rows_of(reports.counts(spark, second)) == [("B", 2)]
    assert VersionedFolder(spark, folder).superseded() == [f"{first}/20170509"]


def test_merge_is_atomic_and_idempotent(spark, tmp_path):
    path = str(tmp_path)
    initial_rows = [
        ("A", timestamp_at("06:00"), 5),
        ("B", timestamp_at("06:00"), 1),
        ("A", timestamp_at("2017-05-02"), 7),
    ]
    history.create_history(make_readings_df(spark, initial_rows), path)
    lines_df = make_lines_df(
        spark, [line("A", bikes=3), line("B", bikes=1), line("C", bikes=2)]
    )
    with crash_before_completion():
        history.merge_feed(lines_df, path)
    current_df = history.get_history_table(spark, path).read()
    assert rows_of(current_df, "station", "observed_at", "bikes") == sorted(
        initial_rows
    )

    merged_df = history.merge_feed(lines_df, path)
    assert rows_of(merged_df, "station", "bikes", "outcome") == [
        ("A", 3, "updated"),
        ("A", 7, "kept"),
        ("B", 1, "unchanged"),
        ("C", 2, "inserted"),
    ]
    rerun_df = history.merge_feed(lines_df, path)
    assert rows_of(rerun_df.drop("outcome")) == rows_of(merged_df.drop("outcome"))
    assert len(list(tmp_path.glob("*/obs_date=2017-05-02"))) == 1


def test_compaction_accounts_for_every_row_and_is_idempotent(
    spark, awkward_data, tmp_path
):
    readings_df = read_table(spark, awkward_data, "readings")
    compacted_df = history.compact_readings(
        readings_df, f"{tmp_path}/once", f"{tmp_path}/aside"
    )
    rejected_count = spark.read.parquet(f"{tmp_path}/aside").count()
    assert rejected_count > 0
    assert (
        compacted_df.agg(F.sum("copies")).first()[0] + rejected_count
        == readings_df.count()
    )
    rerun_df = history.compact_readings(
        compacted_df, f"{tmp_path}/twice", f"{tmp_path}/nothing"
    )
    assert rows_of(rerun_df, "reading_id") == rows_of(compacted_df, "reading_id")


def test_increment_rewrites_affected_partitions_once(spark, tmp_path):
    path = str(tmp_path)
    initial_rows = [
        ("A", timestamp_at("06:00"), 0),
        ("A", timestamp_at("2017-05-02"), 0),
    ]
    daily_ranking.create_ranking(make_readings_df(spark, initial_rows), path)
    initial_files = _data_files(tmp_path)
    late_df = make_readings_df(spark, [("B", timestamp_at("07:00"), 0)] * 2)
    daily_ranking.apply_increment(late_df, path, "late readings/1")
    merged_files = _data_files(tmp_path)
    daily_ranking.apply_increment(late_df, path, "late readings/1")

    assert {file.parent.name for file in merged_files - initial_files} == {
        "obs_date=2017-05-01"
    }
    assert _data_files(tmp_path) == merged_files
    assert rows_of(daily_ranking.get_ranking_table(spark, path).read()) == [
        (MAY_1, "A", 1, 0, 2),
        (MAY_1, "B", 2, 2, 1),
        (MAY_2, "A", 1, 0, 1),
    ]


@pytest.mark.parametrize("partition_by", [None, "day"])
def test_merging_table_limits_versions_and_deletes_only_own_files(
    spark, tmp_path, partition_by
):
    def open_table():
        def sum_by_day(df):
            return df.groupBy("day").agg(F.sum("n").alias("n"))

        return MergingTable(
            spark, str(tmp_path), "n long, day int", sum_by_day, partition_by, 4
        )

    def add_batch(table, batch_id):
        table.add(
            spark.sql(f"SELECT 1 AS n, {batch_id // 20} AS day"), f"batch-{batch_id}"
        )

    add_batch(open_table(), 0)
    previous_run_files = _data_files(tmp_path)
    table = open_table()
    for batch_id in range(1, 50):
        add_batch(table, batch_id)
        assert len(list(tmp_path.iterdir())) <= GRACE_VERSIONS + 4 + 4
    add_batch(open_table(), 49)
    assert rows_of(open_table().read(), "day", "n") == [(0, 20), (1, 20), (2, 10)]
    assert previous_run_files < _data_files(tmp_path)


def test_lines_are_numbered_across_splits_and_part_files(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "300")
    numbers = [str(number) for number in range(1, 501)]
    deliver(tmp_path, "part-a.csv", numbers)
    deliver(tmp_path, "part-b.csv", ["", "2"], ending="\r\n")
    deliver(tmp_path / "c.csv", "part-1", numbers[200:])
    deliver(tmp_path / "c.csv", "part-0", numbers[:200])
    expected = [
        (name, int(text), text) for name in ("c.csv", "part-a.csv") for text in numbers
    ]
    actual = rows_of(
        scan_numbered_lines(spark, str(tmp_path)), "file_name", "line_id", "line"
    )
    assert actual == [*expected, ("part-b.csv", 1, ""), ("part-b.csv", 2, "2")]


def test_scanned_folder_loads_idempotently_into_one_file_per_day(spark, tmp_path):
    for name in "ABCDEF":
        deliver(
            tmp_path / "feed",
            name,
            [line(name, f"0{day}-05-2017 06:00:00") for day in (1, 2)],
        )
    for _ in range(2):
        lines_df = scan_numbered_lines(spark, f"{tmp_path}/feed")
        assert (
            feed.load_readings(lines_df, f"{tmp_path}/typed", f"{tmp_path}/bad").count()
            == 12
        )
    assert len(_data_files(tmp_path / "typed")) == 2


def test_folder_load_preserves_lineage_after_crash_and_rerun(spark, tmp_path):
    input_dir = f"{tmp_path}/feed"
    output_dir = tmp_path / "out"
    deliver(tmp_path / "feed", "2.csv", [line("A", bikes=1), "", line("B", bikes=2)])
    load_folder(spark, input_dir, str(output_dir))
    deliver(tmp_path / "feed", "1.csv", [line("A", bikes=3), line("C", "never")])
    deliver(
        tmp_path / "feed", "3.csv", [line("B", bikes=4), line("B", "1-5-2017 6:0:0", 5)]
    )
    with crash_before_completion():
        load_folder(spark, input_dir, str(output_dir))
    load_folder(spark, input_dir, str(output_dir))
    files_before = _data_files(output_dir)
    lineage_df = load_folder(spark, f"{input_dir}/*.csv", str(output_dir))
    assert _data_files(output_dir) == files_before
    assert rows_of(lineage_df, "file_name", "line_no", "outcome", "bikes") == [
        ("1.csv", 1, "superseded", 3),
        ("1.csv", 2, "bad_time", None),
        ("2.csv", 1, "current", 1),
        ("2.csv", 2, "field_count", None),
        ("2.csv", 3, "superseded", 2),
        ("3.csv", 1, "superseded", 4),
        ("3.csv", 2, "current", 5),
    ]


def test_folder_load_merges_only_new_and_changed_files(spark, tmp_path):
    inbox, merged_files = tmp_path / "feed", []

    def check_lines_spy(lines_df):
        merged_files.append({name for (name,) in rows_of(lines_df, "file_name")})
        return check_lines(lines_df)

    def load():
        with mock.patch("dockwatch.ingest.folder.check_lines", check_lines_spy):
            return load_folder(spark, str(inbox), f"{tmp_path}/out")

    deliver(inbox, "1.csv", [line("A")])
    deliver(inbox, "2.csv", [line("B")])
    deliver(inbox, "3.csv", [line("C", bikes=1), line("C", bikes=2)])
    load()
    deliver(inbox, "2.csv", [line("B"), line("A", bikes=7)])
    deliver(inbox, "3.csv", [line("C", bikes=2), line("C", bikes=1)])
    load()
    assert rows_of(load(), "file_name", "line_no", "outcome", "station") == [
        ("1.csv", 1, "superseded", "A"),
        ("2.csv", 1, "current", "B"),
        ("2.csv", 2, "current", "A"),
        ("3.csv", 1, "superseded", "C"),
        ("3.csv", 2, "current", "C"),
    ]
    assert merged_files == [{"1.csv", "2.csv", "3.csv"}, {"2.csv", "3.csv"}, set()]


def test_folder_load_keeps_last_record_for_skewed_key(spark, tmp_path, small_portions):
    lines = [line("A", bikes=number) for number in range(1, 601)]
    deliver(tmp_path / "feed", "1.csv", lines)
    shared_dir = Path(shared_folder(spark))
    entries_before = set(shared_dir.iterdir())
    load_folder(spark, f"{tmp_path}/feed", f"{tmp_path}/out")
    assert set(shared_dir.iterdir()) == entries_before
    assert rows_of(get_history_with_lineage(spark, f"{tmp_path}/out").read()) == [
        (
            "1.csv",
            600,
            lines[-1],
            "0",
            "A",
            -8.5,
            51.9,
            timestamp_at("06:00"),
            600,
            9,
            MAY_1,
        )
    ]
    superseded_df = spark.read.parquet(f"{tmp_path}/out/superseded")
    assert rows_of(superseded_df, "line_id", "line") == list(enumerate(lines[:-1], 1))


@pytest.mark.parametrize("copies", [1, 2])
def test_parallel_restore_of_large_file_preserves_line_order(
    spark, small_portions, copies
):
    # Synthetic data: every line has a byte order mark, so every part file begins with one.
    lines = [f"\ufeff{number}" for number in range(450)]
    archive_df = make_lines_df(spark, lines).union(
        make_lines_df(spark, lines, "b.csv", first_id=-7)
    )
    archive_df = archive_df.crossJoin(spark.range(copies).select()).repartition(5)
    restored_dir = restore_feed(archive_df, in_order=True)
    assert (
        max(part.read_bytes().count(b"\n") for part in _data_files(Path(restored_dir)))
        <= 200
    )
    expected_lines = [text for text in lines for _ in range(copies)]
    assert rows_of(
        scan_numbered_lines(spark, restored_dir), "file_name", "line_id", "line"
    ) == [
        (name, *row)
        for name in ("a.csv", "b.csv")
        for row in enumerate(expected_lines, 1)
    ]


@pytest.mark.parametrize("in_order", [False, True])
def test_restore_preserves_leading_byte_order_mark(spark, in_order):
    lines = ["\ufeff" + line("A"), "\ufeff" + line("B")]
    restored_dir = restore_feed(make_lines_df(spark, lines), in_order=in_order)
    assert rows_of(scan_lines(spark, restored_dir)) == [
        ("a.csv", text) for text in lines
    ]


@pytest.mark.parametrize(
    "job",
    [
        plans.tables.all_station_episodes,
        plans.tables.compact_reading_history,
        plans.tables.register_change_history,
        plans.models.approx_empty_intervals,
        plans.models.station_profile_clusters,
    ],
)
def test_job_can_rerun_with_same_output_path(spark, awkward_data, tmp_path, job):
    first_df, second_df = (job(spark, awkward_data, str(tmp_path)) for _ in range(2))
    assert first_df.count() == second_df.count() > 0
    assert all((table_dir / "version=2").is_dir() for table_dir in tmp_path.iterdir())
