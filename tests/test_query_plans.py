"""Check physical plans for performance problems that small datasets would not reveal."""

import pytest
from pyspark.sql import functions as F

from dockwatch import plans
from dockwatch.operators.joins import join_summary
from dockwatch.operators.ranking import with_rank

SINGLE_PASS = {
    "runout_ranking": "value",
    "station_slot_profile": "value",
    "feed_file_audit": "line:",
    "all_station_slot_profiles": "bikes",
    "worst_stations_per_slot": "bikes",
    "top_station_peak_slots": "bikes",
    "weekly_rank_movement": "bikes",
    "requested_station_reports": "bikes",
    "peak_simultaneous_outages": "bikes",
    "stuck_counter_runs": "bikes",
    "daily_empty_time": "bikes",
    "approx_heavy_station_slots": "bikes",
}


def _final_plan(df, capsys) -> list[str]:
    df.collect()
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0].splitlines()


@pytest.mark.parametrize("job, column", SINGLE_PASS.items())
def test_large_table_is_scanned_once_without_python_udfs(
    spark, sample_data, capsys, job, column
):
    plan = _final_plan(plans.catalogue()[job](spark, sample_data), capsys)
    schemas = [node.partition("ReadSchema:")[2] for node in plan if "FileScan" in node]
    assert sum(column in schema for schema in schemas) == 1
    assert not any("longitude" in schema or "line_id" in schema for schema in schemas)
    for disallowed_op in (
        "EvalPython",
        "InPandas",
        "CartesianProduct",
        "NestedLoopJoin",
    ):
        assert not any(disallowed_op in node for node in plan)


def test_runout_filter_is_pushed_down_to_parquet(spark, sample_data, capsys):
    plans.history.all_station_slot_profiles(spark, sample_data).explain("formatted")
    pushed_filters = (
        capsys.readouterr().out.partition("PushedFilters:")[2].splitlines()[0]
    )
    assert (
        "EqualTo(bikes,0)" in pushed_filters and "EqualTo(status,0)" in pushed_filters
    )


def test_line_split_and_timestamp_parsing_run_once(spark, sample_data, capsys):
    plan = "\n".join(_final_plan(plans.feed.count_by_slot(spark, sample_data), capsys))
    assert plan.count("split(") == plan.count("regexp_replace(") == 1


def test_window_group_limit_is_applied_before_shuffle(spark, sample_data, capsys):
    plan = _final_plan(
        plans.history.worst_stations_per_slot(spark, sample_data), capsys
    )
    assert any("WindowGroupLimit" in node and "Partial" in node for node in plan)


@pytest.fixture
def hot_key(spark, configure):
    """Return a DataFrame with half its rows on one key, and lower the AQE skew join thresholds."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.shuffle.partitions", "32")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    df = spark.range(200_000, numPartitions=8)
    return df.withColumn("n", F.col("id") % 2 * (F.col("id") % 1000))


def test_with_rank_uses_skew_join_for_large_tie(hot_key, capsys):
    plan = _final_plan(
        with_rank(hot_key).agg(F.sum(F.col("id") * F.col("place"))), capsys
    )
    assert any("skew=true" in node for node in plan)


def test_join_summary_uses_skew_join_for_hot_key(hot_key, capsys):
    summary_df = hot_key.groupBy("n").agg(F.min("id").alias("least"))
    joined_df = join_summary(hot_key, summary_df, ["n"]).agg(
        F.sum(F.col("id") - F.col("least"))
    )
    assert any("skew=true" in node for node in _final_plan(joined_df, capsys))
